"""staylens: leakage-safe first-day features and length-of-stay models on Spark.

The package turns raw intensive-care tables (stays, admissions, patients and
seven timestamped event tables) into one feature row per ICU stay built only
from what is known in the first 24 hours, splits stays by patient, trains
multiclass MLlib models and reports on them.

Layout:

- ``sources``: declared schemas, raw table readers, typed ingest, report sinks.
- ``functions``: column expressions (labels, calendar, text rules, leakage rules).
- ``operators``: reusable DataFrame operators (window joins, vocabularies,
  pivots, ordering, quality checks, splits).
- ``plans``: the feature and profiling jobs, one function per job.
- ``models``: preprocessing state, estimators, bundles, training and tuning.
- ``evaluation``: metrics computed as DataFrames over prediction tables.
- ``streaming``: incremental and streaming versions of the feature jobs.
"""

__version__ = "0.1.0"
