"""First-day feature blocks of the order and note sources.

Each block turns one event table into at most one row per stay:

1. window join of the events to the labelled stays (24 hours after ICU admission);
2. a pre-aggregate per stay and level (item, category, route, ...) that
   collapses repeated events before any shuffle of the wide result;
3. vocabularies: the top-N slugs of each pivoted level, learned over the
   whole window (or passed in, for train-only fits and scoring);
4. one conditional aggregate per stay producing every feature of the block.

Features are named ``<prefix>_..._24h``. A stay with no qualifying event gets
0 for every feature once the block is joined to the cohort.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import is_urine, medication_category, slug, volume_ml
from staylens.operators.dictionary import attach_item_labels, dictionary_for
from staylens.operators.vocabulary import top_levels
from staylens.operators.windows import window_join
from staylens.plans.cohort import labelled_stays, read_stays
from staylens.plans.items import note_tags
from staylens.sources.raw import read_optional, read_table

STAY_KEYS = ["subject_id", "hadm_id", "stay_id"]
ADMISSION_KEYS = ["subject_id", "hadm_id"]


@dataclass
class FeatureBlock:
    """Per-stay features of one source, with the vocabularies that shaped them."""

    prefix: str
    wide: DataFrame | None
    features: list[str]
    vocabulary: dict[str, list] = field(default_factory=dict)


@dataclass
class Level:
    """A pivoted level: vocabulary ``name`` is the top ``n`` of ``column`` by ``weight``."""

    name: str
    column: str
    weight: str
    n: int


@dataclass
class BlockPlan:
    """A block before its vocabularies are known.

    ``pre`` is the per-stay pre-aggregate; ``levels`` say which vocabularies
    to learn from it; ``finish`` builds the block once they are known.
    """

    prefix: str
    pre: DataFrame
    levels: list[Level]
    finish: Callable[[dict[str, list]], FeatureBlock]


def learn_vocabularies(plans: list[BlockPlan], given: dict | None = None) -> dict[str, dict[str, list]]:
    """Learn every missing vocabulary of ``plans`` in one Spark job.

    Each vocabulary is a distributed count per level followed by a top-N
    (ties to the smaller level); the top-N results of all blocks are unioned
    so only one small result (at most N rows per vocabulary) reaches the driver.
    ``given`` supplies stored vocabularies, per block prefix, that are reused.
    """
    given = given or {}
    out: dict[str, dict[str, list]] = {p.prefix: dict(given.get(p.prefix, {})) for p in plans}
    parts, kinds = [], {}
    for plan in plans:
        for level in plan.levels:
            if level.name in out[plan.prefix]:
                continue
            counts = plan.pre.groupBy(level.column).agg(F.sum(level.weight).alias("rows"))
            counts = counts.where(F.col("rows") > 0)
            top = top_levels(plan.pre, level.column, level.n, counts=counts)
            kinds[(plan.prefix, level.name)] = dict(plan.pre.dtypes)[level.column]
            out[plan.prefix][level.name] = []
            parts.append(top.select(
                F.lit(plan.prefix).alias("block"), F.lit(level.name).alias("vocabulary"),
                F.col(level.column).cast("string").alias("level"), "rank",
            ))
    if parts:
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        for row in sorted(union.collect(), key=lambda r: (r.block, r.vocabulary, r["rank"])):
            kind = kinds[(row.block, row.vocabulary)]
            value = int(row.level) if kind in ("bigint", "int") else row.level
            out[row.block][row.vocabulary].append(value)
    return out


def build_block(plan: BlockPlan, vocabulary: dict | None = None) -> FeatureBlock:
    """Learn the plan's vocabularies (unless given) and build the block."""
    vocab = learn_vocabularies([plan], {plan.prefix: vocabulary} if vocabulary else None)
    return plan.finish(vocab[plan.prefix])


def _count_of(level_col: str, level: str, weight: str = "n") -> Column:
    return F.sum(F.when(F.col(level_col) == F.lit(level), F.col(weight)).otherwise(0))


def _sum_of(level_col: str, level: str, value: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col(level_col) == F.lit(level), F.col(value))), F.lit(0.0))


def _used(level_col: str, level: str) -> Column:
    return F.max(F.when(F.col(level_col) == F.lit(level), 1).otherwise(0))


def _finisher(prefix: str, pre: DataFrame, fixed: list[Column], pivots) -> Callable:
    """``finish`` for a block: fixed summaries plus one column per vocabulary level."""

    def finish(vocabulary: dict[str, list]) -> FeatureBlock:
        aggs = list(fixed)
        for name, make in pivots:
            for level in sorted(vocabulary.get(name, []), key=str):
                aggs.append(make(level))
        wide = pre.groupBy("stay_id").agg(*aggs)
        return FeatureBlock(prefix, wide, wide.columns[1:], vocabulary)

    return finish


def fill_zeros(stays: DataFrame, block: FeatureBlock) -> DataFrame:
    """One row per stay of ``stays``: the block's features, 0 where the stay has none."""
    joined = stays.select("stay_id").join(block.wide, on="stay_id", how="left")
    return joined.select("stay_id", *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in block.features])


def long_features(stays: DataFrame, block: FeatureBlock) -> DataFrame:
    """``(stay_id, feature, value)`` for every stay and feature of the block."""
    filled = fill_zeros(stays, block)
    cast = filled.select("stay_id", *[F.col(f).cast("double").alias(f) for f in block.features])
    return cast.unpivot("stay_id", block.features, "feature", "value")


# ---------------------------------------------------------------------------
# Chart and lab measurements: count, mean, min and max per top item.
# ---------------------------------------------------------------------------


def measurement_plan(values: DataFrame, prefix: str, top_items: int = 20) -> BlockPlan:
    """Statistics per (stay, item) for the ``top_items`` items with most numeric values."""
    from staylens.plans.measurements import item_stats, wide_item_stats

    stats = item_stats(values)

    def finish(vocabulary: dict[str, list]) -> FeatureBlock:
        items = vocabulary.get("item", [])
        wide, names = wide_item_stats(stats, items, prefix)
        return FeatureBlock(prefix, wide, names, vocabulary)

    return BlockPlan(prefix, stats, [Level("item", "itemid", "value_count", top_items)], finish)


# ---------------------------------------------------------------------------
# Inputs: infusions and intake.
# ---------------------------------------------------------------------------

INPUT_COLUMNS = STAY_KEYS + ["starttime", "itemid", "amount", "amountuom", "ordercategoryname"]


def input_plan(
    inputs: DataFrame, stays: DataFrame, dictionary: DataFrame | None,
    top_categories: int = 12, top_items: int = 12,
) -> BlockPlan:
    events = attach_item_labels(window_join(inputs, stays, STAY_KEYS, "starttime"), dictionary)
    ml = F.when(F.col("amount").isNotNull(), volume_ml("amount", "amountuom"))
    pre = events.groupBy(
        "stay_id", "itemid", "ordercategoryname",
        slug("ordercategoryname").alias("category_slug"), slug("item_label").alias("item_slug"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count(ml).alias("volume_rows"), F.sum(ml).alias("ml"))
    fixed = [
        F.sum("n").alias("input_event_count_24h"),
        F.count_distinct("itemid").alias("input_unique_item_count_24h"),
        F.count_distinct("ordercategoryname").alias("input_unique_category_count_24h"),
        F.coalesce(F.sum("ml"), F.lit(0.0)).alias("input_total_volume_ml_24h"),
    ]
    pivots = [
        ("category", lambda s: _count_of("category_slug", s).alias(f"input_category_{s}_count_24h")),
        ("item", lambda s: _sum_of("item_slug", s, "ml").alias(f"input_item_volume_ml_{s}_total_24h")),
    ]
    levels = [Level("category", "category_slug", "n", top_categories),
              Level("item", "item_slug", "volume_rows", top_items)]
    return BlockPlan("input", pre, levels, _finisher("input", pre, fixed, pivots))


# ---------------------------------------------------------------------------
# Outputs: drains and urine.
# ---------------------------------------------------------------------------

OUTPUT_COLUMNS = STAY_KEYS + ["charttime", "itemid", "value", "valueuom"]


def output_plan(
    outputs: DataFrame, stays: DataFrame, dictionary: DataFrame | None,
    top_items: int = 12, normalize_urine_units: bool = False,
) -> BlockPlan:
    """Output features. Urine volume sums raw values of any unit by default
    (1 L adds 1), matching the established feature; ``normalize_urine_units``
    converts litres first."""
    events = attach_item_labels(window_join(outputs, stays, STAY_KEYS, "charttime"), dictionary)
    ml = F.when(F.col("value").isNotNull(), volume_ml("value", "valueuom"))
    urine_value = ml if normalize_urine_units else F.col("value")
    urine = F.when(is_urine("item_label", "item_category"), urine_value)
    pre = events.groupBy("stay_id", "itemid", slug("item_label").alias("item_slug")).agg(
        F.count(F.lit(1)).alias("n"), F.count(ml).alias("volume_rows"), F.sum(ml).alias("ml"),
        F.sum(urine).alias("urine"),
    )
    fixed = [
        F.sum("n").alias("output_event_count_24h"),
        F.count_distinct("itemid").alias("output_unique_item_count_24h"),
        F.coalesce(F.sum("ml"), F.lit(0.0)).alias("output_total_volume_ml_24h"),
        F.coalesce(F.sum("urine"), F.lit(0.0)).alias("output_urine_volume_ml_24h"),
    ]
    pivots = [("item", lambda s: _sum_of("item_slug", s, "ml").alias(f"output_item_volume_ml_{s}_total_24h"))]
    levels = [Level("item", "item_slug", "volume_rows", top_items)]
    return BlockPlan("output", pre, levels, _finisher("output", pre, fixed, pivots))


# ---------------------------------------------------------------------------
# Procedures.
# ---------------------------------------------------------------------------

PROCEDURE_COLUMNS = STAY_KEYS + ["starttime", "itemid", "ordercategoryname"]


def procedure_plan(
    procedures: DataFrame, stays: DataFrame, dictionary: DataFrame | None,
    top_categories: int = 10, top_items: int = 12,
) -> BlockPlan:
    events = attach_item_labels(window_join(procedures, stays, STAY_KEYS, "starttime"), dictionary)
    pre = events.groupBy(
        "stay_id", "itemid", "ordercategoryname",
        slug("ordercategoryname").alias("category_slug"), slug("item_label").alias("item_slug"),
    ).agg(F.count(F.lit(1)).alias("n"))
    fixed = [
        F.sum("n").alias("procedure_event_count_24h"),
        F.count_distinct("itemid").alias("procedure_unique_item_count_24h"),
        F.count_distinct("ordercategoryname").alias("procedure_unique_category_count_24h"),
    ]
    pivots = [
        ("category", lambda s: _count_of("category_slug", s).alias(f"procedure_category_{s}_count_24h")),
        ("item", lambda s: _used("item_slug", s).alias(f"procedure_item_{s}_used_24h")),
    ]
    levels = [Level("category", "category_slug", "n", top_categories),
              Level("item", "item_slug", "n", top_items)]
    return BlockPlan("procedure", pre, levels, _finisher("procedure", pre, fixed, pivots))


# ---------------------------------------------------------------------------
# Prescriptions.
# ---------------------------------------------------------------------------

PRESCRIPTION_COLUMNS = ADMISSION_KEYS + ["starttime", "drug", "route"]


def prescription_plan(
    prescriptions: DataFrame, stays: DataFrame, top_categories: int = 12, top_routes: int = 10,
    top_drugs: int = 15,
) -> BlockPlan:
    orders = window_join(prescriptions, stays, ADMISSION_KEYS, "starttime")
    pre = orders.groupBy(
        "stay_id", "drug", "route", medication_category("drug").alias("category"),
        slug("route").alias("route_slug"), slug("drug").alias("drug_slug"),
    ).agg(F.count(F.lit(1)).alias("n")).withColumn("category_slug", slug("category"))
    fixed = [
        F.sum("n").alias("prescription_order_count_24h"),
        F.count_distinct("drug").alias("prescription_unique_drug_count_24h"),
        F.count_distinct("route").alias("prescription_unique_route_count_24h"),
        F.count_distinct("category").alias("prescription_unique_category_count_24h"),
    ]
    pivots = [
        ("category", lambda s: _count_of("category_slug", s).alias(f"prescription_category_{s}_count_24h")),
        ("route", lambda s: _count_of("route_slug", s).alias(f"prescription_route_{s}_count_24h")),
        ("drug", lambda s: _used("drug_slug", s).alias(f"prescription_drug_{s}_used_24h")),
    ]
    levels = [Level("category", "category_slug", "n", top_categories),
              Level("route", "route_slug", "n", top_routes),
              Level("drug", "drug_slug", "n", top_drugs)]
    return BlockPlan("prescription", pre, levels, _finisher("prescription", pre, fixed, pivots))


# ---------------------------------------------------------------------------
# Radiology notes.
# ---------------------------------------------------------------------------

RADIOLOGY_COLUMNS = ADMISSION_KEYS + ["charttime", "note_type", "text"]
NOTE_FLAGS = (
    "has_impression", "mentions_cxr", "mentions_line_or_tube", "mentions_effusion",
    "mentions_pneumonia_or_opacity",
)


def radiology_plan(
    notes: DataFrame, stays: DataFrame, top_modalities: int = 6, top_regions: int = 8,
) -> BlockPlan:
    tagged = note_tags(window_join(notes, stays, ADMISSION_KEYS, "charttime"))
    pre = tagged.groupBy("stay_id", "note_type", "modality", "body_region").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(f).alias(f) for f in NOTE_FLAGS]
    )
    fixed = [
        F.sum("n").alias("radiology_note_count_24h"),
        F.count_distinct("note_type").alias("radiology_unique_note_type_count_24h"),
        *[F.max(f).alias(f"radiology_{f}_24h") for f in NOTE_FLAGS],
    ]
    pivots = [
        ("modality", lambda s: _count_of("modality", s).alias(f"radiology_modality_{s}_count_24h")),
        ("body_region", lambda s: _count_of("body_region", s).alias(f"radiology_body_region_{s}_count_24h")),
    ]
    levels = [Level("modality", "modality", "n", top_modalities),
              Level("body_region", "body_region", "n", top_regions)]
    return BlockPlan("radiology", pre, levels, _finisher("radiology", pre, fixed, pivots))


def input_block(inputs, stays, dictionary, vocabulary=None, **kw) -> FeatureBlock:
    return build_block(input_plan(inputs, stays, dictionary, **kw), vocabulary)


def output_block(outputs, stays, dictionary, vocabulary=None, **kw) -> FeatureBlock:
    return build_block(output_plan(outputs, stays, dictionary, **kw), vocabulary)


def procedure_block(procedures, stays, dictionary, vocabulary=None, **kw) -> FeatureBlock:
    return build_block(procedure_plan(procedures, stays, dictionary, **kw), vocabulary)


def prescription_block(prescriptions, stays, vocabulary=None, **kw) -> FeatureBlock:
    return build_block(prescription_plan(prescriptions, stays, **kw), vocabulary)


def radiology_block(notes, stays, vocabulary=None, **kw) -> FeatureBlock:
    return build_block(radiology_plan(notes, stays, **kw), vocabulary)


# ---------------------------------------------------------------------------
# Jobs over a raw folder.
# ---------------------------------------------------------------------------


def _stays(spark: SparkSession, root: str) -> DataFrame:
    return labelled_stays(read_stays(spark, root))


def _d_items(spark: SparkSession, root: str) -> DataFrame | None:
    return read_optional(spark, root, "d_items")


def input_features(spark: SparkSession, root: str) -> DataFrame:
    stays = _stays(spark, root)
    block = input_block(read_table(spark, root, "inputevents", INPUT_COLUMNS), stays,
                        dictionary_for(_d_items(spark, root), "inputevents"))
    return long_features(stays, block)


def output_features(spark: SparkSession, root: str) -> DataFrame:
    stays = _stays(spark, root)
    block = output_block(read_table(spark, root, "outputevents", OUTPUT_COLUMNS), stays,
                         dictionary_for(_d_items(spark, root), "outputevents"))
    return long_features(stays, block)


def procedure_features(spark: SparkSession, root: str) -> DataFrame:
    stays = _stays(spark, root)
    block = procedure_block(read_table(spark, root, "procedureevents", PROCEDURE_COLUMNS), stays,
                            dictionary_for(_d_items(spark, root), "procedureevents"))
    return long_features(stays, block)


def prescription_features(spark: SparkSession, root: str) -> DataFrame:
    stays = _stays(spark, root)
    block = prescription_block(read_table(spark, root, "prescriptions", PRESCRIPTION_COLUMNS), stays)
    return long_features(stays, block)


def radiology_features(spark: SparkSession, root: str) -> DataFrame:
    stays = _stays(spark, root)
    block = radiology_block(read_table(spark, root, "radiology", RADIOLOGY_COLUMNS), stays)
    return long_features(stays, block)


# The five fixed event counts, per source: (table, keys, time column, feature name).
EVENT_COUNT_SOURCES = (
    ("inputevents", STAY_KEYS, "starttime", "input_event_count_24h"),
    ("outputevents", STAY_KEYS, "charttime", "output_event_count_24h"),
    ("procedureevents", STAY_KEYS, "starttime", "procedure_event_count_24h"),
    ("prescriptions", ADMISSION_KEYS, "starttime", "prescription_order_count_24h"),
    ("radiology", ADMISSION_KEYS, "charttime", "radiology_note_count_24h"),
)
EVENT_COUNT_FEATURES = [s[3] for s in EVENT_COUNT_SOURCES]


def event_counts(
    stays: DataFrame, sources: dict[str, DataFrame], fill: bool = True
) -> DataFrame:
    """Per stay, the first-day row counts of the order and note sources.

    ``sources`` maps table names to event DataFrames (absent tables count 0).
    With ``fill`` every stay gets a row; otherwise only stays with events.
    """
    counts = None
    for table, keys, time_col, name in EVENT_COUNT_SOURCES:
        events = sources.get(table)
        if events is None:
            continue
        per_stay = window_join(events.select(*keys, time_col), stays, keys, time_col, keep_anchor=False)
        per_stay = per_stay.groupBy("stay_id").agg(F.count(F.lit(1)).alias(name))
        counts = per_stay if counts is None else counts.join(per_stay, on="stay_id", how="full")
    base = stays.select("stay_id") if fill or counts is None else counts.select("stay_id")
    if counts is not None:
        base = base.join(counts, on="stay_id", how="left")
    cols = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) if n in base.columns
            else F.lit(0).cast("bigint").alias(n) for n in EVENT_COUNT_FEATURES]
    return base.select("stay_id", *cols)


def read_event_count_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    out = {}
    for table, keys, time_col, _ in EVENT_COUNT_SOURCES:
        df = read_optional(spark, root, table, list(keys) + [time_col])
        if df is not None:
            out[table] = df
    return out


def stay_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled stay, the five fixed first-day event counts."""
    return event_counts(_stays(spark, root), read_event_count_sources(spark, root))


def _count_sql(table, keys, time_col, name) -> str:
    on = " AND ".join(f"e.{k} = s.{k}" for k in keys)
    return (f"(SELECT s.stay_id, count(*) AS {name} FROM {table} e JOIN s ON {on} "
            f"WHERE e.{time_col} >= s.intime AND e.{time_col} <= s.intime + INTERVAL 24 HOUR "
            f"GROUP BY s.stay_id)")


STAY_EVENT_SUMMARY_SQL = (
    "WITH s AS (SELECT * FROM icustays WHERE los IS NOT NULL AND NOT isnan(los) AND los >= 0)\n"
    "SELECT s.stay_id, "
    + ", ".join(f"coalesce(t{i}.{src[3]}, 0)::BIGINT AS {src[3]}" for i, src in enumerate(EVENT_COUNT_SOURCES))
    + " FROM s "
    + " ".join(f"LEFT JOIN {_count_sql(*src)} t{i} ON s.stay_id = t{i}.stay_id"
               for i, src in enumerate(EVENT_COUNT_SOURCES))
)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the long block outputs.
# ---------------------------------------------------------------------------


def _block_sql(events: str, fixed: list[tuple[str, str]], levels: list[tuple[str, str, int, str, str, str]]) -> str:
    """Long ``(stay_id, feature, value)`` SQL for a block.

    ``events``: in-window events with a ``stay_id``; ``fixed``: (feature,
    aggregate) pairs; ``levels``: (level expression, ranking weight, N, name
    head, name tail, value aggregate) per pivoted vocabulary.
    """
    ctes = ["s AS (SELECT * FROM icustays WHERE los IS NOT NULL AND NOT isnan(los) AND los >= 0)",
            f"e AS ({events})"]
    cols = ", ".join(f"({agg})::DOUBLE AS \"{name}\"" for name, agg in fixed)
    ctes.append(f"fx AS (SELECT stay_id, {cols} FROM e GROUP BY stay_id)")
    values = ["SELECT stay_id, feature, value FROM (UNPIVOT fx ON COLUMNS(* EXCLUDE stay_id) "
              "INTO NAME feature VALUE value)"]
    names = ["SELECT unnest([" + ", ".join(f"'{n}'" for n, _ in fixed) + "]) AS feature"]
    for i, (expr, weight, n, head, tail, value) in enumerate(levels):
        ctes.append(
            f"r{i} AS (SELECT lvl FROM (SELECT {expr} AS lvl, sum({weight}) AS n FROM e GROUP BY 1) "
            f"WHERE n > 0 ORDER BY n DESC, lvl LIMIT {n})")
        feature = f"'{head}_' || r{i}.lvl || '_{tail}'"
        values.append(f"SELECT e.stay_id, {feature} AS feature, ({value})::DOUBLE AS value "
                      f"FROM e JOIN r{i} ON {expr} = r{i}.lvl GROUP BY e.stay_id, r{i}.lvl")
        names.append(f"SELECT {feature} AS feature FROM r{i}")
    return (
        "WITH " + ",\n".join(ctes) + "\n"
        "SELECT s.stay_id, f.feature, coalesce(v.value, 0)::DOUBLE AS value\n"
        "FROM s CROSS JOIN (" + " UNION ALL ".join(names) + ") f\n"
        "LEFT JOIN (" + " UNION ALL ".join(values) + ") v ON v.stay_id = s.stay_id AND v.feature = f.feature"
    )


def _labelled_events_sql(table: str, keys: list[str], time_col: str, cols: str, linksto: str | None) -> str:
    from staylens.plans.items import ITEM_DICTIONARY_SQL

    on = " AND ".join(f"x.{k} = s.{k}" for k in keys)
    window = f"x.{time_col} >= s.intime AND x.{time_col} <= s.intime + INTERVAL 24 HOUR"
    if linksto is None:
        return f"SELECT s.stay_id, {cols} FROM {table} x JOIN s ON {on} WHERE {window}"
    return (
        f"SELECT s.stay_id, {cols}, coalesce(d.label, CAST(x.itemid AS VARCHAR)) AS item_label, "
        f"coalesce(d.category, 'unknown') AS item_category FROM {table} x JOIN s ON {on} "
        f"LEFT JOIN (SELECT * FROM ({ITEM_DICTIONARY_SQL}) WHERE linksto = '{linksto}') d ON x.itemid = d.itemid "
        f"WHERE {window}"
    )


def _slug(expr: str) -> str:
    from staylens.plans.items import slug_sql

    return slug_sql(expr)


def _ml(amount: str, unit: str) -> str:
    return (f"CASE WHEN {amount} IS NOT NULL AND lower({unit}) = 'l' THEN {amount} * 1000 "
            f"WHEN {amount} IS NOT NULL AND lower({unit}) = 'ml' THEN {amount} END")


INPUT_FEATURES_SQL = _block_sql(
    _labelled_events_sql("inputevents", STAY_KEYS, "starttime",
                         f"x.itemid, x.ordercategoryname, {_ml('x.amount', 'x.amountuom')} AS ml", "inputevents"),
    [("input_event_count_24h", "count(*)"), ("input_unique_item_count_24h", "count(DISTINCT itemid)"),
     ("input_unique_category_count_24h", "count(DISTINCT ordercategoryname)"),
     ("input_total_volume_ml_24h", "coalesce(sum(ml), 0)")],
    [(_slug("e.ordercategoryname"), "1", 12, "input_category", "count_24h", "count(*)"),
     (_slug("e.item_label"), "(ml IS NOT NULL)::INT", 12, "input_item_volume_ml", "total_24h",
      "coalesce(sum(ml), 0)")],
)

OUTPUT_FEATURES_SQL = _block_sql(
    _labelled_events_sql("outputevents", STAY_KEYS, "charttime",
                         f"x.itemid, x.value, {_ml('x.value', 'x.valueuom')} AS ml", "outputevents"),
    [("output_event_count_24h", "count(*)"), ("output_unique_item_count_24h", "count(DISTINCT itemid)"),
     ("output_total_volume_ml_24h", "coalesce(sum(ml), 0)"),
     ("output_urine_volume_ml_24h",
      "coalesce(sum(value) FILTER (WHERE lower(item_label) LIKE '%urine%' OR lower(item_label) LIKE '%foley%' "
      "OR lower(item_label) LIKE '%void%' OR lower(item_category) LIKE '%urine%'), 0)")],
    [(_slug("e.item_label"), "(ml IS NOT NULL)::INT", 12, "output_item_volume_ml", "total_24h",
      "coalesce(sum(ml), 0)")],
)

PROCEDURE_FEATURES_SQL = _block_sql(
    _labelled_events_sql("procedureevents", STAY_KEYS, "starttime", "x.itemid, x.ordercategoryname",
                         "procedureevents"),
    [("procedure_event_count_24h", "count(*)"), ("procedure_unique_item_count_24h", "count(DISTINCT itemid)"),
     ("procedure_unique_category_count_24h", "count(DISTINCT ordercategoryname)")],
    [(_slug("e.ordercategoryname"), "1", 10, "procedure_category", "count_24h", "count(*)"),
     (_slug("e.item_label"), "1", 12, "procedure_item", "used_24h", "1")],
)


def _medication_case(expr: str) -> str:
    from staylens.functions.text import MEDICATION_RULES

    parts = [f"WHEN {' OR '.join(f'contains(lower({expr}), {chr(39)}{k}{chr(39)})' for k in kws)} THEN '{name}'"
             for name, kws in MEDICATION_RULES]
    return f"CASE {' '.join(parts)} ELSE 'other' END"


PRESCRIPTION_FEATURES_SQL = _block_sql(
    _labelled_events_sql("prescriptions", ADMISSION_KEYS, "starttime",
                         f"x.drug, x.route, {_medication_case('x.drug')} AS category", None),
    [("prescription_order_count_24h", "count(*)"), ("prescription_unique_drug_count_24h", "count(DISTINCT drug)"),
     ("prescription_unique_route_count_24h", "count(DISTINCT route)"),
     ("prescription_unique_category_count_24h", "count(DISTINCT category)")],
    [(_slug("e.category"), "1", 12, "prescription_category", "count_24h", "count(*)"),
     (_slug("e.route"), "1", 10, "prescription_route", "count_24h", "count(*)"),
     (_slug("e.drug"), "1", 15, "prescription_drug", "used_24h", "1")],
)


def _radiology_events() -> str:
    from staylens.plans.items import RADIOLOGY_NOTE_TAGS_SQL

    tags = RADIOLOGY_NOTE_TAGS_SQL.replace("FROM radiology", "FROM radiology x JOIN s ON x.subject_id = s.subject_id "
                                           "AND x.hadm_id = s.hadm_id WHERE x.charttime >= s.intime AND "
                                           "x.charttime <= s.intime + INTERVAL 24 HOUR")
    return tags.replace("SELECT note_id,", "SELECT s.stay_id, x.note_type, note_id,", 1)


RADIOLOGY_FEATURES_SQL = _block_sql(
    _radiology_events(),
    [("radiology_note_count_24h", "count(*)"),
     ("radiology_unique_note_type_count_24h", "count(DISTINCT note_type)"),
     *[(f"radiology_{f}_24h", f"max({f})") for f in NOTE_FLAGS]],
    [("e.modality", "1", 6, "radiology_modality", "count_24h", "count(*)"),
     ("e.body_region", "1", 8, "radiology_body_region", "count_24h", "count(*)")],
)
