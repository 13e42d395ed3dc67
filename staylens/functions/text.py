"""Text rules as column expressions: slugs, keyword classes, flags, units.

Keyword rules are plain, case-insensitive substring tests applied in order,
the first matching class wins. They are passed as data so another site can
supply its own vocabulary without touching the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KeywordRules = Sequence[tuple[str, Sequence[str]]]

# Medication classes by drug-name keyword, in priority order.
MEDICATION_RULES: KeywordRules = (
    ("antibiotic", ("cef", "cillin", "cycline", "mycin", "penem", "floxacin", "aztreonam",
                    "metronidazole", "vancomycin")),
    ("vasopressor_inotrope", ("norepinephrine", "epinephrine", "phenylephrine", "vasopressin",
                              "dobutamine", "dopamine", "milrinone")),
    ("sedative_analgesic", ("propofol", "fentanyl", "midazolam", "dexmedetomidine",
                            "hydromorphone", "morphine", "lorazepam")),
    ("anticoagulant", ("heparin", "warfarin", "enoxaparin", "apixaban", "rivaroxaban")),
    ("insulin", ("insulin",)),
    ("diuretic", ("furosemide", "bumetanide", "torsemide", "chlorothiazide", "metolazone")),
    ("steroid", ("prednisone", "methylprednisolone", "hydrocortisone", "dexamethasone")),
    ("bronchodilator", ("albuterol", "ipratropium", "tiotropium", "levalbuterol")),
)

# Imaging modality by report keyword, in priority order (spaces and the line feed matter).
MODALITY_RULES: KeywordRules = (
    ("ct", ("ct ", "ct\n", "computed tomography")),
    ("xray", ("xray", "x-ray", "portable chest", "chest (pa", "radiograph")),
    ("ultrasound", ("ultrasound", " us ", "doppler")),
    ("mri", ("mri", "magnetic resonance")),
)

# Body region by report keyword, in priority order.
BODY_REGION_RULES: KeywordRules = (
    ("chest", ("chest", "lung", "pulmonary")),
    ("abdomen_pelvis", ("abdomen", "abdominal", "liver", "gallbladder", "pelvis")),
    ("head", ("head", "brain", "stroke")),
    ("spine", ("spine", "cervical", "thoracic", "lumbar")),
    ("extremity", ("extremity", "knee", "ankle", "foot", "hand", "wrist", "shoulder")),
)

# Finding flags of a radiology note: flag name and the keywords that set it.
NOTE_FLAG_RULES: KeywordRules = (
    ("has_impression", ("impression:",)),
    ("mentions_cxr", ("chest",)),
    ("mentions_line_or_tube", ("line", "tube", "catheter")),
    ("mentions_effusion", ("effusion",)),
    ("mentions_pneumonia_or_opacity", ("pneumonia", "opacity", "consolidation")),
)

# Output items measuring urine: keywords of the item label, and of its category.
URINE_LABEL_KEYWORDS = ("urine", "foley", "void")
URINE_CATEGORY_KEYWORDS = ("urine",)

# Volume units (lower-cased, not trimmed) and their factor to millilitres.
VOLUME_UNIT_FACTORS = {"ml": 1.0, "l": 1000.0}

SLUG_MAX_LENGTH = 60
SLUG_UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug(text: Column | str, max_length: int = SLUG_MAX_LENGTH) -> Column:
    """Normalised key of a label, used to name pivot columns.

    Lower-cases, turns each run of characters that are not Unicode letters or
    digits into one ``_``, strips leading and trailing ``_`` and keeps the first
    ``max_length`` characters. Null or empty text gives ``unknown``.
    """
    lowered = F.lower(_col(text))
    joined = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", "_")
    trimmed = F.regexp_replace(joined, r"^_+|_+$", "")
    cut = F.substring(trimmed, 1, max_length)
    return F.coalesce(F.nullif(cut, F.lit("")), F.lit(SLUG_UNKNOWN))


def contains_any(lowered: Column, keywords: Sequence[str]) -> Column:
    """True if the (already lower-cased) text contains any keyword."""
    test = None
    for keyword in keywords:
        hit = lowered.contains(keyword)
        test = hit if test is None else test | hit
    return test


def keyword_class(text: Column | str, rules: KeywordRules, default: str = "other") -> Column:
    """First class whose keywords occur in the lower-cased text; null gives ``default``."""
    lowered = F.lower(_col(text))
    expr = None
    for name, keywords in rules:
        test = F.coalesce(contains_any(lowered, keywords), F.lit(False))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(default))


def medication_category(drug: Column | str = "drug") -> Column:
    return keyword_class(drug, MEDICATION_RULES)


def note_modality(text: Column | str = "text") -> Column:
    return keyword_class(F.coalesce(_col(text), F.lit("")), MODALITY_RULES)


def note_body_region(text: Column | str = "text") -> Column:
    return keyword_class(F.coalesce(_col(text), F.lit("")), BODY_REGION_RULES)


def note_flags(text: Column | str = "text", rules: KeywordRules = NOTE_FLAG_RULES) -> list[Column]:
    """0/1 finding flags of a note; null text sets none."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return [
        F.when(contains_any(lowered, keywords), 1).otherwise(0).cast("bigint").alias(name)
        for name, keywords in rules
    ]


def is_urine(label: Column | str, category: Column | str) -> Column:
    """True if the item label names urine, a Foley or a void, or its category names urine."""
    by_label = contains_any(F.lower(_col(label)), URINE_LABEL_KEYWORDS)
    by_category = contains_any(F.lower(_col(category)), URINE_CATEGORY_KEYWORDS)
    return F.coalesce(by_label, F.lit(False)) | F.coalesce(by_category, F.lit(False))


def volume_factor(unit: Column | str) -> Column:
    """Millilitres per unit for volume units, null for any other unit.

    The unit is lower-cased but not trimmed, so `` mL`` is not a volume unit.
    """
    lowered = F.lower(_col(unit))
    expr = None
    for name, factor in VOLUME_UNIT_FACTORS.items():
        expr = (F.when(lowered == name, F.lit(factor)) if expr is None
                else expr.when(lowered == name, F.lit(factor)))
    return expr


def volume_ml(amount: Column | str, unit: Column | str) -> Column:
    """Amount in millilitres, null unless the unit is a volume unit."""
    return _col(amount) * volume_factor(unit)
