"""Classification metrics computed as DataFrames over prediction tables.

A predictions table has a truth column ``los_category``, a prediction
``predicted_los_category`` and one probability column per class
(``prob_class_<c>``), plus any grouping columns (by default ``model`` and
``split``). Every metric is computed for all groups in one pass, so a whole
training run (several models, two held-out splits) is evaluated together.

Counting happens per (group, truth, prediction) or per (group, class, score)
with partial aggregation, so the metric tables stay small however many rows
are scored. The exact ROC AUC orders distinct scores with bucketed running
totals (no single-partition window); the approximate AUC uses a fixed number
of score bins, so its state does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.labels import CLASSES, CURRENT_LABELS
from staylens.operators.ordering import totals_before

TRUTH = "los_category"
PREDICTION = "predicted_los_category"
GROUPS = ("model", "split")
SELECTED_MODEL = "icu_los_classifier"

# Display names of the models in review tables.
MODEL_DISPLAY_NAMES = {
    "icu_los_classifier": "HistGradientBoosting",
    "random_forest": "Random Forest",
    "logistic_regression": "Logistic Regression",
    "dummy_most_frequent": "Dummy Majority",
}
# Display names of the headline metrics in review tables.
METRIC_DISPLAY_NAMES = {
    "macro_f1": "Macro F1",
    "weighted_f1": "Weighted F1",
    "balanced_accuracy": "Balanced Accuracy",
    "roc_auc_ovr_macro": "ROC AUC Macro",
}


def prob_col(c: int) -> str:
    return f"prob_class_{c}"


def _safe_div(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_matrix(
    preds: DataFrame, labels: Sequence[int] = CLASSES, group_cols: Sequence[str] = GROUPS
) -> DataFrame:
    """Dense counts per group, actual class and predicted class, zeros included."""
    groups = list(group_cols)
    counts = preds.groupBy(*groups, F.col(TRUTH).alias("actual"), F.col(PREDICTION).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    pairs = F.array(*[F.struct(F.lit(a).cast("bigint").alias("actual"), F.lit(p).cast("bigint").alias("predicted"))
                      for a in labels for p in labels])
    grid = preds.select(*groups).distinct().select(*groups, F.explode(pairs).alias("cell")).select(
        *groups, "cell.actual", "cell.predicted"
    )
    joined = grid.join(counts, on=groups + ["actual", "predicted"], how="left")
    return joined.select(*groups, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _class_counts(confusion: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and class: true positives, predicted total and support."""
    groups = list(group_cols)
    tp = confusion.where(F.col("actual") == F.col("predicted")).select(
        *groups, F.col("actual").alias("class"), F.col("count").alias("tp")
    )
    predicted = confusion.groupBy(*groups, F.col("predicted").alias("class")).agg(F.sum("count").alias("predicted_total"))
    support = confusion.groupBy(*groups, F.col("actual").alias("class")).agg(F.sum("count").alias("support"))
    return tp.join(predicted, on=groups + ["class"]).join(support, on=groups + ["class"])


def _per_class(confusion: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = _class_counts(confusion, group_cols)
    precision = _safe_div(F.col("tp"), F.col("predicted_total"))
    recall = _safe_div(F.col("tp"), F.col("support"))
    with_pr = counts.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select("*", f1.alias("f1"))


def per_class_metrics(confusion: DataFrame, group_cols: Sequence[str] = GROUPS) -> DataFrame:
    """Precision, recall, F1 and support per group and class; 0 where undefined."""
    groups = list(group_cols)
    return _per_class(confusion, groups).select(
        *groups, "class", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def summary_metrics(confusion: DataFrame, group_cols: Sequence[str] = GROUPS) -> DataFrame:
    """Macro F1, support-weighted F1 and balanced accuracy per group.

    Macro F1 averages over classes seen in truth or predictions; balanced
    accuracy averages recall over classes seen in truth.
    """
    groups = list(group_cols)
    pc = _per_class(confusion, groups)
    seen = (F.col("support") > 0) | (F.col("predicted_total") > 0)
    return pc.groupBy(*groups).agg(
        F.avg(F.when(seen, F.col("f1"))).alias("macro_f1"),
        _safe_div(F.sum(F.col("support") * F.col("f1")), F.sum("support")).alias("weighted_f1"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
    )


def classification_report(confusion: DataFrame, group_cols: Sequence[str] = GROUPS) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows per group."""
    groups = list(group_cols)
    pc = _per_class(confusion, groups)
    rows = pc.select(*groups, F.col("class").cast("string").alias("row"), "precision", "recall", "f1",
                     F.col("support").cast("bigint").alias("support"))
    totals = pc.groupBy(*groups).agg(
        F.sum("tp").alias("correct"), F.sum("support").alias("stays"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = _safe_div(F.col("correct"), F.col("stays"))
    stays = F.col("stays").cast("bigint")
    accuracy = totals.select(*groups, F.lit("accuracy").alias("row"), acc.alias("precision"),
                             acc.alias("recall"), acc.alias("f1"), stays.alias("support"))
    macro = totals.select(*groups, F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                          F.col("mr").alias("recall"), F.col("mf").alias("f1"), stays.alias("support"))
    weighted = totals.select(
        *groups, F.lit("weighted avg").alias("row"), _safe_div(F.col("wp"), F.col("stays")).alias("precision"),
        _safe_div(F.col("wr"), F.col("stays")).alias("recall"), _safe_div(F.col("wf"), F.col("stays")).alias("f1"),
        stays.alias("support"))
    return rows.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def _scores_long(preds: DataFrame, labels: Sequence[int], group_cols: Sequence[str]) -> DataFrame:
    """One row per (row, class): the class score and whether the truth is that class."""
    groups = list(group_cols)
    per_class = F.array(*[F.struct(F.lit(c).alias("class"), F.col(prob_col(c)).alias("score")) for c in labels])
    return preds.select(*groups, F.col(TRUTH).alias("truth"), F.explode(per_class).alias("x")).select(
        *groups, "x.class", "x.score", (F.col("truth") == F.col("x.class")).alias("positive")
    )


def _auc_from_counts(counts: DataFrame, groups: list[str], order_col: str, labels: Sequence[int],
                     exact: bool) -> DataFrame:
    """AUC per group and class from (group, class, score-or-bin, pos, neg) counts."""
    if exact:
        ranked = totals_before(counts, [order_col], ["neg"], partition_cols=groups + ["class"])
    else:
        window = Window.partitionBy(*groups, "class").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.select("*", F.coalesce(F.sum("neg").over(window), F.lit(0)).alias("neg_before"))
    per_class = ranked.groupBy(*groups, "class").agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("wins") / (F.col("P") * F.col("N")))
    wide = per_class.groupBy(*groups).agg(
        *[F.max(F.when(F.col("class") == c, auc)).alias(f"auc_class_{c}") for c in labels],
        *[F.max(F.when(F.col("class") == c, F.col("P"))).alias(f"_p{c}") for c in labels],
        F.count_if(~((F.col("P") > 0) & (F.col("N") > 0))).alias("_undefined"),
    )
    defined = (F.col("_undefined") == 0)
    for c in labels:
        defined = defined & F.col(f"auc_class_{c}").isNotNull()
    macro = sum(F.col(f"auc_class_{c}") for c in labels) / len(labels)
    total_p = sum(F.col(f"_p{c}") for c in labels)
    weighted = sum(F.col(f"auc_class_{c}") * F.col(f"_p{c}") for c in labels) / total_p
    return wide.select(
        *groups,
        *[F.when(defined, F.col(f"auc_class_{c}")).alias(f"auc_class_{c}") for c in labels],
        F.when(defined, macro).alias("roc_auc_ovr_macro"),
        F.when(defined, weighted).alias("roc_auc_ovr_weighted"),
    )


def roc_auc_ovr(preds: DataFrame, labels: Sequence[int] = CLASSES, group_cols: Sequence[str] = GROUPS) -> DataFrame:
    """Exact one-vs-rest ROC AUC per class with macro and support-weighted averages.

    For class c, AUC = sum over positives of (negatives scored lower + half
    the negatives scored equal) / (positives x negatives). All values are null
    for a group where any class lacks positives or negatives.
    """
    groups = list(group_cols)
    counts = _scores_long(preds, labels, groups).groupBy(*groups, "class", "score").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")
    )
    return _auc_from_counts(counts, groups, "score", labels, exact=True)


def roc_auc_ovr_binned(
    preds: DataFrame, bins: int = 100_000, labels: Sequence[int] = CLASSES, group_cols: Sequence[str] = GROUPS
) -> DataFrame:
    """Approximate one-vs-rest ROC AUC from scores binned into ``bins`` equal-width bins.

    Scores in one bin count as ties, so the error is bounded by half the share
    of positive-negative pairs that share a bin; its state is at most
    ``bins`` rows per group and class whatever the number of scored rows.
    """
    groups = list(group_cols)
    binned = _scores_long(preds, labels, groups).withColumn(
        "bin", F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy(*groups, "class", "bin").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")
    )
    return _auc_from_counts(counts, groups, "bin", labels, exact=False)


def model_comparison(preds: DataFrame, group_cols: Sequence[str] = GROUPS) -> DataFrame:
    """Five headline metrics per model and split, ranked by split, then macro F1 (descending)."""
    groups = list(group_cols)
    summary = summary_metrics(confusion_matrix(preds, group_cols=groups), groups)
    auc = roc_auc_ovr(preds, group_cols=groups).select(*groups, "roc_auc_ovr_macro", "roc_auc_ovr_weighted")
    joined = summary.join(auc, on=groups, how="left")
    order = Window.orderBy(F.col("split").asc(), F.col("macro_f1").desc(), F.col("model").asc())
    return joined.select(
        F.row_number().over(order).cast("bigint").alias("position"), *groups,
        "macro_f1", "weighted_f1", "balanced_accuracy", "roc_auc_ovr_macro", "roc_auc_ovr_weighted",
    )


def best_model(comparison: DataFrame, selected: str = SELECTED_MODEL) -> DataFrame:
    """Per split, the model with the highest macro F1 (ties to the smaller name)."""
    # The smallest (negated score, name) is the best score with ties to the smaller name.
    ranked = comparison.groupBy("split").agg(
        F.min(F.struct((-F.col("macro_f1")).alias("neg_f1"), F.col("model").alias("model"))).alias("b")
    )
    return ranked.select(
        "split", F.col("b.model").alias("best_model"), (-F.col("b.neg_f1")).alias("macro_f1"),
        (F.col("b.model") == F.lit(selected)).alias("selected_leads"),
    )


def metrics_long(
    comparison: DataFrame, per_class: DataFrame, selected: str = SELECTED_MODEL, split: str = "test"
) -> DataFrame:
    """Test metrics per model and per class of the selected model, with display labels."""
    names = F.create_map(*[x for k, v in MODEL_DISPLAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    metric_names = F.create_map(*[x for k, v in METRIC_DISPLAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    models = comparison.where(F.col("split") == split).select(
        F.coalesce(names[F.col("model")], F.col("model")).alias("subject"),
        *METRIC_DISPLAY_NAMES,
    ).unpivot("subject", list(METRIC_DISPLAY_NAMES), "metric", "score")
    models = models.select(F.lit("model").alias("kind"), "subject", metric_names[F.col("metric")].alias("metric"),
                           "score")
    class_names = F.create_map(*[x for c, lab in enumerate(CURRENT_LABELS) for x in (F.lit(c), F.lit(lab))])
    classes = per_class.where((F.col("model") == selected) & (F.col("split") == split)).select(
        class_names[F.col("class")].alias("subject"), "precision", "recall", "f1"
    ).unpivot("subject", ["precision", "recall", "f1"], "metric", "score")
    classes = classes.select(F.lit("class").alias("kind"), "subject", "metric", "score")
    return models.unionByName(classes)


def prediction_distribution(preds: DataFrame, labels: Sequence[int] = CLASSES) -> DataFrame:
    """Actual against predicted class counts and shares, zero-filled, for one prediction table."""
    counts = preds.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(TRUTH) == c).alias(f"a{c}") for c in labels],
        *[F.count_if(F.col(PREDICTION) == c).alias(f"p{c}") for c in labels],
    )
    per_class = F.array(*[F.struct(F.lit(c).cast("bigint").alias("class"), F.lit(CURRENT_LABELS[c]).alias("label"),
                                   F.col(f"a{c}").alias("actual"), F.col(f"p{c}").alias("predicted"))
                          for c in labels])
    rows = counts.select("rows", F.explode(per_class).alias("x"))
    return rows.select(
        "x.class", "x.label", F.col("x.actual").cast("bigint").alias("actual"),
        F.col("x.predicted").cast("bigint").alias("predicted"),
        _safe_div(F.col("x.actual"), F.col("rows")).alias("actual_share"),
        _safe_div(F.col("x.predicted"), F.col("rows")).alias("predicted_share"),
    )


def errors_first(preds: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` predictions with wrong ones first, then by stay id, numbered from 1."""
    correct = (F.col(PREDICTION) == F.col(TRUTH))
    top = preds.select("stay_id", TRUTH, PREDICTION, correct.alias("correct")).orderBy(
        "correct", "stay_id").limit(n)
    order = Window.orderBy("correct", "stay_id")
    return top.select(F.row_number().over(order).cast("bigint").alias("position"), "stay_id", TRUTH,
                      PREDICTION, "correct")
