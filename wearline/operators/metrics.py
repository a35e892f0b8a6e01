"""Evaluation of scored rows: confusion counts, class-1 precision, recall and
F1, exact and approximate ROC AUC, the ROC curve and a threshold sweep.

Counts are one pass of partial aggregation. The exact AUC and the ROC curve
need, for each distinct score, the number of positive and negative rows
scoring below it: a running sum over all distinct scores, taken range by range.
The AUC cuts ranges by the scores' leading bits, which needs no look at them first.

Functions with ``by`` evaluate every value of those columns on its own, such as
several models over the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from .running import running

LABEL = "will_fail_within_horizon"
RISK = "failure_risk"
RANGE_BITS = 12


def confusion_counts(
    scored: DataFrame, label: str = LABEL, predicted: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """One row: tn, fp, fn, tp, and ``confusion_matrix`` [[tn, fp], [fn, tp]]."""
    y, p = F.col(label), F.col(predicted)
    counts = scored.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )
    return counts.withColumn(
        "confusion_matrix",
        F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp"))),
    )


def class_one_rates(counts: DataFrame) -> DataFrame:
    """Adds precision, recall and F1 of class 1; 0.0 on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def threshold_sweep(scored: DataFrame, thresholds: list[float], label: str = LABEL, risk: str = RISK) -> DataFrame:
    """Counts and class-1 rates at each threshold, in one pass over the rows."""
    y, r = F.col(label), F.col(risk)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = r >= F.lit(t)
        aggs += [
            F.count_if((y == 1) & hit).alias(f"tp{i}"),
            F.count_if((y == 0) & hit).alias(f"fp{i}"),
            F.count_if((y == 1) & ~hit).alias(f"fn{i}"),
            F.count_if((y == 0) & ~hit).alias(f"tn{i}"),
        ]
    wide = scored.agg(*aggs)
    points = F.array(
        *[
            F.struct(
                F.lit(t).cast("double").alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
                F.col(f"tn{i}").alias("tn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return class_one_rates(wide.select(F.inline(points))).select(
        "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def score_classes(scored: DataFrame, label: str = LABEL, risk: str = RISK, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score with its positive and negative row counts."""
    y = F.col(label)
    return scored.groupBy(*by, F.col(risk).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def rows_below(classes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``pos_below`` and ``neg_below``: rows with a strictly lower score."""
    upto = running(classes, F.sum, ["pos", "neg"], ["score"], by)
    return upto.select(*classes.columns, *[(F.col(f"upto_{c}") - F.col(c)).alias(f"{c}_below") for c in ("pos", "neg")])


def exact_auc(below: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row: roc_auc (ties count half; NULL if a class is empty),
    positives and negatives."""
    return _auc(below, F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0), by)


def _auc(classes: DataFrame, wins: Column, by: Sequence[str]) -> DataFrame:
    """``wins`` counts the pairs in which a row's positives score higher."""
    totals = classes.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("_wins")
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return totals.select(
        *by,
        F.when((p > 0) & (n > 0), F.col("_wins") / (p.cast("double") * n.cast("double"))).alias("roc_auc"),
        p.cast("bigint").alias("positives"),
        n.cast("bigint").alias("negatives"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The exact ROC AUC of scored rows, as ``exact_auc``.

    Scores are dealt into ranges by their leading bits, so only scores of one
    range are sorted together. Ranges are few, and their totals give the rows
    that score below each.
    """
    # Adding and taking off a multiple rounds a score to its first RANGE_BITS bits.
    lifted = F.col("score") * F.lit(2.0 ** (53 - RANGE_BITS) + 1)
    classes = score_classes(scored, by=by).withColumn("range", lifted - (lifted - F.col("score")))
    lower = Window.partitionBy(*by, "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    inside = classes.withColumn("neg_below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    wins = F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0))
    ranges = inside.groupBy(*by, "range").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), wins.alias("inside"))
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.withColumn("neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    return _auc(below, F.col("inside") + F.col("pos").cast("double") * F.col("neg_below"), by)


def roc_points(below: DataFrame, positives: int, negatives: int) -> DataFrame:
    """One point per distinct score t: the rates of rows scoring at least t."""
    if positives == 0 or negatives == 0:
        raise ValueError("ROC curve needs both classes")
    return below.select(
        F.col("score").alias("threshold"),
        ((F.lit(positives) - F.col("pos_below")) / F.lit(float(positives))).alias("tpr"),
        ((F.lit(negatives) - F.col("neg_below")) / F.lit(float(negatives))).alias("fpr"),
    )


def approx_auc(scored: DataFrame, bins: int = 4000, label: str = LABEL, risk: str = RISK) -> DataFrame:
    """ROC AUC from score ranges of about equal row count.

    Rows are cut at approximate quantiles into ``bins`` ranges and counted
    per range in one pass; pairs inside one range count half. The error is at
    most the share of positive-negative pairs that fall in a common range,
    about ``n^2 / (bins * P * N)`` / 2 for n rows.
    """
    cuts = sorted(set(scored.approxQuantile(risk, [i / bins for i in range(1, bins)], 1.0 / (4 * bins))))
    splits = [float("-inf")] + ([c for c in cuts if c == c] or [0.5]) + [float("inf")]
    y = F.col(label)
    per_range = (
        Bucketizer(splits=splits, inputCol=risk, outputCol="_range", handleInvalid="keep")
        .transform(scored.select(risk, label))
        .groupBy("_range")
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_range.withColumn("neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    return exact_auc(ranked.withColumnRenamed("_range", "score")).select(
        F.col("roc_auc").alias("roc_auc_estimate"), "positives", "negatives"
    )
