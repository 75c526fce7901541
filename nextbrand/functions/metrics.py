"""Evaluation aggregates: confusion counts, classification metrics, ROC-AUC, log loss.

All metrics are grouped aggregates (optionally per split, country or boosting
round), computed where the data lives; only one row per group reaches the
caller. The positive class is 1.

Exact ROC-AUC counts, for every positive/negative pair, whether the positive
scores higher (a tie counts one half). Per distinct score it needs the number
of negatives with a lower score, a running total over the score order. That
total is computed in two levels so no group is ranked in a single task:
scores are mapped by a monotone function into up to 65,536 ordered buckets,
bucket totals (a small table) are prefix-summed, and the row-level window runs
only inside a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbrand.functions.ranking import running_totals_in_buckets

# Ordered buckets for the exact AUC's running totals.
AUC_BUCKETS = 1 << 16
# Log loss takes no probability as closer to 0 or 1 than this.
LEAST_PROBABILITY = 1e-15


def _div(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "target", prediction: str = "prediction", groups: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn of hard predictions against labels, per group."""
    groups = groups or []
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def metrics_from_counts(counts: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """accuracy, precision, recall and F1 of class 1; each 0 when its denominator is 0."""
    groups = groups or []
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        *groups,
        _div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"),
        _div(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def hard_label_auc_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """(TPR + TNR) / 2, the ROC-AUC of 0/1 predictions; NULL with one class only."""
    pos, neg = tp + fn, tn + fp
    return F.when((pos > 0) & (neg > 0), (tp / pos + tn / neg) / 2.0)


def monotone_bucket(score: Column, buckets: int) -> Column:
    """Non-decreasing map of any double to 0..buckets-1 (atan squashes the whole line)."""
    unit = F.atan(score) / F.lit(math.pi) + F.lit(0.5)
    return F.least(F.floor(unit * F.lit(buckets)).cast("long"), F.lit(buckets - 1))


def exact_auc(
    df: DataFrame,
    label: str = "target",
    score: str = "score",
    groups: list[str] | None = None,
    buckets: int = AUC_BUCKETS,
    threshold: float | None = None,
) -> DataFrame:
    """positives, negatives and exact ROC-AUC (ties half) per group; AUC NULL with one class.

    With ``threshold``, also tp, fp, fn, tn of the predictions ``score > threshold``,
    from the same aggregation. Rows with a NULL label or score are ignored.
    """
    groups = groups or []
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = rows.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    ).withColumn("_b", monotone_bucket(F.col(score), buckets))
    per_bucket = per_score.groupBy(*groups, "_b").agg(F.sum("_neg").alias("_bneg"))
    earlier_buckets = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "_b", F.coalesce(F.sum("_bneg").over(earlier_buckets), F.lit(0)).alias("_off"))
    earlier_scores = Window.partitionBy(*groups, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = per_score.join(offsets, [*groups, "_b"], "inner").withColumn(
        "_below", F.col("_off") + F.coalesce(F.sum("_neg").over(earlier_scores), F.lit(0))
    )
    extra = []
    if threshold is not None:
        above = F.col(score) > F.lit(threshold)
        extra = [
            F.sum(F.when(above, F.col("_pos")).otherwise(0)).alias("tp"),
            F.sum(F.when(above, F.col("_neg")).otherwise(0)).alias("fp"),
            F.sum(F.when(above, 0).otherwise(F.col("_pos"))).alias("fn"),
            F.sum(F.when(above, 0).otherwise(F.col("_neg"))).alias("tn"),
        ]
    agg = below.groupBy(*groups).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_wins"),
        *extra,
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *groups,
        "positives",
        "negatives",
        F.when(pairs > 0, F.col("_wins") / pairs).alias("roc_auc"),
        *[c for c in ("tp", "fp", "fn", "tn") if threshold is not None],
    )


def exact_percentiles(df: DataFrame, groups: list[str], value: str, percents: list[float], buckets: int = AUC_BUCKETS) -> DataFrame:
    """(groups..., rows, p<percent>...): the smallest value that at least so many percent of the group's rows don't exceed.

    Equal values are counted first, then ranked in two levels like the scores of ``exact_auc``, so
    a huge group is spread over many tasks. Rows with a NULL value are ignored.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*groups).agg(F.sum("_n").alias("rows"))
    with_bucket = counts.withColumn("_bucket", monotone_bucket(F.col(value), buckets))
    ranked = running_totals_in_buckets(with_bucket, groups, [F.col(value)], {"_below": F.col("_n")}).join(sizes, groups)
    reached = (F.col("_below") + F.col("_n")) * 100
    return ranked.groupBy(*groups).agg(
        F.first("rows").alias("rows"), *[F.min(F.when(reached >= F.col("rows") * p, F.col(value))).alias(f"p{p}") for p in percents]
    )


def binned_auc(
    df: DataFrame,
    label: str = "target",
    score: str = "score",
    groups: list[str] | None = None,
    bins: int = 1000,
) -> DataFrame:
    """Approximate ROC-AUC from scores grouped into at most ``bins`` bins of about equally many rows.

    Bins are cut at approximate quantiles of the group's scores, so scores that crowd a small
    range are told apart as well. Pairs inside one bin count one half, so the result is off by at
    most half the share of pairs that share a bin. The counts of both classes are exact.
    """
    groups = groups or []
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    counts = rows.groupBy(*groups, score).agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    levels = [i / bins for i in range(1, bins)]
    cuts = rows.groupBy(*groups).agg(F.array_distinct(F.percentile_approx(score, levels, 10 * bins)).alias("_cuts"))
    # One row per group; without groups the row joins by a constant.
    keys = groups or ["_all"]
    if not groups:
        counts, cuts = counts.withColumn("_all", F.lit(0)), cuts.withColumn("_all", F.lit(0))
    place = F.size(F.filter("_cuts", lambda c: c < F.col(score)))
    per_bin = counts.join(cuts, keys).groupBy(*keys, place.alias("_bin")).agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = per_bin.withColumn("_below", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)))
    agg = with_below.groupBy(*groups).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*groups, "positives", "negatives", F.when(pairs > 0, F.col("_wins") / pairs).alias("roc_auc"))


def row_log_loss(label: Column, p: Column, eps: float = LEAST_PROBABILITY) -> Column:
    """-ln(p) for class 1, -ln(1-p) for class 0, with p clipped to [eps, 1-eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return F.when(label == 1, -F.log(q)).otherwise(-F.log(1.0 - q))


def sqrt_class_weights(df: DataFrame, label: str = "target", groups: list[str] | None = None) -> DataFrame:
    """(groups..., label, rows, weight) with weight = sqrt(largest class rows / rows)."""
    groups = groups or []
    counts = df.groupBy(*groups, label).agg(F.count(F.lit(1)).alias("rows"))
    top = Window.partitionBy(*groups)
    return counts.withColumn("weight", F.sqrt(F.max("rows").over(top) / F.col("rows")))


def weighted_log_loss(
    df: DataFrame, label: str = "target", score: str = "score", groups: list[str] | None = None
) -> DataFrame:
    """Class-weighted log loss (square-root balanced weights of these rows) and plain mean loss."""
    groups = groups or []
    weights = sqrt_class_weights(df, label, groups).select(*groups, label, "weight")
    scored = df.join(F.broadcast(weights) if not groups else weights, [*groups, label], "left")
    loss = row_log_loss(F.col(label), F.col(score))
    return scored.groupBy(*groups).agg(
        (F.sum(F.col("weight") * loss) / F.sum("weight")).alias("log_loss"),
        F.avg(loss).alias("unweighted_log_loss"),
    )
