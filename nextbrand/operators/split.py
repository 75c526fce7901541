"""Reproducible stratified splits of the training table.

Exact split: each class gets a quota of held-out rows by largest remainder, and
rows are taken in the order of a seeded digest of the customer id. The quota
arithmetic needs only the per-class row counts (one small aggregate); the
ranking is spread over digest buckets, so no class lands in a single task. The
result depends only on the seed and the ids, never on partitioning.

Approximate split: one seeded hash draw per row, no shuffle at all.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.functions.ranking import bucketed_rank, seeded_digest


def largest_remainder(total: int, weights: dict[int, int]) -> dict[int, int]:
    """Share ``total`` units between classes in proportion to ``weights``.

    Each class first gets floor(total * w / W); leftover units go one each to
    the largest remainders, ties to the lower class label. Integer arithmetic.
    """
    whole = sum(weights.values())
    if whole == 0:
        return {c: 0 for c in weights}
    base = {c: total * w // whole for c, w in weights.items()}
    remainder = {c: total * w % whole for c, w in weights.items()}
    left = total - sum(base.values())
    for c in sorted(weights, key=lambda c: (-remainder[c], c))[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class of a 0/1 label."""
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def _ceil_share(n: int, fraction: float) -> int:
    """ceil(n * fraction) in exact rational arithmetic (0.2 is read as 1/5)."""
    f = Fraction(fraction).limit_denominator(1_000_000)
    return -(-n * f.numerator // f.denominator)


def quotas(counts: dict[int, int], config: Config = DEFAULT) -> tuple[dict[int, int], dict[int, int]]:
    """Per-class held-out and test quotas: H = ceil(f*N), T = ceil(g*H), both by largest remainder."""
    n = sum(counts.values())
    held = _ceil_share(n, config.holdout_fraction)
    held_c = largest_remainder(held, counts)
    test_c = largest_remainder(_ceil_share(held, config.test_fraction_of_holdout), held_c)
    return held_c, test_c


def _quota_table(df: DataFrame, label: str, quota: dict[int, int], name: str) -> DataFrame:
    spark = df.sparkSession
    rows = [(int(c), int(q)) for c, q in quota.items()]
    return spark.createDataFrame(rows, f"{label} int, {name} long")


def ranked_by_digest(df: DataFrame, label: str, key: str, seed: int, config: Config = DEFAULT) -> DataFrame:
    """Rows with ``rank``: position within their class in seeded digest order, then key."""
    with_digest = df.withColumn("_digest", seeded_digest(str(seed), key))
    return bucketed_rank(with_digest, [label], "_digest", key, config.rank_bucket_hex_digits).drop("_digest")


def stratified_holdout(
    df: DataFrame, label: str = "target", key: str = "user_id", config: Config = DEFAULT
) -> DataFrame:
    """Rows of ``df`` with ``part``: 'holdout' for the first H_c rows of each class, else 'rest'."""
    held_c, _ = quotas(class_counts(df, label), config)
    ranked = ranked_by_digest(df, label, key, config.split_seed, config)
    q = F.broadcast(_quota_table(df, label, held_c, "_held"))
    return (
        ranked.join(q, label, "inner")
        .withColumn("part", F.when(F.col("rank") <= F.col("_held"), "holdout").otherwise("rest"))
        .drop("rank", "_held")
    )


def three_way_split(
    df: DataFrame, label: str = "target", key: str = "user_id", config: Config = DEFAULT
) -> DataFrame:
    """Rows of ``df`` with ``split``: 'test' for ranks up to T_c, 'validation' up to H_c, else 'train'."""
    held_c, test_c = quotas(class_counts(df, label), config)
    ranked = ranked_by_digest(df, label, key, config.split_seed, config)
    spark = df.sparkSession
    q = F.broadcast(
        spark.createDataFrame(
            [(int(c), int(held_c[c]), int(test_c[c])) for c in held_c], f"{label} int, _held long, _test long"
        )
    )
    split = (
        F.when(F.col("rank") <= F.col("_test"), "test")
        .when(F.col("rank") <= F.col("_held"), "validation")
        .otherwise("train")
    )
    return ranked.join(q, label, "inner").withColumn("split", split).drop("rank", "_held", "_test")


def seeded_uniform(key: str, seed: int) -> F.Column:
    """A uniform draw in [0, 1) that depends only on the seed and the key."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def approx_split(df: DataFrame, key: str = "user_id", config: Config = DEFAULT) -> DataFrame:
    """80/10/10 split by one seeded draw per row: no shuffle, sizes only close to target."""
    u = seeded_uniform(key, config.split_seed)
    train_share = 1.0 - config.holdout_fraction
    test_start = train_share + config.holdout_fraction * (1.0 - config.test_fraction_of_holdout)
    split = F.when(u < train_share, "train").when(u < test_start, "validation").otherwise("test")
    return df.withColumn("split", split)
