"""Exact ranks and running totals within groups, spread over many tasks.

A window partitioned only by a low-cardinality key (a class label, a category
value) puts each group in one task. These helpers split every group into
ordered buckets first: the leading part of the order key (the first digits of a
hex digest, or a count and the first characters of a text) forms buckets whose
order agrees with the order of the whole key.
Per-bucket counts are a small table; their prefix sums give each bucket's
offset, and the row-level window only runs inside one (group, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_digest(salt: str, key: str) -> Column:
    """Lowercase hex md5 of ``'<salt>:<key as decimal text>'``."""
    return F.md5(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")))


def _bucket_offsets(df: DataFrame, groups: list[str], sums: dict[str, Column]) -> DataFrame:
    per_bucket = df.groupBy(*groups, "_bucket").agg(*[v.alias(k) for k, v in sums.items()])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_off_{k}") for k in sums],
    )


def bucketed_rank(
    df: DataFrame,
    groups: list[str],
    digest: str,
    tiebreak: str,
    hex_digits: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1-based row number within ``groups`` ordered by (digest, tiebreak).

    Equal to ``row_number()`` over a window partitioned by ``groups``, but the
    row-level window is partitioned by (groups, first ``hex_digits`` of digest).
    """
    with_bucket = df.withColumn("_bucket", F.substring(F.col(digest), 1, hex_digits))
    return _rank_in_buckets(with_bucket, groups, [F.col(digest), F.col(tiebreak)], rank_col)


def frequency_rank(df: DataFrame, groups: list[str], count: str, value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1-based row number within ``groups`` by ``count`` descending, then ``value``.

    A bucket holds the values with equal counts and equal first two characters, so the many
    rare values of a large dictionary are spread as well. NULL comes before all texts.
    """
    start = F.coalesce(F.substring(F.col(value), 1, 2), F.lit(""))
    with_bucket = df.withColumn("_bucket", F.struct((-F.col(count)).alias("count"), start.alias("start")))
    return _rank_in_buckets(with_bucket, groups, [F.col(value).asc_nulls_first()], rank_col)


def _rank_in_buckets(with_bucket: DataFrame, groups: list[str], order: list[Column], rank_col: str) -> DataFrame:
    """Row numbers within ``groups`` by (_bucket, order), each bucket numbered by itself."""
    offsets = _bucket_offsets(with_bucket, groups, {"n": F.count(F.lit(1))})
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = with_bucket.join(offsets, [*groups, "_bucket"], "inner").withColumn(
        rank_col, (F.col("_off_n") + F.row_number().over(local)).cast("long")
    )
    return ranked.drop("_bucket", "_off_n")


def bucketed_running_totals(
    df: DataFrame,
    groups: list[str],
    digest: str,
    tiebreak: str,
    values: dict[str, Column],
    hex_digits: int = 3,
) -> DataFrame:
    """For each row, totals of ``values`` over earlier rows of its group in (digest, tiebreak) order.

    Adds one column per key of ``values``, holding the sum over strictly earlier
    rows (0 for the first row of a group).
    """
    with_bucket = df.withColumn("_bucket", F.substring(F.col(digest), 1, hex_digits))
    return running_totals_in_buckets(with_bucket, groups, [F.col(digest), F.col(tiebreak)], values)


def running_totals_in_buckets(with_bucket: DataFrame, groups: list[str], order: list[Column], values: dict[str, Column]) -> DataFrame:
    """The same for rows with any ``_bucket`` whose order agrees with ``order``; the column is dropped."""
    for k, v in values.items():
        with_bucket = with_bucket.withColumn(f"_v_{k}", v)
    offsets = _bucket_offsets(with_bucket, groups, {k: F.sum(f"_v_{k}") for k in values})
    before = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = with_bucket.join(offsets, [*groups, "_bucket"], "inner")
    for k in values:
        out = out.withColumn(k, F.col(f"_off_{k}") + F.coalesce(F.sum(f"_v_{k}").over(before), F.lit(0)))
    return out.drop("_bucket", *[f"_v_{k}" for k in values], *[f"_off_{k}" for k in values])
