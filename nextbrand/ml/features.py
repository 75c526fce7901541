"""Model features learned from the training split only.

* List columns (brand, department, category) become 0/1 token presence over a
  dictionary of whole list elements, case kept, learned from training rows.
* Categorical columns (gender, country, city) become smoothed target rates.
  Training rows get an ordered statistic (only rows before them in a seeded
  random order count), so a row's own label never reaches its feature; other
  rows get the whole-training-split statistic, unseen values the prior.
* age is filled with the training median.

Everything is a grouped aggregate or a join on (feature, value) keys, so dictionaries may
have any size; running totals use digest buckets, so a dominant value such as one gender is spread
over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.functions.ranking import bucketed_running_totals, frequency_rank, seeded_digest


def _long_values(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """(keep..., feature, value) with one row per row of ``df`` and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, "_p.feature", "_p.value")


def history_tokens(rows: DataFrame, columns: list[str] = list(DEFAULT.list_features)) -> DataFrame:
    """(user_id, feature, pos, token): one row per list element, pos starting at 1."""
    parts = [
        rows.select("user_id", F.lit(c).alias("feature"), F.posexplode(c).alias("pos", "token")).withColumn(
            "pos", (F.col("pos") + 1).cast("int")
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def _distinct_tokens(rows: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    parts = [
        rows.select(*keep, F.lit(c).alias("feature"), F.explode(F.array_distinct(c)).alias("token")) for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def token_dictionary(train_rows: DataFrame, columns: list[str] = list(DEFAULT.list_features)) -> DataFrame:
    """(feature, token, doc_count, index): index ranks tokens by doc_count desc, then token."""
    counts = (
        _distinct_tokens(train_rows, columns, [])
        .groupBy("feature", "token")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    ranked = frequency_rank(counts, ["feature"], "doc_count", "token")
    return ranked.select("feature", "token", "doc_count", (F.col("rank") - 1).cast("int").alias("index"))


def bag_of_words(rows: DataFrame, dictionary: DataFrame, columns: list[str] = list(DEFAULT.list_features)) -> DataFrame:
    """(user_id, feature, index) for each dictionary token present in a customer's list."""
    present = _distinct_tokens(rows, columns, ["user_id"])
    return present.join(dictionary.select("feature", "token", "index"), ["feature", "token"], "inner").select(
        "user_id", "feature", "index"
    )


def onehot_levels(train_rows: DataFrame, columns: list[str] = list(DEFAULT.categorical_features)) -> DataFrame:
    """(feature, value, rows, index): training values indexed by frequency, then value."""
    counts = _long_values(train_rows, columns, []).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = frequency_rank(counts, ["feature"], "rows", "value")
    return ranked.select("feature", "value", "rows", (F.col("rank") - 1).cast("int").alias("index"))


def training_prior(train_rows: DataFrame) -> DataFrame:
    """One row: prior, the share of training rows with target 1."""
    return train_rows.agg(F.avg(F.col("target").cast("double")).alias("prior"))


def category_target_stats(
    train_rows: DataFrame, prior: float, columns: list[str] = list(DEFAULT.categorical_features), a: float = 1.0
) -> DataFrame:
    """(feature, value, rows, positives, encoded) with encoded = (positives + a*prior) / (rows + a)."""
    stats = (
        _long_values(train_rows, columns, ["target"])
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives"))
    )
    return stats.withColumn("encoded", (F.col("positives") + F.lit(a * prior)) / (F.col("rows") + F.lit(a)))


def ordered_target_stats(
    train_rows: DataFrame,
    prior: float,
    columns: list[str] = list(DEFAULT.categorical_features),
    config: Config = DEFAULT,
) -> DataFrame:
    """(user_id, feature, value, before_rows, before_positives, encoded) for training rows.

    Rows are ordered by the md5 of '<salt>:<user_id>' then user_id; a row's
    encoding uses only earlier rows with the same value.
    """
    a = config.encoding_prior_weight
    long = _long_values(train_rows, columns, ["user_id", "target"]).withColumn(
        "_digest", seeded_digest(config.encoding_salt, "user_id")
    )
    totals = bucketed_running_totals(
        long,
        ["feature", "value"],
        "_digest",
        "user_id",
        {"before_rows": F.lit(1).cast("long"), "before_positives": F.col("target").cast("long")},
        config.rank_bucket_hex_digits,
    )
    return totals.select(
        "user_id",
        "feature",
        "value",
        "before_rows",
        "before_positives",
        ((F.col("before_positives") + F.lit(a * prior)) / (F.col("before_rows") + F.lit(a))).alias("encoded"),
    )


def class_weights(train_rows: DataFrame) -> DataFrame:
    """(target, rows, weight) with weight = sqrt(largest class rows / rows)."""
    counts = train_rows.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("weight", F.sqrt(F.max("rows").over(Window.partitionBy()) / F.col("rows")))


def median_age(train_rows: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """One row: median_age of non-NULL training ages (rank error at most n/accuracy)."""
    return train_rows.agg(F.percentile_approx("age", 0.5, accuracy).cast("double").alias("median_age"))


def age_median_impute(labelled: DataFrame) -> DataFrame:
    """(split, rows, missing, median_age): per-split rows and NULL ages, with the training median."""
    med = median_age(labelled.where(F.col("split") == "train")).first()["median_age"]
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("age").isNull()).alias("missing"),
        F.lit(med).cast("double").alias("median_age"),
    )


def unseen_categories(
    labelled: DataFrame,
    categorical: list[str] = list(DEFAULT.categorical_features),
    lists: list[str] = list(DEFAULT.list_features),
) -> DataFrame:
    """(feature, value, split, rows): values of held-out rows that no training row has.

    Rows are counted per value and split first, so a value that half the customers share
    is three rows by the time values are compared.
    """
    cats = _long_values(labelled, categorical, ["split"])
    toks = _distinct_tokens(labelled, lists, ["split"]).withColumnRenamed("token", "value")
    counts = cats.unionByName(toks).groupBy("feature", "value", "split").agg(F.count(F.lit(1)).alias("rows"))
    by_value = Window.partitionBy("feature", "value")
    seen = F.max(F.col("split") == "train").over(by_value)
    return counts.withColumn("_seen", seen).where(~F.col("_seen")).select("feature", "value", "split", "rows")


def encoded_categories(
    rows: DataFrame, stats: DataFrame, prior: float, columns: list[str] = list(DEFAULT.categorical_features)
) -> DataFrame:
    """(user_id, feature, encoded) from whole-training-split statistics; unseen values get the prior."""
    known = stats.select("feature", "value", "encoded")
    return (
        _long_values(rows, columns, ["user_id"])
        .join(known, ["feature", "value"], "left")
        .select("user_id", "feature", F.coalesce("encoded", F.lit(prior)).alias("encoded"))
    )
