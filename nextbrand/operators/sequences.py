"""Customer-level folding: purchase counts, chronological lists, labels, training rows.

Purchase order is ``purchased_at`` ascending with NULLs first, then item id.
Lists are built with a two-level aggregation so that one dominant buyer (a
reseller can own a large share of all items) does not sort alone in one task:

1. group by (customer, hour of purchase) and sort each small chunk;
2. group by customer, order the chunks by hour and concatenate them.

Chunks are disjoint, time-ordered ranges, so the concatenation is the full
sorted list. Counting happens inside the same aggregation, and the join to the
customer table runs at customer grain, where every key appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.operators import items as it
from nextbrand.sources.tables import ShopTables

# Width of one sorting chunk of a customer's history, in microseconds (one hour).
CHUNK_MICROS = 3_600_000_000
# Chunk of items without a purchase time: before every real chunk (NULLs first).
NULL_CHUNK = -(2**62)

LIST_COLUMNS = ["brand", "department", "category"]

TRAINING_COLUMNS = [
    "user_id",
    "gender",
    "country",
    "city",
    "age",
    "brand",
    "department",
    "category",
    "target",
]


def known_user_counts(kept_items: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, n_purchases) for customers in the user table with at least one kept item.

    Counts are pre-aggregated per customer before the join, so the join runs at
    customer grain with no skew.
    """
    counts = (
        kept_items.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_purchases"))
    )
    return counts.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def repeat_buyer_items(enriched: DataFrame, counts: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Enriched items of customers with at least ``min_purchases`` kept items, with their count."""
    repeat = counts.where(F.col("n_purchases") >= min_purchases)
    return enriched.join(repeat, "user_id", "inner").select(
        "item_id", "user_id", "brand", "category", "department", "purchased_at", "n_purchases"
    )


def ordered_lists(
    items: DataFrame,
    value_columns: list[str] = LIST_COLUMNS,
    token: str = DEFAULT.missing_token,
) -> DataFrame:
    """Per customer: n_purchases and one list per value column in purchase order.

    ``items`` needs user_id, item_id, purchased_at and the value columns. NULL
    values become ``token`` inside the lists; repeats are kept.
    """
    chunk = F.coalesce(
        F.floor(F.unix_micros(F.col("purchased_at")) / F.lit(CHUNK_MICROS)).cast("long"),
        F.lit(NULL_CHUNK),
    )
    entry = F.struct(
        F.col("purchased_at").alias("t"),
        F.col("item_id").alias("i"),
        *[F.coalesce(F.col(c), F.lit(token)).alias(c) for c in value_columns],
    )
    chunks = (
        items.select("user_id", chunk.alias("chunk"), entry.alias("e"))
        .groupBy("user_id", "chunk")
        .agg(F.sort_array(F.collect_list("e")).alias("part"), F.count(F.lit(1)).alias("n"))
    )
    per_user = chunks.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("chunk", "part"))).alias("chunks"),
        F.sum("n").alias("n_purchases"),
    )
    entries = F.flatten(F.transform("chunks", lambda c: c["part"]))
    out = per_user.select("user_id", "n_purchases", entries.alias("_e"))
    return out.select(
        "user_id",
        "n_purchases",
        *[F.transform("_e", _field(c)).alias(c) for c in value_columns],
        F.element_at("_e", -1)["i"].alias("last_item_id"),
        F.element_at("_e", -1)["t"].alias("last_purchased_at"),
    )


def _field(name: str):
    """Lambda for ``F.transform`` that takes one struct field of each element."""
    return lambda e: e[name]


def drop_last(column: str) -> F.Column:
    """The list without its last element (empty stays empty)."""
    return F.slice(F.col(column), 1, F.greatest(F.size(column) - 1, F.lit(0)))


def last_element(column: str) -> F.Column:
    """Last list element, NULL for an empty list."""
    return F.try_element_at(F.col(column), F.lit(-1))


def known_items(tables: ShopTables, config: Config = DEFAULT) -> DataFrame:
    """Kept items with their product attributes: item_id, user_id, purchased_at, brand, department, category.

    Unknown customers are removed later, at customer grain.
    """
    kept = it.status_filter(tables.order_items.select("id", "user_id", "product_id", "status", "created_at"), config)
    p = it.product_attributes(tables.products).select("_pid", "brand", "department", "category")
    return (
        kept.where(F.col("user_id").isNotNull())
        .join(p, F.col("product_id") == p._pid, "left")
        .select(
            F.col("id").alias("item_id"),
            "user_id",
            F.col("created_at").alias("purchased_at"),
            "brand",
            "department",
            "category",
        )
    )


def customer_histories(tables: ShopTables, config: Config = DEFAULT) -> DataFrame:
    """Full ordered lists of every known customer with a kept item, with their attributes.

    Columns: user_id, n_purchases, brand, department, category (full lists),
    last_item_id, last_purchased_at, gender, country, city (NULL as the token),
    age (double, NULL kept).
    """
    lists = ordered_lists(known_items(tables, config), LIST_COLUMNS, config.missing_token)
    users = tables.users.select(
        F.col("id").alias("user_id"),
        F.coalesce("gender", F.lit(config.missing_token)).alias("gender"),
        F.coalesce("country", F.lit(config.missing_token)).alias("country"),
        F.coalesce("city", F.lit(config.missing_token)).alias("city"),
        F.col("age").cast("double").alias("age"),
    )
    return lists.join(users, "user_id", "inner")


def mark_targets(df: DataFrame, brand: str, target_brands: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether column ``brand`` exactly equals a target brand, false for NULL.

    It is a join, so there may be any number of target brands.
    """
    targets = target_brands.select(F.col("brand").alias("_target")).where(F.col("_target").isNotNull()).distinct()
    marked = df.join(targets, F.col(brand) == F.col("_target"), "left")
    return marked.withColumn(flag, F.col("_target").isNotNull()).drop("_target")


def label_targets(target_brands: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """The target brands that a label can name: the token of a missing brand is never one."""
    return target_brands.where(F.col("brand") != config.missing_token)


def label_and_trim(histories: DataFrame, target_brands: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Training rows from full histories of repeat buyers.

    target: the last brand exactly equals a target brand. Lists lose their last
    element so no feature carries the label.
    """
    repeat = histories.where(F.col("n_purchases") >= config.min_purchases).withColumn("_last", last_element("brand"))
    return mark_targets(repeat, "_last", label_targets(target_brands, config), "_hit").select(
        "user_id",
        "gender",
        "country",
        "city",
        "age",
        *[drop_last(c).alias(c) for c in LIST_COLUMNS],
        F.col("_hit").cast("int").alias("target"),
    )


def training_table(tables: ShopTables, config: Config = DEFAULT) -> DataFrame:
    """Training rows: each repeat buyer's history before their last purchase and its label."""
    return label_and_trim(customer_histories(tables, config), tables.target_brands, config)
