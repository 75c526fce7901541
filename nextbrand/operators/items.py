"""Item-level extraction: cancelled-item filter, copy removal, enrichment, NULL fill.

These are the steps of the extraction query: keep items that are not
cancelled, attach buyer and product attributes by left joins, and replace
missing text with a token. The status filter is a plain column predicate, so
Catalyst pushes it into the Parquet scan; copies are removed by one shuffle on
the item id, which is spread evenly whatever the skew of buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config

ENRICHED_COLUMNS = [
    "item_id",
    "user_id",
    "product_id",
    "purchased_at",
    "user_created_at",
    "gender",
    "age",
    "country",
    "city",
    "brand",
    "category",
    "department",
    "retail_price",
]

USER_TEXT_COLUMNS = ["gender", "country", "city"]
PRODUCT_TEXT_COLUMNS = ["brand", "category", "department"]


def kept_status(status: F.Column, config: Config = DEFAULT) -> F.Column:
    """Status is known and not exactly one of the excluded values (case-sensitive, untrimmed)."""
    return status.isNotNull() & ~status.isin(list(config.excluded_statuses))


def dedupe_items(order_items: DataFrame) -> DataFrame:
    """One row per item id; copies of an id are identical in every column, so whole rows are compared.

    That plans as a hash aggregate, where picking one row per id would sort twice.
    """
    return order_items.distinct()


def status_filter(order_items: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Kept items: status present and not cancelled, each id once, all columns unchanged."""
    return dedupe_items(order_items.where(kept_status(F.col("status"), config)))


def dedupe_with_copies(order_items: DataFrame) -> DataFrame:
    """One row per item id with ``copies``, the number of stored rows that carried it."""
    cols = [c for c in order_items.columns if c != "id"]
    return order_items.groupBy("id").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )


def user_attributes(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("_uid"),
        F.col("created_at").alias("user_created_at"),
        "gender",
        "age",
        "country",
        "city",
    )


def product_attributes(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("_pid"), "brand", "category", "department", "retail_price"
    )


def enrich(kept_items: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Attach buyer and product attributes to each kept item by left joins.

    Items of unknown or NULL users or products stay, with NULL attributes. Join
    strategy is left to the planner and AQE: both dimensions grow with the data,
    and AQE splits the partition of a dominant buyer when it is skewed.
    """
    items = kept_items.select(
        F.col("id").alias("item_id"),
        "user_id",
        "product_id",
        F.col("created_at").alias("purchased_at"),
    )
    u = user_attributes(users)
    p = product_attributes(products)
    joined = items.join(u, items.user_id == u._uid, "left").join(p, items.product_id == p._pid, "left")
    return joined.select(*ENRICHED_COLUMNS)


def purchased_products(kept_items: DataFrame, products: DataFrame) -> DataFrame:
    """Kept items with their product's text attributes, for results that need nothing about the buyer."""
    p = products.select(F.col("id").alias("product_id"), *PRODUCT_TEXT_COLUMNS)
    return kept_items.join(p, "product_id", "left").select(
        F.col("id").alias("item_id"), "user_id", F.col("created_at").alias("purchased_at"), *PRODUCT_TEXT_COLUMNS
    )


def fill_missing_text(df: DataFrame, columns: list[str], token: str = DEFAULT.missing_token) -> DataFrame:
    """Replace NULL in the given string columns with ``token``; other values and columns stay."""
    return df.fillna(token, subset=columns)


def preview(enriched: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` enriched purchases by user, purchase time (NULLs first) and item id.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a small merge,
    never a full sort.
    """
    return enriched.orderBy(
        F.col("user_id").asc_nulls_first(),
        F.col("purchased_at").asc_nulls_first(),
        F.col("item_id").asc(),
    ).limit(n)
