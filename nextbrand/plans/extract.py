"""Extraction jobs over a folder of shop tables: kept items, enrichment, histories, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.operators import items as it
from nextbrand.operators import quality as qu
from nextbrand.operators import sequences as sq
from nextbrand.plans.common import KEPT_ITEMS_CTE, TRAINING_TABLE_CTE, log, stored_training_table, tables
from nextbrand.runtime import fresh_folder


def status_filter(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Order items that are not cancelled, each item id once, all columns unchanged."""
    return it.status_filter(tables(spark, folder).order_items, config)


def purchases_enriched(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Kept items with buyer and product attributes from left joins, values unchanged."""
    t = tables(spark, folder)
    return it.enrich(it.status_filter(t.order_items, config), t.users, t.products)


def purchases_preview(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """First five enriched purchases by user, purchase time and item id (NULLs first)."""
    return it.preview(purchases_enriched(spark, folder, config), 5)


def null_fill(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Enriched purchases with NULL text attributes replaced by the missing-value token."""
    return it.fill_missing_text(
        purchases_enriched(spark, folder, config),
        it.USER_TEXT_COLUMNS + it.PRODUCT_TEXT_COLUMNS,
        config.missing_token,
    )


def kept_purchases(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Who bought which product when: the kept items without prices and later dates."""
    return it.status_filter(tables(spark, folder).order_items.select("id", "user_id", "product_id", "created_at", "status"), config)


def purchase_counts(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Kept items per known customer."""
    t = tables(spark, folder)
    kept = it.status_filter(t.order_items.select("id", "user_id", "status"), config)
    return sq.known_user_counts(kept, t.users)


def repeat_buyers(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Enriched items of customers with at least two kept items, with their count."""
    t = tables(spark, folder)
    # Counts and items come from the same columns, so copies are removed once for both.
    kept = kept_purchases(spark, folder, config)
    return sq.repeat_buyer_items(it.purchased_products(kept, t.products), sq.known_user_counts(kept, t.users), config.min_purchases)


def purchase_sequences(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Each repeat buyer's brand, department and category lists in purchase order."""
    h = sq.customer_histories(tables(spark, folder), config)
    return h.where(F.col("n_purchases") >= config.min_purchases).select(
        "user_id", "n_purchases", "brand", "department", "category"
    )


def last_purchase_label(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Each repeat buyer's last brand and whether it is a target brand."""
    t = tables(spark, folder)
    last = purchase_sequences(spark, folder, config).select("user_id", sq.last_element("brand").alias("last_brand"))
    marked = sq.mark_targets(last, "last_brand", sq.label_targets(t.target_brands, config), "target")
    return marked.withColumn("target", F.col("target").cast("int"))


def history_without_last(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Each repeat buyer's lists without the last purchase, so no feature holds the label."""
    return purchase_sequences(spark, folder, config).select(
        "user_id", *[sq.drop_last(c).alias(c) for c in sq.LIST_COLUMNS]
    )


def training_table(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """The training table, built from the declared-schema tables, written and read back.

    Logs the number of extracted items (kept items of known customers).
    """
    stored = stored_training_table(spark, folder, config)
    t = tables(spark, folder)
    kept = it.status_filter(t.order_items.select("id", "user_id", "status"), config)
    extracted = sq.known_user_counts(kept, t.users).agg(F.sum("n_purchases")).first()[0]
    log.info("extracted %s items", extracted)
    return stored.select(*sq.TRAINING_COLUMNS)


def history_strings(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Training lists rendered as delimiter-joined text, flagging rows that cannot round-trip."""
    tt = stored_training_table(spark, folder, config)
    d = config.delimiter
    has = F.lit(False)
    for c in sq.LIST_COLUMNS:
        has = has | F.exists(c, lambda x: x.contains(d))
    return tt.select(
        "user_id",
        *[F.array_join(c, d).alias(c) for c in sq.LIST_COLUMNS],
        has.alias("has_delimiter"),
        "target",
    )


def dedupe_order_items(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """One row per item id with the number of stored copies; writes the deduplicated table."""
    out = it.dedupe_with_copies(tables(spark, folder).order_items)
    path = fresh_folder(spark, "dedupe_order_items")
    out.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_items(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Route each distinct item to the accepted table or to quarantine with its reason.

    The classified items are written once; the accepted and quarantine tables
    are then split from that written copy.
    """
    root = fresh_folder(spark, "quarantine_bad_items")
    qu.classify_items(tables(spark, folder), config).write.parquet(f"{root}/classified")
    classified = spark.read.parquet(f"{root}/classified")
    classified.where(F.col("disposition") == "accepted").drop("disposition").write.parquet(f"{root}/accepted")
    classified.where(F.col("disposition") != "accepted").withColumnRenamed("disposition", "reason").write.parquet(
        f"{root}/quarantine"
    )
    return classified.select(F.col("id").alias("item_id"), "disposition")


# DuckDB checks of the jobs above (default configuration).

_ENRICHED_SELECT = """SELECT k.id AS item_id, k.user_id, k.product_id, k.created_at AS purchased_at,
       u.created_at AS user_created_at, u.gender, u.age, u.country, u.city,
       p.brand, p.category, p.department, p.retail_price
FROM kept k LEFT JOIN shop_users u ON k.user_id = u.id LEFT JOIN catalog_products p ON k.product_id = p.id"""

STATUS_FILTER_SQL = f"WITH {KEPT_ITEMS_CTE} SELECT * FROM kept"

PURCHASES_ENRICHED_SQL = f"WITH {KEPT_ITEMS_CTE} {_ENRICHED_SELECT}"

PURCHASES_PREVIEW_SQL = (
    f"WITH {KEPT_ITEMS_CTE}, e AS ({_ENRICHED_SELECT}) SELECT * FROM e "
    "ORDER BY user_id NULLS FIRST, purchased_at NULLS FIRST, item_id LIMIT 5"
)

NULL_FILL_SQL = f"""WITH {KEPT_ITEMS_CTE}, e AS ({_ENRICHED_SELECT})
SELECT item_id, user_id, product_id, purchased_at, user_created_at, coalesce(gender, 'NA') AS gender, age,
       coalesce(country, 'NA') AS country, coalesce(city, 'NA') AS city, coalesce(brand, 'NA') AS brand,
       coalesce(category, 'NA') AS category, coalesce(department, 'NA') AS department, retail_price
FROM e"""

PURCHASE_COUNTS_SQL = f"""WITH {KEPT_ITEMS_CTE}
SELECT k.user_id, count(*) AS n_purchases FROM kept k JOIN shop_users u ON k.user_id = u.id GROUP BY k.user_id"""

REPEAT_BUYERS_SQL = f"""WITH {KEPT_ITEMS_CTE}, e AS ({_ENRICHED_SELECT}),
c AS (SELECT k.user_id, count(*) AS n FROM kept k JOIN shop_users u ON k.user_id = u.id GROUP BY k.user_id)
SELECT e.item_id, e.user_id, e.brand, e.category, e.department, e.purchased_at, c.n AS n_purchases
FROM e JOIN c ON e.user_id = c.user_id WHERE c.n >= 2"""

PURCHASE_SEQUENCES_SQL = f"""WITH {TRAINING_TABLE_CTE}
SELECT user_id, n AS n_purchases, b AS brand, d AS department, c AS category FROM seq"""

LAST_PURCHASE_LABEL_SQL = f"WITH {TRAINING_TABLE_CTE} SELECT user_id, last_brand, target FROM training"

HISTORY_WITHOUT_LAST_SQL = f"WITH {TRAINING_TABLE_CTE} SELECT user_id, brand, department, category FROM training"

TRAINING_TABLE_SQL = f"""WITH {TRAINING_TABLE_CTE}
SELECT user_id, gender, country, city, age, brand, department, category, target FROM training"""

HISTORY_STRINGS_SQL = f"""WITH {TRAINING_TABLE_CTE}
SELECT user_id, array_to_string(brand, ';') AS brand, array_to_string(department, ';') AS department,
       array_to_string(category, ';') AS category,
       len(list_filter(list_concat(brand, department, category), lambda x: contains(x, ';'))) > 0 AS has_delimiter,
       target
FROM training"""

DEDUPE_ORDER_ITEMS_SQL = """SELECT id, any_value(order_id) AS order_id, any_value(user_id) AS user_id,
       any_value(product_id) AS product_id, any_value(status) AS status, any_value(created_at) AS created_at,
       any_value(shipped_at) AS shipped_at, any_value(delivered_at) AS delivered_at,
       any_value(returned_at) AS returned_at, any_value(sale_price) AS sale_price, count(*) AS copies
FROM order_items GROUP BY id"""

QUARANTINE_BAD_ITEMS_SQL = """WITH d AS (SELECT DISTINCT * FROM order_items)
SELECT d.id AS item_id,
       CASE WHEN d.status IS NULL THEN 'null_status' WHEN d.status = 'Cancelled' THEN 'cancelled'
            WHEN d.user_id IS NULL THEN 'null_user' WHEN u.id IS NULL THEN 'unknown_user'
            ELSE 'accepted' END AS disposition
FROM d LEFT JOIN shop_users u ON d.user_id = u.id"""
