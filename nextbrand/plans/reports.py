"""Monitoring and data-quality reports over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.operators import items as it
from nextbrand.operators import quality as qu
from nextbrand.operators import sequences as sq
from nextbrand.plans import extract
from nextbrand.plans.common import (
    KEPT_ITEMS_CTE,
    SPLIT_CTE,
    TRAINING_TABLE_CTE,
    labelled_training_table,
    stored_histories,
    stored_training_table,
    tables,
)

QUANTILE_LEVELS = [0.5, 0.9, 0.99, 0.999]


def input_quality_report(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """One count per known defect of the raw log (copies, orphans, NULLs, cancelled spellings...)."""
    return qu.input_quality_report(tables(spark, folder), config)


def orphan_items(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Items pointing to a customer or product that does not exist."""
    return qu.orphan_items(tables(spark, folder))


def purchases_before_signup(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Kept purchases dated before the buyer's signup."""
    return qu.purchases_before_signup(tables(spark, folder), config)


def brand_spelling_variants(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Catalog brands that differ only in case or surrounding white space."""
    return qu.brand_spelling_variants(tables(spark, folder).products)


def brand_popularity(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Kept items and distinct buyers per brand, marking target brands."""
    t = tables(spark, folder)
    bought = it.purchased_products(extract.kept_purchases(spark, folder, config), t.products)
    return qu.brand_popularity(bought, t.target_brands, config.missing_token)


def approx_buyers_per_brand(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Kept items and approximate distinct buyers per brand."""
    bought = it.purchased_products(extract.kept_purchases(spark, folder, config), tables(spark, folder).products)
    return qu.approx_buyers_per_brand(bought, config.missing_token)


def history_length_distribution(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Number of known customers per count of kept purchases."""
    return (
        extract.purchase_counts(spark, folder, config)
        .groupBy("n_purchases")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def approx_history_length_quantiles(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Approximate percentiles of purchases per customer, plus the exact maximum."""
    counts = extract.purchase_counts(spark, folder, config)
    agg = counts.agg(
        F.percentile_approx("n_purchases", QUANTILE_LEVELS, 10_000).alias("q"),
        F.max("n_purchases").alias("mx"),
    )
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS] + [F.lit(1.0)])
    values = F.concat(F.col("q"), F.array(F.col("mx")))
    return agg.select(F.explode(F.arrays_zip(levels.alias("quantile"), values.alias("n_purchases"))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col("z.n_purchases").cast("long").alias("n_purchases")
    )


def last_brand_distribution(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Repeat buyers per last brand, with the label that brand gives."""
    return (
        extract.last_purchase_label(spark, folder, config)
        .groupBy("last_brand")
        .agg(F.count(F.lit(1)).alias("customers"), F.max("target").alias("target"))
    )


def tied_last_purchases(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Repeat buyers whose last purchase time is shared by several items."""
    return qu.tied_last_purchases(extract.repeat_buyers(spark, folder, config), config.missing_token)


def delimiter_conflicts(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Catalog values containing the list delimiter, with the kept purchases they affect."""
    return qu.delimiter_conflicts(tables(spark, folder), config)


def positive_rate_by_segment(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Share of repeat buyers with a target-brand last purchase, by country and gender."""
    tt = stored_training_table(spark, folder, config)
    return tt.groupBy("country", "gender").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("target").cast("long").alias("positives"),
        (F.sum("target") / F.count(F.lit(1))).alias("rate"),
    )


def stage_row_counts(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Row count after each stage of extraction and splitting, as one small table."""
    t = tables(spark, folder)
    raw = t.order_items.agg(
        F.count(F.lit(1)).alias("raw_items"), F.count_distinct("id").alias("distinct_items")
    )
    kept = it.status_filter(t.order_items.select("id", "user_id", "status"), config)
    kept_n = kept.agg(F.count(F.lit(1)).alias("kept_items"))
    counts = sq.known_user_counts(kept, t.users)
    known = counts.agg(
        F.coalesce(F.sum("n_purchases"), F.lit(0)).alias("known_buyer_items"),
        F.coalesce(
            F.sum(F.when(F.col("n_purchases") >= config.min_purchases, F.col("n_purchases"))), F.lit(0)
        ).alias("repeat_buyer_items"),
    )
    labelled = labelled_training_table(spark, folder, config)
    split_counts = labelled.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("target"), F.lit(0)).alias("positives"),
        *[F.count_if(F.col("split") == s).alias(s) for s in ("train", "validation", "test")],
    )

    def long(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).cast("long").alias("rows")) for c in cols])
            ).alias("s")
        ).select("s.stage", "s.rows")

    return (
        long(raw, ["raw_items", "distinct_items"])
        .unionByName(long(kept_n, ["kept_items"]))
        .unionByName(long(known, ["known_buyer_items", "repeat_buyer_items"]))
        .unionByName(long(split_counts, ["customers", "positives", "train", "validation", "test"]))
    )


def brand_transitions(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Which brand customers buy after which: moves between consecutive items, their customers and shares.

    Moves are counted per customer before brands meet, so a dominant buyer adds one row per pair.
    """
    length = F.greatest(F.size("brand") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("brand", 1, length).alias("brand"), F.slice("brand", 2, length).alias("next_brand"))
    moves = stored_histories(spark, folder, config).select("user_id", F.explode(pairs).alias("move")).select("user_id", "move.*")
    per_customer = moves.groupBy("brand", "next_brand", "user_id").agg(F.count(F.lit(1)).alias("moves"))
    counts = per_customer.groupBy("brand", "next_brand").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("customers"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("brand"))
    marked = sq.mark_targets(counts.withColumn("share", share), "next_brand", sq.label_targets(tables(spark, folder).target_brands, config), "next_is_target")
    return marked.select("brand", "next_brand", "moves", "customers", "share", "next_is_target")


# DuckDB checks of the jobs above (default configuration).

INPUT_QUALITY_REPORT_SQL = """WITH d AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT d.*, u.id AS uid, u.created_at AS signup, p.id AS pid
  FROM d LEFT JOIN shop_users u ON d.user_id = u.id LEFT JOIN catalog_products p ON d.product_id = p.id
)
SELECT 'repeated_rows' AS "check", (SELECT count(*) FROM order_items) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'null_user', count_if(user_id IS NULL) FROM r
UNION ALL SELECT 'unknown_user', count_if(user_id IS NOT NULL AND uid IS NULL) FROM r
UNION ALL SELECT 'null_product', count_if(product_id IS NULL) FROM r
UNION ALL SELECT 'unknown_product', count_if(product_id IS NOT NULL AND pid IS NULL) FROM r
UNION ALL SELECT 'null_status', count_if(status IS NULL) FROM r
UNION ALL SELECT 'cancelled', count_if(status = 'Cancelled') FROM r
UNION ALL SELECT 'cancelled_variant', count_if(status <> 'Cancelled' AND lower(trim(status)) = 'cancelled') FROM r
UNION ALL SELECT 'null_created_at', count_if(created_at IS NULL) FROM r
UNION ALL SELECT 'before_signup', count_if(created_at < signup) FROM r
UNION ALL SELECT 'delimiter_in_catalog',
  count_if(contains(brand, ';') OR contains(department, ';') OR contains(category, ';')) FROM catalog_products"""

ORPHAN_ITEMS_SQL = """WITH d AS (SELECT DISTINCT id, user_id, product_id FROM order_items),
r AS (
  SELECT d.*, d.user_id IS NOT NULL AND u.id IS NULL AS lu, d.product_id IS NOT NULL AND p.id IS NULL AS lp
  FROM d LEFT JOIN shop_users u ON d.user_id = u.id LEFT JOIN catalog_products p ON d.product_id = p.id
)
SELECT id AS item_id, user_id, product_id,
       CASE WHEN lu AND lp THEN 'both' WHEN lu THEN 'user' ELSE 'product' END AS missing
FROM r WHERE lu OR lp"""

PURCHASES_BEFORE_SIGNUP_SQL = f"""WITH {KEPT_ITEMS_CTE}
SELECT k.id AS item_id, k.user_id, k.created_at AS purchased_at, u.created_at AS user_created_at
FROM kept k JOIN shop_users u ON k.user_id = u.id WHERE k.created_at < u.created_at"""

BRAND_POPULARITY_SQL = f"""WITH {KEPT_ITEMS_CTE},
e AS (SELECT k.user_id, coalesce(p.brand, 'NA') AS brand FROM kept k LEFT JOIN catalog_products p ON k.product_id = p.id)
SELECT brand, count(*) AS items, count(DISTINCT user_id) AS buyers,
       brand IN (SELECT brand FROM target_brands) AS is_target
FROM e GROUP BY brand"""

HISTORY_LENGTH_DISTRIBUTION_SQL = f"""WITH {KEPT_ITEMS_CTE},
c AS (SELECT k.user_id, count(*) AS n FROM kept k JOIN shop_users u ON k.user_id = u.id GROUP BY k.user_id)
SELECT n AS n_purchases, count(*) AS customers FROM c GROUP BY n"""

LAST_BRAND_DISTRIBUTION_SQL = f"""WITH {TRAINING_TABLE_CTE}
SELECT last_brand, count(*) AS customers, max(target) AS target FROM training GROUP BY last_brand"""

TIED_LAST_PURCHASES_SQL = f"""WITH {TRAINING_TABLE_CTE},
mx AS (SELECT user_id, max(created_at) AS t FROM known WHERE user_id IN (SELECT user_id FROM seq) GROUP BY user_id)
SELECT k.user_id, mx.t AS last_purchased_at, count(*) AS tied_items, max(k.id) AS last_item_id,
       count(DISTINCT k.brand) AS distinct_brands
FROM known k JOIN mx ON k.user_id = mx.user_id AND k.created_at = mx.t
GROUP BY k.user_id, mx.t HAVING count(*) >= 2"""

DELIMITER_CONFLICTS_SQL = f"""WITH {KEPT_ITEMS_CTE},
v AS (
  SELECT id AS product_id, 'brand' AS "column", brand AS value FROM catalog_products
  UNION ALL SELECT id, 'department', department FROM catalog_products
  UNION ALL SELECT id, 'category', category FROM catalog_products
),
c AS (SELECT product_id, count(*) AS n FROM kept GROUP BY product_id)
SELECT v.product_id, v."column", v.value, coalesce(c.n, 0) AS kept_items
FROM v LEFT JOIN c ON v.product_id = c.product_id WHERE contains(v.value, ';')"""

POSITIVE_RATE_BY_SEGMENT_SQL = f"""WITH {TRAINING_TABLE_CTE}
SELECT country, gender, count(*) AS rows, CAST(sum(target) AS BIGINT) AS positives, sum(target) / count(*) AS rate
FROM training GROUP BY country, gender"""

STAGE_ROW_COUNTS_SQL = f"""WITH {SPLIT_CTE},
kc AS (SELECT k.user_id, count(*) AS n FROM kept k JOIN shop_users u ON k.user_id = u.id GROUP BY k.user_id)
SELECT 'raw_items' AS stage, (SELECT count(*) FROM order_items) AS rows
UNION ALL SELECT 'distinct_items', (SELECT count(DISTINCT id) FROM order_items)
UNION ALL SELECT 'kept_items', (SELECT count(*) FROM kept)
UNION ALL SELECT 'known_buyer_items', (SELECT sum(n) FROM kc)
UNION ALL SELECT 'repeat_buyer_items', (SELECT sum(n) FROM kc WHERE n >= 2)
UNION ALL SELECT 'customers', (SELECT count(*) FROM labelled)
UNION ALL SELECT 'positives', (SELECT sum(target) FROM labelled)
UNION ALL SELECT 'train', (SELECT count(*) FROM labelled WHERE split = 'train')
UNION ALL SELECT 'validation', (SELECT count(*) FROM labelled WHERE split = 'validation')
UNION ALL SELECT 'test', (SELECT count(*) FROM labelled WHERE split = 'test')"""

BRAND_TRANSITIONS_SQL = f"""WITH {TRAINING_TABLE_CTE},
steps AS (
  SELECT user_id, brand, lead(brand) OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, id) AS next_brand FROM known
),
pairs AS (
  SELECT brand, next_brand, count(*) AS moves, count(DISTINCT user_id) AS customers
  FROM steps WHERE next_brand IS NOT NULL GROUP BY brand, next_brand
)
SELECT brand, next_brand, moves, customers, moves / sum(moves) OVER (PARTITION BY brand) AS share,
       next_brand <> 'NA' AND next_brand IN (SELECT brand FROM target_brands) AS next_is_target
FROM pairs"""
