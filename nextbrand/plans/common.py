"""Shared steps of the folder-level jobs.

Every job reads the shop tables from one folder of Parquet files. The
training table and its split labels feed most jobs, so they are built once per
application and state of the input files, written under the shared checkpoint folder and
read back: later jobs start from that table instead of recomputing the
extraction, and their lineage stays short.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.operators import sequences as sq
from nextbrand.operators import split as sp
from nextbrand.runtime import fresh_folder, input_version
from nextbrand.sources.tables import ShopTables

log = logging.getLogger("nextbrand")

_lock = threading.RLock()
_built: dict[tuple, DataFrame] = {}


def tables(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables.from_folder(spark, folder)


def shop_version(spark: SparkSession, folder: str) -> str:
    """Changes whenever a file of the shop tables in ``folder`` does."""
    names = ("order_items", "shop_users", "catalog_products", "target_brands")
    return input_version(spark, [f"{folder}/{name}.parquet" for name in names])


def _key(spark: SparkSession, folder: str, what: str, config: Config) -> tuple:
    return (spark.sparkContext.applicationId, shop_version(spark, folder), what, config)


def _once(spark: SparkSession, folder: str, what: str, config: Config, build) -> DataFrame:
    key = _key(spark, folder, what, config)
    with _lock:
        if key not in _built:
            path = fresh_folder(spark, what)
            build().write.parquet(path)
            _built[key] = spark.read.parquet(path)
        return _built[key]


def stored_training_table(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """The training table of ``folder``, written once per application and read back."""
    return _once(spark, folder, "training_table", config, lambda: sq.training_table(tables(spark, folder), config))


def labelled_training_table(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Training table rows with their ``split`` ('train', 'validation' or 'test')."""
    return _once(
        spark,
        folder,
        "labelled_training_table",
        config,
        lambda: sp.three_way_split(stored_training_table(spark, folder, config), config=config),
    )


def stored_histories(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Full ordered histories of every known customer with a kept item, written once."""
    return _once(
        spark, folder, "customer_histories", config, lambda: sq.customer_histories(tables(spark, folder), config)
    )


def training_split(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("split") == "train")


# DuckDB SQL over views named like the tables, used by the tests to check the
# Spark jobs. Building blocks shared by several checks:

# Kept items: status known and not exactly 'Cancelled', one row per item id.
KEPT_ITEMS_CTE = """kept AS (
  SELECT DISTINCT * FROM order_items WHERE status IS NOT NULL AND status <> 'Cancelled'
)"""

# Training rows of repeat buyers, lists in purchase order without the last item.
TRAINING_TABLE_CTE = (
    KEPT_ITEMS_CTE
    + """,
known AS (
  SELECT k.id, k.user_id, k.created_at,
         coalesce(p.brand, 'NA') AS brand, coalesce(p.department, 'NA') AS department,
         coalesce(p.category, 'NA') AS category
  FROM kept k JOIN shop_users u ON k.user_id = u.id
  LEFT JOIN catalog_products p ON k.product_id = p.id
),
seq AS (
  SELECT user_id, count(*) AS n,
         list(brand ORDER BY created_at NULLS FIRST, id) AS b,
         list(department ORDER BY created_at NULLS FIRST, id) AS d,
         list(category ORDER BY created_at NULLS FIRST, id) AS c
  FROM known GROUP BY user_id HAVING count(*) >= 2
),
training AS (
  SELECT s.user_id, coalesce(u.gender, 'NA') AS gender, coalesce(u.country, 'NA') AS country,
         coalesce(u.city, 'NA') AS city, CAST(u.age AS DOUBLE) AS age,
         s.b[1:s.n - 1] AS brand, s.d[1:s.n - 1] AS department, s.c[1:s.n - 1] AS category,
         s.b[s.n] AS last_brand, s.n AS n_purchases,
         CAST(s.b[s.n] <> 'NA' AND s.b[s.n] IN (SELECT brand FROM target_brands) AS INTEGER) AS target
  FROM seq s JOIN shop_users u ON s.user_id = u.id
)"""
)

# Training rows with the seeded stratified split (quotas by largest remainder).
SPLIT_CTE = (
    TRAINING_TABLE_CTE
    + """,
cls AS (SELECT target, count(*) AS n_c FROM training GROUP BY target),
tot AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS h FROM cls),
hq AS (
  SELECT c.target, c.n_c, t.h * c.n_c // t.n AS base, t.h * c.n_c % t.n AS rem, t.h, t.n FROM cls c, tot t
),
hr AS (SELECT *, row_number() OVER (ORDER BY rem DESC, target) AS r FROM hq),
hfin AS (
  SELECT target, base + CASE WHEN r <= h - (SELECT sum(base) FROM hq) THEN 1 ELSE 0 END AS h_c, h FROM hr
),
tq AS (
  SELECT target, h_c, ((h + 1) // 2) * h_c // h AS base, ((h + 1) // 2) * h_c % h AS rem, (h + 1) // 2 AS t FROM hfin
),
tr AS (SELECT *, row_number() OVER (ORDER BY rem DESC, target) AS r FROM tq),
quota AS (
  SELECT target, h_c, base + CASE WHEN r <= t - (SELECT sum(base) FROM tq) THEN 1 ELSE 0 END AS t_c FROM tr
),
ranked AS (
  SELECT tr0.*, row_number() OVER (PARTITION BY tr0.target ORDER BY md5('42:' || tr0.user_id::VARCHAR), tr0.user_id) AS rk
  FROM training tr0
),
labelled AS (
  SELECT r.*, CASE WHEN r.rk <= q.t_c THEN 'test' WHEN r.rk <= q.h_c THEN 'validation' ELSE 'train' END AS split
  FROM ranked r JOIN quota q ON r.target = q.target
)"""
)
