"""Declared schemas of the shop tables and readers for them.

The job reads exactly the columns it needs with an explicit schema, so a
column added upstream never changes results and Parquet scans prune the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("returned_at", T.TimestampType()),
        T.StructField("sale_price", T.DoubleType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("retail_price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("sku", T.StringType()),
    ]
)

TARGET_BRANDS_SCHEMA = T.StructType([T.StructField("brand", T.StringType())])

TABLE_SCHEMAS = {
    "order_items": ORDER_ITEMS_SCHEMA,
    "shop_users": USERS_SCHEMA,
    "catalog_products": PRODUCTS_SCHEMA,
    "target_brands": TARGET_BRANDS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ShopTables:
    """The four inputs of the job as lazy DataFrames."""

    order_items: DataFrame
    users: DataFrame
    products: DataFrame
    target_brands: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ShopTables":
        return cls(
            order_items=read_table(spark, folder, "order_items"),
            users=read_table(spark, folder, "shop_users"),
            products=read_table(spark, folder, "catalog_products"),
            target_brands=read_table(spark, folder, "target_brands"),
        )

    def with_items(self, order_items: DataFrame) -> "ShopTables":
        return ShopTables(order_items, self.users, self.products, self.target_brands)
