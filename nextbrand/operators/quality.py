"""Checks of the raw purchase log and reports on what the extraction keeps.

Every check is a grouped aggregate or a join at the grain where keys are
unique (item id, customer, product), so none of them sorts a hot customer's
items in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.operators import items as it
from nextbrand.operators.sequences import mark_targets
from nextbrand.sources.tables import ShopTables

# Leading or trailing white space in the Unicode sense.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalize_text(col: F.Column) -> F.Column:
    """Trim surrounding white space and lower-case, the way a person would compare spellings."""
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def _with_refs(items: DataFrame, tables: ShopTables) -> DataFrame:
    """Items with flags for a known user and product and the user's signup time."""
    users = tables.users.select(F.col("id").alias("_uid"), F.col("created_at").alias("_signup"))
    products = tables.products.select(F.col("id").alias("_pid"))
    return items.join(users, items.user_id == users._uid, "left").join(
        products, items.product_id == products._pid, "left"
    )


def input_quality_report(tables: ShopTables, config: Config = DEFAULT) -> DataFrame:
    """(check, rows): one figure per known defect of the raw log; checks may overlap."""
    raw = tables.order_items
    distinct = it.dedupe_items(
        raw.select("id", "user_id", "product_id", "status", "created_at")
    )
    refs = _with_refs(distinct, tables)
    status = F.col("status")
    excluded = list(config.excluded_statuses)
    variant = (
        status.isNotNull()
        & ~status.isin(excluded)
        & normalize_text(status).isin([normalize_text(F.lit(s)) for s in excluded])
    )
    counts = refs.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_uid").isNull()).alias("unknown_user"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_pid").isNull()).alias("unknown_product"),
        F.count_if(status.isNull()).alias("null_status"),
        F.count_if(status.isin(excluded)).alias("cancelled"),
        F.count_if(variant).alias("cancelled_variant"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(F.col("created_at") < F.col("_signup")).alias("before_signup"),
    )
    has_delim = F.lit(False)
    for c in ("brand", "department", "category"):
        has_delim = has_delim | F.coalesce(F.col(c).contains(config.delimiter), F.lit(False))
    delim = tables.products.agg(F.count_if(has_delim).alias("delimiter_in_catalog"))
    checks = [
        "null_user",
        "unknown_user",
        "null_product",
        "unknown_product",
        "null_status",
        "cancelled",
        "cancelled_variant",
        "null_created_at",
        "before_signup",
    ]
    long_counts = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in checks])).alias("r")
    ).select("r.check", "r.rows")
    repeated = raw.agg(
        F.lit("repeated_rows").alias("check"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("rows"),
    )
    return repeated.unionByName(long_counts).unionByName(
        delim.select(F.lit("delimiter_in_catalog").alias("check"), F.col("delimiter_in_catalog").alias("rows"))
    )


def classify_items(tables: ShopTables, config: Config = DEFAULT) -> DataFrame:
    """Every distinct item with ``disposition``: the first reason it cannot be used, else 'accepted'."""
    distinct = it.dedupe_items(tables.order_items)
    users = tables.users.select(F.col("id").alias("_uid"))
    joined = distinct.join(users, distinct.user_id == users._uid, "left")
    status = F.col("status")
    disposition = (
        F.when(status.isNull(), "null_status")
        .when(status.isin(list(config.excluded_statuses)), "cancelled")
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("_uid").isNull(), "unknown_user")
        .otherwise("accepted")
    )
    return joined.withColumn("disposition", disposition).drop("_uid")


def orphan_items(tables: ShopTables) -> DataFrame:
    """Distinct items whose non-NULL user or product id points to nothing."""
    distinct = it.dedupe_items(tables.order_items.select("id", "user_id", "product_id"))
    refs = _with_refs(distinct, tables)
    lost_user = F.col("user_id").isNotNull() & F.col("_uid").isNull()
    lost_product = F.col("product_id").isNotNull() & F.col("_pid").isNull()
    missing = (
        F.when(lost_user & lost_product, "both").when(lost_user, "user").when(lost_product, "product")
    )
    return refs.where(lost_user | lost_product).select(
        F.col("id").alias("item_id"), "user_id", "product_id", missing.alias("missing")
    )


def purchases_before_signup(tables: ShopTables, config: Config = DEFAULT) -> DataFrame:
    kept = it.status_filter(tables.order_items.select("id", "user_id", "status", "created_at"), config)
    users = tables.users.select(F.col("id").alias("_uid"), F.col("created_at").alias("user_created_at"))
    return kept.join(users, kept.user_id == users._uid, "inner").where(
        F.col("created_at") < F.col("user_created_at")
    ).select(
        F.col("id").alias("item_id"),
        "user_id",
        F.col("created_at").alias("purchased_at"),
        "user_created_at",
    )


def brand_spelling_variants(products: DataFrame) -> DataFrame:
    """Brands whose trimmed, lower-cased form is shared by another distinct spelling."""
    per_spelling = (
        products.where(F.col("brand").isNotNull())
        .groupBy(F.col("brand").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("products"))
        .withColumn("normalized", normalize_text(F.col("spelling")))
    )
    shared = (
        per_spelling.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") >= 2)
        .select("normalized")
    )
    return per_spelling.join(shared, "normalized", "left_semi").select("spelling", "normalized", "products")


def brand_popularity(enriched: DataFrame, target_brands: DataFrame, token: str = DEFAULT.missing_token) -> DataFrame:
    brand = F.coalesce(F.col("brand"), F.lit(token))
    per_brand = enriched.groupBy(brand.alias("brand")).agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("user_id").alias("buyers")
    )
    return mark_targets(per_brand, "brand", target_brands, "is_target")


def approx_buyers_per_brand(enriched: DataFrame, token: str = DEFAULT.missing_token, rsd: float = 0.01) -> DataFrame:
    """Items per brand (exact) and distinct buyers per brand from a HyperLogLog++ sketch."""
    brand = F.coalesce(F.col("brand"), F.lit(token))
    return enriched.groupBy(brand.alias("brand")).agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("user_id", rsd).alias("approx_buyers"),
    )


def tied_last_purchases(repeat_items: DataFrame, token: str = DEFAULT.missing_token) -> DataFrame:
    """Repeat buyers whose latest non-NULL purchase time is shared by two or more items.

    The latest times are found first, so that only the items bought then are held for counting.
    """
    timed = repeat_items.where(F.col("purchased_at").isNotNull())
    latest = timed.groupBy("user_id").agg(F.max("purchased_at").alias("purchased_at"))
    last_items = timed.join(latest, ["user_id", "purchased_at"], "left_semi")
    per_buyer = last_items.groupBy("user_id", F.col("purchased_at").alias("last_purchased_at")).agg(
        F.count(F.lit(1)).alias("tied_items"),
        F.max("item_id").alias("last_item_id"),
        F.count_distinct(F.coalesce(F.col("brand"), F.lit(token))).alias("distinct_brands"),
    )
    return per_buyer.where(F.col("tied_items") >= 2)


def delimiter_conflicts(tables: ShopTables, config: Config = DEFAULT) -> DataFrame:
    """Catalog values containing the list delimiter and the kept items of those products."""
    cols = ["brand", "department", "category"]
    long = tables.products.select(
        F.col("id").alias("product_id"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("v"),
    ).select("product_id", "v.column", "v.value")
    conflicts = long.where(F.col("value").contains(config.delimiter))
    kept = it.status_filter(tables.order_items.select("id", "product_id", "status"), config)
    per_product = kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("kept_items"))
    return conflicts.join(per_product, "product_id", "left").select(
        "product_id", "column", "value", F.coalesce("kept_items", F.lit(0)).cast("long").alias("kept_items")
    )
