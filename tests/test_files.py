"""Split CSVs keep text exactly, and finished steps are found again after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from nextbrand.plans.common import shop_version
from nextbrand.sources.files import read_split_csvs, write_split_csvs

# Cities made up for the test.
CITIES = ["two\nlines", "\r\n", "", " edge ", 'quo"te', "a,b", "NA", "\\", "ünï"]


def test_split_csvs_keep_text_exactly(spark, scratch):
    rows = [(i, "F", "US", city, None if i % 2 else 30.5, ["A", ""], ["x"], [city], i % 2, ("train", "validation", "test")[i % 3]) for i, city in enumerate(CITIES)]
    schema = "user_id long, gender string, country string, city string, age double, brand array<string>, department array<string>, category array<string>, target int, split string"
    df = spark.createDataFrame(rows, schema)
    write_split_csvs(df, f"{scratch}/csv")
    back = {r.user_id: r for r in read_split_csvs(spark, f"{scratch}/csv").collect()}
    assert {i: (r.city, r.age, r.brand, r.category, r.split) for i, r in back.items()} == {
        r[0]: (r[3], r[4], "A;", r[3], r[9]) for r in rows
    }


def test_changed_input_has_a_new_version(spark, scratch):
    for name in ("order_items", "shop_users", "catalog_products", "target_brands"):
        spark.range(3).write.parquet(f"{scratch}/{name}.parquet")
    before = shop_version(spark, scratch)
    assert before == shop_version(spark, scratch)
    spark.range(1).select(F.lit(1)).write.mode("append").parquet(f"{scratch}/order_items.parquet")
    assert before != shop_version(spark, scratch)
