"""Training rows on a small hand-made shop, covering ties, NULLs, orphans and a delimiter."""

from __future__ import annotations

import datetime as dt

import pytest

from nextbrand.operators import sequences as sq
from nextbrand.plans import evaluation
from nextbrand.sources.tables import ORDER_ITEMS_SCHEMA, PRODUCTS_SCHEMA, TARGET_BRANDS_SCHEMA, USERS_SCHEMA, ShopTables

# Made up for the test: brands, customers and items are invented.
TARGETS = ["Brightloom", "Fennwick", "Orsolano", "NA"]
SIGNUP = dt.datetime(2023, 1, 1)


def _day(d):
    return None if d is None else dt.datetime(2024, 1, d)


@pytest.fixture(scope="module")
def shop(spark):
    users = [
        (1, "F", 30, "US", "Austin"),
        (2, "M", 41, "DE", None),
        (3, "F", 25, "US", "Boston"),
        (4, "M", 52, "FR", "Paris"),
        (5, "F", None, "US", "Denver"),
        (6, "M", 19, "UK", "Leeds"),
        (7, "F", 64, "ES", "Madrid"),
    ]
    users_df = spark.createDataFrame(
        [(i, None, None, None, a, g, None, c, co, None, None, SIGNUP) for i, g, a, co, c in users], USERS_SCHEMA
    )
    products = [
        (10, "Brightloom", "Outerwear", "Men"),
        (11, "Fennwick", "Jeans", "Women"),
        (12, "Tidemark", "Swim", "Men"),
        (13, None, "Socks", "Women"),
        (14, "A;B", "Tops", "Women"),
        (15, "Acme", "Tops", "Men"),
    ]
    products_df = spark.createDataFrame(
        [(i, None, b, c, d, 10.0, 5.0, None) for i, b, c, d in products], PRODUCTS_SCHEMA
    )
    items = [
        (1, 1, 15, "Complete", 3), (2, 1, 10, "Shipped", 5), (3, 1, 11, "Returned", 1),
        (4, 2, 13, "Complete", 1), (5, 2, 99, "Complete", 2), (6, 2, 12, "Complete", 3),
        (7, 3, 10, "Complete", 1), (8, 3, 11, "Cancelled", 2), (9, 4, 10, "Complete", 2),
        (10, 4, 15, "Complete", 2), (11, 4, 11, None, 9), (12, 5, 15, "Complete", 1),
        (13, 5, 11, "Complete", 2), (14, 6, 10, "Complete", 1), (15, 6, 14, "Complete", 2),
        (16, 88, 10, "Complete", 1), (17, 88, 11, "Complete", 2), (18, None, 10, "Complete", 1),
        (19, None, 11, "Complete", 2), (20, 7, 10, "Complete", 1), (21, 7, 13, "Complete", 2),
    ]
    rows = [(i, i, u, p, s, _day(d), None, None, None, 1.0) for i, u, p, s, d in items]
    rows.append(rows[0])  # a repeated copy of item 1
    items_df = spark.createDataFrame(rows, ORDER_ITEMS_SCHEMA)
    brands = spark.createDataFrame([(b,) for b in TARGETS], TARGET_BRANDS_SCHEMA)
    return ShopTables(items_df, users_df, products_df, brands)


def test_training_rows(shop):
    got = {r["user_id"]: r for r in sq.training_table(shop).collect()}
    assert sorted(got) == [1, 2, 4, 5, 6, 7]
    assert got[1]["brand"] == ["Fennwick", "Acme"] and got[1]["target"] == 1
    assert got[1]["department"] == ["Women", "Men"] and got[1]["category"] == ["Jeans", "Tops"]
    assert got[2]["brand"] == ["NA", "NA"] and got[2]["department"] == ["Women", "NA"]
    assert got[2]["city"] == "NA" and got[2]["target"] == 0
    assert got[4]["brand"] == ["Brightloom"] and got[4]["target"] == 0
    assert got[5]["age"] is None and got[5]["brand"] == ["Acme"] and got[5]["target"] == 1
    assert got[6]["brand"] == ["Brightloom"] and got[6]["target"] == 0
    assert got[1]["age"] == 30.0
    # The last purchase has no brand; its token is never a target, though a target brand is spelled like it.
    assert got[7]["brand"] == ["Brightloom"] and got[7]["target"] == 0


def test_lists_have_one_element_less_than_the_history(shop):
    hist = {r["user_id"]: r for r in sq.customer_histories(shop).collect()}
    rows = {r["user_id"]: r for r in sq.training_table(shop).collect()}
    for u, r in rows.items():
        for c in ("brand", "department", "category"):
            assert r[c] == hist[u][c][:-1]
    assert hist[3]["n_purchases"] == 1 and 3 not in rows


def test_history_score(shop):
    tt = sq.training_table(shop)
    scored = {r["user_id"]: r for r in evaluation.score_rows(tt, shop.target_brands.where("brand <> 'NA'")).collect()}
    assert scored[1]["score"] == pytest.approx(0.5) and scored[1]["prediction"] == 0
    assert scored[4]["score"] == pytest.approx(1.0) and scored[4]["prediction"] == 1
    assert scored[2]["score"] == pytest.approx(0.0)
