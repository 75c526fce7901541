"""A small shop with a planted signal, and settings that train on it quickly."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import SparkSession

from nextbrand.config import Config
from nextbrand.sources.tables import ORDER_ITEMS_SCHEMA, PRODUCTS_SCHEMA, TARGET_BRANDS_SCHEMA, USERS_SCHEMA, ShopTables

CONFIG = Config(max_iter=15, max_depth=3)


def planted_shop(spark: SparkSession) -> ShopTables:
    """Made up for the test: 2,000 customers; a marker brand in a fifth of histories
    makes a target-brand last purchase likely (0.9 against 0.05)."""
    rnd = random.Random(42)
    brands = ["Marker", "Target A", "Target B"] + [f"Plain {i}" for i in range(30)]
    products = [(i, None, b, "Tops", "Women", 1.0, 1.0, None) for i, b in enumerate(brands, start=1)]
    plain = list(range(4, len(brands) + 1))
    users, items, item_id = [], [], 1
    for u in range(1, 2001):
        city = f"City {u % 60}"
        users.append((u, None, None, None, 20 + u % 40, "F" if u % 2 else "M", None, city, "US", None, None, dt.datetime(2020, 1, 1)))
        marked = rnd.random() < 0.2
        history = [rnd.choice(plain) for _ in range(rnd.randint(1, 5))]
        if marked:
            history[rnd.randrange(len(history))] = 1
        last = rnd.choice([2, 3]) if rnd.random() < (0.9 if marked else 0.05) else rnd.choice(plain)
        for k, p in enumerate(history + [last]):
            items.append((item_id, item_id, u, p, "Complete", dt.datetime(2024, 1, 1) + dt.timedelta(days=k), None, None, None, 1.0))
            item_id += 1
    return ShopTables(
        spark.createDataFrame(items, ORDER_ITEMS_SCHEMA),
        spark.createDataFrame(users, USERS_SCHEMA),
        spark.createDataFrame(products, PRODUCTS_SCHEMA),
        spark.createDataFrame([("Target A",), ("Target B",)], TARGET_BRANDS_SCHEMA),
    )
