"""Reports on single customers' purchases, on rows made up for the test."""

from __future__ import annotations

import contextlib
import io

from nextbrand.operators.quality import tied_last_purchases


def test_only_last_purchases_are_counted(spark):
    rows = [(1, 1, "08:00", "A"), (2, 1, "08:00", "B"), (3, 1, "09:00", "A"), (4, 1, "09:00", None), (5, 1, None, "A"), (6, 2, "08:00", "A"), (7, 2, "08:00", "B"), (8, 2, "09:00", "B")]
    items = spark.createDataFrame(rows, "item_id long, user_id long, purchased_at string, brand string")
    tied = tied_last_purchases(items)
    assert [tuple(r) for r in tied.collect()] == [(1, "09:00", 2, 4, 2)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        tied.explain("extended")
    # Earlier purchases are dropped by a join before any are counted.
    optimized = plan.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.index("count(") < optimized.index("Join LeftSemi")
