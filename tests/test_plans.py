"""Physical plans of the extraction: pushed filters, pruned columns, no Python and no Cartesian product."""

from __future__ import annotations

from nextbrand.operators import sequences as sq
from nextbrand.plans import extract, reports
from nextbrand.sources.tables import ShopTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_table_plan(spark, data_dir):
    t = ShopTables.from_folder(spark, f"{data_dir}/sf0.01")
    plan = _plan(sq.training_table(t))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,Cancelled))" in plan
    assert "ReadSchema: struct<id:bigint,user_id:bigint,product_id:bigint,status:string,created_at:timestamp>" in plan


def test_brand_reports_leave_customers_unread(spark, data_dir):
    for job in (reports.brand_popularity, reports.approx_buyers_per_brand):
        assert "shop_users" not in _plan(job(spark, f"{data_dir}/sf0.01"))


def test_repeat_buyers_remove_copies_once(spark, data_dir):
    rows = extract.repeat_buyers(spark, f"{data_dir}/sf0.01")
    rows.collect()
    assert "ReusedExchange" in _plan(rows)
