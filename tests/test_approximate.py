"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from nextbrand.plans import extract, reports


def test_approx_buyers_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r["brand"]: r["buyers"] for r in reports.brand_popularity(spark, folder).collect()}
    approx = {r["brand"]: (r["items"], r["approx_buyers"]) for r in reports.approx_buyers_per_brand(spark, folder).collect()}
    assert set(exact) == set(approx)
    for brand, buyers in exact.items():
        allowed = 2 if buyers < 40 else 0.05 * buyers
        assert abs(approx[brand][1] - buyers) <= allowed


def test_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    values = sorted(r["n_purchases"] for r in extract.purchase_counts(spark, folder).collect())
    n = len(values)
    got = {r["quantile"]: r["n_purchases"] for r in reports.approx_history_length_quantiles(spark, folder).collect()}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        v = got[q]
        lo = sum(1 for x in values if x < v) + 1
        hi = sum(1 for x in values if x <= v)
        assert v in values
        assert lo - (0.001 * n + 1) <= q * n <= hi + (0.001 * n + 1)


def test_spelling_variants_share_a_normal_form(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = reports.brand_spelling_variants(spark, folder).collect()
    groups: dict[str, set[str]] = {}
    for r in rows:
        assert r["normalized"] == r["spelling"].strip().lower()
        groups.setdefault(r["normalized"], set()).add(r["spelling"])
    assert all(len(s) >= 2 for s in groups.values())
