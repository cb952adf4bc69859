"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import duckdb
import pytest

from restock.plans import queries
from tests.conftest import data_dir

LATEST_USABLE = """
    SELECT * FROM read_parquet('{f}/offers.parquet')
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY loaded_at DESC) = 1
"""


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_price_quantiles_within_one_percent_of_rank(spark, folder):
    path = str(data_dir() / folder)
    con = duckdb.connect()
    rows = con.sql(
        f"""SELECT drug_id, form_id, list(price ORDER BY price) FROM ({LATEST_USABLE.format(f=path)})
            WHERE price > 0 AND offer_stock IS NOT NULL AND min_qty > 0 AND pack > 0 AND expiry IS NOT NULL
            GROUP BY drug_id, form_id"""
    ).fetchall()
    prices = {(d, f): [float(p) for p in ps] for d, f, ps in rows}
    got = queries.offer_price_quantiles(spark, path).collect()
    assert {(r.drug_id, r.form_id) for r in got} == set(prices)
    for r in got:
        ps = prices[(r.drug_id, r.form_id)]
        n = len(ps)
        assert r.n == n
        slack = max(1.0, 0.01 * n)
        for q, value in ((0.5, float(r.p50)), (0.9, float(r.p90))):
            lo = sum(1 for p in ps if p < value)
            hi = sum(1 for p in ps if p <= value)
            target = q * n
            assert lo - slack <= target <= hi + slack, (r, q, lo, hi, target)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_supplier_assortment_within_five_percent(spark, folder):
    path = str(data_dir() / folder)
    exact = {
        s: (p, k)
        for s, p, k in duckdb.connect().sql(
            f"""SELECT supplier_id, count(DISTINCT (drug_id, form_id)), count(DISTINCT sku_id)
                FROM read_parquet('{path}/offers.parquet') GROUP BY supplier_id"""
        ).fetchall()
    }
    got = queries.supplier_assortment_approx(spark, path).collect()
    assert {r.supplier_id for r in got} == set(exact)
    for r in got:
        products, skus = exact[r.supplier_id]
        assert abs(r.products - products) <= 0.05 * products
        assert abs(r.skus - skus) <= 0.05 * skus
