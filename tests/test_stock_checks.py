"""Write-off forecasts against selling lots one after another."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from restock.operators import stock_checks as sc
from restock.options import RunOptions

LOTS = "lot_id long, first_lot_id long, branch_id long, sku_id long, qty decimal(15,5), expiry date, disabled boolean"
TODAY = dt.date(2024, 1, 15)


def test_lots_are_sold_in_turn_until_they_expire(spark):
    rng = random.Random(2)
    lots = [(1, None, 1, 1, Decimal(10), 3), (2, None, 1, 1, Decimal(10), 6), (3, None, 2, 1, Decimal(2), 3), (4, None, 2, 1, Decimal(10), 6)]
    rates = {1: Decimal(2), 2: Decimal(2), 3: Decimal("1.5"), 4: None, 5: Decimal(-1)}
    lots += [(i, None, rng.choice([3, 3, 4, 5, 6]), rng.choice([1, 2]), Decimal(rng.randrange(1, 90)) / 4, rng.randrange(-5, 60)) for i in range(5, 60)]
    expected = {}
    for branch in range(1, 7):
        clock, rate = Fraction(0), max(Fraction(rates.get(branch) or 0), Fraction(0))
        for lot_id, _, _, _, qty, days in sorted((x for x in lots if x[2] == branch), key=lambda x: (x[5], x[0])):
            sold = min(Fraction(qty), rate * max(days - clock, 0))
            clock += sold / rate if rate else 0
            expected[lot_id] = Fraction(qty) - sold
    table = spark.createDataFrame([(*x[:5], TODAY + dt.timedelta(x[5]), None) for x in lots] + [(99, None, 1, 1, Decimal(5), None, None)], LOTS)
    # Both SKUs are of one product.
    skus = spark.createDataFrame([(1, 5, 1), (2, 5, 1)], "sku_id long, drug_id long, form_id long")
    rows = spark.createDataFrame([(b, 5, 1, r) for b, r in rates.items()], "branch_id long, drug_id long, form_id long, daily_sales decimal(15,5)")
    got = sc.write_off_forecast(table, skus, rows, RunOptions(dt.datetime(2024, 1, 15, 12))).collect()
    assert {r.lot_id: Fraction(r.unsold_qty) for r in got} == expected
    assert [expected[i] for i in (1, 2, 3, 4)] == [4, 4, 0, 0]
