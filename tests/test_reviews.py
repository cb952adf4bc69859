"""Reviews of an order on hand-made lines with known answers, and against plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

from restock.operators import purchasing as pur
from restock.operators import transfers as tr
from restock.options import RunOptions
from restock.plans.context import Context
from restock.plans.ordering import OrderRun
from restock.plans.queries import AS_OF
from tests.conftest import data_dir

LINES = "kind string, demand_id long, lot_id long, branch_id long, donor_id long, sku_id long, drug_id long, form_id long, qty int"


def _candidate(spark, **changes):
    row = dict(
        demand_id=1, branch_id=1, head_drug_id=5, head_form_id=1, offer_id=7, sku_id=8, supplier_id=9, group_need=10, cover_cap=50,
        stock=0, in_transit=0, need_before=10, idle_days=100, max_idle_days=90, min_qty=1, pack=1, excluded=False, matrix_id=None,
        target_stock=None, order_floor=None, in_matrix=None, in_a=None, in_b=None, t_matrix=None, t_a=None, t_b=None,
        limit_months=None, earlier_supplier_id=None,
    ) | changes
    kinds = {c: "boolean" for c in ("excluded", "in_matrix", "in_a", "in_b")}
    schema = ", ".join(f"{c} {kinds.get(c, 'int')}" for c in row)
    return spark.createDataFrame([tuple(row.values())], schema).selectExpr("*", "date'2030-01-01' as expiry")


def test_idle_stock_is_bought_only_for_an_unmet_mandatory_target(spark):
    suppliers = spark.createDataFrame([], "branch_id int, matrix_id int, supplier_id int, any_supplier boolean")
    cases = {
        (): 0,  # idle for 100 days, 90 allowed
        (("idle_days", 89),): 1,
        (("max_idle_days", None), ("idle_days", 0)): 0,
        (("in_b", True), ("t_b", 20)): 1,
        (("in_b", True), ("t_b", 20), ("stock", 20)): 0,
    }
    for changes, bought in cases.items():
        assert pur.size_offers(_candidate(spark, **dict(changes)), suppliers, RunOptions(AS_OF)).count() == bought, changes


def test_lots_need_the_days_that_their_donor_requires(spark):
    # 17 days left; one donor requires 17, the other 18, and the third link leaves shelf life out.
    lots = spark.createDataFrame(
        [(1, 5, 1, 50, donor, donor, 8, 5, 1, 3, 3, 3, days, 0, 0, 3, 0, 90) for donor, days in ((1, 17), (2, 18), (3, None))],
        "branch_id int, head_drug_id int, head_form_id int, demand_id int, donor_id int, lot_id int, sku_id int, drug_id int, form_id int, "
        "lot_qty int, lot_cap int, group_need int, shelf_days int, stock int, in_transit int, need_before int, idle_days int, max_idle_days int",
    ).selectExpr("*", "date'2024-02-01' as expiry")
    rules = spark.createDataFrame(
        [], "branch_id int, sku_id int, excluded boolean, in_matrix boolean, in_a boolean, in_b boolean, t_matrix int, t_a int, t_b int"
    )
    ranked = tr.rank_lots(lots, rules, spark.createDataFrame([(8,)], "sku_id int"), RunOptions(AS_OF))
    assert sorted(r.lot_id for r in ranked.collect()) == [1, 3]


def test_netting_closes_groups_met_in_full(spark):
    # Group 5 (rows 1 and 2) needs 10 and gets 10; group 6 needs 8 and gets 3.
    rows = spark.createDataFrame(
        [(1, 1, 5, 1, True, 10, 10, 10, False), (2, 1, 5, 1, False, 4, 4, 10, False), (3, 1, 6, 1, True, 8, 8, 8, False)],
        "demand_id long, branch_id long, head_drug_id long, head_form_id long, is_head boolean, need int, need_orig int, group_need int, complete boolean",
    )
    lines = spark.createDataFrame([(2, 1, 5, 1, 10), (3, 1, 6, 1, 3)], "demand_id long, branch_id long, head_drug_id long, head_form_id long, qty int")
    got = {r.demand_id: (r.need, r.group_need, r.complete) for r in pur.net_demand(rows, lines, member_too=True).collect()}
    assert got == {1: (0, 0, True), 2: (0, 0, True), 3: (5, 5, False)}


def test_an_empty_pool_is_told_without_pairing_branches_with_offers(spark):
    run = OrderRun(Context.open(spark, str(data_dir() / "sf0.001"), RunOptions(AS_OF)), checkpoint=False)
    assert run.warnings.count() > 0
    assert "whole_pool" not in vars(run.ctx)
    pooled = run.ctx.pooled_offers.select("offer_id")
    assert sorted(pooled.collect()) == sorted(run.ctx.whole_pool.select("offer_id").distinct().collect())


def test_without_pooled_offers_and_lots_every_branch_is_warned(spark):
    run = OrderRun(Context.open(spark, str(data_dir() / "sf0.001"), RunOptions(AS_OF)), checkpoint=False)
    run.ctx.pooled_offers = run.ctx.run_offers.where("false")
    run.donor_lots = spark.createDataFrame([], "lot_id long")
    warned = [r.warnings for r in run.warnings.collect()]
    assert warned and all(w[-1] == "empty_pool" for w in warned)
