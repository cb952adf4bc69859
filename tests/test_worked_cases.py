"""Small hand-made cases with known answers for the rules that decide quantities and edits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from restock.operators import budget as bud
from restock.operators import priorities as pr
from restock.operators import purchasing as pur
from restock.operators import transfers as tr

KEY = ["branch_id", "head_drug_id", "head_form_id"]


def test_budget_cut_keeps_order_and_does_not_let_cheaper_lines_back(spark):
    # Budget 100, a protected line costing 30, others costing 40, 35 and 5 in efficiency order.
    purchases = spark.createDataFrame(
        [
            (1, 1, 10, 1, 1, 1, Decimal("30.00"), Decimal("0.1")),
            (2, 1, 11, 2, 1, 1, Decimal("40.00"), Decimal("0.9")),
            (3, 1, 12, 3, 1, 1, Decimal("35.00"), Decimal("0.8")),
            (4, 1, 13, 4, 1, 1, Decimal("5.00"), Decimal("0.7")),
        ],
        "demand_id long, branch_id long, sku_id long, drug_id long, form_id long, qty int, price decimal(15,2), "
        "efficiency decimal(15,5)",
    )
    budget = spark.createDataFrame([(1, Decimal("100"), True)], "branch_id long, budget decimal(15,5), uses_budget boolean")
    mandatory = spark.createDataFrame([(1, 10)], "branch_id long, sku_id long")
    out = {r.demand_id: (r.qty, r.cut_qty) for r in bud.budget_cut(purchases, budget, mandatory).collect()}
    assert out == {1: (1, 0), 2: (1, 0), 3: (0, 1), 4: (0, 1)}


def test_supplier_tiers_prefer_recommended_part_over_cheaper_other(spark):
    # Need 10, pack 2, minimum 2: the recommended offer has stock 7, a cheaper other offer stock 9.
    sized = spark.createDataFrame(
        [
            (1, 5, 5, 100, 5, 5, 1, 7, 2, 2, 10, 7, Decimal("2.00"), True),
            (1, 5, 5, 100, 5, 5, 2, 8, 2, 2, 10, 9, Decimal("1.00"), True),
        ],
        "branch_id long, head_drug_id long, head_form_id long, demand_id long, drug_id long, form_id long, "
        "offer_id long, supplier_id long, pack int, min_qty int, qty int, offer_stock int, weighted_price decimal(15,2), "
        "exact_fit boolean",
    ).withColumn("expiry", F.lit(dt.date(2025, 1, 1)))
    rec = spark.createDataFrame([(1, 5, 5, 7)], "branch_id long, drug_id long, form_id long, supplier_id long")
    rows = pur.choose_supplier(sized, rec).collect()
    assert [(r.offer_id, r.tier, r.qty) for r in rows] == [(1, 3, 6)]


def _ranked(spark, need, caps):
    return spark.createDataFrame(
        [(1, 5, 5, 70, need, i + 1, cap, 100 + i, 9, 50, 5, 5) for i, cap in enumerate(caps)],
        "branch_id long, head_drug_id long, head_form_id long, demand_id long, group_need int, rank int, lot_cap int, lot_id long, "
        "donor_id long, sku_id long, drug_id long, form_id long",
    )


def test_multi_lot_fills_in_rank_order(spark):
    ranked = _ranked(spark, 10, [3, 4, 5])
    single = tr.single_lot(ranked)
    assert single.count() == 0
    got = sorted((r.lot_id, r.qty) for r in tr.multi_lot(ranked, single).collect())
    assert got == [(100, 3), (101, 4), (102, 3)]


def test_multi_lot_takes_at_most_ten_lots(spark):
    ranked = _ranked(spark, 12, [1] * 12)
    got = tr.multi_lot(ranked, tr.single_lot(ranked)).collect()
    assert len(got) == 10 and all(r.qty == 1 for r in got)


def test_single_lot_takes_first_covering_lot(spark):
    ranked = _ranked(spark, 4, [2, 6, 9])
    got = [(r.lot_id, r.qty) for r in tr.single_lot(ranked).collect()]
    assert got == [(101, 4)]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "demand_id long, kind string, lot_id long, qty int")


def test_trim_takes_excess_off_largest_transfer(spark):
    lines = _lines(spark, [(1, "transfer", 10, 4), (1, "transfer", 11, 3), (1, "purchase", None, 5)])
    need = spark.createDataFrame([(1, 10)], "demand_id long, need_orig int")
    got = sorted((r.lot_id, r.qty) for r in tr.trim_transfers(lines, need).where("kind = 'transfer'").collect())
    assert got == [(10, 2), (11, 3)]


def test_trim_drops_a_transfer_trimmed_to_zero(spark):
    lines = _lines(spark, [(1, "transfer", 10, 2), (1, "transfer", 11, 1), (1, "purchase", None, 12)])
    need = spark.createDataFrame([(1, 10)], "demand_id long, need_orig int")
    got = sorted((r.lot_id, r.qty) for r in tr.trim_transfers(lines, need).where("kind = 'transfer'").collect())
    assert got == [(11, 1)]


PRIORITY_ROWS = "owner_id long, drug_id long, form_id long, maker_id long, priority int, in_use boolean, changed_at timestamp_ntz, changed_by string"
EDITS = "msg_id long, sent_at timestamp_ntz, user_name string, owner_id long, drug_id long, form_id long, maker_id long, priority int"


def test_priority_edit_displaces_holder_and_moves_on(spark):
    # X = 1, Y = 2; set Y to 1, then Y to 3: X loses 1 and stays empty.
    t = dt.datetime(2024, 1, 2)
    rows = spark.createDataFrame([(1, 5, 5, 1, 1, True, t, "a"), (1, 5, 5, 2, 2, True, t, "a")], PRIORITY_ROWS)
    edits = spark.createDataFrame([(10, t, "u", 1, 5, 5, 2, 1), (11, t, "u", 1, 5, 5, 2, 3)], EDITS)
    got = {r.maker_id: r.priority for r in pr.priority_set(rows, edits).collect()}
    assert got == {1: None, 2: 3}


def test_unchanged_priority_displaces_nobody(spark):
    # Stored priorities may repeat; setting a maker to the value it holds changes nothing.
    t = dt.datetime(2024, 1, 2)
    rows = spark.createDataFrame([(1, 5, 5, 1, 2, True, t, "a"), (1, 5, 5, 2, 2, True, t, "a")], PRIORITY_ROWS)
    edits = spark.createDataFrame([(10, t, "u", 1, 5, 5, 1, 2)], EDITS)
    got = {r.maker_id: r.priority for r in pr.priority_set(rows, edits).collect()}
    assert got == {1: 2, 2: 2}
    assert pr.priority_log(rows, edits).count() == 0


def test_cleanup_removes_only_makers_that_leave(spark):
    # Head product (1, 1) has makers 1 and 2; a member (2, 2) with makers 2 and 3 is disabled.
    skus = spark.createDataFrame(
        [(11, 1, 1, 1, True), (12, 1, 1, 2, True), (22, 2, 2, 2, True), (23, 2, 2, 3, True)],
        "sku_id long, drug_id long, form_id long, maker_id long, active boolean",
    )
    subs = spark.createDataFrame(
        [(100, 100, 7, 9, 1, 1, False), (101, 100, 7, 9, 2, 2, False)],
        "member_id long, parent_member_id long, default_id long, owner_id long, drug_id long, form_id long, disabled boolean",
    )
    disabled = spark.createDataFrame(
        [(1, 101, 9, 2, 2, 7, 1, 1)],
        "msg_id long, member_id long, owner_id long, drug_id long, form_id long, default_id long, head_drug_id long, head_form_id long",
    )
    t = dt.datetime(2024, 1, 2)
    prio = spark.createDataFrame(
        [(9, 1, 1, m, m, True, t, "a") for m in (1, 2, 3)], PRIORITY_ROWS
    )
    left = pr.priority_cleanup(prio, pr.orphan_makers(disabled, subs, skus))
    assert sorted(r.maker_id for r in left.collect()) == [1, 2]


def test_run_price_lists_equal_filtered_full_load(spark):
    # Made-up rows: offer 2's late correction moves it from list 10 to list 11, offer 3 repeats exactly.
    from restock.sources.price_list import load_price_list, load_price_lists

    offers = spark.createDataFrame(
        [
            (1, 10, dt.datetime(2024, 1, 1), Decimal("1.00")),
            (1, 10, dt.datetime(2024, 1, 2), Decimal("2.00")),
            (2, 10, dt.datetime(2024, 1, 1), Decimal("3.00")),
            (2, 11, dt.datetime(2024, 1, 3), Decimal("4.00")),
            (3, 10, dt.datetime(2024, 1, 1), Decimal("5.00")),
            (3, 10, dt.datetime(2024, 1, 1), Decimal("5.00")),
            (4, 12, dt.datetime(2024, 1, 1), Decimal("6.00")),
        ],
        "offer_id long, price_list_id long, loaded_at timestamp_ntz, price decimal(15,2)",
    )
    for c in ("sku_id", "drug_id", "form_id", "maker_id", "supplier_id", "offer_stock", "min_qty", "pack"):
        offers = offers.withColumn(c, F.lit(1).cast("long" if c.endswith("_id") else "int"))
    offers = (
        offers.withColumn("supplier_name", F.lit(" s "))
        .withColumn("maker_price", F.col("price"))
        .withColumn("expiry", F.lit(dt.date(2025, 1, 1)))
        .withColumn("discounted", F.lit(False))
    )
    lists = spark.createDataFrame([(10,), (11,)], "price_list_id long")
    got = {(r.offer_id, r.price_list_id, r.price) for r in load_price_lists(offers, lists).collect()}
    full = load_price_list(offers).where("price_list_id in (10, 11)")
    assert got == {(r.offer_id, r.price_list_id, r.price) for r in full.collect()}
    assert got == {(1, 10, Decimal("2.00")), (2, 11, Decimal("4.00")), (3, 10, Decimal("5.00"))}
