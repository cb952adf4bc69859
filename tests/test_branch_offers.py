"""What a branch can buy, and that pairs of branch and offer stay where they are made."""

from __future__ import annotations

from pyspark.sql import DataFrame

from restock.operators.offers import branch_offers
from restock.session import partitioning_kept

RULES = "branch_id long, sku_id long, matrix_id long, target_stock int, order_floor decimal(15,5), excluded boolean"


def _offers(spark) -> DataFrame:
    """Two branches share a list of three suppliers; the second doesn't use supplier 3."""
    wanted = [(b, 7, 1, 10, 1, 10, 1) for b in (1, 2)]
    listed = [(100 + s, 1, 10, 1, sku, 5, s) for s in (1, 2, 3) for sku in (50, 51)]
    return branch_offers(
        spark.createDataFrame(wanted, "branch_id long, owner_id long, price_list_id long, drug_id long, form_id long, head_drug_id long, head_form_id long"),
        spark.createDataFrame(listed, "offer_id long, price_list_id long, drug_id long, form_id long, sku_id long, maker_id long, supplier_id long"),
        spark.createDataFrame([(50,)], "sku_id long"),
        spark.createDataFrame([(1, 1, 1), (1, 3, 2), (2, 1, 4)], "branch_id long, supplier_id long, weight int"),
        spark.createDataFrame([(1, True), (2, False)], "branch_id long, use_blocks boolean"),
        spark.createDataFrame([(2, 50, 9, 3, None, True)], RULES),
        spark.createDataFrame([(7, 50, 6)], "owner_id long, sku_id long, weight int"),
        spark.createDataFrame(
            [(7, "owner", "deny", [(1, 50, None, False, [(3, False)])])],
            "party_id long, kind string, block_mode string, block_rules array<struct<rule_id long, sku_id long, maker_id long,"
            " disabled boolean, exceptions array<struct<supplier_id long, disabled boolean>>>>",
        ),
    )


def test_branch_offers(spark):
    rows = _offers(spark).select("branch_id", "offer_id", "supplier_weight", "maker_weight", "blocked", "matrix_id", "excluded")
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == [
        (1, 101, 1, 6, True, None, False), (1, 103, 2, 6, False, None, False), (2, 101, 4, 6, False, 9, True),
    ]


def test_pairs_stay_where_they_are_made(spark):
    """No shuffle stands above the join of demand and price list."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with partitioning_kept(spark):
            node = _offers(spark)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    names = []
    while "Join" not in node.nodeName() or "price_list_id" not in node.simpleString(1000).split("],")[0]:
        names.append(node.nodeName())
        node = node.children().apply(0)
    assert "Exchange" not in names and "ShuffledHashJoin" in names
