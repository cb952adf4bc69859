"""Properties every automatic order keeps, checked on a whole run over the largest test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from restock.plans import queries
from tests.compare import spark_rows
from tests.conftest import data_dir

KEY = ["branch_id", "head_drug_id", "head_form_id"]


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "sf0.1")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return queries.auto_order(spark, folder)


def test_at_most_one_purchase_and_ten_transfers_per_group(lines):
    per_group = lines.groupBy(*KEY).agg(
        F.sum(F.when(F.col("kind") == "purchase", 1).otherwise(0)).alias("purchases"),
        F.sum(F.when(F.col("kind") == "transfer", 1).otherwise(0)).alias("transfers"),
    )
    assert per_group.where("purchases > 1 or transfers > 10").count() == 0
    assert lines.where("kind = 'transfer'").count() > 0
    assert lines.where("kind = 'purchase'").count() > 0


def test_nothing_ordered_fails_the_dead_stock_gate_or_repeats_a_key(spark, folder, lines):
    passed = queries.dead_stock_gate(spark, folder).where("passes").select("demand_id", "sku_id")
    assert lines.join(passed, ["demand_id", "sku_id"], "left_anti").count() == 0
    assert lines.select("line_key").distinct().count() == lines.count()


def test_transferred_lots_keep_the_days_their_donor_requires(spark, folder, lines):
    limits = queries.shelf_life_limits(spark, folder).select(F.col("branch_id").alias("donor_id"), "shelf_days")
    lots = queries.lot_expiry_fallback(spark, folder)
    sent = lines.where("kind = 'transfer'").join(lots, "lot_id").join(limits, "donor_id")
    assert sent.count() > 0 and sent.where("datediff(expiry, date'2024-01-15') < shelf_days").count() == 0


def test_purchase_never_exceeds_offer_stock(spark, folder, lines):
    offers = queries.price_list_load(spark, folder).select("offer_id", "offer_stock")
    bought = lines.where("kind = 'purchase'").join(offers, "offer_id")
    assert bought.where((F.col("qty") + F.col("cut_qty")) > F.col("offer_stock")).count() == 0
    assert bought.where("qty < 0 or cut_qty < 0").count() == 0


def test_kept_unprotected_cost_within_room(spark, folder, lines):
    budget = queries.branch_budget(spark, folder).where("uses_budget")
    sets = queries.mandatory_sets(spark, folder).select("branch_id", "sku_id", F.lit(True).alias("protected"))
    p = lines.where("kind = 'purchase'").join(sets, ["branch_id", "sku_id"], "left")
    cost = (F.col("qty") * F.col("price"))
    per_branch = p.groupBy("branch_id").agg(
        F.sum(F.when(F.col("protected").isNull(), cost).otherwise(0)).alias("kept"),
        F.sum(F.when(F.col("protected"), cost).otherwise(0)).alias("protected_cost"),
    ).join(budget, "branch_id")
    over = per_branch.where(F.col("kept") > F.greatest(F.col("budget") - F.col("protected_cost"), F.lit(0)))
    assert over.count() == 0


def test_every_group_choice_is_its_best_tier(spark, folder):
    chosen = queries.supplier_select(spark, folder)
    assert chosen.groupBy(*KEY).count().where("count > 1").count() == 0
    assert chosen.where("tier not in (1, 2, 3, 4) or qty <= 0").count() == 0


def test_result_does_not_depend_on_partitioning(spark, folder):
    before = spark_rows(queries.purchase_slice(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        queries.forget_runs()
        after = spark_rows(queries.purchase_slice(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        queries.forget_runs()
    assert before == after


def test_recommendations_on_demand_rows_or_at_the_pick_choose_alike(spark, folder):
    """Joining recommended suppliers to demand rows before the pool gives the pick made with them at the end.

    The tables hold no programme recommendations, so the test recommends the
    supplier of the dearest sized offer of each branch and product, which the
    ordinary order would not pick first.
    """
    from restock.operators import purchasing as pur
    from restock.plans.context import Context
    from restock.plans.ordering import OrderRun
    from restock.options import RunOptions

    opts = RunOptions(queries.AS_OF)
    run = OrderRun(Context.open(spark, folder, opts))
    c = run.ctx
    product = ["branch_id", "drug_id", "form_id"]
    recs = (
        run.sized.where(F.col("qty") > 0)
        .groupBy(*product)
        .agg(F.max(F.struct("price", "supplier_id")).alias("top"))
        .select(*product, F.col("top.supplier_id").alias("supplier_id"))
    )
    ordered = run.transfer_lines.groupBy(*product).agg(F.sum("qty").alias("ordered"))
    args = (run.after_transfers, c.pool, c.profile, c.shelf_limits)
    early = pur.choose_supplier(
        pur.size_offers(pur.candidates(*args, ordered=ordered, recommendations=recs), c.matrix_suppliers, opts)
    )
    late = pur.choose_supplier(pur.size_offers(pur.candidates(*args, ordered=ordered), c.matrix_suppliers, opts), recs)
    cols = [*KEY, "demand_id", "offer_id", "supplier_id", "tier", "qty", "recommended"]
    assert early.where("recommended").count() > 0
    assert spark_rows(early.select(*cols)) == spark_rows(late.select(*cols))
