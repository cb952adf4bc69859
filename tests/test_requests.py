"""Requested orders: each request is an order of its own, and equals the automatic order where it asks for the same."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from restock.operators import requests as req
from restock.operators import settings as st
from restock.options import RunOptions
from restock.plans import queries
from restock.plans.context import Context
from restock.plans.ordering import OrderRun
from restock.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_dir

LINE = ["kind", "demand_id", "branch_id", "sku_id", "offer_id", "lot_id", "qty", "cut_qty", "price", "excludable"]
REQUEST = (
    "request_id long, mode string, customer_id long, price_list_id long, run_ids array<long>, switched_off array<string>, "
    "suppliers array<struct<branch_id:long,supplier_id:long,weight:int>>, limits array<struct<branch_id:long,amount:decimal(15,5)>>"
)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, str(data_dir() / "sf0.1"))


def test_requests_for_current_runs_give_each_customers_part_of_the_whole_order(spark, tables):
    options = RunOptions(queries.AS_OF)
    runs = st.current_runs(tables.demand_runs, options).join(tables.branches.select("branch_id", "customer_id"), "branch_id")
    asked = runs.groupBy("customer_id").agg(
        F.collect_list("run_id").alias("run_ids"), F.min("price_list_id").alias("price_list_id"), F.max("price_list_id").alias("other")
    ).where("price_list_id = other")
    # Every customer asks twice: once for the plain order, once without transfers.
    asked = asked.select(
        "customer_id", "price_list_id", "run_ids", F.lit("new").alias("mode"),
        F.explode(F.array(F.lit("nothing"), F.lit("transfers"))).alias("rule"),
    ).withColumn("request_id", F.struct("customer_id", "rule")).withColumn("switched_off", F.array("rule"))
    lines = req.stored_ids(
        OrderRun(Context(tables, options, requests=req.new_orders(asked, tables.branches, tables.demand_runs))).lines
    )
    whole = queries.order_lines(spark, tables.folder).join(tables.branches, "branch_id").join(asked.select("customer_id").distinct(), "customer_id")
    plain = lines.where("request_id.rule = 'nothing'")
    assert whole.where("kind = 'transfer'").count() > 0
    assert spark_rows(plain.select(*LINE)) == spark_rows(whole.select(*LINE))
    without = lines.where("request_id.rule = 'transfers'")
    assert without.count() > 0 and without.where("kind = 'transfer'").count() == 0


def test_places_take_the_customers_highest_run_and_ignore_others(spark):
    requests = spark.createDataFrame([(1, "new", 7, 30, [11, 12, 13, 99], None, None, None)], REQUEST)
    branches = spark.createDataFrame([(1, 7), (2, 8)], "branch_id long, customer_id long")
    runs = spark.createDataFrame([(11, 1), (12, 1), (13, 2)], "run_id long, branch_id long")
    got = req.request_places(requests, branches, runs).select("request_id", "home_id", "run_id", "price_list_id", "switched_off")
    assert [tuple(r) for r in got.collect()] == [(1, 1, 12, 30, [])]


def test_reorders_bring_their_own_suppliers_and_limits(spark):
    suppliers = [(1, 5, 3), (1, 5, 2), (1, 6, None), (2, 5, 1)]
    limits = [(1, Decimal(10)), (1, Decimal(40)), (2, Decimal(0))]
    rows = [(1, "same_supplier", 7, 30, [11, 12], None, suppliers, limits), (2, "lowest_price", 7, 30, [11], ["supplier_weights"], suppliers, None)]
    branches = spark.createDataFrame([(1, 7), (2, 7)], "branch_id long, customer_id long")
    runs = spark.createDataFrame([(11, 1), (12, 2)], "run_id long, branch_id long")
    got = req.reorders(spark.createDataFrame(rows, REQUEST), branches, runs)
    weights = {(*r.branch_id, r.supplier_id): int(r.weight) for r in got.suppliers.collect()}
    assert weights == {(1, 1, 5): 2, (1, 1, 6): 1, (1, 2, 5): 1, (2, 1, 5): 1, (2, 1, 6): 1}
    budgets = {tuple(r.branch_id): (int(r.budget), r.uses_budget) for r in got.limits.collect()}
    assert budgets == {(1, 1): (40, True), (1, 2): (0, False), (2, 1): (0, False)}
    assert {r.request_id: r.keep_supplier for r in got.places.collect()} == {1: True, 2: False}
