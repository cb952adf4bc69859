"""Many orders in one plan: order requests turned into branches of their own.

A request asks for one customer's order from chosen demand runs and one price
list.  Each (request, branch) pair acts as a branch of its own through every
stage: ``branch_id`` becomes the pair ``(request_id, branch_id)`` and
``demand_id`` the pair ``(request_id, demand_id)``.  So the stages that order
for all branches order for all requests, in the same number of jobs, and a
branch named by several requests is served in each without mixing them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.options import MODE_SAME_SUPPLIER, RULES


@dataclass(frozen=True)
class Requests:
    """``places``: one row per request and branch with its run, price list and switches.

    A reorder also brings ``suppliers`` (``branch_id, supplier_id, weight``) and
    ``limits`` (``branch_id, budget, uses_budget``), which replace the stored ones.
    """

    places: DataFrame
    suppliers: DataFrame | None = None
    limits: DataFrame | None = None


def pair(name: str) -> Column:
    """A stored id made distinct per request."""
    return F.struct("request_id", name)


def request_places(requests: DataFrame, branches: DataFrame, demand_runs: DataFrame) -> DataFrame:
    """The branches that each request orders for: ``request_id, home_id, run_id, price_list_id, keep_supplier, switched_off``.

    They are branches of the request's customer with one of its runs (the
    highest id if several).  Unknown runs and other customers' runs are
    ignored; an unknown name in ``switched_off`` leaves out nothing.
    """
    asked = requests.select("request_id", "customer_id", F.explode("run_ids").alias("run_id"))
    runs = demand_runs.select("run_id", F.col("branch_id").alias("home_id"))
    homes = branches.select(F.col("branch_id").alias("home_id"), "customer_id")
    chosen = asked.join(runs, "run_id").join(homes, ["home_id", "customer_id"]).groupBy("request_id", "home_id").agg(
        F.max("run_id").alias("run_id")
    )
    terms = requests.select(
        "request_id", "price_list_id", F.coalesce(F.col("mode") == MODE_SAME_SUPPLIER, F.lit(False)).alias("keep_supplier"),
        F.coalesce("switched_off", F.array().cast("array<string>")).alias("switched_off"),
    )
    return chosen.join(terms, "request_id")


def new_orders(requests: DataFrame, branches: DataFrame, demand_runs: DataFrame) -> Requests:
    """Requests for new orders, under the stored suppliers and budgets."""
    return Requests(request_places(requests, branches, demand_runs))


def reorders(requests: DataFrame, branches: DataFrame, demand_runs: DataFrame) -> Requests:
    """Requests that re-place earlier demand with the earlier order's own suppliers and budget limits.

    A supplier without a weight counts 1, and one listed twice keeps its lowest
    weight.  A branch without a positive limit has no budget.
    """
    places = request_places(requests, branches, demand_runs)
    pairs = places.select("request_id", F.col("home_id").alias("branch_id"), "switched_off")
    listed = requests.select("request_id", F.explode("suppliers").alias("s")).select("request_id", "s.*")
    weight = F.when(F.array_contains("switched_off", "supplier_weights"), 1).otherwise(F.coalesce("weight", F.lit(1)))
    suppliers = (
        listed.join(pairs, ["request_id", "branch_id"])
        .groupBy(pair("branch_id").alias("branch_id"), "supplier_id")
        .agg(F.min(weight.cast("decimal(18,0)")).alias("weight"))
    )
    limits = requests.select("request_id", F.explode("limits").alias("l")).select("request_id", "l.*").where("amount > 0")
    limits = limits.groupBy("request_id", "branch_id").agg(F.max("amount").alias("budget"))
    limits = pairs.join(limits, ["request_id", "branch_id"], "left").select(
        pair("branch_id").alias("branch_id"), F.coalesce("budget", F.lit(0)).cast("decimal(15,5)").alias("budget"),
        F.col("budget").isNotNull().alias("uses_budget"),
    )
    return Requests(places, suppliers, limits)


def variants(runs: DataFrame) -> Requests:
    """The same order for all branches once with every rule (request ``none``) and once without each."""
    rules = F.explode(F.array(*[F.lit(r) for r in ("none", *RULES)]))
    places = runs.select(rules.alias("request_id"), F.col("branch_id").alias("home_id"), "run_id", "price_list_id")
    return Requests(places.withColumns({"keep_supplier": F.lit(False), "switched_off": F.array("request_id")}))


def requested_branches(branches: DataFrame, places: DataFrame) -> DataFrame:
    """Stored branches once for each request that orders for them, with a switch ``use_<rule>`` for each rule."""
    own = places.select("request_id", "home_id", "keep_supplier", "switched_off")
    out = branches.withColumnRenamed("branch_id", "home_id").join(own, "home_id")
    out = out.withColumn("branch_id", F.struct("request_id", F.col("home_id").alias("branch_id")))
    return out.withColumns({f"use_{r}": ~F.array_contains("switched_off", r) for r in RULES}).drop("switched_off", "request_id")


def stored_ids(df: DataFrame) -> DataFrame:
    """Results with ``request_id`` beside the ids as they are stored."""
    pairs = [c for c in ("branch_id", "demand_id") if c in df.columns]
    out = df.withColumn("request_id", F.col(pairs[0])["request_id"])
    return out.withColumns({c: F.col(c)[c] for c in pairs}).select("request_id", *df.columns)
