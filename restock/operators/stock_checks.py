"""Checks of stock over time: lots that will expire unsold, and past transfers against what donors could spare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import date_lit, first_by, is_true
from restock.operators.transfers import usable_lots
from restock.options import RunOptions

PRODUCT = ["drug_id", "form_id"]


def write_off_forecast(lots: DataFrame, skus: DataFrame, rows: DataFrame, options: RunOptions) -> DataFrame:
    """What of each lot will be unsold when it expires, if the branch sells its product at a steady daily rate.

    ``rows`` are the branches' current demand rows with ``daily_sales``.  A
    branch sells a product's lots one after the other, by expiry.  Up to a
    lot's expiry it can't have sold more than its rate allows, nor more than
    the lots up to there hold; what was lost on an earlier lot stays lost.  So
    the quantity sold up to lot k is ``held(k) + min(0, allowed(j) - held(j))``
    for the worst lot j up to k, and running sums and minima give it.
    """
    held = usable_lots(lots).where(F.col("expiry").isNotNull()).join(skus.select("sku_id", *PRODUCT), "sku_id")
    held = held.join(rows.select("branch_id", *PRODUCT, "daily_sales"), ["branch_id", *PRODUCT], "left")
    turn = Window.partitionBy("branch_id", *PRODUCT).orderBy("expiry", "lot_id")
    upto = turn.rowsBetween(Window.unboundedPreceding, 0)
    days = F.greatest(F.datediff("expiry", date_lit(options.as_of_date)), F.lit(0))
    rate = F.greatest(F.coalesce("daily_sales", F.lit(0)), F.lit(0)).cast("decimal(15,5)")
    held = held.withColumn("held", F.sum("qty").over(upto)).withColumn("spare", rate * days - F.col("held"))
    held = held.withColumn("sold", F.col("held") + F.least(F.lit(0), F.min("spare").over(upto)))
    own = F.col("sold") - F.coalesce(F.lag("sold").over(turn), F.lit(0))
    return held.select(
        "lot_id", "branch_id", "sku_id", "expiry", "qty", (F.col("qty") - own).cast("decimal(15,5)").alias("unsold_qty")
    )


def runs_at(clocks: DataFrame, demand_runs: DataFrame) -> DataFrame:
    """The newest run of each branch at each of its clocks, if made since the start of the day before (ties: highest id).

    ``clocks`` holds ``branch_id, clock``.  Runs meet clocks by branch and day,
    so a long history is never searched through.
    """
    day = F.to_date("clock")
    asked = clocks.distinct().withColumn("day", F.explode(F.array(day, F.date_sub(day, 1))))
    runs = demand_runs.select("branch_id", "run_id", "created_at", F.to_date("created_at").alias("day"))
    found = asked.join(runs, ["branch_id", "day"]).where(F.col("created_at") <= F.col("clock"))
    newest = found.groupBy("branch_id", "clock").agg(F.max(F.struct("created_at", "run_id")).alias("r"))
    return newest.select("branch_id", "clock", "r.run_id")


def placed_transfer_check(
    placed: DataFrame, demand_runs: DataFrame, demand: DataFrame, skus: DataFrame, branches: DataFrame
) -> DataFrame:
    """Whether the donor of each placed transfer could spare it by its demand run at the time of the order.

    ``drawn`` is what all orders together took of the product under that run.
    """
    orders = demand_runs.select(F.col("run_id").alias("order_id"), F.col("created_at").alias("ordered_at"))
    donors = branches.select(F.col("branch_id").alias("donor_id"), "is_warehouse")
    lines = placed.where(F.col("donor_id").isNotNull()).select("line_id", "order_id", "donor_id", "sku_id", "qty")
    lines = lines.join(orders, "order_id", "left").join(skus.select("sku_id", *PRODUCT), "sku_id", "left").join(donors, "donor_id", "left")
    clocks = lines.where(F.col("ordered_at").isNotNull()).select(F.col("donor_id").alias("branch_id"), F.col("ordered_at").alias("clock"))
    runs = runs_at(clocks, demand_runs).toDF("donor_id", "ordered_at", "donor_run_id")
    lines = lines.join(runs, ["donor_id", "ordered_at"], "left")
    key = ["donor_run_id", *PRODUCT]
    taken = lines.where(F.col("donor_run_id").isNotNull() & F.col("drug_id").isNotNull()).groupBy(*key).agg(
        F.sum("qty").cast("bigint").alias("drawn")
    )
    wanted = demand.withColumnRenamed("run_id", "donor_run_id").join(taken.select(*key), key, "left_semi")
    spare = first_by(wanted, key, [F.col("demand_id")], ["excess"])
    lines = lines.join(taken.join(spare, key, "left"), key, "left")
    status = (
        F.when(F.col("ordered_at").isNull(), "unknown_order")
        .when(is_true("is_warehouse"), "warehouse")
        .when(F.col("donor_run_id").isNull(), "no_run")
        .when(F.coalesce("excess", F.lit(0)) <= 0, "no_excess")
        .when(F.col("drawn") > F.col("excess"), "overdrawn")
        .otherwise("covered")
    )
    return lines.select("line_id", "donor_id", "ordered_at", "donor_run_id", "excess", "drawn", status.alias("status"))
