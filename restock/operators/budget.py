"""Budget: cut the least efficient unprotected purchases, and mark excludable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import is_true


def budget_order() -> list[Column]:
    """Order of purchases for the cut: efficiency descending (nulls last), product, demand row."""
    return [F.col("efficiency").desc_nulls_last(), F.col("drug_id"), F.col("form_id"), F.col("demand_id")]


def budget_cut(purchases: DataFrame, budget: DataFrame, mandatory: DataFrame) -> DataFrame:
    """Zero purchases whose running cost exceeds the room left after protected purchases.

    Applies where the branch uses a budget.  Protected purchases are those of
    SKUs in a mandatory set; ``room`` is the budget less their cost and may be
    negative.  A cut line keeps ``cut_qty = qty`` and gets ``qty = 0``; a later,
    cheaper line is not let back in.  Transfers cost nothing and are not here.
    """
    sets = mandatory.select("branch_id", "sku_id", F.lit(True).alias("protected"))
    p = purchases.join(sets, ["branch_id", "sku_id"], "left").withColumn("protected", is_true("protected"))
    p = p.join(budget.select("branch_id", "budget", "uses_budget"), "branch_id", "left")
    p = p.withColumn("cost", (F.col("qty") * F.col("price")).cast("decimal(25,2)"))
    protected_cost = p.where(F.col("protected")).groupBy("branch_id").agg(F.sum("cost").alias("protected_cost"))
    p = p.join(protected_cost, "branch_id", "left").withColumn(
        "room", F.col("budget") - F.coalesce(F.col("protected_cost"), F.lit(0))
    )
    w = Window.partitionBy("branch_id", "protected").orderBy(*budget_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = F.sum("cost").over(w)
    cut = is_true("uses_budget") & ~F.col("protected") & (running > F.col("room"))
    p = p.withColumn("is_cut", F.coalesce(cut, F.lit(False)))
    return (
        p.withColumn("cut_qty", F.when(F.col("is_cut"), F.col("qty")).otherwise(F.lit(0)).cast("int"))
        .withColumn("qty", F.when(F.col("is_cut"), F.lit(0)).otherwise(F.col("qty")).cast("int"))
        .drop("protected_cost", "budget", "uses_budget")
    )


def excludable(lines: DataFrame, budget: DataFrame, mandatory: DataFrame) -> DataFrame:
    """Mark lines of budgeted branches whose SKU is in no mandatory set, transfers included."""
    sets = mandatory.select("branch_id", "sku_id", F.lit(True).alias("in_set"))
    out = lines.join(sets, ["branch_id", "sku_id"], "left").join(
        budget.select("branch_id", F.col("uses_budget").alias("b_uses")), "branch_id", "left"
    )
    return out.withColumn("excludable", is_true("b_uses") & ~is_true("in_set")).drop("in_set", "b_uses")
