"""Dead-stock gate: may a SKU be transferred or bought for a demand row?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_flags(mandatory: DataFrame, skus_of_matrices: DataFrame, programme_a: DataFrame, programme_b: DataFrame) -> DataFrame:
    """Per (branch, SKU) in a mandatory set: set flags and each set's own target."""
    m = skus_of_matrices.select("branch_id", "sku_id", F.col("target_stock").alias("t_matrix"))
    a = programme_a.select("branch_id", "sku_id", F.col("target").alias("t_a"))
    b = programme_b.select("branch_id", "sku_id", F.col("target").alias("t_b"))
    return (
        mandatory.select("branch_id", "sku_id", "in_matrix", "in_a", "in_b")
        .join(m, ["branch_id", "sku_id"], "left")
        .join(a, ["branch_id", "sku_id"], "left")
        .join(b, ["branch_id", "sku_id"], "left")
    )


def sku_rules(skus_of_matrices: DataFrame, flags: DataFrame) -> DataFrame:
    """Per (branch, SKU) with any rule: its matrix settings and its mandatory sets."""
    m = skus_of_matrices.select("branch_id", "sku_id", "matrix_id", "target_stock", "order_floor", "excluded")
    return m.join(flags, ["branch_id", "sku_id"], "full_outer")


def target_met(target: Column) -> Column:
    """Whether a row's stock reaches a set's target and its need before uplift is below it."""
    return (F.col("stock") + F.col("in_transit") >= target) & (F.col("need_before") < target)


def passes() -> Column:
    """Gate predicate over ``stock, in_transit, need_before, idle_days, max_idle_days`` and set flags.

    A SKU in no mandatory set passes while idle days stay below the limit (a
    null limit fails).  A programme A SKU passes unless its target is met and
    the stock is idle; programme B and matrix SKUs pass unless their target is
    met.  Unknown facts pass the last three tests, as NOT EXISTS does.
    """
    idle_days = F.coalesce(F.col("idle_days"), F.lit(0))
    idle = idle_days >= F.col("max_idle_days")
    in_m = F.coalesce(F.col("in_matrix"), F.lit(False))
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    free = ~in_m & ~in_a & ~in_b & F.coalesce(idle_days < F.col("max_idle_days"), F.lit(False))
    a_ok = in_a & F.coalesce(~(target_met(F.coalesce(F.col("t_a"), F.lit(0))) & idle), F.lit(True))
    b_ok = in_b & ~F.coalesce(target_met(F.col("t_b")), F.lit(False))
    m_ok = in_m & ~F.coalesce(target_met(F.col("t_matrix")), F.lit(False))
    return F.coalesce(free | a_ok | b_ok | m_ok, F.lit(False))


def apply_gate(rows: DataFrame, flags: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``passes`` to rows of ``branch_id, sku_id`` and the demand figures."""
    out = rows.join(flags, ["branch_id", "sku_id"], "left").join(
        profile.select("branch_id", "max_idle_days"), "branch_id", "left"
    )
    return out.withColumn("passes", passes()).drop("in_matrix", "in_a", "in_b", "t_matrix", "t_a", "t_b", "max_idle_days")


def dead_stock_gate(inherited: DataFrame, active_skus: DataFrame, flags: DataFrame, profile: DataFrame) -> DataFrame:
    """Gate of every demand row against each active SKU of its product, judged before uplift."""
    rows = inherited.select(
        "demand_id", "branch_id", "drug_id", "form_id", "stock", "in_transit", "idle_days",
        F.col("need").alias("need_before"),
    ).join(active_skus.select("sku_id", "drug_id", "form_id"), ["drug_id", "form_id"])
    return apply_gate(rows, flags, profile)
