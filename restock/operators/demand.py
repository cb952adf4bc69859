"""Demand: selection, inheritance within substitute groups, group rows and uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import first_by, is_true, not_true, round_half_up_int
from restock.operators.groups import product_heads
from restock.options import RunOptions

KEY = ["branch_id", "head_drug_id", "head_form_id"]


def demand_select(
    demand: DataFrame,
    runs: DataFrame,
    owners: DataFrame,
    branches: DataFrame,
    groups: DataFrame,
    options: RunOptions,
) -> DataFrame:
    """Demand rows to serve in this run.

    ``runs`` holds each branch's current run.  ``need`` is the sales need,
    or the matrix need when that is null or 0.  A row is served when its need
    is positive or its product belongs to an enabled group of the branch's
    owner (where ``branches`` pools substitutes), unless the branch has
    delisted the product; a reorder keeps delisted products.  ``cover_cap`` is
    ``cover_days`` of sales, rounded half up.  Exact repeated rows count once;
    a product repeated under another id is kept.  The earlier supplier stays
    only where a reorder has to keep it.
    """
    # Narrow to the current runs first: repeated rows are exact copies of one run's row.
    rows = demand.join(runs.select("run_id", "branch_id", "price_list_id"), "run_id").dropDuplicates(["branch_id", "demand_id"])
    rows = rows.join(owners.select("branch_id", "customer_id", "owner_id"), "branch_id", "left").join(
        branches.select("branch_id", "use_substitutes", "keep_supplier"), "branch_id", "left"
    )
    need = F.coalesce(F.when(F.col("sales_need") != 0, F.col("sales_need")), F.col("matrix_need"))
    grouped = groups.select("owner_id", "drug_id", "form_id").distinct().withColumn("in_group", F.lit(True))
    rows = rows.withColumn("need", need).join(grouped, ["owner_id", "drug_id", "form_id"], "left")
    rows = rows.withColumn("in_group", is_true("in_group") & is_true("use_substitutes"))
    delisted = (
        branches.select("branch_id", F.explode("delisted").alias("d"))
        .where(not_true("d.disabled"))
        .select("branch_id", F.col("d.drug_id").alias("drug_id"), F.col("d.form_id").alias("form_id"))
    )
    kept = rows.where((F.col("need") > 0) | F.col("in_group"))
    if not options.is_reorder:
        kept = kept.join(delisted, ["branch_id", "drug_id", "form_id"], "left_anti")
    cover = round_half_up_int(F.col("daily_sales") * options.cover_days)
    return kept.select(
        "demand_id",
        "branch_id",
        "run_id",
        "price_list_id",
        "customer_id",
        "owner_id",
        "drug_id",
        "form_id",
        F.col("need").cast("int").alias("need"),
        cover.alias("cover_cap"),
        "stock",
        "in_transit",
        "idle_days",
        "excess",
        "efficiency",
        F.when(F.col("keep_supplier"), F.col("supplier_id")).alias("supplier_id"),
        "in_group",
    )


def demand_inherit(selected: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach each row's group head and copy the head's figures onto members.

    A member takes need, cover cap, stock, transit and idle days from the head
    product's row in the same run (lowest id), or nulls when the head has no
    row.  Efficiency stays the member's own.
    """
    heads = product_heads(groups)
    rows = selected.join(heads, ["owner_id", "drug_id", "form_id"], "left")
    rows = rows.withColumn("head_drug_id", F.coalesce(F.when(F.col("in_group"), F.col("head_drug_id")), "drug_id")).withColumn(
        "head_form_id", F.coalesce(F.when(F.col("in_group"), F.col("head_form_id")), "form_id")
    )
    figures = ["need", "cover_cap", "stock", "in_transit", "idle_days"]
    head_rows = first_by(selected, ["branch_id", "drug_id", "form_id"], [F.col("demand_id")], figures)
    head_rows = head_rows.select(
        "branch_id",
        F.col("drug_id").alias("head_drug_id"),
        F.col("form_id").alias("head_form_id"),
        *[F.col(f).alias(f"h_{f}") for f in figures],
    )
    rows = rows.join(head_rows, ["branch_id", "head_drug_id", "head_form_id"], "left")
    is_head = (F.col("drug_id") == F.col("head_drug_id")) & (F.col("form_id") == F.col("head_form_id"))
    out = rows.withColumn("is_head", is_head)
    for f in figures:
        out = out.withColumn(f, F.when(F.col("is_head"), F.col(f)).otherwise(F.col(f"h_{f}")))
    return out.drop(*[f"h_{f}" for f in figures])


def group_demand(inherited: DataFrame) -> DataFrame:
    """The head's own row per (branch, head product); members are not summed."""
    heads = inherited.where(F.col("is_head"))
    return first_by(heads, KEY, [F.col("demand_id")], ["demand_id", "need"])


def product_targets(mandatory: DataFrame, skus: DataFrame) -> DataFrame:
    """Largest mandatory stock target per branch and product."""
    return (
        mandatory.join(skus.select("sku_id", "drug_id", "form_id"), "sku_id")
        .groupBy("branch_id", "drug_id", "form_id")
        .agg(F.max("target").alias("target"))
    )


def demand_uplift(inherited: DataFrame, targets: DataFrame | None) -> DataFrame:
    """Raise need to the largest mandatory stock target and mark complete demand.

    With ``targets`` (new orders) a row whose ``max(target - stock - in_transit, 0)``
    exceeds its need takes that need and is marked uplifted; a null operand
    means no uplift.  ``need_before`` keeps the need as selected.  The group
    takes the largest uplifted need, else the head's need.  A row is complete
    when its need is null or 0 or its group has no head row; a group is
    complete when its need is null or 0.
    """
    rows = inherited.withColumn("need_before", F.col("need"))
    if targets is not None:
        rows = rows.join(targets, ["branch_id", "drug_id", "form_id"], "left")
        gap = F.col("target") - F.col("stock") - F.col("in_transit")
        raised = F.when(gap.isNotNull(), F.greatest(gap, F.lit(0)))
        up = F.coalesce(raised > F.col("need"), F.lit(False))
        rows = rows.withColumn("uplifted", up).withColumn(
            "need", F.when(up, raised).otherwise(F.col("need")).cast("int")
        ).drop("target")
    else:
        rows = rows.withColumn("uplifted", F.lit(False))
    heads = group_demand(rows).select(*KEY, F.col("demand_id").alias("group_demand_id"), F.col("need").alias("head_need"))
    uplifted = rows.groupBy(*KEY).agg(F.max(F.when(F.col("uplifted"), F.col("need"))).alias("up_need"))
    rows = rows.join(heads, KEY, "left").join(uplifted, KEY, "left")
    group_need = F.coalesce(F.col("up_need"), F.col("head_need")).cast("int")
    complete = F.col("need").isNull() | (F.col("need") == 0) | F.col("group_demand_id").isNull()
    return (
        rows.withColumn("group_need", group_need)
        .withColumn("complete", complete)
        .withColumn("need_orig", F.col("need"))
        .drop("up_need", "head_need")
    )
