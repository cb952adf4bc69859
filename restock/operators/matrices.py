"""Assortment matrices: active matrices, items, allowed suppliers, winners, SKUs, mandatory sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import date_lit, first_by, neg, not_true
from restock.options import RunOptions


def matrix_links(matrices: DataFrame, branches: DataFrame) -> DataFrame:
    """Enabled ordering matrices of each branch's customer, once each, with the days on which they are valid."""
    columns = ("matrix_id", "customer_id", "is_exclusion", "priority", "created_at", "valid_from", "valid_to")
    links = matrices.where(not_true("disabled") & F.col("for_orders")).select(*columns, F.explode("branch_links").alias("l"))
    links = links.where(not_true("l.disabled")).select(*columns, F.col("l.branch_id").alias("branch_id"))
    return links.join(branches.select("branch_id", "customer_id"), ["branch_id", "customer_id"]).dropDuplicates(
        ["branch_id", "matrix_id"]
    ).drop("customer_id")


def matrix_active(matrices: DataFrame, branches: DataFrame, options: RunOptions) -> DataFrame:
    """Enabled ordering matrices of each branch's customer that are valid on the run's day."""
    day = date_lit(options.as_of_date)
    valid = matrices.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
    return matrix_links(valid, branches).drop("valid_from", "valid_to")


def matrix_items(active: DataFrame, matrices: DataFrame, skus: DataFrame) -> DataFrame:
    """Enabled items of active matrices resolved to products through an active SKU.

    A category-0 override replaces the item's target and floor; then a null or
    0 target becomes 1 and a null floor becomes 1.
    """
    entries = matrices.select("matrix_id", F.explode("entries").alias("e")).where(not_true("e.disabled"))
    override = F.filter(F.col("e.overrides"), lambda o: o["category_id"] == 0)
    has_override = F.size(override) > 0
    entries = entries.select(
        "matrix_id",
        F.col("e.item_id").alias("item_id"),
        F.col("e.sku_id").alias("sku_id"),
        F.col("e.maker_mode").alias("maker_mode"),
        F.when(has_override, override[0]["target_stock"]).otherwise(F.col("e.target_stock")).alias("target_raw"),
        F.when(has_override, override[0]["order_floor"]).otherwise(F.col("e.order_floor")).alias("floor_raw"),
        F.col("e.makers").alias("makers"),
    )
    active_skus = skus.where(F.col("active")).select("sku_id", "drug_id", "form_id", "maker_id")
    items = active.join(entries, "matrix_id").join(active_skus, "sku_id")
    return items.select(
        "branch_id",
        "matrix_id",
        "item_id",
        "sku_id",
        "drug_id",
        "form_id",
        "maker_id",
        "maker_mode",
        F.coalesce(F.when(F.col("target_raw") != 0, F.col("target_raw")), F.lit(1)).cast("int").alias("target_stock"),
        F.coalesce(F.col("floor_raw"), F.lit(1)).cast("decimal(15,5)").alias("order_floor"),
        "makers",
        "is_exclusion",
        "priority",
        "created_at",
    )


def matrix_suppliers(active: DataFrame, matrices: DataFrame) -> DataFrame:
    """Suppliers each active matrix allows; a matrix with none ticked allows any (null supplier)."""
    ticked = (
        matrices.select("matrix_id", F.explode("supplier_links").alias("s"))
        .where(F.col("s.ticked"))
        .select("matrix_id", F.col("s.supplier_id").alias("supplier_id"))
        .distinct()
    )
    pairs = active.select("branch_id", "matrix_id")
    listed = pairs.join(ticked, "matrix_id").withColumn("any_supplier", F.lit(False))
    open_ = pairs.join(ticked, "matrix_id", "left_anti").select(
        "branch_id", "matrix_id", F.lit(None).cast("bigint").alias("supplier_id"), F.lit(True).alias("any_supplier")
    )
    return listed.select("branch_id", "matrix_id", "supplier_id", "any_supplier").unionByName(open_)


def matrix_winner(items: DataFrame) -> DataFrame:
    """The one winning non-exclusion matrix per branch and product.

    Lowest priority number first (nulls last), then the newest matrix, then
    the lowest id.
    """
    cands = items.where(not_true("is_exclusion"))
    order = [
        F.col("priority").isNull(),
        F.col("priority"),
        neg(F.unix_micros(F.col("created_at").cast("timestamp"))),
        F.col("matrix_id"),
    ]
    return first_by(cands, ["branch_id", "drug_id", "form_id"], order, ["matrix_id"])


def matrix_skus(items: DataFrame, winner: DataFrame, skus: DataFrame) -> DataFrame:
    """Winning matrix items expanded to SKUs, with targets, floors and exclusion.

    Maker mode ``0`` takes every active SKU of the product, ``1`` those whose
    maker is listed on the item with a positive priority, ``2`` the item's own
    SKU.  Per (branch, SKU) the lowest mode wins, then the lowest item id.  A
    product named by any active exclusion matrix of the branch is excluded, and
    its active SKUs get a row even when no winner covers them.
    """
    active_skus = skus.where(F.col("active")).select(
        F.col("sku_id").alias("x_sku_id"), "drug_id", "form_id", F.col("maker_id").alias("x_maker_id")
    )
    won = items.join(winner, ["branch_id", "drug_id", "form_id", "matrix_id"], "left_semi")
    expanded = won.join(active_skus, ["drug_id", "form_id"])
    maker_listed = F.exists(
        F.col("makers"), lambda m: (m["maker_id"] == F.col("x_maker_id")) & (m["priority"] > 0)
    )
    keep = (
        (F.col("maker_mode") == "0")
        | ((F.col("maker_mode") == "1") & F.coalesce(maker_listed, F.lit(False)))
        | ((F.col("maker_mode") == "2") & (F.col("x_sku_id") == F.col("sku_id")))
    )
    expanded = expanded.where(keep).select(
        "branch_id",
        F.col("x_sku_id").alias("sku_id"),
        "maker_mode",
        "item_id",
        "matrix_id",
        "target_stock",
        "order_floor",
    )
    best = first_by(
        expanded,
        ["branch_id", "sku_id"],
        [F.col("maker_mode"), F.col("item_id")],
        ["matrix_id", "item_id", "target_stock", "order_floor"],
    )
    excluded = (
        items.where(F.col("is_exclusion"))
        .select("branch_id", "drug_id", "form_id")
        .distinct()
        .join(active_skus, ["drug_id", "form_id"])
        .select("branch_id", F.col("x_sku_id").alias("sku_id"), F.lit(True).alias("excluded"))
    )
    out = best.join(excluded, ["branch_id", "sku_id"], "full_outer")
    return out.select(
        "branch_id",
        "sku_id",
        "matrix_id",
        "item_id",
        "target_stock",
        "order_floor",
        F.coalesce("excluded", F.lit(False)).alias("excluded"),
    )


def mandatory_sets(skus_of_matrices: DataFrame, programme_a: DataFrame, programme_b: DataFrame) -> DataFrame:
    """Flag table of the three mandatory sets per (branch, SKU) with the largest target."""
    m = skus_of_matrices.where(~F.col("excluded") & F.col("matrix_id").isNotNull()).select(
        "branch_id", "sku_id", F.lit(True).alias("in_matrix"), F.lit(False).alias("in_a"), F.lit(False).alias("in_b"),
        F.col("target_stock").cast("int").alias("target"),
    )
    a = programme_a.where(F.col("mandatory")).select(
        "branch_id", "sku_id", F.lit(False).alias("in_matrix"), F.lit(True).alias("in_a"), F.lit(False).alias("in_b"),
        F.col("target").cast("int").alias("target"),
    )
    b = programme_b.where(F.col("mandatory")).select(
        "branch_id", "sku_id", F.lit(False).alias("in_matrix"), F.lit(False).alias("in_a"), F.lit(True).alias("in_b"),
        F.col("target").cast("int").alias("target"),
    )
    return (
        m.unionByName(a)
        .unionByName(b)
        .groupBy("branch_id", "sku_id")
        .agg(
            F.bool_or("in_matrix").alias("in_matrix"),
            F.bool_or("in_a").alias("in_a"),
            F.bool_or("in_b").alias("in_b"),
            F.max("target").alias("target"),
        )
    )
