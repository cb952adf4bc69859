"""Substitute groups and maker weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import first_by, not_true


def substitute_groups(substitutes: DataFrame) -> DataFrame:
    """Enabled members of each owner's substitute groups with the group's head product.

    A member whose own flag and default entry are not disabled is listed.  Its
    head is the product of its parent row when that row has the same owner and
    is not disabled, otherwise the default entry's product; a head row heads
    itself.
    """
    members = substitutes.where(not_true("disabled") & not_true("default_disabled"))
    parents = substitutes.select(
        F.col("member_id").alias("p_member_id"),
        F.col("owner_id").alias("p_owner_id"),
        F.col("drug_id").alias("p_drug_id"),
        F.col("form_id").alias("p_form_id"),
        F.col("disabled").alias("p_disabled"),
    )
    joined = members.join(parents, members["parent_member_id"] == parents["p_member_id"], "left")
    parent_ok = F.col("p_member_id").isNotNull() & (F.col("p_owner_id") == F.col("owner_id")) & not_true("p_disabled")
    return joined.select(
        "member_id",
        "owner_id",
        "drug_id",
        "form_id",
        F.when(parent_ok, F.col("p_drug_id")).otherwise(F.col("default_drug_id")).alias("head_drug_id"),
        F.when(parent_ok, F.col("p_form_id")).otherwise(F.col("default_form_id")).alias("head_form_id"),
        "default_id",
    )


def product_heads(groups: DataFrame) -> DataFrame:
    """``owner_id, drug_id, form_id -> head_drug_id, head_form_id``, one head per product."""
    return first_by(
        groups,
        ["owner_id", "drug_id", "form_id"],
        [F.col("head_drug_id"), F.col("head_form_id")],
        ["head_drug_id", "head_form_id"],
    )


def maker_weights(maker_priorities: DataFrame, groups: DataFrame, skus: DataFrame) -> DataFrame:
    """One maker weight per (owner, SKU) from in-use maker priorities.

    A priority row applies to every SKU of its product and maker.  Group
    members also take the head product's rows for their SKUs of the same
    maker, and the head's row wins over the member's own.  A null or 0
    priority ranks last: one more than the largest priority of the head
    product's in-use rows (1 if none).
    """
    rows = maker_priorities.where(F.col("in_use")).select("owner_id", "drug_id", "form_id", "maker_id", "priority")
    heads = product_heads(groups)
    sku = skus.select("sku_id", "drug_id", "form_id", "maker_id")

    own = rows.join(sku, ["drug_id", "form_id", "maker_id"]).select(
        "owner_id", "sku_id", "drug_id", "form_id", "priority", F.lit(1).alias("src")
    )
    member_skus = heads.join(sku, ["drug_id", "form_id"])
    inherited = member_skus.join(
        rows.select(
            "owner_id",
            F.col("drug_id").alias("head_drug_id"),
            F.col("form_id").alias("head_form_id"),
            "maker_id",
            "priority",
        ),
        ["owner_id", "head_drug_id", "head_form_id", "maker_id"],
    ).select("owner_id", "sku_id", "drug_id", "form_id", "priority", F.lit(0).alias("src"))
    picked = first_by(own.unionByName(inherited), ["owner_id", "sku_id"], [F.col("src")], ["drug_id", "form_id", "priority"])

    with_head = picked.join(heads, ["owner_id", "drug_id", "form_id"], "left").select(
        "owner_id",
        "sku_id",
        "priority",
        F.coalesce("head_drug_id", "drug_id").alias("head_drug_id"),
        F.coalesce("head_form_id", "form_id").alias("head_form_id"),
    )
    head_max = rows.groupBy("owner_id", "drug_id", "form_id").agg(F.max("priority").alias("max_priority"))
    head_max = head_max.select(
        "owner_id",
        F.col("drug_id").alias("head_drug_id"),
        F.col("form_id").alias("head_form_id"),
        "max_priority",
    )
    out = with_head.join(head_max, ["owner_id", "head_drug_id", "head_form_id"], "left")
    last = F.coalesce(F.col("max_priority"), F.lit(0)) + 1
    weight = F.when(F.col("priority").isNull() | (F.col("priority") == 0), last).otherwise(F.col("priority"))
    return out.select("owner_id", "sku_id", weight.cast("int").alias("weight"))
