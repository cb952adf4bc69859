"""Marketing programmes A and B: promoted SKUs, recommended suppliers, price guard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import not_true, ts_lit
from restock.options import RunOptions

# Programme A action type whose SKUs are mandatory.
MANDATORY_ACTION = "MANDATORY_MATRIX"
# Programme B plan types taking any quantity, and the quantity bands of type 9.
PROGRAMME_B_ANY_QUANTITY = ("10", "13", "15", "16")
PROGRAMME_B_BANDED = "9"
PROGRAMME_B_LOWER_BAND = (0.5, 4.5)
PROGRAMME_B_UPPER_BAND = (27.5, 31.5)


def _running(campaigns: DataFrame, programme: str, options: RunOptions) -> DataFrame:
    now = ts_lit(options.as_of)
    return campaigns.where(
        (F.col("programme") == programme)
        & (F.col("starts_at") <= now)
        & (F.col("ends_at").isNull() | (now <= F.col("ends_at")))
    )


def enrolled_actions(actions: DataFrame, branches: DataFrame) -> DataFrame:
    """Actions that aren't disabled, for each branch enrolled in them that takes part in their type."""
    actions = actions.where(not_true("disabled"))
    enrol = branches.select("branch_id", "opted_in", F.explode("campaigns").alias("c")).where(not_true("c.disabled"))
    enrol = enrol.select("branch_id", "opted_in", F.col("c.campaign_id").alias("campaign_id"))
    return enrol.join(actions, "campaign_id").where(F.array_contains("opted_in", F.col("action_type"))).drop("opted_in")


def _products(enrolled: DataFrame, skus: DataFrame) -> DataFrame:
    rows = enrolled.select("branch_id", "campaign_id", "action_type", F.explode("products").alias("p")).where(
        not_true("p.disabled")
    )
    rows = rows.select(
        "branch_id",
        "campaign_id",
        "action_type",
        F.col("p.item_id").alias("item_id"),
        F.col("p.sku_id").alias("sku_id"),
        F.col("p.quantity").alias("quantity"),
        F.col("p.period").alias("period"),
    )
    active = skus.where(F.col("active")).select("sku_id")
    return rows.where(F.col("sku_id") != 0).join(active, "sku_id", "left_semi")


def programme_a_items(campaigns: DataFrame, branches: DataFrame, skus: DataFrame, options: RunOptions) -> DataFrame:
    """Item rows behind programme A: enrolled, opted-in, running actions in state 0."""
    actions = _running(campaigns, "A", options).where(F.col("state") == 0)
    return _products(enrolled_actions(actions, branches), skus)


def programme_a_products(items: DataFrame) -> DataFrame:
    """Per (branch, SKU): largest target quantity (integer part) and whether it is mandatory."""
    return items.groupBy("branch_id", "sku_id").agg(
        F.max(F.col("quantity").cast("int")).alias("target"),
        F.bool_or(F.col("action_type") == MANDATORY_ACTION).alias("mandatory"),
    )


def programme_b_items(campaigns: DataFrame, branches: DataFrame, skus: DataFrame, options: RunOptions) -> DataFrame:
    """This month's plan rows of running, enrolled, opted-in programme B actions.

    The plan's month is matched and its year ignored; the action's own dates
    bound it.  Type 9 needs a quantity in the lower or upper band, and the
    upper band makes the SKU mandatory.
    """
    rows = _products(enrolled_actions(_running(campaigns, "B", options), branches), skus)
    rows = rows.where(F.month("period") == options.as_of.month)
    q = F.col("quantity")
    lower = q.between(*PROGRAMME_B_LOWER_BAND)
    upper = q.between(*PROGRAMME_B_UPPER_BAND)
    typed = F.col("action_type")
    kept = ((typed == PROGRAMME_B_BANDED) & (lower | upper)) | typed.isin(*PROGRAMME_B_ANY_QUANTITY)
    return rows.where(kept).withColumn("upper_band", (typed == PROGRAMME_B_BANDED) & upper)


def programme_b_products(items: DataFrame) -> DataFrame:
    return items.groupBy("branch_id", "sku_id").agg(
        F.max(F.when(F.col("quantity") > 0, 1).otherwise(0)).cast("int").alias("target"),
        F.bool_or("upper_band").alias("mandatory"),
    )


def _supplier_parties(parties: DataFrame) -> DataFrame:
    return parties.where((F.col("kind") == "supplier") & not_true("disabled")).select(
        F.col("party_id").alias("supplier_id"),
        F.trim("tax_code").alias("tax"),
        F.col("region_code").alias("supplier_region"),
    )


def _item_suppliers(items: DataFrame, campaigns: DataFrame) -> DataFrame:
    sup = campaigns.select("campaign_id", F.explode("suppliers").alias("s")).where(not_true("s.disabled"))
    sup = sup.select(
        "campaign_id",
        F.col("s.item_id").alias("item_id"),
        F.trim("s.tax_code").alias("tax"),
        F.col("s.ends_at").alias("ends_at"),
    )
    return items.select("branch_id", "sku_id", "campaign_id", "item_id").join(sup, ["campaign_id", "item_id"])


def programme_a_suppliers(items: DataFrame, campaigns: DataFrame, branches: DataFrame, parties: DataFrame) -> DataFrame:
    """Recommended suppliers of programme A by tax code within the customer's tax region, less opt-outs."""
    recs = _item_suppliers(items, campaigns).join(_supplier_parties(parties), "tax")
    customer_tax = parties.select(F.col("party_id").alias("customer_id"), F.trim("tax_code").alias("customer_tax"))
    b = branches.select("branch_id", "customer_id").join(customer_tax, "customer_id", "left")
    recs = recs.join(b, "branch_id").where(F.substring("tax", 1, 2) == F.substring("customer_tax", 1, 2))
    outs = branches.select("branch_id", F.explode("opt_outs").alias("o")).where(F.col("o.ignored")).select(
        "branch_id", "o.campaign_id", "o.item_id", "o.supplier_id"
    )
    recs = recs.join(outs, ["branch_id", "campaign_id", "item_id", "supplier_id"], "left_anti")
    return recs.select("branch_id", "sku_id", "supplier_id").distinct()


def price_tolerance(branches: DataFrame) -> DataFrame:
    """Branches with a price-tolerance setting and its value (decimal comma allowed; empty is 0)."""
    p = branches.select("branch_id", F.explode("params").alias("p")).where(F.col("p.name") == "price_tolerance")
    text = F.regexp_replace(F.trim("p.value"), ",", ".")
    value = F.when(text == "", F.lit("0")).otherwise(text).try_cast("decimal(15,5)")
    return p.select("branch_id", value.alias("tolerance")).where(F.col("tolerance").isNotNull()).groupBy(
        "branch_id"
    ).agg(F.min("tolerance").alias("tolerance"))


def programme_b_suppliers(
    items: DataFrame, campaigns: DataFrame, branches: DataFrame, parties: DataFrame, options: RunOptions
) -> DataFrame:
    """Unexpired recommended suppliers of programme B in the branch's region, with its price tolerance."""
    now = ts_lit(options.as_of)
    recs = _item_suppliers(items, campaigns).where(F.col("ends_at").isNull() | (F.col("ends_at") >= now))
    recs = recs.join(_supplier_parties(parties), "tax")
    b = branches.select("branch_id", F.col("region_code").alias("branch_region")).join(price_tolerance(branches), "branch_id")
    recs = recs.join(b, "branch_id").where(F.col("supplier_region") == F.col("branch_region"))
    outs = (
        branches.select("branch_id", F.explode("opt_outs").alias("o"))
        .where(F.col("o.ignored") & F.col("o.supplier_id").isNull())
        .select("branch_id", F.col("o.item_id").alias("item_id"))
    )
    recs = recs.join(outs, ["branch_id", "item_id"], "left_anti")
    return recs.select("branch_id", "sku_id", "supplier_id", "tolerance").distinct()


def recommended_price_guard(
    recs_a: DataFrame, recs_b: DataFrame, offers: DataFrame, runs: DataFrame, skus: DataFrame
) -> DataFrame:
    """Keep recommendations that have an offer priced within tolerance of the product's lowest price.

    The price is the supplier's lowest offer for the SKU in the branch's
    current price list; the lowest is over every usable offer of the product
    in that list, blocked and short-dated ones included.
    """
    recs = recs_a.select("branch_id", "sku_id", "supplier_id", F.lit(0).cast("decimal(15,5)").alias("tolerance"), F.lit("A").alias("programme")).unionByName(
        recs_b.select("branch_id", "sku_id", "supplier_id", "tolerance", F.lit("B").alias("programme"))
    )
    recs = recs.join(runs.select("branch_id", "price_list_id"), "branch_id").join(
        skus.select("sku_id", "drug_id", "form_id"), "sku_id"
    )
    price = offers.groupBy("price_list_id", "sku_id", "supplier_id").agg(F.min("price").alias("price"))
    lowest = offers.groupBy("price_list_id", "drug_id", "form_id").agg(F.min("price").alias("lowest"))
    out = recs.join(price, ["price_list_id", "sku_id", "supplier_id"]).join(lowest, ["price_list_id", "drug_id", "form_id"])
    keep = (F.col("tolerance") <= 0) | (F.col("price") * 100 <= F.col("lowest") * (F.col("tolerance") + 100))
    return out.where(keep).select("branch_id", "sku_id", "supplier_id", "programme", "price", "drug_id", "form_id")
