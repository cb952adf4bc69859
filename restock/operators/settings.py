"""Per-branch settings: owner, profile, suppliers, shelf-life limits, budget, current run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import date_lit, first_by, not_true, ts_lit
from restock.options import RunOptions

PROFILE_FIELDS = ("profile_id", "max_idle_days", "use_budget", "exclude_discounted", "shelf_months")


def owner_settings(parties: DataFrame) -> DataFrame:
    """Each customer's owner and the owner's block-list mode (null if unknown)."""
    customers = parties.where(F.col("kind") == "customer").select(
        F.col("party_id").alias("customer_id"), "owner_id"
    )
    owners = parties.select(F.col("party_id").alias("owner_id"), "block_mode")
    return customers.join(owners, "owner_id", "left").select("customer_id", "owner_id", "block_mode")


def branch_owners(branches: DataFrame, parties: DataFrame) -> DataFrame:
    """``branch_id, customer_id, owner_id, block_mode`` for every branch."""
    return branches.select("branch_id", "customer_id").join(owner_settings(parties), "customer_id", "left")


def branch_profile(branches: DataFrame, parties: DataFrame) -> DataFrame:
    """The ordering profile of each branch.

    The branch's own profile is the enabled, non-default profile of its
    customer linked by an enabled link (lowest id).  When there is none, or its
    ``max_idle_days`` is null, the customer's enabled default profile (lowest
    id) replaces the whole profile; with neither, every field is null.
    """
    profiles = parties.select(
        F.col("party_id").alias("customer_id"), F.explode("profiles").alias("p")
    ).select("customer_id", "p.*")
    links = branches.select("branch_id", "customer_id", F.explode("profile_links").alias("l")).select(
        "branch_id", "customer_id", F.col("l.profile_id").alias("profile_id"), F.col("l.disabled").alias("link_disabled")
    )
    own = (
        links.where(not_true("link_disabled"))
        .join(profiles, ["customer_id", "profile_id"])
        .where(not_true("disabled") & not_true("is_default"))
    )
    own = first_by(own, ["branch_id"], [F.col("profile_id")], list(PROFILE_FIELDS))
    defaults = profiles.where(F.col("is_default") & not_true("disabled"))
    defaults = first_by(defaults, ["customer_id"], [F.col("profile_id")], list(PROFILE_FIELDS))
    b = branches.select("branch_id", "customer_id")
    joined = b.join(own.select("branch_id", F.struct(*PROFILE_FIELDS).alias("own")), "branch_id", "left").join(
        defaults.select("customer_id", F.struct(*PROFILE_FIELDS).alias("dflt")), "customer_id", "left"
    )
    chosen = F.when(F.col("own").isNotNull() & F.col("own.max_idle_days").isNotNull(), F.col("own")).otherwise(
        F.col("dflt")
    )
    return joined.select("branch_id", *[chosen[f].alias(f) for f in PROFILE_FIELDS])


def supplier_weights(branches: DataFrame, parties: DataFrame) -> DataFrame:
    """Selected suppliers of each branch with the price weight.

    The weight is the coefficient rounded half away from zero to a whole number
    (so 1.4 acts as 1), or 1 when unset or where ``branches`` leaves weights
    out.  A pair linked twice keeps its lowest weight.
    """
    suppliers = parties.where(F.col("kind") == "supplier").select(F.col("party_id").alias("supplier_id"))
    links = branches.select("branch_id", "use_supplier_weights", F.explode("supplier_links").alias("l")).select(
        "branch_id", "use_supplier_weights", "l.supplier_id", "l.coefficient", "l.selected"
    )
    own = F.when(F.col("use_supplier_weights"), F.round("coefficient", 0))
    weight = F.coalesce(own, F.lit(1)).cast("decimal(18,0)")
    return (
        links.where(F.col("selected"))
        .join(suppliers, "supplier_id", "left_semi")
        .groupBy("branch_id", "supplier_id")
        .agg(F.min(weight).alias("weight"))
    )


def shelf_life_limits(branches: DataFrame, profile: DataFrame, options: RunOptions) -> DataFrame:
    """Months of shelf life required on purchases and days required on transferred lots; null where ``branches`` leaves limits out."""
    limited = F.col("use_shelf_life")
    months = F.coalesce("shelf_months", F.lit(options.default_shelf_months)).cast("int")
    days = F.coalesce("shelf_days", F.lit(options.default_shelf_days)).cast("int")
    return branches.select("branch_id", "use_shelf_life", "shelf_days").join(
        profile.select("branch_id", "shelf_months"), "branch_id", "left"
    ).select("branch_id", F.when(limited, months).alias("shelf_months"), F.when(limited, days).alias("shelf_days"))


def branch_budget(
    branches: DataFrame, profile: DataFrame, options: RunOptions, order_days: DataFrame | None = None
) -> DataFrame:
    """Budget of each branch for the run's day (the larger of two plans; 0 if none).

    A reorder has the budget of the earlier order: ``order_days`` (``branch_id,
    order_day``) names its day.  ``uses_budget`` needs the profile's
    ``use_budget`` and a positive budget.
    """
    plans = branches.select("branch_id", F.explode("budgets").alias("b"))
    if order_days is None:
        plans = plans.withColumn("order_day", date_lit(options.as_of_date))
    else:
        plans = plans.join(order_days, "branch_id")
    plans = (
        plans.where(F.col("b.plan_date") == F.col("order_day"))
        .groupBy("branch_id")
        .agg(F.max("b.budget").alias("budget"))
    )
    out = branches.select("branch_id").join(plans, "branch_id", "left").join(
        profile.select("branch_id", "use_budget"), "branch_id", "left"
    )
    budget = F.coalesce(F.col("budget"), F.lit(0)).cast("decimal(15,5)")
    return out.select(
        "branch_id",
        budget.alias("budget"),
        (F.coalesce(F.col("use_budget"), F.lit(False)) & (budget > 0)).alias("uses_budget"),
    )


def current_runs(demand_runs: DataFrame, options: RunOptions) -> DataFrame:
    """Each branch's newest demand run created at or before the clock (ties: highest id)."""
    runs = demand_runs.where(F.col("created_at") <= ts_lit(options.as_of))
    best = runs.groupBy("branch_id").agg(
        F.max(F.struct("created_at", "run_id", "price_list_id")).alias("r")
    )
    return best.select("branch_id", "r.run_id", "r.price_list_id", "r.created_at")


__all__ = [
    "owner_settings",
    "branch_owners",
    "branch_profile",
    "supplier_weights",
    "shelf_life_limits",
    "branch_budget",
    "current_runs",
]
