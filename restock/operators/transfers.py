"""Transfers between branches: donors, donor lots, ranking, lot picks and trimming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import date_lit, first_by, is_true, neg, not_true, ts_lit
from restock.operators.demand import KEY
from restock.operators.gate import passes
from restock.options import RunOptions

# Lots with less than this quantity are treated as empty.
MIN_LOT_QTY = 0.001


def lot_expiry(lots: DataFrame) -> DataFrame:
    """Every lot with its effective expiry: its own, else its first receipt's.

    ``expiry_source`` is ``own``, ``first_receipt`` or ``none``; a first
    receipt naming the lot itself or a missing lot gives ``none``.
    """
    first = lots.select(F.col("lot_id").alias("f_lot_id"), F.col("expiry").alias("f_expiry"))
    out = lots.join(first, (lots["first_lot_id"] == first["f_lot_id"]) & (lots["first_lot_id"] != lots["lot_id"]), "left")
    source = (
        F.when(F.col("expiry").isNotNull(), F.lit("own"))
        .when(F.col("f_expiry").isNotNull(), F.lit("first_receipt"))
        .otherwise(F.lit("none"))
    )
    return out.withColumn("expiry_source", source).withColumn("expiry", F.coalesce("expiry", "f_expiry")).drop(
        "f_lot_id", "f_expiry"
    )


def usable_lots(lots: DataFrame) -> DataFrame:
    """Enabled lots holding stock, with effective expiry."""
    return lot_expiry(lots).where(not_true("disabled") & (F.col("qty") > MIN_LOT_QTY))


def expiring_lots(lots: DataFrame, options: RunOptions, horizon_days: int = 180) -> DataFrame:
    """Enabled lots whose effective expiry falls on or before the horizon, expired ones included."""
    day = date_lit(options.as_of_date)
    out = usable_lots(lots).where(F.col("expiry") <= F.date_add(day, horizon_days))
    return out.select(
        "lot_id", "branch_id", "sku_id", "qty", "expiry", F.datediff("expiry", day).cast("int").alias("days_left")
    )


def donor_links(branches: DataFrame, donors: DataFrame, demand_runs: DataFrame, options: RunOptions) -> DataFrame:
    """Enabled donors of branches that take transfers, with the donor's newest fresh run.

    A run is fresh when created from the start of the previous day up to the
    clock.  ``donors`` are all stored branches.  ``shelf_days`` is what the
    donor requires of lots it sends, null where the receiving branch leaves
    shelf life out.
    """
    links = (
        branches.where(F.col("receives") & F.col("use_transfers"))
        .select("branch_id", "use_shelf_life", F.explode("donor_links").alias("d"))
        .where(not_true("d.disabled"))
        .select("branch_id", "use_shelf_life", F.col("d.donor_id").alias("donor_id"))
        .distinct()
    )
    start = dt.datetime.combine(options.as_of_date - dt.timedelta(days=1), dt.time())
    fresh = demand_runs.where((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") <= ts_lit(options.as_of)))
    fresh = fresh.groupBy(F.col("branch_id").alias("donor_id")).agg(F.max("run_id").alias("donor_run_id"))
    facts = donors.select(F.col("branch_id").alias("donor_id"), "is_warehouse", F.col("shelf_days").alias("days"))
    days = F.coalesce("days", F.lit(options.default_shelf_days)).cast("int")
    return links.join(fresh, "donor_id", "left").join(facts, "donor_id", "left").select(
        "branch_id", "donor_id", "donor_run_id", is_true("is_warehouse").alias("donor_is_warehouse"),
        F.when(F.col("use_shelf_life"), days).alias("shelf_days"),
    )


def spare_stock(donors: DataFrame, demand: DataFrame) -> DataFrame:
    """What a donor can spare of each product: the excess in its fresh run (lowest demand id if several)."""
    runs = donors.where(F.col("donor_run_id").isNotNull()).select("donor_id", F.col("donor_run_id").alias("run_id"))
    # Repeated rows are exact copies, so the lowest id needs no de-duplication.
    rows = demand.where(F.col("excess") > 0).join(runs, "run_id")
    return first_by(rows, ["donor_id", "drug_id", "form_id"], [F.col("demand_id")], ["excess"])


def donor_lots(
    links: DataFrame, demand: DataFrame, lots: DataFrame, skus: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Lots each recipient may receive from its donors.

    A warehouse offers each lot whole (quantity truncated); a shop offers a
    lot only up to its product's excess in the donor's fresh run (lowest
    demand id).  Lots with nothing to give are dropped.  Donor stock is not
    reserved: recipients may share a lot, so transfers are proposals.  With
    ``wanted`` (``branch_id, drug_id, form_id`` and any further columns),
    recipients meet only the lots of those products.
    """
    held = usable_lots(lots).select(
        F.col("branch_id").alias("donor_id"), "lot_id", "sku_id", F.col("qty").alias("lot_qty"), "expiry"
    ).join(skus.select("sku_id", "drug_id", "form_id"), "sku_id")
    if wanted is None:
        rows = links.join(held, "donor_id")
    else:
        rows = links.join(wanted, "branch_id").join(held, ["donor_id", "drug_id", "form_id"])
    excess = spare_stock(links.select("donor_id", "donor_run_id").distinct(), demand)
    rows = rows.join(excess, ["donor_id", "drug_id", "form_id"], "left")
    cap = F.when(F.col("donor_is_warehouse"), F.col("lot_qty").cast("int")).otherwise(F.col("excess"))
    return rows.withColumn("lot_cap", cap.cast("int")).where(F.col("lot_cap") > 0).drop("excess", "donor_run_id")


def wanted_products(demand: DataFrame, groups: DataFrame, profile: DataFrame) -> DataFrame:
    """Each branch's demanded products of incomplete groups, with the group's need and the row's figures for the gate.

    A product demanded twice in a branch has its lowest demand id.
    """
    figures = ["demand_id", *KEY[1:], "stock", "in_transit", "need_before", "idle_days"]
    rows = first_by(demand, ["branch_id", "drug_id", "form_id"], [F.col("demand_id")], figures)
    open_groups = groups.where(~F.col("complete")).select(*KEY, "group_need")
    return rows.join(open_groups, KEY).join(profile.select("branch_id", "max_idle_days"), "branch_id", "left")


def rank_lots(lots: DataFrame, sku_rules: DataFrame, active_skus: DataFrame, options: RunOptions) -> DataFrame:
    """Eligible donor lots of each incomplete group, ranked from 1.

    ``lots`` are the donor lots of ``wanted_products``.  A lot is eligible when
    its SKU is active, passes the dead-stock gate for the branch's row of its
    product, is not excluded by a matrix and has at least the days left that
    its donor requires.  Order: expiry ascending, capacity descending, quantity
    descending, lot id.
    """
    cand = lots.join(active_skus.select("sku_id"), "sku_id", "left_semi").join(sku_rules, ["branch_id", "sku_id"], "left")
    days_left = F.datediff("expiry", date_lit(options.as_of_date))
    fresh = F.col("shelf_days").isNull() | F.coalesce(days_left >= F.col("shelf_days"), F.lit(False))
    cand = cand.where(passes() & ~is_true("excluded") & fresh)
    w = Window.partitionBy(*KEY).orderBy(
        F.col("expiry").asc(), F.col("lot_cap").desc(), F.col("lot_qty").desc(), F.col("lot_id").asc()
    )
    return cand.select(
        *KEY, "demand_id", "donor_id", "lot_id", "sku_id", "drug_id", "form_id", "lot_qty", "lot_cap", "group_need",
        F.row_number().over(w).alias("rank"),
    )


def single_lot(ranked: DataFrame) -> DataFrame:
    """The first ranked lot covering the whole group need, if any; it takes the whole need.

    Chosen by a ``min`` aggregate, so partial minima combine before the shuffle.
    """
    covering = ranked.where((F.col("group_need") > 0) & (F.col("lot_cap") >= F.col("group_need")))
    best = first_by(covering, KEY, [F.col("rank")], ["demand_id", "lot_id", "donor_id", "sku_id", "drug_id", "form_id", "group_need"])
    return best.withColumn("qty", F.col("group_need").cast("int")).drop("group_need")


def multi_lot(ranked: DataFrame, single: DataFrame, max_lots: int = 10) -> DataFrame:
    """For groups no single lot covers: fill the need from the first ``max_lots`` lots in order.

    Lot ``k`` gets ``min(cap_k, need - sum of earlier caps)`` while that is
    positive.  The rank filter becomes a partial per-group limit before the
    shuffle.
    """
    rest = ranked.where((F.col("group_need") > 0) & (F.col("rank") <= max_lots)).join(single.select(*KEY), KEY, "left_anti")
    w = Window.partitionBy(*KEY).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = rest.withColumn("running", F.sum("lot_cap").over(w))
    left = F.col("group_need") - (F.col("running") - F.col("lot_cap"))
    qty = F.least(F.col("lot_cap"), left)
    return rest.withColumn("qty", qty.cast("int")).where(F.col("qty") > 0).select(
        *KEY, "demand_id", "lot_id", "donor_id", "sku_id", "drug_id", "form_id", "qty"
    )


def trim_transfers(lines: DataFrame, need: DataFrame) -> DataFrame:
    """Take a demand row's excess over its original need off its largest transfer only.

    ``lines`` holds ``demand_id, kind ('transfer'|'purchase'), lot_id, qty``;
    ``need`` holds ``demand_id, need_orig``.  The largest transfer (ties:
    lowest lot id) loses the excess, not below 0, and is dropped at 0.
    Returns all lines with trimmed quantities.
    """
    per_row = lines.groupBy("demand_id").agg(
        F.sum("qty").alias("total"),
        F.min(F.when(F.col("kind") == "transfer", F.struct(neg(F.col("qty")).alias("nq"), F.col("lot_id").alias("lot"))))
        .alias("largest"),
    )
    per_row = per_row.join(need.select("demand_id", "need_orig"), "demand_id", "left").withColumn(
        "excess", F.col("total") - F.col("need_orig")
    )
    out = lines.join(per_row.select("demand_id", "excess", F.col("largest.lot").alias("largest_lot")), "demand_id", "left")
    target = (F.col("kind") == "transfer") & (F.col("lot_id") == F.col("largest_lot")) & F.coalesce(F.col("excess") > 0, F.lit(False))
    qty = F.when(target, F.greatest(F.col("qty") - F.col("excess"), F.lit(0))).otherwise(F.col("qty"))
    return (
        out.withColumn("qty", qty.cast("int"))
        .where(~(target & (F.col("qty") == 0)))
        .drop("excess", "largest_lot")
    )
