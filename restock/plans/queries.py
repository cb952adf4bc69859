"""One function per report or job output, taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``.  Each function
returns a lazy DataFrame with the documented columns; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import assortment as asm
from restock.operators import manual as mo
from restock.operators import offers as off
from restock.operators import priorities as pr
from restock.operators import requests as req
from restock.operators import settings as st
from restock.operators import stock_checks as sc
from restock.operators import transfers as tr
from restock.operators.name_index import search_names, write_name_index
from restock.options import MODE_LOWEST_PRICE, MODE_SAME_SUPPLIER, RunOptions
from restock.plans.context import Context
from restock.plans.ordering import OrderRun
from restock.session import new_folder
from restock.sources import inbox as ib
from restock.sources.tables import Tables
from restock.streaming import jobs as sj


# The clock of every report: the time at which the tables were taken.
AS_OF = dt.datetime(2024, 1, 15, 12)


def _ctx(spark: SparkSession, folder: str) -> Context:
    return Context.open(spark, folder, RunOptions(AS_OF))


# Sources ---------------------------------------------------------------------
def price_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Latest row per offer with supplier names trimmed and a usability flag."""
    return _ctx(spark, folder).price_list.select(
        "offer_id", "price_list_id", "sku_id", "supplier_id", "supplier_name", "price", "offer_stock",
        "min_qty", "pack", "expiry", "discounted", "loaded_at", "usable",
    )


def inbox_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every distinct inbox message."""
    return ib.inbox_status(_ctx(spark, folder).inbox)


# Settings --------------------------------------------------------------------
def owner_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).owners


def branch_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).profile


def supplier_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).supplier_weights


def shelf_life_limits(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).shelf_limits


def branch_budget(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).budget


def substitute_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).groups.drop("default_id")


def maker_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).maker_weights


# Demand ----------------------------------------------------------------------
def demand_select(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).selected.select(
        "demand_id", "branch_id", "run_id", "drug_id", "form_id", "need", "cover_cap"
    )


def demand_inherit(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).inherited.select(
        "demand_id", "branch_id", "head_drug_id", "head_form_id", "need", "cover_cap", "stock", "in_transit", "idle_days"
    )


def group_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).group_demand.select("branch_id", "head_drug_id", "head_form_id", "demand_id", "need")


def demand_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).uplift.select("demand_id", "need", "uplifted", "group_need", "complete")


# Matrices --------------------------------------------------------------------
def matrix_active(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).matrix_active.select("branch_id", "matrix_id", "is_exclusion")


def matrix_items(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).matrix_items.select(
        "branch_id", "matrix_id", "item_id", "sku_id", "drug_id", "form_id", "maker_mode", "target_stock", "order_floor"
    )


def matrix_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).matrix_suppliers


def matrix_winner(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).matrix_winner.select("branch_id", "drug_id", "form_id", "matrix_id")


def matrix_skus(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).matrix_skus


def mandatory_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).mandatory


# Programmes ------------------------------------------------------------------
def programme_a_products(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).programme_a_products


def programme_a_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).programme_a_suppliers


def programme_b_products(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).programme_b_products


def programme_b_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).programme_b_suppliers


def recommended_price_guard(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).recommendations.select("branch_id", "sku_id", "supplier_id", "programme", "price")


# Offers ----------------------------------------------------------------------
def sku_universe(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).universe.select("sku_id", "demanded")


def offer_pool(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).whole_pool.select(
        "branch_id", "offer_id", "sku_id", "supplier_id", "matrix_id", "target_stock", "order_floor", "excluded"
    )


def offer_blocks(spark: SparkSession, folder: str) -> DataFrame:
    ctx = _ctx(spark, folder)
    return off.offer_blocks(ctx.offers, ctx.tables.parties)


def lowest_price_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return off.lowest_price_per_product(_ctx(spark, folder).offers)


def offer_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return off.offer_price_quantiles(_ctx(spark, folder).offers)


def supplier_assortment_approx(spark: SparkSession, folder: str) -> DataFrame:
    return off.supplier_assortment_approx(_ctx(spark, folder).tables.offers)


# Ordering pipeline -------------------------------------------------------------
# Stages of the latest orders planned in this process.  Reports on one order of
# the same stored tables share them; changed tables are ordered for afresh.
_RUNS: dict[tuple, OrderRun] = {}


def _run(spark: SparkSession, folder: str, options: RunOptions | None = None) -> OrderRun:
    options = options or RunOptions(AS_OF)
    tables = Tables(spark, folder)
    state = (id(spark._jsparkSession), tables.folder, tables.state())
    for key in [k for k in _RUNS if k[:-1] != state]:
        del _RUNS[key]
    return _RUNS.setdefault((*state, options), OrderRun(Context(tables, options)))


def forget_runs() -> None:
    """Drop the planned orders, so the next report plans and materialises afresh."""
    _RUNS.clear()


def _slice_options() -> RunOptions:
    return RunOptions(
        AS_OF, use_dead_stock=False, use_substitutes=False, use_matrices=False, use_transfers=False, use_blocks=False,
        use_programmes=False, use_shelf_life=False, use_budget=False,
    )


def purchase_slice(spark: SparkSession, folder: str) -> DataFrame:
    """What each branch buys, from whom and at what cost, each product its own group.

    No substitutes, matrices, transfers, blocks, programmes, shelf-life limits,
    dead-stock gate or budget; supplier weights apply.
    """
    run = _run(spark, folder, _slice_options())
    p = run.purchases
    return p.select(
        "demand_id", "branch_id", "drug_id", "form_id", "sku_id", "supplier_id", "offer_id",
        F.col("tier").cast("int").alias("tier"), F.col("qty").cast("int").alias("qty"),
        (F.col("qty") * F.col("price")).cast("decimal(25,2)").alias("cost"),
    )


def dead_stock_gate(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).gate.select("demand_id", "sku_id", "passes")


def donor_links(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).donor_links.drop("shelf_days")


def donor_lots(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).donor_lots.select(
        "branch_id", "donor_id", "lot_id", "sku_id", "lot_qty", "lot_cap", "expiry"
    )


def expiring_lots(spark: SparkSession, folder: str) -> DataFrame:
    ctx = _ctx(spark, folder)
    return tr.expiring_lots(ctx.tables.lots, ctx.options)


def lot_expiry_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return tr.lot_expiry(_ctx(spark, folder).tables.lots).select("lot_id", "expiry", "expiry_source")


def transfer_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).ranked_lots.select("branch_id", "head_drug_id", "head_form_id", "lot_id", "rank")


def transfer_single_lot(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).single_lots.select(
        "branch_id", "head_drug_id", "head_form_id", "lot_id", "donor_id", "qty"
    )


def transfer_multi_lot(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).multi_lots.select(
        "branch_id", "head_drug_id", "head_form_id", "lot_id", "donor_id", "qty"
    )


def transfer_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Demand after the transfer stage: need left per row and group, and completion."""
    return _run(spark, folder).after_transfers.select(
        "demand_id", "branch_id", "head_drug_id", "head_form_id", "need", "need_orig", "group_need", "complete"
    )


def transfer_trim(spark: SparkSession, folder: str) -> DataFrame:
    lines = _run(spark, folder).lines_before_budget
    return lines.where(F.col("kind") == "transfer").select("demand_id", "lot_id", "qty")


def offer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate ranks before any transfer, on demand as uplifted."""
    return _run(spark, folder).first_ranks


def offer_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible candidate offers after transfers, with their rank."""
    return _run(spark, folder).eligible.drop("qty")


def order_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).eligible.select("demand_id", "offer_id", "qty")


def supplier_select(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).chosen.select(
        "branch_id", "head_drug_id", "head_form_id", "demand_id", "offer_id",
        F.col("tier").cast("int").alias("tier"), F.col("qty").cast("int").alias("qty"),
    )


def wrong_maker_prune(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).purchases.select(
        "branch_id", "head_drug_id", "head_form_id", "demand_id", "offer_id", F.col("qty").cast("int").alias("qty")
    )


def demand_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Demand after transfers and purchases are netted."""
    return _run(spark, folder).after_purchases.select(
        "demand_id", "branch_id", "head_drug_id", "head_form_id", "need", "need_orig", "group_need", "complete"
    )


def budget_cut(spark: SparkSession, folder: str) -> DataFrame:
    lines = _run(spark, folder).lines
    return lines.where(F.col("kind") == "purchase").select("demand_id", "offer_id", "qty", "cut_qty")


def excludable_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).lines.select("demand_id", "line_key", "excludable")


def auto_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of a new order: transfers and purchases with cut quantities and flags."""
    return _run(spark, folder).lines


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The new order's transfers and purchases in the columns that orders and reorders are compared by."""
    return _run(spark, folder).lines.select(
        "line_key", "kind", "demand_id", "branch_id", "sku_id", "offer_id", "lot_id", "qty", "cut_qty",
        F.when(F.col("kind") == "purchase", F.col("price")).alias("price"), "excludable",
    )


REQUESTED_LINE = (
    "request_id bigint", "kind string", "demand_id bigint", "branch_id bigint", "sku_id bigint", "offer_id bigint",
    "lot_id bigint", "qty int", "cut_qty int", "price decimal(15,2)", "excludable boolean",
)


def _requested_lines(spark: SparkSession, path: str) -> DataFrame:
    columns = [c.split() for c in REQUESTED_LINE]
    return spark.read.parquet(path).select(*[F.col(name).cast(kind) for name, kind in columns])


def reorder_same_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, RunOptions(AS_OF, mode=MODE_SAME_SUPPLIER)).lines


def reorder_lowest_price(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, RunOptions(AS_OF, mode=MODE_LOWEST_PRICE)).lines


def order_cost_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered quantity, cost and cut cost per branch and supplier of a new order."""
    lines = _run(spark, folder).lines.where(F.col("kind") == "purchase")
    return lines.groupBy("branch_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum(F.col("qty") * F.col("price")).cast("decimal(25,2)").alias("cost"),
        F.sum(F.col("cut_qty") * F.col("price")).cast("decimal(25,2)").alias("cut_cost"),
    )


def _reasons(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).demand_status.where(F.size("reasons") > 0)


def reasons_exclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Head rows whose first applying reason is exclusive (codes 7, 6, 0, 4, 5)."""
    d = _reasons(spark, folder)
    return d.where(F.col("reasons")[0].isin(7, 6, 0, 4) | ((F.size("reasons") == 1) & (F.col("reasons")[0] == 5))).select(
        "demand_id", "branch_id", F.col("reasons")[0].alias("reason")
    )


def reasons_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Head rows with additive reasons (codes 1, 2, 3, 8)."""
    d = _reasons(spark, folder)
    additive = F.filter("reasons", lambda c: c.isin(1, 2, 3, 8))
    return d.select("demand_id", "branch_id", additive.alias("reasons")).where(F.size("reasons") > 0)


def reasons_budget_shadow(spark: SparkSession, folder: str) -> DataFrame:
    """Every explained row with its final codes, rendered as text such as ``[1,2,5]``."""
    return _reasons(spark, folder).select("demand_id", "branch_id", "reasons", "reason_text")


def offer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).snapshots


def offer_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored offers of explained demand, one row each; ``price_order`` counts from the cheapest."""
    offers = _run(spark, folder).snapshots.select("demand_id", F.posexplode("offers").alias("place", "o"))
    return offers.select(
        "demand_id", "o.offer_id", (F.col("place") + 1).alias("price_order"), "o.offer_demand_id", "o.sku_id",
        "o.supplier_id", "o.price", "o.offer_stock", "o.min_qty", "o.pack",
    )


def branch_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).warnings


def shortfall_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Unmet head rows and missing quantity per branch and reason code."""
    unmet = _reasons(spark, folder).where(F.col("missing_qty") > 0)
    d = unmet.select("branch_id", "missing_qty", F.explode("reasons").alias("reason"))
    return d.groupBy("branch_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("missing_qty").cast("bigint").alias("missing_qty"),
    )


# Manual orders ------------------------------------------------------------------
def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return ib.manual_orders(_parsed(spark, folder))


def manual_order_pick(spark: SparkSession, folder: str) -> DataFrame:
    """The offer picked for each manual request from the stored snapshots of its demand rows."""
    picks = mo.manual_order_pick(_requests(spark, folder), mo.stored_snapshots(Tables(spark, folder).snapshots))
    return picks.select("msg_id", "order_id", "qty", "demand_id", "offer_id", "supplier_id", "price", "recommended")


def manual_order_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return mo.manual_order_rejections(_requests(spark, folder), mo.stored_snapshots(Tables(spark, folder).snapshots))


def manual_order_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that manual requests add to the placed orders."""
    t, requests = Tables(spark, folder), _requests(spark, folder)
    picks = mo.manual_order_pick(requests, mo.stored_snapshots(t.snapshots))
    return mo.manual_order_apply(picks, requests, mo.purchases(t.placed_lines))[0]


def stream_manual_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    snapshots, bought = mo.stored_snapshots(t.snapshots), mo.purchases(t.placed_lines)
    return sj.stream_manual_orders(spark, f"{t.folder}/inbox.parquet", snapshots, bought, sj.job_folder(spark, "manual-orders"))


def snapshot_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshots as the JSON text kept for each demand row."""
    return mo.snapshot_json(Tables(spark, folder).snapshots)


def placed_transfer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether donors could spare the transfers of earlier orders at the time."""
    t = Tables(spark, folder)
    return sc.placed_transfer_check(t.placed_lines, t.demand_runs, t.demand, t.skus, t.branches)


def assortment_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Matrices and marketing actions in force for each branch on each day of the quarter."""
    t = Tables(spark, folder)
    return asm.assortment_calendar(t.matrices, t.campaigns, t.branches, dt.date(2024, 1, 1), dt.date(2024, 3, 31))


# Manufacturer priorities ---------------------------------------------------------
# The product screen's default search: every source, names containing "ka".
SEARCH_NAME = "ka"
# The change-history screen's default filter: 5 to 10 January 2024, both kinds, text "ro".
LOG_FROM = dt.date(2024, 1, 5)
LOG_TO = dt.date(2024, 1, 10)
LOG_TEXT = "ro"


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ib.parse_inbox(Tables(spark, folder).inbox)


def product_search(spark: SparkSession, folder: str) -> DataFrame:
    """First page of products whose names contain "ka", from every source, with the total."""
    t = Tables(spark, folder)
    return pr.product_search(t.skus, t.offers, t.lots, source=pr.SOURCE_ALL, name=SEARCH_NAME, maker="", page=0)


def indexed_product_search(spark: SparkSession, folder: str) -> DataFrame:
    """The first page of ``product_search``, read from a name index that is stored first."""
    index = write_name_index(Tables(spark, folder).skus, new_folder(spark, "name-index"))
    return search_names(spark.read.parquet(index), SEARCH_NAME)


def product_makers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.product_makers(t.skus, t.maker_priorities, t.parties)


def product_priority_status(spark: SparkSession, folder: str) -> DataFrame:
    return pr.product_priority_status(Tables(spark, folder).maker_priorities)


def priority_set(spark: SparkSession, folder: str) -> DataFrame:
    """Maker priorities after the priority edits of the inbox, in message order."""
    t = Tables(spark, folder)
    out = pr.priority_set(t.maker_priorities, ib.priority_edits(_parsed(spark, folder)))
    return out.select(*pr.ROW_KEY, "priority")


def maker_use_set(spark: SparkSession, folder: str) -> DataFrame:
    """Use flags after the use-flag edits of the inbox, and whether each changed."""
    t = Tables(spark, folder)
    return pr.maker_use_set(t.maker_priorities, ib.maker_use_edits(_parsed(spark, folder)))


def priority_edit(spark: SparkSession, folder: str) -> DataFrame:
    """Maker priorities after every priority and use-flag edit of the inbox."""
    t = Tables(spark, folder)
    parsed = _parsed(spark, folder)
    priorities, _ = pr.apply_priority_edits(t.maker_priorities, ib.priority_edits(parsed), ib.maker_use_edits(parsed))
    return priorities.select(*pr.ROW_KEY, "priority", "in_use")


def priority_log_search(spark: SparkSession, folder: str) -> DataFrame:
    """Change-log rows of 5 to 10 January 2024, both kinds, naming "ro" in a product or maker."""
    t = Tables(spark, folder)
    parsed = _parsed(spark, folder)
    _, log = pr.apply_priority_edits(t.maker_priorities, ib.priority_edits(parsed), ib.maker_use_edits(parsed))
    return pr.priority_log_search(log, t.skus, LOG_FROM, LOG_TO, (pr.KIND_USE, pr.KIND_PRIORITY), LOG_TEXT)


def substitutes_disabled(spark: SparkSession, folder: str) -> DataFrame:
    changes = ib.substitute_changes(_parsed(spark, folder))
    return pr.substitutes_disabled(changes).select("msg_id", "member_id", "owner_id", "drug_id", "form_id", "default_id")


def orphan_makers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    disabled = pr.substitutes_disabled(ib.substitute_changes(_parsed(spark, folder)))
    return pr.orphan_makers(disabled, t.substitutes, t.skus)


def priority_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return pr.priority_cleanup(Tables(spark, folder).maker_priorities, orphan_makers(spark, folder)).select(
        *pr.ROW_KEY, "priority", "in_use"
    )


# Streaming jobs -------------------------------------------------------------------
def stream_plan_edits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = sj.job_folder(spark, "plan-edits")
    plans, _ = sj.stream_plan_edits(spark, f"{t.folder}/inbox.parquet", t.matrices, out)
    return plans


def stream_priority_edits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = sj.job_folder(spark, "priority-edits")
    priorities, _ = sj.stream_priority_edits(spark, f"{t.folder}/inbox.parquet", t.maker_priorities, out)
    return priorities.select(*pr.ROW_KEY, "priority", "in_use")


def stream_priority_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = sj.job_folder(spark, "priority-cleanup")
    left = sj.stream_priority_cleanup(spark, f"{t.folder}/inbox.parquet", t.maker_priorities, t.substitutes, t.skus, out)
    return left.select(*pr.ROW_KEY, "priority", "in_use")


# Run reports ----------------------------------------------------------------------
def demand_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every selected demand row after a new order: need left, completion, cut flag and reason codes."""
    return _run(spark, folder).demand_status


def branch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every branch with a current run after a new order: profile, budget and setup warnings."""
    return _run(spark, folder).branch_status


def priority_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change-log row the maker-priority job writes: one per changed value, with old and new value."""
    t = Tables(spark, folder)
    parsed = _parsed(spark, folder)
    _, log = pr.apply_priority_edits(t.maker_priorities, ib.priority_edits(parsed), ib.maker_use_edits(parsed))
    return log
