"""Streaming jobs: plan edits, maker-priority edits, priority cleanup and manual orders.

Every job's result after a batch is a pure function of the stored tables and
the messages seen so far.  Batches write new folders only, so a batch that
runs again writes the same rows beside the first attempt, and the final result
depends neither on how messages were split into batches nor on the order in
which files arrived.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions import first_by
from restock.operators import category_plans as cp
from restock.operators import manual as mo
from restock.operators import priorities as pr
from restock.session import work_dir
from restock.sources import inbox as ib
from restock.streaming.histories import MESSAGE_COLUMNS, newest_groups, newest_rows, run_by_group, write_groups
from restock.streaming.snapshots import all_snapshots, inbox_stream, run_available, write_snapshot

PLAN_EDIT_SCHEMA = (
    "msg_id bigint, matrix_id bigint, branch_id bigint, category_id bigint, category_type string, "
    "amount decimal(15,2), pieces int"
)
FLAG_SCHEMA = "matrix_id bigint, branch_id bigint, category_id bigint, clear_amount boolean, clear_pieces boolean"
PRIORITY_SCHEMA = (
    "owner_id bigint, drug_id bigint, form_id bigint, maker_id bigint, priority int, in_use boolean, "
    "changed_at timestamp_ntz, changed_by string"
)
GROUP = ["owner_id", "default_id"]
ORPHAN_SCHEMA = "msg_id bigint, owner_id bigint, default_id bigint, head_drug_id bigint, head_form_id bigint, maker_id bigint"
LINE_SCHEMA = (
    "msg_id bigint, order_id bigint, demand_id bigint, offer_id bigint, sku_id bigint, supplier_id bigint, qty int, "
    "price decimal(15,2), cost decimal(25,2), excludable boolean, user_edited boolean"
)


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the session's shared checkpoint folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


# Plan edits ------------------------------------------------------------------
def stream_plan_edits(spark: SparkSession, source: str, matrices: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Apply plan-edit messages as they arrive; return the final (category plans, staff plans).

    A batch writes the winning edit of each plan it touches and the clear
    flags it sets, and leaves everything else alone.  Both merge in any order,
    so the plans are the stored ones with the edits of all batches on top.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ib.parse_inbox(batch)
        edits = ib.plan_edits(parsed)
        write_snapshot(ib.quarantine(parsed), f"{out_dir}/quarantine", batch_id)
        write_snapshot(cp.latest_edits(edits), f"{out_dir}/edits", batch_id)
        write_snapshot(cp.clear_flags(edits), f"{out_dir}/flags", batch_id)

    run_available(inbox_stream(spark, source, ("plan_edit",)), handle, f"{out_dir}/_checkpoint")
    edits = all_snapshots(spark, f"{out_dir}/edits", PLAN_EDIT_SCHEMA)
    flags = all_snapshots(spark, f"{out_dir}/flags", FLAG_SCHEMA)
    return cp.plan_upsert(cp.category_plans(matrices), edits), cp.plan_clear_staff(cp.staff_plans(matrices), flags)


# Maker-priority edits -----------------------------------------------------------
def stream_priority_edits(
    spark: SparkSession, source: str, maker_priorities: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Apply priority and use-flag messages as they arrive; return the final (priorities, change log).

    Products are independent of each other.  A batch adds its messages to the
    stored ones, applies all edits of the products that it touches in message
    order, and writes these products' priorities and log as their newest
    version; other products stay as they are.  Neither arrival order nor
    repeated messages change the result.
    """
    rows, log_rows = f"{out_dir}/priorities", f"{out_dir}/change_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = ib.parse_inbox(batch)
        write_snapshot(ib.quarantine(parsed), f"{out_dir}/quarantine", batch_id)
        mine = s.read.parquet(write_snapshot(ib.edited_products(parsed), f"{out_dir}/messages", batch_id))
        touched = mine.select(*pr.PRODUCT).distinct()
        seen = all_snapshots(s, f"{out_dir}/messages", ib.INBOX_COLUMNS).join(touched, pr.PRODUCT, "left_semi")
        again = ib.parse_inbox(seen.select(*MESSAGE_COLUMNS))
        priorities, log = pr.apply_priority_edits(
            maker_priorities.join(touched, pr.PRODUCT, "left_semi"), ib.priority_edits(again), ib.maker_use_edits(again)
        )
        write_groups(log, touched, pr.PRODUCT, log_rows, batch_id)
        write_groups(priorities, touched, pr.PRODUCT, rows, batch_id)

    run_available(inbox_stream(spark, source, ("priority", "maker_use")), handle, f"{out_dir}/_checkpoint")
    fresh = newest_rows(spark, PRIORITY_SCHEMA, pr.PRODUCT, rows)
    kept = maker_priorities.join(newest_groups(spark, pr.PRODUCT, rows), pr.PRODUCT, "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh), newest_rows(spark, pr.LOG_SCHEMA, pr.PRODUCT, log_rows)


# Priority cleanup ----------------------------------------------------------------
def cleanup_over_history(
    maker_priorities: DataFrame, changes: DataFrame, substitutes: DataFrame, skus: DataFrame
) -> DataFrame:
    """Priorities left after every disabling change, each judged against the group as it stood."""
    return pr.priority_cleanup(maker_priorities, pr.orphan_makers_over_history(changes, substitutes, skus))


def by_substitute_group(parsed: DataFrame, substitutes: DataFrame) -> DataFrame:
    """Valid substitute changes, once for each group where the member is stored and for the one it was in before."""
    homes = substitutes.groupBy("owner_id", "member_id").agg(F.collect_set("default_id").alias("homes"))
    changes = ib.substitute_changes(parsed, "kind", "body").withColumns(
        {"owner_id": F.col("after.owner_id"), "member_id": F.col("after.member_id")}
    )
    stored = F.coalesce("homes", F.array().cast("array<bigint>"))
    groups = F.explode(F.array_union(stored, F.array("before.default_id"))).alias("default_id")
    return changes.where(F.col("owner_id").isNotNull()).join(homes, ["owner_id", "member_id"], "left").select(
        *MESSAGE_COLUMNS, "owner_id", groups
    )


def stream_priority_cleanup(
    spark: SparkSession, source: str, maker_priorities: DataFrame, substitutes: DataFrame, skus: DataFrame, out_dir: str
) -> DataFrame:
    """On substitute change events, remove head-product priorities of makers that left a group.

    A change is judged by the earlier changes of its group's members, so the
    stream keeps these by group.  A batch judges the groups it touches again
    and writes the makers that left them; late messages may take a removal
    back.  The result equals the batch result over all changes.
    """
    base = f"{out_dir}/orphans"
    changes = by_substitute_group(ib.parse_bodies(inbox_stream(spark, source, ("substitute_update",))), substitutes)

    def handle(histories: DataFrame, batch_id: int) -> None:
        seen = ib.substitute_changes(ib.parse_inbox(histories.select(*MESSAGE_COLUMNS)))
        touched = histories.select(*GROUP).distinct()
        # A change tells the state of a member in all of its groups, but disables it in one; that group judges it.
        disabled = pr.substitutes_disabled(seen).alias("d")
        own = (F.col("d.owner_id") == F.col("t.owner_id")) & F.col("d.default_id").eqNullSafe(F.col("t.default_id"))
        disabled = disabled.join(touched.alias("t"), own, "left_semi")
        write_groups(pr.orphan_makers_over_history(seen, substitutes, skus, disabled), touched, GROUP, base, batch_id)

    run_by_group(changes, GROUP, handle, out_dir)
    return pr.priority_cleanup(maker_priorities, newest_rows(spark, ORPHAN_SCHEMA, GROUP, base))


# Manual orders --------------------------------------------------------------------
def stream_manual_orders(
    spark: SparkSession, source: str, snapshots: DataFrame, order_lines: DataFrame, out_dir: str
) -> DataFrame:
    """Serve manual-order messages as they arrive; return every line the requests add.

    A batch picks offers from the stored snapshots for its own requests only
    and writes the lines they would add, the rejections and the rows whose
    reasons are cleared.  Of several requests for one order and demand row,
    the lowest message id adds the line, whatever the arrival order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ib.parse_inbox(batch)
        requests = ib.manual_orders(parsed)
        added, cleared = mo.manual_order_apply(mo.manual_order_pick(requests, snapshots), requests, order_lines)
        write_snapshot(ib.quarantine(parsed), f"{out_dir}/quarantine", batch_id)
        write_snapshot(mo.manual_order_rejections(requests, snapshots), f"{out_dir}/rejections", batch_id)
        write_snapshot(cleared, f"{out_dir}/cleared", batch_id)
        write_snapshot(added, f"{out_dir}/lines", batch_id)

    run_available(inbox_stream(spark, source, ("manual_order",)), handle, f"{out_dir}/_checkpoint")
    lines = all_snapshots(spark, f"{out_dir}/lines", LINE_SCHEMA)
    rest = [c for c in lines.columns if c not in ("order_id", "demand_id")]
    return first_by(lines, ["order_id", "demand_id"], [F.col("msg_id")], rest).select(*lines.columns)
