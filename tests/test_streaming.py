"""Streaming jobs give the batch result, whatever the split into files, arrival order or restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from restock.operators import priorities as pr
from restock.sources import inbox as ib
from restock.sources.tables import Tables
from restock.streaming import jobs as sj
from restock.streaming.snapshots import INBOX_SCHEMA
from tests.compare import spark_rows
from tests.conftest import data_dir


def _split_inbox(folder: str, source: str, parts: int) -> list[str]:
    """Write the inbox as ``parts`` files in falling id order; some messages of each file arrive again in the next."""
    table = pq.read_table(f"{folder}/inbox.parquet")
    table = table.sort_by([("msg_id", "descending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i > 0:
            again = table.slice((i - 1) * n // parts, n // parts)
            repeats = again.filter(pc.equal(pc.bit_wise_and(again["msg_id"], 7), 0))
            chunk = pa.concat_tables([chunk, repeats])
        path = f"{source}/part-{i}.parquet"
        paths.append(path)
        pq.write_table(chunk, path + ".tmp")
    return paths


def _publish(path: str) -> None:
    os.rename(path + ".tmp", path)


def _run_in_two_sessions(job, paths):
    """Publish the first files, run the job, publish the rest and run it again on the same state."""
    half = len(paths) // 2
    for p in paths[:half]:
        _publish(p)
    job()
    for p in paths[half:]:
        _publish(p)
    return job()


def test_stream_priority_edits_equals_batch_after_restart(spark):
    folder = str(data_dir() / "sf0.01")
    source = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="prio-", dir="/tmp")
    t = Tables(spark, folder)
    paths = _split_inbox(folder, source, 3)
    streamed, streamed_log = _run_in_two_sessions(
        lambda: sj.stream_priority_edits(spark, source, t.maker_priorities, out), paths
    )
    parsed = ib.parse_inbox(t.inbox)
    batch, batch_log = pr.apply_priority_edits(t.maker_priorities, ib.priority_edits(parsed), ib.maker_use_edits(parsed))
    cols = [*pr.ROW_KEY, "priority", "in_use", "changed_at", "changed_by"]
    assert spark_rows(streamed.select(*cols)) == spark_rows(batch.select(*cols))
    log_cols = ["msg_id", *pr.ROW_KEY, "kind", "old_value", "new_value", "changed_at", "changed_by"]
    assert spark_rows(streamed_log.select(*log_cols)) == spark_rows(batch_log.select(*log_cols))


def test_stream_priority_cleanup_equals_batch_after_restart(spark):
    folder = str(data_dir() / "sf0.01")
    source = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="cleanup-", dir="/tmp")
    t = Tables(spark, folder)
    paths = _split_inbox(folder, source, 3)
    streamed = _run_in_two_sessions(
        lambda: sj.stream_priority_cleanup(spark, source, t.maker_priorities, t.substitutes, t.skus, out), paths
    )
    changes = ib.substitute_changes(ib.parse_inbox(t.inbox))
    batch = sj.cleanup_over_history(t.maker_priorities, changes, t.substitutes, t.skus)
    assert spark_rows(streamed) == spark_rows(batch)
    assert streamed.count() < t.maker_priorities.count()


def _snapshots(spark, t):
    """Offers of each requested demand row's product in its run's price list, cheapest first, as stored snapshots."""
    from pyspark.sql import functions as F

    from restock.sources.price_list import load_price_list, usable_offers

    listed = ib.manual_orders(ib.parse_inbox(t.inbox)).select(F.explode("demand_ids").alias("demand_id")).distinct()
    demand = (
        t.demand.join(listed, "demand_id", "left_semi")
        .dropDuplicates(["demand_id"])
        .join(t.demand_runs.select("run_id", "price_list_id"), "run_id")
    )
    offers = usable_offers(load_price_list(t.offers))
    rows = demand.select("demand_id", "price_list_id", "drug_id", "form_id").join(
        offers, ["price_list_id", "drug_id", "form_id"]
    )
    elem = F.struct("price", "offer_id", F.col("demand_id").alias("offer_demand_id"), "sku_id", "drug_id", "form_id", "supplier_id", "offer_stock", "min_qty", "pack")
    return rows.groupBy("demand_id").agg(F.array_sort(F.collect_list(elem)).alias("offers")).withColumn(
        "recommended",
        F.array().cast("array<struct<drug_id:bigint,form_id:bigint,supplier_id:bigint>>"),
    )


def test_stream_manual_orders_equals_batch_after_restart(spark):
    from restock.operators import manual as mo

    folder = str(data_dir() / "sf0.01")
    source = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="manual-", dir="/tmp")
    t = Tables(spark, folder)
    snaps = _snapshots(spark, t)
    none = spark.createDataFrame([], "order_id bigint, demand_id bigint")
    paths = _split_inbox(folder, source, 3)
    streamed = _run_in_two_sessions(lambda: sj.stream_manual_orders(spark, source, snaps, none, out), paths)
    requests = ib.manual_orders(ib.parse_inbox(t.inbox))
    batch, _ = mo.manual_order_apply(mo.manual_order_pick(requests, snaps), requests, none)
    assert spark_rows(streamed.select(*batch.columns)) == spark_rows(batch)
    assert batch.count() > 0


def test_late_substitute_change_takes_a_removal_back(spark):
    """Made-up messages: 20 takes the only enabled maker out of its group, and 10, which arrives later, had enabled another."""
    source = tempfile.mkdtemp(prefix="inbox-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="cleanup-", dir="/tmp")
    entry = {"owner_id": 1, "default_id": 5, "form_id": 1, "default_drug_id": 100, "default_form_id": 1}

    def change(msg_id, member, drug, before, after):
        images = {"before": {**entry, "member_id": member, "drug_id": drug, "disabled": before},
                  "after": {**entry, "member_id": member, "drug_id": drug, "disabled": after}}
        row = (msg_id, "substitute_update", dt.datetime(2024, 1, 1), "ann", json.dumps(images))
        spark.createDataFrame([row], INBOX_SCHEMA).write.mode("append").parquet(source)

    skus = spark.createDataFrame([(100, 1, 7, True), (200, 1, 7, True)], "drug_id long, form_id long, maker_id long, active boolean")
    members = spark.createDataFrame(
        [(1, 1, 5, 100, 1, False), (2, 1, 5, 200, 1, True)],
        "member_id long, owner_id long, default_id long, drug_id long, form_id long, disabled boolean",
    )
    stored = spark.createDataFrame([(1, 100, 1, 7, 1)], "owner_id long, drug_id long, form_id long, maker_id long, priority int")
    change(20, 1, 100, False, True)
    assert sj.stream_priority_cleanup(spark, source, stored, members, skus, out).count() == 0
    change(10, 2, 200, True, False)
    assert sj.stream_priority_cleanup(spark, source, stored, members, skus, out).count() == 1
