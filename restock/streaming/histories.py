"""Message histories by group, kept in Spark's keyed stream state.

Some results of a group, such as a substitute group, depend on all of its
messages in order, and messages may arrive late.  The stream therefore keeps
each group's messages as state and hands a batch the whole histories of the
groups that it touches, and of no others.  The batch works out these groups
again and writes them as their newest version; readers take each group's
newest version, so nothing is rewritten for groups without news.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from restock.streaming.snapshots import all_snapshots, run_available, write_snapshot

MESSAGE_VALUES = "kind string, sent_at timestamp_ntz, user_name string, body string"
MESSAGE_COLUMNS = ["msg_id", "kind", "sent_at", "user_name", "body"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class _History(StatefulProcessor):
    """Keeps a group's messages by id and returns all of them whenever new ones arrive.

    A message that is delivered again replaces itself.  Messages stay in the
    state store and pass through one at a time, so a long history takes no
    more memory than a short one.
    """

    def __init__(self, keys: list[str]):
        self.columns = [*keys, *MESSAGE_COLUMNS]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.messages = handle.getMapState("messages", "msg_id bigint", MESSAGE_VALUES)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        for row in rows:
            self.messages.updateValue((row.msg_id,), tuple(row[c] for c in MESSAGE_COLUMNS[1:]))
        for msg_id, values in self.messages.iterator():
            yield Row(**dict(zip(self.columns, (*key, *msg_id, *values))))

    def close(self) -> None:
        pass


def run_by_group(
    messages: DataFrame, keys: list[str], handle: Callable[[DataFrame, int], None], base: str
) -> None:
    """Process the available messages, giving ``handle`` each batch's touched groups with all their messages so far.

    ``messages`` is a stream of inbox messages with the ids of their group in
    ``keys``; a message of several groups has a row for each.  The histories of
    a batch are written once, under ``base``, and ``handle`` reads them there.
    """
    spark = messages.sparkSession
    schema = ", ".join(f"{k} bigint" for k in keys) + f", msg_id bigint, {MESSAGE_VALUES}"
    histories = messages.select(*keys, *MESSAGE_COLUMNS).groupBy(*keys).transformWithState(
        _History(keys), schema, outputMode="Update", timeMode="None"
    )

    def batch(found: DataFrame, batch_id: int) -> None:
        path = write_snapshot(found, f"{base}/histories", batch_id)
        handle(found.sparkSession.read.parquet(path), batch_id)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(histories, batch, f"{base}/_checkpoint")
    finally:
        spark.conf.set(STATE_STORE, before)


def write_groups(rows: DataFrame, touched: DataFrame, keys: list[str], base: str, batch_id: int) -> None:
    """Write the rows of the groups in ``touched`` as their newest version; a group may have none left."""
    version = F.lit(batch_id).cast("bigint").alias("version")
    write_snapshot(rows.select("*", version), f"{base}/rows", batch_id)
    write_snapshot(touched.select(*keys, version).distinct(), f"{base}/groups", batch_id)


def newest_groups(spark: SparkSession, keys: list[str], base: str) -> DataFrame:
    """Every group written so far with the version that holds its rows."""
    ids = ", ".join(f"{k} bigint" for k in keys)
    return all_snapshots(spark, f"{base}/groups", f"{ids}, version bigint").groupBy(*keys).agg(F.max("version").alias("version"))


def newest_rows(spark: SparkSession, empty_schema: str, keys: list[str], base: str) -> DataFrame:
    """The rows of every group written so far, in its newest version."""
    groups = newest_groups(spark, keys, base).alias("g")
    rows = all_snapshots(spark, f"{base}/rows", f"{empty_schema}, version bigint").alias("r")
    same = F.col("r.version") == F.col("g.version")
    for k in keys:
        same &= F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}"))
    return rows.join(groups, same, "left_semi").drop("version")
