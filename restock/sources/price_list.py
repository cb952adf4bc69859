"""Price-list loading: the latest row per offer, with a usability flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFER_COLUMNS = (
    "offer_id",
    "price_list_id",
    "sku_id",
    "drug_id",
    "form_id",
    "maker_id",
    "supplier_id",
    "supplier_name",
    "price",
    "maker_price",
    "offer_stock",
    "min_qty",
    "pack",
    "expiry",
    "discounted",
    "loaded_at",
)


def _unusable_reason() -> F.Column:
    return (
        F.when(F.col("price").isNull() | (F.col("price") <= 0), F.lit("price"))
        .when(F.col("offer_stock").isNull(), F.lit("offer_stock"))
        .when(F.col("min_qty").isNull() | (F.col("min_qty") <= 0), F.lit("min_qty"))
        .when(F.col("pack").isNull() | (F.col("pack") <= 0), F.lit("pack"))
        .when(F.col("expiry").isNull(), F.lit("expiry"))
    )


def load_price_list(offers: DataFrame) -> DataFrame:
    """One row per ``offer_id``: the row with the latest ``loaded_at``.

    Exact repeats collapse and late corrections replace the earlier price and
    stock.  The pick is a ``max(struct(loaded_at, row))`` aggregate, so partial
    maxima are combined before the shuffle even for a supplier that holds a
    large share of the rows.  ``usable`` is false when price, stock, minimum,
    pack or expiry is missing, or price, minimum or pack is not positive;
    expired rows stay usable here.
    """
    cols = [c for c in OFFER_COLUMNS if c not in ("offer_id",)]
    latest = offers.groupBy("offer_id").agg(
        F.max(F.struct(F.col("loaded_at").alias("__t"), *[F.col(c) for c in cols])).alias("__r")
    )
    out = latest.select("offer_id", *[F.col("__r")[c].alias(c) for c in cols])
    out = out.withColumn("supplier_name", F.regexp_replace("supplier_name", r"^\s+|\s+$", ""))
    reason = _unusable_reason()
    return out.withColumn("unusable_reason", reason).withColumn("usable", reason.isNull())


def load_price_lists(offers: DataFrame, price_list_ids: DataFrame) -> DataFrame:
    """``load_price_list`` restricted to offers whose latest row belongs to one of ``price_list_ids``.

    A run reads only the lists its branches name, while ``offers`` keeps every
    day's lists.  One narrow pass over all rows (offer id, load time, list id)
    finds each offer's latest list; the wide rows are then read only for the
    wanted lists (the filter reaches the scan, and prunes partitions when the
    table is partitioned by list) and checked against that latest load time,
    so the result equals filtering the full load.
    """
    lists = price_list_ids.select("price_list_id").distinct()
    latest = offers.groupBy("offer_id").agg(F.max(F.struct("loaded_at", "price_list_id")).alias("__l"))
    latest = latest.select("offer_id", F.col("__l.loaded_at").alias("loaded_at"), F.col("__l.price_list_id").alias("price_list_id"))
    wanted = latest.join(lists, "price_list_id", "left_semi").select("offer_id", "loaded_at")
    current = load_price_list(offers.join(lists, "price_list_id", "left_semi"))
    return current.join(wanted, ["offer_id", "loaded_at"], "left_semi")


def usable_offers(price_list: DataFrame) -> DataFrame:
    return price_list.where(F.col("usable"))


def write_price_list(price_list: DataFrame, out_dir: str) -> None:
    """Write usable rows partitioned by price list, and unusable rows to a quarantine.

    The rows are rebalanced by list before the write: adaptive execution
    gathers each list's rows into few files and splits a list too large for
    one task (a big supplier's list) across several, instead of one task
    writing it all.
    """
    base = out_dir.rstrip("/")
    (
        price_list.where(F.col("usable"))
        .drop("unusable_reason")
        .hint("rebalance", "price_list_id")
        .write.mode("errorifexists")
        .partitionBy("price_list_id")
        .parquet(f"{base}/price_list")
    )
    (
        price_list.where(~F.col("usable"))
        .withColumnRenamed("unusable_reason", "reason")
        .write.mode("errorifexists")
        .parquet(f"{base}/quarantine")
    )
