"""Manufacturer priorities: product lookup, ordered edits, change log and group cleanup.

Maker priorities rank the makers of a product for one owner (1 is best).
Buyers edit them from a product screen; edits arrive as messages and are
applied in message order.  When a member leaves a substitute group, the
priorities its makers held on the group's head product are removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Any, Iterator, Tuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.functions import first_by, is_true, not_true
from restock.session import cut_lineage

PRODUCT = ["owner_id", "drug_id", "form_id"]
ROW_KEY = [*PRODUCT, "maker_id"]

# Change-log kinds.
KIND_USE = 1
KIND_PRIORITY = 2

# Sources of the product search.
SOURCE_ALL = "all"
SOURCE_PRICE_LIST = "price_list"
SOURCE_IN_STOCK = "in_stock"

LOG_SCHEMA = (
    "msg_id bigint, owner_id bigint, drug_id bigint, form_id bigint, maker_id bigint, kind int, "
    "old_value int, new_value int, changed_at timestamp_ntz, changed_by string"
)


# Product screen --------------------------------------------------------------
def product_priority_status(maker_priorities: DataFrame) -> DataFrame:
    """Per owner and product: whether any maker is in use, and the last change time."""
    return maker_priorities.groupBy(*PRODUCT).agg(
        F.coalesce(F.bool_or("in_use"), F.lit(False)).alias("any_in_use"),
        F.max("changed_at").alias("last_changed"),
    )


def product_makers(skus: DataFrame, maker_priorities: DataFrame, parties: DataFrame) -> DataFrame:
    """Every owner's view of every product: one row per maker of the product's SKUs.

    Use flag, priority and last change come from the owner's priority row, or
    are null.  ``max_priority`` is the number of makers of the product, the
    largest priority a buyer may give.
    """
    makers = skus.select("drug_id", "form_id", "maker_id").distinct()
    counts = makers.groupBy("drug_id", "form_id").agg(F.count(F.lit(1)).cast("int").alias("max_priority"))
    owners = parties.where(F.col("kind") == "owner").select(F.col("party_id").alias("owner_id")).distinct()
    rows = makers.join(counts, ["drug_id", "form_id"]).crossJoin(owners)
    stored = maker_priorities.select(*ROW_KEY, "in_use", "priority", "changed_at", "changed_by")
    return rows.join(stored, ROW_KEY, "left").select(
        *ROW_KEY, "in_use", "priority", "changed_at", "changed_by", "max_priority"
    )


def contains_ci(c: str, text: str):
    """Whether column ``c`` contains the text, ignoring case."""
    return F.lower(F.col(c)).contains(text.lower())


def product_search(
    skus: DataFrame,
    offers: DataFrame,
    lots: DataFrame,
    source: str = SOURCE_ALL,
    name: str = "",
    maker: str = "",
    drug_id: int | None = None,
    page: int = 0,
    page_size: int = 200,
) -> DataFrame:
    """One page of products matching the filters, sorted by name, with the total count.

    Every space-separated token of ``name`` must occur in some SKU name of the
    product and ``maker`` (if given) in some maker name, ignoring case.  The
    ``price_list`` source keeps products with an offer, ``in_stock`` those with
    an enabled lot holding stock.  ``total`` counts every match, not just the
    page.
    """
    tokens = [t for t in name.split(" ") if t]
    rows = skus
    if drug_id is not None:
        rows = rows.where(F.col("drug_id") == F.lit(drug_id))
    checks = [F.bool_or(contains_ci("drug_name", t)).alias(f"t{i}") for i, t in enumerate(tokens)]
    if maker:
        checks.append(F.bool_or(F.coalesce(contains_ci("maker_name", maker), F.lit(False))).alias("m"))
    products = rows.groupBy("drug_id", "form_id").agg(
        F.min(F.trim("drug_name")).alias("drug_name"), *checks, F.lit(True).alias("_any")
    )
    for c in [f"t{i}" for i in range(len(tokens))] + (["m"] if maker else []):
        products = products.where(F.col(c))
    if source == SOURCE_PRICE_LIST:
        products = products.join(offers.select("drug_id", "form_id"), ["drug_id", "form_id"], "left_semi")
    elif source == SOURCE_IN_STOCK:
        held = lots.where(not_true("disabled") & (F.col("qty") > 0.001)).select("sku_id").join(
            skus.select("sku_id", "drug_id", "form_id"), "sku_id"
        )
        products = products.join(held.select("drug_id", "form_id"), ["drug_id", "form_id"], "left_semi")
    elif source != SOURCE_ALL:
        raise ValueError(f"unknown source {source!r}")
    return result_page(products.select("drug_id", "form_id", "drug_name"), page, page_size)


def result_page(matches: DataFrame, page: int, page_size: int) -> DataFrame:
    """One page of matching products, sorted by name, with the number of all matches."""
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    shown = matches.orderBy("drug_name", "drug_id", "form_id").offset(page * page_size).limit(page_size)
    return shown.crossJoin(F.broadcast(total)).select("drug_id", "form_id", "drug_name", "total")


# Ordered edits ----------------------------------------------------------------
def maker_use_changes(maker_priorities: DataFrame, use_edits: DataFrame) -> DataFrame:
    """Every use-flag edit applied to the rows it names, in message order.

    An edit names one maker, or every maker of the product when its maker is
    null.  Returns one row per (row, edit) with the value before and after
    the edit; a stored null counts as off.
    """
    rows = maker_priorities.select(*ROW_KEY, F.coalesce("in_use", F.lit(False)).alias("stored_use"))
    e = use_edits.select("msg_id", "sent_at", "user_name", *PRODUCT, F.col("maker_id").alias("e_maker"), "in_use")
    applied = rows.join(e, PRODUCT).where(F.col("e_maker").isNull() | (F.col("e_maker") == F.col("maker_id")))
    w = Window.partitionBy(*ROW_KEY).orderBy("msg_id")
    return applied.withColumn(
        "old_use", F.coalesce(F.lag("in_use").over(w), F.col("stored_use"))
    ).drop("e_maker")


def maker_use_set(maker_priorities: DataFrame, use_edits: DataFrame) -> DataFrame:
    """Final use flag of every priority row after the edits, and whether it changed."""
    last = first_by(maker_use_changes(maker_priorities, use_edits), ROW_KEY, [F.lit(0) - F.col("msg_id")], ["in_use"])
    out = maker_priorities.select(*ROW_KEY, F.col("in_use").alias("stored")).join(
        last.withColumnRenamed("in_use", "edited"), ROW_KEY, "left"
    )
    final = F.when(F.col("edited").isNotNull(), F.col("edited")).otherwise(F.col("stored"))
    changed = F.coalesce(final, F.lit(False)) != F.coalesce(F.col("stored"), F.lit(False))
    return out.select(*ROW_KEY, final.alias("in_use"), changed.alias("changed"))


def maker_use_log(maker_priorities: DataFrame, use_edits: DataFrame) -> DataFrame:
    """Change-log rows of use-flag edits that changed a value."""
    ch = maker_use_changes(maker_priorities, use_edits).where(F.col("in_use") != F.col("old_use"))
    return ch.select(
        "msg_id", *ROW_KEY, F.lit(KIND_USE).alias("kind"),
        F.col("old_use").cast("int").alias("old_value"), F.col("in_use").cast("int").alias("new_value"),
        F.col("sent_at").alias("changed_at"), F.col("user_name").alias("changed_by"),
    )


_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("rec", T.StringType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("drug_id", T.LongType()),
        T.StructField("form_id", T.LongType()),
        T.StructField("maker_id", T.LongType()),
        T.StructField("old_value", T.IntegerType()),
        T.StructField("new_value", T.IntegerType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("changed_by", T.StringType()),
    ]
)
_RECORD_COLUMNS = ["rec", "msg_id", "maker_id", "old_value", "new_value", "changed_at", "changed_by"]

# Input phases of the fold: stored priorities come before the edits.
PHASE_STORED = 0
PHASE_EDIT = 1


def _records(key: Tuple[Any, ...], recs: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(recs, columns=_RECORD_COLUMNS)
    out["owner_id"], out["drug_id"], out["form_id"] = (int(k) for k in key)
    for c in ("msg_id", "old_value", "new_value"):
        out[c] = out[c].astype("Int64")
    return out[[f.name for f in _FOLD_SCHEMA.fields]]


def _fold_priorities(key: Tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply one product's priority edits in message order, one Arrow batch at a time.

    The rows arrive sorted: the stored priorities (``PHASE_STORED``) first,
    then the edits by ``msg_id``.  Only the product's makers are held in
    memory, never its edits, so a product with very many edits streams
    through its task.  Yields one 'log' record per changed value as it goes
    and, at the end, the final value of every maker ('row').
    """
    state: dict[int, int | None] = {}
    last_stamp: dict[int, tuple] = {}
    seen = (PHASE_STORED, None)
    for batch in batches:
        out = []
        for e in batch.itertuples(index=False):
            pos = (int(e.phase), int(e.msg_id))
            if seen[1] is not None and pos < seen:
                raise RuntimeError(f"priority edits of product {tuple(int(k) for k in key)} arrived out of message order")
            seen = pos
            maker = int(e.maker_id)
            value = None if pd.isna(e.value) else int(e.value)
            if e.phase == PHASE_STORED:
                state[maker] = value
                continue
            if maker not in state or state[maker] == value:
                continue
            stamp = (e.sent_at, e.user_name)
            if value is not None and value > 0:
                for other, held in state.items():
                    if other != maker and held == value:
                        state[other] = None
                        out.append(("log", e.msg_id, other, value, None, *stamp))
                        last_stamp[other] = stamp
            out.append(("log", e.msg_id, maker, state[maker], value, *stamp))
            last_stamp[maker] = stamp
            state[maker] = value
        if out:
            yield _records(key, out)
    if state:
        yield _records(key, [("row", None, m, None, v, *last_stamp.get(m, (None, None))) for m, v in state.items()])


def priority_fold(maker_priorities: DataFrame, priority_edits: DataFrame) -> DataFrame:
    """Final priorities ('row') and change-log records ('log') after ordered edits.

    The edits of one product depend on each other (a new number displaces the
    maker holding it, and an unchanged value displaces nobody), so each
    product's edits are folded in message order.  The rows are hash
    partitioned by product and sorted within partitions, which also satisfies
    the grouping's own distribution and order, so the fold reads each product
    as a sorted stream of batches.  Only products with edits take this path;
    the rest keep their stored rows.
    """
    edited = priority_edits.select(*PRODUCT).distinct()
    rows = maker_priorities.join(edited, PRODUCT, "left_semi").select(
        F.lit(PHASE_STORED).alias("phase"), F.lit(0).cast("bigint").alias("msg_id"), *ROW_KEY,
        F.col("priority").alias("value"), F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.lit(None).cast("string").alias("user_name"),
    )
    edits = priority_edits.select(
        F.lit(PHASE_EDIT).alias("phase"), "msg_id", *ROW_KEY, F.col("priority").alias("value"), "sent_at", "user_name"
    )
    ordered = rows.unionByName(edits).repartition(*PRODUCT).sortWithinPartitions(*PRODUCT, "phase", "msg_id")
    return ordered.groupBy(*PRODUCT).applyInPandas(_fold_priorities, _FOLD_SCHEMA)


def priority_set(maker_priorities: DataFrame, priority_edits: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """Every priority row with its priority after the ordered edits, and its last stamp.

    ``folded`` is ``priority_fold``'s result when the caller already has it.
    """
    if folded is None:
        folded = priority_fold(maker_priorities, priority_edits)
    folded = folded.where(F.col("rec") == "row")
    final = folded.select(
        *ROW_KEY, F.col("new_value").alias("f_priority"), F.col("changed_at").alias("f_at"),
        F.col("changed_by").alias("f_by"), F.lit(True).alias("folded"),
    )
    out = maker_priorities.join(final, ROW_KEY, "left")
    return out.select(
        *ROW_KEY,
        F.when(is_true("folded"), F.col("f_priority")).otherwise(F.col("priority")).alias("priority"),
        F.coalesce("f_at", "changed_at").alias("changed_at"),
        F.coalesce("f_by", "changed_by").alias("changed_by"),
        F.col("f_at").isNotNull().alias("changed"),
    )


def priority_log(maker_priorities: DataFrame, priority_edits: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """Change-log rows of priority edits that changed a value."""
    if folded is None:
        folded = priority_fold(maker_priorities, priority_edits)
    logs = folded.where(F.col("rec") == "log")
    return logs.select("msg_id", *ROW_KEY, F.lit(KIND_PRIORITY).alias("kind"), "old_value", "new_value", "changed_at", "changed_by")


def apply_priority_edits(
    maker_priorities: DataFrame, priority_edits: DataFrame, use_edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply priority and use-flag edits; return (new priorities, change log).

    Priority edits and use-flag edits change different columns, so each keeps
    its own order.  A changed row is stamped with the time and user of the
    last message that changed it.  The fold runs once and is checkpointed:
    the priorities, their stamps and the log all read it.
    """
    folded = cut_lineage(priority_fold(maker_priorities, priority_edits))
    prio = priority_set(maker_priorities, priority_edits, folded)
    use_changes = maker_use_changes(maker_priorities, use_edits).where(F.col("in_use") != F.col("old_use"))
    use_stamp = first_by(
        use_changes, ROW_KEY, [F.lit(0) - F.col("msg_id")], ["msg_id", "sent_at", "user_name"]
    ).select(*ROW_KEY, F.col("msg_id").alias("u_msg"), F.col("sent_at").alias("u_at"), F.col("user_name").alias("u_by"))
    use = maker_use_set(maker_priorities, use_edits).select(*ROW_KEY, F.col("in_use").alias("new_use"))
    p_stamp = (
        priority_log(maker_priorities, priority_edits, folded)
        .groupBy(*ROW_KEY)
        .agg(F.max(F.struct("msg_id", "changed_at", "changed_by")).alias("p"))
    )
    out = (
        maker_priorities.select(*ROW_KEY, "changed_at", "changed_by")
        .join(prio.select(*ROW_KEY, "priority"), ROW_KEY)
        .join(use, ROW_KEY)
        .join(use_stamp, ROW_KEY, "left")
        .join(p_stamp, ROW_KEY, "left")
    )
    use_later = F.col("u_msg").isNotNull() & (F.col("p").isNull() | (F.col("u_msg") > F.col("p.msg_id")))
    stamp_at = F.when(use_later, F.col("u_at")).when(F.col("p").isNotNull(), F.col("p.changed_at")).otherwise(F.col("changed_at"))
    stamp_by = F.when(use_later, F.col("u_by")).when(F.col("p").isNotNull(), F.col("p.changed_by")).otherwise(F.col("changed_by"))
    priorities = out.select(
        *ROW_KEY, "priority", F.col("new_use").alias("in_use"), stamp_at.alias("changed_at"), stamp_by.alias("changed_by")
    )
    log = priority_log(maker_priorities, priority_edits, folded).unionByName(maker_use_log(maker_priorities, use_edits))
    return priorities, log


def priority_log_search(
    log: DataFrame,
    skus: DataFrame,
    date_from: dt.date,
    date_to: dt.date,
    kinds: Sequence[int] = (KIND_USE, KIND_PRIORITY),
    text: str = "",
) -> DataFrame:
    """Change-log rows in an inclusive date range, of the given kinds, matching a text.

    The text matches when it occurs, ignoring case, in any SKU name of the
    row's product or any maker name of its maker.
    """
    rows = log.where(
        (F.to_date("changed_at") >= F.lit(date_from)) & (F.to_date("changed_at") <= F.lit(date_to))
        & F.col("kind").isin(*kinds)
    )
    if text:
        needle = text.lower()
        drugs = (
            skus.where(F.lower("drug_name").contains(needle)).select("drug_id", "form_id").distinct()
            .withColumn("by_drug", F.lit(True))
        )
        makers = (
            skus.where(F.lower(F.coalesce("maker_name", F.lit(""))).contains(needle)).select("maker_id").distinct()
            .withColumn("by_maker", F.lit(True))
        )
        rows = rows.join(drugs, ["drug_id", "form_id"], "left").join(makers, "maker_id", "left")
        rows = rows.where(is_true("by_drug") | is_true("by_maker"))
    return rows.select(
        "msg_id", *ROW_KEY, F.col("kind").cast("int").alias("kind"), "old_value", "new_value", "changed_at"
    )


# Substitute-group changes -------------------------------------------------------
def substitutes_disabled(changes: DataFrame) -> DataFrame:
    """Members whose change image turns their flag to disabled, with the before image."""
    b, a = F.col("before"), F.col("after")
    hit = (
        (b["member_id"] == a["member_id"]) & (b["owner_id"] == a["owner_id"])
        & not_true(b["disabled"]) & is_true(a["disabled"])
    )
    return changes.where(F.coalesce(hit, F.lit(False))).select(
        "msg_id", *[b[c].alias(c) for c in ("member_id", "owner_id", "drug_id", "form_id", "default_id")],
        b["default_drug_id"].alias("head_drug_id"), b["default_form_id"].alias("head_form_id"),
    )


def orphan_makers(disabled: DataFrame, substitutes: DataFrame, skus: DataFrame) -> DataFrame:
    """Makers that leave a group when a member is disabled.

    They are the makers of the member's active SKUs that no remaining enabled
    member of the group (same owner and default entry) makes.  Each row names
    the group's head product, where the priorities to remove live.
    """
    active = skus.where(F.col("active")).select("drug_id", "form_id", "maker_id").distinct()
    leaving = disabled.join(active, ["drug_id", "form_id"]).select(
        "msg_id", "member_id", "owner_id", "default_id", "head_drug_id", "head_form_id", "maker_id"
    )
    remaining = substitutes.where(not_true("disabled")).select(
        F.col("member_id").alias("r_member_id"), "owner_id", "default_id", "drug_id", "form_id"
    )
    kept = (
        disabled.select("msg_id", "member_id", "owner_id", "default_id")
        .join(remaining, ["owner_id", "default_id"])
        .where(F.col("r_member_id") != F.col("member_id"))
        .join(active, ["drug_id", "form_id"])
        .select("msg_id", "maker_id")
        .distinct()
    )
    return leaving.join(kept, ["msg_id", "maker_id"], "left_anti").select(
        "msg_id", "owner_id", "head_drug_id", "head_form_id", "maker_id"
    ).distinct()


def priority_cleanup(maker_priorities: DataFrame, orphans: DataFrame) -> DataFrame:
    """Priority rows left after removing orphan makers from their groups' head products."""
    drop = orphans.select(
        "owner_id", F.col("head_drug_id").alias("drug_id"), F.col("head_form_id").alias("form_id"), "maker_id"
    ).distinct()
    return maker_priorities.join(drop, ROW_KEY, "left_anti")


def orphan_makers_over_history(
    changes: DataFrame, substitutes: DataFrame, skus: DataFrame, disabled: DataFrame | None = None
) -> DataFrame:
    """Orphan makers of each disabling change, judging other members as they stood then.

    A remaining member's state is its latest change image before the message,
    else its stored row, so a member disabled by an earlier message no longer
    keeps its makers in the group.  ``disabled`` names the disabling changes to
    judge if it isn't all of them.
    """
    if disabled is None:
        disabled = substitutes_disabled(changes)
    active = skus.where(F.col("active")).select("drug_id", "form_id", "maker_id").distinct()
    members = substitutes.select(
        F.col("member_id").alias("r_member_id"), "owner_id", "default_id",
        F.col("disabled").alias("st_disabled"), F.col("drug_id").alias("st_drug_id"), F.col("form_id").alias("st_form_id"),
    )
    pairs = (
        disabled.select("msg_id", "member_id", "owner_id", "default_id")
        .join(members, ["owner_id", "default_id"])
        .where(F.col("r_member_id") != F.col("member_id"))
    )
    a = F.col("after")
    images = changes.where(a["member_id"].isNotNull()).select(
        F.col("msg_id").alias("img_msg"), a["member_id"].alias("r_member_id"), a["owner_id"].alias("owner_id"),
        a["disabled"].alias("img_disabled"), a["drug_id"].alias("img_drug_id"), a["form_id"].alias("img_form_id"),
    )
    seen = pairs.join(images, ["r_member_id", "owner_id"]).where(F.col("img_msg") < F.col("msg_id"))
    latest = first_by(
        seen, ["msg_id", "r_member_id"], [F.lit(0) - F.col("img_msg")], ["img_disabled", "img_drug_id", "img_form_id"]
    ).withColumn("has_image", F.lit(True))
    state = pairs.join(latest, ["msg_id", "r_member_id"], "left")
    imaged = is_true("has_image")
    state = state.select(
        "msg_id",
        F.when(imaged, F.col("img_disabled")).otherwise(F.col("st_disabled")).alias("r_disabled"),
        F.when(imaged, F.col("img_drug_id")).otherwise(F.col("st_drug_id")).alias("drug_id"),
        F.when(imaged, F.col("img_form_id")).otherwise(F.col("st_form_id")).alias("form_id"),
    )
    kept = state.where(not_true("r_disabled")).join(active, ["drug_id", "form_id"]).select("msg_id", "maker_id").distinct()
    leaving = disabled.join(active, ["drug_id", "form_id"]).select(
        "msg_id", "owner_id", "default_id", "head_drug_id", "head_form_id", "maker_id"
    )
    return leaving.join(kept, ["msg_id", "maker_id"], "left_anti").distinct()
