"""Manual orders: a buyer asks for a quantity of a product left unordered.

Each request names an order, a quantity and the demand rows it is for.  The
offers stored for those rows when the automatic order explained its shortfall
(the snapshots) are the only candidates: one offer is picked per request,
recommended suppliers first, and failed requests report which rule no offer
met.  A picked offer becomes a user-edited, excludable order line unless the
order already buys that demand row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions import first_by, is_true

# Rejection codes of a manual request.
REJECT_STOCK = 1  # no offer has enough stock; limit = largest stock
REJECT_MINIMUM = 2  # the quantity is below every offer's minimum; limit = smallest minimum
REJECT_PACK = 3  # the quantity is a multiple of no offer's pack; limit = smallest pack
REJECT_NO_OFFERS = 4  # the listed rows have no stored offers; limit = 0

ADDED_LINE_COLUMNS = (
    "msg_id", "order_id", "demand_id", "offer_id", "sku_id", "supplier_id", "qty", "price", "cost", "excludable",
    "user_edited",
)


def stored_snapshots(snapshots: DataFrame) -> DataFrame:
    """The snapshots table, with each offer's own demand row under the name that an order stores it by."""
    offers = F.transform("offers", lambda o: o.withField("offer_demand_id", o["demand_id"]))
    return snapshots.select("demand_id", offers.alias("offers"), "recommended")


def purchases(placed: DataFrame) -> DataFrame:
    """Order and demand row of every line bought from a supplier, cut ones included."""
    return placed.where(F.col("donor_id").isNull()).select("order_id", "demand_id")


def request_offers(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every stored offer of every request's listed demand rows.

    ``requests`` holds ``msg_id, order_id, qty, demand_ids``; ``snapshots``
    holds ``demand_id, offers, recommended`` as the automatic order stores
    them.  ``demand_id`` is the offer's own row, which the request needn't
    list: members of a group keep each other's offers.  An offer stored for
    several listed rows is repeated.  ``recommended`` is true when the
    request's snapshots recommend the offer's supplier for its product.
    """
    listed = requests.select("msg_id", "order_id", "qty", F.explode("demand_ids").alias("demand_id"))
    snap = listed.join(snapshots.select("demand_id", "offers", "recommended"), "demand_id")
    offers = snap.select("msg_id", "order_id", "qty", F.explode("offers").alias("o")).select(
        "msg_id", "order_id", "qty", F.col("o.offer_demand_id").alias("demand_id"),
        F.col("o.offer_id").alias("offer_id"), F.col("o.sku_id").alias("sku_id"), F.col("o.drug_id").alias("drug_id"),
        F.col("o.form_id").alias("form_id"), F.col("o.supplier_id").alias("supplier_id"), F.col("o.price").alias("price"),
        F.col("o.offer_stock").alias("offer_stock"), F.col("o.min_qty").alias("min_qty"), F.col("o.pack").alias("pack"),
    )
    rec = (
        snap.select("msg_id", F.explode("recommended").alias("r"))
        .select("msg_id", F.col("r.drug_id").alias("drug_id"), F.col("r.form_id").alias("form_id"),
                F.col("r.supplier_id").alias("supplier_id"))
        .distinct()
        .withColumn("recommended", F.lit(True))
    )
    out = offers.join(rec, ["msg_id", "drug_id", "form_id", "supplier_id"], "left")
    return out.withColumn("recommended", is_true("recommended"))


def _fits() -> dict[str, F.Column]:
    q, pack = F.col("qty"), F.col("pack")
    return {
        "stock_ok": F.coalesce(F.col("offer_stock") >= q, F.lit(False)),
        "min_ok": F.coalesce(q >= F.col("min_qty"), F.lit(False)),
        "pack_ok": F.coalesce((pack > 0) & (q % F.when(pack > 0, pack) == 0), F.lit(False)),
    }


def manual_order_pick(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One offer per request that meets ``offer_stock >= qty >= min_qty`` and ``qty % pack = 0``.

    Recommended suppliers come first, then the lowest price (unknown prices
    last), then the lowest offer id.  Requests with no such offer have no row.
    """
    o = request_offers(requests, snapshots)
    fits = _fits()
    named = F.col("offer_id").isNotNull() & F.col("demand_id").isNotNull()
    ok = o.where(fits["stock_ok"] & fits["min_ok"] & fits["pack_ok"] & named)
    return first_by(
        ok, ["msg_id"],
        [F.when(F.col("recommended"), 0).otherwise(1), F.col("price").isNull(), F.col("price"), F.col("offer_id"), F.col("demand_id")],
        ["order_id", "demand_id", "offer_id", "sku_id", "supplier_id", "qty", "price", "recommended"],
    )


def manual_order_rejections(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Why each failed request failed: every rule no stored offer meets, with its limit.

    Code 4 stands alone when the listed rows have no stored offers.  A request
    whose rules are each met by some offer, but never all by one, has no row.
    """
    o = request_offers(requests, snapshots)
    fits = _fits()
    facts = o.groupBy("msg_id").agg(
        F.bool_or(fits["stock_ok"]).alias("any_stock"),
        F.bool_or(fits["min_ok"]).alias("any_min"),
        F.bool_or(fits["pack_ok"]).alias("any_pack"),
        F.max("offer_stock").alias("max_stock"),
        F.min("min_qty").alias("min_min"),
        F.min(F.when(F.col("pack") > 0, F.col("pack"))).alias("min_pack"),
    )
    picked = manual_order_pick(requests, snapshots).select("msg_id")
    failed = requests.select("msg_id").join(picked, "msg_id", "left_anti").join(facts, "msg_id", "left")
    codes = F.array_compact(
        F.array(
            F.when(F.col("any_stock").isNull(), F.struct(F.lit(REJECT_NO_OFFERS).alias("code"), F.lit(0).cast("bigint").alias("limit"))),
            F.when(F.col("any_stock") == F.lit(False), F.struct(F.lit(REJECT_STOCK).alias("code"), F.col("max_stock").cast("bigint").alias("limit"))),
            F.when(F.col("any_min") == F.lit(False), F.struct(F.lit(REJECT_MINIMUM).alias("code"), F.col("min_min").cast("bigint").alias("limit"))),
            F.when(F.col("any_pack") == F.lit(False), F.struct(F.lit(REJECT_PACK).alias("code"), F.col("min_pack").cast("bigint").alias("limit"))),
        )
    )
    return failed.select("msg_id", F.explode(codes).alias("r")).select("msg_id", "r.code", "r.limit")


def manual_order_apply(picks: DataFrame, requests: DataFrame, order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines added by manual picks, and the demand rows whose reasons are cleared.

    Reasons are cleared on every listed row of a picked request.  A pick adds
    an excludable, user-edited line for its demand row unless the order
    already has a purchase for that row (``order_lines``: ``order_id,
    demand_id``); of several picks for one order and row, the first message
    wins.
    """
    existing = order_lines.select("order_id", "demand_id").distinct()
    fresh = picks.join(existing, ["order_id", "demand_id"], "left_anti")
    first = first_by(
        fresh, ["order_id", "demand_id"], [F.col("msg_id")], ["msg_id", "offer_id", "sku_id", "supplier_id", "qty", "price"]
    )
    added = first.select(
        "msg_id", "order_id", "demand_id", "offer_id", "sku_id", "supplier_id", F.col("qty").cast("int").alias("qty"),
        "price", (F.col("qty") * F.col("price")).cast("decimal(25,2)").alias("cost"),
        F.lit(True).alias("excludable"), F.lit(True).alias("user_edited"),
    )
    cleared = (
        requests.join(picks.select("msg_id"), "msg_id", "left_semi")
        .select("msg_id", "order_id", F.explode("demand_ids").alias("demand_id"))
        .distinct()
    )
    return added, cleared


def manual_order_results(requests: DataFrame, snapshots: DataFrame, order_lines: DataFrame) -> DataFrame:
    """What became of each request: ``added``, ``already_bought`` or ``rejected`` with the reasons.

    Only an added line has a demand row, an offer and an amount.  A rejected
    request may have no reason: each rule is met by some offer, but never all by
    one.
    """
    picks = manual_order_pick(requests, snapshots)
    added, _ = manual_order_apply(picks, requests, order_lines)
    reasons = manual_order_rejections(requests, snapshots).groupBy("msg_id").agg(
        F.array_sort(F.collect_list(F.struct("code", F.col("limit").cast("int").alias("limit")))).alias("rejections")
    )
    out = requests.select("msg_id", "order_id", "qty").join(picks.select("msg_id", F.lit(True).alias("picked")), "msg_id", "left")
    out = out.join(added.select("msg_id", "demand_id", "offer_id", F.col("cost").alias("amount")), "msg_id", "left")
    out = out.join(reasons, "msg_id", "left")
    outcome = F.when(F.col("picked").isNull(), "rejected").when(F.col("offer_id").isNull(), "already_bought").otherwise("added")
    none = F.array().cast("array<struct<code:int,limit:int>>")
    return out.select(
        "msg_id", "order_id", F.col("qty").cast("bigint").alias("qty"), outcome.alias("outcome"), "demand_id", "offer_id", "amount",
        F.when(F.col("picked").isNull(), F.coalesce("rejections", none)).alias("rejections"),
    )


def added_lines(added: DataFrame) -> DataFrame:
    """Added lines as they are placed: a message adds at most one, so its negative id names the line."""
    return added.select(
        (-F.col("msg_id")).alias("line_id"), "order_id", "demand_id", "sku_id", F.lit(None).cast("bigint").alias("donor_id"),
        "supplier_id", "qty", "price", "excludable", "user_edited",
    )


def snapshot_json(snapshots: DataFrame) -> DataFrame:
    """Each demand row's stored offers and recommended suppliers as one JSON text, ``demand_id, body``.

    Elements are distinct and in order (offers by price first), null fields are
    left out and a missing list is empty, so equal snapshots give equal texts
    and a text read back with the stored types gives the same elements.
    """
    def elements(name: str, *first: str) -> Column:
        kind = snapshots.schema[name].dataType
        whole = F.array_distinct(F.array_compact(F.coalesce(name, F.array().cast(kind))))
        keyed = F.array_sort(F.transform(whole, lambda e: F.struct(*[e[c].alias(f"by_{c}") for c in first], e.alias("e"))))
        return F.transform(keyed, lambda k: k["e"])

    body = F.to_json(F.struct(elements("offers", "price").alias("offers"), elements("recommended").alias("recommended_suppliers")))
    return snapshots.dropDuplicates(["demand_id"]).select("demand_id", body.alias("body"))
