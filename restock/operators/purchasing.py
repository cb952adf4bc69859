"""Purchases: candidate offers, eligibility, quantity, tiered supplier choice, netting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import first_by, is_true, months_left, neg, neg_date
from restock.operators.demand import KEY
from restock.operators.gate import passes
from restock.operators.offers import dealt_by_product
from restock.options import RunOptions


def candidates(
    rows: DataFrame,
    pool: DataFrame,
    profile: DataFrame,
    limits: DataFrame,
    ordered: DataFrame | None = None,
    recommendations: DataFrame | None = None,
) -> DataFrame:
    """Unblocked offers of each incomplete demand row's own product from the branch's suppliers.

    ``rows`` are demand rows with ``need`` (the member's), ``group_need`` and
    ``complete``; ``pool`` is the result of ``branch_offers``.  A branch without
    a profile gets none, and mark-downs are dropped where the profile excludes
    them.  Adds the ordering keys: exact fit, then weighted price, expiry
    descending, stock descending, offer id.

    Everything known per demand row (the profile's switches, the shelf-life
    limit, the quantity ``ordered`` on transfer lines, the recommended
    suppliers ``rec_suppliers``) is joined to the demand rows before they meet
    the pool.  The product-keyed joins then share one partitioning with the
    pool join, and the much wider candidate rows are never shuffled by branch
    alone, which a busy branch would skew.
    """
    open_rows = rows.where(~F.col("complete")).select(
        "demand_id", "branch_id", "drug_id", "form_id", "need", "group_need", "need_before", "idle_days", "cover_cap",
        "stock", "in_transit", "efficiency", F.col("supplier_id").alias("earlier_supplier_id"), "uplifted",
    )
    product = ["branch_id", "drug_id", "form_id"]
    prof = profile.where(F.col("profile_id").isNotNull()).select("branch_id", "exclude_discounted", "max_idle_days").join(
        limits.select("branch_id", F.col("shelf_months").alias("limit_months")), "branch_id"
    )
    open_rows = open_rows.join(prof, "branch_id")
    if ordered is not None:
        open_rows = open_rows.join(ordered.select(*product, "ordered"), product, "left")
    if recommendations is not None:
        open_rows = open_rows.join(recommended_sets(recommendations), product, "left")
    cand = pool.where(~F.col("blocked")).join(dealt_by_product(open_rows), product)
    cand = cand.where(~(is_true("exclude_discounted") & is_true("discounted")))
    weighted = F.col("price") * F.coalesce("supplier_weight", F.lit(1)) * F.coalesce("maker_weight", F.lit(1))
    fit = (F.col("group_need") >= F.col("min_qty")) & (F.col("need") % F.col("pack") == 0)
    out = cand.withColumn("weighted_price", weighted).withColumn("exact_fit", F.coalesce(fit, F.lit(False)))
    return out.drop("discounted", "exclude_discounted", "supplier_weight", "maker_weight", "blocked")


def recommended_sets(recommendations: DataFrame) -> DataFrame:
    """The recommended suppliers of each branch and product as one array.

    An array holds at most the suppliers a branch buys from, so it stays
    small however much demand there is; partial sets combine before the
    shuffle.
    """
    return recommendations.groupBy("branch_id", "drug_id", "form_id").agg(
        F.collect_set("supplier_id").alias("rec_suppliers")
    )


def matrix_supplier_sets(matrix_suppliers: DataFrame) -> DataFrame:
    """Per branch and matrix: whether any supplier is allowed, and the listed ones as an array."""
    return matrix_suppliers.groupBy("branch_id", "matrix_id").agg(
        F.bool_or("any_supplier").alias("open"), F.collect_set("supplier_id").alias("listed_suppliers")
    )


def order_keys() -> list[Column]:
    """Ascending keys of the offer order within a group."""
    return [
        F.when(F.col("exact_fit"), 0).otherwise(1),
        F.col("weighted_price"),
        neg_date(F.col("expiry")),
        neg(F.col("offer_stock")),
        F.col("offer_id"),
        F.col("demand_id"),
    ]


def offer_rank(cands: DataFrame) -> DataFrame:
    """Rank of every candidate within its group (branch, head product), from 1.

    A product listed twice in one run offers the same offer twice; the lower
    demand id ranks first.
    """
    w = Window.partitionBy(*KEY).orderBy(
        F.col("exact_fit").desc(),
        F.col("weighted_price").asc(),
        F.col("expiry").desc(),
        F.col("offer_stock").desc(),
        F.col("offer_id").asc(),
        F.col("demand_id").asc(),
    )
    return cands.withColumn("rank", F.row_number().over(w))


def _arith() -> dict[str, Column]:
    n, m, r = F.col("n"), F.col("min_qty"), F.col("pack")
    return {
        "up": n + r - n % r,
        "down": n - n % r,
        "lift": F.when(m == r, m).otherwise(m + r - m % r),
    }


def size_offers(cands: DataFrame, matrix_suppliers: DataFrame, options: RunOptions) -> DataFrame:
    """Eligible candidates with their order quantity ``qty`` (null when no rule fits).

    ``cands`` carry ``ordered``, the quantity of the product already on lines
    (transfers; none when absent).  ``H`` is the cover cap less that
    quantity.  An offer of idle stock that no unmet mandatory target asks for
    is never bought (see the dead-stock gate).  Matrix SKUs need an allowed
    supplier and a stock gap that is a whole number of packs.  A row that keeps
    its earlier supplier takes only that supplier's offers.
    """
    # Sizing arithmetic runs in 64 bits so that a huge need plus a pack cannot overflow.
    c = cands.withColumn("n", F.col("group_need").cast("bigint"))
    already = F.coalesce(F.col("ordered"), F.lit(0)) if "ordered" in cands.columns else F.lit(0)
    c = c.withColumn("H", F.col("cover_cap").cast("bigint") - already)
    a = _arith()
    n, m, r, H = F.col("n"), F.col("min_qty"), F.col("pack"), F.col("H")
    for k, v in a.items():
        c = c.withColumn(k, v)
    up, down, lift = F.col("up"), F.col("down"), F.col("lift")
    fresh = F.col("limit_months").isNull() | (months_left(F.col("expiry"), options.as_of_date) >= F.col("limit_months"))
    same = F.col("earlier_supplier_id").isNull() | (F.col("earlier_supplier_id") == F.col("supplier_id"))
    base = ~F.col("excluded") & (r > 0) & fresh & same
    if options.use_dead_stock:
        base = base & passes()
    c = c.join(F.broadcast(matrix_supplier_sets(matrix_suppliers)), ["branch_id", "matrix_id"], "left").withColumn(
        "listed", F.array_contains("listed_suppliers", F.col("supplier_id"))
    )
    is_matrix = F.col("matrix_id").isNotNull()
    gap = F.col("target_stock") - F.col("stock") - F.col("in_transit")
    gap0 = F.coalesce(F.col("target_stock"), F.lit(0)) - F.coalesce(F.col("stock"), F.lit(0)) - F.coalesce(F.col("in_transit"), F.lit(0))
    ordinary_ok = ((n >= m) | (lift <= H)) & ((n % r == 0) | (up <= H) | ((n > r) & (down >= H)))
    matrix_ok = (
        (is_true("listed") | is_true("open"))
        & ((gap0 >= m) | (m + r - m % r <= H) | (F.col("cover_cap") == 0))
        & (gap % r == 0)
    )
    eligible = base & F.when(is_matrix, matrix_ok).otherwise(ordinary_ok)
    c = c.where(F.coalesce(eligible, F.lit(False)))
    z = F.when(is_matrix, F.when(n > F.col("target_stock"), n).otherwise(F.greatest(gap, F.lit(0)))).otherwise(F.lit(0))
    qty = (
        F.when(z > n, F.greatest(z.cast("decimal(20,5)"), F.col("order_floor")))
        .when((n >= m) & (n % r == 0), n)
        .when((n >= m) & (up <= H), up)
        .when((n >= m) & (down >= H), down)
        .when((n < m) & (m % r == 0) & (m <= H), m)
        .when((n < m) & (lift <= H), lift)
    )
    return c.withColumn("qty", qty.cast("int")).drop("up", "down", "lift", "listed", "open", "listed_suppliers")


# What a chosen purchase carries besides its group key.  The pick aggregates a
# struct of these per group, so keeping it narrow keeps the aggregate's sort
# and shuffle small.
PURCHASE_COLUMNS = (
    "demand_id", "drug_id", "form_id", "sku_id", "offer_id", "supplier_id", "qty", "sized_qty", "price",
    "maker_price", "offer_stock", "pack", "min_qty", "tier", "recommended", "uplifted",
)


def choose_supplier(sized: DataFrame, recommendations: DataFrame | None = None) -> DataFrame:
    """At most one purchase per group, through four tiers.

    Tier 1: recommended supplier with enough stock; 2: other supplier with
    enough stock; 3 and 4: the same with stock rounded down to the pack
    (``part``) when that reaches the minimum.  The lowest tier wins, then the
    offer order.  A shortfall is not topped up from a second supplier.  The
    choice is a ``min`` aggregate per group, combined partially before the
    shuffle.  Without ``recommendations``, ``sized`` carries them as
    ``rec_suppliers`` (see ``candidates``).
    """
    s = sized.where(F.col("qty").isNotNull() & (F.col("qty") > 0))
    if recommendations is not None:
        s = s.drop("rec_suppliers").join(recommended_sets(recommendations), ["branch_id", "drug_id", "form_id"], "left")
    s = s.withColumn("recommended", is_true(F.array_contains("rec_suppliers", F.col("supplier_id")))).drop("rec_suppliers")
    part = F.col("offer_stock") - F.col("offer_stock") % F.col("pack")
    enough = F.col("qty") <= F.col("offer_stock")
    partial = (F.col("qty") > F.col("offer_stock")) & (part >= F.col("min_qty"))
    rec_c = F.col("recommended")
    tier = F.when(rec_c & enough, 1).when(~rec_c & enough, 2).when(rec_c & partial, 3).when(~rec_c & partial, 4)
    s = s.withColumn("tier", tier).where(F.col("tier").isNotNull())
    s = s.withColumn("sized_qty", F.col("qty")).withColumn("qty", F.when(F.col("tier") <= 2, F.col("qty")).otherwise(part).cast("int"))
    cols = [c for c in PURCHASE_COLUMNS if c in s.columns]
    return first_by(s, KEY, [F.col("tier"), *order_keys()], cols)


def prune_wrong_maker(lines: DataFrame, mandatory: DataFrame) -> DataFrame:
    """Drop purchases made for uplifted demand whose SKU is in no mandatory set."""
    sets = mandatory.select("branch_id", "sku_id", F.lit(True).alias("in_set"))
    out = lines.join(sets, ["branch_id", "sku_id"], "left")
    return out.where(~(is_true("uplifted") & ~is_true("in_set"))).drop("in_set")


def net_demand(rows: DataFrame, lines: DataFrame, member_too: bool) -> DataFrame:
    """Subtract new lines from group need (and member need for transfers).

    Where the group need reaches 0 or less, the group and its members with a
    positive original need become complete with need 0.
    """
    by_group = lines.groupBy(*KEY).agg(F.sum("qty").alias("g_sub"))
    out = rows.join(by_group, KEY, "left").withColumn(
        "group_need", (F.col("group_need") - F.coalesce(F.col("g_sub"), F.lit(0))).cast("int")
    )
    if member_too:
        by_row = lines.groupBy("demand_id").agg(F.sum("qty").alias("m_sub"))
        out = out.join(by_row, "demand_id", "left").withColumn(
            "need", (F.col("need") - F.coalesce(F.col("m_sub"), F.lit(0))).cast("int")
        ).drop("m_sub")
    closed = F.coalesce((F.col("g_sub").isNotNull()) & (F.col("group_need") <= 0), F.lit(False))
    member_closed = closed & F.coalesce(F.col("need_orig") > 0, F.lit(False))
    return (
        out.withColumn("complete", F.col("complete") | member_closed | (closed & F.col("is_head")))
        .withColumn("need", F.when(member_closed, F.lit(0)).otherwise(F.col("need")).cast("int"))
        .withColumn("group_need", F.when(closed, F.lit(0)).otherwise(F.col("group_need")).cast("int"))
        .drop("g_sub")
    )
