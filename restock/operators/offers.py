"""Offers: SKU universe, per-branch offer pool, block lists and price-list reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import first_by, not_true
from restock.operators.groups import product_heads


PRODUCT = ["drug_id", "form_id"]


def dealt_by_product(rows: DataFrame) -> DataFrame:
    """Rows to be looked up by the pairs of ``branch_offers``, which are dealt by product too and so needn't move."""
    return rows.repartition(*PRODUCT).hint("shuffle_hash")


def sku_universe(selected: DataFrame, groups: DataFrame, skus: DataFrame) -> DataFrame:
    """Active SKUs of demanded products and of every member of their groups.

    ``demanded`` marks SKUs whose product is demanded directly; programmes use
    only those.
    """
    demanded = selected.select("owner_id", "drug_id", "form_id").distinct()
    heads = product_heads(groups)
    group_heads = demanded.join(heads, ["owner_id", "drug_id", "form_id"]).select(
        "owner_id", "head_drug_id", "head_form_id"
    ).distinct()
    members = groups.join(group_heads, ["owner_id", "head_drug_id", "head_form_id"]).select("drug_id", "form_id")
    products = demanded.select("drug_id", "form_id", F.lit(True).alias("demanded")).unionByName(
        members.withColumn("demanded", F.lit(False))
    ).groupBy("drug_id", "form_id").agg(F.bool_or("demanded").alias("demanded"))
    active = skus.where(F.col("active")).select("sku_id", "drug_id", "form_id")
    return active.join(products, ["drug_id", "form_id"]).select("sku_id", "demanded", "drug_id", "form_id")


def offer_pool(offers: DataFrame, runs: DataFrame, universe: DataFrame, skus_of_matrices: DataFrame) -> DataFrame:
    """Offers of each branch's current price list for SKUs in the universe, with matrix settings."""
    pool = runs.select("branch_id", "price_list_id").join(offers, "price_list_id").join(
        universe.select("sku_id"), "sku_id", "left_semi"
    )
    m = skus_of_matrices.select("branch_id", "sku_id", "matrix_id", "target_stock", "order_floor", "excluded")
    pool = pool.join(m, ["branch_id", "sku_id"], "left")
    return pool.withColumn("excluded", F.coalesce("excluded", F.lit(False)))


def branch_offers(
    inherited: DataFrame,
    offers: DataFrame,
    active_skus: DataFrame,
    weights: DataFrame,
    branches: DataFrame,
    sku_rules: DataFrame,
    maker_weights: DataFrame,
    parties: DataFrame,
) -> DataFrame:
    """What each branch can buy: offers of its demanded products from its own suppliers, with all that a pick needs to know.

    Demanded products meet the price list on list, product and supplier
    together, so a branch never meets the offers of suppliers it doesn't use,
    however many others the list names.  Each offer gets its group, whether the
    owner blocks it, the weights of supplier and maker, and its SKU's matrix
    settings and mandatory sets.

    There are far more pairs of branch and offer than rows in any table, so
    they stay where they are made: all that they meet is dealt by product
    (see ``dealt_by_product``).
    """
    own = weights.select("branch_id", "supplier_id", F.col("weight").alias("supplier_weight"))
    wanted = inherited.select(
        "branch_id", "owner_id", "price_list_id", "drug_id", "form_id", "head_drug_id", "head_form_id"
    ).distinct().join(branches.select("branch_id", "use_blocks"), "branch_id").join(own, "branch_id")
    active = offers.join(active_skus.select("sku_id"), "sku_id", "left_semi")
    listed = active.select("sku_id", *PRODUCT).distinct()
    makers = maker_weights.select("owner_id", "sku_id", F.col("weight").alias("maker_weight")).join(listed, "sku_id")
    pool = wanted.repartition(*PRODUCT).join(dealt_by_product(active), ["price_list_id", *PRODUCT, "supplier_id"])
    pool = mark_blocked(pool, parties).withColumn("blocked", F.col("blocked") & F.col("use_blocks"))
    pool = pool.join(dealt_by_product(makers), ["owner_id", "sku_id", *PRODUCT], "left")
    pool = pool.join(dealt_by_product(sku_rules.join(listed, "sku_id")), ["branch_id", "sku_id", *PRODUCT], "left")
    pool = pool.withColumn("excluded", F.coalesce("excluded", F.lit(False)))
    return pool.drop("owner_id", "price_list_id", "maker_id", "supplier_name", "loaded_at", "unusable_reason", "usable", "use_blocks")


def block_rules(parties: DataFrame) -> DataFrame:
    """Owners' block rules: ``owner_id, rule_id, sku_id, maker_id, disabled, exceptions``."""
    return parties.where(F.col("kind") == "owner").select(
        F.col("party_id").alias("owner_id"), F.explode("block_rules").alias("r")
    ).select("owner_id", "r.rule_id", "r.sku_id", "r.maker_id", "r.disabled", "r.exceptions")


def mark_blocked(rows: DataFrame, parties: DataFrame) -> DataFrame:
    """Add ``blocked`` to rows carrying ``owner_id, sku_id, maker_id, supplier_id``.

    The governing rule is the owner's rule for the SKU if there is one, even a
    disabled one, else its rule for the maker (lowest rule id).  A deny-list
    blocks listed offers, an allow-list blocks unlisted ones and no mode blocks
    nothing; an enabled exception for the offer's supplier unblocks.
    """
    rules = block_rules(parties)
    fields = ["rule_id", "disabled", "exceptions"]
    by_sku = first_by(rules.where(F.col("sku_id").isNotNull()), ["owner_id", "sku_id"], [F.col("rule_id")], fields)
    by_maker = first_by(rules.where(F.col("maker_id").isNotNull()), ["owner_id", "maker_id"], [F.col("rule_id")], fields)
    modes = parties.where(F.col("kind") == "owner").select(F.col("party_id").alias("owner_id"), "block_mode")
    out = (
        rows.join(F.broadcast(by_sku.select("owner_id", "sku_id", F.struct(*fields).alias("sku_rule"))), ["owner_id", "sku_id"], "left")
        .join(F.broadcast(by_maker.select("owner_id", "maker_id", F.struct(*fields).alias("maker_rule"))), ["owner_id", "maker_id"], "left")
        .join(F.broadcast(modes), "owner_id", "left")
    )
    rule = F.coalesce(F.col("sku_rule"), F.col("maker_rule"))
    listed = rule.isNotNull() & not_true(rule["disabled"])
    excepted = F.coalesce(
        F.exists(rule["exceptions"], lambda e: (e["supplier_id"] == F.col("supplier_id")) & not_true(e["disabled"])),
        F.lit(False),
    )
    mode = F.col("block_mode")
    blocked = F.when(mode == "deny", listed).when(mode == "allow", ~listed).otherwise(F.lit(False)) & ~excepted
    return out.withColumn("blocked", F.coalesce(blocked, F.lit(False))).drop("sku_rule", "maker_rule", "block_mode")


def offer_blocks(offers: DataFrame, parties: DataFrame) -> DataFrame:
    """Block status of every usable offer for every owner.

    Each offer is paired with each owner.  Owners come from the companies
    table, which does not grow with branches or offers.
    """
    owners = parties.where(F.col("kind") == "owner").select(F.col("party_id").alias("owner_id"))
    pairs = offers.select("offer_id", "sku_id", "maker_id", "supplier_id").crossJoin(owners)
    return mark_blocked(pairs, parties).select("owner_id", "offer_id", "blocked")


def lowest_price_per_product(offers: DataFrame) -> DataFrame:
    """Lowest usable price per price list and product, with supplier and offer counts.

    ``offers`` holds one row per offer id (the loaded price list), so counting
    rows counts distinct offers and only the supplier count needs a distinct
    aggregate.
    """
    return offers.groupBy("price_list_id", "drug_id", "form_id").agg(
        F.min("price").alias("min_price"),
        F.countDistinct("supplier_id").alias("suppliers"),
        F.count("offer_id").alias("offers"),
    )


def offer_price_quantiles(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile price per product, and the exact offer count.

    ``percentile_approx`` keeps a mergeable sketch per product, so hot products
    are combined partially before the shuffle; the rank error is at most
    ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return offers.groupBy("drug_id", "form_id").agg(q.alias("q"), F.count("offer_id").alias("n")).select(
        "drug_id",
        "form_id",
        F.col("q")[0].cast("decimal(15,2)").alias("p50"),
        F.col("q")[1].cast("decimal(15,2)").alias("p90"),
        F.col("n").cast("bigint").alias("n"),
    )


def supplier_assortment_approx(offers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct products and SKUs per supplier (HyperLogLog++ sketches)."""
    return offers.groupBy("supplier_id").agg(
        F.approx_count_distinct(F.struct("drug_id", "form_id"), rsd).alias("products"),
        F.approx_count_distinct("sku_id", rsd).alias("skus"),
    )
