"""The ordering pipeline: transfers, purchases, trim, budget and explanations.

Shuffle boundaries follow the work: demand meets offers by (price list,
product), choices are made per group ``(branch, head product)`` and the budget
is cut per branch.  Demand after uplift, after transfers and after purchases
feeds many later stages, so each is materialised once with a reliable
checkpoint.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions import first_by
from restock.operators import budget as bud
from restock.operators import explain as exp
from restock.operators import gate
from restock.operators import purchasing as pur
from restock.operators import requests as req
from restock.operators import transfers as tr
from restock.operators.demand import KEY
from restock.operators.offers import dealt_by_product
from restock.plans.context import Context
from restock.session import cut_lineage

LINE_COLUMNS = (
    "line_key", "kind", "demand_id", "branch_id", "sku_id", "drug_id", "form_id", "head_drug_id", "head_form_id",
    "qty", "cut_qty", "supplier_id", "offer_id", "price", "maker_price", "donor_id", "lot_id", "tier",
)


def _line_key(demand_id: str, source_id: str) -> Column:
    """Names a line: a branch's demand row takes a lot or an offer at most once."""
    kind = {"lot_id": "T", "offer_id": "P"}[source_id]
    return F.concat(F.lit(kind), F.col(demand_id).cast("string"), F.lit("-"), F.col(source_id).cast("string"))


class OrderRun:
    """One automatic order (or reorder) over a :class:`Context`."""

    def __init__(self, ctx: Context, checkpoint: bool = True):
        self.ctx = ctx
        self.options = ctx.options
        self._checkpoint = checkpoint
        ctx.materialize = ctx.materialize or checkpoint

    def _cut(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self._checkpoint else df

    # Shared inputs -------------------------------------------------------
    @cached_property
    def gate(self) -> DataFrame:
        c = self.ctx
        return gate.dead_stock_gate(c.inherited, c.active_skus, c.set_flags, c.profile)

    @cached_property
    def demand(self) -> DataFrame:
        """Demand after uplift, with the group's original need kept."""
        d = self.ctx.uplift.withColumn("group_need_orig", F.col("group_need"))
        return self._cut(d)

    def _groups(self, demand: DataFrame) -> DataFrame:
        heads = demand.where(F.col("is_head"))
        g = first_by(
            heads, KEY, [F.col("demand_id")],
            ["demand_id", "group_need", "group_need_orig", "stock", "in_transit", "need_before", "idle_days", "complete"],
        )
        return g.withColumnRenamed("demand_id", "group_demand_id")

    @property
    def groups(self) -> DataFrame:
        """Each group's need after uplift, before anything is ordered."""
        return self._groups(self.demand).select(*KEY, "group_need")

    # Transfers -----------------------------------------------------------
    @cached_property
    def donor_links(self) -> DataFrame:
        c = self.ctx
        return tr.donor_links(c.branches, c.tables.branches, c.tables.demand_runs, self.options)

    @cached_property
    def donor_lots(self) -> DataFrame:
        """Every lot that a branch's donors hold and can give, whether it's wanted or not."""
        t = self.ctx.tables
        return tr.donor_lots(self.donor_links, t.demand, t.lots, t.skus)

    @cached_property
    def ranked_lots(self) -> DataFrame:
        c, t = self.ctx, self.ctx.tables
        wanted = tr.wanted_products(self.demand, self._groups(self.demand), c.profile)
        lots = tr.donor_lots(self.donor_links, t.demand, t.lots, t.skus, wanted)
        # Single-lot and multi-lot picks both read the ranking; it is materialised once.
        return self._cut(tr.rank_lots(lots, c.sku_rules, c.active_skus, self.options))

    @cached_property
    def single_lots(self) -> DataFrame:
        return tr.single_lot(self.ranked_lots)

    @cached_property
    def multi_lots(self) -> DataFrame:
        return tr.multi_lot(self.ranked_lots, self.single_lots, self.options.max_transfer_lots)

    @cached_property
    def transfer_lines(self) -> DataFrame:
        picks = self.single_lots.unionByName(self.multi_lots)
        return self._cut(picks.select(
            _line_key("demand_id", "lot_id").alias("line_key"),
            F.lit("transfer").alias("kind"),
            "demand_id", "branch_id", "sku_id", "drug_id", "form_id", "head_drug_id", "head_form_id",
            F.col("qty").cast("int").alias("qty"),
            F.lit(0).alias("cut_qty"),
            F.lit(None).cast("bigint").alias("supplier_id"),
            F.lit(None).cast("bigint").alias("offer_id"),
            F.lit(None).cast("decimal(15,2)").alias("price"),
            F.lit(None).cast("decimal(15,2)").alias("maker_price"),
            "donor_id", "lot_id",
            F.lit(None).cast("int").alias("tier"),
        ))

    @cached_property
    def after_transfers(self) -> DataFrame:
        netted = pur.net_demand(self.demand, self.transfer_lines, member_too=True)
        return self._cut(netted)

    # Purchases -----------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        c = self.ctx
        ordered = self.transfer_lines.groupBy("branch_id", "drug_id", "form_id").agg(F.sum("qty").alias("ordered"))
        return pur.candidates(
            self.after_transfers, c.pool, c.profile, c.shelf_limits, ordered=ordered, recommendations=c.recommendations
        )

    @cached_property
    def first_ranks(self) -> DataFrame:
        """Rank of each candidate before any transfer, on demand as uplifted."""
        c = self.ctx
        cands = pur.candidates(self.demand, c.pool, c.profile, c.shelf_limits)
        return self._cut(pur.offer_rank(cands).select("demand_id", "offer_id", "rank"))

    @cached_property
    def eligible(self) -> DataFrame:
        """Eligible candidates after transfers with their rank among all candidates of their group, and their quantity."""
        sized = pur.size_offers(pur.offer_rank(self.candidates), self.ctx.matrix_suppliers, self.options)
        return self._cut(sized.select(
            "demand_id", "offer_id", "branch_id", "sku_id", "supplier_id", "matrix_id", "rank", "qty"
        ))

    @cached_property
    def sized(self) -> DataFrame:
        return pur.size_offers(self.candidates, self.ctx.matrix_suppliers, self.options)

    @cached_property
    def chosen(self) -> DataFrame:
        return pur.choose_supplier(self.sized)

    @cached_property
    def purchases(self) -> DataFrame:
        """Chosen purchases after the wrong-maker prune."""
        return self._cut(pur.prune_wrong_maker(self.chosen, self.ctx.mandatory))

    @cached_property
    def purchase_lines(self) -> DataFrame:
        p = self.purchases
        return p.select(
            _line_key("demand_id", "offer_id").alias("line_key"),
            F.lit("purchase").alias("kind"),
            "demand_id", "branch_id", "sku_id", "drug_id", "form_id", "head_drug_id", "head_form_id",
            F.col("qty").cast("int").alias("qty"),
            F.lit(0).alias("cut_qty"),
            "supplier_id", "offer_id", "price", "maker_price",
            F.lit(None).cast("bigint").alias("donor_id"),
            F.lit(None).cast("bigint").alias("lot_id"),
            F.col("tier").cast("int").alias("tier"),
        )

    @cached_property
    def after_purchases(self) -> DataFrame:
        rows = self.after_transfers.withColumn("need_to_buy", F.col("group_need"))
        netted = pur.net_demand(rows, self.purchase_lines, member_too=False)
        return self._cut(netted)

    # Trim and budget -----------------------------------------------------
    @cached_property
    def lines_before_budget(self) -> DataFrame:
        """All lines after the trim of transfers that overshoot a row's original need."""
        lines = self.transfer_lines.unionByName(self.purchase_lines)
        return tr.trim_transfers(lines, self.demand.select("demand_id", "need_orig"))

    @cached_property
    def lines(self) -> DataFrame:
        """Final order lines with cut quantities and the excludable flag."""
        c = self.ctx
        lines = self.lines_before_budget
        if self.options.use_budget:
            eff = self.demand.select("demand_id", "efficiency")
            purchases = lines.where(F.col("kind") == "purchase").join(eff, "demand_id", "left")
            cut = bud.budget_cut(purchases, c.budget, c.mandatory).select(*LINE_COLUMNS)
            lines = lines.where(F.col("kind") == "transfer").unionByName(cut)
        marked = bud.excludable(lines, c.budget, c.mandatory)
        return self._cut(marked.withColumn("user_edited", F.lit(False)))

    # Explanations --------------------------------------------------------
    @cached_property
    def reasons(self) -> DataFrame:
        c = self.ctx
        final = self.after_purchases
        heads = self._groups(final).join(
            final.select(F.col("demand_id").alias("group_demand_id"), "drug_id", "form_id"), "group_demand_id"
        ).withColumnRenamed("group_demand_id", "demand_id")
        excluded = (
            c.matrix_skus.where(F.col("excluded"))
            .join(c.tables.skus.select("sku_id", "drug_id", "form_id"), "sku_id")
            .join(final.select("branch_id", "drug_id", "form_id", *KEY[1:]), ["branch_id", "drug_id", "form_id"])
            .select(*KEY)
            .distinct()
        )
        sets = exp.mandatory_groups(final, c.set_flags, c.tables.skus)
        needs = final.select(*KEY, "drug_id", "form_id").distinct().join(exp.group_limits(heads, c.shelf_limits), KEY)
        offers = c.pool.join(dealt_by_product(needs), [*KEY, "drug_id", "form_id"])
        base = exp.reasons(heads, offers, self.lines, excluded, sets, c.shelf_limits, c.profile, self.options)
        return exp.budget_shadow(final, base, self.lines, c.budget)

    @cached_property
    def demand_status(self) -> DataFrame:
        """Demand rows after the run with need left, completion and, on head rows, reason codes.

        ``missing_qty`` is what the group's kept purchases leave unmet, so a purchase cut by the budget counts as missing.
        """
        final = self.after_purchases
        cut = self.lines.groupBy("demand_id").agg(F.bool_or(F.col("cut_qty") > 0).alias("cut"))
        bought = self.lines.where(F.col("kind") == "purchase").groupBy(*KEY).agg(F.sum("qty").alias("bought"))
        out = final.join(self.reasons.select("demand_id", "reasons"), "demand_id", "left").join(cut, "demand_id", "left")
        out = out.join(bought, KEY, "left")
        missing = F.coalesce("need_to_buy", F.lit(0)) - F.coalesce("bought", F.lit(0))
        # Snapshots read the status several times; it is materialised once.
        return self._cut(out.select(
            "demand_id", "branch_id", "drug_id", "form_id", "head_drug_id", "head_form_id", "need", "need_orig",
            "group_need", "group_need_orig", F.greatest(missing, F.lit(0)).alias("missing_qty"), "complete", F.coalesce("cut", F.lit(False)).alias("cut"),
            F.coalesce("reasons", F.array().cast("array<int>")).alias("reasons"),
            exp.render_codes(F.coalesce("reasons", F.array().cast("array<int>"))).alias("reason_text"),
            "efficiency",
        ))

    @cached_property
    def snapshots(self) -> DataFrame:
        c = self.ctx
        return self._cut(exp.offer_snapshot(
            self.demand_status, c.pool, c.recommendations, c.profile, c.matrix_suppliers
        ))

    @cached_property
    def warnings(self) -> DataFrame:
        c = self.ctx
        return exp.branch_warnings(
            c.runs, c.budget, c.profile, c.supplier_weights, self.donor_links, c.branch_owners,
            c.tables.maker_priorities, c.pooled_offers, self.donor_lots,
        )

    @cached_property
    def branch_status(self) -> DataFrame:
        c = self.ctx
        return self.warnings.join(c.profile.select("branch_id", "profile_id"), "branch_id", "left").join(
            c.budget, "branch_id", "left"
        )

    def write(self, out_dir: str) -> dict[str, str]:
        """Write lines, demand status, snapshots and branch status (of requested orders: budgets) under ``out_dir``.

        The path of each table is returned.  Requested orders are partitioned
        by request, others by branch.
        """
        base = out_dir.rstrip("/")
        tables = {"order_lines": self.lines, "demand_status": self.demand_status, "snapshots": self.snapshots}
        whole = {"branch_status": self.branch_status} if not self.ctx.requests else {"branch_budgets": self.ctx.budget}
        key = "request_id" if self.ctx.requests else "branch_id"
        if self.ctx.requests:
            own_row = F.transform("offers", lambda o: o.withField("offer_demand_id", o["offer_demand_id"]["demand_id"]))
            tables["snapshots"] = self.snapshots.withColumn("offers", own_row)
            tables, whole = ({n: req.stored_ids(df) for n, df in t.items()} for t in (tables, whole))
        # Rebalancing by the partition column keeps each value in few files, and splits a busy one across several tasks.
        for name, df in tables.items():
            df.hint("rebalance", key).write.mode("errorifexists").partitionBy(key).parquet(f"{base}/{name}")
        for name, df in whole.items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
        return {name: f"{base}/{name}" for name in (*tables, *whole)}
