"""Wiring of the operators over one folder of input tables.

Each stage is built once per run and reused by every later stage that needs
it, so a query that needs, say, the offer pool and the block marks plans both
from the same DataFrames and Spark reuses their shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import demand as dem
from restock.operators import gate
from restock.operators import groups as grp
from restock.operators import matrices as mat
from restock.operators import offers as off
from restock.operators import programmes as prog
from restock.operators import requests as req
from restock.operators import settings as st
from restock.options import MODE_SAME_SUPPLIER, RULES, RunOptions
from restock.sources.inbox import parse_inbox
from restock.sources.price_list import load_price_list, load_price_lists, usable_offers
from restock.session import cut_lineage
from restock.sources.tables import Tables


class Context:
    """Stages of one run over ``tables`` with ``options``.

    With ``requests``, the run places every requested order at once: each
    request's branches are branches of their own (see ``operators.requests``),
    and their switches replace those of ``options``.
    """

    def __init__(self, tables: Tables, options: RunOptions, materialize: bool = False, requests: req.Requests | None = None):
        self.tables = tables
        self.options = options
        self.materialize = materialize
        self.requests = requests

    @classmethod
    def open(cls, spark: SparkSession, folder: str, options: RunOptions, materialize: bool = False) -> "Context":
        return cls(Tables(spark, folder), options, materialize)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint a stage that many later stages read, when the run materialises."""
        return cut_lineage(df) if self.materialize else df

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    # Sources -------------------------------------------------------------
    @cached_property
    def price_list(self) -> DataFrame:
        return load_price_list(self.tables.offers)

    @cached_property
    def offers(self) -> DataFrame:
        return usable_offers(self.price_list)

    @cached_property
    def run_offers(self) -> DataFrame:
        """Usable rows of the price lists the current runs name; the pool and the recommendations read them."""
        return self._cut(usable_offers(load_price_lists(self.tables.offers, self.runs)))

    @cached_property
    def inbox(self) -> DataFrame:
        return parse_inbox(self.tables.inbox)

    @cached_property
    def active_skus(self) -> DataFrame:
        return self.tables.skus.where(F.col("active"))

    @cached_property
    def branches(self) -> DataFrame:
        """Branches to order for, with the switch ``use_<rule>`` of each rule and ``home_id``, the stored branch."""
        stored = self.tables.branches
        if self.requests:
            return req.requested_branches(stored, self.requests.places)
        switches = {f"use_{rule}": F.lit(getattr(self.options, f"use_{rule}")) for rule in RULES}
        keep = F.lit(self.options.mode == MODE_SAME_SUPPLIER)
        return stored.withColumns({**switches, "keep_supplier": keep, "home_id": F.col("branch_id")})

    # Settings ------------------------------------------------------------
    @cached_property
    def owners(self) -> DataFrame:
        return st.owner_settings(self.tables.parties)

    @cached_property
    def branch_owners(self) -> DataFrame:
        return st.branch_owners(self.branches, self.tables.parties)

    @cached_property
    def profile(self) -> DataFrame:
        return st.branch_profile(self.branches, self.tables.parties)

    @cached_property
    def supplier_weights(self) -> DataFrame:
        if self.requests and self.requests.suppliers is not None:
            return self.requests.suppliers
        return st.supplier_weights(self.branches, self.tables.parties)

    @cached_property
    def shelf_limits(self) -> DataFrame:
        return st.shelf_life_limits(self.branches, self.profile, self.options)

    @cached_property
    def budget(self) -> DataFrame:
        if self.requests and self.requests.limits is not None:
            return self.requests.limits
        days = None
        if self.options.is_reorder:
            days = self.runs.select("branch_id", F.to_date("created_at").alias("order_day"))
        return st.branch_budget(self.branches, self.profile, self.options, days)

    @cached_property
    def runs(self) -> DataFrame:
        if self.requests:
            return self.requests.places.select(
                F.struct("request_id", F.col("home_id").alias("branch_id")).alias("branch_id"), "run_id", "price_list_id"
            )
        return st.current_runs(self.tables.demand_runs, self.options)

    @cached_property
    def groups(self) -> DataFrame:
        """Every owner's groups; maker weights use them even where a branch doesn't pool substitutes."""
        return grp.substitute_groups(self.tables.substitutes)

    @cached_property
    def maker_weights(self) -> DataFrame:
        return self._cut(grp.maker_weights(self.tables.maker_priorities, self.groups, self.tables.skus))

    # Demand --------------------------------------------------------------
    @cached_property
    def selected(self) -> DataFrame:
        rows = dem.demand_select(
            self.tables.demand, self.runs, self.branch_owners, self.branches, self.groups, self.options
        )
        if self.requests:
            rows = rows.withColumn("demand_id", F.struct(F.col("branch_id.request_id").alias("request_id"), "demand_id"))
        return rows

    @cached_property
    def inherited(self) -> DataFrame:
        return self._cut(dem.demand_inherit(self.selected, self.groups))

    @cached_property
    def group_demand(self) -> DataFrame:
        return dem.group_demand(self.inherited)

    # Matrices ------------------------------------------------------------
    @cached_property
    def matrix_active(self) -> DataFrame:
        active = mat.matrix_active(self.tables.matrices, self.tables.branches, self.options)
        users = self.branches.where("use_matrices").select("home_id", "branch_id")
        return active.withColumnRenamed("branch_id", "home_id").join(users, "home_id").drop("home_id")

    @cached_property
    def matrix_items(self) -> DataFrame:
        return mat.matrix_items(self.matrix_active, self.tables.matrices, self.tables.skus)

    @cached_property
    def matrix_suppliers(self) -> DataFrame:
        return mat.matrix_suppliers(self.matrix_active, self.tables.matrices)

    @cached_property
    def matrix_winner(self) -> DataFrame:
        return mat.matrix_winner(self.matrix_items)

    @cached_property
    def matrix_skus(self) -> DataFrame:
        return self._cut(mat.matrix_skus(self.matrix_items, self.matrix_winner, self.tables.skus))

    # Programmes ----------------------------------------------------------
    @cached_property
    def programme_a_items(self) -> DataFrame:
        users = self.branches.where("use_programmes")
        return prog.programme_a_items(self.tables.campaigns, users, self.tables.skus, self.options)

    @cached_property
    def programme_a_products(self) -> DataFrame:
        return prog.programme_a_products(self.programme_a_items)

    @cached_property
    def programme_a_suppliers(self) -> DataFrame:
        return prog.programme_a_suppliers(
            self.programme_a_items, self.tables.campaigns, self.branches, self.tables.parties
        )

    @cached_property
    def programme_b_items(self) -> DataFrame:
        users = self.branches.where("use_programmes")
        return prog.programme_b_items(self.tables.campaigns, users, self.tables.skus, self.options)

    @cached_property
    def programme_b_products(self) -> DataFrame:
        return prog.programme_b_products(self.programme_b_items)

    @cached_property
    def programme_b_suppliers(self) -> DataFrame:
        return prog.programme_b_suppliers(
            self.programme_b_items, self.tables.campaigns, self.branches, self.tables.parties, self.options
        )

    @cached_property
    def mandatory(self) -> DataFrame:
        return self._cut(mat.mandatory_sets(self.matrix_skus, self.programme_a_products, self.programme_b_products))

    @cached_property
    def set_flags(self) -> DataFrame:
        """Each SKU's mandatory sets in a branch, with each set's own target."""
        return self._cut(
            gate.set_flags(self.mandatory, self.matrix_skus, self.programme_a_products, self.programme_b_products)
        )

    @cached_property
    def sku_rules(self) -> DataFrame:
        return gate.sku_rules(self.matrix_skus, self.set_flags)

    @cached_property
    def recommendations(self) -> DataFrame:
        return self._cut(
            prog.recommended_price_guard(
                self.programme_a_suppliers, self.programme_b_suppliers, self.run_offers, self.runs, self.tables.skus
            )
        )

    # Offers --------------------------------------------------------------
    @cached_property
    def universe(self) -> DataFrame:
        return off.sku_universe(self.selected, self.groups, self.tables.skus)

    @cached_property
    def whole_pool(self) -> DataFrame:
        """Every offer of each branch's price list for products that any branch demands, also from suppliers it doesn't use."""
        return off.offer_pool(self.run_offers, self.runs, self.universe, self.matrix_skus)

    @cached_property
    def pooled_offers(self) -> DataFrame:
        """The offers in ``whole_pool``, once each however many branches share their price list."""
        return self.run_offers.join(self.universe.select("sku_id"), "sku_id", "left_semi")

    @cached_property
    def pool(self) -> DataFrame:
        """Offers that a branch can buy: of its demanded products, from its own suppliers.

        It isn't stored, as it would be far larger than the tables it's made of.
        """
        return off.branch_offers(
            self.inherited, self.run_offers, self.active_skus, self.supplier_weights, self.branches, self.sku_rules,
            self.maker_weights, self.tables.parties,
        )

    # Uplift --------------------------------------------------------------
    @cached_property
    def uplift(self) -> DataFrame:
        targets = None
        if not self.options.is_reorder:
            targets = dem.product_targets(self.mandatory, self.tables.skus)
        return dem.demand_uplift(self.inherited, targets)
