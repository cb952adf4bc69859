"""Replenishment analytics on Spark.

From tables of branch demand, stock lots, supplier offers and assortment
rules, the package proposes transfers between branches, chooses suppliers and
quantities under pack-size, shelf-life and marketing rules, cuts orders to a
budget and explains every shortfall.  It also applies manual orders, plan
edits and manufacturer-priority changes in bulk, as batch or streaming jobs.

Every operator is a function from DataFrames to a DataFrame; Catalyst plans
the joins and shuffles.
"""

from restock.options import RunOptions

__all__ = ["RunOptions"]
