"""Run options of an ordering job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

MODE_NEW = "new"
MODE_SAME_SUPPLIER = "same_supplier"
MODE_LOWEST_PRICE = "lowest_price"

# Rules that an order can leave out, each switched by ``use_<rule>``.
RULES = ("blocks", "substitutes", "supplier_weights", "transfers", "shelf_life", "matrices", "programmes")


@dataclass(frozen=True)
class RunOptions:
    """Switches and constants of one run.

    ``as_of`` is the run's clock in local time; the system time is never read.
    ``mode`` is ``new`` for a new order, ``same_supplier`` for a reorder that
    keeps each row's earlier supplier and ``lowest_price`` for a reorder at the
    lowest weighted price.
    """

    as_of: dt.datetime
    mode: str = MODE_NEW
    use_blocks: bool = True
    use_substitutes: bool = True
    use_supplier_weights: bool = True
    use_transfers: bool = True
    use_shelf_life: bool = True
    use_matrices: bool = True
    use_programmes: bool = True
    use_budget: bool = True
    use_dead_stock: bool = True
    cover_days: int = 20
    max_transfer_lots: int = 10
    default_shelf_months: int = 6
    default_shelf_days: int = 180

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def is_reorder(self) -> bool:
        return self.mode != MODE_NEW
