"""Null-aware flags, calendar arithmetic and ordered picks as Spark columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_true(c: Column | str) -> Column:
    """True only for a set flag; a null flag means "not set"."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(False))


def not_true(c: Column | str) -> Column:
    """True for a false or unset flag ("disabled is not true")."""
    return ~is_true(c)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal without time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def months_left(expiry: Column, as_of: dt.date) -> Column:
    """Calendar-month boundaries between ``as_of`` and ``expiry``.

    Counts month changes, so 31 January to 1 February is one month.
    """
    return (F.year(expiry) - F.lit(as_of.year)) * 12 + F.month(expiry) - F.lit(as_of.month)


def round_half_up_int(c: Column) -> Column:
    """Round a decimal half away from zero to an integer."""
    return F.round(c, 0).cast("int")


def text_number(c: Column, to: str = "bigint") -> Column:
    """Read a number that may arrive as JSON text or quoted; null when not a number."""
    return F.trim(c).try_cast(to)


def nulls_last(c: Column) -> list[Column]:
    """Ascending sort keys that put nulls after every value."""
    return [c.isNull(), c]


def neg(c: Column) -> Column:
    """Descending key of a number column for ``first_by``."""
    return F.lit(0) - c


def neg_date(c: Column) -> Column:
    """Descending key of a date column for ``first_by``."""
    return F.lit(0) - F.unix_date(c)


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the first in ``order``.

    Runs as an aggregate of ``min(struct(order..., row))``, so Spark combines
    partial minima before the shuffle and a hot key never gathers its rows
    into one task.  ``order`` entries are ascending columns; negate a column
    (or use ``F.lit(0) - c``) for descending order.  Null ordering columns sort
    first, as ``min`` on structs does.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in cols]).alias("__row"),
    )
    out = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return out.select(*keys, *[F.col("__best.__row")[c].alias(c) for c in cols])
