"""Exact money arithmetic.

Amounts are carried as decimals end to end. Python floats never meet a decimal
column (a float literal would turn the product into a double), and values are
rounded half-up to cents once, when a result is stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(14, 2)
RANK_VALUE = DecimalType(19, 5)


def dec(value: str | int) -> Column:
    """An exact decimal literal, e.g. ``dec("0.25")``."""
    return F.lit(Decimal(str(value)))


def to_money(col: Column | str) -> Column:
    """Round to cents, half away from zero. Unconvertible values become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def text_to_money(col: Column | str) -> Column:
    """Read JSON number text (``"430.5"``, ``"2.675"``) as cents, half-up on the decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(DecimalType(38, 10)).try_cast(MONEY)


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Round an exact decimal result once, at the end."""
    return col.try_cast(DecimalType(14, digits))
