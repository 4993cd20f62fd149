"""Money and size rounding.

Prices arrive as doubles.  A double such as 10.655 is stored as 10.65499999...,
so rounding its binary value would give 10.65.  The warehouse rounds the number
as written instead: the double's shortest decimal text, rounded half away from
zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_text(c: Column | str) -> Column:
    """The double's shortest decimal text, read exactly as ``decimal(38,18)``."""
    return _col(c).cast("string").cast("decimal(38,18)")


def as_written(c: Column | str, precision: int = 38, scale: int = 9) -> Column:
    """The double's shortest decimal text as ``decimal(precision, scale)``, halves away from zero."""
    return F.round(_decimal_text(c), scale).cast(f"decimal({precision},{scale})")


def to_cents(c: Column | str) -> Column:
    """Round a double to ``decimal(10,2)`` as written, halves away from zero (10.655 -> 10.66)."""
    return as_written(c, 10, 2)


def round_half_away(c: Column | str) -> Column:
    """Nearest integer of a double, halves away from zero (0.5 -> 1, 2.5 -> 3)."""
    return F.round(_col(c), 0).cast("int")


def size_text(c: Column | str) -> Column:
    """A double as its shortest decimal text with at least one fractional digit (1.0, 0.25)."""
    plain = _decimal_text(c).cast("string")
    return F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", ".0")
