"""Text cleaning expressions.

Spark's ``trim`` removes only the space character; source text also carries tabs and
newlines, so stripping uses a regular expression over all white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WS = r"^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _OUTER_WS, "")


def clean_lower(c: Column | str) -> Column:
    """Lower-case (Unicode) and strip outer white space."""
    return strip_ws(F.lower(F.col(c) if isinstance(c, str) else c))


def collapse_ws(c: Column | str) -> Column:
    """Strip outer white space and turn inner runs of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def split_name(name: Column | str) -> tuple[Column, Column]:
    """First and last name split at the first space of the unstripped name.

    Text before the space is the first name and text after it the last name, each
    stripped.  A name with no space gives ``''`` and the stripped whole name; a name
    that starts with a space likewise gives an empty first name.
    """
    col = F.col(name) if isinstance(name, str) else name
    pos = F.instr(col, " ")
    first = F.when(pos > 0, F.substring(col, F.lit(1), pos - 1)).otherwise(F.lit(""))
    last = F.when(pos > 0, F.substring(col, pos + 1, F.lit(1 << 30))).otherwise(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("string")).otherwise(strip_ws(first)),
        strip_ws(last),
    )


def digits_only(c: Column | str) -> Column:
    """Keep only the digits 0-9."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")


def snake_case(header: str) -> str:
    """Header text as a snake_case column name.

    Lower-cased; every run of characters other than letters and digits becomes one
    underscore, with none at either end (``"Address Line 1"`` -> ``address_line_1``).
    """
    out: list[str] = []
    pending = False
    for ch in header.lower():
        if ch.isalnum():
            if pending and out:
                out.append("_")
            pending = False
            out.append(ch)
        else:
            pending = True
    return "".join(out)
