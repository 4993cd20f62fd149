"""Product and customer code maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastery.functions.text import clean_lower

# Coffee species: prefix of the cleaned code -> full name.
COFFEE_PREFIXES = (("ara", "arabica"), ("exc", "excelsa"), ("lib", "liberica"), ("rob", "robusta"))
# Roast levels: cleaned one-letter code -> full name.
ROAST_CODES = (("d", "dark"), ("m", "medium"), ("l", "light"))
# Loyalty-card answers read as "yes" after cleaning.
LOYALTY_TRUE = ("yes", "true", "1")
# Values the product dimension accepts.
ACCEPTED_COFFEE_TYPES = ("arabica", "robusta", "excelsa", "liberica")
ACCEPTED_ROAST_TYPES = ("light", "medium", "dark")

LOYAL_TIER = "Loyal Customer"
STANDARD_TIER = "Standard"


def coffee_name(code: Column | str) -> Column:
    """Expand a coffee code by prefix of its cleaned text; other text is kept cleaned."""
    c = clean_lower(code)
    out = c
    for prefix, label in reversed(COFFEE_PREFIXES):
        out = F.when(c.startswith(prefix), F.lit(label)).otherwise(out)
    return out


def roast_name(code: Column | str) -> Column:
    """Expand a one-letter roast code of the cleaned text; other text is kept cleaned."""
    r = clean_lower(code)
    out = r
    for letter, label in reversed(ROAST_CODES):
        out = F.when(r == letter, F.lit(label)).otherwise(out)
    return out


def loyalty_flag(answer: Column | str) -> Column:
    """True for yes/true/1 in any case and padding; false otherwise, NULL included."""
    return F.coalesce(clean_lower(answer).isin(*LOYALTY_TRUE), F.lit(False))


def loyalty_tier(flag: Column | str) -> Column:
    """``Loyal Customer`` when the flag is true, otherwise ``Standard``."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.when(f, F.lit(LOYAL_TIER)).otherwise(F.lit(STANDARD_TIER))
