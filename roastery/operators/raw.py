"""Raw-layer transforms applied while loading source tables.

* ``normalize_column_names`` -- spreadsheet headers to snake_case, rejecting collisions.
* ``apply_type_hints``       -- declared types for hinted columns, typed NULLs for hinted
  columns the source lacks, other columns passed through.
* ``stamp_lineage``          -- a load id shared by the load and a row id unique to each row.

All three are single projections: no shuffle, and they fuse into the scan's
whole-stage code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.functions.money import as_written, size_text
from roastery.functions.text import snake_case

# Declared load types of the three ingested tables (raw name -> column -> type).
ORDER_HINTS: dict[str, str] = {
    "order_id": "string",
    "order_date": "date",
    "customer_id": "string",
    "product_id": "string",
    "quantity": "bigint",
    "customer_name": "string",
    "email": "string",
    "country": "string",
    "coffee_type": "string",
    "roast_type": "string",
    "size": "string",
    "unit_price": "decimal(38,9)",
    "sales": "decimal(38,9)",
}
CUSTOMER_HINTS: dict[str, str] = {
    c: "string"
    for c in (
        "customer_id",
        "customer_name",
        "email",
        "phone_number",
        "address_line_1",
        "city",
        "country",
        "postcode",
        "loyalty_card",
    )
}
PRODUCT_HINTS: dict[str, str] = {
    "product_id": "string",
    "coffee_type": "string",
    "roast_type": "string",
    "size": "double",
    "unit_price": "double",
    "price_per_100g": "double",
    "profit": "double",
}

# Source table -> (raw table name, hints); order lines are called orders in some sources.
RAW_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "customers": ("customers", CUSTOMER_HINTS),
    "products": ("products", PRODUCT_HINTS),
    "order_lines": ("orders", ORDER_HINTS),
    "orders": ("orders", ORDER_HINTS),
}


def raw_table(source_name: str) -> tuple[str, dict[str, str]]:
    """The raw name and type hints of a source table; one without declared types keeps its name and types."""
    return RAW_TABLES.get(source_name, (source_name, {}))

LOAD_ID = "_load_id"
ROW_ID = "_row_id"


class ColumnNameCollision(ValueError):
    """Two source headers normalise to the same column name."""


def normalized_names(headers: list[str]) -> list[str]:
    names = [snake_case(h) for h in headers]
    seen: dict[str, str] = {}
    for header, name in zip(headers, names):
        if name in seen:
            raise ColumnNameCollision(f"headers {seen[name]!r} and {header!r} both normalise to {name!r}")
        seen[name] = header
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; raise ``ColumnNameCollision`` before any data moves."""
    return df.toDF(*normalized_names(df.columns))


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def hint_type(name: str) -> T.DataType:
    """The Spark type named by a hint (``string``, ``bigint``, ``decimal(38,9)``, ...)."""
    found = _DECIMAL.fullmatch(name.strip().lower())
    if found:
        return T.DecimalType(int(found.group(1)), int(found.group(2)))
    return _SIMPLE_TYPES[name.strip().lower()]


def _hinted(col: Column, source_type: T.DataType, target: str) -> Column:
    target_type = hint_type(target)
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        if isinstance(target_type, T.StringType):
            return size_text(col)
        if isinstance(target_type, T.DecimalType):
            return as_written(col, target_type.precision, target_type.scale)
    return col.cast(target_type)


def apply_type_hints(df: DataFrame, hints: dict[str, str] | None) -> DataFrame:
    """Hinted columns in their declared type, in source order; absent hinted columns are typed NULLs.

    Doubles become text as their shortest decimal form and decimals as that text
    rounded half away from zero, so values round as written rather than as stored.
    Unhinted columns pass through unchanged.
    """
    if not hints:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name in hints:
            out.append(_hinted(F.col(name), types[name], hints[name]).alias(name))
        else:
            out.append(F.col(name))
    for name, target in hints.items():
        if name not in types:
            out.append(F.lit(None).cast(target).alias(name))
    return df.select(*out)


def stamp_lineage(df: DataFrame, load_id: str, table_tag: str) -> DataFrame:
    """Add ``_load_id`` (shared by the load) and ``_row_id`` (unique to the row).

    The row id is the load id, the table tag and Spark's partition-and-position
    number, so it is unique across the load even for exactly repeated rows, and it
    needs no coordination between tasks.
    """
    return df.withColumns(
        {
            LOAD_ID: F.lit(load_id),
            ROW_ID: F.concat_ws("-", F.lit(load_id), F.lit(table_tag), F.monotonically_increasing_id().cast("string")),
        }
    )


def raw_view(df: DataFrame, source_name: str) -> DataFrame:
    """A source table typed as the raw layer holds it, without lineage columns."""
    _, hints = RAW_TABLES[source_name]
    return apply_type_hints(df, hints)
