"""Column expressions for parsing labels, normalizing brands and filling missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    to_date,
    translate,
    trim,
    trunc,
    typeof,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from uptake.functions.sql import quoted

BRAND = "brand"

# Placeholders: "unknown brand" for a missing value, "minor brand" for one that is not in the allowlist.
UNKNOWN_BRAND = "未知品牌"
MINOR_BRAND = "小品牌"


def normalize_brand(raw: Column, allowlist: Sequence[str]) -> Column:
    """Return the brand if it has an exact match in `allowlist`, otherwise a placeholder; never null."""
    return (
        when(raw.isin(list(allowlist)), raw)
        .when(raw.isNull(), UNKNOWN_BRAND)
        .otherwise(MINOR_BRAND)
    )


def trim_and_lower_ascii(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters only."""
    return translate(
        trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def class_from_label(raw: Column) -> Column:
    """Parse a label as an int, returning null if it is invalid.

    Strings must be ASCII digits with an optional sign and optional surrounding spaces. A plain cast would also
    accept surrounding tabs and control characters. The common values "0" and "1" skip the regex match.
    """
    text = raw.cast("string")
    is_valid = (
        (typeof(raw) != "string")
        | text.isin("0", "1")
        | text.rlike(r"\A *[+-]?[0-9]+ *\z")
    )
    return when(is_valid, raw.try_cast("int"))


def class_from_count(count: Column) -> Column:
    """Return class 1 for a zero count, class 0 for a positive count, and null for a negative or missing one."""
    return when(count >= 0, (count == 0).cast("int"))


def is_binary_label(label_col: str) -> Column:
    """Return whether the label is 0 or 1; never null."""
    return col(label_col).isNotNull() & col(label_col).isin(0, 1)


def fill_zero(value: Column) -> Column:
    """Replace null and NaN with 0, returning a double. Adding 0 also normalizes -0.0 to 0.0."""
    return coalesce(nanvl(value, lit(0.0)), lit(0.0)) + 0.0


def fill_zero_sql(field: StructField) -> str:
    """Return the SQL equivalent of `fill_zero` for one column of a wide table, preserving its data type."""
    name = quoted(field.name)
    zero = f"cast(0 as {field.dataType.simpleString()})"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"(coalesce(nanvl({name}, {zero}), {zero}) + {zero})"
    return f"coalesce({name}, {zero})"


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(to_date(timestamp_col), "month")
