"""Frequency-ordered dictionary encoding for numeric columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

from uptake.functions.sql import double_array_literal_sql, quoted
from uptake.operators.cells import value_counts
from uptake.operators.ordering import with_rank, get_top_rows
from uptake.operators.prepare import fill_with_zero
from uptake.sources.storage import truncate_lineage


def build_frequency_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``category_index`` for each ``position`` and zero-filled ``value``.

    Indexes start at 0 for the most frequent value; ties go to the smaller value.
    """
    ranked = with_rank(
        value_counts(df, columns), ["position"], [desc("n_rows"), "value"]
    )
    return ranked.select(
        "position", "value", "n_rows", (col("rank") - 1).alias("category_index")
    )


def encode_by_frequency(
    df: DataFrame, columns: Sequence[str], key: str, max_inlined: int = 512
) -> DataFrame:
    """Replace each column C with ``C_index``, the index of its value in the column's frequency dictionary.

    The `max_inlined` most frequent values of each column are inlined in the plan as literals, so most columns are
    encoded without a shuffle. Only higher-cardinality columns are joined to the rest of their dictionary. That
    join cannot be skewed: each remaining value is rare, and rows that are already encoded are salted by `key`.
    """
    top_rows = get_top_rows(
        value_counts(df, columns),
        ["position"],
        [desc("n_rows"), "value"],
        max_inlined + 1,
    )
    top_values: dict[str, list[float]] = {name: [] for name in columns}
    for row in sorted(top_rows.collect(), key=lambda row: row.rank):
        top_values[columns[row.position]].append(row.value)

    def build_index_sql(name: str) -> str:
        values_sql = double_array_literal_sql(top_values[name][:max_inlined] or [0.0])
        return f"double(nullif(array_position({values_sql}, double({quoted(name)})), 0) - 1) as {quoted(name + '_index')}"

    encoded = fill_with_zero(df, columns).selectExpr(
        "*", *map(build_index_sql, columns)
    )
    if long_tail_columns := [
        name for name in columns if len(top_values[name]) > max_inlined
    ]:
        tail_entries = truncate_lineage(
            build_frequency_dictionaries(df, long_tail_columns).filter(
                col("category_index") >= max_inlined
            )
        )
        for position, name in enumerate(long_tail_columns):
            encoded = _join_tail_indexes(
                encoded, name, tail_entries.filter(col("position") == position), key
            )
    return encoded.drop(*columns)


def _join_tail_indexes(
    encoded: DataFrame, name: str, tail_entries: DataFrame, key: str
) -> DataFrame:
    index = col(quoted(f"{name}_index"))
    salt = when(index.isNull(), 0).otherwise(xxhash64(key))
    lookup = tail_entries.select(
        col("value").alias("_value"),
        lit(0).cast("bigint").alias("_salt"),
        col("category_index").alias("_index"),
    )
    return (
        encoded.withColumns({"_value": col(quoted(name)).cast("double"), "_salt": salt})
        .join(lookup, ["_value", "_salt"], "left")
        .withColumn(f"{name}_index", coalesce(index, col("_index").cast("double")))
        .drop("_value", "_salt", "_index")
    )
