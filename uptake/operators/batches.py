"""Run this package's NumPy functions on executors, over Arrow batches or bounded-size groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from uptake.session import ship_package


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply `function` with `DataFrame.mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def apply_to_groups(
    df: DataFrame,
    group_columns: Sequence[str],
    function: Callable[[pa.Table], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group, returning `group_columns` followed by the output columns in `schema`."""
    ship_package(df.sparkSession)

    def with_group_columns(table):
        columns = function(table)
        first_row_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.intp)
        return pa.table(
            {name: table[name].take(first_row_indices) for name in group_columns}
            | dict(columns)
        )

    fields = [*(df.schema[name] for name in group_columns), *StructType.fromDDL(schema)]
    return df.groupBy(*group_columns).applyInArrow(
        with_group_columns, StructType(fields).toNullable()
    )
