"""Exact running totals and ranks within groups of any size.

A window function sorts each whole group in one task. These operators instead range-partition the rows into
slices of about equal size, process each slice separately, and exchange only the per-slice totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptake.functions.arrays import run_starts
from uptake.operators.batches import map_batches
from uptake.sources.storage import truncate_lineage

SLICE = "_slice"
ROWS_PER_SLICE = 2**17
_IS_ROW = "_is_row"


def assign_slices(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add `SLICE`, a range partition ID that is non-decreasing in sort order; tied rows share a slice.

    Spark samples `df` to find the range boundaries. This runs its last stage twice, so materialise an expensive `df`
    first. The boundaries also vary between evaluations, so use the result only once or materialise it too.
    """
    return df.repartitionByRange(*group_cols, *order).withColumn(
        SLICE, spark_partition_id()
    )


def task_per_slice(df: DataFrame) -> DataFrame:
    """Repartition `assign_slices` output by slice ID. Hash partitioning would put several slices in one task."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), SLICE
    )


def map_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    func: Callable[[pa.Table], Mapping],
    schema: str,
) -> DataFrame:
    """Apply `func` to each slice of each group, returning `group_cols`, the output columns in `schema` and `SLICE`.

    Rows are sorted with one shuffle, and each task processes its partition in slices of up to roughly
    `ROWS_PER_SLICE` rows. Rows that tie on `order` share a slice, so aggregate large ties first.
    """
    result_schema = StructType(
        [*(df.schema[name] for name in group_cols), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(result_schema)
    rows_per_slice = ROWS_PER_SLICE

    def find_key_starts(rows: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
        encoded = [
            rows[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for name in key_cols
        ]
        return np.unique(np.concatenate([[0], *map(run_starts, encoded)]))

    def apply_per_group(rows: pa.RecordBatch) -> pa.RecordBatch:
        starts = find_key_starts(rows, group_cols)
        results = [
            pa.record_batch(func(pa.table(rows[start:stop])))
            for start, stop in pairwise([*starts, len(rows)])
        ]
        keys = rows.take(np.repeat(starts, list(map(len, results)))).select(group_cols)
        return pa.record_batch(
            [*keys.columns, *pa.concat_batches(results).columns], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_slice:
                rows = pa.concat_batches(buffer)
                if last_key_start := find_key_starts(rows, [*group_cols, order])[-1]:
                    yield apply_per_group(rows[:last_key_start])
                buffer = [rows[last_key_start:]]
        if buffer:
            yield apply_per_group(pa.concat_batches(buffer))

    sorted_df = df.repartitionByRange(*group_cols, order).sortWithinPartitions(
        *group_cols, order
    )
    return map_batches(sorted_df, process_partition, result_schema).withColumn(
        SLICE, monotonically_increasing_id()
    )


def sum_preceding_slices(column: str, group_cols: Sequence[str]) -> Column:
    """Sum `column` over the group's preceding slices. Expects one row per group and slice."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """For each column C, add ``C_through`` (the inclusive running total) and ``C_total`` (the group total).

    `order` must be unique within a group, so aggregate ties first. Null keys form a group like any other.
    """
    sliced_df = truncate_lineage(assign_slices(df, group_cols, order))
    slice_sums = sliced_df.groupBy(*group_cols, SLICE).agg(
        *(F.sum(name).alias(name) for name in columns)
    )

    # Prepend an offset row with the preceding slices' sums to each slice, which avoids a join.
    offset_rows = slice_sums.select(
        *group_cols,
        SLICE,
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_total")
            for name in columns
        ),
        *(sum_preceding_slices(name, group_cols).alias(name) for name in columns),
        lit(False).alias(_IS_ROW),
    )
    window = Window.partitionBy(*group_cols, SLICE).orderBy(_IS_ROW, *order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {f"{name}_through": F.sum(name).over(window) for name in columns}
    group_totals = {
        f"{name}_total": first(f"{name}_total").over(window) for name in columns
    }
    return (
        sliced_df.withColumn(_IS_ROW, lit(True))
        .unionByName(offset_rows, allowMissingColumns=True)
        .transform(task_per_slice)
        .withColumns(running_totals | group_totals)
        .where(_IS_ROW)
        .drop(SLICE, _IS_ROW)
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``rank`` (the 1-based row number within the group) and ``group_size``."""
    counts_df = with_running_totals(
        df.withColumn("_one", lit(1).cast("bigint")), group_cols, order, ["_one"]
    )
    return counts_df.withColumnsRenamed(
        {"_one_through": "rank", "_one_total": "group_size"}
    ).drop("_one")


def get_top_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their ``rank``.

    Up to its window group limit threshold, Spark applies the limit in every task before the shuffle, so a plain
    window is safe for very large groups. Larger limits fall back to slice-based ranking.
    """
    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_rank(df, group_cols, order).drop("group_size")
    else:
        ranked_df = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        )
    return ranked_df.where(col("rank") <= count).withColumn(
        "rank", col("rank").cast("int")
    )


def get_latest_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's last row by `order`, plus any `aggregates`, using partial aggregation before the shuffle.

    An aggregate with the same name as an input column replaces that column.
    """
    grouped = df.groupBy(*group_cols)
    key_and_agg_cols = (
        grouped.agg(*aggregates).columns if aggregates else list(group_cols)
    )
    other_cols = [
        name for name in df.columns if name not in (*key_and_agg_cols, *order)
    ]
    return grouped.agg(
        F.max(struct(*order, *other_cols)).alias("_last"), *aggregates
    ).select(*key_and_agg_cols, "_last.*")
