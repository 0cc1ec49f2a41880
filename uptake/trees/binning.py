"""Quantile binning of feature values to generate candidate split points."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    log2,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from uptake.functions.arrays import to_sparse_coo, to_list_column
from uptake.functions.cleaning import BRAND
from uptake.operators.batches import map_batches

# Feature and bin indexes are 16-bit integers.
_INT16_MAX = np.iinfo(np.int16).max

# Values are counted in a log-scale histogram, which is mergeable across tasks and stays small at any row count.
# Values that differ by less than one part in 3,000 may share a bucket, in which case no split can separate them.
_BUCKETS_PER_DOUBLING = 2048


class SlotLayout(NamedTuple):
    """Maps each slot (a flat index over all of a model's bins, brand bins first) to its feature and bin.

    Rows are stored using finer bins shared by all models. `of_shared` maps each shared slot to this model's slot.
    A row's slots are packed into 64-bit words. The last slot has no feature and is used only for padding.
    """

    features: np.ndarray
    bins: np.ndarray
    of_shared: np.ndarray

    @property
    def _stored_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.of_shared) <= 2**16 else "<u4")

    def packed(self, shared_slots: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Pack `shared_slots` into 64-bit words, taking ``lengths[row]`` slots per row and left-padding each row.

        Every pass sends all rows to Python, and Spark's serialization cost is per array element, not per byte.
        """
        slots_per_word = 8 // self._stored_type.itemsize
        pad_lengths = -lengths % slots_per_word
        padded_slots = np.full(
            len(shared_slots) + pad_lengths.sum(),
            len(self.of_shared) - 1,
            self._stored_type,
        )
        padded_slots[
            np.arange(len(shared_slots)) + np.repeat(np.cumsum(pad_lengths), lengths)
        ] = shared_slots
        return to_list_column(
            padded_slots.view("<i8"), (lengths + pad_lengths) // slots_per_word
        )

    def unpacked(self, words: np.ndarray) -> np.ndarray:
        """Decode `packed` words into this model's slots, with shape (slots per word, number of words)."""
        shared = np.ascontiguousarray(
            words.view(self._stored_type).reshape(len(words), -1).T
        )
        if len(self.features) == len(self.of_shared):
            return shared
        slot_map = self.of_shared.astype(shared.dtype)
        return np.stack([slot_map.take(shared_slots) for shared_slots in shared])


class Bins:
    """A model's bins for each numeric feature, followed by one bin per brand.

    Numeric bins are indexed relative to the bin containing zero, so negative values have negative indexes. The
    `shared` bins combine the edges of all models trained together and default to this model's own bins.
    """

    def __init__(
        self,
        features: Sequence[str],
        edges: Sequence[np.ndarray],
        brands: Sequence[str],
        shared: Bins | None = None,
    ):
        if max(len(features), len(brands)) >= _INT16_MAX:
            raise ValueError(f"expected fewer than {_INT16_MAX} features and brands")
        self.features = list(features)
        self.brands = list(brands)
        self._edges = list(edges)
        self._zero_bins = [
            int(np.searchsorted(splits, 0.0, side="right")) for splits in edges
        ]
        numeric_bins = (
            np.arange(len(splits) + 1) - zero
            for splits, zero in zip(edges, self._zero_bins, strict=True)
        )
        bin_indexes = [np.arange(len(brands)), *numeric_bins, [0]]
        sizes = list(map(len, bin_indexes))
        slot_features = np.repeat(
            [self.brand_feature, *range(len(features)), self.brand_feature + 1], sizes
        )
        *self._first_slots, pad_slot = np.cumsum(sizes)[:-1]
        slot_maps = [np.arange(len(brands))]
        for first_slot, splits, shared_splits in zip(
            self._first_slots, edges, (shared or self)._edges, strict=True
        ):
            slot_maps.append(
                first_slot
                + np.append(0, np.searchsorted(splits, shared_splits, side="right"))
            )
        self.slots = SlotLayout(
            slot_features,
            np.concatenate(bin_indexes).astype(np.int16),
            np.concatenate([*slot_maps, [pad_slot]]),
        )

    @property
    def brand_feature(self) -> int:
        """The feature index of the brand, which follows the numeric features."""
        return len(self.features)

    def lower_edge(self, feature: int, bin_index: int) -> float:
        return float(self._edges[feature][self._zero_bins[feature] + bin_index - 1])

    def slots_of(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the slot for each (feature index, value) pair. A brand's value is its index in `brands`."""
        order = np.argsort(features, kind="stable")
        end_offsets = np.cumsum(np.bincount(features, minlength=self.brand_feature + 1))
        *numeric_indexes, brand_indexes = np.split(order, end_offsets[:-1])
        slots = np.empty(len(values), np.int32)
        for indexes, first_slot, edges in zip(
            numeric_indexes, self._first_slots, self._edges, strict=True
        ):
            slots[indexes] = first_slot + np.searchsorted(
                edges, values[indexes], side="right"
            )
        slots[brand_indexes] = values[brand_indexes]
        return slots


def to_sparse_rows(
    rows: DataFrame,
    brands: Sequence[str],
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Drop zeros, nulls and NaNs from the ``values`` array and store the remaining indexes in ``features``.

    About a sixth of a subscriber's values remain. The brand is always appended, encoded as its index in `brands`.
    `preprocess` can modify each batch while its values are still dense, which saves a Python round trip.
    """
    passthrough_schema = rows.drop("values", BRAND).schema

    def sparsify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(preprocess, batches) if preprocess else batches:
            brand_indexes = pc.index_in(
                batch[BRAND], pa.array(brands, batch[BRAND].type)
            ).to_numpy()
            row_indexes, features, values = to_sparse_coo(batch["values"])
            lengths = np.bincount(row_indexes, minlength=len(batch))
            end_offsets = np.cumsum(lengths)
            features = np.insert(
                features.astype(np.int16),
                end_offsets,
                batch["values"].value_lengths().to_numpy(),
            )
            yield (
                batch.select(passthrough_schema.names)
                .append_column("features", to_list_column(features, lengths + 1))
                .append_column(
                    "values",
                    to_list_column(
                        np.insert(values, end_offsets, brand_indexes), lengths + 1
                    ),
                )
            )

    sparse_schema = StructType.fromDDL("features array<smallint>, values array<double>")
    return map_batches(
        rows,
        sparsify_batches,
        StructType([*passthrough_schema, *sparse_schema]).toNullable(),
    )


def fit_bins(
    rows: DataFrame,
    features: Sequence[str],
    brands: Sequence[str],
    max_bins: Sequence[int],
) -> tuple[Bins, list[Bins]]:
    """Return the shared bins and about ``max_bins[model]`` quantile bins per feature for each ``model``.

    Each model's bins are fitted on its own rows from `to_sparse_rows`. Zero, which makes up most of a subscriber
    table, gets a dedicated bin and is excluded from the quantiles. A feature with no more distinct values than
    bins gets one bin per value. The result is independent of row order and partitioning.
    """
    value = col("value")
    buckets = (
        rows.select(
            "model", "features", posexplode_outer("values").alias("place", "value")
        )
        .withColumn("feature", col("features")[col("place")])
        .filter(col("feature") < len(features))
        .groupBy(
            "model",
            "feature",
            value > 0,
            floor(log2(F.abs(value)) * _BUCKETS_PER_DOUBLING),
        )
        .agg(F.min(value).alias("value"), count("*").alias("rows"))
    )
    value_window = Window.partitionBy("model", "feature").orderBy(value)
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_bins = lit(list(max_bins))[col("model")]
    quantile = floor(
        (F.sum("rows").over(running_window) - col("rows"))
        * n_bins
        / F.sum("rows").over(full_window)
    )
    bin_id = when(
        count("*").over(full_window) <= n_bins, count("*").over(running_window)
    ).otherwise(quantile)
    bins_df = (
        buckets.withColumn("run", bin_id)
        .groupBy("model", "feature", "run", value > 0)
        .agg(F.min(value).alias("start"))
    )

    lower_bounds = [[[0.0] for _ in features] for _ in max_bins]
    for row in (
        bins_df.groupBy("model", "feature")
        .agg(collect_list("start").alias("starts"))
        .collect()
    ):
        lower_bounds[row.model][row.feature] += row.starts
    edges = [
        [np.sort(bounds)[1:] for bounds in model_bounds]
        for model_bounds in lower_bounds
    ]
    shared = Bins(
        features,
        [np.unique(np.concatenate(splits)) for splits in zip(*edges, strict=True)],
        brands,
    )
    return shared, [
        Bins(features, model_edges, brands, shared) for model_edges in edges
    ]


def to_binned_rows(rows: DataFrame, bins: Bins) -> DataFrame:
    """Replace the ``features`` and ``values`` columns from `to_sparse_rows` with packed ``slots``, using `bins`."""
    passthrough_schema = rows.drop("features", "values").schema

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = bins.slots_of(
                *(batch[name].flatten().to_numpy() for name in ("features", "values"))
            )
            lengths = batch["values"].value_lengths().to_numpy()
            yield batch.select(passthrough_schema.names).append_column(
                "slots", bins.slots.packed(slots, lengths)
            )

    return map_batches(
        rows,
        bin_batches,
        StructType([*passthrough_schema, *StructType.fromDDL("slots array<bigint>")]),
    )
