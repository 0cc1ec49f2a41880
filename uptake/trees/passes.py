"""Training queries over the binned rows. Tasks route their rows through the trees, and Spark aggregates the results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, exists, expr, inline, when
from pyspark.sql.pandas.types import from_arrow_type

from uptake.functions.hashing import uniform_draws
from uptake.functions.sql import double_array_literal_sql
from uptake.operators.batches import map_batches
from uptake.operators.metrics import auc_from_slices
from uptake.trees.binning import SlotLayout
from uptake.trees.forest import VALUE_STEP, sigmoid
from uptake.trees.growth import BinnedTree, quantize
from uptake.trees.histograms import ENTRY_TYPE, FeatureSlots, Histogram
from uptake.trees.settings import BoostingSettings
from uptake.trees.splitting import find_best_splits
from uptake.trees.staging import (
    MARGIN_CHUNK_SCHEMA,
    aggregate_bucket_stats,
    build_margin_chunks,
)

# Per-task memory limits: the number of preallocated sums (16 bytes each) and of additional buffered entries.
MAX_RESERVED_SUMS = 2**23
MAX_BACKLOG = 2**20

# A task's histogram entries are spread over up to this many output rows to keep each row small.
_CARRIER_ROWS = 4096

# Aggregate this many batches at once so that each sum is updated several times while it is in the CPU cache.
_BATCHES_PER_CONCAT = 3

# When at least this fraction of a batch is selected, scanning all of its rows is faster than filtering them.
_MAJORITY_ROW_SHARE = 0.5


class ModelState(NamedTuple):
    """The per-model state sent to the tasks.

    `may_use` is a mask of the features eligible for splits, with the brand last. The stored margins exclude `offset`
    and the finished trees in `recent`, of which the last `to_validate` are still pending validation.
    """

    settings: BoostingSettings
    may_use: np.ndarray
    offset: float
    recent: tuple[BinnedTree, ...]
    growing: tuple[BinnedTree, ...]
    to_validate: int

    def drawn_features(self, tree: BinnedTree) -> list[bool]:
        """Return a mask of the features sampled as split candidates for the open nodes of a growing tree."""
        eligible = np.flatnonzero(self.may_use)
        sample_size = (
            max(1, round(self.settings.feature_share * len(eligible)))
            if len(tree.open_nodes)
            else 0
        )
        sampled = np.random.default_rng(
            [self.settings.seed, tree.round_no]
        ).permutation(eligible)[:sample_size]
        return np.isin(range(len(self.may_use)), sampled).tolist()


# The models in a query, keyed by the model ID that their rows list in ``uses``.
type Models = Mapping[int, ModelState]


def find_node_splits(rows: DataFrame, models: Models) -> DataFrame:
    """Run `find_best_splits` on the open nodes of all growing trees, or on an oldest tree's leaves if none are open."""
    states = _index_models_by_number(models)
    feature_masks = [
        [state.drawn_features(tree) for tree in state.growing] for state in states
    ]
    histograms_df = partial_histograms(rows, models)
    return find_best_splits(
        histograms_df,
        [state.settings for state in states],
        feature_masks,
        brand=len(states[0].may_use) - 1,
    )


def partial_histograms(rows: DataFrame, models: Models) -> DataFrame:
    """Sum gradients and Hessians within each task by model, tree, node, feature and bin.

    This pre-aggregation gives Spark one row per non-empty bin instead of one per feature, input row and tree.
    """
    result_type = pa.list_(ENTRY_TYPE)
    capacity = MAX_RESERVED_SUMS
    max_backlog = MAX_BACKLOG

    @arrow_udf(from_arrow_type(result_type))
    def build_histograms(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        histograms, pending_rows = _allocate_histograms(models, capacity), 0
        for batch in _coalesce_batches(batches):
            for model_id, _, model_rows in _group_rows_by_model(batch, models):
                _accumulate_histograms(
                    models[model_id], model_rows, histograms[model_id]
                )
            pending_rows += len(batch[0])
            if (
                sum(
                    hist.backlog
                    for model_hists in histograms.values()
                    for hist in model_hists
                )
                >= max_backlog
            ):
                yield _distribute_histogram_entries(histograms, pending_rows)
                histograms, pending_rows = _allocate_histograms(models, capacity), 0
            elif pending_rows > _CARRIER_ROWS:
                yield pa.nulls(pending_rows - _CARRIER_ROWS, result_type)
                pending_rows = _CARRIER_ROWS
        if pending_rows:
            yield _distribute_histogram_entries(histograms, pending_rows)

    return rows.select(
        build_histograms.asNondeterministic()(*_flatten_columns()).alias("sums")
    ).select(inline("sums"))


def gradient_cutoffs(rows: DataFrame, models: Models) -> dict[int, float]:
    """Return each model's exact absolute gradient threshold for the top ``top_share`` of rows, including ties.

    Absolute gradients are quantized and lie between 0 and 1, which bounds the size of each window partition.
    """
    if not models:
        return {}
    cumulative_window = Window.partitionBy("model").orderBy(desc("size"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_share = expr(
        f"{double_array_literal_sql(state.settings.top_share for state in _index_models_by_number(models))}[model]"
    )
    counts_df = (
        gradient_counts(rows, models)
        .groupBy("model", "size")
        .agg(F.sum("count").alias("count"))
    )
    covers_top_share = F.sum("count").over(cumulative_window) >= top_share * F.sum(
        "count"
    ).over(full_window)
    candidates_df = counts_df.select(
        "model", when(covers_top_share, col("size")).alias("size")
    )
    return dict(candidates_df.groupBy("model").max("size").collect())


def gradient_counts(rows: DataFrame, models: Models) -> DataFrame:
    """Return each task's row ``count`` by ``model`` and absolute gradient (``size``)."""

    def count_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {
            model_id: np.zeros(round(1 / VALUE_STEP) + 1, np.int64)
            for model_id in models
        }
        for batch in batches:
            for model_id, _, model_rows in _group_rows_by_model(batch.columns, models):
                state = models[model_id]
                margins = model_rows.staged_margins(
                    state.offset, state.recent + state.growing
                )[-1]
                np.add.at(
                    counts[model_id],
                    np.rint(
                        np.abs(sigmoid(margins) - model_rows.labels) / VALUE_STEP
                    ).astype(np.intp),
                    1,
                )
        for model_id, bucket_counts in counts.items():
            buckets = np.flatnonzero(bucket_counts > 0)
            model_ids = np.full(len(buckets), model_id, np.int32)
            yield pa.record_batch(
                {
                    "model": model_ids,
                    "size": buckets * VALUE_STEP,
                    "count": bucket_counts[buckets],
                }
            )

    return map_batches(
        rows.select(_flatten_columns()),
        count_gradients,
        "model int, size double, count bigint",
    )


def validation_metrics(
    rows: DataFrame, models: Models
) -> dict[int, list[dict[str, float]]]:
    """Return each model's exact ``auc`` and ``log_loss`` after every ``round_no`` pending validation, in order."""
    if not models:
        return {}
    # Decimal sums are order-independent, so partitioning cannot affect the comparison of nearly equal losses.
    bucket_stats_df = aggregate_bucket_stats(
        compute_validation_margin_chunks(rows, models)
    ).withColumn("loss", col("loss").cast("decimal(28, 14)"))
    metric_rows = sorted(
        auc_from_slices(bucket_stats_df, ["round_no"], ["loss"]).collect()
    )

    metrics = {model_id: [] for model_id in models}
    for (model_id, round_no), row in zip(
        _rounds_to_validate(models), metric_rows, strict=True
    ):
        mean_loss = float(row.loss) / (row.ones + row.zeros)
        metrics[model_id].append(
            {"round_no": round_no, "auc": row.auc, "log_loss": mean_loss}
        )
    return metrics


def compute_validation_margin_chunks(rows: DataFrame, models: Models) -> DataFrame:
    """Run `build_margin_chunks` for each round pending validation; ``round_no`` indexes them across all models."""
    round_indices = {key: idx for idx, key in enumerate(_rounds_to_validate(models))}

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id, _, model_rows in _group_rows_by_model(batch.columns, models):
                trees = models[model_id].recent
                for tree, margins in zip(
                    trees,
                    model_rows.staged_margins(models[model_id].offset, trees)[1:],
                    strict=True,
                ):
                    if (model_id, tree.round_no) in round_indices:
                        yield build_margin_chunks(
                            round_indices[model_id, tree.round_no],
                            margins,
                            model_rows.labels,
                        )

    return map_batches(
        rows.select(_flatten_columns()), generate_chunks, MARGIN_CHUNK_SCHEMA
    )


def with_current_margins(rows: DataFrame, models: Models) -> DataFrame:
    """Return the rows used by `models`, with the offset and recent tree outputs added to their stored margins."""

    @arrow_udf("array<struct<model int, margin double>>")
    def update_margins(*batch: pa.Array) -> pa.Array:
        columns = _ColumnBatch(*batch)
        margins = columns.margins.flatten().to_numpy().copy()
        for model_id, flat_indices, model_rows in _group_rows_by_model(columns, models):
            margins[flat_indices] = model_rows.staged_margins(
                models[model_id].offset, models[model_id].recent
            )[-1]
        updated_uses = pa.StructArray.from_arrays(
            [columns.models.flatten(), margins], ["model", "margin"]
        )
        offsets = columns.models.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], updated_uses)

    is_used = exists("uses.model", lambda model_id: model_id.isin(*models))
    return rows.where(is_used).withColumn("uses", update_margins(*_flatten_columns()))


class _ColumnBatch(NamedTuple):
    """One batch of the columns selected by `_flatten_columns`."""

    labels: pa.Array
    hashes: pa.Array
    models: pa.ListArray
    margins: pa.ListArray
    slots: pa.ListArray


def _flatten_columns() -> list[Column]:
    """Select the binned columns without structs, which Spark sends to Python far slower than numbers and arrays."""
    return [
        col(name) for name in ("label", "hash", "uses.model", "uses.margin", "slots")
    ]


class _ModelRows:
    """One model's rows in a batch. Each spans ``lengths[row]`` consecutive columns of `slots`, with its brand last."""

    def __init__(
        self,
        batch: _ColumnBatch,
        row_indices: np.ndarray,
        stored_margins: np.ndarray,
        state: ModelState,
    ):
        self._state = state
        self.stored_margins = stored_margins
        self.labels, self.hashes = (
            column.to_numpy()[row_indices] for column in (batch.labels, batch.hashes)
        )
        packed_slots = (
            batch.slots.take(row_indices)
            if len(row_indices) < len(batch.slots)
            else batch.slots
        )
        self._words = packed_slots.flatten().to_numpy()
        self.lengths = packed_slots.value_lengths().to_numpy().astype(np.intp)

    @property
    def _numbering(self) -> SlotLayout:
        return (self._state.recent + self._state.growing)[0].slots

    @cached_property
    def slots(self) -> np.ndarray:
        return self._numbering.unpacked(self._words)

    @property
    def brands(self) -> np.ndarray:
        return self.slots[-1:, np.cumsum(self.lengths) - 1]

    @cached_property
    def bins(self) -> np.ndarray:
        """The dense matrix of bin indices, with shape (features, rows)."""
        features, bin_indices, _ = self._numbering
        n_rows = len(self.labels)
        # Padding slots in the packed words are written to an extra matrix row, which is then dropped.
        bins = np.zeros((len(self._state.may_use) + 1, n_rows), np.int16)
        feature_offsets = features * n_rows
        row_indices = np.repeat(np.arange(n_rows), self.lengths)
        for slot_row in self.slots:
            slots = slot_row.astype(np.intp)
            bins.ravel()[feature_offsets.take(slots) + row_indices] = bin_indices.take(
                slots
            )
        return bins[:-1]

    @cached_property
    def by_feature(self) -> list[FeatureSlots]:
        """The slots of each numeric feature with any nonzero bin. Rows in bin 0 are omitted or get the padding slot."""
        features, bin_indices, _ = self._numbering
        zero_slots = np.flatnonzero(
            (bin_indices == 0) & (features < len(self.bins) - 1)
        )
        feature_slots = []
        for feature, (feature_bins, zero_slot) in enumerate(
            zip(self.bins[:-1], zero_slots, strict=True)
        ):
            is_nonzero = feature_bins != 0
            if (n_nonzero := np.count_nonzero(is_nonzero)) >= _MAJORITY_ROW_SHARE * len(
                feature_bins
            ):
                feature_slots.append(
                    FeatureSlots(
                        feature,
                        None,
                        np.where(
                            is_nonzero, feature_bins + zero_slot, len(features) - 1
                        ),
                    )
                )
            elif n_nonzero:
                row_indices = np.flatnonzero(is_nonzero)
                feature_slots.append(
                    FeatureSlots(
                        feature, row_indices, feature_bins.take(row_indices) + zero_slot
                    )
                )
        return feature_slots

    def staged_margins(
        self, offset: float, trees: Sequence[BinnedTree]
    ) -> list[np.ndarray]:
        """Return the initial margins, followed by the cumulative margins after each of `trees`."""
        outputs = (tree.value[tree.route(self.bins)] for tree in trees)
        return list(accumulate(outputs, initial=self.stored_margins + offset))


def _coalesce_batches(
    batches: Iterable[Sequence[pa.Array]],
) -> Iterator[list[pa.Array]]:
    """Concatenate consecutive batches into fewer, larger ones."""
    for batch_group in batched(batches, _BATCHES_PER_CONCAT):
        yield [pa.concat_arrays(column) for column in zip(*batch_group, strict=True)]


def _group_rows_by_model(
    columns: Sequence[pa.Array], models: Models
) -> Iterator[tuple[int, np.ndarray, _ModelRows]]:
    """Yield the ID, indices into the flattened ``uses``, and rows of each of `models` present in a batch."""
    batch = _ColumnBatch(*columns)
    model_ids, margins = (
        column.flatten().to_numpy() for column in (batch.models, batch.margins)
    )
    row_indices = np.repeat(
        np.arange(len(batch.models)), batch.models.value_lengths().to_numpy()
    )
    for model_id, state in models.items():
        if len(flat_indices := np.flatnonzero(model_ids == model_id)):
            yield model_id, flat_indices, _ModelRows(
                batch, row_indices[flat_indices], margins[flat_indices], state
            )


def _allocate_histograms(models: Models, capacity: int) -> dict[int, list[Histogram]]:
    """Allocate one histogram per growing tree of each model, reserving at most `capacity` sums in total."""
    histograms = {model_id: [] for model_id in models}
    for model_id, state in models.items():
        for tree in state.growing:
            histograms[model_id].append(
                Histogram(tree, state.drawn_features(tree), capacity)
            )
            capacity -= histograms[model_id][-1].reserved
    return histograms


def _accumulate_histograms(
    state: ModelState, rows: _ModelRows, histograms: Sequence[Histogram]
) -> None:
    """Add rows to each growing tree's histogram. Split finding skips unsampled rows and rows in a final leaf."""
    margins = rows.staged_margins(state.offset, state.recent)[-1]
    for tree_idx, tree in enumerate(state.growing):
        nodes = tree.route(rows.bins)
        probabilities = sigmoid(margins)
        if len(tree.open_nodes):
            weights = _compute_sample_weights(
                state.settings,
                tree,
                rows.hashes,
                quantize(np.abs(probabilities - rows.labels)),
            )
            weights *= np.bincount(tree.open_nodes, minlength=tree.size)[nodes]
            is_active = weights > 0
            if histograms[tree_idx].reserved and np.count_nonzero(
                is_active
            ) >= _MAJORITY_ROW_SHARE * len(is_active):
                grad_hess = _compute_grad_hess(probabilities, rows.labels, weights)
                grad_hess[~is_active] = 0
                histograms[tree_idx].add_by_feature(
                    nodes, grad_hess, rows.bins[-1], rows.by_feature
                )
            else:
                slots = (
                    rows.slots
                    if is_active.all()
                    else rows.slots.compress(np.repeat(is_active, rows.lengths), axis=1)
                )
                grad_hess = _compute_grad_hess(
                    probabilities[is_active], rows.labels[is_active], weights[is_active]
                )
                histograms[tree_idx].add(
                    nodes[is_active], grad_hess, slots, rows.lengths[is_active]
                )
        elif tree_idx == 0:
            histograms[tree_idx].add(
                nodes,
                _compute_grad_hess(probabilities, rows.labels, 1.0),
                rows.brands,
                1,
            )
        margins = margins + tree.value[nodes]


def _compute_grad_hess(
    probabilities: np.ndarray, labels: np.ndarray, weights: np.ndarray | float
) -> np.ndarray:
    """Return the loss gradient as the real part and the Hessian, which is never 0, as the imaginary part."""
    grad_hess = np.empty(len(probabilities), complex)
    # Quantize so that the sums do not depend on the order of addition.
    grad_hess.real = quantize((probabilities - labels) * weights)
    grad_hess.imag = np.maximum(
        quantize(probabilities * (1 - probabilities) * weights), VALUE_STEP
    )
    return grad_hess


def _distribute_histogram_entries(
    histograms: Mapping[int, Sequence[Histogram]], rows: int
) -> pa.ListArray:
    """Spread the histogram entries of all models and trees evenly over `rows` pending output rows."""
    entries_by_tree = [
        hist.entries(model_id, tree_idx)
        for model_id, model_hists in histograms.items()
        for tree_idx, hist in enumerate(model_hists)
    ]
    entries = pa.concat_arrays(entries_by_tree)
    return pa.ListArray.from_arrays(
        (np.arange(rows + 1) * len(entries) // rows).astype(np.int32), entries
    )


def _rounds_to_validate(models: Models) -> list[tuple[int, int]]:
    return [
        (model_id, tree.round_no)
        for model_id, state in models.items()
        for tree in state.recent[-state.to_validate :]
    ]


def _compute_sample_weights(
    settings: BoostingSettings,
    tree: BinnedTree,
    hashes: np.ndarray,
    abs_gradients: np.ndarray,
) -> np.ndarray:
    """Return each row's inverse sampling probability, or 0 if the row is not sampled for the tree."""
    if settings.row_share == 1 and not tree.small_gradient:
        return np.ones(len(hashes))
    goss_rates = np.where(
        abs_gradients < tree.small_gradient,
        settings.other_share / (1 - settings.top_share),
        1.0,
    )
    sampling_rates = settings.row_share * goss_rates
    return (
        uniform_draws(hashes, settings.seed * 2**32 + tree.round_no) < sampling_rates
    ) / sampling_rates


def _index_models_by_number(models: Models) -> list[ModelState]:
    """Return the states as a list indexed by model ID. Gaps hold a placeholder state that is never looked up."""
    return [
        models.get(model_id, models[max(models)]) for model_id in range(max(models) + 1)
    ]
