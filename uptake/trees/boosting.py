"""Gradient-boosted tree training, implemented as a series of Spark aggregations.

The training rows are binned once and cached. In each pass, every task builds a histogram of loss derivatives by node,
feature and bin. Spark merges the histograms, selects each node's split with a window function, and returns one row per
node. The number of passes dominates the cost on a cluster, so it is reduced in two ways:

* Models trained on the same table (folds, segments, hyperparameter candidates) share their rows and passes.
* Tree growth is pipelined. Every pass starts a new tree, which uses the current state of the earlier trees; these
  are always deeper than the new one. Its leaf values are computed last, from the exact derivatives given the
  completed trees. This takes about ``rounds + depth`` passes instead of ``rounds * depth``.

The result is independent of partitioning and task retries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from uptake.functions.cleaning import BRAND, is_binary_label
from uptake.operators.encoding import FeatureEncoder
from uptake.sources.storage import cached, stored
from uptake.trees.binning import Bins, to_binned_rows, fit_bins, to_sparse_rows
from uptake.trees.forest import FeatureBatch, Forest
from uptake.trees.model import PropensityModel
from uptake.trees.passes import (
    gradient_cutoffs,
    find_node_splits,
    validation_metrics,
    with_current_margins,
)
from uptake.trees.progress import Fit, TrainingProgress, TrainingResult
from uptake.trees.settings import BoostingSettings


@dataclass(frozen=True)
class Trainer:
    """Trains models for a binary `label` on the features and brand of `encoder`. `key` seeds the row sampling."""

    encoder: FeatureEncoder
    label: str
    key: str

    def train(self, df: DataFrame, settings: BoostingSettings) -> PropensityModel:
        """Train one model on all rows with a label of 0 or 1."""
        return self.train_together(df, [Fit(settings)])[0].model

    def train_together(
        self, df: DataFrame, specs: Sequence[Fit]
    ) -> list[TrainingResult]:
        """Train several models in shared passes over the data."""
        with self.prepared(df, specs) as training_set:
            return training_set.boost(specs)

    @contextmanager
    def prepared(self, df: DataFrame, specs: Sequence[Fit]) -> Iterator[TrainingSet]:
        """Scan `df` once and yield the binned rows used by `specs`, persisted until the context exits.

        Each model's split points are computed only from its own training rows.
        """
        brands = self.encoder.possible_brands()
        warm_starts = _WarmStarts(
            {i: spec.start for i, spec in enumerate(specs) if spec.start.trees},
            self.encoder,
        )
        with ExitStack() as stack:
            with stored(
                to_sparse_rows(
                    self._rows(df, specs, warm_starts.features),
                    brands,
                    warm_starts.with_margins,
                )
            ) as rows:
                by_model = rows.select("*", inline("uses")).drop("uses")
                counts = (
                    by_model.groupBy("model", "is_validation", "label")
                    .count()
                    .collect()
                )
                fit_rows = by_model.filter(~col("is_validation"))
                max_bins = [spec.settings.max_bins for spec in specs]
                shared_bins, model_bins = fit_bins(
                    fit_rows, self.encoder.features, brands, max_bins
                )
                # Skip the full scan for a role (training or validation) that the counts show is empty.
                roles = {row.is_validation for row in counts}
                by_role = (
                    _filter_by_role(rows if role in roles else rows.limit(0), role)
                    for role in (False, True)
                )
                tables = _checkpoint_and_cache(
                    stack,
                    *(to_binned_rows(role_df, shared_bins) for role_df in by_role),
                )
            yield TrainingSet(
                self.encoder,
                model_bins,
                *tables,
                Counter({row[:-1]: row[-1] for row in counts}),
            )

    def _rows(
        self, df: DataFrame, specs: Sequence[Fit], features: Sequence[str]
    ) -> DataFrame:
        """Select the label, key hash, model assignments (``uses``), features and brand of rows used by any model."""

        def build_assignment(model_id: int, fit: Fit) -> Column:
            margin = lit(0.0).alias("margin")
            is_validation = lit(fit.validation).eqNullSafe(True).alias("is_validation")
            return when(
                lit(fit.rows),
                struct(lit(model_id).alias("model"), is_validation, margin),
            )

        self.encoder.check(df)
        return df.filter(
            is_binary_label(self.label)
            & reduce(or_, (lit(spec.rows) for spec in specs))
        ).select(
            col(self.label).cast("int").alias("label"),
            xxhash64(self.key).alias("hash"),
            array_compact(
                array(*(build_assignment(i, spec) for i, spec in enumerate(specs)))
            ).alias("uses"),
            self.encoder.model_values(df, features).alias("values"),
            self.encoder.brand(),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Binned rows with their model assignments. `census` holds row counts by (model, is_validation, label)."""

    encoder: FeatureEncoder
    bins: Sequence[Bins]
    fit_rows: DataFrame
    validation_rows: DataFrame
    census: Counter[tuple[int, bool, int]]

    def boost(self, specs: Sequence[Fit]) -> list[TrainingResult]:
        """Train the models this set was prepared for. Features and settings other than ``max_bins`` may differ."""
        models = [self._progress(i, spec) for i, spec in enumerate(specs)]
        fit_rows, validation_rows = self.fit_rows, self.validation_rows
        with ExitStack() as checkpoints:
            while active := {
                i: model for i, model in enumerate(models) if not model.is_done
            }:
                if any(model.needs_rewrite for model in active.values()):
                    rewrite_states = {
                        i: model.begin_rewrite() for i, model in active.items()
                    }
                    # Release the previous checkpoint as soon as the new one is written.
                    with checkpoints.pop_all():
                        updated = (
                            with_current_margins(rows, rewrite_states)
                            for rows in (fit_rows, validation_rows)
                        )
                        fit_rows, validation_rows = _checkpoint_and_cache(
                            checkpoints, *updated
                        )
                _grow_one_level(active, fit_rows)
                states_to_validate = {
                    i: model.state
                    for i, model in active.items()
                    if model.is_due_for_validation
                }
                for model_id, metrics in validation_metrics(
                    validation_rows, states_to_validate
                ).items():
                    active[model_id].record(metrics)
        return [model.result() for model in models]

    def _progress(self, model_id: int, fit: Fit) -> TrainingProgress:
        fit_counts, validation_counts = (
            (self.census[model_id, role, 0], self.census[model_id, role, 1])
            for role in (False, True)
        )
        return TrainingProgress(
            fit, self.encoder, self.bins[model_id], fit_counts, validation_counts
        )


@dataclass(frozen=True)
class _WarmStarts:
    """The initial `forests` of warm-started models, keyed by model ID."""

    forests: dict[int, Forest]
    encoder: FeatureEncoder

    @property
    def features(self) -> list[str]:
        """The encoder's features, followed by those used only by the forests."""
        forest_features = (
            feature
            for forest in self.forests.values()
            for feature in forest.numeric_features
        )
        return [
            *self.encoder.features,
            *sorted(set(forest_features).difference(self.encoder.features)),
        ]

    def with_margins(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Set the initial margins in ``uses``, then trim ``values`` from all `features` to the encoder's features."""
        if not self.forests:
            return batch
        rows = FeatureBatch.from_arrow(
            self.features, self.encoder.possible_brands(), batch["values"], batch[BRAND]
        )
        uses = batch["uses"]
        row_indexes = pc.list_parent_indices(batch["uses"])
        model_ids, is_validation, margins = uses.flatten().flatten()
        for model_id, forest in self.forests.items():
            margins = pc.if_else(
                pc.equal(model_ids, model_id),
                pc.take(forest.margins(rows), row_indexes),
                margins,
            )
        assignments = pa.StructArray.from_arrays(
            [model_ids, is_validation, margins], uses.type.value_type.names
        )
        updated_cols = {
            "uses": pa.ListArray.from_arrays(
                pc.subtract(uses.offsets, uses.offsets[0]), assignments
            )
        }
        if len(self.features) > len(self.encoder.features):
            updated_cols["values"] = pc.list_slice(
                batch["values"], 0, len(self.encoder.features)
            )
        return pa.record_batch(
            {name: updated_cols.get(name, batch[name]) for name in batch.schema.names}
        )


def _filter_by_role(rows: DataFrame, is_validation: bool) -> DataFrame:
    """Return the validation or training rows of all models, keeping only the matching entries in ``uses``."""
    assignments = F.filter(
        "uses", lambda assignment: assignment["is_validation"] == is_validation
    )
    uses = transform(
        assignments, lambda assignment: assignment.dropFields("is_validation")
    )
    return rows.filter(array_contains("uses.is_validation", is_validation)).withColumn(
        "uses", uses
    )


def _grow_one_level(models: dict[int, TrainingProgress], rows: DataFrame) -> None:
    """Run one pass: start a tree for each eligible model and grow all unfinished trees by one level."""
    cutoffs = gradient_cutoffs(
        rows,
        {i: model.state for i, model in models.items() if model.needs_gradient_cutoff},
    )
    for model_id, model in models.items():
        model.start_tree_if_due(cutoffs.get(model_id, 0.0))
    nodes = find_node_splits(
        rows, {i: model.state for i, model in models.items()}
    ).toArrow()
    for model_id, model in models.items():
        model.advance(nodes.filter(pc.field("model") == model_id))


def _checkpoint_and_cache(
    stack: ExitStack, fit_rows: DataFrame, validation_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint both DataFrames to shared storage so they survive executor loss.

    The training rows are also cached because every pass reads them.
    """
    spark = fit_rows.sparkSession
    n_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Every pass waits for its slowest task, so repartition once up front to avoid skew.
    fit_rows = stack.enter_context(stored(fit_rows.repartition(n_partitions)))
    return stack.enter_context(cached(fit_rows)), stack.enter_context(
        stored(validation_rows)
    )
