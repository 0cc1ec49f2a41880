"""Model explainability: per-row reason codes, partial dependence and permutation importance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, xxhash64

from uptake.functions.cleaning import BRAND
from uptake.functions.hashing import uniform_draws
from uptake.trees.forest import FeatureBatch, Forest, sigmoid
from uptake.trees.model import PropensityModel


def path_contributions(forest: Forest, batch: FeatureBatch) -> np.ndarray:
    """Compute each feature's contribution to the margin along the decision paths, with shape (features, rows)."""
    contributions = {feature: np.zeros(len(batch)) for feature in forest.features}
    for tree in forest.trees:
        leaf_contributions = {
            feature: np.zeros(len(tree.nodes)) for feature in tree.features
        }
        for leaf_no, steps in tree.paths():
            for step in steps:
                parent = tree.nodes[step.parent_no]
                child = tree.nodes[step.child_no]
                leaf_contributions[parent.feature][leaf_no] += (
                    child.node_value - parent.node_value
                )
        leaves = tree.leaves(batch)
        for feature, contribution_by_leaf in leaf_contributions.items():
            contributions[feature] += contribution_by_leaf[leaves]
    return np.array(list(contributions.values())).reshape(
        len(contributions), len(batch)
    )


def top_reasons(
    model: PropensityModel, df: DataFrame, id_col: str, count: int
) -> DataFrame:
    """Return the top `count` features for each record by absolute contribution to its margin.

    The result has `id_col`, ``reason_rank``, ``feature`` and the signed ``contribution``. Ties are broken by feature
    name, and zero contributions are omitted. Rows that share an ID must be exact duplicates; they are deduplicated
    after scoring, when there are fewer columns to shuffle.
    """
    forest = model.forest
    feature_names = model.forest.features

    def compute_reasons(batch: FeatureBatch, passthrough: pa.RecordBatch) -> dict:
        contributions = np.ascontiguousarray(path_contributions(forest, batch).T)
        magnitudes = np.abs(contributions)
        rows = np.arange(len(batch))
        top_features = np.zeros(
            (len(batch), min(count, len(feature_names))), dtype=np.intp
        )
        for rank in range(top_features.shape[1]):
            top_features[:, rank] = magnitudes.argmax(axis=1)
            magnitudes[rows, top_features[:, rank]] = -1
        top_contributions = np.take_along_axis(contributions, top_features, axis=1)
        row, rank = np.nonzero(top_contributions)
        return {
            id_col: passthrough[id_col].take(row),
            "reason_rank": rank.astype(np.int32) + 1,
            "feature": pa.array(feature_names, pa.string()).take(
                top_features[row, rank]
            ),
            "contribution": top_contributions[row, rank],
        }

    id_type = df.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, reason_rank int, feature string, contribution double"
    return model.map_batches(df, compute_reasons, schema, [id_col]).distinct()


class _PerturbationScorer:
    """Computes a batch's baseline margins and rescores it with one feature perturbed.

    Each tree is evaluated once for the baseline, and re-evaluated only if it splits on the perturbed feature.
    """

    def __init__(self, forest: Forest, batch: FeatureBatch):
        self._forest = forest
        self._batch = batch
        self._affected_outputs = defaultdict(float)
        self.margins = np.zeros(len(batch))
        for tree in forest.trees:
            outputs = tree.outputs(batch)
            self.margins += outputs
            for feature in tree.features:
                self._affected_outputs[feature] += outputs

    def margins_with(
        self, feature: str, values: Sequence, indices: np.ndarray
    ) -> np.ndarray:
        """Return the margins with `feature` set to ``values[indices[row]]``."""
        perturbed = self._batch.with_feature(feature, values, indices)
        return (
            self.margins
            - self._affected_outputs[feature]
            + self._forest.splitting_on(feature).margins(perturbed)
        )


def partial_dependence(
    model: PropensityModel, df: DataFrame, grids: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute ``mean_probability`` and ``n_predicted_1`` with one ``feature`` set to a ``grid_value`` in every row.

    All grids are evaluated in a single scan of `df`.
    """
    forest = model.forest

    def aggregate_batch(batch: FeatureBatch, _: pa.RecordBatch) -> dict:
        scorer = _PerturbationScorer(forest, batch)
        totals = []
        for feature, grid in grids.items():
            for grid_index, value in enumerate(grid):
                margins = scorer.margins_with(
                    feature, grid, np.full(len(batch), grid_index)
                )
                totals.append(
                    (
                        feature,
                        float(value),
                        len(batch),
                        sigmoid(margins).sum(),
                        (margins > 0).sum(),
                    )
                )
        return dict(
            zip(
                ("feature", "grid_value", "rows", "total", "ones"),
                zip(*totals, strict=True),
                strict=True,
            )
        )

    return (
        model.map_batches(
            df,
            aggregate_batch,
            "feature string, grid_value double, rows bigint, total double, ones bigint",
        )
        .groupBy("feature", "grid_value")
        .agg(
            (F.sum("total") / F.sum("rows")).alias("mean_probability"),
            F.sum("ones").alias("n_predicted_1"),
        )
    )


def _representative_values(model: PropensityModel) -> dict[str, list]:
    """Return the lower bound of each bin defined by a feature's split thresholds, or all possible brands for `BRAND`."""
    thresholds = defaultdict(set)
    for tree in model.forest.trees:
        for node in tree.nodes:
            thresholds[node.feature].add(node.threshold)
    return {
        feature: (
            model.encoder.possible_brands()
            if feature == BRAND
            else [-np.inf, *sorted(thresholds[feature])]
        )
        for feature in model.forest.features
    }


def _count_rows_per_value(
    model: PropensityModel, df: DataFrame, values: Mapping[str, list]
) -> dict[str, np.ndarray]:
    """Count the rows in each representative value's bin. The collected result is bounded by the model's size."""

    def count_batch(batch: FeatureBatch, _: pa.RecordBatch) -> dict:
        def get_bin_indices(feature: str) -> np.ndarray:
            if feature == BRAND:
                return batch.columns[BRAND]
            return (
                np.searchsorted(values[feature], batch.columns[feature], side="right")
                - 1
            )

        counts = [np.bincount(get_bin_indices(feature)) for feature in values]
        return {
            "feature": pa.array(list(values), pa.string()),
            "counts": pa.array(counts, pa.list_(pa.int64())),
        }

    batch_counts_df = model.map_batches(
        df, count_batch, "feature string, counts array<bigint>"
    )
    totals_df = (
        batch_counts_df.select("feature", posexplode("counts"))
        .groupBy("feature", "pos")
        .sum("col")
    )
    row_counts = {
        feature: np.zeros(len(feature_values))
        for feature, feature_values in values.items()
    }
    for feature, bin_index, count in totals_df.collect():
        row_counts[feature][bin_index] = count
    return row_counts


def permutation_importance(
    model: PropensityModel, df: DataFrame, key_col: str, label_col: str, seed: int
) -> DataFrame:
    """Compute the mean squared error (``base_loss``) and the ``loss_increase`` from permuting each ``feature``.

    Every row takes the feature's value from a randomly sampled row. Predictions depend only on which bin between
    split thresholds that value falls in, so sampling bins weighted by row count is equivalent to sampling rows
    and avoids shuffling them.
    """
    forest = model.forest
    values = _representative_values(model)
    cum_counts = {
        feature: np.cumsum(counts)
        for feature, counts in _count_rows_per_value(model, df, values).items()
    }

    def compute_losses(batch: FeatureBatch, passthrough: pa.RecordBatch) -> dict:
        labels = passthrough[label_col].to_numpy()
        hashes = passthrough["hash"].to_numpy()
        scorer = _PerturbationScorer(forest, batch)

        def sum_squared_errors(margins: np.ndarray) -> float:
            return np.square(sigmoid(margins) - labels).sum()

        def compute_permuted_loss(stream: int, feature: str) -> float:
            sampled_positions = uniform_draws(hashes, stream) * cum_counts[feature][-1]
            sampled_bins = cum_counts[feature].searchsorted(
                sampled_positions, side="right"
            )
            return sum_squared_errors(
                scorer.margins_with(feature, values[feature], sampled_bins)
            )

        return {
            "feature": pa.array(list(values), pa.string()),
            "rows": np.full(len(values), len(batch)),
            "before": np.full(len(values), sum_squared_errors(scorer.margins)),
            "after": np.array(
                [compute_permuted_loss(*item) for item in enumerate(values)]
            ),
        }

    passthrough_cols = [label_col, xxhash64(key_col, lit(seed)).alias("hash")]
    return (
        model.map_batches(
            df,
            compute_losses,
            "feature string, rows bigint, before double, after double",
            passthrough_cols,
        )
        .groupBy("feature")
        .agg(
            (F.sum("before") / F.sum("rows")).alias("base_loss"),
            (F.sum(col("after") - col("before")) / F.sum("rows")).alias(
                "loss_increase"
            ),
        )
    )
