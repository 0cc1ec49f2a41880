"""The training specification, state between passes, and result of a single model."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from uptake.functions.cleaning import BRAND
from uptake.operators.encoding import FeatureEncoder
from uptake.trees.binning import Bins
from uptake.trees.forest import Forest, Tree
from uptake.trees.growth import BinnedTree, quantize, newton_step
from uptake.trees.model import PropensityModel
from uptake.trees.passes import ModelState
from uptake.trees.settings import BoostingSettings

logger = logging.getLogger(__name__)

# Finished trees are re-evaluated on every pass until this many accumulate and are added to the stored margins.
TREES_PER_REWRITE = 24


@dataclass(frozen=True, eq=False)
class Fit:
    """The specification of one model to train. Only rows labelled 0 or 1 are used.

    rows: filter for the rows available to the model; all by default.
    validation: filter for the subset of those rows held out to evaluate each round.
    features: the features eligible for splits; by default all of them, including the brand.
    start: existing trees to warm-start from; they are not modified.
    on_round: callback that receives the current model after each finished tree.
    finish_every: interval in rounds at which all growing trees are finished before the next one starts. Resuming
        from the model at such a point produces the same trees as an uninterrupted run.
    """

    settings: BoostingSettings
    rows: Column | bool = True
    validation: Column | bool = False
    features: Collection[str] | None = None
    start: Forest = Forest()
    on_round: Callable[[PropensityModel], None] | None = None
    finish_every: int | None = None


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its training row count, its validation metrics by round, and the settings not honoured.

    `searched_rows` maps each round to the number of rows used to find that tree's root split.
    """

    model: PropensityModel
    fit_rows: int
    history: list[dict[str, float]]
    not_honoured: dict[str, str]
    searched_rows: dict[int, int]


class TrainingProgress:
    """Tracks one model's finished and growing trees, given its training and validation counts for labels 0 and 1."""

    def __init__(
        self,
        fit: Fit,
        encoder: FeatureEncoder,
        bins: Bins,
        train_counts: tuple[int, int],
        validation_counts: tuple[int, int],
    ):
        self._fit = fit
        self._settings = fit.settings
        self._encoder = encoder
        self._bins = bins
        feature_names = [*bins.features, BRAND]
        self._may_use = np.array(
            [fit.features is None or name in fit.features for name in feature_names]
        )
        self._fit_rows = sum(train_counts)
        self._rounds = fit.settings.rounds if self._fit_rows else 0
        self._can_validate = all(validation_counts)

        # A new model starts from the log odds of its training labels, which are added to its first tree's outputs.
        n_negative, n_positive = train_counts
        self._prior = (
            0.0
            if fit.start.trees
            else float(quantize(math.log((n_positive + 0.5) / (n_negative + 0.5))))
        )

        self._offset = self._prior
        self._finished: list[Tree] = []
        self._recent: list[BinnedTree] = []
        self._growing: list[BinnedTree] = []
        self._history: list[dict[str, float]] = []
        self._searched_rows: dict[int, int] = {}

    @property
    def state(self) -> ModelState:
        trees = tuple(self._recent), tuple(self._growing)
        return ModelState(
            self._settings, self._may_use, self._offset, *trees, self._not_validated
        )

    @property
    def is_done(self) -> bool:
        is_complete = len(self._finished) == self._rounds and not self._not_validated
        return is_complete or self._is_out_of_patience(len(self._history))

    @property
    def needs_rewrite(self) -> bool:
        rounds_left = self._rounds - len(self._finished)
        return (
            len(self._recent) >= TREES_PER_REWRITE
            and rounds_left > TREES_PER_REWRITE // 3
        )

    def begin_rewrite(self) -> ModelState:
        """Return and clear the offset and trees to add to the stored margins, keeping trees pending validation."""
        n_to_flush = len(self._recent) - self._not_validated
        state = self.state._replace(recent=tuple(self._recent[:n_to_flush]))
        self._offset = 0.0
        del self._recent[:n_to_flush]
        return state

    @property
    def needs_gradient_cutoff(self) -> bool:
        return self._may_start_tree and self._settings.samples_one_side(
            self._next_round
        )

    def start_tree_if_due(self, gradient_cutoff: float) -> None:
        if self._may_start_tree:
            self._growing.append(
                BinnedTree.seedling(self._next_round, gradient_cutoff, self._bins)
            )

    def advance(self, nodes: pa.Table) -> None:
        """Deepen or finish the growing trees using this model's rows from `find_node_splits`."""
        growing, self._growing = self._growing, []
        for tree_idx, tree in enumerate(growing):
            tree_nodes = nodes.filter(pc.field("tree") == tree_idx)
            if tree.round_no not in self._searched_rows:
                self._searched_rows[tree.round_no] = sum(
                    tree_nodes["n_rows"].to_pylist()
                )
            if tree_idx == 0 and not len(tree.open_nodes):
                self._finish(tree, tree_nodes)
            else:
                self._growing.append(
                    tree.deepened(tree_nodes, self._bins, self._settings)
                )

    @property
    def is_due_for_validation(self) -> bool:
        """Whether to scan the validation rows: only when the result could end training or a rewrite requires it."""
        n_trees = len(self._finished)
        is_due = (
            n_trees == self._rounds
            or self._is_out_of_patience(n_trees)
            or self.needs_rewrite
        )
        return is_due and self._not_validated > 0

    def record(self, metrics: list[dict[str, float]]) -> None:
        self._history += metrics

    def result(self) -> TrainingResult:
        not_honoured = self._settings.not_honoured(self._can_validate)
        if self._rounds < self._settings.rounds:
            not_honoured["rounds"] = "there are no rows to learn from"
        for setting, reason in not_honoured.items():
            logger.warning("setting %s is not honoured: %s", setting, reason)
        n_trees = self._best_size if self._may_stop_early else len(self._finished)
        return TrainingResult(
            self._model(n_trees),
            self._fit_rows,
            self._history,
            not_honoured,
            self._searched_rows,
        )

    @property
    def _not_validated(self) -> int:
        return len(self._finished) - len(self._history) if self._can_validate else 0

    @property
    def _may_stop_early(self) -> bool:
        return self._can_validate and self._settings.patience is not None

    @property
    def _best_size(self) -> int:
        """The smallest number of trees that achieves the best validation metric."""
        metric = self._settings.stop_metric
        values = [entry[metric] for entry in self._history]
        return (
            values.index(max(values) if metric == "auc" else min(values)) + 1
            if values
            else 0
        )

    def _is_out_of_patience(self, size: int) -> bool:
        return (
            self._may_stop_early and size - self._best_size >= self._settings.patience
        )

    @property
    def _next_round(self) -> int:
        return self._fit.start.last_round + len(self._finished) + len(self._growing) + 1

    @property
    def _may_start_tree(self) -> bool:
        n_started = len(self._finished) + len(self._growing)
        must_wait = self._fit.finish_every and n_started % self._fit.finish_every == 0
        return n_started < self._rounds and len(self._growing) < (
            1 if must_wait else self._settings.trees_in_flight
        )

    def _finish(self, tree: BinnedTree, leaf_stats: pa.Table) -> None:
        node_stats = tree.subtree_sums(leaf_stats, "first", "second", "n_rows")
        tree = tree._replace(
            value=quantize(newton_step(node_stats[:, :2], self._settings))
        )
        self._recent.append(tree)
        self._finished.append(
            tree.exported(
                self._bins, node_stats[:, 2], 0.0 if self._finished else self._prior
            )
        )
        if self._fit.on_round:
            self._fit.on_round(self._model(len(self._finished)))

    def _model(self, size: int) -> PropensityModel:
        return PropensityModel(
            Forest((*self._fit.start.trees, *self._finished[:size])), self._encoder
        )
