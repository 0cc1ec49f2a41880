"""Hyperparameters for the gradient-boosted tree trainer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any

# Each pass builds a histogram for every open node, and the number of nodes doubles with each level.
MAX_TREE_DEPTH = 12
MAX_BIN_COUNT = 4096

# Aliases used for each setting by common boosting libraries.
_PARAM_ALIASES = {
    "rounds": ("num_round", "num_boost_round", "num_iterations", "n_estimators"),
    "learning_rate": ("eta",),
    "l2": ("lambda", "reg_lambda", "lambda_l2"),
    "min_child_weight": ("min_sum_hessian_in_leaf",),
    "max_bins": ("max_bin",),
    "max_leaves": ("num_leaves",),
    "feature_share": ("colsample_bytree", "feature_fraction"),
    "row_share": ("subsample", "bagging_fraction"),
    "top_share": ("top_rate",),
    "other_share": ("other_rate",),
    "patience": (
        "early_stopping_round",
        "early_stopping_rounds",
        "num_early_stopping_rounds",
    ),
}
# Equivalent settings for those libraries' parameter values. An empty mapping marks the only supported option.
_PARAM_VALUE_ALIASES = {
    ("booster", "gbtree"): {},
    ("objective", "binary"): {},
    ("objective", "binary:logistic"): {},
    ("boosting_type", "gbdt"): {"one_side": False},
    ("boosting_type", "goss"): {"one_side": True},
    ("grow_policy", "depthwise"): {"growth": "depth"},
    ("grow_policy", "lossguide"): {"growth": "gain"},
    ("eval_metric", "auc"): {"stop_metric": "auc"},
    ("eval_metric", "logloss"): {"stop_metric": "log_loss"},
}


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for Newton boosting with logistic loss.

    rounds, max_depth, learning_rate: number of trees, maximum tree depth, and shrinkage applied to each step.
    l2: L2 penalty on leaf values. Brand splits are further penalized by `brand_l2` because they overfit easily.
    min_child_weight: minimum Hessian sum in each child of a split.
    max_bins: approximate number of candidate split points per numeric feature.
    max_leaves: maximum leaves per tree; within each level, the splits with the highest gain take priority.
    growth: 'depth' for depth-wise growth, or 'gain' to request leaf-wise (best-first) growth.
    feature_share, row_share: fractions of features and rows randomly sampled for each tree's split finding.
    one_side: gradient-based one-side sampling (GOSS). Finds splits on the `top_share` of rows with the largest
        gradients and a reweighted `other_share` of all rows. Starts after ``1 / learning_rate`` warm-up rounds,
        which let the gradients spread out.
    patience, stop_metric: stop early after `patience` rounds with no improvement in validation 'auc' or
        'log_loss', and keep the trees up to the best round.
    trees_in_flight: maximum number of trees grown concurrently; 1 grows them sequentially.
    unknown: requested settings that are not supported. They are reported but never applied.
    """

    rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    l2: float = 1.0
    brand_l2: float = 10.0
    min_child_weight: float = 1.0
    max_bins: int = 32
    max_leaves: int | None = None
    growth: str = "depth"
    feature_share: float = 1.0
    row_share: float = 1.0
    one_side: bool = False
    top_share: float = 0.2
    other_share: float = 0.1
    patience: int | None = None
    stop_metric: str = "auc"
    seed: int = 49
    trees_in_flight: int = MAX_TREE_DEPTH + 1
    unknown: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        rules = {
            "rounds must not be negative": self.rounds >= 0,
            f"max_depth must lie between 1 and {MAX_TREE_DEPTH}": 1
            <= self.max_depth
            <= MAX_TREE_DEPTH,
            "learning_rate must be positive": self.learning_rate > 0,
            "l2 and brand_l2 must not be negative": min(self.l2, self.brand_l2) >= 0,
            "min_child_weight must be positive": self.min_child_weight > 0,
            f"max_bins must lie between 2 and {MAX_BIN_COUNT}": 2
            <= self.max_bins
            <= MAX_BIN_COUNT,
            "max_leaves must be at least 2": self.max_leaves is None
            or self.max_leaves >= 2,
            "growth must be 'depth' or 'gain'": self.growth in ("depth", "gain"),
            "feature_share must lie in (0, 1]": 0 < self.feature_share <= 1,
            "row_share must lie in (0, 1]": 0 < self.row_share <= 1,
            "top_share and other_share must be positive": min(
                self.top_share, self.other_share
            )
            > 0,
            "top_share and other_share must not exceed 1 together": self.top_share
            + self.other_share
            <= 1,
            "patience must be positive": self.patience is None or self.patience > 0,
            "stop_metric must be 'auc' or 'log_loss'": self.stop_metric
            in ("auc", "log_loss"),
            "trees_in_flight must be positive": self.trees_in_flight > 0,
        }
        if errors := [message for message, is_valid in rules.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    def updated(self, overrides: Mapping[str, Any]) -> BoostingSettings:
        """Return a copy with `overrides` applied by field name or alias; unrecognized ones are kept in `unknown`."""
        canonical_names = {
            setting.name: setting.name
            for setting in fields(self)
            if setting.name != "unknown"
        }
        canonical_names |= {
            alias: canonical
            for canonical, aliases in _PARAM_ALIASES.items()
            for alias in aliases
        }
        known, unknown = {}, dict(self.unknown)
        for name, value in overrides.items():
            if name in canonical_names:
                known[canonical_names[name]] = value
            elif (name, str(value)) in _PARAM_VALUE_ALIASES:
                known |= _PARAM_VALUE_ALIASES[name, value]
            else:
                unknown[name] = value
        return replace(self, **known, unknown=unknown)

    def samples_one_side(self, round_no: int) -> bool:
        return self.one_side and round_no > round(1 / self.learning_rate)

    def as_notes(self) -> dict[str, Any]:
        """Return the settings as a plain dict to store as model metadata."""
        return asdict(self)

    def not_honoured(self, can_validate: bool) -> dict[str, str]:
        """Return each setting that training will ignore, with the reason."""
        reasons = dict.fromkeys(self.unknown, "the trainer has no such setting")
        if self.growth == "gain":
            reasons["growth"] = (
                "trees grow level by level, which gives other leaves only under max_leaves"
            )
        if self.patience is not None and not can_validate:
            reasons["patience"] = "early stopping needs validation rows of both classes"
        return reasons

    def overlap(self) -> dict[str, str]:
        """Report how many trees can grow concurrently, if more than one, in the same format as `not_honoured`."""
        n_concurrent = min(self.trees_in_flight, self.max_depth + 1, self.rounds)
        return (
            {
                "trees_in_flight": f"up to {n_concurrent} trees grow at once, not one after the other"
            }
            if n_concurrent > 1
            else {}
        )
