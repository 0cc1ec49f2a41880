"""Find the best split for every active node across multiple trees in a single Spark query."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from uptake.functions.sql import double_array_literal_sql
from uptake.trees.settings import BoostingSettings

_MIN_GAIN = 1e-6

# Histograms are sparse and omit the zero-value bin, so cumulative sums run from the outermost bin towards zero.
# Every row has a brand, so the brand bins sum to the node totals. Brands are sorted by mean gradient (Fisher, 1958).
# Training runs this hundreds of times; a single SQL statement avoids re-analysing the plan after each transformation.
_BEST_SPLITS_SQL = """
    WITH histograms AS (
        SELECT model, tree, node, feature, bin, sum(first) AS first, sum(second) AS second, sum(n_rows) AS n_rows
        FROM {{sums}}
        GROUP BY model, tree, node, feature, bin
    ),
    positions AS (
        SELECT *, if({is_brand}, first / (second + {brand_l2}), bin) AS position,
            {l2} + if({is_brand}, {brand_l2}, 0) AS penalty
        FROM histograms
    ),
    sides AS (
        SELECT *,
            sum(if({is_brand}, first, 0)) OVER whole AS all_first,
            sum(if({is_brand}, second, 0)) OVER whole AS all_second,
            sum(first) OVER inwards AS side_first,
            sum(second) OVER inwards AS side_second
        FROM positions
        WINDOW
            whole AS (PARTITION BY node, tree, model),
            inwards AS (
                PARTITION BY feature, node, tree, model, position < 0
                ORDER BY -abs(position), bin ROWS UNBOUNDED PRECEDING
            )
    ),
    gains AS (
        SELECT *, CASE
            WHEN least(side_second, all_second - side_second) < {min_child_weight} THEN 0
            WHEN {is_brand} AND NOT {is_allowed} THEN 0
            ELSE (
                side_first * side_first / (side_second + penalty)
                + (all_first - side_first) * (all_first - side_first) / (all_second - side_second + penalty)
                - all_first * all_first / (all_second + {l2})
            ) / 2
        END AS gain
        FROM sides
    ),
    nodes AS (
        SELECT model, tree, node, max(all_first) AS first, max(all_second) AS second,
            sum(if({is_brand}, n_rows, 0)) AS n_rows,
            max_by((gain, feature, bin, position, side_first, side_second), (gain, -feature, -position, -bin)) AS best,
            collect_list(if({is_brand}, (position, bin), NULL)) AS brands
        FROM gains
        WHERE {is_brand} OR gain > 0
        GROUP BY model, tree, node
    )
    SELECT model, tree, node, first, second, n_rows, if(best.gain >= {min_gain}, best, NULL) AS split,
        filter(brands, brand -> best.{is_brand}
            AND (brand.position < 0) = (best.position < 0)
            AND (-abs(brand.position), brand.bin) <= (-abs(best.position), best.bin)
        ).bin AS side_brands
    FROM nodes
"""


def find_best_splits(
    histograms_df: DataFrame,
    settings: Sequence[BoostingSettings],
    feature_masks: Sequence[Sequence[Sequence[bool]]],
    brand: int,
) -> DataFrame:
    """Return each visited node's gradient sum (``first``), Hessian sum (``second``), ``n_rows`` and best ``split``.

    `histograms_df` holds partial sums of the gradient, Hessian and ``n_rows``, with any number of rows per ``model``,
    ``tree``, ``node``, ``feature`` and ``bin``. It covers the brand feature and the features enabled in
    `feature_masks`. `settings` is indexed by model, and `feature_masks` by model, tree and feature. `brand` is the
    index of the brand feature.

    A split describes one child of the node: the bins from ``bin`` away from zero for a numeric feature, or the bins
    in ``side_brands`` for the brand feature. It is null if no split reduces the loss. Ties are broken by the lowest
    feature index.
    """
    hyperparam_exprs = {
        name: f"{double_array_literal_sql(getattr(model_settings, name) for model_settings in settings)}[model]"
        for name in ("l2", "brand_l2", "min_child_weight")
    }
    bitmasks = [
        [
            np.packbits(tree_mask, bitorder="little").tolist()
            for tree_mask in model_masks
        ]
        for model_masks in feature_masks
    ]
    bitmask_expr = (
        f"from_json('{json.dumps(bitmasks)}', 'array<array<array<int>>>')[model][tree]"
    )
    is_allowed = f"getbit({bitmask_expr}[shiftright(feature, 3)], feature & 7) = 1"
    predicates = {"is_brand": f"feature = {brand}", "is_allowed": is_allowed}
    return histograms_df.sparkSession.sql(
        _BEST_SPLITS_SQL.format(min_gain=_MIN_GAIN, **predicates, **hyperparam_exprs),
        sums=histograms_df,
    )
