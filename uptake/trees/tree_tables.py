"""Serialize forests as tables with one row per tree, readable by any engine without the training code."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
)

from uptake.sources.tables import collect_bounded, create_local_table
from uptake.trees.forest import Forest, Node, Tree

TREE_SCHEMA = """
    round_no int,
    nodes array<struct<
        node_no: int, feature: string, threshold: double, left_brands: array<string>,
        left_no: int, right_no: int, node_value: double, gain: double, cover: bigint>>"""

# Every scoring task holds the whole model in memory, so size limits are enforced at load time.
MAX_TREES = 20_000
MAX_NODES = 5_000_000


def forest_to_dataframe(spark: SparkSession, forest: Forest) -> DataFrame:
    """Convert a forest to a DataFrame with schema `TREE_SCHEMA`."""

    def serialize_node(node_no: int, node: Node) -> dict:
        return node._asdict() | {
            "node_no": node_no,
            "left_brands": sorted(node.left_brands),
        }

    rows = [
        (tree.round_no, [serialize_node(*item) for item in enumerate(tree.nodes)])
        for tree in forest.trees
    ]
    return create_local_table(spark, rows, TREE_SCHEMA)


def read_forest(trees_df: DataFrame) -> Forest:
    """Load a forest from a table containing a single model's trees."""
    return _forest(_collect_trees(trees_df.select("round_no", "nodes")))


def read_forests(trees_df: DataFrame) -> dict[str, Forest]:
    """Load one forest per ``model_name`` from a table containing multiple models."""
    rows = _collect_trees(trees_df.select("model_name", "round_no", "nodes"))
    model_names = sorted({row.model_name for row in rows})
    return {
        name: _forest(row for row in rows if row.model_name == name)
        for name in model_names
    }


def _collect_trees(trees_df: DataFrame) -> list[Row]:
    if (trees_df.agg(F.sum(size("nodes"))).first()[0] or 0) > MAX_NODES:
        raise ValueError(f"expected at most {MAX_NODES} tree nodes")
    return collect_bounded(trees_df, MAX_TREES, "trees")


def _forest(rows: Iterable[Row]) -> Forest:
    def deserialize_node(node_row: Row) -> Node:
        fields = node_row.asDict()
        del fields["node_no"]
        return Node(**fields | {"left_brands": frozenset(fields["left_brands"])})

    trees = [
        Tree(row.round_no, tuple(map(deserialize_node, row.nodes))) for row in rows
    ]
    return Forest(tuple(sorted(trees, key=lambda tree: tree.round_no)))


def explode_tree_nodes(
    trees_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each tree into one row per node."""
    return trees_df.select(*group_cols, "round_no", inline("nodes"))


def group_nodes_into_trees(nodes_df: DataFrame) -> DataFrame:
    """Group a single model's nodes into one row per tree. Inverse of `explode_tree_nodes`."""
    node_struct = struct("node_no", *nodes_df.drop("round_no", "node_no").columns)
    return nodes_df.groupBy("round_no").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )


def compute_split_importance(
    trees_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the split count, mean and total gain, gain share and gain rank of each feature used in a split."""
    splits_df = explode_tree_nodes(trees_df, group_cols).filter(col("left_no") >= 0)
    feature_stats_df = splits_df.groupBy(*group_cols, "feature").agg(
        count("*").alias("split_count"),
        avg("gain").alias("mean_gain"),
        F.sum("gain").alias("total_gain"),
    )
    # Each window partition holds only one row per feature of a single model.
    model_window = Window.partitionBy(*group_cols)
    return feature_stats_df.select(
        "*",
        try_divide("total_gain", F.sum("total_gain").over(model_window)).alias(
            "gain_share"
        ),
        row_number()
        .over(model_window.orderBy(desc("total_gain"), "feature"))
        .alias("gain_rank"),
    )


def compute_all_feature_importances(
    spark: SparkSession, forest: Forest, features: Sequence[str]
) -> DataFrame:
    """Compute the split count, mean gain and total gain for all `features`, including those no tree uses."""
    features_df = create_local_table(
        spark, [(feature,) for feature in features], "feature string"
    )
    importance_df = compute_split_importance(forest_to_dataframe(spark, forest)).select(
        "feature", "split_count", "mean_gain", "total_gain"
    )
    return features_df.join(importance_df, "feature", "left").fillna(
        0, ["split_count", "total_gain"]
    )
