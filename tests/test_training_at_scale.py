"""Scalability tests that check training's compute and memory bounds on small synthetic tables."""

import gc
import re
import tracemalloc
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    spark_partition_id,
)

from tests.support import configured
from uptake.operators import encoding, linear
from uptake.operators.encoding import FeatureEncoder
from uptake.trees import binning, boosting, passes
from uptake.trees.boosting import Trainer
from uptake.trees.forest import FeatureBatch, Forest, Node, Tree
from uptake.trees.growth import BinnedTree
from uptake.trees.histograms import Histogram
from uptake.trees.progress import Fit
from uptake.trees.settings import BoostingSettings
from uptake.trees.staging import DEFAULT_NUM_SHARDS

FEATURES = ["signed", "sparse", "empty"]
TRAINER = Trainer(FeatureEncoder(FEATURES, ["b0", "b1"]), "label", "id")
SMALL_SETTINGS = BoostingSettings(rounds=2, max_depth=2)
NUM_ROWS = 600

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id",
        "id % 7 - 3 as signed",
        "if(id % 5 = 0, id % 4, null) as sparse",
        "double('nan') as empty",
        "concat('b', id % 3) as term_brand",
        "int(id % 7 < 2 or id % 11 = 0) as label",
    )


@pytest.fixture(scope="module")
def training_set(table):
    with TRAINER.prepared(table, [Fit(SMALL_SETTINGS)]) as prepared:
        yield prepared


@pytest.fixture(scope="module")
def state(training_set):
    root = BinnedTree.seedling(1, 0.0, training_set.bins[0])
    return passes.ModelState(
        SMALL_SETTINGS, np.ones(len(FEATURES) + 1), 0.0, (), (root,), 0
    )


def replicate_in_single_partition(df, copies):
    return (
        df.coalesce(1)
        .withColumn("copy", explode(sequence(lit(1), lit(copies))))
        .drop("copy")
    )


def measure_peak_memory(func) -> int:
    """Return the peak bytes allocated by Python and NumPy while running `func`, after a warm-up call."""
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("copies", [1, 40])
def test_task_emits_one_sum_per_bin_regardless_of_row_count(
    training_set, state, copies
):
    sums = passes.partial_histograms(
        replicate_in_single_partition(training_set.fit_rows, copies), {0: state}
    ).collect()
    assert sorted(row.feature for row in sums) == [0] * 6 + [1] * 3 + [3] * 3
    assert sum(row.n_rows for row in sums) == NUM_ROWS * copies
    assert sum(row.second for row in sums if row.feature == 3) == NUM_ROWS * copies / 4


def test_trees_are_identical_without_histogram_preallocation(
    spark, training_set, monkeypatch
):
    specs = [Fit(replace(SMALL_SETTINGS, feature_share=0.75, row_share=0.8))]
    expected = training_set.boost(specs)
    monkeypatch.setattr(passes, "MAX_RESERVED_SUMS", 0)
    monkeypatch.setattr(passes, "MAX_BACKLOG", 40)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert training_set.boost(specs) == expected


@pytest.mark.parametrize("depth", [0, 3, 5, 8])
def test_routes_rows_from_feature_major_bin_matrix(state, depth):
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_split = nodes < 2**depth - 1
    tree = state.growing[0]._replace(
        depth=depth,
        feature=np.log2(nodes + 1).astype(np.intp),
        first_right=np.where(is_split, 1, np.iinfo(np.int16).max).astype(np.int16),
        brand_set=np.zeros_like(nodes),
        left=np.where(is_split, 2 * nodes + 1, nodes),
    )
    rows = np.arange(2**depth)
    bin_matrix = np.array(
        [*(rows >> bit & 1 for bit in reversed(range(depth))), 0 * rows], np.int16
    )
    assert list(tree.route(bin_matrix)) == list(nodes[~is_split])


def test_rows_shared_by_multiple_models_are_stored_once(table):
    specs = [
        Fit(replace(SMALL_SETTINGS, max_bins=2)),
        Fit(replace(SMALL_SETTINGS, max_depth=1)),
        Fit(SMALL_SETTINGS, rows=col("signed") > 0),
    ]
    with TRAINER.prepared(table, specs) as prepared:
        assert prepared.fit_rows.count() == NUM_ROWS
        assert prepared.boost(specs)[:1] == TRAINER.train_together(table, specs[:1])


@pytest.mark.parametrize("copies", [1, 10])
def test_validation_shuffle_row_count_is_independent_of_margin_cardinality(
    training_set, state, copies
):
    uses = expr("array(named_struct('model', 0, 'margin', rand(1)))")
    df = replicate_in_single_partition(training_set.fit_rows, copies).withColumn(
        "uses", uses
    )
    finished_state = state._replace(recent=state.growing, growing=(), to_validate=1)
    assert (
        passes.compute_validation_margin_chunks(df, {0: finished_state}).count()
        == DEFAULT_NUM_SHARDS
    )


def test_sparse_rows_keep_only_nonzero_values_and_brand(spark):
    df = spark.sql(
        """SELECT * FROM VALUES (array(0d, -2d, null, double('nan'), double('inf')), 'a'),
        (array(-0d, 0d, null, null, null), 'b') AS rows(values, brand)"""
    )
    sparse_rows = binning.to_sparse_rows(df, ["a", "b"]).collect()
    assert sorted(map(tuple, sparse_rows)) == [([1, 4, 5], [-2, np.inf, 0]), ([5], [1])]


def test_gradient_counts_are_preaggregated_per_task(training_set, state):
    counts = passes.gradient_counts(
        replicate_in_single_partition(training_set.fit_rows, 40), {0: state}
    ).collect()
    assert counts == [(0, 0.5, 40 * NUM_ROWS)]


def test_logistic_regression_limits_values_per_task(table, monkeypatch):
    partition_sizes = []
    original_fit = linear.LogisticRegression.fit

    def spy_fit(model, vectors_df):
        partition_sizes.extend(
            size
            for _, size in vectors_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(model, vectors_df)

    monkeypatch.setattr(linear.LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(linear, "VALUES_PER_TASK", 50 * len(FEATURES))
    linear.fit_logistic_regression(table, FEATURES, "label", 0.005)
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) <= 50


def test_routed_batch_is_freed_without_garbage_collection():
    tree = Tree(
        1,
        (
            Node(0.0, 2, "signed", 1.0, left_no=1, right_no=2),
            Node(-1.0, 1),
            Node(1.0, 1),
        ),
    )
    batch = FeatureBatch(
        {"signed": np.array([0.0, 2.0]), "brand": np.zeros(2, np.intp)}, ["b0"]
    )
    batch_ref = weakref.ref(batch)
    gc.disable()
    try:
        assert list(tree.leaves(batch)) == [1, 2]
        del batch
        assert batch_ref() is None
    finally:
        gc.enable()


def test_udf_input_packs_four_slots_per_word_and_has_no_structs(
    training_set, state, capsys
):
    assert training_set.fit_rows.agg(F.max(F.size("slots"))).first()[0] == 1
    passes.partial_histograms(training_set.fit_rows, {0: state}).explain()
    assert (
        "struct"
        not in re.search(r"ArrowEvalPython \[sums.*", capsys.readouterr().out).group()
    )


@pytest.mark.parametrize("edges", [10, 2**16 - 3, 2**16 - 2])
def test_slot_packing_round_trips_regardless_of_bin_count(edges):
    slot_layout = binning.Bins(["amount"], [np.arange(1.0, edges + 1)], ["b0"]).slots
    rows = [[0], [edges + 1, 0], [4, 3, 2, 0], [edges + 1, 5, 4, 3, 0]]
    packed = slot_layout.packed(np.concatenate(rows), np.array(list(map(len, rows))))
    for row, words in zip(rows, packed, strict=True):
        slots = slot_layout.unpacked(words.values.to_numpy()).T.ravel().tolist()
        assert slots == [edges + 2] * (len(slots) - len(row)) + row


def test_small_segment_does_not_materialize_slots_of_other_segments(state):
    num_rows = 20_000
    scalar_column = pa.array(np.arange(num_rows))
    list_column = pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * 5, np.arange(num_rows * 5)
    )
    batch = passes._ColumnBatch(
        scalar_column, scalar_column, list_column, list_column, list_column
    )
    assert (
        measure_peak_memory(
            lambda: passes._ModelRows(batch, np.array([3, 7]), np.zeros(2), state)
        )
        < num_rows
    )


def test_histogram_accumulates_large_batch_in_chunks(state):
    num_rows, words_per_row = 10_000, 10
    histogram = Histogram(state.growing[0], [True] * 4, passes.MAX_RESERVED_SUMS)
    nodes = np.zeros(num_rows, np.intp)
    derivatives = np.arange(num_rows) + 1j
    lengths = np.full(num_rows, words_per_row)
    slots = np.repeat(np.arange(num_rows) % 3, words_per_row)[None]
    assert (
        measure_peak_memory(lambda: histogram.add(nodes, derivatives, slots, lengths))
        < words_per_row * derivatives.nbytes / 2
    )
    expected = [2 * words_per_row * sum(range(slot, num_rows, 3)) for slot in range(3)]
    assert histogram.entries(0, 0).field("first").to_pylist() == expected


def test_histogram_accumulation_skips_unsampled_features(training_set, state):
    models = {0: state._replace(may_use=np.array([False, True, True, True]))}
    (batch,) = (
        training_set.fit_rows.select(passes._flatten_columns())
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    ((_, _, rows),) = passes._group_rows_by_model(batch.columns, models)
    (histogram,) = passes._allocate_histograms(models, passes.MAX_RESERVED_SUMS)[0]
    passes._accumulate_histograms(models[0], rows, [histogram])
    assert set(training_set.bins[0].slots.features[histogram._reserved != 0]) == {1, 3}


def test_feature_wise_and_row_wise_aggregation_produce_identical_deep_trees(
    spark, training_set, monkeypatch
):
    specs = [
        Fit(
            replace(
                SMALL_SETTINGS,
                max_depth=7,
                min_child_weight=0.5,
                feature_share=0.75,
                row_share=0.9,
            )
        )
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        feature_wise_result = training_set.boost(specs)
    monkeypatch.setattr(passes, "MAX_RESERVED_SUMS", 0)
    assert training_set.boost(specs) == feature_wise_result


def test_initial_margins_need_no_extra_python_round_trip(
    table, training_set, monkeypatch, capsys
):
    stored_dfs, original_stored = [], boosting.stored
    monkeypatch.setattr(
        boosting, "stored", lambda df: stored_dfs.append(df) or original_stored(df)
    )
    id_split_tree = Tree(
        1,
        (Node(0.0, 2, "id", 100.0, left_no=1, right_no=2), Node(-1.0, 1), Node(2.0, 1)),
    )
    with TRAINER.prepared(
        table,
        [Fit(SMALL_SETTINGS), Fit(SMALL_SETTINGS, start=Forest((id_split_tree,)))],
    ) as warm_start_set:
        margin_counts_df = (
            warm_start_set.fit_rows.select(inline("uses"))
            .groupBy("model", "margin")
            .count()
        )
        assert sorted(margin_counts_df.collect()) == [
            (0, 0, NUM_ROWS),
            (1, -1, 100),
            (1, 2, NUM_ROWS - 100),
        ]
        assert (
            warm_start_set.fit_rows.drop("uses")
            .exceptAll(training_set.fit_rows.drop("uses"))
            .isEmpty()
        )
    stored_dfs[0].explain()
    assert re.findall("MapInArrow|ArrowEvalPython", capsys.readouterr().out) == [
        "MapInArrow"
    ]


def test_encoder_fit_and_sparse_conversion_do_not_copy_zero_or_missing_values(
    spark, table, monkeypatch
):
    num_rows, num_features = 2000, 200
    matrix = np.zeros((num_rows, num_features))
    matrix[:, 0], matrix[0, 1], matrix[1, 1] = 3, -2, np.nan
    flat = pa.array(matrix.ravel(), mask=np.arange(matrix.size) % num_features == 2)
    values = pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_features, flat
    )
    batches = [pa.record_batch({"values": values, "brand": ["a"] * num_rows})]
    batch_funcs = []
    for module in (encoding, binning):
        monkeypatch.setattr(
            module,
            "map_batches",
            lambda _, func, schema: batch_funcs.append(func)
            or spark.createDataFrame([], schema),
        )
    encoding.find_low_cardinality_features(table, ["signed"] * num_features, 10)
    binning.to_sparse_rows(spark.sql("SELECT array(0d) AS values, 'a' AS brand"), ["a"])

    find_distinct_values, to_sparse = batch_funcs
    assert next(find_distinct_values(batches))["seen"][0].as_py()[:3] == [
        [3],
        [-2, 0],
        [0],
    ]
    assert next(to_sparse(batches))["features"][:2].to_pylist() == [
        [0, 1, num_features],
        [0, num_features],
    ]
    assert (
        measure_peak_memory(lambda: [list(func(batches)) for func in batch_funcs])
        < matrix.nbytes / 4
    )


@pytest.mark.parametrize("validated", [0, 100])
def test_validation_scan_runs_only_when_validation_rows_exist(
    table, monkeypatch, capsys, validated
):
    original_stored = boosting.stored
    monkeypatch.setattr(
        boosting, "stored", lambda df: df.explain() or original_stored(df)
    )
    with TRAINER.prepared(
        table, [Fit(SMALL_SETTINGS, validation=col("id") < validated)]
    ) as prepared:
        assert (prepared.fit_rows.count(), prepared.validation_rows.count()) == (
            NUM_ROWS - validated,
            validated,
        )
    assert capsys.readouterr().out.count("FileScan parquet") == (2 if validated else 1)
