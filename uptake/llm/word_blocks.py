"""Dictionary-encoded word blocks, and exact corpus-wide counts of each block's n-grams.

One Spark row per n-gram would be several times the size of the text. Instead, each block pre-aggregates its n-grams
and emits them as sorted runs of 64-bit keys, one row per key range. Each group merges one key range from a bounded
number of blocks, and the totals propagate back along the same path. If there are too many blocks for one group, the
partial sums are merged in further stages (tree aggregation). This keeps rows large and groups about the size of a
block regardless of corpus size, and a hot key that appears in every document causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from uptake.functions.arrays import run_starts
from uptake.llm.kernels import split_words, iter_text_blocks, word_hashes
from uptake.llm.text import sanitized_text
from uptake.operators.batches import map_batches
from uptake.sources.storage import truncate_lineage

_RUN_SCHEMA = "sender bigint, key_range bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, key_range bigint, totals binary"


class BlockSettings(NamedTuple):
    """Each block holds about `block_bytes` of text, and each group merges about ``2 ** fan_out_bits`` runs."""

    block_bytes: int = 8 * 2**20
    fan_out_bits: int = 8


class Block(NamedTuple):
    """A batch of documents: their tags, their word counts, and their words encoded as `ids` into `word_hashes`."""

    tags: pa.StructArray
    lengths: np.ndarray
    ids: np.ndarray
    word_hashes: np.ndarray
    # Set by `with_corpus_counts`.
    corpus_counts: np.ndarray | None = None


class KeyCounts(NamedTuple):
    """Unsigned 64-bit `keys` in ascending order, with a count for each."""

    keys: np.ndarray
    counts: np.ndarray


def build_word_blocks(
    docs: DataFrame, tag: Column, blocking: BlockSettings
) -> DataFrame:
    """Materialize blocks of ASCII-lowercased words, with the struct `tag` for each text. Texts never span blocks."""
    texts = docs.select(tag.alias("tag"), sanitized_text().alias("text"))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_blocks(batches, blocking.block_bytes):
            words = split_words(pc.ascii_lower(rows["text"]))
            yield pa.record_batch(
                {
                    "tags": pa.ListArray.from_arrays([0, len(rows)], rows["tag"]),
                    "lengths": [_compress_integers(words.lengths)],
                    "ids": [_compress_integers(words.ids)],
                    "spellings": [zstandard.compress(b" ".join(words.spellings()))],
                }
            )

    tags_type = texts.schema["tag"].dataType.simpleString()
    blocks = map_batches(
        texts,
        encode_words,
        f"tags array<{tags_type}>, lengths binary, ids binary, spellings binary",
    )
    return truncate_lineage(blocks.withColumn("sender", monotonically_increasing_id()))


def map_blocks(
    blocks: DataFrame, function: Callable[[Block], Mapping], schema: str
) -> DataFrame:
    """Apply `function` to each block and return its output columns as a DataFrame."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _read_blocks(batches):
            yield pa.record_batch(function(block))

    return map_batches(blocks, apply, schema)


def with_corpus_counts(
    blocks: DataFrame,
    tallies: Sequence[Callable[[Block], KeyCounts]],
    blocking: BlockSettings,
) -> DataFrame:
    """Attach to each block the corpus-wide counts of its keys, concatenated in the order of `tallies`.

    The tallies are aggregated sequentially, so only one of them uses shuffle space at a time.
    """
    total_columns = [f"totals_{i}" for i in range(len(tallies))]
    counted = blocks
    for name, tally in zip(total_columns, tallies, strict=True):
        responses = checkpoint_and_release_shuffles(
            _compute_totals_by_sender(blocks, tally, blocking)
        )
        counted = counted.join(responses.toDF("sender", name), "sender", "left")
    return counted.withColumn(
        "totals", flatten(array_compact(array(*total_columns)))
    ).drop(*total_columns)


def with_further_counts(
    counted: DataFrame, tally: Callable[[Block], KeyCounts], blocking: BlockSettings
) -> DataFrame:
    """Append the corpus-wide counts of another `tally`, which may depend on the counts from `with_corpus_counts`.

    The new counts are not materialized. Within one query, the aggregation and the join share one shuffle of the blocks.
    """
    responses = _compute_totals_by_sender(counted, tally, blocking).toDF(
        "sender", "further"
    )
    totals = flatten(array_compact(array("totals", "further")))
    return (
        counted.join(responses, "sender", "left")
        .withColumn("totals", totals)
        .drop("further")
    )


def corpus_totals(
    blocks: DataFrame, tally: Callable[[Block], KeyCounts], blocking: BlockSettings
) -> tuple[int, int]:
    """Return the number of distinct keys with a positive count across all blocks, and the sum of the counts."""

    def summarize_range(runs: pa.Table) -> pa.Table:
        counts = _merge_runs(runs)[0].counts
        return pa.table({"keys": [np.count_nonzero(counts)], "counts": [counts.sum()]})

    range_totals = _build_merge_stages(blocks, tally, blocking)[-1].applyInArrow(
        summarize_range, "keys bigint, counts bigint"
    )
    num_keys, total_count = range_totals.agg(F.sum("keys"), F.sum("counts")).first()
    return num_keys or 0, total_count or 0


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Call `truncate_lineage`, then free the shuffle files behind `df` without waiting for Spark's own cleanup."""
    checkpointed = truncate_lineage(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _compute_totals_by_sender(
    blocks: DataFrame, tally: Callable[[Block], KeyCounts], blocking: BlockSettings
) -> DataFrame:
    """Return the corpus-wide ``totals``, in key order, for each ``sender`` with at least one key."""

    def compute_totals(runs: pa.Table) -> pa.Table:
        merged, key_indices = _merge_runs(runs)
        return _build_responses(runs, key_indices, merged.counts)

    def propagate_totals(runs: pa.Table, response: pa.Table) -> pa.Table:
        return _build_responses(
            runs, _merge_runs(runs)[1], _decompress_and_concat(response["totals"][0])
        )

    def group_by_sender(range_responses: DataFrame) -> DataFrame:
        ordered_totals = sort_array(collect_list(struct("key_range", "totals")))[
            "totals"
        ]
        wider_range = shiftright("key_range", blocking.fan_out_bits).alias(
            "wider_range"
        )
        return range_responses.groupBy("sender", wider_range).agg(
            ordered_totals.alias("totals")
        )

    *partial_stages, final_stage = _build_merge_stages(blocks, tally, blocking)
    responses = group_by_sender(
        final_stage.applyInArrow(compute_totals, _RESPONSE_SCHEMA)
    )
    for stage in reversed(partial_stages):
        responses = group_by_sender(
            stage.cogroup(responses.groupBy("sender", "wider_range")).applyInArrow(
                propagate_totals, _RESPONSE_SCHEMA
            )
        )
    return responses.select("sender", "totals")


def _build_merge_stages(
    blocks: DataFrame, tally: Callable[[Block], KeyCounts], blocking: BlockSettings
) -> list[GroupedData]:
    """Return the grouped runs of each merge stage. In the final stage, all counts of a key are in the same group."""
    fan_out_bits = blocking.fan_out_bits

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender, block in _read_blocks(batches):
            yield from _partition_into_runs(
                sender, tally(block), fan_out_bits
            ).to_batches()

    def make_combiner(range_bits: int) -> Callable[[pa.Table], pa.Table]:
        return lambda runs: _partition_into_runs(
            runs["team"][0].as_py(), _merge_runs(runs)[0], range_bits
        )

    stages, runs, num_senders = (
        [],
        map_batches(blocks, emit_runs, _RUN_SCHEMA),
        blocks.count(),
    )
    while (num_senders := -(-num_senders // 2**fan_out_bits)) > 1:
        stages.append(
            runs.withColumn("team", pmod(xxhash64("sender"), lit(num_senders))).groupBy(
                "team", "key_range"
            )
        )
        runs = stages[-1].applyInArrow(
            make_combiner(fan_out_bits * (len(stages) + 1)), _RUN_SCHEMA
        )
    return [*stages, runs.groupBy("key_range")]


def _partition_into_runs(sender: int, tally: KeyCounts, range_bits: int) -> pa.Table:
    """Range-partition `tally` by the top `range_bits` bits of its keys. Keys are delta-encoded within each run."""
    ranges = (tally.keys >> np.uint64(64 - range_bits)).astype(np.int64)
    starts = run_starts(ranges)
    parts = [slice(start, stop) for start, stop in pairwise([*starts, len(ranges)])]
    deltas = [
        _compress_integers(np.diff(tally.keys[part], prepend=np.uint64(0)))
        for part in parts
    ]
    counts = [_compress_integers(tally.counts[part]) for part in parts]
    columns = [
        np.full(len(parts), sender),
        ranges[starts],
        pa.array(deltas, pa.binary()),
        pa.array(counts, pa.binary()),
    ]
    return pa.table(columns, names=["sender", "key_range", "keys", "counts"])


def _merge_runs(runs: pa.Table) -> tuple[KeyCounts, list[np.ndarray]]:
    """Sum the runs by key. Return the merged counts and, for each run, the indices of its keys in the result."""
    keys = [np.cumsum(_numbers(deltas).view(np.uint64)) for deltas in runs["keys"]]
    unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.zeros(len(unique_keys), np.int64)
    np.add.at(
        counts,
        key_indices,
        np.concatenate([_numbers(run_counts) for run_counts in runs["counts"]]),
    )
    return KeyCounts(unique_keys, counts), np.split(
        key_indices,
        np.cumsum([len(run_keys) for run_keys in keys[:-1]], dtype=np.int64),
    )


def _build_responses(
    runs: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray
) -> pa.Table:
    run_totals = [_compress_integers(totals[indices]) for indices in key_indices]
    return pa.table(
        {"sender": runs["sender"], "key_range": runs["key_range"], "totals": run_totals}
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for row in batch.to_struct_array():
            counts = (
                _decompress_and_concat(row["totals"])
                if "totals" in batch.schema.names
                else None
            )
            ids = _numbers(row["ids"]).astype(np.int32)
            hashes = word_hashes(
                zstandard.decompress(row["spellings"].as_buffer()).split(b" ")
            )
            yield row["sender"].as_py(), Block(
                row["tags"].values, _numbers(row["lengths"]), ids, hashes, counts
            )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, splitting them into byte planes first so that small values compress well."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes), level=1)


def _numbers(value: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.stack(list(planes), axis=1).view("<i8").ravel()


def _decompress_and_concat(values: pa.ListScalar) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(_numbers, values.values or [])])
