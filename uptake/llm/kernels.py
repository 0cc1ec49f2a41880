"""Small numpy and Arrow steps that several operators take inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row weighs besides its text, so that a block of empty texts is bounded too.
_BYTES_PER_ROW = 256


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `block_bytes` of ``text`` plus one more text, which is never cut."""
    parts, room = [], block_bytes
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            parts.append(batch.slice(start, stop - start))
            room -= ends[stop] - ends[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(parts)
                parts, room = [], block_bytes
    if parts:
        yield pa.concat_batches(parts)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls end to end, and where each value starts, followed by their total."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    starts = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def unflatten_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, without a copy of the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(starts, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start, followed by their total."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


class TokenizedTexts(NamedTuple):
    """The words of some texts end to end, as `ids` into `vocabulary`, and how many each text has."""

    ids: np.ndarray
    vocabulary: pa.Array
    lengths: np.ndarray

    def spellings(self) -> list[bytes]:
        return (
            self.vocabulary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def word_hashes(spellings: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Cut texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    numbered = pieces.flatten().dictionary_encode()
    ids = numbered.indices.to_numpy()
    # White space at either end of a text leaves an empty piece.
    is_word = (pc.binary_length(numbered.dictionary).to_numpy() > 0)[ids]
    lengths = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
        ]
    )
    return TokenizedTexts(ids[is_word], numbered.dictionary, lengths)


def extend_hashes(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """The hashes of word sequences after one more word. The constants are those of the SplitMix64 generator."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed += next_words
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed
