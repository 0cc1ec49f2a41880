"""Encode texts to token ids and decode them with a byte-level BPE vocabulary.

`pretokenizer` splits each batch of texts into pieces. BPE merges run only on the distinct pieces, with caching, and
vectorized operations map the resulting ids back to the texts. No shuffle is required.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from uptake.functions.arrays import to_list_column
from uptake.llm.documents import doc_id
from uptake.llm.kernels import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    iter_text_blocks,
)
from uptake.llm.pretokenizer import find_piece_offsets
from uptake.llm.text import sanitized_text
from uptake.operators.batches import map_batches

_MAX_TOKENS = 2**20
_BLOCK_BYTES = 2 * 2**20
_PIECE_CACHE_SIZE = 2**18
_MAX_CACHED_PIECE_LENGTH = 64

_OUTPUT_TYPES = {
    "n_tokens": "bigint",
    "ids": "array<int>",
    "offsets": "array<int>",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


class Vocabulary:
    """A mapping from tokens to BPE ranks. The rank is also the token id, and lower ranks are merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        ids = set(ranks.values())
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= _MAX_TOKENS:
            raise ValueError(
                f"ranks must differ and lie between 0 and {_MAX_TOKENS - 1}"
            )
        self.ranks = dict(ranks)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64-encoded token and its rank per line. Executors do not need access to it."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_starts = flatten_bytes(texts)
        piece_starts = find_piece_offsets(data, text_starts)
        pieces = unflatten_bytes(data, piece_starts).dictionary_encode()
        encoded_pieces = [
            (
                self._merge_cached
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._merge
            )(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(encoded_pieces, pa.list_(pa.int32())).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_starts, text_starts)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, token_starts = flatten_bytes(self._spelled_out(ids))
        return unflatten_bytes(
            data, token_starts[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the starting byte offset of each token within its text."""
        _, token_starts = flatten_bytes(self._spelled_out(ids))
        lengths = ids.value_lengths().to_numpy()
        text_starts = np.repeat(token_starts[lengths_to_offsets(lengths)[:-1]], lengths)
        return to_list_column(
            (token_starts[:-1] - text_starts).astype(np.int32), lengths
        )

    def _spelled_out(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        return tokens

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _merge_cached(self) -> Callable[[bytes], tuple[int, ...]]:
        return lru_cache(_PIECE_CACHE_SIZE)(self._merge)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Apply BPE merges, lowest rank first and leftmost on ties. A heap keeps this efficient for long pieces."""
        get_rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return (get_rank(piece),)
        # Doubly linked list: the segment starting at byte i ends at ends[i], and its predecessor starts at prev[i].
        ends = list(range(1, size + 1))
        prev = list(range(-1, size))
        ranks = (get_rank(piece[i : i + 2]) for i in range(size - 1))
        heap = [
            (rank, i, i + 1, i + 2) for i, rank in enumerate(ranks) if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev[end] = end, 0, start
            if start > 0 and (rank := get_rank(piece[prev[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(
            get_rank(piece[start:end]) for start, end in enumerate(ends) if end
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("n_tokens", "ids", "offsets"),
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` with the requested `outputs`.

    Available outputs are ``n_tokens``, ``ids``, ``offsets`` (token start positions in bytes), and two checksums:
    ``ids_sha256`` over the ids as little-endian 32-bit integers, and ``decoded_sha256`` over the decoded bytes.

    Null and empty texts have no tokens. Texts are never truncated, and special token strings are encoded as ordinary
    text. Rank ties merge the leftmost pair first. Duplicate rows get identical results, other columns are ignored, and
    empty input produces empty output.
    """
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)]
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids = broadcast_vocab.value.encode(block["text"])
            columns = {
                name: _build_output_column(name, ids, broadcast_vocab.value)
                for name in outputs
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **columns})

    return map_batches(
        docs.select(doc_id(), sanitized_text().alias("text")), encode_batches, schema
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``ids``. A null array gives empty bytes; unknown ids raise."""
    broadcast_vocab = encoded_docs.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = broadcast_vocab.value.decode(batch["ids"]).cast(pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return map_batches(
        encoded_docs.select(doc_id(), ids),
        decode_batches,
        "doc_id bigint, decoded binary",
    )


def _build_output_column(
    name: str, ids: pa.ListArray, vocabulary: Vocabulary
) -> pa.Array:
    match name:
        case "n_tokens":
            return ids.value_lengths().cast(pa.int64())
        case "offsets":
            return vocabulary.offsets(ids)
        case "ids_sha256":
            values = ids.flatten().to_numpy().astype("<u4")
            return _compute_checksums(
                values.view(np.uint8),
                lengths_to_offsets(ids.value_lengths().to_numpy()) * values.itemsize,
            )
        case "decoded_sha256":
            return _compute_checksums(*flatten_bytes(vocabulary.decode(ids)))
        case _:
            return ids


def _compute_checksums(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(data[start:end]).hexdigest()
            for start, end in pairwise(offsets.tolist())
        ]
    )
