"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that occur in a language's training sample. The
sample's suffix automaton finds them with one transition per byte. Encoding a phrase costs about log2(sample length)
bits, so the phrase count estimates the cross entropy. The predicted language is the one that needs the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from uptake.llm.documents import doc_id
from uptake.llm.kernels import flatten_bytes, lengths_to_segment_ids, iter_text_blocks
from uptake.llm.samples import is_sample_candidate
from uptake.llm.text import sanitized_text
from uptake.operators.batches import apply_to_groups, map_batches
from uptake.operators.ordering import get_top_rows
from uptake.sources.tables import collect_bounded

UNDETERMINED = "und"

# Each segment of this many bytes starts a new phrase in every language, so segments can be parsed in parallel.
SEGMENT_BYTES = 512

_MAX_LANGUAGES = 1024
_EXCERPT_CHARS = 8192
_PASSAGE_BYTES = 256
_BLOCK_BYTES = 4 * 2**20
# This byte never occurs in UTF-8, so it can safely pad a text's last segment.
_PADDING = 0xFF
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training samples. With many languages, `total_bytes` is split evenly among them.

    Samples consist of passages selected by hash from anywhere in the sampled documents.
    """

    documents_per_language: int = 512
    bytes_per_language: int = 2**16
    total_bytes: int = 2**19


@dataclass
class SuffixAutomaton:
    """An automaton that accepts the substrings of a sample.

    Each row of `arcs` is a (state, byte, next state) transition. State 0 is the start state.
    """

    sample_bytes: int
    arcs: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton online (Blumer et al., 1985), with under two states and three transitions per byte."""
        arcs, links, depths, last = [{}], [-1], [0], 0

        def add_state(state_arcs: dict[int, int], link: int, depth: int) -> int:
            arcs.append(state_arcs)
            links.append(link)
            depths.append(depth)
            return len(arcs) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and byte not in arcs[state]:
                arcs[state][byte] = last
                state = links[state]
            if state < 0:
                continue
            links[last] = target = arcs[state][byte]
            if depths[target] > depths[state] + 1:
                links[last] = links[target] = clone = add_state(
                    dict(arcs[target]), links[target], depths[state] + 1
                )
                while state >= 0 and arcs[state][byte] == target:
                    arcs[state][byte] = clone
                    state = links[state]
        arc_rows = [
            (state, byte, target)
            for state, state_arcs in enumerate(arcs)
            for byte, target in state_arcs.items()
        ]
        return cls(len(sample), np.array(arc_rows, np.int32).reshape(-1, 3))

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte-to-column mapping and a flat transition table from state offset plus column to next state offset.

        A missing transition ends the phrase. Its entry is the bitwise complement of the start state's transition.
        """
        states, symbols, targets = self.arcs.T
        alphabet = np.unique(symbols)
        width = len(alphabet) + 2
        columns = np.zeros(256, np.int32)
        columns[np.append(alphabet, _PADDING)] = np.arange(1, width)
        table = np.zeros((targets.max(initial=0) + 1, width), np.int32)
        table[states, columns[symbols]] = targets * width
        table[0] = ~table[0]
        table = np.where(table > 0, table, table[0])
        table[:, -1] = 0
        return columns, table.ravel()

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of `segments`. A byte not in the sample counts as a phrase."""
        columns, table = self._steps
        offsets, counts = np.zeros((2, segments.shape[1]), np.int32)
        for symbols in segments:
            offsets = table.take(offsets + columns.take(symbols))
            sign_mask = offsets >> 31
            offsets ^= sign_mask
            counts -= sign_mask
        return counts

    @property
    def bits_per_phrase(self) -> float:
        """The bits needed to encode a phrase as either a position in the sample or a literal byte."""
        return float(np.log2(self.sample_bytes + 256))


def fit_language_models(
    labelled_docs: DataFrame, limits: SampleLimits = SampleLimits()
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton per ``lang`` from passages of documents hash-sampled from all of `labelled_docs`.

    Rows with no language or no letters are ignored. Passages are deduplicated.
    """
    text, sample_hash = col("text"), col("draw")
    valid_docs = (
        labelled_docs.select(
            doc_id(),
            col("lang").cast("string").alias("lang"),
            sanitized_text().alias("text"),
        )
        .where(isnotnull("lang") & text.rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("doc_id", text))
    )
    by_language = valid_docs.groupBy("lang").agg(approx_count_distinct(sample_hash))
    doc_counts = dict(collect_bounded(by_language, _MAX_LANGUAGES, "languages"))
    if not doc_counts:
        return {}
    bytes_per_language = min(
        limits.bytes_per_language, limits.total_bytes // len(doc_counts)
    )

    doc_count = map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values())))[
        col("lang")
    ]
    start = (
        pmod(
            xxhash64(sample_hash), greatest(length(text) - _EXCERPT_CHARS, lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpts = (
        valid_docs.where(
            is_sample_candidate(sample_hash, limits.documents_per_language, doc_count)
        )
        .select(
            "lang", sample_hash, text.substr(start, lit(_EXCERPT_CHARS)).alias("text")
        )
        .distinct()
    )

    def build_automaton(table: pa.Table) -> dict[str, list]:
        table = table.sort_by("draw")
        automaton = SuffixAutomaton.of(
            _sample_passages(
                table["text"].combine_chunks(),
                table["draw"].to_pylist(),
                bytes_per_language,
            )
        )
        return {
            "sample_bytes": [automaton.sample_bytes],
            "arcs": [automaton.arcs.tobytes()],
        }

    sampled = get_top_rows(excerpts, ["lang"], ["draw"], limits.documents_per_language)
    model_rows = apply_to_groups(
        sampled, ["lang"], build_automaton, "sample_bytes bigint, arcs binary"
    ).collect()
    return {
        row.lang: SuffixAutomaton(
            row.sample_bytes, np.frombuffer(row.arcs, np.int32).reshape(-1, 3)
        )
        for row in sorted(model_rows)
    }


def identify_languages(
    docs: DataFrame, automata: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and cross entropy ``bits_per_byte``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if `automata` is empty. Texts are
    never truncated. Ties go to the language that sorts first. Duplicate rows get identical results, other columns are
    ignored, and empty input produces empty output.
    """
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(automata.items()))
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array([*broadcast_automata.value, UNDETERMINED])
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            best, score, entropy = _predict_languages(
                block["text"], list(broadcast_automata.value.values())
            )
            columns = [
                block["doc_id"],
                languages.take(best),
                score,
                pa.array(entropy, from_pandas=True),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "lang_pred", "score", "bits_per_byte"]
            )

    schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
    return map_batches(
        docs.select(doc_id(), sanitized_text().alias("text")), predict_batches, schema
    )


def _predict_languages(
    texts: pa.Array, automata: Sequence[SuffixAutomaton]
) -> tuple[np.ndarray, ...]:
    """Return each text's predicted language index (``len(automata)`` if undetermined), score and bits per byte."""
    best = np.full(len(texts), len(automata))
    score = np.zeros(len(texts))
    entropy = np.full(len(texts), np.nan)
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if automata and has_letter.any():
        data, offsets = normalize_texts(texts.filter(has_letter))
        segments, text_indices = _to_segment_matrix(data, offsets)
        phrase_costs = np.array([automaton.bits_per_phrase for automaton in automata])
        bits = (
            np.stack(
                [
                    np.bincount(text_indices, automaton.phrases(segments))
                    for automaton in automata
                ],
                axis=1,
            )
            * phrase_costs
        )
        min_bits = bits.min(axis=1)
        best[has_letter] = bits.argmin(axis=1)
        # Softmax over languages: each extra phrase is assumed to lower the likelihood by a factor of e.
        score[has_letter] = 1 / np.exp(
            (min_bits[:, None] - bits) / phrase_costs.mean()
        ).sum(axis=1)
        entropy[has_letter] = min_bits / np.diff(offsets)
    return best, score, entropy


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of non-letter ASCII characters into one space.

    Returns bytes and offsets in the same format as `flatten_bytes`.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE.take(data)
    is_space = data == _SPACE
    follows_space = np.append(False, is_space)
    follows_space[offsets] = False
    drop_mask = is_space & follows_space[:-1]
    return data[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _to_segment_matrix(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per segment, and the text index of each segment."""
    lengths = np.diff(offsets)
    n_segments = -(-lengths // SEGMENT_BYTES)
    padded = np.insert(
        data, np.repeat(offsets[1:], n_segments * SEGMENT_BYTES - lengths), _PADDING
    )
    return np.ascontiguousarray(
        padded.reshape(-1, SEGMENT_BYTES).T
    ), lengths_to_segment_ids(n_segments)


def _sample_passages(texts: pa.Array, seeds: Sequence[int], max_bytes: int) -> bytes:
    """Sample up to `max_bytes` of distinct passages, round-robin across texts so that each is represented.

    Each text's passages are shuffled by a seeded hash, since a text often starts with just a header or a menu.
    """
    data, offsets = normalize_texts(texts)

    def shuffle_passages(start: int, stop: int, seed: int) -> list[bytes]:
        text_passages = (
            data[i : min(i + _PASSAGE_BYTES, stop)].tobytes()
            for i in range(start, stop, _PASSAGE_BYTES)
        )
        return sorted(
            text_passages,
            key=lambda passage: xxhash.xxh3_64_intdigest(passage, seed % 2**64),
        )

    passages = [
        shuffle_passages(*args)
        for args in zip(offsets[:-1], offsets[1:], seeds, strict=True)
    ]
    return b"".join(
        dict.fromkeys(chain.from_iterable(zip_longest(*passages, fillvalue=b"")))
    )[:max_bytes]
