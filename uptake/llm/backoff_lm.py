"""Score texts with an n-gram language model trained on the corpus and represented as a weighted backoff automaton.

The model keeps every training n-gram, so it grows with the corpus and is never collected on one node. Each block of
texts fetches the corpus counts for its own n-grams, builds the reachable part of the automaton, and traverses it from
left to right.

Unigrams use add-one smoothing. Given a history h with count c(h), a word w has probability
``(c(h w) + m * p(w | shorter h)) / (c(h) + m)``. This is Witten-Bell smoothing: m is the number of distinct words
that follow h in the training texts. N-grams are keyed by 64-bit hashes: among n distinct n-grams, a fraction of about
n / 2**64 have their counts merged by a hash collision.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from uptake.llm.documents import doc_id
from uptake.llm.kernels import extend_hashes, lengths_to_offsets
from uptake.llm.word_blocks import (
    Block,
    BlockSettings,
    KeyCounts,
    corpus_totals,
    map_blocks,
    with_corpus_counts,
    with_further_counts,
    build_word_blocks,
)

_SCORE_SCHEMA = (
    "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
_END_HASH = np.uint64(2**63 - 1)
_LANE_TOKENS = 128


@dataclass(frozen=True)
class SmoothingSettings:
    """Settings for the maximum n-gram order and the probability mass reserved for words unseen after a history.

    `novelty` weights each distinct continuation of a history; 1 is standard Witten-Bell smoothing. N-grams are not
    pruned, so each additional order shuffles several more bytes per corpus token.
    """

    order: int = 3
    novelty: float = 1.0

    def __post_init__(self):
        if self.order < 1 or self.novelty <= 0:
            raise ValueError("order and novelty must be positive")


class NGrams(NamedTuple):
    """A block's distinct n-grams, indexed by id: the empty n-gram first, then one `levels` slice per order.

    Each n-gram is its `history` followed by its `word`. Its `suffix` is the n-gram with the first word dropped.
    """

    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    key: np.ndarray
    train_count: np.ndarray
    levels: list[slice]

    def by_key(self, shortest: int, longest: int) -> np.ndarray:
        """Return the ids of the n-grams in the inclusive length range, sorted by key."""
        start = self.levels[shortest - 1].start
        stop = self.levels[longest - 1].stop
        return start + np.argsort(self.key[start:stop])

    def repeated_histories(self, counts: np.ndarray) -> np.ndarray:
        """Return the id of the empty history, then the ids of histories with `counts` above one, sorted by key."""
        repeated_ids = 1 + np.flatnonzero(counts[1 : self.levels[-1].start] > 1)
        return np.append(0, repeated_ids[np.argsort(self.key[repeated_ids])])


class BackoffAutomaton:
    """An automaton with a state per history, an arc per observed next word, and a failure arc to the suffix state."""

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        unigram_total: int,
        unseen_mass: np.ndarray,
    ):
        unigrams, *higher_levels = ngrams.levels
        self._words = unigrams.stop - unigrams.start
        backoff = np.divide(
            unseen_mass,
            counts + unseen_mass,
            out=np.ones(len(counts)),
            where=unseen_mass > 0,
        )
        probs = (counts + 1) / unigram_total
        for level in higher_levels:
            history = ngrams.history[level]
            mle_probs = counts[level] / np.maximum(counts[history], 1)
            probs[level] = mle_probs + backoff[history] * (
                probs[ngrams.suffix[level]] - mle_probs
            )

        has_arc = counts > 0
        has_arc[0], has_arc[unigrams] = False, True
        arcs = np.flatnonzero(has_arc)
        self._arcs = pd.Index(self._arc_names(ngrams.history[arcs], ngrams.word[arcs]))
        self._arc_weight = np.log10(probs[arcs])
        # The end-of-text unigram is the initial history for the next text.
        targets = np.where(
            ngrams.word[arcs] == self._words - 1, unigrams.stop - 1, arcs
        ).astype(np.int32)
        self._arc_target = np.where(
            targets >= ngrams.levels[-1].start, ngrams.suffix[targets], targets
        )
        self._failure_weight = np.log10(backoff, out=backoff)
        self._failure_target = ngrams.suffix
        self._memory = len(higher_levels)

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a concatenation of complete texts.

        Tokens are split into lanes that advance in lockstep. A state depends only on the last few tokens, so each lane
        starts that many tokens early, from the empty history, and reaches the correct state before its first token.
        """
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (self._memory, n_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=self._words - 1,
        )
        states = np.zeros(n_lanes, np.int32)
        steps = [
            self._advance(states, padded[i::_LANE_TOKENS][:n_lanes])
            for i in range(self._memory + _LANE_TOKENS)
        ]
        return np.stack(steps[self._memory :], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one word, following failure arcs as needed, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            sources = states[pending]
            arcs = self._arcs.get_indexer(self._arc_names(sources, words[pending]))
            failed = arcs < 0
            weights[pending] += np.where(
                failed, self._failure_weight[sources], self._arc_weight[arcs]
            )
            states[pending] = np.where(
                failed, self._failure_target[sources], self._arc_target[arcs]
            )
            pending = pending[failed]
        return weights

    def _arc_names(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._words + words


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    smoothing: SmoothingSettings = SmoothingSettings(),
    blocking: BlockSettings = BlockSettings(),
) -> DataFrame:
    """Train on the rows where `learn_from` is true, and score every row.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The output has ``doc_id``,
    ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (corpus total), the log10
    probabilities ``base_score`` (unigram model) and ``score`` (full model), and the full model's ``perplexity``.

    Null and empty texts contain only the end-of-text token. Texts are never truncated. Duplicate rows each count in
    training and get identical scores. Without training data, scores are 0. Other columns are ignored, and empty input
    produces empty output.
    """
    tag = struct(doc_id(), coalesce(learn_from, lit(False)).alias("trained_on"))
    blocks = build_word_blocks(docs, tag, blocking)
    _, train_tokens = corpus_totals(blocks, _count_empty_history, blocking)

    # There are few enough unigrams to count them together with the bigrams.
    length_ranges = [
        (1, min(smoothing.order, 2)),
        *((length, length) for length in range(3, smoothing.order + 1)),
    ]

    # Fixed-point scale for continuation counts. Each block's rounding error is at most 0.5 / scale, so the total error
    # is below 0.25 and the rounded sum is exact.
    scale = 2 << blocks.count().bit_length()

    def get_ngram_counts(block: Block, ngrams: NGrams) -> np.ndarray:
        ngram_ids = np.concatenate(
            [ngrams.by_key(*length_range) for length_range in length_ranges]
        )
        counts = np.zeros(len(ngrams.key), np.int64)
        counts[ngram_ids] = block.corpus_counts[: len(ngram_ids)]
        return counts

    def compute_partial_continuation_counts(block: Block) -> KeyCounts:
        """Add k / c to an n-gram's history if the block has k of its c occurrences, so the sum over blocks is one."""
        ngrams = extract_ngrams(block, smoothing.order)
        counts = get_ngram_counts(block, ngrams)
        fractions = ngrams.train_count / np.maximum(counts, 1)
        histories = ngrams.repeated_histories(counts)
        partial_counts = np.bincount(
            ngrams.history, fractions, minlength=len(fractions)
        )[histories]
        return KeyCounts(
            ngrams.key[histories], np.rint(partial_counts * scale).astype(np.int64)
        )

    def get_continuation_counts(block: Block, ngrams: NGrams) -> np.ndarray:
        """Return the number of distinct words after each repeated history (the vocabulary size for the empty one)."""
        return np.rint(block.corpus_counts[len(ngrams.key) - 1 :] / scale)

    def get_unseen_mass(block: Block, ngrams: NGrams, counts: np.ndarray) -> np.ndarray:
        """Return each history's unseen mass. Histories seen once have one continuation and need no cross-block sum."""
        mass = np.where(counts > 0, smoothing.novelty, 0.0)
        mass[ngrams.repeated_histories(counts)] = (
            smoothing.novelty * get_continuation_counts(block, ngrams)
        )
        return mass

    def score_block(block: Block) -> dict:
        ngrams = extract_ngrams(block, smoothing.order)
        tokens = _tokens(block)
        counts = get_ngram_counts(block, ngrams)
        unigram_total = (
            train_tokens + int(get_continuation_counts(block, ngrams)[0]) + 1
        )
        log_probs = BackoffAutomaton(
            ngrams, counts, unigram_total, get_unseen_mass(block, ngrams, counts)
        ).walk(tokens)
        unigram_counts = counts[ngrams.levels[0]]
        text_starts = lengths_to_offsets(block.lengths + 1)[:-1]
        return {
            "doc_id": block.tags.field("doc_id"),
            "trained_on": block.tags.field("trained_on"),
            "n_tokens": block.lengths + 1,
            "n_known": np.add.reduceat(
                (unigram_counts > 0)[tokens], text_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(text_starts), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + 1) / unigram_total)[tokens], text_starts
            ),
            "score": np.add.reduceat(log_probs, text_starts),
        }

    count_fns = [
        partial(_count_ngrams, shortest=shortest, longest=longest)
        for shortest, longest in length_ranges
    ]
    blocks_with_counts = with_corpus_counts(blocks, count_fns, blocking)
    blocks_with_counts = with_further_counts(
        blocks_with_counts, compute_partial_continuation_counts, blocking
    )
    scores = map_blocks(blocks_with_counts, score_block, _SCORE_SCHEMA)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def extract_ngrams(block: Block, order: int) -> NGrams:
    """Extract distinct n-grams up to `order`. They may start or end with an end-of-text token but never cross one."""
    hashes = np.append(block.word_hashes, _END_HASH)
    vocab_size = len(hashes)
    end_id = len(block.word_hashes)
    tokens = np.append(np.int32(end_id), _tokens(block))
    is_train_doc = block.tags.field("trained_on").to_numpy(zero_copy_only=False)
    is_train_token = np.append(False, np.repeat(is_train_doc, block.lengths + 1))

    # The id of the current-order n-gram ending at each token, or 0 if there is none.
    ngram_ids = tokens + 1
    history, suffix = np.zeros((2, 1 + vocab_size), np.int32)
    word = np.arange(-1, vocab_size, dtype=np.int32)
    key = np.append(np.uint64(0), hashes)
    count = np.bincount(ngram_ids[is_train_token], minlength=1 + vocab_size).astype(
        np.int32
    )
    levels = [slice(1, 1 + vocab_size)]
    for length in range(2, order + 1):
        ends = 1 + np.flatnonzero(
            (ngram_ids[:-1] > 0) & ((tokens[:-1] != end_id) | (length == 2))
        )
        codes, pairs = pd.factorize(
            ngram_ids[ends - 1].astype(np.int64) * vocab_size + tokens[ends]
        )
        histories, last_words = (
            part.astype(np.int32) for part in np.divmod(pairs, vocab_size)
        )
        suffixes = np.empty(len(pairs), np.int32)
        suffixes[codes] = ngram_ids[ends]

        levels.append(slice(len(key), len(key) + len(pairs)))
        ngram_ids = np.zeros_like(ngram_ids)
        ngram_ids[ends] = len(key) + codes
        history = np.append(history, histories)
        word = np.append(word, last_words)
        suffix = np.append(suffix, suffixes)
        key = np.append(key, extend_hashes(key[histories], hashes[last_words]))
        count = np.append(
            count,
            np.bincount(codes[is_train_token[ends]], minlength=len(pairs)).astype(
                np.int32
            ),
        )
    return NGrams(history, word, suffix, key, count, levels)


def _tokens(block: Block) -> np.ndarray:
    """Return each text's word ids followed by an end-of-text token, whose id is one past the highest word id."""
    return np.insert(block.ids, np.cumsum(block.lengths), len(block.word_hashes))


def _count_empty_history(block: Block) -> KeyCounts:
    """Count occurrences of the empty history: one per training token."""
    ngrams = extract_ngrams(block, 1)
    return KeyCounts(ngrams.key[:1], ngrams.train_count.sum(keepdims=True))


def _count_ngrams(block: Block, shortest: int, longest: int) -> KeyCounts:
    ngrams = extract_ngrams(block, longest)
    ngram_ids = ngrams.by_key(shortest, longest)
    return KeyCounts(ngrams.key[ngram_ids], ngrams.train_count[ngram_ids])
