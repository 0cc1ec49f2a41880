"""Test the backoff automaton and its n-gram counts against a reference implementation of the smoothing formula."""

import math
import random
import re
import zlib
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    split_lowercase_words,
    load_docs,
    table,
    with_conflicting_columns,
)
from tests.support import configured
from uptake.llm import backoff_lm, jobs
from uptake.llm.backoff_lm import SmoothingSettings, score_texts
from uptake.llm.word_blocks import BlockSettings, map_blocks

END_TOKEN = " "
DOCS = [
    Doc(
        doc_id,
        " ".join(random.Random(doc_id).choices([*"aAbcÉé", f"w{doc_id}"], k=doc_id)),
    )
    for doc_id in range(60)
]


class ReferenceNGramModel:
    def __init__(self, texts: list[str | None], smoothing: SmoothingSettings):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = {
            ngram: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.total = sum(self.words.values())

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = (END_TOKEN, *split_lowercase_words(text), END_TOKEN)
        return [
            tokens[max(stop - self.smoothing.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + len(self.words) + 1)
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        backoff_mass = self.smoothing.novelty * self.followers[ngram[:-1]]
        return (
            (self.counts[ngram] + backoff_mass * backoff_prob)
            / (context_count + backoff_mass)
            if context_count
            else backoff_prob
        )

    def row(self, doc: Doc, split_flag: bool) -> tuple:
        ngrams = self.grams(doc.text)
        base_score, score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            doc.doc_id,
            split_flag,
            len(ngrams),
            sum(ngram[-1:] in self.words for ngram in ngrams),
            self.total,
            base_score,
            score,
        )


def assert_same_scores(rows: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> tuple:
        return repr(row[:5]), row[5]

    for row, expected_row in zip(
        sorted(rows, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5:7] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize(
    ("order", "blocking"),
    [
        (1, BlockSettings()),
        (2, BlockSettings(2000, 8)),
        (3, BlockSettings(1000, 2)),
        (5, BlockSettings(6000, 1)),
    ],
    ids=["words", "pairs in many blocks", "triples summed in steps", "five words"],
)
def test_scores_match_reference_across_edge_cases_and_block_settings(
    spark, order, blocking
):
    docs = DOCS + EDGE_CASE_DOCS
    smoothing = SmoothingSettings(order, novelty=0.7)
    is_training = {doc: doc.doc_id is not None and doc.doc_id % 4 != 0 for doc in docs}
    model = ReferenceNGramModel(
        [doc.text for doc in docs if is_training[doc]], smoothing
    )
    scores = score_texts(
        with_conflicting_columns(table(spark, docs)),
        col("doc_id") % 4 != 0,
        smoothing,
        blocking,
    )
    assert_same_scores(
        scores.collect(), [model.row(doc, is_training[doc]) for doc in docs]
    )


def test_successors_are_counted_once_across_blocks_and_only_from_training_rows(spark):
    docs = table(
        spark,
        [*(Doc(doc_id, "a b") for doc_id in range(7)), Doc(7, "a c"), Doc(8, "a d")],
    )
    rows = score_texts(
        docs,
        col("doc_id") < 8,
        SmoothingSettings(order=2),
        BlockSettings(block_bytes=1),
    ).collect()
    # The unigram denominator is 24 tokens + 4 distinct + 1 unknown. "a" has two distinct successors, the others one.
    first_prob = (8 + 9 / 29) / (8 + 1)
    second_prob = (7 + 2 * 8 / 29) / (8 + 2)
    end_prob = (7 + 9 / 29) / (7 + 1)
    assert min(rows).score == pytest.approx(
        math.log10(first_prob * second_prob * end_prob)
    )


def test_only_repeated_context_keys_are_shuffled_again(spark):
    def count_shuffled_keys(blocks, count_fn, _) -> int:
        return (
            map_blocks(
                blocks, lambda block: {"n": [len(count_fn(block).keys)]}, "n bigint"
            )
            .first()
            .n
        )

    train_docs = [Doc(1, "a b c"), Doc(1, "a b d"), Doc(2, None)]
    held_out_docs = [Doc(None, "b c e"), Doc(3, "")]
    with (
        patch.object(
            backoff_lm, "corpus_totals", wraps=backoff_lm.corpus_totals
        ) as totals_spy,
        patch.object(
            backoff_lm, "with_further_counts", wraps=backoff_lm.with_further_counts
        ) as successors_spy,
    ):
        rows = score_texts(
            table(spark, train_docs + held_out_docs).coalesce(1), col("doc_id") < 3
        ).collect()
    model = ReferenceNGramModel([doc.text for doc in train_docs], SmoothingSettings())
    assert_same_scores(
        rows, [model.row(doc, doc in train_docs) for doc in train_docs + held_out_docs]
    )
    assert count_shuffled_keys(*totals_spy.call_args.args) == 1
    assert count_shuffled_keys(*successors_spy.call_args.args) == len(
        [(), (END_TOKEN,), ("a",), ("b",), (END_TOKEN, "a"), ("a", "b")]
    )


def test_successor_counting_and_scoring_reuse_block_shuffle(spark, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = score_texts(
            table(spark, DOCS), lit(True), blocking=BlockSettings(block_bytes=2000)
        )
        assert len(scores.collect()) == len(DOCS)
    scores.explain("formatted")
    assert re.search(r"ReusedExchange .*\nOutput .*spellings#", capsys.readouterr().out)


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceNGramModel([doc.text for doc in DOCS], SmoothingSettings(3))
    for context in [(END_TOKEN,), (END_TOKEN, "a"), ("a", "b"), ("unseen", "c")]:
        assert sum(
            model.probability(context + word) for word in [*model.words, ("unseen",)]
        ) == pytest.approx(1)


def test_job_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = {
        doc: zlib.crc32(str(doc.doc_id).encode()) % 7 == 2
        for doc in load_docs(data_dir)
    }
    model = ReferenceNGramModel(
        [doc.text for doc, is_held_out in held_out.items() if not is_held_out],
        SmoothingSettings(),
    )
    rows = jobs.language_model_scores(spark, data_dir).collect()
    assert_same_scores(rows, [model.row(*item) for item in held_out.items()])
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_handles_empty_training_set_and_empty_input(spark):
    assert {
        row[3:7] for row in score_texts(table(spark, DOCS), lit(False)).collect()
    } == {(0, 0, 0.0, 0.0)}
    assert score_texts(table(spark, EDGE_CASE_DOCS[:2]), lit(True)).first().n_known == 1
    assert score_texts(table(spark, []), lit(True)).collect() == []
