"""Tests for language identification: cross-parsing against naive substring search, and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    to_sorted_tuples,
    generate_text,
    load_docs,
    table,
    with_conflicting_columns,
)
from uptake.llm import jobs
from uptake.llm.language_id import (
    SEGMENT_BYTES,
    SampleLimits,
    SuffixAutomaton,
    fit_language_models,
    identify_languages,
)

LABELLED_DOCS = [
    Doc(1, "the house is near the river and the children play there", "en"),
    Doc(2, "das Haus steht am Fluss und die Kinder spielen dort", "de"),
    Doc(3, "дом стоит у реки и там играют дети", "ru"),
    Doc(4, "房子在河边孩子们在那里玩", "zh"),
    Doc(5, "la maison est près de la rivière", None),
    Doc(6, "123", "digits"),
    Doc(7, None, "nothing"),
]


def count_longest_matches(sample: bytes, text: bytes) -> int:
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, n_phrases = text[length:], n_phrases + 1
    return n_phrases


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=60), st.text("abcé", min_size=1, max_size=60)
)
def test_suffix_automaton_finds_longest_matches(sample, text):
    (n_phrases,) = SuffixAutomaton.of(sample.encode()).phrases(
        np.frombuffer(text.encode(), np.uint8)[:, None]
    )
    assert n_phrases == count_longest_matches(sample.encode(), text.encode())


def test_learns_multiple_scripts_and_classifies_on_full_text(spark):
    automata = fit_language_models(
        with_conflicting_columns(table(spark, LABELLED_DOCS * 2))
    )
    assert list(automata) == ["de", "en", "ru", "zh"]
    texts = [
        "THE RIVER!",
        "Дети у реки",
        "孩子们",
        "the river " * 300 + "die Kinder " * 3000,
    ]
    result = identify_languages(
        table(spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)]), automata
    )
    assert [row.lang_pred for row in result.orderBy("doc_id").collect()] == [
        "en",
        "ru",
        "zh",
        "de",
    ]


def test_entropy_and_tie_breaking_on_edge_case_inputs(spark):
    sample = generate_text(1, 300).replace("\n", " ").encode()
    identical_automata = dict.fromkeys(["second", "first"], SuffixAutomaton.of(sample))
    result = identify_languages(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCS)), identical_automata
    ).collect()
    expected = [
        ("first", 0.5) if any(map(str.isalpha, doc.text or "")) else ("und", 0.0)
        for doc in EDGE_CASE_DOCS
    ]
    assert to_sorted_tuples(row[:3] for row in result) == to_sorted_tuples(
        (doc.doc_id, *prediction)
        for doc, prediction in zip(EDGE_CASE_DOCS, expected, strict=True)
    )

    text = generate_text(904, 60_000).replace("\n", " ").encode()
    n_phrases = sum(
        count_longest_matches(sample, text[start : start + SEGMENT_BYTES])
        for start in range(0, len(text), SEGMENT_BYTES)
    )
    (long_doc_row,) = [row for row in result if row.doc_id == 908]
    assert long_doc_row.bits_per_byte == pytest.approx(
        n_phrases * np.log2(len(sample) + 256) / len(text)
    )


def test_models_respect_total_sample_limit(spark):
    docs = table(
        spark,
        [
            Doc(doc_id, generate_text(doc_id, 200), f"lang{doc_id % 4}")
            for doc_id in range(40)
        ]
        + EDGE_CASE_DOCS,
    )
    assert [
        model.sample_bytes
        for model in fit_language_models(docs, SampleLimits(total_bytes=2500)).values()
    ] == [500] * 5


def test_capped_sample_covers_start_middle_and_end_of_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join("".join(rng.choices(letters, k=256)) for letters in ("ab", "cd", "ef"))
        for _ in range(60)
    ]
    docs = table(spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)])
    model = fit_language_models(docs, SampleLimits(bytes_per_language=30 * 256))["en"]
    assert model.sample_bytes == 30 * 256 and set(model.arcs[:, 1]) == set(b"abcdef")


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {doc.doc_id: doc.lang for doc in load_docs(data_dir)}
    result = jobs.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )


def test_handles_empty_training_set_and_empty_input(spark):
    automata = fit_language_models(table(spark, []))
    assert (
        identify_languages(table(spark, LABELLED_DOCS[:1]), automata).first().lang_pred
        == "und"
    )
    assert identify_languages(table(spark, []), automata).collect() == []
