"""Tests for byte-level BPE: pre-tokenization against the regex, token ids against tiktoken, and round trips."""

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    to_sorted_tuples,
    load_docs,
    table,
    with_conflicting_columns,
)
from uptake.llm import jobs
from uptake.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from uptake.llm.kernels import unflatten_bytes, flatten_bytes
from uptake.llm.pretokenizer import find_piece_offsets

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return jobs.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text("'''strevmldS   \n\t \x1c1²!é漢😀", max_size=14), max_size=5))
def test_pretokenizer_matches_regex_within_each_text(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    pieces = unflatten_bytes(data, find_piece_offsets(data, offsets)).to_pylist()
    assert pieces == [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("ab "), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, encoding, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(encoding.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_ids_offsets_and_decoding_on_edge_case_inputs(spark, vocabulary, encoding):
    docs = [*EDGE_CASE_DOCS, Doc(1, "<|endoftext|>")]
    encoded = encode_documents(with_conflicting_columns(table(spark, docs)), vocabulary)

    def build_expected_row(doc: Doc) -> tuple:
        ids = encoding.encode_ordinary(doc.text or "")
        return (
            doc.doc_id,
            len(ids),
            ids,
            list(accumulate(map(len, encoding.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ],
        )

    assert to_sorted_tuples(encoded.collect()) == to_sorted_tuples(
        map(build_expected_row, docs)
    )
    decoded = [
        (row.doc_id, bytes(row.decoded).decode())
        for row in decode_documents(encoded, vocabulary).collect()
    ]
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc.doc_id, doc.text or "") for doc in docs
    )


def test_job_returns_token_id_and_text_checksums(spark, data_dir, encoding):
    def build_expected_row(doc: Doc) -> tuple:
        ids = np.array(encoding.encode_ordinary(doc.text), "<u4")
        return (
            doc.doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )

    result = jobs.token_checksums(spark, data_dir).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        map(build_expected_row, load_docs(data_dir))
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.ranks)]], pa.list_(pa.int32())))
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(table(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
