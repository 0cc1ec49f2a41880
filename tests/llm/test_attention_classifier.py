"""Tests for the attention classifier: gradients, passage attention and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import to_pandas, pairwise_auc
from uptake.llm import attention_classifier, jobs
from uptake.llm.attention_classifier import (
    PASSAGE_WORDS,
    TrainingSettings,
    fit_bags,
    fit_quality_classifier,
    extract_passage_features,
    score_quality,
)
from uptake.sources.tables import create_local_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_text_with_junk_passage(seed: int, junk_index: int | None) -> str:
    """Generate eight passages, deliberately corrupting the one at `junk_index`."""
    passages = [generate_text(100 * seed + i, PASSAGE_WORDS) for i in range(8)]
    return " ".join(
        text.replace(" ", "$$ ") if i == junk_index else text
        for i, text in enumerate(passages)
    )


def test_gradients_match_finite_differences():
    bags = extract_passage_features(
        pa.array([make_text_with_junk_passage(1, 2), generate_text(2, 100), ""])
    )
    labels = np.array([0.0, 1.0, 0.5])
    network = fit_bags(
        bags, labels, TrainingSettings(steps=3, hidden_units=5, attention_units=3)
    )

    def compute_loss() -> float:
        scores = network.trace(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(bags, labels).items():
        step = 1e-6 * np.random.default_rng(0).normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        network.weights[name] -= step


def test_learns_to_locate_junk_passage_from_document_labels(spark):
    junk_indices = {
        doc_id: doc_id // 2 % 8 if doc_id % 2 else None for doc_id in range(260)
    }
    docs = table(
        spark,
        [
            Doc(doc_id, make_text_with_junk_passage(doc_id, junk_index))
            for doc_id, junk_index in junk_indices.items()
        ],
    )
    labels = create_local_table(
        spark,
        [(doc_id, int(junk_indices[doc_id] is None)) for doc_id in range(200)],
        LABEL_SCHEMA,
    )
    for row in score_quality(
        docs.where("doc_id >= 200"),
        fit_quality_classifier(docs, labels, TrainingSettings(steps=300)),
    ).collect():
        assert (row.score >= 0.5) == (junk_indices[row.doc_id] is None)
        assert junk_indices[row.doc_id] in (None, row.key_passage)


def test_handles_edge_case_inputs_within_sample_limit(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        attention_classifier,
        "fit_bags",
        lambda *args: fit_calls.append(args) or fit_bags(*args),
    )
    docs = with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
    label_rows = [
        (900, 0),
        (901, 0),
        (907, 1),
        (907, 1),
        (905, 0),
        (905, 1),
        (903, None),
        (904, 7),
        (908, 1),
        (None, 1),
    ]
    network = fit_quality_classifier(
        docs,
        create_local_table(spark, label_rows, LABEL_SCHEMA),
        TrainingSettings(max_passages=100, steps=20),
    )
    assert sorted(fit_calls[0][1]) == [0, 0, 0.5, 1]

    result = score_quality(docs, network).collect()
    expected = [
        (doc.doc_id, max(-(-len(words(doc.text)) // PASSAGE_WORDS), 1))
        for doc in EDGE_CASE_DOCS
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.n_passages) for row in result
    ) == to_sorted_tuples(expected)
    assert all(0 <= row.score <= 1 for row in result)
    assert {row.score for row in result if row.doc_id in (900, 901, 902)} == {0}


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    result = to_pandas(jobs.quality_scores(spark, data_dir).orderBy("doc_id"))
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    held_out = result[result.held_out].merge(labels)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id
    ]
    assert list(result.predicted) == list(result.score >= 0.5)
    assert (held_out.predicted == held_out.quality).mean() > 0.95 and pairwise_auc(
        held_out.score, held_out.quality
    ) > 0.9

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert to_pandas(
        jobs.quality_scores(spark, str(tmp_path)).orderBy("doc_id")
    ).equals(result)


def test_handles_empty_training_set_and_empty_input(spark):
    network = fit_quality_classifier(
        table(spark, []), create_local_table(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(table(spark, EDGE_CASE_DOCS[3:6]), network).collect()
    } == {0.5}
    assert score_quality(table(spark, []), network).collect() == []
