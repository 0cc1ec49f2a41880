"""End-to-end pipeline tests on synthetic documents with known outcomes at each stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    generate_text,
    table,
    with_conflicting_columns,
)

PASSAGE = generate_text(1, 200)
ONE_LINE = generate_text(2, 300, words_per_line=300)
DOCS = [
    Doc(1, f"{generate_text(3, 200)}\n{PASSAGE}"),
    Doc(2, f"{PASSAGE}\n{generate_text(4, 200)}", source="news"),
    Doc(3, ONE_LINE, source="news"),
    Doc(4, f"{ONE_LINE} and more"),
    # Deliberately low-quality text.
    Doc(5, "buy now " * 100),
    *EDGE_CASE_DOCS,
]


def test_each_stage_consumes_previous_output_on_edge_case_inputs(
    spark, tmp_path, monkeypatch
):
    docs = with_conflicting_columns(table(spark, DOCS))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "new_work_folder", lambda *_: f"{tmp_path}/stages"
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == docs.columns for df in stage_outputs)
    filtered, line_deduped, near_deduped, mixed = (df.collect() for df in stage_outputs)
    id_counts = [
        Counter(row.doc_id for row in rows)
        for rows in (filtered, line_deduped, near_deduped, mixed, encoded)
    ]
    assert id_counts[0] == Counter([1, 2, 3, 4, None, None, 907, 907, 907, -5, 908])
    assert (id_counts[0] - id_counts[1], id_counts[1] - id_counts[2]) == (
        Counter([None]),
        Counter([4, 907]),
    )
    assert {
        row.doc_id for row in line_deduped if row.text not in {doc.text for doc in DOCS}
    } == {2}
    assert Counter(row.text for row in mixed) <= Counter(
        2 * [row.text for row in near_deduped]
    )
    assert id_counts[3][2] == id_counts[3][3] == 2 and id_counts[4] == id_counts[3]
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
