"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    document_order,
    to_sorted_tuples,
    generate_text,
    has_python_operator,
    load_docs,
    table,
    with_conflicting_columns,
    words,
)
from uptake.llm import jobs, line_dedup
from uptake.llm.line_dedup import (
    ChunkingSettings,
    deduplicate_and_drop_emptied,
    remove_duplicate_chunks,
)

RESULT_COLUMNS = ["doc_id", "text", "n_removed_chunks", "n_removed_lines"]
PASSAGE = generate_text(1, 320)
UNEVEN_LINES = [
    "",
    " \r",
    *(generate_text(500 + size, size, size) for size in (1, 2, 20, 25, 26, 49, 50, 51)),
]
DOCS = [
    *(
        Doc(
            i,
            f"{generate_text(10 + i, 8 * i + 8)}\n{PASSAGE}\n{generate_text(20 + i, 24)}",
        )
        for i in range(5)
    ),
    Doc(5, f"{generate_text(2, 160)}\n{generate_text(3, 8)}\n{generate_text(2, 160)}"),
    *(
        Doc(i, "\n".join(random.Random(i).choices(["home", "menu", "about", ""], k=30)))
        for i in range(6, 20)
    ),
    *(
        Doc(i, "\n".join(random.Random(i).choices(UNEVEN_LINES, k=12)))
        for i in range(20, 40)
    ),
    *EDGE_CASE_DOCS,
]


def find_duplicate_lines(
    lines: list[str], seen: set[tuple[str, ...]], chunking: ChunkingSettings
) -> set[int]:
    content_indices = [i for i, line in enumerate(lines) if words(line)]
    duplicates = set()
    for length in range(1, chunking.min_lines + 1):
        for start in range(len(content_indices) - length + 1):
            chunk_indices = content_indices[start : start + length]
            chunk = tuple(lines[i] for i in chunk_indices)
            if chunk in seen and (
                length == chunking.min_lines
                or len(words(" ".join(chunk))) >= chunking.min_words
            ):
                duplicates.update(chunk_indices)
            seen.add(chunk)
    for i, line in enumerate(lines):
        if (
            content_indices
            and not words(line)
            and max(i - 1, content_indices[0]) in duplicates
        ):
            duplicates.add(i)
    return duplicates


def deduplicate_texts(spark, texts: list[str]) -> list[str]:
    result = remove_duplicate_chunks(
        table(spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)])
    )
    return [row.text for row in sorted(result.collect())]


def reference_line_dedup(
    docs: list[Doc], chunking: ChunkingSettings = ChunkingSettings()
) -> list[tuple]:
    seen, results = set(), {}
    for doc in sorted(docs, key=document_order):
        if doc.text is not None and doc[:2] not in results:
            lines = doc.text.split("\n")
            removed = find_duplicate_lines(lines, seen, chunking)
            deduplicated = "\n".join(
                line for i, line in enumerate(lines) if i not in removed
            )
            results[doc[:2]] = (
                deduplicated,
                sum(i - 1 not in removed for i in removed),
                len(removed),
            )
    return to_sorted_tuples(
        (doc.doc_id, *results.get(doc[:2], (None, 0, 0))) for doc in docs
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(window_lines=3, min_lines=3)]
)
def test_keeps_first_occurrence_with_edge_cases_and_conflicting_columns(
    spark, chunking
):
    docs_df = with_conflicting_columns(table(spark, DOCS))
    result = remove_duplicate_chunks(docs_df, chunking)
    rows = result.collect()
    assert to_sorted_tuples(
        [row[name] for name in RESULT_COLUMNS] for row in rows
    ) == reference_line_dedup(DOCS, chunking)
    assert result.columns == [*docs_df.columns, "n_removed_chunks"]
    assert all(
        row.n_chars == len(row.text) and row.removed == "extra"
        for row in rows
        if row.text is not None
    )
    assert not has_python_operator(result)


def test_detects_passages_at_any_offset_and_drops_duplicate_documents(spark):
    docs = [*DOCS[:5], Doc(7, DOCS[0].text), Doc(8, ""), Doc(9, None)]
    texts = dict(
        deduplicate_and_drop_emptied(table(spark, docs))
        .select("doc_id", "text")
        .collect()
    )
    assert (texts[0], texts[8], texts[9], 7 in texts) == (DOCS[0].text, "", None, False)
    passage_lines = set(PASSAGE.split("\n"))
    for doc in DOCS[1:5]:
        removed_lines = set(doc.text.split("\n")) - set(texts[doc.doc_id].split("\n"))
        assert removed_lines <= passage_lines and len(removed_lines) >= 0.75 * len(
            passage_lines
        )


def test_removes_exactly_the_short_passages_shared_by_two_documents(spark):
    texts, expected = [], []
    for i in range(45):
        n_lines, offset = 2 + i % 5, i % 9
        words_per_line = 50 // n_lines + 1
        passage = generate_text(1000 + i, n_lines * words_per_line, words_per_line)
        unique_lines = generate_text(2000 + i, 64).split("\n")
        first_text = (
            f"{generate_text(3000 + i, 24)}\n{passage}\n{generate_text(4000 + i, 24)}"
        )
        texts += [
            first_text,
            "\n".join([*unique_lines[:offset], passage, *unique_lines[offset:]]),
        ]
        expected += [first_text, "\n".join(unique_lines)]
    assert deduplicate_texts(spark, texts) == expected


def test_removes_overlapping_duplicate_chunks(spark):
    texts = ["a\nb\nc\nd\ne", "v\na\nb\nc\nw", "x\nb\nc\nd\ne", "c\nd\ny\nz\ny\nz"]
    assert deduplicate_texts(spark, texts) == [texts[0], "v\nw", "x", "y\nz"]


def test_blank_lines_are_ignored_in_matching_and_removed_with_adjacent_duplicates(
    spark,
):
    paragraphs = generate_text(30, 300, 30).split("\n")
    text = "\n" + "\n\n".join(paragraphs) + "\n \n"
    text_with_excerpt = "\n\n".join(["before", *paragraphs[3:5], "after"])
    assert deduplicate_texts(spark, [text, text, text_with_excerpt]) == [
        text,
        "",
        "before\n\nafter",
    ]


def test_removes_single_duplicate_line_only_if_over_fifty_words(spark):
    long_line = generate_text(31, 51, 51)
    short_line = generate_text(32, 50, 50)
    texts = [
        long_line,
        long_line,
        f"before\n{long_line}\nafter",
        short_line,
        short_line,
    ]
    assert deduplicate_texts(spark, texts) == [
        long_line,
        "",
        "before\nafter",
        short_line,
        short_line,
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "salted_join", lambda chunks_df, *_: chunks_df)
    assert to_sorted_tuples(
        remove_duplicate_chunks(table(spark, DOCS)).select(RESULT_COLUMNS).collect()
    ) == reference_line_dedup(DOCS)


def test_job_matches_reference_on_full_table(spark, data_dir):
    result = jobs.deduplicated_lines(spark, data_dir).select(RESULT_COLUMNS).collect()
    assert to_sorted_tuples(result) == reference_line_dedup(load_docs(data_dir))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_chunks(table(spark, [])).collect() == []
