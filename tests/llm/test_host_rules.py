"""Test quality signals against a pure-Python reference, and filtering decisions on synthetic hosts."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    to_sorted_tuples,
    generate_text,
    has_python_operator,
    load_docs,
    table,
    with_conflicting_columns,
    words,
)
from uptake.llm import jobs, joins
from uptake.llm.host_rules import (
    evaluate_documents,
    filter_by_quality,
    compute_text_signals,
)

RESULT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(doc: Doc) -> tuple:
    text, tokens = doc.text or "", words(doc.text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        tokens
    ) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        doc.doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_host_docs(source: str | None, n_good: int, n_bad: int) -> list[Doc]:
    return [
        Doc(None, generate_text(i, 60) if i < n_good else "too short", source=source)
        for i in range(n_good + n_bad)
    ]


def test_signals_match_reference_on_edge_case_inputs(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "A ", "ab ", "\n", "é# ", "<|>\t"]
    docs = [
        *EDGE_CASE_DOCS,
        *(
            Doc(doc_id, "".join(rng.choices(fragments, k=doc_id)))
            for doc_id in range(120)
        ),
    ]
    df = with_conflicting_columns(table(spark, docs))
    result = evaluate_documents(df).collect()
    assert to_sorted_tuples(
        [row[name] for name in RESULT_COLUMNS] for row in result
    ) == to_sorted_tuples(map(counted, docs))
    assert not any(row.kept and row.base_failed for row in result)
    assert not has_python_operator(compute_text_signals(df))


def test_each_rule_flags_violations_and_accepts_boundary_values(spark):
    # Synthetic texts, deliberately corrupted to trigger the rules.
    failed_rules_by_text = {
        generate_text(1, 49): ["too_short"],
        generate_text(1, 50): [],
        f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}": [],
        f"{generate_text(2, 15)} {generate_text(3, 29)} {generate_text(2, 15)}": [
            "repetitive"
        ],
        "### ".join(words(generate_text(4, 60))): ["symbols"],
        generate_text(5, 60).upper(): ["shouting"],
        generate_text(6, 100, 100) + "\nmenu" * 5: ["duplicate_lines"],
        " ".join(word * 9 for word in words(generate_text(7, 60))): ["word_length"],
    }
    docs = table(
        spark, [Doc(*id_and_text) for id_and_text in enumerate(failed_rules_by_text)]
    )
    result = evaluate_documents(docs).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in result] == [
        (failed_rules, not failed_rules)
        for failed_rules in failed_rules_by_text.values()
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_smoothed_failure_rate_drops_entire_spam_host_but_not_small_host(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    hosts = {f"site{i}.example": (20 - i % 3, i % 3) for i in range(20)}
    hosts |= {"spam.example": (2, 18), "new.example": (0, 1)}
    docs = [
        doc
        for host, counts in hosts.items()
        for doc in make_host_docs(f"https://me@WWW.{host}:80/a?b", *counts)
    ]
    rows = evaluate_documents(
        table(spark, docs + make_host_docs(None, 1, 30))
    ).collect()
    assert Counter(row.host for row in rows if row.kept) == {
        h: n for h, (n, _) in hosts.items() if n > 2
    } | {None: 1}
    assert {row.host for row in rows if not row.host_kept} == {"spam.example"}

    n_good, n_bad = np.array(list(hosts.values())).T
    n_docs = n_good + n_bad
    prior_mean = n_bad.sum() / (n_good + n_bad).sum()
    dof = len(hosts) - 1
    chi_square = (n_docs * (n_bad / n_docs - prior_mean) ** 2).sum() / (
        prior_mean * (1 - prior_mean)
    )
    prior_strength = (n_docs.sum() - (n_docs**2).sum() / n_docs.sum() - dof) / (
        chi_square - dof
    ) - 1
    prior_strength = max(prior_strength, 2)
    failure_rates = {row.host: row.host_failure_rate for row in rows}
    assert [failure_rates[host] for host in hosts] == pytest.approx(
        (n_bad + prior_mean * prior_strength) / (n_docs + prior_strength)
    )


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, data_dir):
    result = jobs.quality_verdicts(spark, data_dir).collect()
    assert to_sorted_tuples(row[:7] for row in result) == to_sorted_tuples(
        map(counted, load_docs(data_dir))
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    passed = [row for row in result if not row.base_failed]
    kept_by_label = {
        label: [row.kept for row in passed if labels.get(row.doc_id) == label]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.97 and np.mean(kept_by_label[0]) < 0.3


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(table(spark, [])).collect() == []
