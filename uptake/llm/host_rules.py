"""Rule-based quality filtering at the document and host level.

The rules catch obviously low-quality documents. A host whose documents mostly fail them probably also serves
low-quality content that they miss, so its remaining documents are dropped too. Failure rates are noisy for hosts with
few documents, so they are shrunk towards the corpus rate with a beta prior estimated from all hosts. Only built-in
Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from uptake.llm.documents import DOC_KEY, doc_id, document_key, exclude_documents
from uptake.llm.joins import lookup_join
from uptake.llm.text import WORD_PATTERN, let, split_lines, sanitized_text, split_words
from uptake.sources.storage import truncate_lineage

_SYMBOL = "[#*$%&|<>]"
_ALL_CAPS_WORD = r"\p{Lu}(?<!\p{L}.)\p{Lu}++(?!\p{L})"
_WINDOW_WORDS = 3
_POSITION_BITS = 31
_ANY_RULE = "failure"

# Bounds on the prior's effective sample size, in documents. The upper bound applies when the variance between hosts
# is no greater than sampling noise.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document and host quality checks.

    A host is rejected if its smoothed pass rate is below `min_relative_pass_rate` times the corpus pass rate.
    """

    min_words: int = 50
    max_repeated_words_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_percent: int = 50
    max_capital_words_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    min_relative_pass_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the output of `compute_text_signals`."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_words_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_lines_percent * col("n_lines"),
            "shouting": 100 * col("n_capital_words")
            > self.max_capital_words_percent * n_words,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def evaluate_documents(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the text signals and quality check results for each row of `docs`.

    ``failed_rules`` lists the rules the document fails, and ``base_failed`` flags it as too short or repetitive.
    ``host_failure_rate`` and ``host_kept`` come from `evaluate_hosts`. ``kept`` is true if the document passes every
    rule and its host is kept. `source_col` names the column that holds a URL or hostname.

    Null and empty texts have no words and fail as too short. Texts are never truncated. A value exactly at a
    threshold passes. Rows without a host are evaluated on the document rules only. Duplicate rows are counted and
    returned individually. Other columns are ignored, and empty input produces empty output.
    """
    failures = rules.failures()
    failed_rules = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    documents = truncate_lineage(compute_text_signals(docs, source_col)).withColumns(
        {
            "base_failed": failures["too_short"] | failures["repetitive"],
            "failed_rules": failed_rules,
        }
    )
    host_results = evaluate_hosts(documents, rules).select(
        md5("host").alias("host_key"),
        col(f"{_ANY_RULE}_rate").alias("host_failure_rate"),
        "host_kept",
    )
    return (
        lookup_join(
            documents.withColumn("host_key", md5("host")),
            host_results,
            "host_key",
            DOC_KEY,
        )
        .withColumn("host_kept", coalesce("host_kept", lit(True)))
        .withColumn("kept", (size("failed_rules") == 0) & col("host_kept"))
        .drop("host_key")
    )


def filter_by_quality(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_documents`, preserving all columns."""
    return exclude_documents(
        docs, evaluate_documents(docs, source_col, rules).filter(~col("kept"))
    )


def evaluate_hosts(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` and return one row per host with a ``host_kept`` flag.

    The result also has ``n_documents``, plus ``R_count`` and the smoothed ``R_rate`` for each rule R.
    ``failure_count`` and ``failure_rate`` cover documents that fail any rule.
    """
    failures = {name: array_contains("failed_rules", name) for name in rules.failures()}
    failures[_ANY_RULE] = size("failed_rules") > 0
    counts = [
        count_if(failed).alias(f"{name}_count") for name, failed in failures.items()
    ]
    hosts = (
        documents.filter(isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("n_documents"), *counts)
    )
    hosts = truncate_lineage(hosts)

    priors = _fit_priors(hosts, list(failures))
    n_documents = col("n_documents")
    rates = {
        f"{name}_rate": prior.shrunk(col(f"{name}_count"), n_documents)
        for name, prior in priors.items()
    }
    min_pass_rate = rules.min_relative_pass_rate * (1 - priors[_ANY_RULE].mean)
    return hosts.withColumns(rates).withColumn(
        "host_kept", 1 - col(f"{_ANY_RULE}_rate") >= min_pass_rate
    )


def compute_text_signals(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Return ``doc_id``, `DOC_KEY`, ``host`` and the counts used by the quality rules for each row.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines that contain a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by three-word windows that
    occur more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _words_in_repeated_windows),
        "n_lines": size(lines),
        "n_capital_words": regexp_count(text, lit(_ALL_CAPS_WORD)),
    }
    return (
        docs.select(
            doc_id(),
            document_key(),
            extract_host(col(source_col)).alias("host"),
            sanitized_text().alias("text"),
        )
        .withColumns(
            {
                "words": split_words(text),
                "lines": F.filter(
                    split_lines(text), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .select(
            "doc_id",
            DOC_KEY,
            "host",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def extract_host(source: Column) -> Column:
    """Extract the host from a URL, falling back to the value itself.

    The result is lowercased, has any leading ``www.`` removed, and is null if empty.
    """
    source = trim(source.cast("string"))
    url_host = regexp_extract(
        source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    host = lower(when(url_host != "", url_host).otherwise(source))
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are sorted by a truncated hash, and only those with matching hashes are compared by text.
    """

    def pack_window(start: Column) -> Column:
        window_hash = xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return shiftleft(window_hash, _POSITION_BITS).bitwiseOR(start)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    packed_windows = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS), pack_window
    )
    candidates = _filter_duplicate_key_items(
        packed_windows, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    starts = _filter_duplicate_key_items(
        transform(candidates, unpack_window), lambda window: window["words"]
    )["start"]
    positions = flatten(
        transform(starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1))
    )
    return when(size(words) > _WINDOW_WORDS, size(array_distinct(positions))).otherwise(
        0
    )


def _filter_duplicate_key_items(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), filter_adjacent_duplicates)


@dataclass(frozen=True)
class _BetaPrior:
    """A beta distribution with ``alpha = mean * strength`` and ``alpha + beta = strength``."""

    mean: float
    strength: float

    def shrunk(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def _fit_priors(hosts: DataFrame, rule_names: Sequence[str]) -> dict[str, _BetaPrior]:
    """Fit a prior per rule from the overdispersion between hosts, using the beta-binomial method of moments."""
    n_docs = col("n_documents").cast("double")
    total, dof = F.sum(n_docs), F.count("*") - 1
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS

    def estimate_prior(n_failures: Column) -> Column:
        mean = F.sum(n_failures) / total
        chi_square = try_divide(
            F.sum(n_failures / n_docs * n_failures) - total * mean * mean,
            mean * (1 - mean),
        )
        correlation = try_divide(
            chi_square - dof, total - F.sum(n_docs * n_docs) / total - dof
        )
        strength = least(when(correlation > 0, 1 / correlation - 1), lit(max_strength))
        return struct(coalesce(mean, lit(0.0)), greatest(strength, lit(min_strength)))

    fitted = hosts.agg(
        *(estimate_prior(col(f"{name}_count")).alias(name) for name in rule_names)
    ).first()
    return {name: _BetaPrior(*fitted[name]) for name in rule_names}
