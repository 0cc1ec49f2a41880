"""Remove line sequences that are duplicated in the corpus, such as menus, footers and quoted passages.

A window of a few lines slides over each text, one line at a time. A rolling hash identifies candidate duplicates, and
only those are compared byte for byte. Texts are split into chunks at the boundaries between new and duplicate windows,
so a repeated passage is detected in full, regardless of its context or how other texts overlap it. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from uptake.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    original_column,
    packed,
    unpacked,
    updated_text_columns,
)
from uptake.llm.joins import salted_join
from uptake.llm.text import WORD_PATTERN, let, split_lines, word_count
from uptake.sources.storage import truncate_lineage


@dataclass(frozen=True)
class ChunkingSettings:
    """Sliding window settings for line deduplication.

    A window is `min_lines` consecutive non-blank lines (lines containing a word), or fewer if they total at least
    `min_words` words. Its rolling hash covers up to `window_lines` of those lines.
    """

    window_lines: int = 2
    min_lines: int = 2
    min_words: int = 51

    def __post_init__(self):
        if not 1 <= self.window_lines <= 64 or self.min_lines < 2 or self.min_words < 1:
            raise ValueError(
                "window_lines must be 1 to 64, min_lines at least 2, and min_words positive"
            )


def remove_duplicate_chunks(
    docs: DataFrame, settings: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_removed_chunks`` and ``n_removed_lines``, keeping every row.

    Among byte-identical windows, the earliest one in the document with the smallest ``doc_id`` is kept (nulls last,
    ties broken by text hash). The rest are removed, with adjacent or overlapping windows counted as one chunk. The
    first occurrence of a non-blank line is always kept. Blank lines are not compared: they are kept or removed with the
    preceding line, or with the following line at the start of a text. Null, blank and short single-line texts are
    unchanged; a text with every line removed becomes empty.

    Duplicate rows are treated as one document and get the same result. Other columns pass through, except that
    ``n_chars`` is recomputed and the two counts overwrite columns of the same name. Runtime is linear in text length,
    apart from sorting the candidates. Empty input returns no rows.
    """
    removed_spans = col("removed")
    removed_lines = aggregate(
        removed_spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    counts = {
        "n_removed_chunks": size(removed_spans).cast("bigint"),
        "n_removed_lines": removed_lines.cast("bigint"),
    }
    return unpacked(
        _with_removal_spans(docs, settings),
        updated_text_columns(docs, _remaining_text()) | counts,
    )


def deduplicate_and_drop_emptied(
    docs: DataFrame, settings: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Like `remove_duplicate_chunks`, but keep only the columns of `docs` and drop texts that lose every word."""
    rows = _with_removal_spans(docs, settings).filter(
        (size("removed") == 0) | _remaining_text().rlike(WORD_PATTERN)
    )
    return unpacked(rows, updated_text_columns(docs, _remaining_text()))


def _build_windows(lines: Column, settings: ChunkingSettings) -> Column:
    """Return each window's encoded span (``place``) and ``window_hash``. Spans include the window's blank lines."""

    def build_line_info(line: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            word_count(line).alias("words"),
            xxhash64(line).alias("hash"),
        )

    def windows_of_length(non_blank: Column, length: int) -> Column:
        def build_window(first_line: Column, index: Column) -> Column:
            members = [get(non_blank, index + offset) for offset in range(length)]
            required_words = (
                settings.min_words if length < settings.min_lines else length
            )
            # The sum is null if the window extends past the last line.
            has_min_words = sum(line["words"] for line in members) >= required_words
            start = when(index == 0, 0).otherwise(first_line["number"])
            stop = coalesce(get(non_blank, index + length)["number"], size(lines))
            window_hash = _rolling_hash(
                [line["hash"] for line in members[-settings.window_lines :]]
            )
            return when(
                has_min_words,
                struct(
                    _encode_span(start, stop).alias("place"),
                    window_hash.alias("window_hash"),
                ),
            )

        return array_compact(transform(non_blank, build_window))

    def build_all_windows(non_blank: Column) -> Column:
        return concat(
            *(
                windows_of_length(non_blank, length)
                for length in range(1, settings.min_lines + 1)
            )
        )

    return let(
        F.filter(transform(lines, build_line_info), lambda line: line["words"] > 0),
        build_all_windows,
    )


def _rolling_hash(line_hashes: list[Column]) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of consecutive lines."""
    last_hash, *previous_hashes = reversed(line_hashes)
    shifts_and_hashes = enumerate(previous_hashes, start=1)
    rotated = [
        shiftleft(h, shift).bitwiseOR(shiftrightunsigned(h, 64 - shift))
        for shift, h in shifts_and_hashes
    ]
    return reduce(lambda left, right: left.bitwiseXOR(right), rotated, last_hash)


def _with_removal_spans(docs: DataFrame, settings: ChunkingSettings) -> DataFrame:
    """Return the `packed` rows with a ``removed`` column holding the sorted spans to remove."""
    rows = packed(docs)
    candidates = truncate_lineage(_find_candidate_duplicates(docs, settings))

    def extract_windows(lines: Column) -> Column:
        return transform("places", lambda place: _window_with_content(lines, place))

    # Grouping by the raw bytes gives an exact comparison; each task shuffles at most one occurrence of a window.
    first_occurrences = (
        rows.join(candidates, DOC_KEY)
        .select(
            DOC_KEY,
            inline(
                let(
                    split_lines(original_column("text").cast("string")), extract_windows
                )
            ),
        )
        .groupBy("content")
        .agg(F.min(struct(DOC_KEY, "place")).alias("first"))
        .groupBy(col("first")[DOC_KEY].alias(DOC_KEY))
        .agg(collect_list("first.place").alias("firsts"))
    )
    duplicates = array_except("places", coalesce("firsts", array()))
    removals = candidates.join(first_occurrences, DOC_KEY, "left").select(
        DOC_KEY, let(transform(duplicates, _decode_span), _merge_spans).alias("removed")
    )
    return rows.join(removals, DOC_KEY, "left").withColumn(
        "removed", coalesce("removed", array())
    )


def _find_candidate_duplicates(
    docs: DataFrame, settings: ChunkingSettings
) -> DataFrame:
    """Collect each document's windows with a non-unique hash as ``places``, omitting documents that have none."""
    hashed_windows = let(
        split_lines(col("text")), lambda lines: _build_windows(lines, settings)
    )
    windows = truncate_lineage(
        select_keyed_texts(docs).select(DOC_KEY, inline(hashed_windows))
    )
    duplicate_hashes = (
        windows.groupBy("window_hash").count().filter("count > 1").select("window_hash")
    )
    candidates = salted_join(
        windows, duplicate_hashes, "window_hash", DOC_KEY, "left_semi"
    )
    return candidates.groupBy(DOC_KEY).agg(collect_set("place").alias("places"))


def _encode_span(start: Column, stop: Column) -> Column:
    """Encode a span as one bigint, because ``array_except`` hashes numbers but compares structs pairwise."""
    return shiftleft(start.cast("bigint"), 32) + (stop - start)


def _decode_span(place: Column) -> Column:
    """Decode an `_encode_span` value into zero-based ``(start, stop)`` line numbers, with `stop` exclusive."""
    start = shiftright(place, 32).cast("int")
    return _make_span(start, start + (place % 2**32).cast("int"))


def _make_span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _slice_by_span(items: Column, span: Column) -> Column:
    return F.slice(items, span["start"] + 1, span["stop"] - span["start"])


def _window_with_content(lines: Column, place: Column) -> Column:
    non_blank = F.filter(
        _slice_by_span(lines, _decode_span(place)),
        lambda line: line.rlike(WORD_PATTERN),
    )
    return struct(
        place.alias("place"),
        array_join(non_blank, "\n").cast("binary").alias("content"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans` and return them in order.

    With starts and stops sorted independently, a gap occurs wherever a stop is less than the next start.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return coalesce(
                get(sorted_spans, index)["stop"]
                < get(sorted_spans, index + 1)["start"],
                lit(True),
            )

        opening_spans = F.filter(
            sorted_spans, lambda _, index: has_gap_after(index - 1)
        )
        closing_spans = F.filter(sorted_spans, lambda _, index: has_gap_after(index))
        return zip_with(opening_spans["start"], closing_spans["stop"], _make_span)

    return let(
        zip_with(sort_array(spans["start"]), sort_array(spans["stop"]), _make_span),
        merge_sorted,
    )


def _remaining_text() -> Column:
    text = original_column("text").cast("string")
    spans = col("removed")

    def drop_removed_lines(lines: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["stop"], 0),
            array_append(spans["start"], size(lines)),
            _make_span,
        )
        return flatten(transform(gaps, lambda gap: _slice_by_span(lines, gap)))

    return when(
        size(spans) > 0, array_join(let(split_lines(text), drop_removed_lines), "\n")
    ).otherwise(text)
