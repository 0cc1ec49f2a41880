"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from uptake.sources.tables import create_local_table

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' internal columns, plus other problematic column names.
CONFLICTING_COLUMNS = """doc row _salt _slice rank count size words lines spans removed host Kept score tag draw edits entities
    entity component copies copy target weight source_key given n_removed_lines held_out ids a.b""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def table(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    return create_local_table(
        spark,
        [(*doc, None if doc.text is None else len(doc.text)) for doc in docs],
        DOC_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS),
        expr("map(1, 2) as notes"),
    )


def load_docs(data_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def generate_text(seed: int, n_words: int, words_per_line: int = 8) -> str:
    """Generate a random word sequence that is unique to the seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("aeioklmnst", k=rng.randint(3, 6))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def spark_xxhash64(text: str | None) -> int:
    """Return the same hash as Spark's xxhash64 for a string."""
    return (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    )


def document_order(doc: Doc) -> tuple:
    return doc.doc_id is None, doc.doc_id or 0, spark_xxhash64(doc.text)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


EDGE_CASE_DOCS = [
    Doc(900, None),
    Doc(901, ""),
    Doc(902, " \n\t\n\n \r\n"),
    Doc(903, "12345 !!! 678", None, None),
    Doc(904, "Ünïcode ÀB 漢字 😀 tab\tand\x0bfeed\x1c\x85 \x00 it's"),
    Doc(905, "Two words"),
    Doc(906, "two  WORDS"),
    Doc(None, None, None, None),
    Doc(None, generate_text(900, 70)),
    Doc(None, generate_text(901, 70), source=None),
    # A duplicate row, and a different text with the same id.
    Doc(907, generate_text(902, 90)),
    Doc(907, generate_text(902, 90)),
    Doc(907, generate_text(903, 60)),
    Doc(-5, generate_text(900, 70)),
    Doc(908, generate_text(904, 60_000)),
    Doc(909, "x" * 200_000),
]
