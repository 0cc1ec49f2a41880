"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of a session, the previous stage's output, and the data directory. Its result is written to
Parquet and read back, so losing an executor only requires recomputing the current stage.

All stages accept nulls in any column, empty and very long texts, duplicate rows, extra columns of any name and empty
tables; the underlying operators document how each case is handled. All but the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.llm.byte_bpe import encode_documents
from uptake.llm.host_rules import filter_by_quality
from uptake.llm.jaccard_join import SimilaritySettings, drop_near_duplicates
from uptake.llm.jobs import TRAINING_MIX, load_multilingual_vocabulary, read_table
from uptake.llm.line_dedup import deduplicate_and_drop_emptied
from uptake.llm.mixing import mix_documents
from uptake.sources.storage import new_work_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or whose source mostly fails them."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks from all but the first document containing them, and drop documents left empty."""
    return deduplicate_and_drop_emptied(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, min_percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet the per-source targets. Texts with no words are dropped."""
    return mix_documents(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and the decoded bytes. Null text yields no tokens."""
    return encode_documents(
        docs,
        load_multilingual_vocabulary(),
        ["n_tokens", "ids", "ids_sha256", "decoded_sha256"],
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Stage outputs remain in a new subdirectory of the shared directory."""
    work_dir = new_work_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
