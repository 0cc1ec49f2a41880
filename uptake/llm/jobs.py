"""Jobs that run the corpus operators with production settings, given a Spark session and a data directory."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from uptake.llm.attention_classifier import fit_quality_classifier, score_quality
from uptake.llm.backoff_lm import score_texts
from uptake.llm.byte_bpe import Vocabulary, encode_documents
from uptake.llm.documents import DOC_KEY
from uptake.llm.host_rules import evaluate_documents
from uptake.llm.jaccard_join import SimilaritySettings, cluster_near_duplicates
from uptake.llm.language_id import fit_language_models, identify_languages
from uptake.llm.line_dedup import remove_duplicate_chunks
from uptake.llm.mixing import MixSettings, plan_mix, round_robin_weights
from uptake.llm.posting_lists import build_index
from uptake.llm.surrogates import replace_personal_data
from uptake.sources.tables import table_path

logger = logging.getLogger(__name__)

TRAINING_MIX = MixSettings(round_robin_weights([5, 2, 1]), volume=1.5, max_copies=2)
SURROGATE_KEY_CONF = "spark.uptake.surrogateSecret"

_DEMO_KEY = "not a secret"
_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that also appear in an earlier one."""
    return remove_duplicate_chunks(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals, failed rules, host result and ``kept`` flag."""
    results = evaluate_documents(read_table(spark, data_dir, "documents")).drop(DOC_KEY)
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _move_columns_first(
        results, "doc_id", *signal_columns, "base_failed", "kept"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values, using the key in ``spark.uptake.surrogateSecret``."""
    key = spark.conf.get(SURROGATE_KEY_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        logger.warning(
            "%s is not set, so anyone can test guesses at the replaced values",
            SURROGATE_KEY_CONF,
        )
    return replace_personal_data(read_table(spark, data_dir, "documents"), key.encode())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_models(docs.filter(~held_out)))
    return _move_columns_first(
        predictions.withColumn("held_out", held_out), "doc_id", "held_out"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under an n-gram model, holding out one of seven folds from training."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), learn_from=~in_fold(2, of=7)
    )
    return _move_columns_first(
        scores.withColumn("held_out", ~col("trained_on")).drop("trained_on"),
        "doc_id",
        "held_out",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier, holding out the labels of one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, of=3)
    model = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    extra_columns = {
        "held_out": held_out,
        "predicted": (col("score") >= 0.5).cast("int"),
    }
    return _move_columns_first(
        score_quality(docs, model).withColumns(extra_columns),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and an 85% Jaccard threshold."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=4, min_percent=85),
    )
    return clusters.drop(DOC_KEY, "component")


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs,
        load_multilingual_vocabulary(tokenizer_dir),
        ["n_tokens", "ids_sha256", "decoded_sha256"],
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), count=20
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / _VOCABULARY_FILE
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo `of`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names, *(name for name in df.columns if name not in names))
