"""Document quality scoring with gated attention over passages (Ilse, Tomczak and Welling, 2018).

This is multiple instance learning: labels apply to whole documents, but quality problems may affect only a few
passages. Each passage is encoded, attention weights are learned from the document labels, and the weighted mean of the
embeddings is scored. The model is trained on a bounded sample that Spark selects and featurizes; scoring is a single
pass over the texts with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, ceil, col, greatest, lit, xxhash64

from uptake.functions.arrays import encode_binary_column, decode_binary_column
from uptake.llm.documents import doc_id
from uptake.llm.kernels import (
    flatten_bytes,
    lengths_to_segment_ids,
    split_words,
    lengths_to_offsets,
    iter_text_blocks,
    word_hashes,
)
from uptake.llm.samples import hash_sample
from uptake.llm.text import sanitized_text, word_count
from uptake.operators.batches import map_batches
from uptake.sources.storage import truncate_lineage

PASSAGE_WORDS = 64

_BLOCK_BYTES = 2 * 2**20
_WORD_BUCKETS = 32
# Byte classes for the frequency features. Each punctuation mark has its own class; unlisted bytes share a final one.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_WORD_STATISTICS = 6
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_BUCKETS + _NUM_WORD_STATISTICS


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for the quality classifier.

    The sample is capped at `max_documents` labelled documents and `max_passages` total passages; documents are never
    truncated. Training runs for `steps` steps, or fewer if long documents would exhaust `max_passage_visits`.
    """

    max_documents: int = 8000
    max_passages: int = 100_000
    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 800
    documents_per_step: int = 64
    max_passage_visits: int = 3_000_000
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


class PassageBags(NamedTuple):
    """Passage features concatenated in document order, and each document's passage count (at least one)."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_indices: np.ndarray) -> PassageBags:
        sizes = self.sizes[doc_indices]
        shifts = (
            lengths_to_offsets(self.sizes)[doc_indices] - lengths_to_offsets(sizes)[:-1]
        )
        return PassageBags(
            self.features[np.arange(sizes.sum()) + np.repeat(shifts, sizes)], sizes
        )


class _ForwardPass(NamedTuple):
    """Activations from one forward pass. `pooled` and `scores` are per document; the rest are per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    proposal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model with learned `weights`. `centre` and `spread` standardize the input features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, features: np.ndarray, settings: TrainingSettings
    ) -> GatedAttention:
        """Initialize a model with scaling statistics from `features`. It scores every document 0.5 until trained."""
        rng = np.random.default_rng(settings.seed)
        hidden_dim = settings.hidden_units
        attention_dim = settings.attention_units
        shapes = {
            "encoder": [_NUM_FEATURES, hidden_dim],
            "proposal": [hidden_dim, attention_dim],
            "gate": [hidden_dim, attention_dim],
            "focus": [attention_dim],
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(hidden_dim),
            "output": np.zeros(hidden_dim),
            "output_bias": np.zeros(1),
        }
        sample = features if len(features) else np.zeros((1, _NUM_FEATURES))
        # Floor the standard deviation so a feature with low variance in the sample cannot dominate at inference time.
        return cls(
            sample.mean(axis=0, dtype=np.float64),
            np.maximum(sample.std(axis=0, dtype=np.float64), 0.1),
            weights,
        )

    def trace(self, bags: PassageBags) -> _ForwardPass:
        weights = self.weights
        offsets = lengths_to_offsets(bags.sizes)[:-1]
        doc_indices = lengths_to_segment_ids(bags.sizes)
        inputs = (bags.features - self.centre) / self.spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        proposal = np.tanh(encoded @ weights["proposal"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (proposal * gate) @ weights["focus"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, offsets)[doc_indices]
        )
        attention /= np.add.reduceat(attention, offsets)[doc_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(inputs, encoded, proposal, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        doc_indices = lengths_to_segment_ids(bags.sizes)
        inputs, encoded, proposal, gate, attention, pooled, scores = self.trace(bags)
        grad_logits = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, weights["output"])[doc_indices]
        grad_attention_logits = attention * (
            grad_pooled * (encoded - pooled[doc_indices])
        ).sum(axis=1)
        grad_product = np.outer(grad_attention_logits, weights["focus"])
        grad_proposal = grad_product * gate * (1 - proposal**2)
        grad_gate = grad_product * proposal * gate * (1 - gate)
        grad_encoded = (
            attention[:, None] * grad_pooled
            + grad_proposal @ weights["proposal"].T
            + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ grad_preactivation,
            "proposal": encoded.T @ grad_proposal,
            "gate": encoded.T @ grad_gate,
            "focus": grad_attention_logits @ (proposal * gate),
            "encoder_bias": grad_preactivation.sum(axis=0),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def fit_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> GatedAttention:
    """Train a classifier for ``quality`` (0 or 1, keyed by ``doc_id``) on a hash-based sample of labelled documents.

    Other label values and null IDs are ignored. Duplicate IDs use the mean label and the first text in sort order.
    If there are no labelled documents, every text with at least one word scores 0.5.
    """
    sample_df = map_batches(
        _sample_training_docs(docs_df, labels_df, settings),
        _encode_sample,
        "draw bigint, label double, features binary",
    )
    sample_table = sample_df.toArrow().sort_by("draw")
    values, lengths = decode_binary_column(
        sample_table["features"].combine_chunks(), np.float32
    )
    return fit_bags(
        PassageBags(values.reshape(-1, _NUM_FEATURES), lengths // _NUM_FEATURES),
        sample_table["label"].to_numpy(),
        settings,
    )


def fit_bags(
    bags: PassageBags, labels: np.ndarray, settings: TrainingSettings
) -> GatedAttention:
    """Train the model with AdamW, decaying the learning rate linearly to zero."""
    model = GatedAttention.untrained(bags.features, settings)
    if not len(labels):
        return model
    rng = np.random.default_rng(settings.seed)
    first_moments = dict.fromkeys(model.weights, 0.0)
    second_moments = dict.fromkeys(model.weights, 0.0)
    batch_size = min(settings.documents_per_step, len(labels))
    num_steps = min(
        settings.steps,
        math.ceil(settings.max_passage_visits / (batch_size * bags.sizes.mean())),
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.choice(len(labels), batch_size, replace=False)
        learning_rate = settings.learning_rate * (1 - (step - 1) / num_steps)
        for name, gradient in model.gradients(
            bags.take(batch_indices), labels[batch_indices]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            model.weights[name] -= learning_rate * (
                update + settings.weight_decay * model.weights[name]
            )
    return model


def score_quality(docs_df: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_passages``, ``key_passage`` and ``key_attention`` for each row.

    ``key_passage`` is the zero-based index of the passage with the highest attention weight; ties go to the first.
    Null, empty and blank texts count as one passage and score 0. Texts are never truncated. Duplicate rows get
    identical results, extra columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            bags = extract_passage_features(block["text"])
            activations = model.trace(bags)
            offsets = lengths_to_offsets(bags.sizes)[:-1]
            # Floating-point error in matrix products varies by row, so round to give identical texts identical results.
            scores = activations.scores.round(9)
            attention = activations.attention.round(9)
            scores[~bags.features[offsets].any(axis=1)] = 0
            key_passages = np.lexsort((-attention, lengths_to_segment_ids(bags.sizes)))[
                offsets
            ]
            columns = [
                block["doc_id"],
                scores,
                bags.sizes,
                key_passages - offsets,
                attention[key_passages],
            ]
            yield pa.record_batch(
                columns,
                names=["doc_id", "score", "n_passages", "key_passage", "key_attention"],
            )

    schema = "doc_id bigint, score double, n_passages bigint, key_passage bigint, key_attention double"
    return map_batches(
        docs_df.select(doc_id(), sanitized_text().alias("text")), score_batches, schema
    )


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and compute their features.

    The features are byte class frequencies, hashed word frequencies, and word length and repetition statistics.
    All features are zero for a text with no words.
    """
    words = split_words(texts)
    bag_sizes = np.maximum(-(-words.lengths // PASSAGE_WORDS), 1)
    num_passages = int(bag_sizes.sum())
    doc_indices = lengths_to_segment_ids(words.lengths)
    word_positions = (
        np.arange(len(doc_indices)) - lengths_to_offsets(words.lengths)[doc_indices]
    )
    passage_ids = (
        lengths_to_offsets(bag_sizes)[doc_indices]
        + word_positions * bag_sizes[doc_indices] // words.lengths[doc_indices]
    )

    def build_count_matrix(
        row_indices: np.ndarray, col_indices: np.ndarray, num_cols: int
    ) -> np.ndarray:
        return np.bincount(
            row_indices * num_cols + col_indices, minlength=num_passages * num_cols
        ).reshape(num_passages, num_cols)

    def count_distinct(values: np.ndarray) -> np.ndarray:
        packed_keys = np.sort(passage_ids << 32 | values & 0xFFFFFFFF)
        return np.bincount(
            packed_keys[np.diff(packed_keys, prepend=-1) != 0] >> 32,
            minlength=num_passages,
        )

    word_bytes, word_offsets = flatten_bytes(words.vocabulary.take(words.ids))
    hashes = word_hashes(words.spellings()).view(np.int64)[words.ids]
    prev_hashes = np.where(word_positions > 0, np.roll(hashes, 1), 0)
    byte_class_counts = build_count_matrix(
        np.repeat(passage_ids, np.diff(word_offsets)),
        _BYTE_CLASS_LOOKUP.take(word_bytes),
        len(_BYTE_CLASSES) + 1,
    )
    bucket_counts = build_count_matrix(
        passage_ids, hashes % _WORD_BUCKETS, _WORD_BUCKETS
    )
    num_bytes = byte_class_counts.sum(axis=1)
    num_words = bucket_counts.sum(axis=1)
    inv_num_words = 1 / np.maximum(num_words, 1)
    statistics = [
        np.log1p(num_words),
        np.log1p(num_bytes * inv_num_words),
        np.sqrt(
            np.bincount(passage_ids, np.log(np.diff(word_offsets)) ** 2, num_passages)
            * inv_num_words
        ),
        count_distinct(hashes) * inv_num_words,
        count_distinct(hashes + (prev_hashes >> 32)) * inv_num_words,
        np.bincount(passage_ids[hashes == prev_hashes], minlength=num_passages)
        * inv_num_words,
    ]
    frequencies = [
        np.sqrt(byte_class_counts / np.maximum(num_bytes, 1)[:, None]),
        bucket_counts * inv_num_words[:, None],
    ]
    return PassageBags(
        np.column_stack([*frequencies, *statistics]).astype(np.float32), bag_sizes
    )


def _sample_training_docs(
    docs_df: DataFrame, labels_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample labelled documents for training, returning ``draw`` (the sampling hash), ``label`` and ``text``."""
    labelled_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg("quality").alias("label"))
        .join(docs_df.select(doc_id()).distinct(), "doc_id")
        .withColumn("draw", xxhash64(lit(settings.seed), "doc_id"))
    )
    sampled_ids_df = hash_sample(
        truncate_lineage(labelled_df), col("draw"), settings.max_documents
    )
    texts_df = docs_df.select(doc_id(), sanitized_text().alias("text")).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    sample_df = truncate_lineage(
        texts_df.groupBy("draw", "label").agg(F.min("text").alias("text"))
    )

    # The unpartitioned window and the broadcast below stay small: they hold counts for at most `max_documents` rows.
    passage_count = greatest(ceil(word_count(col("text")) / PASSAGE_WORDS), lit(1))
    within_limit_df = (
        sample_df.select("draw", passage_count.alias("passages"))
        .filter(col("passages") <= settings.max_passages // 2)
        .withColumn("so_far", F.sum("passages").over(Window.orderBy("draw")))
        .filter(col("so_far") <= settings.max_passages)
    )
    return sample_df.join(broadcast(within_limit_df), "draw", "left_semi")


def _encode_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        bags = extract_passage_features(block["text"])
        features = encode_binary_column(bags.features, bags.sizes * _NUM_FEATURES)
        yield pa.record_batch(
            {"draw": block["draw"], "label": block["label"], "features": features}
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
