"""Mix sources to target weights using Pareto order sampling.

A source's sampling rate is its target divided by its size. The integer part gives every document that many guaranteed
copies. The fractional part is filled by a sample with a fixed word budget: documents are ranked by the odds of a
uniform draw divided by the odds of their inclusion probability, and selected in that order until the budget is met.

Only ids and sizes are shuffled. Sampling reduces to one cutoff per source, which is then used to filter the texts.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from uptake.llm.documents import DOC_KEY, packed, unpacked
from uptake.llm.joins import lookup_join
from uptake.llm.text import sanitized_text, word_count
from uptake.operators.ordering import with_rank, with_running_totals
from uptake.sources.storage import truncate_lineage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
type Weighing = Callable[[DataFrame], DataFrame]

# Word count at which the default length-based preference is 0.5, between a fragment (0) and a long text (1).
_PREFERENCE_MIDPOINT_WORDS = 200
_DRAW_BITS = 52


def weights_by_name(weights: Mapping[str | None, float]) -> Weighing:
    """Return a function that assigns weights by source name, defaulting to 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> Weighing:
    """Return a function that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((col("rank") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[index]
        return with_rank(sources, [], [asc_nulls_last("source")]).select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    A budget of `volume` times the corpus word count is split among sources by weight, with each source capped at
    `max_copies` times its size.

    `preference` names a column of scores from 0 to 1 (null and NaN count as 0.5), such as a quality score. Within a
    source, higher-scoring documents are more likely to be sampled. If unset, longer texts are preferred to fragments.
    """

    weighing: Weighing
    volume: float = 1.0
    max_copies: int = 2
    preference: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The plan has ``doc_id``, the word counts ``size``, ``source_size``, ``target`` and ``taken``, and the sampling
    details ``source``, ``copies`` and ``inclusion``.

    Each source's sampled word count is within half a document of its target. Null is treated as a regular source. Null
    and empty texts have size 0 and are never sampled. Texts are counted in full, regardless of length. Random draws
    depend only on the seed, id and text, so results are deterministic; ties go to the smaller id. Duplicate rows are
    each counted but are sampled together as one document. Other columns are ignored. Empty input returns no rows.
    """
    doc_sizes = truncate_lineage(
        _compute_sizes_and_preferences(docs, settings).select(
            DOC_KEY, "source", "source_key", "size", "preference"
        )
    )
    return _with_copy_counts(
        doc_sizes, _compute_quotas(doc_sizes, settings), settings
    ).select(
        col(DOC_KEY)["doc_id"].alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
        "inclusion",
    )


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row of `docs` as many times as `plan_mix` specifies, preserving all columns."""
    rows = _compute_sizes_and_preferences(docs, settings)
    doc_sizes = truncate_lineage(
        rows.select(DOC_KEY, "source", "source_key", "size", "preference")
    )
    planned_rows = _with_copy_counts(
        rows, _compute_quotas(doc_sizes, settings), settings
    )
    return unpacked(
        planned_rows.withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
    )


def _compute_sizes_and_preferences(docs: DataFrame, settings: MixSettings) -> DataFrame:
    source = col("source").cast("string")
    raw_score = (
        col(settings.preference).cast("double") if settings.preference else lit(None)
    )
    rows = packed(
        docs,
        source=source,
        source_key=coalesce(md5(source), lit("")),
        size=word_count(sanitized_text()),
        given=raw_score,
    )
    if settings.preference:
        imputed_score = coalesce(nanvl("given", lit(0.5)), lit(0.5))
        return rows.withColumn(
            "preference", greatest(lit(0.0), least(lit(1.0), imputed_score))
        )
    return rows.withColumn(
        "preference", col("size") / (col("size") + _PREFERENCE_MIDPOINT_WORDS)
    )


def _compute_quotas(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per source with its target and ``cutoff``, the sort key of its last sampled document."""
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        # Decimal sums are order-independent, which keeps the ranking deterministic across runs.
        F.sum((col("size") * col("preference")).cast("decimal(18,6)"))
        .cast("double")
        .alias("preferred_size"),
    )
    targets = truncate_lineage(
        _with_targets(settings.weighing(truncate_lineage(sources)), settings)
    )

    candidates = (
        _with_ranking(lookup_join(doc_sizes, targets, "source_key", DOC_KEY), settings)
        .filter((col("size") > 0) & (col("inclusion") > 0))
        .groupBy("source_key", "sample_size", "odds_ratio", DOC_KEY)
        .agg(F.sum("size").alias("words"))
    )
    cutoffs = (
        with_running_totals(
            candidates, ["source_key"], ["odds_ratio", DOC_KEY], ["words"]
        )
        .filter(col("words_through") - col("words") / 2 <= col("sample_size"))
        .groupBy("source_key")
        .agg(F.max(struct("odds_ratio", DOC_KEY)).alias("cutoff"))
    )
    return targets.join(cutoffs, "source_key", "left")


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate targets by water-filling: every source gets the same words per unit of weight, up to its ceiling.

    Sources saturate in order of ceiling per unit of weight. Each source gives a candidate level, found by assuming all
    earlier sources are saturated and splitting the remaining budget among the rest. The true level is the maximum.
    """
    weight = col("weight")
    ceiling = col("ceiling")
    capacity = when(weight > 0, col("source_size") * settings.max_copies).otherwise(0)
    sources = truncate_lineage(
        sources.withColumns(
            {"ceiling": capacity, "full_at": try_divide(capacity, weight)}
        )
    )
    totals = with_running_totals(
        sources, [], ["full_at", "source_key"], ["ceiling", "weight", "source_size"]
    )
    remaining_words = settings.volume * col("source_size_total") - (
        col("ceiling_through") - ceiling
    )
    remaining_weight = col("weight_total") - col("weight_through") + weight
    level = (
        totals.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(ceiling.cast("double"), level * weight)
    return sources.select(
        "source_key", "source_size", "preferred_size", target.alias("target")
    )


def _with_ranking(df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add guaranteed copies (``certain``), the ``inclusion`` probability of one more, and the ``odds_ratio`` sort key.

    Probabilities are adjusted relative to the source's mean preference, so the expected word count is exactly
    ``sample_size``.
    """
    source_size = greatest("source_size", lit(1))
    sampling_rate = col("target") / source_size
    guaranteed_copies = floor(sampling_rate)
    fraction = sampling_rate - guaranteed_copies
    probability = fraction + fraction * (1 - fraction) * (
        col("preference") - col("preferred_size") / source_size
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(settings.seed), DOC_KEY), 64 - _DRAW_BITS) + 0.5
    ) / 2**_DRAW_BITS
    return df.withColumns(
        {
            "certain": guaranteed_copies,
            "sample_size": col("target") - guaranteed_copies * source_size,
            "inclusion": probability,
            "odds_ratio": try_divide(
                draw * (1 - probability), (1 - draw) * probability
            ),
        }
    )


def _with_copy_counts(
    df: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    within_cutoff = struct("odds_ratio", DOC_KEY) <= col("cutoff")
    extra_copy = when((col("inclusion") > 0) & within_cutoff, 1).otherwise(0)
    copies = when(col("size") > 0, col("certain") + extra_copy).otherwise(0).cast("int")
    return _with_ranking(
        lookup_join(df, quotas, "source_key", DOC_KEY), settings
    ).withColumn("copies", copies)
