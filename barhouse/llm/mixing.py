"""Resample sources to target weights using only native DataFrame functions.

Word counts are summed per source, and a word budget is allocated across sources by weight. A source's
sampling rate is its target divided by its size. Each document is emitted floor(rate) times, plus once
more if its hash-based uniform draw is below the fractional part of the rate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.columns import unique_column_name, uniform, word_count
from barhouse.llm.frames import with_lookup
from barhouse.operators.ordering import with_position
from barhouse.sources.scratch import materialise


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    If ``weights`` is a mapping, unlisted sources are excluded. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, nulls last. ``budget`` is the target word
    count as a multiple of the corpus size, and ``max_rate`` caps the sampling rate of each source.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_rate: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def compute_source_targets(
    documents: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each source's row count (``documents``), word count (``source_size``), ``weight`` and ``target``.

    Budget above a source's cap is redistributed to the others by weight until no source exceeds its cap.
    """
    source_sizes = documents.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum(word_count()).alias("source_size")
    )
    sources = materialise(
        _with_weights(materialise(source_sizes, "sources"), config.weights),
        "weighted-sources",
    )
    max_words = F.col("source_size") * float(config.max_rate)
    words_per_weight = _solve_words_per_weight(sources, max_words, config.budget)
    return sources.withColumn(
        "target", F.least(max_words, F.col("weight") * words_per_weight)
    )


def with_copies(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``."""
    plan_col = unique_column_name(documents, "plan")
    source_cols = {name: F.col(plan_col)[name] for name in ("source_size", "target")}
    with_plan = _with_sampling_plan(documents, config, plan_col)
    return with_plan.withColumns(
        {**source_cols, "copies": _sample_copy_count(F.col(plan_col), config)}
    ).drop(plan_col)


def mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample the (doc_id, text, source, ...) rows to match the configured mix.

    Null is treated as a separate source. A null text counts as zero words and is sampled at its source's
    rate; sources with no words are dropped. Duplicate rows all count towards the source size and get the
    same copy count. Empty input returns no rows. The result is deterministic regardless of partitioning.
    """
    plan_col, copy_col = (
        unique_column_name(documents, prefix) for prefix in ("plan", "copy")
    )
    exploded_copies = F.explode(
        F.array_repeat(
            F.lit(0), _sample_copy_count(F.col(plan_col), config).cast("int")
        )
    )
    return (
        _with_sampling_plan(documents, config, plan_col)
        .withColumn(copy_col, exploded_copies)
        .drop(plan_col, copy_col)
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = with_position(sources, [], [F.col("source").isNull(), "source"])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", F.get(weight_array, weight_index)).drop(
        "position"
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Find the words per unit of weight at which the targets sum to the budget.

    Uses water-filling: each iteration caps the sources that exceed ``max_words`` and reallocates the rest.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > max_words
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_sampling_plan(
    documents: DataFrame, config: MixConfig, output_col: str
) -> DataFrame:
    plans = compute_source_targets(documents, config).select(
        F.col("source").alias("key"),
        F.col("documents").alias("weight"),
        F.struct("source_size", "target").alias("value"),
    )
    return with_lookup(
        documents,
        F.col("source"),
        plans,
        output_col,
        spread_by=F.xxhash64("doc_id", "text"),
    )


def _sample_copy_count(plan: Column, config: MixConfig) -> Column:
    rate = F.coalesce(F.try_divide(plan["target"], plan["source_size"]), F.lit(0.0))
    has_extra_copy = uniform(config.seed, "doc_id", "text") < rate - F.floor(rate)
    return F.floor(rate) + has_extra_copy.cast("long")
