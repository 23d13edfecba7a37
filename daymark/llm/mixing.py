"""Mix sources according to target weights using systematic sampling.

Each document's expected copy count is ``target / source_size``. These expectations are accumulated
within each source from a single random offset, and a document is sampled once for every integer
the cumulative sum crosses at that row. Documents are sorted by size, which implicitly stratifies
the sample: a source deviates from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm import frames
from daymark.llm.words import WORD_PATTERN
from daymark.operators.distribution import broadcast_if_small, join_salted

# Adds an integer ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, int], default: int = 0) -> Weighting:
    """Assign weights by source name. The ``None`` key matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = [
            F.lit(value)
            for pair in weights.items()
            if pair[0] is not None
            for value in pair
        ]
        named_weight = F.try_element_at(
            F.create_map(*entries).cast("map<string, long>"), F.col("source")
        )
        null_source_weight = F.when(F.col("source").isNull(), F.lit(weights.get(None)))
        return sources.withColumn(
            "weight", F.coalesce(named_weight, null_source_weight, F.lit(default))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[int]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("need some weights, none of them negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = frames.with_prefix_sums(
            flagged, {"rank": F.lit(1)}, ["unnamed", "source"]
        )
        weight = F.lit(list(cycle))[F.col("rank") % len(cycle)]
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts follow the weights.

    The targets sum to ``share`` of the total word count. Each is capped at ``max_copies`` times its
    source's size, and any excess is redistributed by weight to the other sources, up to their caps.
    Null text has size 0, and a null source is treated as its own source. Rows with a null
    ``doc_id`` are dropped, duplicate rows count as separate documents, and other columns are
    ignored. The result is deterministic for a given seed.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (the sampled
    word count), ``source`` and the number of ``copies``.
    """
    sampled = _assign_copy_counts(
        _count_words(docs), weighting, share, max_copies, seed
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "key.source", "copies"
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`plan_mix`.

    Rows with the same id and source share a join key, so each gets the rounded mean of their copy
    counts.
    """
    plan = plan_mix(docs, weighting, share, max_copies, seed).groupBy(
        "doc_id", "source"
    )
    plan = plan.agg(F.round(F.avg("copies")).cast("int").alias("copies")).filter(
        "copies > 0"
    )
    plan = broadcast_if_small(plan)
    rows = docs.select(F.struct("*").alias("row"))
    join_condition = F.expr("row.doc_id = doc_id AND string(row.source) <=> source")
    replicated = rows.join(plan, join_condition).select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select("row.*")


def _count_words(docs: DataFrame) -> DataFrame:
    size = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct(F.col("source").cast("string").alias("source"))
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        join_key.alias("key"),
        size.cast("long").alias("size"),
    )
    return frames.settle(doc_sizes.dropna(subset="doc_id"))


def _assign_copy_counts(
    doc_sizes: DataFrame, weighting: Weighting, share: float, max_copies: int, seed: int
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies must be positive")
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighted = weighting(sources.withColumn("source", F.col("key.source")))
    targets = _with_targets(weighted, share, max_copies).select(
        "key", "source_size", "target"
    )
    hashed = doc_sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    ranked = frames.with_prefix_sums(
        hashed, {"place": F.lit(1)}, ["size", "draw"], within="key"
    )
    joined = join_salted(ranked, targets, ["key"], salt_by="doc_id")
    # Use exact decimals so that rounding error never adds a copy, however large the source.
    sample_rate = F.expr(
        f"least(nvl(try_divide(target, source_size), 0), {max_copies})"
    )
    sample_rate = sample_rate.cast("decimal(20, 12)")
    offset = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 32) / 2.0**32

    def cumulative_copies(n_docs: Column) -> Column:
        return F.floor(
            offset.cast("decimal(13, 12)") + n_docs.cast("decimal(15, 0)") * sample_rate
        )

    copies = cumulative_copies(F.col("place") + 1) - cumulative_copies(F.col("place"))
    return joined.withColumn("copies", copies.cast("long"))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by water-filling, adding ``target = min(room, level * weight)``.

    Sources saturate in order of capacity (``room``) per unit of weight. Assuming any prefix of them
    is saturated gives a lower bound on the level, and the correct prefix gives the exact level, so
    the level is the maximum over all prefixes.
    """
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(
        0
    )
    sources = sources.withColumn("room", capacity).withColumn(
        "full_at", F.try_divide("room", "weight")
    )
    prefix_sum_cols = {"room_before": F.col("room"), "weight_before": F.col("weight")}
    sources = frames.settle(
        frames.with_prefix_sums(sources, prefix_sum_cols, ["full_at", "key"])
    )
    total_size, total_weight = frames.collect_sums(sources, "source_size", "weight")
    candidate_level = F.try_divide(
        share * total_size - F.col("room_before"), total_weight - F.col("weight_before")
    )
    level = sources.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", F.least("room", level * F.col("weight")))
