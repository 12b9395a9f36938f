"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Every document gets a sampling hash. A source is repeated in full as many times as its target allows, then sampled
up to the hash at which the target is met. That threshold is found from a histogram of sizes by source
and hash bucket, in which only the bucket containing the boundary is refined. All budgets use the same
hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemates.llm.columns import (
    record,
    text_key,
    sanitized_text,
    with_lookup,
    word_count,
)
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.ordered import with_row_index

# A function that adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

DRAW_BITS = 60
BUCKET_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name; the ``None`` key matches the null source."""
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    weight = F.lit([float(value) for value in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(sources, [], [F.asc_nulls_last("source")], "place")
        return indexed.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and ``budget``, with its sampling hash ``draw`` and its number of ``copies``.

    A budget is a multiple of the corpus's total ``size``, which defaults to word count. It is allocated to sources
    by weight. Each ``target`` is capped at ``max_repeats`` times its ``source_size``; the excess is redistributed to
    the other sources, or left unused if all are capped. ``taken`` is size times copies, and its total per source
    is within half a document of the target. The result does not depend on row order or partitioning.

    Null is treated as its own source, and a null or negative weight or size counts as 0. Documents of size 0,
    such as null texts, get no copies. Rows with the same ``doc_id`` and text have the same hash and are included or
    excluded together. Empty input gives no rows.
    """
    if not budgets or min(budgets) < 0 or max_repeats <= 0:
        raise ValueError(
            "Give at least one budget, none of them negative, and a positive max_repeats"
        )
    size = F.greatest(
        (word_count(sanitized_text()) if size is None else size).cast("long"), F.lit(0)
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_key()), 64 - DRAW_BITS
    )
    docs = docs.withColumns({"size": size, "draw": sampling_hash})
    with Scratch() as scratch:
        hashed_docs = scratch.write(docs.select("source", "size", "draw"))
        sources = weight_fn(
            hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = scratch.write(
            sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        thresholds = _find_sampling_thresholds(
            hashed_docs.filter("size > 0"),
            source_targets(sources, budgets, max_repeats),
            scratch,
        )

    def assign_copies(matched: Column) -> Column:
        extra_copy = (F.col("draw") < matched["threshold"]).cast("long")
        copies = F.when(F.col("size") > 0, matched["passes"] + extra_copy).otherwise(0)
        plan_cols = {
            name: matched[name] for name in ("budget", "source_size", "target")
        }
        return record(**plan_cols, copies=copies, taken=copies * F.col("size"))

    return with_lookup(docs, thresholds, {"source": F.col("source")}, assign_copies)


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Explode each row from ``plan_mix`` into one row per copy, numbered by a one-based ``copy_no``."""
    return plan.filter("copies > 0").withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copies"))
    )


def source_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute the ``target`` size per ``source`` and ``budget`` from each source's ``source_size`` and ``weight``."""
    cap = F.col("source_size") * float(max_repeats)
    targets = [
        record(
            budget=F.lit(float(budget)),
            target=F.least(
                cap, F.col("weight") * _target_per_weight(sources, budget, cap)
            ),
        )
        for budget in sorted(set(budgets))
    ]
    return sources.select("source", "source_size", F.inline(F.array(*targets)))


def _target_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Compute the target size per unit of weight by water-filling, redistributing the excess from capped sources."""
    unit_target, weight = 0.0, F.col("weight")
    while True:
        is_capped = cap <= weight * unit_target
        sums = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sums.first()
        )
        if not uncapped_weight or (
            budget * total_size - capped_size
        ) / uncapped_weight <= unit_target * (1 + 1e-12):
            return unit_target
        unit_target = (budget * total_size - capped_size) / uncapped_weight


def _find_sampling_thresholds(
    hashed_docs: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each target's number of full ``passes`` and the hash ``threshold`` below which documents get an extra copy.

    While a target is unresolved (``open``), ``threshold`` is the start of its boundary bucket and ``missing`` is
    the size still needed from that bucket.
    """
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining = F.col("target") - passes * F.col("source_size")
    state = targets.withColumns(
        {
            "passes": passes,
            "missing": remaining,
            "threshold": F.lit(0).cast("long"),
            "open": remaining > 0,
        }
    )
    for bits in range(DRAW_BITS, 0, -BUCKET_BITS):
        refined = skew_join(
            state,
            _refine_boundaries(hashed_docs, state.filter("open"), bits),
            ["source", "budget"],
            "left",
        )
        updates = {
            name: F.coalesce(f"next.{name}", name)
            for name in ("missing", "threshold", "open")
        }
        state = scratch.write(refined.withColumns(updates).drop("next"), replaces=state)
        if state.filter("open").isEmpty():
            break
    return write_scratch_table(state.drop("missing", "open"))


def _refine_boundaries(
    hashed_docs: DataFrame, state: DataFrame, bits: int
) -> DataFrame:
    """Split each boundary bucket of ``2 ** bits`` hash values, and find the sub-bucket containing the boundary."""
    state = state.select(
        "source", "budget", "missing", F.shiftright("threshold", bits).alias("parent")
    )
    bucketed_docs = hashed_docs.withColumn("parent", F.shiftright("draw", bits))
    histogram = (
        skew_join(
            bucketed_docs,
            state.select("source", "parent"),
            ["source", "parent"],
            "left_semi",
        )
        .groupBy(
            "source", "parent", F.shiftright("draw", bits - BUCKET_BITS).alias("bucket")
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    # Each window partition has one row per bucket, so at most 2 ** BUCKET_BITS rows regardless of source size.
    preceding_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - F.col("size")
    remaining = F.col("missing")
    is_splittable = F.col("lowest") < F.col("highest")
    include_bucket = ~is_splittable & (2 * remaining >= F.col("size"))
    boundary = record(
        missing=remaining,
        threshold=F.col("lowest") + include_bucket.cast("long"),
        open=is_splittable,
    )
    return (
        skew_join(histogram, state, ["source", "parent"])
        .withColumn("missing", remaining - preceding_size)
        .filter((remaining > 0) & (remaining <= F.col("size")))
        .select("source", "budget", boundary.alias("next"))
    )
