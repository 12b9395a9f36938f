"""Assign attendees to equal-sized groups with similar interests, spreading each company across groups."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import null_if_empty
from tablemates.models.swaps import (
    swap_until_converged,
    swaps_across_tasks,
    topic_counts,
)
from tablemates.operators.features import BADGE_FEATURES, FeatureSpec
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.ordered import with_row_index
from tablemates.scaling.ranking import latest_per_key
from tablemates.scaling.tasks import to_matrix, group_for_arrow
from tablemates.session import max_group_rows

# A task evaluates all pairwise swaps in its block, so this is lower than the usual per-task row limit.
BLOCK_PEOPLE = 3000
# While more than this fraction of an event's groups change per pass, block passes are cheaper than a global search.
BUSY_SHARE = 0.5
_GROUP = ["event_id", "group_no", "is_full"]
_SEAT = ["attendee_id", "interests", "firm", "firm_limit", "is_major"]


def balance_groups(
    attendees: DataFrame, max_size: int = 8, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Assign each attendee a ``group_no``, using the fewest equal-sized groups of at most ``max_size``.

    Attendees are sorted by company and assigned round-robin, which balances group sizes and spreads each company
    as evenly as possible. A local search then swaps attendees between groups while doing so improves interest
    similarity and preserves the company spread. No improving swap remains at the end, regardless of event size.

    Each pass partitions an event's groups into blocks of similar groups and optimises each block in one task. Full
    groups with identical interests are pruned, since a swap costs them at least as much as the other group gains.
    Once the blocks near convergence, ``swaps_across_tasks`` searches the whole event by interest pattern.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    groups_per_block = max(
        min(BLOCK_PEOPLE, max_group_rows(attendees.sparkSession)) // max_size, 2
    )
    indexed = _assign_round_robin(attendees, max_size, spec).withColumn(
        "place", F.col("group_no") - 1
    )
    with Scratch() as scratch:
        results = []
        for pass_no in count():
            results.append(
                scratch.write(
                    _swap_in_blocks(indexed, groups_per_block).withColumn(
                        "turn", F.lit(pass_no)
                    )
                )
            )
            if (unconverged := _swap_between_blocks(results[-1], scratch)) is None:
                break
            indexed = with_row_index(
                unconverged,
                ["event_id"],
                [_topic_sort_key(pass_no), "group_no"],
                "place",
            )
        groups = reduce(DataFrame.union, results)
        groups = latest_per_key(groups, _GROUP, ["turn"]) if pass_no else groups
        assignments = groups.select(
            F.explode("seats.attendee_id").alias("attendee_id"), "event_id", "group_no"
        )
        return write_scratch_table(assignments)


def _assign_round_robin(
    attendees: DataFrame, max_size: int, spec: FeatureSpec
) -> DataFrame:
    interests = spec.topic_vector(attendees).cast("array<tinyint>").alias("interests")
    features = attendees.select(
        "attendee_id",
        "event_id",
        null_if_empty(spec.company).alias("company"),
        interests,
    )
    company_sizes = features.groupBy("event_id", "company").agg(
        F.count("*").alias("firm_size")
    )
    event_sizes = features.groupBy("event_id").agg(
        F.count("*").alias("n"), F.ceil(F.count("*") / max_size).alias("n_groups")
    )
    indexed = with_row_index(
        features, ["event_id"], ["company", "attendee_id"], "place"
    )
    assignments = skew_join(
        skew_join(indexed, event_sizes, "event_id"),
        company_sizes,
        ["event_id", "company"],
    ).selectExpr(
        "attendee_id",
        "event_id",
        "interests",
        "int(place % n_groups + 1) AS group_no",
        "group_no <= (n - 1) % n_groups + 1 AS is_full",
        "xxhash64(company) AS firm",
        f"if(company IS NULL, {max_size} + 1, ceil(firm_size / n_groups)) AS firm_limit",
        "company IS NOT NULL AND 4 * firm_size > n_groups AS is_major",
    )
    return _aggregate_groups(assignments)


def _aggregate_groups(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy(*_GROUP).agg(
        F.sort_array(F.collect_list(F.struct(*_SEAT))).alias("seats")
    )


def _topic_sort_key(pass_no: int) -> Column:
    """Build a key that sorts groups by their majority topics, using a different topic order on each pass."""
    majority_flags = F.transform(
        topic_counts(),
        lambda n, topic: F.struct(
            F.xxhash64(F.lit(pass_no), topic).alias("lot"),
            (2 * n > F.size("seats")).alias("won"),
        ),
    )
    return F.array_join(
        F.sort_array(majority_flags)["won"].cast("array<int>").cast("array<string>"), ""
    )


def _swap_in_blocks(groups: DataFrame, groups_per_block: int) -> DataFrame:
    """Swap attendees until convergence within each ``block`` of consecutive groups, and flag those that ``changed``."""

    def optimize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("group_no")
        seats = block["seats"].combine_chunks()
        attendees = pa.Table.from_struct_array(seats.flatten())
        old_groups = pc.list_parent_indices(seats).to_numpy()
        companies = attendees["firm"].to_numpy()
        company_limits = attendees["firm_limit"].to_numpy()
        new_groups = swap_until_converged(
            to_matrix(attendees, "interests"), old_groups, companies, company_limits
        )
        sorted_seats = seats.flatten().take(np.argsort(new_groups, kind="stable"))
        new_seats = pa.ListArray.from_arrays(seats.offsets, sorted_seats, seats.type)
        changed = pa.array(np.bincount(old_groups, old_groups != new_groups) > 0)
        return (
            block.drop_columns("seats")
            .append_column("seats", new_seats)
            .append_column("changed", changed)
        )

    blocked_groups = groups.select(
        *_GROUP, F.floor(F.col("place") / groups_per_block).alias("block"), "seats"
    )
    schema = blocked_groups.withColumn("changed", F.lit(False)).schema
    return group_for_arrow(blocked_groups, ["event_id", "block"]).applyInArrow(
        optimize_block, schema
    )


def _swap_between_blocks(groups: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Run one cross-block search on events near convergence. Return the groups that need another pass, or None."""
    event_stats = groups.groupBy("event_id").agg(
        F.max("block").alias("last_block"),
        (F.avg(F.col("changed").cast("int")) > BUSY_SHARE).alias("is_busy"),
    )
    multi_block_events = event_stats.filter("last_block > 0").drop("last_block")
    candidates = groups.filter(
        "NOT is_full OR size(array_distinct(seats.interests)) > 1"
    ).select(*_GROUP, "seats")
    candidates = skew_join(candidates, multi_block_events, "event_id")
    n_high_churn, n_low_churn = candidates.agg(
        F.count_if("is_busy"), F.count_if(~F.col("is_busy"))
    ).first()
    unconverged = [candidates.filter("is_busy").drop("is_busy")] if n_high_churn else []
    low_churn = candidates.filter("NOT is_busy").drop("is_busy")
    if n_low_churn and not (moves := swaps_across_tasks(low_churn, scratch)).isEmpty():
        assignments = skew_join(
            low_churn, moves.select("event_id").distinct(), "event_id"
        ).select(*_GROUP, F.inline("seats"))
        reassigned = assignments.join(moves, ["event_id", "attendee_id"], "left")
        reassigned = reassigned.withColumn(
            "group_no", F.coalesce("new_group", "group_no")
        ).drop("is_full")
        unconverged.append(
            _aggregate_groups(
                reassigned.join(low_churn.select(_GROUP), ["event_id", "group_no"])
            )
        )
    return (
        scratch.write(reduce(DataFrame.unionByName, unconverged))
        if unconverged
        else None
    )
