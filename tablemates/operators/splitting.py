"""Randomly split discussion groups in half.

Assignment uses a seeded hash of the attendee ID, so it is deterministic across runs and
independent of row order. Attendees without a group are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import quoted
from tablemates.scaling.joins import skew_join
from tablemates.scaling.ordered import with_row_index, with_exclusive_prefix_sum

SEED = 888


def halve_groups(
    attendees: DataFrame,
    groups_to_split: DataFrame | Sequence[int],
    group_col: str = "host_group",
    seed: int = SEED,
) -> DataFrame:
    """Move half of each selected group to a new group with the next number, shifting later numbers up.

    ``groups_to_split`` holds original group numbers in any order: a sequence applied to all events, or
    a DataFrame of ``event_id`` and ``groups_to_split``. Adds ``base_group`` (the shifted number),
    ``n_moved`` (the number of attendees moved out) and the attendee's ``new_group``.
    """
    assigned = attendees.filter(F.isnotnull(group_col))
    sizes = assigned.groupBy("event_id", group_col).agg(F.count("*").alias("_size"))
    if isinstance(groups_to_split, DataFrame):
        sizes = skew_join(
            sizes,
            groups_to_split.selectExpr("event_id", "groups_to_split AS _listed"),
            "event_id",
            "left",
        )
    else:
        sizes = sizes.withColumn(
            "_listed", F.lit(list(groups_to_split)).cast("array<int>")
        )
    quoted_col = quoted(group_col)
    offset_sql = f"size(filter(array_distinct(coalesce(_listed, array())), other -> other < {quoted_col}))"
    split_plan = sizes.selectExpr(
        "event_id",
        quoted_col,
        f"{quoted_col} + {offset_sql} AS base_group",
        f"if(array_contains(_listed, {quoted_col}), {_half_size_sql('_size')}, 0) AS n_moved",
    )
    ranked = skew_join(
        _with_random_rank(assigned, group_col, seed),
        split_plan,
        ["event_id", group_col],
    )
    return ranked.withColumn(
        "new_group", F.expr("base_group + int(_draw < n_moved)")
    ).drop("_draw")


def halve_until_fit(
    attendees: DataFrame,
    max_size: int = 8,
    group_col: str = "host_group",
    seed: int = SEED,
) -> DataFrame:
    """Repeatedly halve groups larger than ``max_size`` and number each event's subgroups from 1.

    Adds ``n_pieces`` (the original group's subgroup count), ``final_group`` and its ``group_size``.
    The splits depend only on group size, so each attendee's subgroup is derived from a single
    random rank, avoiding a pass over the data per split.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    assigned = attendees.filter(F.isnotnull(group_col))
    sizes = (
        assigned.groupBy("event_id", group_col)
        .agg(F.count("*").alias("_size"))
        .withColumn("n_pieces", F.expr(f"int({_piece_count_sql('_size', max_size)})"))
    )
    group_offsets = with_exclusive_prefix_sum(
        sizes, ["event_id"], [group_col], F.col("n_pieces"), "_pieces_before"
    )
    left_size_sql = f"(part.size - {_half_size_sql('part.size')})"
    subgroup_sql = f"""aggregate(
        sequence(1, length(bin(n_pieces))),
        (_size AS size, _draw AS place, _pieces_before + 1 AS number),
        (part, _) -> CASE
            WHEN part.size <= {max_size} THEN part
            WHEN part.place < {left_size_sql} THEN ({left_size_sql} AS size, part.place AS place, part.number AS number)
            ELSE (part.size - {left_size_sql} AS size, part.place - {left_size_sql} AS place,
                  part.number + {_piece_count_sql(left_size_sql, max_size)} AS number)
        END)"""
    return (
        skew_join(
            _with_random_rank(assigned, group_col, seed),
            group_offsets,
            ["event_id", group_col],
        )
        .withColumn("_part", F.expr(subgroup_sql))
        .withColumns(
            {
                "final_group": F.expr("int(_part.number)"),
                "group_size": F.expr("int(_part.size)"),
            }
        )
        .drop("_size", "_draw", "_pieces_before", "_part")
    )


def _with_random_rank(attendees: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Add ``_draw``, the attendee's zero-based random rank within their group."""
    sort_keys = [F.xxhash64(F.lit(seed), "event_id", "attendee_id"), "attendee_id"]
    return with_row_index(attendees, ["event_id", group_col], sort_keys, "_draw")


def _half_size_sql(size: str) -> str:
    """Return a SQL expression for ``size / 2``, rounded half to even."""
    return f"({size} div 2 + int({size} % 4 = 3))"


def _piece_count_sql(size: str, max_size: int) -> str:
    """Return a SQL expression for the subgroup count after repeatedly halving a group of ``size`` attendees.

    Before the last round of splits there are ``w`` nearly equal subgroups, where ``w`` is the largest power of
    two with ``w * max_size < size``. Each attendee beyond ``w * max_size`` splits one more subgroup, up to ``w``.
    """
    base_count = f"shiftleft(1L, length(bin(({size} - 1) div {max_size})) - 1)"
    return f"if({size} <= {max_size}, 1, {base_count} + least({base_count}, {size} - {max_size} * {base_count}))"
