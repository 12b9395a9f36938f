"""Detect circles (communities of regulars who mostly meet each other) from room counts, without a pairwise join.

A visit's inside share is the fraction of the other regulars in the room who are in the visitor's circle.
A circle's cohesion is the mean inside share over all its members' visits. Every merge and every sweep of moves
increases the sum of all inside shares, so the search terminates. Room memberships (``seats``) are written once, with
integer person IDs. Only the circle assignments and the per-room circle counts (``presence``) change, and the counts
are updated incrementally rather than recomputed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.models.circle_moves import move_until_converged
from tablemates.operators.rooms import get_room_memberships, with_roommate_count
from tablemates.scaling.components import connected_components, relabel
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.ordered import with_row_index
from tablemates.session import limit_broadcast_threshold


def find_circles(
    attendees: DataFrame, min_events: int = 2, min_cohesion: float = 0.5
) -> DataFrame:
    """Cluster regulars (attendees of at least ``min_events`` events) into circles with cohesion above ``min_cohesion``.

    Everyone starts in a singleton circle, and circles merge only until they are cohesive, so their size depends
    on attendance patterns rather than on the size of the dataset. People then move until nobody meets more members
    of another circle, counting the rooms where it is the largest, than of their own.

    Returns one row per regular with the ``circle_id`` (the circle's minimum email address), the circle's size and
    ``cohesion``, and the person's mean ``inside_share``. Regulars who never met another regular are excluded.
    """
    if not 0 <= min_cohesion < 1:
        raise ValueError("min_cohesion must be at least 0 and below 1")
    visits = get_room_memberships(attendees).withColumnRenamed(
        "person", "email_address"
    )
    regulars = visits.groupBy("email_address").agg(
        F.count_distinct("room.event_id").alias("n_events")
    )
    regulars = regulars.filter(F.col("n_events") >= min_events)
    # Every merge and sweep joins seats and presence again, so they must not be broadcast through the driver.
    with limit_broadcast_threshold(attendees.sparkSession), Scratch() as scratch:
        people = scratch.write(
            with_row_index(regulars, [], ["email_address"], "person")
        )
        seats = scratch.write(
            with_roommate_count(
                skew_join(visits, people, "email_address").select("person", "room")
            )
        )
        members = (
            seats.groupBy("person")
            .count()
            .selectExpr("person", "person AS circle", "count AS n_seats")
        )
        presence, merged_circles, has_run_moves = (
            seats.selectExpr("room", "others", "person AS circle", "1L AS n"),
            [],
            False,
        )
        while True:
            circles = _compute_circle_stats(presence).withColumn(
                "is_loose", F.col("cohesion") <= min_cohesion
            )
            if n_low_cohesion := circles.filter("is_loose").count():
                merges = connected_components(
                    _closest_circles(_with_leader(presence), circles),
                    scratch.write,
                    n_low_cohesion,
                )
                grouped_presence = relabel(presence, "circle", merges).groupBy(
                    "room", "others", "circle"
                )
                presence = scratch.write(
                    grouped_presence.agg(F.sum("n").alias("n")), replaces=presence
                )
                members = relabel(members, "circle", merges)
                merged_circles.append(
                    merges.filter("node = label").selectExpr("label AS circle")
                )
            elif merged_circles:
                # Once the moves have converged, only rooms that contain a newly merged circle need rechecking.
                changed_rooms = (
                    _rooms_for_circles(
                        reduce(DataFrame.union, merged_circles), presence
                    )
                    if has_run_moves
                    else None
                )
                members, presence = move_until_converged(
                    seats, members, presence, scratch, changed_rooms
                )
                merged_circles, has_run_moves = [], True
            else:
                return write_scratch_table(
                    _summarize_membership(
                        people, skew_join(seats, members, "person"), presence, circles
                    )
                )


def _rooms_for_circles(circles: DataFrame, presence: DataFrame) -> DataFrame:
    return skew_join(presence, circles, "circle", "left_semi").select("room")


def _with_leader(presence: DataFrame) -> DataFrame:
    """Filter to rooms with multiple circles and add each room's largest circle as ``leader``, breaking ties by hash."""
    shared_rooms = presence.filter("n <= others")
    return with_group_aggregates(
        shared_rooms,
        "room",
        F.expr("max_by((circle, n), (n, xxhash64(circle))) AS leader"),
    )


def _compute_circle_stats(presence: DataFrame) -> DataFrame:
    cohesion = F.expr("round(sum(n * ((n - 1) / others)) / sum(n), 9) AS cohesion")
    return presence.groupBy("circle").agg(F.sum("n").alias("visits"), cohesion)


def _closest_circles(presence: DataFrame, circles: DataFrame) -> DataFrame:
    """For each low-cohesion circle ``a``, return the circle ``b`` with the highest edge weight relative to its size.

    Each room adds an edge between its largest circle and every other circle present. Merging the returned pairs
    at least halves the number of low-cohesion circles.
    """
    edges = presence.filter("circle != leader.circle").selectExpr(
        "stack(2, circle, leader.circle, leader.circle, circle) AS (a, b)",
        "n / others * leader.n AS tie",
    )
    candidate_edges = skew_join(
        edges, circles.filter("is_loose").selectExpr("circle AS a"), "a", "left_semi"
    )
    return (
        skew_join(candidate_edges, circles.selectExpr("circle AS b", "visits"), "b")
        .groupBy("a", "b")
        .agg(F.expr("float(sum(tie / visits)) AS tie"))
        .groupBy("a")
        .agg(F.expr("max_by(b, (tie, b)) AS b"))
    )


def _summarize_membership(
    people: DataFrame, member_seats: DataFrame, presence: DataFrame, circles: DataFrame
) -> DataFrame:
    members = (
        skew_join(member_seats, presence.drop("others"), ["room", "circle"])
        .groupBy("person", "circle")
        .agg(F.expr("round(avg((n - 1) / others), 9) AS inside_share"))
        .join(people, "person")
    )
    circle_aggs = F.min("email_address").alias("circle_id"), F.count("*").alias(
        "circle_size"
    )
    return skew_join(
        with_group_aggregates(members, "circle", *circle_aggs), circles, "circle"
    ).select(
        "email_address",
        "n_events",
        "circle_id",
        "circle_size",
        "cohesion",
        "inside_share",
    )
