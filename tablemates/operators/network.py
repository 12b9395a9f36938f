"""Repeated meetings and centrality in the graph of people who have shared a room.

Sums over contacts are computed from aggregates per room and per room set, which avoids enumerating all pairs
in a large room. People with identical room sets are collapsed into one group, identified by ``party``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.operators.rooms import (
    select_room_attendees,
    get_room_memberships,
    find_recurring_pair_rooms,
    with_roommate_count,
)
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import Scratch, materialize, write_scratch_table
from tablemates.scaling.ranking import top_n_per_group
from tablemates.scaling.tasks import PAIR_BLOCK_ROWS, salted_join

# Iterations in one query plan reuse the static graph's shuffles, but longer plans are slow to optimise.
_ITERATIONS_PER_PLAN = 3
# Maximum number of rooms per group whose overlaps are counted by inclusion-exclusion.
MAX_MAIN_ROOMS = 16
_POOL = ["rooms", "payer"]


def find_repeated_meetings(attendees: DataFrame) -> DataFrame:
    """Return the pairs who met at ``n_events`` >= 2 events, with the number at which they were colleagues."""
    # Order people by their number of company entries so that each pair is joined from the side
    # with the lower fan-out. A shared email address can have thousands.
    counted = with_group_aggregates(
        select_room_attendees(attendees).distinct(),
        "person",
        F.count("company").alias("n_companies"),
    )
    attendance = materialize(
        counted.selectExpr(
            "(n_companies, person AS address) AS person", "room", "company"
        )
    )
    meetings = find_recurring_pair_rooms(
        attendance.select("person", "room").distinct(), across_events=True
    )
    employers = attendance.filter("company IS NOT NULL")
    with_company_a = skew_join(
        meetings, employers.withColumnRenamed("person", "a"), ["a", "room"]
    )
    same_company = skew_join(
        with_company_a,
        employers.withColumnRenamed("person", "b"),
        ["b", "room", "company"],
    )
    return (
        meetings.unionByName(same_company, allowMissingColumns=True)
        .groupBy(
            F.least("a.address", "b.address").alias("email_a"),
            F.greatest("a.address", "b.address").alias("email_b"),
            "room.event_id",
        )
        .agg(F.expr("count(company) > 0 AS as_colleagues"))
        .groupBy("email_a", "email_b")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if("as_colleagues").alias("n_as_colleagues"),
        )
        .filter("n_events >= 2")
    )


def rank_connectors(
    attendees: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each person's distinct contact count and PageRank, weighting edges by the number of events met at.

    Scores propagate through intermediate aggregates (pools). Each person contributes their score divided by their
    weighted degree to each of their pools, and receives the weighted sum of the pool totals. All members of a
    group have the same score, so it is computed once per group.
    """
    with Scratch() as scratch:
        seats = scratch.write(with_roommate_count(get_room_memberships(attendees)))
        people = scratch.write(_group_by_room_set(seats, scratch))
        group_seats = skew_join(seats, people.filter("is_first"), "person").select(
            "party", "members", "room"
        )
        edges = scratch.write(_ties(scratch.write(_with_largest_rooms(group_seats))))
        groups = scratch.write(
            edges.groupBy("party").agg(
                F.sum("contacts").alias("n_contacts"),
                F.expr("max(members) / sum(strength) AS paid_per_score"),
            )
        )
        in_edges = edges.filter("weight != 0")
        out_edges = skew_join(
            in_edges.filter("members IS NOT NULL").select("party", *_POOL),
            groups,
            "party",
        )
        out_edges = scratch.write(out_edges)

        uniform_score = 1 / max(people.count(), 1)
        checkpoint = scores = groups.select(
            "party", F.lit(uniform_score).alias("score")
        )
        score = (1 - damping) * uniform_score + damping * F.expr("sum(weight * pooled)")
        for iteration in range(1, iterations + 1):
            contributions = skew_join(out_edges, scores, "party")
            pool_totals = contributions.groupBy(*_POOL).agg(
                F.expr("sum(score * paid_per_score) AS pooled")
            )
            scores = (
                skew_join(in_edges, pool_totals, _POOL)
                .groupBy("party")
                .agg(score.alias("score"))
            )
            if iteration % _ITERATIONS_PER_PLAN == 0:
                checkpoint = scores = scratch.write(scores, replaces=checkpoint)
        ranked = skew_join(people, groups.join(scores, "party"), "party")
        return write_scratch_table(
            ranked.selectExpr("person AS email_address", "n_contacts", "score")
        )


def _group_by_room_set(seats: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``person`` with their group id (``party``), its size (``members``) and an ``is_first`` flag.

    Room sets are identified by a 128-bit hash to avoid collecting a person's rooms into a single row.
    """
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "room")) for seed in range(2)))
    people = seats.groupBy("person").agg(digest.alias("rooms"))
    groups = people.groupBy("rooms").agg(
        F.count("*").alias("members"), F.min("person").alias("first")
    )
    indexed = scratch.write(groups.withColumn("party", F.monotonically_increasing_id()))
    return skew_join(people, indexed, "rooms").selectExpr(
        "person", "party", "members", "person = first AS is_first"
    )


def _with_largest_rooms(seats: DataFrame) -> DataFrame:
    """Add each group's largest rooms as ``main``, and flag the rows for those rooms with ``is_main``.

    Each additional main room doubles the group's room subsets, while a non-main room requires pairing it with
    every group in that room. A room is treated as main when that is the cheaper option.
    """
    counted = with_group_aggregates(seats, "room", F.count("*").alias("parties"))
    largest = top_n_per_group(
        counted, ["party"], [F.desc("parties"), "room"], MAX_MAIN_ROOMS
    )
    main_rooms = largest.filter("shiftleft(1, rank_no - 1) <= parties").groupBy("party")
    main_rooms = main_rooms.agg(F.sort_array(F.collect_list("room")).alias("main"))
    return skew_join(seats, main_rooms, "party").withColumn(
        "is_main", F.array_contains("main", F.col("room"))
    )


def _ties(seats: DataFrame) -> DataFrame:
    """Build the edges between groups and pools. A pool is a room set (``rooms``) or a single group (``payer``).

    A member's contact count (``contacts``), weighted degree (``strength``) and score are summed over the same edges.
    Edges with non-null ``members`` also contribute to the pool. Room edges count everyone as their own contact,
    so a negative self-loop per group cancels this out.
    """
    event_counts = seats.groupBy("party", "members").agg(
        F.count_distinct("room.event_id").alias("n_events")
    )
    self_loops = event_counts.selectExpr(
        "party",
        "members",
        "party AS payer",
        "-1 AS contacts",
        "-n_events AS strength",
        "strength / members AS weight",
    )
    edges = _build_room_edges(seats).unionByName(self_loops, allowMissingColumns=True)
    return edges.unionByName(_build_pair_corrections(seats), allowMissingColumns=True)


def _build_room_edges(seats: DataFrame) -> DataFrame:
    """Build an edge for each of a group's non-main rooms and each non-empty subset of its main rooms.

    Signs alternate with subset size (inclusion-exclusion), so a pair counts once however many main rooms it shares.
    Only subsets within a single event have nonzero weight, so a pair is weighted once per event.
    """
    masks = seats.filter("room = main[0]").selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(main)) - 1)) AS bits"
    )
    subsets = masks.selectExpr(
        "party",
        "members",
        "filter(main, (room, place) -> bit_get(bits, place) = 1) AS rooms",
    )
    pools = subsets.union(
        seats.filter("NOT is_main").selectExpr("party", "members", "array(room)")
    )
    return with_group_aggregates(
        pools, "rooms", F.sum("members").alias("people")
    ).selectExpr(
        "* EXCEPT (people)",
        "if(size(rooms) % 2 = 1, people, -people) AS contacts",
        "if(size(array_distinct(rooms.event_id)) = 1, contacts, 0) AS strength",
        "strength / people AS weight",
    )


def _build_pair_corrections(seats: DataFrame) -> DataFrame:
    """Build edges that correct overcounting when two groups share a room that is non-main for at least one of them."""
    group_struct = "(party, members, main, is_main)"
    all_seats = seats.selectExpr("room", "party", f"{group_struct} AS a")
    non_main_seats = seats.filter("NOT is_main").selectExpr(
        "room", f"{group_struct} AS b"
    )
    directed_pairs = "slice(array((b.party, a AS other), (a.party, b AS other)), 1, if(a.is_main, 2, 1))"
    return (
        salted_join(all_seats, non_main_seats, ["room"], "party", PAIR_BLOCK_ROWS)
        .selectExpr(
            "room.event_id",
            "array_intersect(a.main, b.main).event_id AS counted",
            f"inline({directed_pairs})",
        )
        .selectExpr(
            "party",
            "other.party AS payer",
            "other.members AS people",
            "event_id",
            "int(size(counted) > 0) AS counted_at_all",
            "int(array_contains(counted, event_id)) AS counted_there",
        )
        .groupBy("party", "payer", "people", "counted_at_all")
        .agg(
            F.count("*").alias("n_rooms"),
            F.expr("count(DISTINCT if(counted_there = 0, event_id, NULL)) AS n_new"),
        )
        .selectExpr(
            "party",
            "payer",
            "(1 - counted_at_all - n_rooms) * people AS contacts",
            "(n_new - n_rooms) * people AS strength",
            "double(n_new - n_rooms) AS weight",
        )
        .filter("contacts != 0")
    )
