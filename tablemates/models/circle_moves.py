"""Local search that moves people between circles until no move improves their inside share.

A candidate circle is scored only over the rooms where it is the largest circle. Each sweep processes only the
frontier: initially everyone, then the people in rooms whose counts have changed. The frontier is hash-partitioned
into blocks of bounded size, and each block applies moves sequentially until it converges. Blocks do not see each
other's moves, so a sweep is accepted only if it increases the sum of all inside shares. Otherwise it is retried
with half of the active people deferred. A sweep with a single block is always accepted.

``seats`` has ``person``, ``room`` and the number of ``others`` in that room, ``members`` has ``person``, ``circle``
and ``n_seats``, and ``presence`` has the member count ``n`` of each ``circle`` in each ``room``.
"""

import math
from collections import Counter, defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch
from tablemates.scaling.ranking import top_n_per_group
from tablemates.session import max_group_rows, shuffle_partitions

# Seat rows hold only a few numbers, so the per-task row limit is multiplied by this factor.
SEATS_PER_ROW = 4
# A block receives the counts of this many of each room's largest circles, plus those of its own people's circles.
LISTED_CIRCLES = 16
MIN_GAIN = 1e-9
_OUTCOMES = pa.schema(
    {
        "person": pa.int64(),
        "circle": pa.int64(),
        "target": pa.int64(),
        "is_sure": pa.bool_(),
    }
)


def move_until_converged(
    seats: DataFrame,
    members: DataFrame,
    presence: DataFrame,
    scratch: Scratch,
    changed_rooms: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run sweeps until no improving move remains, and return the updated ``members`` and ``presence``.

    If the assignment had converged before ``changed_rooms`` changed, the initial frontier is limited to the
    people in those rooms.
    """
    seats_per_block = SEATS_PER_ROW * max_group_rows(seats.sparkSession)
    n_failures = 0
    if changed_rooms is None:
        members = frontier = scratch.write(members)
    else:
        members, frontier = scratch.write_together(
            members, _filter_members(members, _people_in_rooms(seats, changed_rooms))
        )
    for sweep in count():
        n_seats, max_person_seats = frontier.agg(
            F.sum("n_seats"), F.max("n_seats")
        ).first()
        if not n_seats:
            return members, presence
        n_blocks = math.ceil(n_seats / seats_per_block)
        hash_fraction = F.pmod(F.xxhash64(F.lit(sweep), "person"), F.lit(2**52)) / 2**52
        active = frontier.where(hash_fraction < 0.5**n_failures).withColumn(
            "block", F.floor(hash_fraction * n_blocks)
        )
        # Materialize the active people's seats and rooms once, so the sweep's many joins read only that subset.
        active_seats = scratch.write(
            skew_join(seats, active.select("person"), "person", "left_semi")
        )
        active_presence = scratch.write(
            skew_join(
                presence, active_seats.select("room").distinct(), "room", "left_semi"
            )
        )
        outcomes = scratch.write(
            _sweep(
                active_seats,
                active,
                active_presence,
                seats_per_block,
                max_person_seats,
                n_blocks,
            )
        )
        moves = outcomes.where("target != circle")
        if not n_failures and moves.isEmpty():
            return members, presence
        changes = scratch.write(
            _compute_presence_changes(active_seats, moves, active_presence)
        )
        gain, n_changes = changes.agg(F.sum("gain"), F.count("*")).first()
        if n_changes and gain < MIN_GAIN:
            n_failures += 1
        else:
            deferred = frontier.where(hash_fraction >= 0.5**n_failures).select("person")
            affected = _people_in_rooms(seats, changes)
            if n_blocks == 1:
                affected = skew_join(
                    affected,
                    outcomes.where("is_sure").select("person"),
                    "person",
                    "left_anti",
                )
            superseded, next_frontier = (frontier, members, presence), _filter_members(
                members, deferred.union(affected)
            )
            if n_changes:
                updated = (
                    _apply_moves(next_frontier, moves),
                    _apply_moves(members, moves),
                    _apply_presence_changes(presence, changes),
                )
                frontier, members, presence = scratch.write_together(*updated)
            else:
                frontier = scratch.write(next_frontier)
            scratch.free(
                *(
                    table
                    for table in superseded
                    if table is not members and table is not presence
                )
            )
            n_failures = max(n_failures - 1, 0)
        scratch.free(active_seats, active_presence, outcomes, changes)


def _people_in_rooms(seats: DataFrame, rooms: DataFrame) -> DataFrame:
    return skew_join(
        seats, rooms.select("room").distinct(), "room", "left_semi"
    ).select("person")


def _filter_members(members: DataFrame, people: DataFrame) -> DataFrame:
    return members.join(people.distinct(), "person", "left_semi")


def _sweep(
    seats: DataFrame,
    active: DataFrame,
    active_presence: DataFrame,
    seats_per_block: int,
    max_person_seats: int,
    n_blocks: int,
) -> DataFrame:
    """Return each active person's ``target`` circle, and ``is_sure`` if their block confirmed no better move exists.

    ``active_presence`` is ``presence`` filtered to the rooms of the active people.
    """
    member_seats = skew_join(seats, active, "person")
    fits_in_block = F.col("n_seats") <= seats_per_block
    member_counts = skew_join(
        member_seats, active_presence.drop("others"), ["circle", "room"]
    )
    top_circles = top_n_per_group(
        active_presence, ["room"], [F.desc("n"), F.desc("circle")], LISTED_CIRCLES
    )
    block_top_circles = skew_join(
        member_seats.where(fits_in_block).select("block", "room").distinct(),
        top_circles,
        "room",
    )
    rows = member_counts.where(fits_in_block).unionByName(
        block_top_circles, allowMissingColumns=True
    )
    rows = rows.select("block", "person", "room.*", "others", "circle", "n")
    n_tasks = min(n_blocks, shuffle_partitions(seats.sparkSession))
    blocks = (
        rows.withColumn("block", F.col("block").cast("int"))
        .repartitionById(n_tasks, "block")
        .groupBy("block")
    )
    outcomes = blocks.applyInArrow(_move_in_block, from_arrow_schema(_OUTCOMES))
    if max_person_seats <= seats_per_block:
        return outcomes
    return outcomes.union(
        _propose_hub_moves(
            member_counts.where(~fits_in_block), top_circles.where("rank_no = 1")
        )
    )


def _propose_hub_moves(member_counts: DataFrame, leaders: DataFrame) -> DataFrame:
    """Propose one move per person with too many seats for a block (e.g. a front desk) by aggregating their rooms."""
    candidates_expr = "stack(2, circle, n - 1, leader, if(leader = circle, 0, leading)) AS (target, met)"
    return (
        skew_join(
            member_counts,
            leaders.selectExpr("room", "circle AS leader", "n AS leading"),
            "room",
        )
        .selectExpr("person", "circle", "others", candidates_expr)
        .groupBy("person", "circle", "target")
        .agg(
            F.expr(
                f"sum(CAST(met / others AS DECIMAL(28, 15))) + if(target = circle, {MIN_GAIN}, 0) AS share"
            )
        )
        .groupBy("person", "circle")
        .agg(
            F.expr("max_by(target, (share, target)) AS target"),
            F.lit(False).alias("is_sure"),
        )
    )


def _compute_presence_changes(
    seats: DataFrame, moves: DataFrame, presence: DataFrame
) -> DataFrame:
    """Return the new count ``n`` and the inside-share ``gain`` for each room and circle affected by a move."""
    deltas_expr = "stack(2, circle, -1, target, 1) AS (circle, step)"
    deltas = skew_join(seats, moves, "person").selectExpr("room", "others", deltas_expr)
    net_deltas = deltas.groupBy("room", "others", "circle").agg(
        F.sum("step").alias("net")
    )
    return skew_join(
        net_deltas,
        presence.selectExpr("room", "circle", "n AS old"),
        ["circle", "room"],
        "left",
    ).selectExpr(
        "room",
        "others",
        "circle",
        "coalesce(old, 0) + net AS n",
        "net * (2 * n - net - 1) / others AS gain",
    )


def _apply_presence_changes(presence: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = skew_join(
        presence, changes.select("room", "circle"), ["circle", "room"], "left_anti"
    )
    return unchanged.unionByName(changes.where("n > 0").drop("gain"))


def _apply_moves(members: DataFrame, moves: DataFrame) -> DataFrame:
    joined = members.join(moves.select("person", "target"), "person", "left")
    return joined.withColumn("circle", F.coalesce("target", "circle")).drop("target")


class _RoomState:
    """Block-local room state: the block's ``people``, possibly partial ``counts``, and largest circle (``leader``)."""

    def __init__(self, others: int):
        self.others = others
        self.people = []
        self.counts = Counter()
        self.leader = None

    def set_count(self, circle: int, n: int) -> None:
        has_decreased, self.counts[circle] = n < self.counts.get(circle, 0), n
        if has_decreased and circle == self.leader:
            _, self.leader = max(zip(self.counts.values(), self.counts))
        elif self.leader is None or (n, circle) > (
            self.counts[self.leader],
            self.leader,
        ):
            self.leader = circle


def _move_in_block(block: pa.Table) -> pa.Table:
    rooms = {}
    rooms_by_person = defaultdict(list)
    initial_circles = {}
    sorted_rows = block.drop_columns("block").sort_by(
        [(key, "ascending") for key in ("person", "event_id", "room_id")]
    )
    for person, *room_key, others, circle, n in zip(*sorted_rows.to_pydict().values()):
        room = rooms.get(tuple(room_key)) or rooms.setdefault(
            tuple(room_key), _RoomState(others)
        )
        room.set_count(circle, n)
        if person is not None:
            rooms_by_person[person].append(room)
            room.people.append(person)
            initial_circles[person] = circle
    incomplete_rooms = {
        room for room in rooms.values() if room.counts.total() <= room.others
    }
    has_full_counts = {
        person: incomplete_rooms.isdisjoint(person_rooms)
        for person, person_rooms in rooms_by_person.items()
    }

    circles, changed_rooms = dict(initial_circles), set(rooms.values())
    while changed_rooms:
        affected, changed_rooms = {
            person for room in changed_rooms for person in room.people
        }, set()
        for person, person_rooms in rooms_by_person.items():
            if person not in affected and changed_rooms.isdisjoint(person_rooms):
                continue
            # With incomplete room counts, allow only one move: a second could leave a circle that is undercounted.
            circle = circles[person]
            if (has_full_counts[person] or circle == initial_circles[person]) and (
                target := _choose_best_circle(circle, person_rooms)
            ) != circle:
                for room in person_rooms:
                    room.set_count(circle, room.counts[circle] - 1)
                    room.set_count(target, room.counts[target] + 1)
                circles[person] = target
                changed_rooms.update(person_rooms)
    return pa.table(
        [
            list(initial_circles),
            *(
                list(column.values())
                for column in (initial_circles, circles, has_full_counts)
            ),
        ],
        schema=_OUTCOMES,
    )


def _choose_best_circle(circle: int, rooms: list[_RoomState]) -> int:
    shares = defaultdict(float)
    for room in rooms:
        shares[room.leader] += room.counts[room.leader] / room.others
    shares[circle] = MIN_GAIN + sum(
        (room.counts[circle] - 1) / room.others for room in rooms
    )
    return max(shares, key=lambda candidate: (shares[candidate], candidate))
