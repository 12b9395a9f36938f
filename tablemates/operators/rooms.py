"""Room memberships. People are identified by lowercased email address, and each room belongs to one event.

The contact network is represented as a bipartite person-room graph, because enumerating all pairs
would be quadratic in room size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import null_if_empty
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import materialize
from tablemates.scaling.tasks import pairs_in_tiles


def select_room_attendees(attendees: DataFrame) -> DataFrame:
    """Select ``person``, ``room`` and ``company`` for each attendee with an email address and a room."""
    return attendees.filter("room_id IS NOT NULL AND email_address != ''").select(
        F.lower("email_address").alias("person"),
        F.struct("event_id", "room_id").alias("room"),
        null_if_empty("company").alias("company"),
    )


def get_room_memberships(attendees: DataFrame) -> DataFrame:
    """Return the distinct ``(person, room)`` pairs."""
    return select_room_attendees(attendees).select("person", "room").distinct()


def with_roommate_count(memberships: DataFrame) -> DataFrame:
    """Add the number of other people in the room as ``others``, and drop single-person rooms."""
    return with_group_aggregates(
        memberships, "room", F.expr("count(*) - 1 AS others")
    ).filter("others > 0")


def find_recurring_pair_rooms(
    memberships: DataFrame, across_events: bool = False
) -> DataFrame:
    """Return ``(a, b, room)`` with ``a < b`` for each room shared by a pair with at least two rooms in common.

    Two people and two rooms form a 4-cycle. Each cycle is found from its highest-degree vertex, along
    the two paths to the opposite vertex (Chiba and Nishizeki, 1985). A path never visits a vertex of higher
    degree than its start, so a very large room or a very frequent address costs only linear work.
    With ``across_events``, pairs whose rooms all belong to one event may be skipped.
    """
    wedges = _build_degree_ordered_wedges(memberships)
    if across_events:
        wedges = wedges.filter(
            "start.room IS NULL OR start.room.event_id != end.room.event_id"
        )
    cycles = materialize(
        with_group_aggregates(wedges, ["start", "end"], F.count("*").alias("n")).filter(
            "n > 1"
        )
    )

    from_people = cycles.filter("start.room IS NULL").selectExpr(
        "least(start.person, end.person) AS a",
        "greatest(start.person, end.person) AS b",
        "middle.room",
    )
    # Any two people in the same two rooms are a recurring pair, so every pair generated here belongs in the result.
    common_attendees = cycles.filter("start.person IS NULL").selectExpr(
        "array(start.room, end.room)", "middle.person"
    )
    from_rooms = pairs_in_tiles(
        common_attendees.toDF("rooms", "person"), ["rooms"], "person"
    ).selectExpr("a.person AS a", "b.person AS b", "explode(rooms) AS room")
    return from_rooms.unionByName(from_people).distinct()


def _build_degree_ordered_wedges(memberships: DataFrame) -> DataFrame:
    """Return the two-edge paths ``(start, middle, end)`` in which ``start`` is the highest-ranked vertex.

    A vertex is a struct of its degree and either a person or a room, so vertices are ordered by degree first.
    """
    degrees = with_group_aggregates(
        memberships, "person", F.count("*").alias("n_rooms")
    ).filter("n_rooms > 1")
    degrees = with_group_aggregates(
        degrees, "room", F.count("*").alias("n_people")
    ).filter("n_people > 1")
    null_person, null_room = (
        F.lit(None).cast(memberships.schema[name].dataType).alias(name)
        for name in ("person", "room")
    )
    person = F.struct(F.col("n_rooms").alias("degree"), "person", null_room)
    room = F.struct(F.col("n_people").alias("degree"), null_person, "room")
    directed_pairs = [
        F.struct(src.alias("middle"), dst.alias("end"))
        for src, dst in ((person, room), (room, person))
    ]
    edges = materialize(degrees).select(F.inline(F.array(*directed_pairs)))
    first_hops = edges.withColumnRenamed("end", "start").filter("start > middle")
    return skew_join(first_hops, edges, "middle").filter("start > end")
