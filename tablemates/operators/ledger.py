"""Consolidate expected and actual event attendance from all sources into a single ledger."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.operators.identity import Store, resolve_members
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.scaling.ordered import group_sizes, with_exclusive_prefix_sum
from tablemates.scaling.tasks import split_hot_keys

_OUTCOME_SQL = """CASE
    WHEN came AND n_orders + n_listings > 0 THEN 'attended'
    WHEN came THEN 'walk_in'
    WHEN n_orders > 0 THEN 'no_show'
    ELSE 'listed' END"""


def union_entries(
    dated_lines: DataFrame,
    guests: DataFrame,
    sheet_guests: DataFrame,
    attendees: DataFrame,
) -> DataFrame:
    """Union all tickets, sign-ins, listings and seats into one row each, with its ``kind``, email and names.

    ``source``, ``source_id`` and ``line_no`` identify each entry's source row.
    """

    def to_entries(
        df: DataFrame, source: str, kind: Column | str, *columns: str
    ) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.lit(kind).alias("kind"),
            "event_id",
            *map(F.expr, columns),
        )

    identity_columns = "email_address", "first_name", "last_name"
    guest_kind = F.when(F.col("list_kind") == "door", "signin").otherwise("listing")
    sources = [
        to_entries(
            dated_lines,
            "ticket_orders",
            "ticket",
            "order_id AS source_id",
            "line_no",
            "buyer AS email_address",
        ),
        to_entries(
            guests, "guest_rows", guest_kind, "guest_id AS source_id", *identity_columns
        ),
        to_entries(
            sheet_guests,
            "sheet_files",
            "listing",
            "sheet_id AS source_id",
            "row_no AS line_no",
            *identity_columns,
        ),
        to_entries(
            attendees,
            "attendees",
            "seat",
            "attendee_id AS source_id",
            *identity_columns,
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)


def with_person_keys(
    entries: DataFrame, master: DataFrame, store: Store | None = None
) -> DataFrame:
    """Resolve entries to members and add ``person_key``: the member id, falling back to the email, then null.

    If ``store`` is given, matches are materialized so the result can be reused without recomputing them.
    """
    email = F.when(F.col("email_address").contains("@"), F.lower("email_address"))
    person_key = F.coalesce(
        F.concat(F.lit("member:"), "member_id"), F.concat(F.lit("email:"), email)
    )
    return resolve_members(entries, master, store=store).withColumn(
        "person_key", person_key
    )


def count_entries(entries: DataFrame) -> DataFrame:
    """Count all entries and those with a null ``person_key`` per source, kind and match tier."""
    return entries.groupBy("source", "kind", "match_tier").agg(
        F.count("*").alias("n_entries"),
        F.count_if(F.isnull("person_key")).alias("n_set_aside"),
    )


def build_attendance_ledger(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Build one row per event and person, with entry counts by kind, the ``outcome`` and the visit number.

    A sign-in or a seat counts as attendance. Each person's visits are numbered by ``event_day`` from the
    labelled ``events``, so an event with an unparseable date has an outcome but no ``visit_no``.
    """
    keyed_entries = entries.filter("person_key IS NOT NULL").selectExpr(
        "event_id",
        "person_key",
        "member_id",
        "kind",
        "if(kind = 'ticket', source_id, NULL) AS order_id",
    )
    # The aggregation and visit numbering share one shuffle by person_key, except for hot keys.
    regular_counts, hot_counts = (
        _count_entries_with_event_day(df, events)
        for df in split_hot_keys(keyed_entries, ["person_key"])
    )
    empty_sizes = group_sizes(keyed_entries.limit(0), ["person_key"])
    return _with_outcome_and_visit_no(regular_counts, empty_sizes).union(
        _with_outcome_and_visit_no(materialize(hot_counts))
    )


def _count_entries_with_event_day(
    keyed_entries: DataFrame, events: DataFrame
) -> DataFrame:
    kind_counts = [
        F.expr(f"count_if(kind = '{kind}') AS n_{kind}s")
        for kind in ("listing", "signin", "seat")
    ]
    entry_counts = keyed_entries.groupBy("event_id", "person_key").agg(
        F.max("member_id").alias("member_id"),
        F.count_distinct("order_id").alias("n_orders"),
        *kind_counts,
    )
    return skew_join(
        entry_counts, events.select("event_id", "event_day"), "event_id", "left"
    )


def _with_outcome_and_visit_no(
    entry_counts: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    is_visit = F.expr("came AND event_day IS NOT NULL")
    order_by = ["event_day", "event_id"]
    attendance = entry_counts.withColumn("came", F.expr("n_signins + n_seats > 0"))
    numbered = with_exclusive_prefix_sum(
        attendance, ["person_key"], order_by, is_visit.cast("int"), "earlier", sizes
    )
    visit_no = F.when(is_visit, F.col("earlier") + 1).cast("int").alias("visit_no")
    return numbered.select(
        *entry_counts.drop("event_day").columns,
        F.expr(_OUTCOME_SQL).alias("outcome"),
        visit_no,
    )
