"""Tests for attendance ledger edge cases and shuffle counts. All people are fictional."""

from datetime import date, timedelta

import pytest

from tablemates.operators import identity
from tablemates.operators.ledger import build_attendance_ledger, with_person_keys
from tablemates.scaling.lineage import write_scratch_table
from tests.support import rows, spy_on

ENTRIES_SCHEMA = (
    "event_id long, person_key string, member_id string, kind string, source_id long"
)
EVENTS_SCHEMA = "event_id long, event_day date"


@pytest.fixture
def master(spark):
    return spark.createDataFrame(
        [
            ("m1", "ann@x.test", "a2@x.test", "Ann", "Lee"),
            ("m2", "both@x.test", "", "Bo", "Ek"),
        ]
        + [
            ("m3", "both@x.test", None, "Cy", "Orr"),
            (None, "no-id@x.test", None, None, None),
        ],
        "member_id string, email_address string, email_address_2 string, first_name string, last_name string",
    )


def test_name_lookup_runs_only_for_entries_unresolved_by_email(
    spark, master, cluster_scale, monkeypatch
):
    emails = [
        "ANN@x.test",
        "a2@x.test",
        "both@x.test",
        "no-id@x.test",
        "new@x.test",
        "",
        None,
    ]
    names = [("Bo", "EK"), ("No", "Body"), ("Bo", ""), (None, "Ek")]
    people = [(email, *name) for email in emails for name in names] * 2
    entries = spark.createDataFrame(
        people, "email_address string, first_name string, last_name string"
    )
    expected = rows(identity.resolve_members(entries, master))
    lookup_counts = spy_on(
        monkeypatch, identity, "with_name_matches", lambda matches, *_: matches.count()
    )
    assert (
        rows(with_person_keys(entries, master, write_scratch_table).drop("person_key"))
        == expected
    )
    assert lookup_counts == [5 * 2 * 2]


def test_handles_missing_name_columns_and_empty_input(spark, master):
    entries = spark.createDataFrame(
        [("Ann@x.test",), ("New@x.test",), (None,)], "email_address string"
    )
    keyed = with_person_keys(entries, master, write_scratch_table)
    assert rows(keyed.select("person_key")) == [
        ("email:new@x.test",),
        ("member:m1",),
        (None,),
    ]
    assert with_person_keys(entries.limit(0), master, write_scratch_table).isEmpty()
    assert build_attendance_ledger(
        spark.createDataFrame([], ENTRIES_SCHEMA),
        spark.createDataFrame([], EVENTS_SCHEMA),
    ).isEmpty()


def test_counts_and_visit_numbers_share_one_shuffle(spark):
    tickets = [(1, "member:m1", "m1", "ticket", order_id) for order_id in (5, 5, 6)]
    other_entries = [(1, "member:m1", "m1", "seat", 5), (1, None, None, "seat", 2)]
    other_entries += [(None, "email:a@x.test", None, "signin", 1)]
    events = spark.range(1, 2).selectExpr(
        "id AS event_id", "DATE '2024-01-01' AS event_day"
    )
    ledger = build_attendance_ledger(
        spark.createDataFrame(tickets + other_entries, ENTRIES_SCHEMA), events
    )
    assert rows(map(tuple, ledger.collect())) == [
        (1, "member:m1", "m1", 2, 0, 0, 1, "attended", 1),
        (None, "email:a@x.test", None, 0, 0, 1, 0, "walk_in", None),
    ]
    final_plan = (
        ledger._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        final_plan.count("Exchange hashpartitioning") == 1 and "Aggregate" in final_plan
    )


def test_visit_numbers_are_correct_for_skewed_person_key(spark, cluster_scale):
    seats = [(event, "member:m1", "m1", "seat", event) for event in range(40)] * 2
    entries = spark.createDataFrame(
        [*seats, (3, "member:m2", "m2", "seat", 99)], ENTRIES_SCHEMA
    )
    events = spark.createDataFrame(
        [(event, date(2024, 3, 1) - timedelta(event)) for event in range(40)],
        EVENTS_SCHEMA,
    )
    ledger = build_attendance_ledger(entries, events).select(
        "member_id", "event_id", "n_seats", "visit_no"
    )
    assert rows(ledger) == [
        *(("m1", event, 2, 40 - event) for event in range(40)),
        ("m2", 3, 1, 1),
    ]
