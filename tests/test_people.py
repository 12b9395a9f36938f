"""Tests for entity resolution of person records. All names and email addresses are synthetic."""

import pytest

from tablemates.operators.members import build_member_profiles
from tablemates.operators.people import link_people
from tablemates.scaling import components
from tablemates.scaling.tasks import split_hot_keys
from tablemates.session import MAX_GROUP_ROWS, session_settings
from tests.support import rows, make_table_df, spy_on


def collect_people(spark, records: list[tuple]) -> list[tuple]:
    columns = (
        "guest_id",
        "event_id",
        "email_address",
        "first_name",
        "last_name",
        "company",
    )
    guests = make_table_df(
        spark,
        "guest_rows",
        [dict(zip(columns, (100 + n, *row))) for n, row in enumerate(records)],
    )
    people = link_people(
        guests, build_member_profiles(make_table_df(spark, "list_members", []))
    )
    return rows(people.select("person_id", "n_records", "n_events").distinct())


def test_email_aliases_resolve_without_graph_edges(spark, monkeypatch):
    edge_counts = spy_on(
        monkeypatch,
        components,
        "_lowest_in_tasks",
        lambda _, edges, salt: edges.count(),
    )
    records = [
        (n % 7, f"ada+{n}@mail.example", "Ada", "Lovelace", "Acme") for n in range(50)
    ]
    assert collect_people(spark, records) == [("guest:149", 50, 7)]
    assert edge_counts == [0]


@pytest.mark.parametrize("max_rows", ["12", "10000"])
def test_entity_resolution_is_unaffected_by_hot_keys(spark, max_rows):
    records = [
        *(
            (n % 7, f"ada{n}@mail.example", "Ada", "Lovelace", "Acme")
            for n in range(40)
        ),
        (None, "typo@mail.example", "Ada", "Lovelase", "Acme"),
        (7, "al@acme.example", "Adaline", "Lovelace", None),
        *(
            (n, "team@mail.example", f"First{n % 20}", f"Last{n % 20}", None)
            for n in range(40)
        ),
        *((1, "", "Plus", "One", None) for _ in range(20)),
    ]
    with session_settings(spark, {MAX_GROUP_ROWS: max_rows}):
        assert collect_people(spark, records) == [
            ("guest:141", 42, 8),
            *((f"guest:{n}", 2, 2) for n in range(162, 182)),
            *((f"guest:{n}", 1, 1) for n in range(182, 202)),
        ]


def test_split_hot_keys_isolates_hot_key_and_preserves_rows(spark, cluster_scale):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert regular_df.filter("key IS NULL").isEmpty() and regular_df.count() > 350
    assert rows(regular_df.union(hot_df)) == rows(df)
