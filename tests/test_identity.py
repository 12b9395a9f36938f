"""Tests for matching external lists to members, using display names as column names. All people are fictional."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablemates.operators.identity import (
    DISPLAY_KEYS,
    count_fanout,
    duplicate_keys,
    resolve_members,
    with_name_matches,
    with_tier_matches,
)
from tablemates.plans.identity import resolve_member_ids
from tablemates.session import session_settings
from tablemates.sources.output import OutputFolder
from tests.support import make_df, rows, write_rows


@pytest.fixture
def master(spark):
    columns = {
        "Member ID": [1, 2, 3, 5],
        "Email Address": [
            "ada@example.com",
            "bo@example.com",
            "cy@example.com",
            "cy2@example.com",
        ],
        "Email Address 2": ["ada@example.org", "", "", None],
        "First Name": ["Ada", "Bo", "Cy", "CY"],
        "Last Name": ["Lane", "Kim", "Roy", "Roy"],
    }
    return make_df(spark, **columns)


@pytest.fixture
def guests(spark):
    columns = {
        "Row no.": [1, 2, 3, 4, 5],
        "Email Address": [
            "ADA@example.com",
            "ada@example.org",
            "new@example.net",
            "new2@example.net",
            "",
        ],
        "First Name": ["Bo", "A", "bo", "Cy", "Walk"],
        "Last Name": ["Kim", "L", "KIM", "Roy", "In"],
    }
    return make_df(spark, **columns)


def collect_matches(resolved):
    return [
        row[1:] for row in rows(resolved.select("`Row no.`", "Member ID", "match_tier"))
    ]


def test_highest_priority_match_tier_takes_precedence(master, guests):
    resolved = resolve_members(guests, master, DISPLAY_KEYS)
    assert resolved.columns == ["Member ID", *guests.columns, "match_tier"]
    assert collect_matches(resolved) == [
        (1, "email"),
        (1, "email2"),
        (2, "name"),
        (None, "ambiguous"),
        (None, "none"),
    ]


def test_name_matching_requires_both_name_columns(master, guests):
    resolved = resolve_members(guests.drop("Last Name"), master, DISPLAY_KEYS)
    assert collect_matches(resolved) == [
        (1, "email"),
        (1, "email2"),
        (None, "none"),
        (None, "none"),
        (None, "none"),
    ]


def test_fanout_is_counted_without_materializing_join(master, guests):
    def collect_fanout(df):
        return rows(
            count_fanout(with_tier_matches(df, master, DISPLAY_KEYS), keys=DISPLAY_KEYS)
        )

    assert collect_fanout(guests) == [(5, 5, 5, 6, True)]
    assert collect_fanout(guests.drop("First Name")) == [(5, 5, 5, None, False)]


def test_blank_secondary_emails_are_not_duplicates(master):
    assert rows(duplicate_keys(master, DISPLAY_KEYS)) == [("name", "cy", "roy", 2)]


def test_resolve_member_ids_accepts_guests_without_name_columns(spark, tmp_path):
    emails = ["a@example.com", "b@example.com", "B@example.com"]
    members = [
        {"id": f"m{i}", "email_address": email, "status": "subscribed"}
        for i, email in enumerate(emails)
    ]
    write_rows(tmp_path / "list_members.parquet", "list_members", members)
    guest_table = pa.table(
        {"guest_id": [1, 2], "email_address": emails[:2], "diet": ["vegan", None]}
    )
    pq.write_table(guest_table, tmp_path / "guest_rows.parquet")

    assert rows(resolve_member_ids(spark, tmp_path, tmp_path / "out")) == [
        ("m0", 1, None, "a@example.com", None, None, "email"),
        (None, 2, None, "b@example.com", None, None, "ambiguous"),
    ]
    output = OutputFolder(spark, tmp_path / "out")
    assert output.read("guests").columns[:4] == ["member_id", *guest_table.column_names]
    report = output.read("match_report").first()
    assert (report.n_other, report.n_email, report.n_name, report.exploded) == (
        2,
        3,
        None,
        True,
    )
    assert (report.rows_email, report.rows_ambiguous, report.rows_none) == (1, 1, 0)
    assert ("email", "b@example.com", "", 2) in rows(output.read("duplicate_keys"))


def test_missing_names_do_not_skew_name_join(spark):
    master = make_df(spark, member_id=["m"], first_name=["Ada"], last_name=["King"])
    guests = spark.range(800).selectExpr(
        "concat(id, '@mail.example') AS email_address",
        "if(id = 0, 'ada', NULL) AS first_name",
        "if(id = 0, 'king', '') AS last_name",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        with_partition_ids = with_name_matches(guests, master).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        matched = with_partition_ids.toArrow().to_pandas()
    assert len(matched) == 800 and matched.n_name.sum() == 1
    assert matched.task.value_counts().max() < 200
