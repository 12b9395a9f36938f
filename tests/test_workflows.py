"""End-to-end tests for chained jobs and their output tables. All personal data is synthetic."""

import csv
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablemates.functions.text import get_exact_names
from tablemates.plans.answer_sheets import survey_sheet_profiles
from tablemates.plans.groups import (
    discussion_groups,
    formed_group_report,
    own_column_groups,
)
from tablemates.plans.identity import person_directory
from tablemates.plans.ingest import roster_refresh_run
from tablemates.plans.ingest_sql import ROSTER_REFRESH_RUN
from tablemates.sources.output import OutputFolder
from tablemates.sources.parquet import write_parquet
from tablemates.sources.tables import SchemaError
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Tables,
    assert_same_rows,
    rows,
    stopped_before_commit,
    write_rows,
)

HEADER = [
    "Timestamp",
    "Email Address",
    "First Name",
    "Last Name",
    "What topics do you find interesting?",
]


def write_sheet(path, records: list[list[str]]) -> str:
    with open(path, "w", newline="") as csv_file:
        csv.writer(csv_file, lineterminator="\n").writerows(records)
    return str(path)


def test_survey_sheet_to_group_report_end_to_end(spark, tmp_path):
    topics = ["Payouts, Online risk", "payouts", "M.L., online risk"]
    free_text = ' said "hi",\n\\twice '
    records = [
        [
            "9/3/2017 8:05:00",
            f"P{n}@example.com",
            "P",
            str(n),
            topics[n % 3],
            "AB"[n % 2],
            free_text,
        ]
        for n in range(12)
    ]
    sheet_path = write_sheet(
        tmp_path / "answers.csv", [[*HEADER, "Company", "topics"], *records]
    )
    cells_df = survey_sheet_profiles(spark, sheet_path, tmp_path / "profiles")
    assert rows(
        cells_df.where("email_address = 'p1@example.com'").drop("email_address")
    ) == [
        (5, "Company", "B"),
        (6, "topics", free_text),
        (11, "Topic: payouts", "1"),
    ]

    profiles_df = OutputFolder(spark.newSession(), tmp_path / "profiles").read(
        "profiles"
    )
    id_columns = {
        "attendee_id": F.col("Last Name").cast("long"),
        "event_id": F.lit(1).cast("long"),
    }
    attendees_df = profiles_df.withColumns(id_columns).withColumnsRenamed(
        {"First Name": "first_name", "Last Name": "last_name"}
    )
    write_parquet(attendees_df, str(tmp_path / "attendees.parquet"))
    column_options = {"topic_prefix": "Topic: ", "company_column": "Company"}
    discussion_groups(
        spark,
        tmp_path,
        tmp_path / "groups",
        3,
        ignored_topics=["Topic: Online risk"],
        groups_to_split=[],
        **column_options,
    )
    report = formed_group_report(
        spark,
        tmp_path,
        tmp_path / "report",
        tmp_path / "groups",
        also_split=[2],
        **column_options,
    ).toPandas()
    assert Counter(report.group_no) == {1: 4, 2: 2, 3: 2, 4: 4}
    assert set(zip(report.attendee_id % 3, report.top_topic)) == {
        (0, "Topic: Payouts"),
        (1, "Topic: payouts"),
        (2, "Topic: M.L."),
    }

    output = OutputFolder(spark, tmp_path / "report")
    assert dict(
        rows(output.read("group_sizes").select("group_no", "n_attendees"))
    ) == Counter(report.group_no)
    assert_same_rows(
        output.read("group_map").select("label", "group_no", "x"),
        zip(report.label, report.group_no, report.x),
    )
    assert (
        output.read("colleague_mixing").first().pairs_together
        == report.n_colleagues.sum() / 2
    )
    assert {
        topic for (topic,) in rows(output.read("topic_shares").select("topic"))
    } == set(get_exact_names(profiles_df)[6:]) - {"Topic: Online risk"}


def test_missing_required_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="Timestamp"):
        survey_sheet_profiles(
            spark, write_sheet(tmp_path / "answers.csv", [HEADER[1:]])
        )


def test_group_report_matches_written_groups(spark, awkward, tmp_path):
    groups = discussion_groups(spark, awkward.path, tmp_path).toArrow()
    output = OutputFolder(spark, tmp_path)
    assignment_columns = ["attendee_id", "event_id", "group_no"]
    expected = awkward.sql("SELECT * EXCLUDE (topic_online_risk) FROM attendees")
    assert_same_rows(
        output.read("grouped_attendees").drop(
            "company_dissimilarity", "cluster_no", "group_no"
        ),
        expected,
    )
    for stage, label_column in (("before", "cluster_no"), ("after", "group_no")):
        sizes_df = (
            output.read("group_sizes").where(F.col("stage") == stage).drop("stage")
        )
        assert {(event, group): n for event, group, n in rows(sizes_df)} == Counter(
            rows(groups.select(["event_id", label_column]))
        )
    assert_same_rows(
        formed_group_report(spark, awkward.path).select(assignment_columns),
        groups.select(assignment_columns),
    )


def test_groups_arbitrary_table_by_custom_columns(spark, tmp_path):
    topic_flags = {
        f"likes {topic}": [int(n % 2 == topic % 2) for n in range(8)]
        for topic in range(300)
    }
    table = pa.table(
        {
            "No.": range(8),
            "floor": [None] * 4 + ["top"] * 4,
            "team": ["x"] * 8,
            "event_id": [7] * 8,
            **topic_flags,
        }
    )
    pq.write_table(table, tmp_path / "staff.parquet")
    grouped_df = own_column_groups(
        spark,
        tmp_path,
        tmp_path / "out",
        "staff",
        "No.",
        "floor",
        "likes ",
        "team",
        ["likes 0"],
        k=2,
    )
    assert (
        len(
            {
                (staff_id % 2, floor, group)
                for staff_id, floor, *_, group in rows(grouped_df)
            }
        )
        == 4
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert_same_rows(
        output.read("grouped").drop("company_dissimilarity", "cluster_no", "group_no"),
        table.drop_columns("likes 0"),
    )
    assert rows(output.read("group_sizes")) == [
        (floor, group, 2, 0.5) for floor in ("top", None) for group in (1, 2)
    ]
    assert rows(output.read("topic_shares").groupBy("pct").count()) == [
        (0, 598),
        (100, 598),
    ]


def test_incremental_roster_refresh_matches_full_refresh_after_failure(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    input_dir = Tables.write(
        tmp_path, **tables | {"api_pages": tables["api_pages"][1::2]}
    ).path
    roster_refresh_run(spark, input_dir, tmp_path / "out")
    write_rows(tmp_path / "api_pages.parquet", "api_pages", tables["api_pages"])
    with stopped_before_commit():
        roster_refresh_run(spark, input_dir, tmp_path / "out")
    assert_same_rows(
        roster_refresh_run(spark, input_dir, tmp_path / "out"),
        awkward.sql(ROSTER_REFRESH_RUN),
    )

    output = OutputFolder(spark, tmp_path / "out")
    roster = {row[:2]: row for row in rows(output.read("first_rosters"))}
    for event, member, change_type, _, *new_values, _ in (
        output.read("roster_changes").orderBy("refresh_no").collect()
    ):
        assert (roster.pop((event, member), None) is None) == (change_type == "added")
        roster |= (
            {}
            if change_type == "removed"
            else {(event, member): (event, member, *new_values)}
        )
    assert_same_rows(output.read("rosters"), roster.values())
    assert not output.read("quarantine").isEmpty()


def test_record_linkage_tolerates_typos_and_ignores_shared_inboxes(spark, tmp_path):
    people = [
        [
            ("ada.lovelace@acme.example", None, None, None),
            ("ada@home.example", "Ada", "Lovelace", "Acme Pay"),
            ("", "ADA", "Lovelase", "acme"),
        ],
        [
            ("Bo+x@home.example ", None, None, None),
            ("n/a", "Robert", "Ríos", None),
            (None, "Rob", "Rios", "Initech, Inc."),
        ],
        [("team@acme.example", "Cy", "Young", "Acme Pay")],
        [("team@acme.example", "Di", "Prince", "Acme Pay")],
        [("", "Ada", "Lovelace", "Globex")],
        [("", "Plus", "One", "")],
        [("", "Plus", "One", "")],
    ]
    columns = ("email_address", "first_name", "last_name", "company")
    guests = [
        {
            "guest_id": 10 * person_index + n,
            "event_id": n % 2,
            **dict(zip(columns, row)),
        }
        for person_index, person_records in enumerate(people)
        for n, row in enumerate(person_records)
    ]
    merge_fields = {
        "FNAME": "Robert",
        "LNAME": "Rios",
        "COMPANY": "Initech",
        "EMAIL2": "bo@home.example",
    }
    members = [
        {"id": "19", "email_address": "r@initech.example", "merge_fields": merge_fields}
    ]
    directory_df = person_directory(
        spark,
        Tables.write(tmp_path, guest_rows=guests, list_members=members).path,
        tmp_path / "out",
    )
    matches = {
        (int(record_id) // 10, person_id)
        for _, record_id, person_id, *_ in rows(directory_df)
    }
    assert (
        len(matches) == len({person_id for _, person_id in matches}) == len(people)
        and (1, "member:19") in matches
    )
    guest_lists_df = (
        OutputFolder(spark, tmp_path / "out")
        .read("guest_lists")
        .where("person_id = 'member:19'")
    )
    assert rows(guest_lists_df.select("event_id", "guest_id", "n_entries")) == [
        (0, 10, 2),
        (1, 11, 1),
    ]
