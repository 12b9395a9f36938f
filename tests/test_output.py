"""Tests for output folder commits, job recovery and idempotent reruns."""

import pyarrow.parquet as pq
import pytest

from tablemates.operators.access import build_file_grants
from tablemates.plans.access import access_grants, grant_reconciliation
from tablemates.plans.access_sql import ACCESS_GRANTS, GRANT_RECONCILIATION
from tablemates.plans.events import event_preparation_run
from tablemates.plans.events_sql import EVENT_ROSTER
from tablemates.plans.ingest import input_validation_report
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import SchemaError
from tests.laws import count_misplaced, roster_vectors
from tests.support import Tables, assert_same_rows, make_df, rows, stopped_before_commit


def test_commit_is_atomic(spark, tmp_path):
    output = OutputFolder(spark, tmp_path).publish(first=make_df(spark, n=[1]))
    with pytest.raises(ZeroDivisionError), output.commit() as commit:
        commit.append("first", make_df(spark, n=[2]))
        commit.replace("second", make_df(spark, n=[3]))
        raise ZeroDivisionError
    for snapshot in (output, OutputFolder(spark, tmp_path)):
        assert snapshot.tables() == ["first"] and rows(snapshot.read("first")) == [(1,)]


def test_compaction_preserves_appends_and_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tablemates.sources.output.FOLDERS_PER_MERGE", 2)
    for version in range(1, 6):
        with OutputFolder(spark, tmp_path).commit() as commit:
            commit.upsert(
                "table",
                make_df(spark, key=[None, version], version=[version] * 2),
                ["key"],
            )
            commit.append("log", make_df(spark, parity=[version % 2]))
    output = OutputFolder(spark, tmp_path)
    assert rows(output.read("log")) == [(0,), (0,), (1,), (1,), (1,)]
    assert rows(output.read("table")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (None, 5),
    ]
    assert len(output.folders("table")) == 2
    on_disk = [
        str(folder)
        for table in ("table", "log")
        for folder in (tmp_path / table).iterdir()
    ]
    assert sorted(
        output.folders("table") + output.folders("log") + output.unused_folders()
    ) == sorted(on_disk)


def test_nothing_is_published_if_one_table_fails(spark, tmp_path):
    with pytest.raises(Exception, match="broken on purpose"):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('broken on purpose')) AS text"
        )
        OutputFolder(spark, tmp_path).publish(good=spark.range(1), broken=failing_df)
    assert OutputFolder(spark, tmp_path).tables() == []


def test_output_folder_rejects_concurrent_writers_and_other_jobs(spark, tmp_path):
    stale_writer = OutputFolder(spark, tmp_path, "first job")
    OutputFolder(spark, tmp_path, "first job").publish()
    with pytest.raises(FileExistsError):
        stale_writer.publish()
    with pytest.raises(ValueError, match="first job"):
        OutputFolder(spark, tmp_path, "second job").publish()


def test_grant_jobs_are_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        grants = access_grants(spark, awkward.path, tmp_path / "grants")
        grant_reconciliation(spark, awkward.path, tmp_path / "requests")
    assert_same_rows(grants, awkward.sql(ACCESS_GRANTS))
    output = OutputFolder(spark, tmp_path / "requests")
    requests = awkward.sql(
        f"FROM ({GRANT_RECONCILIATION}) WHERE action IN ('create', 'change')"
    )
    assert_same_rows(output.read("outbox"), requests)
    assert set(rows(output.read("quarantine").select("access_role"))) == {
        ("",),
        ("Reader",),
        ("owner",),
    }


def test_reverted_role_is_requested_again(spark, tmp_path):
    attendees = [{"attendee_id": 1, "event_id": 1, "email_address": "a@example.com"}]
    for step, role in enumerate(["reader", "reader", "writer", "reader"]):
        shared_files = [{"file_id": "notes", "event_id": 1, "access_role": role}]
        tables = Tables.write(
            tmp_path / str(step), attendees=attendees, shared_files=shared_files
        )
        grant_reconciliation(spark, tables.path, tmp_path / "out")
    output = OutputFolder(spark, tmp_path / "out")
    assert [len(pq.read_table(folder)) for folder in output.folders("outbox")] == [
        1,
        0,
        1,
        1,
    ]
    assert rows(output.read("outbox")) == [
        ("notes", "a@example.com", "reader", None, "create")
    ]


def test_build_file_grants_deduplicates_recipients_and_validates_role(spark):
    recipients = make_df(
        spark, email_address=["A@example.com", "a@example.com", "", None]
    )
    assert rows(build_file_grants(recipients, "notes")) == [
        ("notes", "a@example.com", "user", "commenter")
    ]
    with pytest.raises(ValueError, match="owner"):
        build_file_grants(recipients, "notes", "owner")


def test_resumed_event_preparation_matches_uninterrupted_run(spark, awkward, tmp_path):
    with stopped_before_commit(4):
        event_preparation_run(spark, awkward.path, tmp_path)
    interrupted = OutputFolder(spark, tmp_path)
    assert "rosters" in interrupted.tables() and "manifest" not in interrupted.tables()

    event_preparation_run(spark, awkward.path, tmp_path)
    resumed = OutputFolder(spark, tmp_path)
    assert resumed.folders("rosters") == interrupted.folders("rosters")
    respondents = awkward.sql(
        f"SELECT event_id, member_id FROM ({EVENT_ROSTER}) WHERE response_id IS NOT NULL"
    )
    assert_same_rows(resumed.read("groups").drop("group_no"), respondents)
    roster = awkward.pandas(EVENT_ROSTER).merge(resumed.read("groups").toPandas())
    roster["interests"] = [set(topics.split(", ")) - {""} for topics in roster.topics]
    assert not any(
        count_misplaced(vectors, event.group_no, 5)
        for event, vectors in roster_vectors(roster, "event_id")
    )

    event_preparation_run(spark, awkward.path, tmp_path, run_name="second")
    uninterrupted = OutputFolder(spark, tmp_path)
    for table in uninterrupted.tables():
        assert resumed.folders(table) != uninterrupted.folders(table)
        assert_same_rows(resumed.read(table), uninterrupted.read(table))


@pytest.mark.parametrize("job", [event_preparation_run, input_validation_report])
def test_schema_mismatch_raises_before_writing(spark, tmp_path, job):
    tables = Tables.write(tmp_path)
    orders = tables.sql(
        "SELECT '1' AS order_id, processed_at, {'name': ''} AS customer, lines FROM ticket_orders"
    )
    pq.write_table(orders, tmp_path / "ticket_orders.parquet")
    expected = "ticket_orders.order_id is string, expected bigint; ticket_orders.customer.email_address is missing"
    with pytest.raises(SchemaError, match=expected):
        job(spark, tables.path, tmp_path / "out")
    assert not (tmp_path / "out").exists()
