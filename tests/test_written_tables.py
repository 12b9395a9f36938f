"""Tests for the side output tables that jobs write in addition to their returned result."""

from collections import Counter

from tablemates.plans import access, events, identity, ingest, predictions
from tablemates.plans.events_sql import EVENT_ROSTER, RSVP_WITHOUT_SURVEY
from tablemates.plans.identity_sql import DUPLICATE_KEY_AUDIT
from tablemates.plans.ingest_sql import MATCHED_ENTRIES
from tablemates.plans.orders_sql import LABELLED_EVENTS, ORDER_LINES
from tablemates.plans.responses_sql import CURRENT_RESPONSES
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table
from tests.support import assert_same_rows, rows, stopped_before_commit

UNDATED_EVENTS = f"SELECT event_id FROM ({LABELLED_EVENTS}) WHERE event_day IS NULL"


def test_segment_sizes_and_percentages(spark, awkward, tmp_path):
    segment_by_email = dict(
        rows(
            predictions.interest_segments(spark, awkward.path, tmp_path).drop(
                "squared_distance"
            )
        )
    )
    interests = awkward.rows(
        f"SELECT email_address, unnest(interests) FROM ({CURRENT_RESPONSES})"
    )
    sizes = Counter(segment_by_email.values())
    topic_counts = Counter(
        (segment_by_email[email], topic) for email, topic in interests
    )
    expected = [
        (segment, sizes[segment], topic, 100 * n / sizes[segment])
        for (segment, topic), n in topic_counts.items()
    ]
    assert_same_rows(OutputFolder(spark, tmp_path).read("segments").dropna(), expected)


def test_failures_table_matches_validation_report_counts(spark, awkward, tmp_path):
    report_df = ingest.input_validation_report(spark, awkward.path, tmp_path).filter(
        "n_failed > 0"
    )
    failures_df = OutputFolder(spark, tmp_path).read("failures")
    key_columns = [
        column for column in failures_df.columns if column in report_df.columns
    ]
    assert_same_rows(
        failures_df.groupBy(key_columns).count(),
        report_df.select(*key_columns, "n_failed"),
    )


def test_matched_sheet_guests_and_rejected_sheets(spark, awkward, tmp_path):
    report_df = ingest.sheet_match_report(spark, awkward.path, tmp_path / "report")
    ingest.sheet_ingest(spark, awkward.path, tmp_path / "loaded")
    report_output = OutputFolder(spark, tmp_path / "report")
    ingest_output = OutputFolder(spark, tmp_path / "loaded")
    guests_df = ingest_output.read("sheet_guests")
    assert_same_rows(
        report_output.read("matched_guests").select(guests_df.columns), guests_df
    )
    assert_same_rows(report_output.read("quarantine"), ingest_output.read("quarantine"))
    email_counts_df = (
        report_output.read("matched_guests")
        .filter("match_tier = 'email'")
        .groupBy("sheet_id")
        .count()
    )
    assert_same_rows(
        email_counts_df, report_df.filter("n_email > 0").select("sheet_id", "n_email")
    )


def test_writes_duplicate_keys_undated_events_and_files_with_invalid_roles(
    spark, awkward, tmp_path
):
    def run_and_read(job, table: str):
        job(spark, awkward.path, tmp_path / table)
        return OutputFolder(spark, tmp_path / table).read(table)

    assert_same_rows(
        run_and_read(identity.resolve_member_ids, "duplicate_keys"),
        awkward.sql(DUPLICATE_KEY_AUDIT),
    )
    undated_df = run_and_read(events.rsvp_without_survey, "undated_events")
    assert_same_rows(undated_df.select("event_id"), awkward.sql(UNDATED_EVENTS))
    invalid_roles_sql = "SELECT file_id FROM shared_files WHERE access_role NOT IN ('writer', 'commenter', 'reader')"
    assert_same_rows(
        run_and_read(access.access_grants, "quarantine").select("file_id"),
        awkward.sql(invalid_roles_sql),
    )


def test_event_preparation_writes_rosters_reminders_and_quarantine(
    spark, awkward, tmp_path
):
    events.event_preparation_run(spark, awkward.path, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert_same_rows(output.read("rosters"), awkward.sql(EVENT_ROSTER))
    expected_reminders = awkward.sql(
        f"SELECT DISTINCT event_id, member_id FROM ({RSVP_WITHOUT_SURVEY})"
    )
    assert_same_rows(
        output.read("reminders").select("event_id", "member_id"), expected_reminders
    )
    invalid_items_sql = f"{UNDATED_EVENTS} UNION ALL SELECT order_id || '/' || line_no FROM ({ORDER_LINES}) WHERE NOT is_valid"
    assert_same_rows(
        output.read("quarantine").select("item_id"), awkward.sql(invalid_items_sql)
    )


def test_ledger_run_accounts_for_all_entries_and_failed_rerun_leaves_output_unchanged(
    spark, awkward, tmp_path
):
    ledger = rows(ingest.attendance_ledger_run(spark, awkward.path, tmp_path))
    with stopped_before_commit():
        ingest.attendance_ledger_run(spark, awkward.path, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert rows(output.read("ledger")) == ledger
    null_key_entries = awkward.sql(
        f"SELECT kind, event_id FROM ({MATCHED_ENTRIES}) WHERE person_key IS NULL"
    )
    assert_same_rows(
        output.read("set_aside").select("kind", "event_id"), null_key_entries
    )
    counts_by_tier = awkward.sql(
        f"SELECT kind, match_tier, count(*) FROM ({MATCHED_ENTRIES}) GROUP BY ALL"
    )
    assert_same_rows(
        output.read("entry_counts").groupBy("kind", "match_tier").sum("n_entries"),
        counts_by_tier,
    )
    assert len(rows(output.read("set_aside").select("source").distinct())) == 4
    assert {("broken_quoting",), ("too_many_cells",)} <= set(
        rows(output.read("quarantine").select("reason"))
    )


def test_member_deduplication_maps_old_ids_and_is_idempotent(spark, awkward, tmp_path):
    deduped_rows = identity.master_list_tidy_run(
        spark, awkward.path, tmp_path / "out"
    ).collect()
    output = OutputFolder(spark, tmp_path / "out")
    members_df = read_table(spark, awkward.path, "list_members")
    assert (
        output.read("members").dtypes == members_df.dtypes
        and len(deduped_rows) < members_df.count()
    )
    id_mapping = [
        (old_id, row.member_id)
        for row in deduped_rows
        for old_id in row.merged_ids.split("|")
    ]
    assert_same_rows(
        output.read("old_records").select("old_id", "member_id"), id_mapping
    )
    assert_same_rows(
        output.read("needs_review").select("id"),
        [(row.member_id,) for row in deduped_rows if row.needs_review],
    )
    duplicates_df = output.read("duplicate_keys")
    assert_same_rows(
        duplicates_df.filter("stage = 'before'").drop("stage"),
        awkward.sql(DUPLICATE_KEY_AUDIT),
    )

    output.read("members").write.parquet(str(tmp_path / "list_members.parquet"))
    assert_same_rows(
        duplicates_df.filter("stage = 'after'").drop("stage"),
        identity.duplicate_key_audit(spark, tmp_path),
    )
    rerun_df = identity.master_list_tidy_run(spark, tmp_path).select(
        "member_id", "all_fields", "n_records"
    )
    assert_same_rows(
        rerun_df, [(row.member_id, row.all_fields, 1) for row in deduped_rows]
    )
