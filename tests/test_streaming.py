"""Streaming jobs must match the batch result after out-of-order input and a mid-run failure."""

import os
import re
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tablemates.functions.fields import format_fields
from tablemates.plans.events_sql import RSVP_WITHOUT_SURVEY
from tablemates.plans.identity_sql import MATCHED_GUESTS
from tablemates.plans.members_sql import MEMBER_STATUS_UPDATE
from tablemates.scaling.lineage import materialize
from tablemates.sources.output import OutputFolder
from tablemates.streaming import (
    final_state_sql,
    members,
    orders,
    responses,
    runner,
    state,
    state_tables,
)
from tablemates.streaming.runner import MicroBatchConfig
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    recorded_plans,
    rows,
    stopped_before_commit,
    write_rows,
)

STREAMED_TABLES = ("ticket_orders", "survey_responses", "status_updates", "guest_rows")


@pytest.fixture
def run_in_pieces(spark, tmp_path):
    """Run a job on two input files, fail its second micro-batch, then add a third file and restart it."""
    tables = {
        name: Random(0).sample(records, len(records))
        for name, records in generate_edge_case_tables(seed=1).items()
    }

    def write_chunk(chunk_index: int) -> None:
        for name in STREAMED_TABLES:
            write_rows(
                tmp_path / f"{name}.parquet" / f"{chunk_index}.parquet",
                name,
                tables[name][chunk_index::3],
            )

    def run(job):
        for name in tables.keys() - STREAMED_TABLES:
            write_rows(tmp_path / f"{name}.parquet", name, tables[name])
        write_chunk(0)
        write_chunk(1)
        with stopped_before_commit(2):
            job(spark, tmp_path, tmp_path / "out", MicroBatchConfig(files_per_batch=1))
        write_chunk(2)
        result = job(
            spark, tmp_path, tmp_path / "out", MicroBatchConfig(files_per_batch=1)
        )
        output = OutputFolder(spark, tmp_path / "out")
        assert output.notes["last_batch"] == 2
        return result, output

    return run


@pytest.mark.parametrize(
    ("job", "final_state"),
    [
        (responses.stream_latest_responses, "CURRENT_PROFILES"),
        (responses.stream_topic_counts, "TOPIC_COUNTS"),
        (orders.stream_daily_tickets, "DAILY_TICKETS"),
        (orders.stream_order_survey_followup, "ORDER_FOLLOWUPS"),
    ],
)
def test_final_state_matches_batch_result(run_in_pieces, awkward, job, final_state):
    assert_same_rows(
        run_in_pieces(job)[0], awkward.sql(getattr(final_state_sql, final_state))
    )


def test_status_updates_are_applied_to_members_table(run_in_pieces, awkward):
    result, output = run_in_pieces(members.stream_status_updates)
    assert_same_rows(result, awkward.sql(final_state_sql.APPLIED_UPDATES))
    expected_members = awkward.sql(
        f"SELECT member_id, all_fields FROM ({MEMBER_STATUS_UPDATE})"
    )
    assert_same_rows(
        output.read("members").select("id", format_fields()), expected_members
    )
    quarantined_ids = rows(output.read("quarantine").select("update_id"))
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


def test_each_signin_is_stored_once(run_in_pieces, awkward):
    result, output = run_in_pieces(members.stream_door_checkins)
    assert_same_rows(result, awkward.sql(final_state_sql.HEAD_COUNTS))
    expected_signins = awkward.sql(
        f"SELECT guest_id, member_id FROM ({MATCHED_GUESTS}) WHERE list_kind = 'door'"
    )
    assert_same_rows(
        output.read("signins").select("guest_id", "member_id"), expected_signins
    )


def test_each_reminder_is_queued_once(run_in_pieces, awkward):
    result, _ = run_in_pieces(orders.stream_rsvp_reminders)
    assert_same_rows(
        result.drop("order_id"),
        awkward.sql(final_state_sql.REMINDER_OUTBOX).drop_columns("order_id"),
    )
    eligible_orders = awkward.rows(
        f"SELECT event_id, member_id, order_id FROM ({RSVP_WITHOUT_SURVEY})"
    )
    assert set(rows(result.select("event_id", "member_id", "order_id"))) <= set(
        eligible_orders
    )


def test_replaying_committed_batch_is_idempotent(spark, awkward, tmp_path):
    orders.stream_daily_tickets(spark, awkward.path, tmp_path)
    # Delete the checkpoint's commit log entry to simulate a failure between our commit and Spark's.
    for filename in ("0", ".0.crc"):
        (tmp_path / "_stream" / "commits" / filename).unlink()
    replayed_df = orders.stream_daily_tickets(spark, awkward.path, tmp_path)
    assert_same_rows(replayed_df, awkward.sql(final_state_sql.DAILY_TICKETS))


def test_deduplicates_across_restarts_regardless_of_batch_timestamp(spark, tmp_path):
    line = {"product_title": "SUN, DEC 17TH - Summit - General", "quantity": 2}
    order = {
        "order_id": 1,
        "processed_at": datetime(2023, 12, 1),
        "lines": [line, line],
    }
    write_rows(
        tmp_path / "ticket_orders.parquet" / "0.parquet", "ticket_orders", [order] * 3
    )
    orders.stream_daily_tickets(spark, tmp_path, tmp_path / "out")
    write_rows(
        tmp_path / "ticket_orders.parquet" / "1.parquet",
        "ticket_orders",
        [order, order | {"order_id": 2}],
    )
    with stopped_before_commit():
        orders.stream_daily_tickets(spark, tmp_path, tmp_path / "out")
    # Backdate the second batch in the offset log so it replays with a timestamp decades before the first batch.
    offset_file = tmp_path / "out" / "_stream" / "offsets" / "1"
    offset_file.write_text(
        re.sub(
            r'"batchTimestampMs":\d+',
            '"batchTimestampMs":1000',
            offset_file.read_text(),
        )
    )
    offset_file.with_name(".1.crc").unlink()
    counts_df = orders.stream_daily_tickets(spark, tmp_path, tmp_path / "out")
    assert rows(counts_df.select("n_orders", "n_tickets")) == [(2, 8)]


def corrupt_files(files) -> None:
    """Overwrite files with zeros so that any read fails, preserving their size and timestamps."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_subscriber(index: int, email: str | None = None, **merge_fields: str) -> dict:
    """Build a synthetic record for a subscribed member."""
    email = email or f"p{index}@example.com"
    return {
        "id": f"id-{index:x}",
        "email_address": email,
        "status": "subscribed",
        "merge_fields": merge_fields,
    }


def test_string_key_lookup_fetches_only_matching_records_without_table_scan(
    spark, tmp_path, monkeypatch
):
    def write_updates(filename: str, member_indices: range) -> None:
        request = {"status": "yes", "requested_at": datetime(2023, 1, 1)}
        updates = [
            request | {"update_id": n, "member_id": make_subscriber(n)["id"]}
            for n in member_indices
        ]
        write_rows(
            tmp_path / "status_updates.parquet" / filename, "status_updates", updates
        )

    write_rows(
        tmp_path / "list_members.parquet",
        "list_members",
        [make_subscriber(n, FNAME="A") for n in range(100_000)],
    )
    write_updates("0.parquet", range(1, 2))
    members.stream_status_updates(spark, tmp_path, tmp_path / "out")
    corrupt_files(
        [tmp_path / "list_members.parquet", *(tmp_path / "out").rglob("part-*.parquet")]
    )

    batches = []
    monkeypatch.setattr(
        runner,
        "materialize",
        lambda batch: batches.append(materialize(batch)) or batches[-1],
    )
    write_updates("1.parquet", range(0, 100_000, 100))
    members.stream_status_updates(spark, tmp_path, tmp_path / "out")
    assert [
        runner.part(batch, "records").filter("key IS NOT NULL").count()
        for batch in batches
    ] == [1000]
    updated_df = spark.read.parquet(
        OutputFolder(spark, tmp_path / "out").folders("members")[-1]
    )
    assert rows(updated_df.groupBy(format_fields()).count()) == [
        ("FNAME=A|TOPICSSURV=yes", 1000)
    ]


def test_returning_member_is_matched_by_alternate_email_without_table_scan(
    spark, tmp_path
):
    write_rows(
        tmp_path / "list_members.parquet",
        "list_members",
        [make_subscriber(1, EMAIL2="b@example.com")],
    )
    for index, email in enumerate(["P1@example.com", "b@example.com"]):
        signin = {
            "guest_id": index,
            "event_id": 7,
            "list_kind": "door",
            "email_address": email,
        }
        write_rows(
            tmp_path / "guest_rows.parquet" / f"{index}.parquet", "guest_rows", [signin]
        )
        members.stream_door_checkins(spark, tmp_path, tmp_path / "out")
        latest_counts_df = spark.read.parquet(
            OutputFolder(spark, tmp_path / "out").folders("head_counts")[-1]
        )
        assert rows(latest_counts_df) == [(7, index + 1, 1, 0, 0, None)]
        corrupt_files(
            [
                tmp_path / "list_members.parquet",
                *(tmp_path / "out").rglob("part-*.parquet"),
            ]
        )


def test_restart_reloads_updated_members_without_duplicating_reminders(spark, tmp_path):
    def run_batch(batch_id: int, subscribers: list[dict], buyers: str) -> list[tuple]:
        lines = [{"product_title": "SUN, DEC 17TH - Summit - General"}]
        new_orders = [
            {
                "order_id": 100 * batch_id + ord(b),
                "customer": {"email_address": b},
                "lines": lines,
            }
            for b in buyers
        ]
        write_rows(tmp_path / "list_members.parquet", "list_members", subscribers)
        write_rows(
            tmp_path / "ticket_orders.parquet" / f"{batch_id}.parquet",
            "ticket_orders",
            new_orders,
        )
        outbox_df = orders.stream_rsvp_reminders(spark, tmp_path, tmp_path / "out")
        return rows(outbox_df.select("member_id", "email_address"))

    event = {"event_id": 1, "event_date": "2023-12-17", "event_name": "Summit"}
    write_rows(tmp_path / "event_calendar.parquet", "event_calendar", [event])
    assert run_batch(
        0, [make_subscriber(1, "a"), make_subscriber(2, "b")], buyers="a"
    ) == [("id-1", "a")]
    # Member 1 has changed email address, member 2 has answered the survey, and member 3 is new.
    updated_members = [
        make_subscriber(1, "z"),
        make_subscriber(2, "b", TOPICSSURV="yes"),
        make_subscriber(3, "c"),
    ]
    assert run_batch(1, updated_members, buyers="zbc") == [("id-1", "a"), ("id-3", "c")]


def test_hot_keys_are_stored_in_pages_and_side_table(
    run_in_pieces, awkward, spark, monkeypatch
):
    monkeypatch.setattr(state, "PAGE_ENTRIES", 2)
    monkeypatch.setattr(state_tables, "MAX_ROWS_PER_KEY", 1)
    followups_df, output = run_in_pieces(orders.stream_order_survey_followup)
    assert_same_rows(followups_df, awkward.sql(final_state_sql.ORDER_FOLLOWUPS))
    pages = spark.read.parquet(f"{output.path}/_relay/ready/*").groupBy(
        "key", "is_question", "page"
    )
    assert rows(
        pages.agg(F.sum(F.size("entries")).alias("n")).agg(
            F.max("n"), F.max("page") > 2
        )
    ) == [(2, True)]
    assert_same_rows(
        orders.stream_rsvp_reminders(spark, awkward.path),
        awkward.sql(final_state_sql.REMINDER_OUTBOX),
    )


def test_unskewed_keys_are_paginated_in_one_shuffle(spark, cluster_scale):
    entries_df = spark.createDataFrame(
        [
            (1, True, 10),
            (1, True, 10),
            (1, False, 11),
            (2, False, 12),
            (None, True, 13),
            (None, False, 14),
        ],
        "key int, is_question boolean, entry int",
    )
    pages_df = state.into_pages(
        materialize(state.with_join_side_counts(entries_df))
    ).select("key", "is_question", "page", "entries")
    assert rows(map(tuple, pages_df.collect())) == rows(
        [
            (1, True, 0, [10]),
            (1, False, 0, [11]),
            (2, False, 0, [12]),
            (None, True, 0, [13]),
            (None, False, 0, [14]),
        ]
    )
    final_plan = (
        pages_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("most_keys", [0, 1])
def test_hot_key_fills_pages_with_or_without_broadcast(
    spark, cluster_scale, monkeypatch, most_keys
):
    monkeypatch.setattr(state, "PAGE_ENTRIES", 10)
    monkeypatch.setattr(state, "MAX_BROADCAST_KEYS", most_keys)
    entries_df = spark.range(30).selectExpr(
        "if(id < 27, 0, id) AS key", "id < 2 AS is_question", "id AS entry"
    )
    pages_df = state.into_pages(materialize(state.with_join_side_counts(entries_df)))
    hot_key_df = pages_df.filter("key = 0").select(
        "is_question", "page", "n_questions", "n_answers", F.size("entries")
    )
    assert rows(hot_key_df) == [
        (False, 0, 2, 25, 10),
        (False, 1, 2, 25, 10),
        (False, 2, 2, 25, 5),
        (True, 0, 2, 25, 2),
    ]
    assert rows(pages_df.select(F.explode("entries"))) == [
        (entry,) for entry in range(30)
    ]


def test_followups_handle_duplicates_and_missing_values_without_rebalancing(
    spark, tmp_path
):
    # The email addresses are synthetic.
    order = {
        "order_id": 1,
        "processed_at": datetime(2023, 12, 1),
        "customer": {"email_address": "A@x.test"},
    }
    missing_values = [
        {"customer": None},
        {"customer": {"email_address": ""}},
        {"processed_at": None},
    ]
    unmatched_order = order | {"order_id": 2, "customer": {"email_address": "b@x.test"}}
    ticket_orders = [
        order,
        order,
        unmatched_order,
        *(
            order | override | {"order_id": 3 + i}
            for i, override in enumerate(missing_values)
        ),
    ]
    response = {
        "response_id": 7,
        "email_address": "a@x.test",
        "submitted": "12/1/2023 0:01:00",
    }
    survey_responses = [
        response,
        response,
        response | {"response_id": 6, "email_address": None},
    ]
    write_rows(tmp_path / "ticket_orders.parquet", "ticket_orders", ticket_orders)
    write_rows(
        tmp_path / "survey_responses.parquet", "survey_responses", survey_responses
    )
    with recorded_plans() as plans:
        followups_df = orders.stream_order_survey_followup(
            spark, tmp_path, tmp_path / "out"
        )
    assert rows(followups_df) == [(1, "a@x.test", 7, 60), (2, "b@x.test", None, None)]
    assert not any(
        "REBALANCE" in plan
        for session_plans in plans.values()
        for plan in session_plans
    )


def test_long_running_job_propagates_upstream_query_failure(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("broken on purpose")

    monkeypatch.setattr(runner.files, "move_into_place", raise_os_error)
    with pytest.raises(Exception, match="broken on purpose"):
        responses.stream_topic_counts(
            spark, awkward.path, tmp_path, MicroBatchConfig(interval="1 second")
        )
    assert not spark.streams.active


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "survey_responses.parquet").mkdir()
    counts_df = responses.stream_topic_counts(spark, tmp_path, tmp_path / "out")
    assert counts_df.columns == ["topic", "n_people"] and counts_df.isEmpty()
