"""Streaming jobs that update ticket counts, reminders and survey follow-ups as orders arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.text import match_key
from tablemates.functions.titles import title_event_key
from tablemates.operators import rosters
from tablemates.operators.members import filter_survey_pending
from tablemates.operators.orders import join_orders_to_events
from tablemates.operators.responses import filter_timestamped_responses
from tablemates.operators.sales import daily_tickets
from tablemates.plans.inputs import read_events, read_subscribers
from tablemates.scaling.joins import skew_join
from tablemates.sources.output import Commit, OutputFolder
from tablemates.streaming.runner import (
    CATCH_UP,
    MicroBatchConfig,
    bundle,
    part,
    relay,
    run_stream,
)
from tablemates.streaming.state import (
    with_join_side_counts,
    deduplicate_stream,
    into_pages,
    get_affected_join_rows,
)
from tablemates.streaming.state_tables import StateTable

FOLLOW_UP_DAYS = 7


def stream_daily_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = CATCH_UP,
) -> DataFrame:
    """Maintain ``daily_tickets``: order and ticket counts per event and order date."""

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        commit.upsert("daily_tickets", batch, ["order_day", "date_label", "event_name"])

    orders = deduplicate_stream(pace.read(spark, data_dir, "ticket_orders"), "order_id")
    output = OutputFolder(spark, output_dir, "stream_daily_tickets")
    return run_stream(daily_tickets(orders), output, apply_batch, pace).read(
        "daily_tickets"
    )


def stream_rsvp_reminders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = CATCH_UP,
) -> DataFrame:
    """Queue exactly one survey reminder per event and subscriber in ``outbox`` as orders arrive.

    The first stream joins each batch's orders to events and subscribers. The second deduplicates by event and
    member in the state store, so no reminder is queued twice even if the member list changes between runs.
    """
    output = OutputFolder(spark, output_dir, "stream_rsvp_reminders")
    dedup_keys = ["event_id", "member_id"]
    events = read_events(spark, data_dir).select("event_key", "event_id", "event_name")
    pending_subscribers = filter_survey_pending(
        read_subscribers(spark, data_dir)
    ).filter("email_address != ''")
    pending_subscribers = pending_subscribers.select(
        "email_address", "member_id", "first_name", "survey_flag"
    )
    event_state = StateTable(output, "events", events, ["event_key"])
    subscriber_state = StateTable(
        output, "subscribers", pending_subscribers, ["email_address"]
    )

    def build_reminders(batch: DataFrame) -> DataFrame:
        booked_events = event_state.rows(part(batch, "events"))
        buyers = subscriber_state.rows(part(batch, "subscribers"))
        reminders = rosters.build_member_reminders(
            join_orders_to_events(part(batch, "orders"), booked_events), buyers
        )
        enriched_reminders = skew_join(
            reminders, booked_events.drop("event_key"), "event_id"
        )
        return enriched_reminders.select(
            *dedup_keys, "email_address", "first_name", "event_name", "order_id"
        )

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        commit.append("outbox", batch)

    orders = pace.read(spark, data_dir, "ticket_orders")
    event_keys = orders.select(
        F.explode(F.transform("lines.product_title", title_event_key)).alias(
            "event_key"
        )
    )
    emails = orders.select(F.lower("customer.email_address").alias("email_address"))
    inputs = bundle(
        orders=orders,
        events=event_state.ask(event_keys),
        subscribers=subscriber_state.ask(emails),
    )
    with relay(inputs, output, build_reminders, pace) as reminders:
        return run_stream(
            deduplicate_stream(reminders.rows, *dedup_keys),
            output,
            apply_batch,
            pace,
            fed_by=reminders,
        ).read("outbox")


def stream_order_survey_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = CATCH_UP,
) -> DataFrame:
    """Maintain ``followups``: each order with the buyer's first survey response within a week, if any.

    Either side of the join may arrive first, so both are kept in the state store, keyed by email and week. Each
    response is also stored under the previous week, so an order finds all candidate responses under its own key.
    """
    orders = pace.read(spark, data_dir, "ticket_orders")
    orders = orders.select(
        match_key("customer.email_address"), "order_id", "processed_at"
    )
    responses = filter_timestamped_responses(
        pace.read(spark, data_dir, "survey_responses")
    )
    responses = responses.select("email_address", "response_id", "survey_timestamp")

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        batch_orders = batch.filter("is_question").selectExpr(
            "id AS order_id", "email_address", "time AS processed_at"
        )
        batch_responses = (
            batch.filter("NOT is_question")
            .select("email_address", "id", "time")
            .toDF(*responses.columns)
        )
        followups = rosters.find_first_response_after_order(
            batch_orders.distinct(), batch_responses.distinct(), FOLLOW_UP_DAYS
        )
        commit.upsert("followups", followups, ["order_id"])

    entries = _to_weekly_join_entries(orders, is_order=True).union(
        _to_weekly_join_entries(responses, is_order=False)
    )
    output = OutputFolder(spark, output_dir, "stream_order_survey_followup")
    with relay(
        with_join_side_counts(entries), output, into_pages, pace, rebalance=False
    ) as pages:
        return run_stream(
            get_affected_join_rows(pages.rows), output, apply_batch, pace, fed_by=pages
        ).read("followups")


def _to_weekly_join_entries(df: DataFrame, is_order: bool) -> DataFrame:
    """Convert (email, id, time) rows to entries for ``state.with_join_side_counts``, keyed by email and week.

    ``is_question`` identifies the join side: true for orders, false for responses.
    """
    week = F.floor(F.unix_date(F.to_date("time")) / FOLLOW_UP_DAYS)
    weeks = F.array(week) if is_order else F.array(week - 1, week)
    weekly_rows = (
        df.toDF("email_address", "id", "time")
        .dropna()
        .withColumn("week", F.explode(weeks))
    )
    return weekly_rows.selectExpr(
        "(email_address, week) AS key",
        f"{is_order} AS is_question",
        "(id, time) AS entry",
    )
