"""Build event rosters and survey reminders from orders, members and survey responses."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_date, seconds_between
from tablemates.functions.text import match_key
from tablemates.functions.titles import title_event_key
from tablemates.functions.topics import TOPIC_SEPARATOR
from tablemates.operators.identity import resolve_members
from tablemates.operators.members import filter_survey_pending
from tablemates.scaling.joins import skew_join
from tablemates.scaling.ordered import as_of_join


def filter_survey_pending_orders(
    event_orders: DataFrame, subscribers: DataFrame, normalize_email: bool = True
) -> DataFrame:
    """Return orders from subscribers who have not completed the survey, matched on primary email."""
    return join_subscribers(
        event_orders, filter_survey_pending(subscribers), normalize_email
    )


def join_subscribers(
    orders: DataFrame, subscribers: DataFrame, normalize_email: bool = True
) -> DataFrame:
    """Inner join orders to subscribers on the primary ``email_address``.

    If ``normalize_email`` is false, the buyer's email is not lowercased, so addresses containing
    uppercase letters do not match.
    """
    if normalize_email:
        orders = orders.withColumn("email_address", F.lower("email_address"))
    subscribers_with_email = subscribers.filter("email_address != ''").drop(
        "status", "email_address_2"
    )
    return skew_join(orders, subscribers_with_email, "email_address")


def filter_upcoming_events(
    events: DataFrame, run_date: str | datetime.date
) -> DataFrame:
    """Return labelled events on or after ``run_date``. Raises if the date is invalid."""
    return events.filter(F.col("event_day") >= parse_date(run_date))


def build_member_reminders(
    event_orders: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return one row per event and ticket-holding subscriber with a pending survey, with their lowest order ID."""
    by_buyer = event_orders.groupBy(
        "event_id", F.lower("email_address").alias("email_address")
    )
    pending_orders = filter_survey_pending_orders(
        by_buyer.agg(F.min("order_id").alias("order_id")), subscribers
    )
    return pending_orders.select(
        "event_id", "member_id", "email_address", "first_name", "order_id"
    )


def build_address_reminders(
    orders: DataFrame, events: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Return one reminder per email with a pending survey and a ticket for any of ``events``, with its next event.

    Orders, events and members are each reduced to one row per key first to avoid join fan-out.
    """
    bookings = orders.select(
        match_key("customer.email_address").alias("email_address"),
        F.explode_outer(F.transform("lines.product_title", title_event_key)).alias(
            "event_key"
        ),
    )
    events_by_key = events.groupBy("event_key").agg(
        F.min(F.struct("event_day", "event_id", "event_name")).alias("next"),
        F.count("*").alias("n_events"),
    )
    first_member = F.min(F.struct("member_id", "first_name")).alias("member")
    return (
        skew_join(bookings.dropna().distinct(), events_by_key, "event_key")
        .groupBy("email_address")
        .agg(F.min("next").alias("next"), F.sum("n_events").alias("n_events"))
        .join(
            filter_survey_pending(subscribers)
            .groupBy("email_address")
            .agg(first_member),
            "email_address",
        )
        .selectExpr(
            "email_address",
            "member.*",
            "next.event_id AS next_event_id",
            "next.event_day AS next_event_day",
            "next.event_name AS next_event_name",
            "n_events",
        )
    )


def build_roster(
    event_orders: DataFrame, subscribers: DataFrame, interests: DataFrame
) -> DataFrame:
    """Return one row per event and ticket-holding subscriber, with their company and current ``topics``.

    Uses the survey response from the primary email, falling back to the secondary email.
    """
    buyers = event_orders.groupBy("event_id", "email_address").agg(
        F.count("*").alias("n_orders")
    )
    ticket_holders = (
        resolve_members(buyers, subscribers)
        .filter("member_id IS NOT NULL")
        .groupBy("event_id", "member_id")
        .agg(F.sum("n_orders").alias("n_orders"))
    )
    responses = interests.select(
        "email_address",
        F.struct(
            "response_id", F.array_join("interests", TOPIC_SEPARATOR).alias("topics")
        ),
    )
    members = subscribers.withColumn("email_address_2", match_key("email_address_2"))
    for email_col, response_col in (
        ("email_address", "first_answer"),
        ("email_address_2", "second_answer"),
    ):
        members = skew_join(
            members, responses.toDF(email_col, response_col), email_col, "left"
        )
    profiles = members.withColumn(
        "answer", F.coalesce("first_answer", "second_answer")
    ).select("member_id", "first_name", "last_name", "company", "answer.*")
    return skew_join(ticket_holders, profiles, "member_id")


def roster_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two rosters, returning ``added``, ``removed`` and ``changed`` rows with their latest values."""
    join_keys = ["event_id", "member_id"]
    detail_cols = [
        column for column in after.columns if column not in (*join_keys, "n_orders")
    ]
    row_struct = F.struct("n_orders", *detail_cols)
    return (
        before.select(*join_keys, row_struct.alias("old"))
        .join(after.select(*join_keys, row_struct.alias("new")), join_keys, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *join_keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            "coalesce(old.n_orders, 0) AS n_orders_before",
            "coalesce(new.n_orders, 0) AS n_orders_after",
            *(f"coalesce(new, old).{column} AS {column}" for column in detail_cols),
        )
    )


def find_first_response_after_order(
    orders: DataFrame, responses: DataFrame, within_days: int = 7
) -> DataFrame:
    """Match each order to the buyer's earliest response between ``processed_at`` and ``within_days`` days later.

    Both inputs must have a lowercase ``email_address``; ``responses`` also needs ``survey_timestamp``.
    """
    order_times = orders.selectExpr("order_id", "email_address", "processed_at AS time")
    response_times = responses.selectExpr(
        "response_id", "email_address", "survey_timestamp AS time"
    )
    is_within_window = F.col("next.time") - F.col("time") <= F.make_dt_interval(
        F.lit(within_days)
    )
    matched = as_of_join(
        order_times,
        response_times,
        ["email_address"],
        "time",
        "order_id",
        "response_id",
        "next",
        forward=True,
    )
    return matched.select(
        "order_id",
        "email_address",
        F.when(is_within_window, F.col("next.response_id")).alias("response_id"),
        F.when(is_within_window, seconds_between("time", "next.time")).alias(
            "wait_seconds"
        ),
    )
