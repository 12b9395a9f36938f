"""Readers for the preprocessed input DataFrames shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tablemates.functions.fields import CHAPTER_TAG, FIELD_TAGS
from tablemates.operators.calendar import label_events
from tablemates.operators.identity import resolve_by_tier_priority, with_tier_matches
from tablemates.operators.interests import get_latest_interests
from tablemates.operators.members import build_subscriber_profiles
from tablemates.operators.orders import assign_lines_to_events
from tablemates.operators.responses import (
    get_latest_responses,
    list_topics,
    with_topic_columns,
)
from tablemates.scaling.joins import skew_join
from tablemates.sources.tables import read_table


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of all current subscribers."""
    return build_subscriber_profiles(read_table(spark, data_dir, "list_members"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar events with the date labels used in ticket titles."""
    return label_events(read_table(spark, data_dir, "event_calendar"))


def read_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket order lines, each assigned to a single event."""
    return assign_lines_to_events(
        read_table(spark, data_dir, "ticket_orders"), read_events(spark, data_dir)
    )


def read_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest interests for each email address."""
    return get_latest_interests(read_table(spark, data_dir, "survey_responses"))


def read_chapter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers who have a ``chapter`` and a survey response, with ``Employer`` and all topic columns."""
    responses = read_table(spark, data_dir, "survey_responses")
    members = read_table(spark, data_dir, "list_members")
    subscribers = build_subscriber_profiles(
        members, {"chapter": CHAPTER_TAG, "Employer": FIELD_TAGS["company"]}
    )
    latest_topics = get_latest_responses(responses).select("email_address", "topics")
    respondents = skew_join(
        subscribers.filter("chapter != ''").drop("status"),
        latest_topics,
        "email_address",
    )
    return with_topic_columns(respondents, list_topics(responses)).drop("topics")


def read_tier_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all guest rows with their subscriber matches for each match tier."""
    return with_tier_matches(
        read_table(spark, data_dir, "guest_rows"), read_subscribers(spark, data_dir)
    )


def read_resolved_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all guest rows with their resolved member ID and match tier."""
    return resolve_by_tier_priority(read_tier_matches(spark, data_dir))
