"""Derive join keys that match the manually maintained event calendar to ticket titles."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_calendar_date, date_label, parse_date
from tablemates.functions.titles import event_key
from tablemates.scaling.joins import with_group_aggregates


def label_events(calendar: DataFrame) -> DataFrame:
    """Add ``event_day``, ``date_label`` and the ``event_key`` used to join events to tickets.

    All three are null if the date cannot be parsed.
    """
    return (
        calendar.withColumn("event_day", parse_calendar_date("event_date"))
        .withColumn("date_label", date_label("event_day"))
        .withColumn("event_key", event_key("date_label", "event_name"))
    )


def select_event(
    events: DataFrame, event_date: str | datetime.date, event_name: str
) -> DataFrame:
    """Return the ``event_id`` and ``event_key`` of the event with exactly this date and name.

    An event missing from the calendar gets a null id but can still be joined to its tickets.
    Raises an error if the date is invalid.
    """
    day = F.lit(parse_date(event_date))
    matches = events.filter(
        (F.col("event_day") == day) & (F.col("event_name") == event_name)
    ).select("event_id")
    event_ids = (
        matches.agg(F.min("event_id").alias("event_id"))
        if matches.isEmpty()
        else matches
    )
    return event_ids.withColumn(
        "event_key", event_key(date_label(day), F.lit(event_name))
    )


def undated_events(events: DataFrame) -> DataFrame:
    """Return the labelled calendar rows that cannot be joined to tickets because their date failed to parse."""
    return events.filter("event_day IS NULL").selectExpr(
        "event_id", "event_date", "event_name", "'unreadable_date' AS reason"
    )


def with_key_collisions(events: DataFrame) -> DataFrame:
    """Add ``n_same_key``, the event count per ``event_key``. Keys can collide because date labels omit the year."""
    return with_group_aggregates(
        events,
        "event_key",
        F.sum(F.when(F.isnotnull("event_key"), 1)).alias("n_same_key"),
    )
