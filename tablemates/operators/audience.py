"""Audience metrics: event turnout, returning non-members and subscriber engagement."""

import datetime
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_date, survey_time
from tablemates.functions.text import match_key
from tablemates.operators.identity import resolve_members, with_name_matches
from tablemates.operators.members import filter_subscribed
from tablemates.operators.orders import deduplicate_orders

# Each input task builds a sketch. Pre-merge them into this many buckets so no single task receives them all.
_SKETCH_MERGE_BUCKETS = 256


def filter_door_signins(guests: DataFrame) -> DataFrame:
    """Return the guest rows for sign-ins at the door."""
    return guests.filter(F.col("list_kind") == "door")


def compute_turnout(
    calendar: DataFrame, dated_lines: DataFrame, guests: DataFrame
) -> DataFrame:
    """Count the email addresses that booked, signed in, or did both for each calendar event."""
    bookings = dated_lines.selectExpr("event_id", "buyer AS person", "true AS by_order")
    signins = filter_door_signins(guests).select(
        "event_id", match_key("email_address"), F.lit(False)
    )
    counts = (
        bookings.union(signins)
        .filter("person IS NOT NULL")
        .groupBy("event_id", "person")
        .agg(
            F.expr("any(by_order) AS booked"), F.expr("any(NOT by_order) AS signed_in")
        )
        .groupBy("event_id")
        .agg(
            F.expr("count_if(booked) AS n_booked"),
            F.expr("count_if(signed_in) AS n_signed_in"),
            F.expr("count_if(booked AND signed_in) AS n_came"),
        )
    )
    return (
        calendar.select("event_id")
        .join(counts, "event_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "n_booked - n_came AS n_no_show",
            "n_signed_in - n_came AS n_walk_in",
            "try_divide(n_came, n_booked) AS show_rate",
        )
    )


def find_returning_non_members(guests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find the emails of unmatched guests that appear at two or more events and are not in ``profiles``.

    These emails cannot match any member, so guests only need to be matched to subscribers by name.
    """
    profile_emails = profiles.selectExpr(
        "explode(array(email_address, lower(email_address_2))) AS email_address"
    )
    return (
        with_name_matches(
            guests.filter("contains(email_address, '@')"), filter_subscribed(profiles)
        )
        .filter("n_name = 0")
        .groupBy(F.lower("email_address").alias("email_address"))
        .agg(
            F.count_distinct("event_id").alias("n_events"),
            F.min("signed_at").alias("first_seen"),
            F.max("signed_at").alias("last_seen"),
            F.max_by(F.struct("first_name", "last_name", "company"), "guest_id").alias(
                "newest"
            ),
        )
        .filter("n_events >= 2")
        .join(
            profile_emails.filter("contains(email_address, '@')").distinct(),
            "email_address",
            "left_anti",
        )
        .select("email_address", "n_events", "first_seen", "last_seen", "newest.*")
    )


def compute_engagement(
    subscribers: DataFrame,
    orders: DataFrame,
    guests: DataFrame,
    responses: DataFrame,
    active_since: str | datetime.date,
) -> DataFrame:
    """Count each subscriber's orders, events attended and survey responses.

    Subscribers with no activity since ``active_since`` are marked as lapsed. The three activity types
    are unioned and matched to the master list in one pass. Orders are pre-aggregated by email, so a
    high-volume buyer such as a box office contributes only one row to the join.
    """
    identity_columns = ["email_address", "first_name", "last_name"]
    orders_by_email = deduplicate_orders(orders).groupBy("email_address")
    activity = (
        filter_door_signins(guests)
        .selectExpr(
            *identity_columns, "'visit' AS kind", "signed_at AS time", "event_id"
        )
        .unionByName(
            orders_by_email.agg(
                F.count("*").alias("n_orders"), F.max("processed_at").alias("time")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            responses.select(
                *identity_columns,
                F.lit("response").alias("kind"),
                survey_time("submitted").alias("time"),
            ),
            allowMissingColumns=True,
        )
    )
    totals = (
        resolve_members(activity, subscribers)
        .groupBy("member_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.count_distinct("event_id").alias("n_events_attended"),
            F.expr("count_if(kind = 'response') AS n_responses"),
            F.max("time").alias("last_active_at"),
        )
    )
    is_lapsed = F.coalesce(
        F.to_date("last_active_at") < parse_date(active_since), F.lit(True)
    )
    engagement = subscribers.select("member_id").join(totals, "member_id", "left")
    return engagement.fillna(0).withColumn("is_lapsed", is_lapsed)


def estimate_reach(
    guests: DataFrame, events: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count guest rows and estimate distinct emails by chapter and year, with subtotals and a grand total.

    Builds one HyperLogLog sketch per event and merges the sketches for each aggregation level, so
    guest rows are never shuffled. The standard error is about ``1 / sqrt(2 ** precision_bits)``.
    """
    event_sketches = (
        guests.filter("email_address != ''")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.lower("email_address"), precision_bits).alias("sketch"),
        )
    )
    dated_events = events.filter("event_day IS NOT NULL").selectExpr(
        "event_id", "chapter", "year(event_day) AS event_year"
    )
    level_names = F.lit(["chapter_year", "chapter", "year", "total"])
    return (
        event_sketches.join(dated_events, "event_id")
        .groupBy("chapter", "event_year")
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
        .cube("chapter", "event_year")
        .agg(
            F.get(level_names, F.grouping_id().cast("int")).alias("level_name"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_people"),
        )
        .select("level_name", "chapter", "event_year", "n_rows", "n_people")
    )


def estimate_top_companies(
    guests: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Estimate which companies appear in at least ``min_share`` of the rows, using a frequent-items sketch.

    Counts are accurate to within ``max_error`` times the total, and no company with a share below
    ``min_share - max_error`` is reported. The sketch size is driven by ``max_error``: tracking ``m`` items
    keeps the error under ``3 / m`` of the total, and ``m`` is chosen to use half the error budget.
    """
    if not 0 < max_error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    top_k = math.ceil(1 / (min_share - max_error))
    max_tracked = max(top_k, math.ceil(6 / max_error))
    return (
        guests.filter("company != ''")
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .agg(
            F.expr(f"approx_top_k_accumulate(lower(company), {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant: on an empty partition, a global aggregate would combine zero sketches, which fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (company, n_estimate)",
            "n_total",
        )
        .filter(F.col("n_estimate") >= (min_share - max_error / 2) * F.col("n_total"))
    )
