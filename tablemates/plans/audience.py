"""Jobs that compute event audience metrics."""

from pyspark.sql import DataFrame, SparkSession

from tablemates.operators import audience
from tablemates.operators.members import build_member_profiles
from tablemates.plans.inputs import read_dated_lines, read_events, read_subscribers
from tablemates.sources.tables import read_table, read_tables


def event_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bookings with door sign-ins to count attendance, no-shows and walk-ins per event."""
    calendar, guests = read_tables(spark, data_dir, "event_calendar", "guest_rows")
    return audience.compute_turnout(calendar, read_dated_lines(spark, data_dir), guests)


def guest_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returning guests who have never been on the mailing list."""
    guests, members = read_tables(spark, data_dir, "guest_rows", "list_members")
    return audience.find_returning_non_members(guests, build_member_profiles(members))


def member_engagement(
    spark: SparkSession, data_dir: str, active_since: str = "2023-01-01"
) -> DataFrame:
    """Count each subscriber's orders, visits and responses, and flag those inactive since ``active_since``."""
    activity = read_tables(
        spark, data_dir, "ticket_orders", "guest_rows", "survey_responses"
    )
    return audience.compute_engagement(
        read_subscribers(spark, data_dir), *activity, active_since
    )


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guest counts by chapter and year, and overall."""
    return audience.estimate_reach(
        read_table(spark, data_dir, "guest_rows"), read_events(spark, data_dir)
    )


def approx_top_companies(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the most frequent companies in the guest lists, with approximate counts."""
    return audience.estimate_top_companies(
        read_table(spark, data_dir, "guest_rows"), min_share, error
    )
