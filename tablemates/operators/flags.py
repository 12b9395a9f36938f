"""Validate and apply updates to the survey flag on member records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import to_utc_timestamp_ntz
from tablemates.functions.fields import SURVEY_TAG, set_field
from tablemates.operators.identity import resolve_members
from tablemates.scaling.joins import skew_join
from tablemates.scaling.ranking import latest_per_key

FLAG_VALUES = ("yes", "no")


def has_invalid_status() -> Column:
    """Return whether an update's ``status`` is anything other than exactly ``yes`` or ``no``, including null."""
    return ~F.col("status").isin(*FLAG_VALUES).eqNullSafe(True)


def with_member_known(updates: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``member_known``: whether ``member_id`` exactly matches a member's id, regardless of member status."""
    member_ids = members.selectExpr("id AS member_id", "true AS member_known")
    return skew_join(updates, member_ids, "member_id", "left").fillna(
        {"member_known": False}
    )


def validate_updates(updates: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_id`` and add a rejection ``reason``, which is null for valid updates."""
    reason = F.when(has_invalid_status(), "invalid_status").when(
        ~F.col("member_known"), "unknown_member"
    )
    checked_updates = with_member_known(updates.dropDuplicates(["update_id"]), members)
    return checked_updates.withColumn("reason", reason).drop("member_known")


def get_latest_updates(updates: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the most recently requested update for each member, breaking ties by highest ``update_id``."""
    return latest_per_key(
        updates, ["member_id"], ["requested_at", "update_id"], **aggregates
    )


def set_flags(members: DataFrame, flags: DataFrame) -> DataFrame:
    """Set the survey flag from one ``(member_id, status)`` row per member, preserving all other fields.

    No new members are inserted. Extra columns in ``flags`` are passed through.
    """
    changes = flags.withColumnsRenamed({"member_id": "id", "status": "_new_flag"})
    updated_fields = set_field(SURVEY_TAG, F.col("_new_flag"))
    return (
        members.join(changes, "id", "left")
        .withColumn("merge_fields", updated_fields)
        .drop("_new_flag")
    )


def set_flag_for(members: DataFrame, member_ids: DataFrame, status: str) -> DataFrame:
    """Set the survey flag to ``status`` for every member in the ``member_id`` column of ``member_ids``."""
    if status not in FLAG_VALUES:
        raise ValueError(
            f"The survey flag must be one of {FLAG_VALUES}, not {status!r}"
        )
    return set_flags(
        members,
        member_ids.select("member_id").distinct().withColumn("status", F.lit(status)),
    )


def find_flag_corrections(subscribers: DataFrame, responses: DataFrame) -> DataFrame:
    """Find subscribers whose survey flag is inconsistent with the responses matched to them."""
    respondents = resolve_members(
        responses.select("email_address", "first_name", "last_name"), subscribers
    )
    response_counts = respondents.groupBy("member_id").agg(
        F.count("*").alias("n_responses")
    )
    return (
        subscribers.join(response_counts, "member_id", "left")
        .fillna({"n_responses": 0})
        .filter("(n_responses > 0) != (survey_flag <=> 'yes')")
        .selectExpr(
            "member_id",
            "survey_flag AS old_flag",
            "if(n_responses > 0, 'yes', 'no') AS new_flag",
            "n_responses",
        )
    )


def as_status_updates(corrections: DataFrame) -> DataFrame:
    """Convert corrections to ``status_updates`` rows with the current time and an id hashed from member and time."""
    now = to_utc_timestamp_ntz(F.current_timestamp())
    return corrections.select(
        F.xxhash64("member_id", now).alias("update_id"),
        "member_id",
        F.col("new_flag").alias("status"),
        now.alias("requested_at"),
    )
