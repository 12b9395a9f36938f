"""Jobs that process mailing list members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.fields import SURVEY_TAG, field_value, format_fields
from tablemates.operators import flags
from tablemates.operators.members import (
    FieldCatalog,
    audit_fields,
    flatten_fields,
    lookup_fields,
    build_member_profiles,
    filter_subscribed,
    filter_survey_pending,
    shared_field_names,
    build_subscriber_profiles,
    build_subscriber_table,
    with_display_names,
)
from tablemates.plans.inputs import read_subscribers
from tablemates.scaling.lineage import materialize
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table, read_tables


def active_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by_tag: bool = False,
) -> DataFrame:
    """Publish the flattened table of current subscribers.

    Writes ``subscribers``, with one column per catalog field (named by display name, or by tag if ``by_tag``
    is set), and ``shared_field_names``. Returns the profile fields that other jobs depend on.
    """
    members, catalog_df = read_tables(spark, data_dir, "list_members", "field_catalog")
    catalog = FieldCatalog.from_table(catalog_df)
    OutputFolder(spark, output_dir, "active_members").publish(
        subscribers=build_subscriber_table(members, catalog, by_tag),
        shared_field_names=shared_field_names(catalog_df),
    )
    return build_subscriber_profiles(members, catalog.profile_tags())


def members_without_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers who are not flagged as having completed the interest survey."""
    return filter_survey_pending(read_subscribers(spark, data_dir)).drop(
        "status", "email_address_2"
    )


def member_status_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid survey flag update for each member.

    Writes the new ``members`` snapshot with the input schema, and invalid updates to ``quarantine``.
    """
    members, updates = read_tables(spark, data_dir, "list_members", "status_updates")
    validated_updates = materialize(flags.validate_updates(updates, members))
    latest_updates = flags.get_latest_updates(
        validated_updates.filter("reason IS NULL")
    ).select("member_id", "status", "update_id")
    updated_members = flags.set_flags(members, latest_updates)
    OutputFolder(spark, output_dir, "member_status_update").publish(
        members=updated_members.select(*members.columns),
        quarantine=validated_updates.filter("reason IS NOT NULL"),
    )
    return updated_members.select(
        F.col("id").alias("member_id"),
        "email_address",
        "status",
        field_value(SURVEY_TAG).alias("survey_flag"),
        F.col("update_id").alias("applied_update_id"),
        format_fields().alias("all_fields"),
    )


def member_fields_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored custom fields of members with a pending update."""
    return lookup_fields(
        *read_tables(spark, data_dir, "list_members", "status_updates", "field_catalog")
    )


def field_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit members' custom fields against the catalog for unknown tags, unused fields and name collisions."""
    return audit_fields(*read_tables(spark, data_dir, "list_members", "field_catalog"))


def member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members regardless of status, with custom fields serialized to a string."""
    return _with_fields_as_text(read_table(spark, data_dir, "list_members"))


def subscribed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored subscriber records, with custom fields serialized to a string."""
    return _with_fields_as_text(
        filter_subscribed(read_table(spark, data_dir, "list_members"))
    )


def flatten_members(
    spark: SparkSession, data_dir: str, by_tag: bool = False
) -> DataFrame:
    """Return all members regardless of status, with one column per catalog field."""
    members, catalog_df = read_tables(spark, data_dir, "list_members", "field_catalog")
    return flatten_fields(members, FieldCatalog.from_table(catalog_df), by_tag)


def conform_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the built-in member fields, renamed to their display names."""
    return with_display_names(
        read_table(spark, data_dir, "list_members").drop("merge_fields")
    )


def survey_pending_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members of any status whose survey flag is not ``yes``."""
    members = read_table(spark, data_dir, "list_members")
    return filter_survey_pending(
        build_member_profiles(members, {"survey_flag": SURVEY_TAG})
    )


def _with_fields_as_text(members: DataFrame) -> DataFrame:
    return members.withColumn("all_fields", format_fields()).drop("merge_fields")
