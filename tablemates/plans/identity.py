"""Identity resolution jobs for the mailing list, guest lists and orders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemates.functions.fields import format_fields
from tablemates.operators import flags, identity, linkage, tidying
from tablemates.operators.members import (
    build_member_profiles,
    build_subscriber_profiles,
)
from tablemates.operators.orders import deduplicate_orders
from tablemates.operators.people import deduplicate_guests, link_people
from tablemates.plans.inputs import (
    read_resolved_guests,
    read_subscribers,
    read_tier_matches,
)
from tablemates.scaling.lineage import materialize
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table, read_table_as_stored, read_tables

_RESOLVED_COLUMNS = """
    member_id STRING, guest_id BIGINT, event_id BIGINT, email_address STRING, first_name STRING,
    last_name STRING, match_tier STRING"""


def resolve_member_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each guest row to a member id by primary email, then secondary email, then name.

    The guest table may omit the name columns and may have extra columns. Writes ``guests``,
    the master list's ``duplicate_keys``, and ``match_report`` with the row count per tier and
    whether naive joins would have caused fan-out.
    """
    guests = read_table_as_stored(spark, data_dir, "guest_rows")
    subscribers = read_subscribers(spark, data_dir)
    resolved = identity.resolve_by_tier_priority(
        identity.with_tier_matches(guests, subscribers), keep_counts=True
    )
    duplicates = identity.duplicate_keys(subscribers)
    with OutputFolder(spark, output_dir, "resolve_member_ids").commit() as commit:
        resolved, _ = commit.side_by_side(
            commit.replace, guests=resolved, duplicate_keys=duplicates
        )
        commit.replace("match_report", identity.match_report(resolved))
    return resolved.to(StructType.fromDDL(_RESOLVED_COLUMNS))


def resolve_buyer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to a member id by email only, since orders have no name columns."""
    buyers = deduplicate_orders(read_table(spark, data_dir, "ticket_orders")).select(
        "order_id", "email_address"
    )
    resolved = identity.resolve_members(buyers, read_subscribers(spark, data_dir))
    return resolved.select("order_id", "email_address", "member_id", "match_tier")


def guest_match_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's results for all three tiers, for reviewing ambiguous and conflicting matches."""
    tier_columns = [
        f"{prefix}_{tier}" for prefix in ("n", "id") for tier in identity.TIERS
    ]
    return identity.with_conflicts(read_tier_matches(spark, data_dir)).select(
        "guest_id", *tier_columns, "has_conflict"
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and names shared by multiple subscribers, so that the list can be deduplicated."""
    return identity.duplicate_keys(read_subscribers(spark, data_dir))


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each guest list whether duplicate master list keys would cause fan-out in a naive join."""
    return identity.count_fanout(
        read_tier_matches(spark, data_dir), ["event_id", "list_kind"]
    )


def survey_flag_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the subscribers' survey flags with the responses received.

    Writes the changes to ``status_updates``, with the current time as the request time, and the corrected
    ``members`` snapshot.
    """
    members, responses = read_tables(
        spark, data_dir, "list_members", "survey_responses"
    )
    corrections = materialize(
        flags.find_flag_corrections(build_subscriber_profiles(members), responses)
    )
    updates = flags.as_status_updates(corrections)
    OutputFolder(spark, output_dir, "survey_flag_sync").publish(
        status_updates=updates,
        members=flags.set_flags(members, updates.select("member_id", "status")),
    )
    return corrections


def fuzzy_name_match(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest members for unmatched guests by fuzzy name matching, up to an edit distance of ``max_edits``."""
    unmatched = read_resolved_guests(spark, data_dir).filter("match_tier = 'none'")
    return linkage.find_fuzzy_name_matches(
        unmatched, read_subscribers(spark, data_dir), max_edits
    )


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member records that share email addresses and select each cluster's surviving record."""
    return linkage.cluster_member_records(read_table(spark, data_dir, "list_members"))


def master_list_tidy_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each person's duplicate member records into one, and flag ambiguous cases for review.

    Writes four tables in a single commit: ``members`` (deduplicated, in the source schema), ``old_records``
    (every original id with its emails and status, mapped to the surviving member), ``needs_review`` (the flagged
    members) and the subscribers' ``duplicate_keys``, whose ``stage`` is before or after deduplication.
    """
    members = read_table(spark, data_dir, "list_members")
    records = materialize(tidying.assign_merge_targets(members))
    merged = materialize(tidying.merge_records(records))
    duplicates_before, duplicates_after = (
        identity.duplicate_keys(build_subscriber_profiles(df)).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, df in (("before", members), ("after", merged))
    )
    needs_review = F.expr("statuses_differ OR cluster_is_split")
    OutputFolder(spark, output_dir, "master_list_tidy_run").publish(
        members=merged.select(members.columns),
        old_records=records.selectExpr(
            "id AS old_id", "addresses", "status", "member_id"
        ),
        needs_review=merged.filter(needs_review).select(
            "id", "cluster_id", "statuses_differ", "cluster_is_split"
        ),
        duplicate_keys=duplicates_before.union(duplicates_after),
    )
    annotated = merged.withColumns(
        {"all_fields": format_fields(), "needs_review": needs_review}
    )
    with_aliases = annotated.withColumnRenamed("id", "member_id").join(
        tidying.list_aliases(records), "member_id"
    )
    member_columns = "member_id", "email_address", "status", "all_fields", "joined_at"
    return with_aliases.select(
        *member_columns, "n_records", "merged_ids", "addresses", "needs_review"
    )


def person_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link guest rows and member records that refer to the same person, so that each person is counted once.

    Writes ``directory``, which maps records to people, and ``guest_lists``, with one row per person and event.
    """
    guests = read_table(spark, data_dir, "guest_rows")
    members = read_table(spark, data_dir, "list_members")
    with OutputFolder(spark, output_dir, "person_directory").commit() as commit:
        directory = commit.replace(
            "directory", link_people(guests, build_member_profiles(members))
        )
        commit.replace("guest_lists", deduplicate_guests(directory, guests))
    return directory


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map company name variants to a canonical spelling."""
    guests, members = read_tables(spark, data_dir, "guest_rows", "list_members")
    return linkage.cluster_company_names(
        guests.select("company").union(build_member_profiles(members).select("company"))
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's email and names as normalized match keys."""
    keys = ["email_address", "first_name", "last_name"]
    return identity.with_match_keys(
        read_table(spark, data_dir, "guest_rows"), keys
    ).select("guest_id", *keys)


def match_primary_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each guest by the members' primary email only."""
    return _match_single_tier(spark, data_dir, identity.with_address_matches, "email")


def match_secondary_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each guest by the members' secondary email only."""
    return _match_single_tier(spark, data_dir, identity.with_address_matches, "email2")


def match_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each guest by first and last name only."""
    return _match_single_tier(spark, data_dir, identity.with_name_matches, "name")


def match_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's resolved member id and match tier without writing any output."""
    return read_resolved_guests(spark, data_dir).select(
        "guest_id", "member_id", "match_tier"
    )


def _match_single_tier(
    spark: SparkSession, data_dir: str, match_fn: Callable[..., DataFrame], tier: str
) -> DataFrame:
    matches = match_fn(
        read_table(spark, data_dir, "guest_rows"), read_subscribers(spark, data_dir)
    )
    return matches.selectExpr(
        "guest_id", f"n_{tier} AS n_matches", f"id_{tier} AS member_id"
    )
