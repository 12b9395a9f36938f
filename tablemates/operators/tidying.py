"""Deduplicate member records into one per person, preserving all original IDs and email addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.fields import FIELD_TAGS, SURVEY_TAG, field_value
from tablemates.functions.text import match_key
from tablemates.operators.linkage import (
    RECORD_RANK,
    cluster_member_records,
    record_addresses,
)
from tablemates.scaling.joins import with_group_aggregates


def assign_merge_targets(members: DataFrame) -> DataFrame:
    """Add ``cluster_id``, ``addresses`` and ``member_id`` (the surviving record's ID) to each record.

    Records merge when they are linked by email and both first and last names match. Email alone is not enough,
    because a shared inbox can link different people.
    """
    clusters = cluster_member_records(members).selectExpr(
        "member_id AS id", "cluster_id"
    )
    first, last = (
        match_key(field_value(FIELD_TAGS[name])) for name in ("first_name", "last_name")
    )
    person_key = F.when(
        first.isNotNull() & last.isNotNull(), F.array(first, last)
    ).otherwise(F.array("id"))
    addresses = F.sort_array(
        F.array_distinct(F.array_compact(F.array(*record_addresses())))
    )
    keyed_members = members.join(clusters, "id").withColumns(
        {"person": person_key, "addresses": addresses}
    )
    survivor_id = F.expr(f"min_by(id, {RECORD_RANK}) AS member_id")
    return with_group_aggregates(
        keyed_members, ["cluster_id", "person"], survivor_id
    ).drop("person")


def merge_records(records: DataFrame) -> DataFrame:
    """Merge records into one row per assigned ``member_id``, with the member list's columns and conflict flags.

    Email and status come from the surviving record. ``statuses_differ`` flags conflicting subscription statuses,
    and ``cluster_is_split`` flags members whose email addresses also link to another person.
    """
    is_survivor = F.col("id") == F.col("member_id")
    merged = records.groupBy("member_id", "cluster_id").agg(
        *(
            F.max(F.when(is_survivor, F.col(column))).alias(column)
            for column in ("email_address", "status")
        ),
        F.min("joined_at").alias("joined_at"),
        F.max("last_changed").alias("last_changed"),
        F.count("*").alias("n_records"),
        (F.min("status") != F.max("status")).alias("statuses_differ"),
    )
    return (
        with_group_aggregates(
            merged, "cluster_id", (F.count("*") > 1).alias("cluster_is_split")
        )
        .join(_merge_custom_fields(records), "member_id", "left")
        .withColumn("merge_fields", F.coalesce("merge_fields", F.create_map()))
        .withColumnRenamed("member_id", "id")
    )


def list_aliases(records: DataFrame) -> DataFrame:
    """Return the ``merged_ids`` and distinct ``addresses`` per ``member_id`` as sorted, pipe-delimited strings."""
    aliases = records.selectExpr(
        "member_id", "id", "explode_outer(addresses) AS address"
    ).groupBy("member_id")
    return aliases.agg(
        _listed("id").alias("merged_ids"), _listed("address").alias("addresses")
    )


def _listed(column: str) -> Column:
    return F.array_join(F.sort_array(F.collect_set(column)), "|")


def _merge_custom_fields(records: DataFrame) -> DataFrame:
    """Select the best-ranked non-empty value per member and tag. For the survey tag, any ``yes`` takes precedence."""
    fields = records.selectExpr(
        "member_id", f"{RECORD_RANK} AS rank", "explode(merge_fields) AS (tag, value)"
    )
    priority_sql = f"(NOT (tag = '{SURVEY_TAG}' AND value <=> 'yes'), coalesce(value, '') = '', rank)"
    resolved_fields = fields.groupBy("member_id", "tag").agg(
        F.expr(f"min_by(value, {priority_sql}) AS value")
    )
    entries = F.sort_array(F.collect_list(F.struct("tag", "value")))
    return resolved_fields.groupBy("member_id").agg(
        F.map_from_entries(entries).alias("merge_fields")
    )
