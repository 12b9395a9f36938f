"""Filter mailing list members by subscription status and flatten their custom fields into columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.fields import FIELD_DISPLAY_NAMES, FIELD_TAGS, field_value
from tablemates.functions.text import make_unique_names, null_if_empty
from tablemates.scaling.joins import skew_join, with_group_aggregates

SUBSCRIBED = "subscribed"
# The display names of the list's two built-in fields.
BUILT_IN_NAMES = {"id": "Member ID", "email_address": "Email Address"}
MAX_CATALOG_FIELDS = 10_000


@dataclass(frozen=True)
class FieldCatalog:
    """Mapping of custom field tags to display names that defines the flattened member table's schema."""

    names: Mapping[str, str]

    @classmethod
    def from_table(cls, catalog: DataFrame) -> "FieldCatalog":
        """Load a ``(tag, name)`` table, raising ``ValueError`` if it exceeds ``MAX_CATALOG_FIELDS`` rows."""
        rows = catalog.select("tag", "name").limit(MAX_CATALOG_FIELDS + 1).collect()
        if len(rows) > MAX_CATALOG_FIELDS:
            raise ValueError(
                f"Over {MAX_CATALOG_FIELDS} fields cannot be columns; use lookup_fields for rows"
            )
        return cls(dict(sorted(rows)))

    def profile_tags(self) -> dict[str, str | None]:
        """Map each profile column to its tag by display name, using the last in sort order if several match."""
        tags_by_name = {name: tag for tag, name in sorted(self.names.items())}
        return {
            column: tags_by_name.get(name)
            for column, name in FIELD_DISPLAY_NAMES.items()
        }

    def columns(self, by_tag: bool = False) -> dict[str, str]:
        """Map tags to unique column names. On a collision, all but the last tag in sort order get a numeric suffix."""
        reserved = [*BUILT_IN_NAMES, *BUILT_IN_NAMES.values(), "status"]
        tags = sorted(self.names, reverse=True)
        columns = make_unique_names(
            reserved + [tag if by_tag else self.names[tag] or tag for tag in tags]
        )
        return dict(sorted(zip(tags, columns[len(reserved) :])))


def filter_subscribed(members: DataFrame) -> DataFrame:
    """Keep the members whose status is exactly ``subscribed``."""
    return members.filter(F.col("status") == SUBSCRIBED)


def flatten_fields(
    members: DataFrame, catalog: FieldCatalog, by_tag: bool = False
) -> DataFrame:
    """Select id, email address, status and one column per catalog field, omitting tags not in the catalog."""
    fields = [
        field_value(tag).alias(column)
        for tag, column in catalog.columns(by_tag).items()
    ]
    return members.select("id", "email_address", "status", *fields)


def with_display_names(df: DataFrame) -> DataFrame:
    """Rename ``id`` and ``email_address``, where present, to their display names."""
    return df.withColumnsRenamed(BUILT_IN_NAMES)


def build_subscriber_table(
    members: DataFrame, catalog: FieldCatalog, by_tag: bool = False
) -> DataFrame:
    """Build the subscriber table for organisers, with lowercased email addresses and all catalog fields."""
    flattened = flatten_fields(filter_subscribed(members), catalog, by_tag)
    return with_display_names(
        flattened.withColumn("email_address", F.lower("email_address"))
    )


def build_member_profiles(
    members: DataFrame, tags: Mapping[str, str | None] = FIELD_TAGS
) -> DataFrame:
    """Select ``member_id``, lowercased ``email_address``, ``status`` and the fields used by downstream jobs."""
    return members.select(
        F.col("id").alias("member_id"),
        F.lower("email_address").alias("email_address"),
        "status",
        *(field_value(tag).alias(column) for column, tag in tags.items()),
    )


def build_subscriber_profiles(
    members: DataFrame, tags: Mapping[str, str | None] = FIELD_TAGS
) -> DataFrame:
    """Build profiles for subscribers only. External records are matched against this master list."""
    return build_member_profiles(filter_subscribed(members), tags)


def filter_survey_pending(
    profiles: DataFrame, flag_column: str = "survey_flag"
) -> DataFrame:
    """Keep the rows whose survey flag is null or not exactly ``yes``."""
    return profiles.filter(~F.col(flag_column).eqNullSafe("yes"))


def lookup_fields(
    members: DataFrame, member_ids: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per stored custom field for each ``member_id`` in ``member_ids``."""
    ids = member_ids.select(F.col("member_id").alias("id")).distinct()
    entries = members.join(ids, "id", "left_semi").select(
        F.col("id").alias("member_id"),
        F.explode("merge_fields").alias("tag", "field_value"),
    )
    return skew_join(entries, catalog, "tag", "left").select(
        "member_id", "tag", F.col("name").alias("field_name"), "field_value"
    )


def shared_field_names(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows whose display name is shared by multiple tags, with the count as ``n_tags``."""
    return _with_tag_count(catalog).filter("n_tags > 1")


def audit_fields(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report the name, member count and non-empty value counts for each tag in the catalog or on any member."""
    usage = (
        members.select(F.explode("merge_fields").alias("tag", "value"))
        .groupBy("tag", null_if_empty("value").alias("value"))
        .count()
        .groupBy("tag")
        .agg(
            F.sum("count").alias("n_members"),
            F.sum(F.when(F.isnotnull("value"), F.col("count"))).alias("n_filled"),
            F.count("value").alias("n_values"),
        )
    )
    return (
        usage.join(_with_tag_count(catalog), "tag", "full")
        .fillna(0)
        .selectExpr(
            "tag",
            "name AS field_name",
            "n_tags > 1 AS name_shared",
            "n_members",
            "n_filled",
            "n_values",
        )
    )


def _with_tag_count(catalog: DataFrame) -> DataFrame:
    return with_group_aggregates(catalog, "name", F.count("*").alias("n_tags"))
