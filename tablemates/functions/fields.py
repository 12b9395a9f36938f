"""Helpers for custom member fields, stored as a tag-to-value map in ``merge_fields``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Custom fields used by the jobs, as (column name, default tag, display name).
PROFILE_FIELDS = (
    ("first_name", "FNAME", "First Name"),
    ("last_name", "LNAME", "Last Name"),
    ("email_address_2", "EMAIL2", "Email Address 2"),
    ("company", "COMPANY", "Company"),
    ("title", "TITLE", "Title"),
    ("survey_flag", "TOPICSSURV", "Topics of interest survey?"),
)
FIELD_TAGS = {column: tag for column, tag, _ in PROFILE_FIELDS}
FIELD_DISPLAY_NAMES = {column: name for column, _, name in PROFILE_FIELDS}
CHAPTER_TAG = "CHAPTER"
SURVEY_TAG = FIELD_TAGS["survey_flag"]


def field_value(tag: str | None) -> Column:
    """Return the value for ``tag``, or null if the tag is missing or the map is null."""
    return F.try_element_at("merge_fields", F.lit(tag).cast("string"))


def set_field(tag: str, value: Column) -> Column:
    """Upsert ``value`` into the field map under ``tag``. A null ``value`` leaves the map unchanged."""
    entry = F.create_map(F.lit(tag), value)
    other_entries = F.map_filter("merge_fields", lambda key, _: key != tag)
    return F.when(value.isNull(), F.col("merge_fields")).otherwise(
        F.coalesce(F.map_concat(other_entries, entry), entry)
    )


def format_fields() -> Column:
    """Format the field map as ``tag=value|tag=value``, sorted by tag. Entries with a null value show only the tag."""
    entries = F.sort_array(F.map_entries("merge_fields"))
    return F.concat_ws(
        "|",
        F.transform(
            entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
        ),
    )
