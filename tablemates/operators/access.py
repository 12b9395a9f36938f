"""Compute the roles attendees should have on shared files. No permissions are granted or revoked here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import match_key
from tablemates.scaling.joins import skew_join

# Grantable roles, the default for files without a role, and all roles in descending order of privilege.
GRANTABLE_ROLES = ("writer", "commenter", "reader")
DEFAULT_ROLE = "commenter"
ROLES_BY_STRENGTH = ("owner", *GRANTABLE_ROLES)


def has_invalid_role() -> Column:
    """Return whether a file's ``access_role`` is non-null and does not exactly match a grantable role."""
    return ~_desired_role().isin(*GRANTABLE_ROLES)


def files_with_invalid_role(files: DataFrame) -> DataFrame:
    """Return the files that cannot be shared until their role is corrected."""
    return files.filter(has_invalid_role()).withColumn("reason", F.lit("invalid_role"))


def build_file_grants(
    recipients: DataFrame, file_id: str, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Build one grant on the given file for each distinct ``email_address`` in ``recipients``."""
    if role not in GRANTABLE_ROLES:
        raise ValueError(f"The role must be one of {GRANTABLE_ROLES}, not {role!r}")
    addresses = (
        recipients.select(match_key("email_address").alias("email_address"))
        .dropna()
        .distinct()
    )
    return _as_grants(
        addresses.withColumns({"file_id": F.lit(file_id), "access_role": F.lit(role)})
    )


def build_desired_grants(files: DataFrame, attendees: DataFrame) -> DataFrame:
    """Build one grant per file and email address in its audience: its group, or the whole event if that is null.

    Each attendee is exploded into both audiences, so a single equi-join handles group and event-wide files.
    """
    audiences = (
        attendees.filter("email_address != ''")
        .withColumn("host_group", F.expr("explode(array(host_group, NULL))"))
        .selectExpr("event_id", "host_group", "lower(email_address) AS email_address")
        .distinct()
    )
    valid_files = files.filter(~has_invalid_role()).withColumn(
        "access_role", _desired_role()
    )
    return _as_grants(skew_join(audiences, valid_files, ["event_id", "host_group"]))


def reconcile_grants(files: DataFrame, attendees: DataFrame) -> DataFrame:
    """Compare each desired role with the most privileged current role and add the ``action`` to reconcile them.

    Owners are always kept. Other permissions with no matching desired grant are reported as ``extra``.
    """
    roles = F.lit(list(ROLES_BY_STRENGTH))
    current_grants = (
        files.filter(~has_invalid_role())
        .select("file_id", F.inline("permissions"))
        .select(
            "file_id",
            match_key("email_address").alias("email_address"),
            F.array_position(roles, F.col("access_role"))
            .cast("int")
            .alias("held_rank"),
        )
        .filter("email_address IS NOT NULL AND held_rank > 0")
    )
    action_sql = """CASE
        WHEN wanted_role = held_role OR held_role = 'owner' THEN 'keep'
        WHEN held_role IS NULL THEN 'create'
        WHEN wanted_role IS NULL THEN 'extra'
        ELSE 'change' END"""
    return (
        build_desired_grants(files, attendees)
        .unionByName(current_grants, allowMissingColumns=True)
        .groupBy("file_id", "email_address")
        .agg(
            F.max("access_role").alias("wanted_role"),
            F.get(roles, F.min("held_rank") - 1).alias("held_role"),
        )
        .withColumn("action", F.expr(action_sql))
    )


def _desired_role() -> Column:
    return F.coalesce("access_role", F.lit(DEFAULT_ROLE))


def _as_grants(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "file_id", "email_address", "'user' AS grant_type", "access_role"
    )
