"""Jobs that compute access grants for shared notes and slides. The file service client applies them."""

from pyspark.sql import DataFrame, SparkSession

from tablemates.operators.access import (
    files_with_invalid_role,
    reconcile_grants,
    build_desired_grants,
)
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_tables


def access_grants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``grants``, which gives attendees access to the files of their event or group.

    Files with an invalid role go to ``quarantine``. A rerun overwrites both tables.
    """
    files, attendees = read_tables(spark, data_dir, "shared_files", "attendees")
    output = OutputFolder(spark, output_dir, "access_grants").publish(
        grants=build_desired_grants(files, attendees),
        quarantine=files_with_invalid_role(files),
    )
    return output.read("grants")


def grant_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile attendees' desired grants with existing permissions.

    Upserts the latest create or change request per file and email address into ``outbox``, skipping
    requests that are already present. Files with an invalid role go to ``quarantine``.
    """
    files, attendees = read_tables(spark, data_dir, "shared_files", "attendees")
    reconciled = materialize(reconcile_grants(files, attendees))
    requests = reconciled.filter("action IN ('create', 'change')")
    output = OutputFolder(spark, output_dir, "grant_reconciliation")
    new_requests = skew_join(
        requests,
        output.read_or_empty("outbox", like=requests),
        requests.columns,
        "left_anti",
    )
    with output.commit() as commit:
        commit.upsert("outbox", new_requests, ["file_id", "email_address"])
        commit.replace("quarantine", files_with_invalid_role(files))
    return reconciled
