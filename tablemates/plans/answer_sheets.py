"""Job that reads an exported survey response sheet instead of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tablemates.operators.responses import (
    get_latest_responses,
    list_topics,
    unpivot_profiles,
    format_profiles,
    with_topic_columns,
)
from tablemates.sources.exports import read_response_sheet
from tablemates.sources.output import OutputFolder

REQUIRED_COLUMNS = ("submitted", "email_address", "first_name", "last_name", "topics")


def survey_sheet_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_pattern: str | None = None,
) -> DataFrame:
    """Publish ``profiles`` from a response sheet, including extra questions, and return its non-empty cells.

    ``data_dir`` is the sheet's CSV file or a directory of CSVs. The result is unpivoted from the published table.
    """
    responses = read_response_sheet(
        spark, data_dir, time_pattern=time_pattern, required=REQUIRED_COLUMNS
    )
    profiles = with_topic_columns(
        get_latest_responses(responses).drop("response_id"), list_topics(responses)
    )
    output = OutputFolder(spark, output_dir, "survey_sheet_profiles").publish(
        profiles=format_profiles(profiles)
    )
    return unpivot_profiles(output.read("profiles"))
