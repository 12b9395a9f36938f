"""Readers that load mailing list, ticket store and spreadsheet exports as source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.csv import NUMBER_PATTERN
from tablemates.functions.dates import to_survey_time_format, to_utc_timestamp_ntz
from tablemates.functions.text import with_exact_names
from tablemates.sources.schemas import SCHEMAS
from tablemates.sources.worksheets import read_cells

# Maps each column name to its heading in the survey response sheet.
RESPONSE_HEADINGS = {
    "submitted": "Timestamp",
    "email_address": "Email Address",
    "first_name": "First Name",
    "last_name": "Last Name",
    "topics": "What topics do you find interesting?",
    "imported": "Imported from Doodle?",
}
# Heading of the optional response ID column.
RESPONSE_NUMBER_HEADING = "Response ID"
# Default name for a column with a blank heading.
UNNAMED_HEADING = "Unnamed"


def read_worksheet(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_numbers: bool = True,
) -> DataFrame:
    """Read a worksheet CSV export, or a directory of them, with one column per heading.

    Files are aligned by header (see ``worksheets.read_cells``), and all-numeric columns are cast to numeric
    types unless ``infer_numbers`` is false. If ``schema`` is given, every header must match it.
    """
    if schema:
        return spark.read.csv(
            path, schema, header=True, multiLine=True, escape='"', enforceSchema=False
        )
    header, sheet = read_cells(spark, path)
    columns = [F.col("cells")[index] for index in range(len(header))]
    if infer_numbers:
        numeric_types = _infer_numeric_types(sheet)
        columns = [
            column.cast(numeric_types.get(index, "string"))
            for index, column in enumerate(columns)
        ]
    return with_exact_names(
        sheet.select(columns), [heading or UNNAMED_HEADING for heading in header]
    )


def read_response_sheet(
    spark: SparkSession,
    path: str,
    headings: Mapping[str, str] = RESPONSE_HEADINGS,
    time_pattern: str | None = None,
    required: Sequence[str] = ("submitted", "email_address", "topics"),
) -> DataFrame:
    """Read survey responses from a CSV file or directory, with mapped columns first, then all other questions.

    Each file is parsed using its own header, so questions can be reordered, added or removed between exports.
    ``response_id`` comes from the sheet if available, and otherwise increases with file name and row position.
    A missing heading raises an error if its column is ``required``, and otherwise yields nulls. Timestamps that
    are not month-first need a ``time_pattern``, such as ``d.M.yyyy H:mm``.
    """
    headings = RESPONSE_HEADINGS | dict(headings)
    header, sheet = read_cells(spark, path, [headings[column] for column in required])

    def get_column(heading: str) -> Column:
        return (
            F.col("cells")[header.index(heading)]
            if heading in header
            else F.lit(None).cast("string")
        )

    mapped_indices = {
        header.index(heading) for heading in headings.values() if heading in header
    }
    unmapped = {
        i: heading or UNNAMED_HEADING
        for i, heading in enumerate(header)
        if i not in mapped_indices
    }
    response_id = F.coalesce(
        get_column(RESPONSE_NUMBER_HEADING).try_cast("long"), "row_no"
    )
    responses = sheet.select(
        response_id,
        *map(get_column, headings.values()),
        *(F.col("cells")[i] for i in unmapped),
    )
    responses = with_exact_names(
        responses, ["response_id", *headings, *unmapped.values()]
    )
    if time_pattern:
        responses = responses.withColumn(
            "submitted", to_survey_time_format("submitted", time_pattern)
        )
    return responses


def read_member_export(
    spark: SparkSession, path: str, list_id: str | None = None
) -> DataFrame:
    """Read a JSON Lines export of members of any status as ``list_members``, optionally filtered by list."""
    return _read_json_lines(spark, path, "list_members", "list_id", list_id)


def read_order_export(
    spark: SparkSession, path: str, store_id: str | None = None
) -> DataFrame:
    """Read a JSON Lines export of nested orders as ``ticket_orders``, optionally filtered by store."""
    return _read_json_lines(spark, path, "ticket_orders", "store_id", store_id)


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON document that defines the list's custom fields as ``field_catalog``."""
    schema = "merge_fields ARRAY<STRUCT<tag: STRING, name: STRING>>"
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST").select(
        F.inline("merge_fields")
    )


def read_whole_files(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    """Recursively read ``directory`` into one ``(path, file_no, modified_at, text)`` row per non-empty file.

    ``file_no`` is the file name without its extension if numeric, and otherwise a hash of the path.
    """
    files_df = spark.read.text(
        directory,
        wholetext=True,
        pathGlobFilter=f"*.{extension}",
        recursiveFileLookup=True,
    )
    file_no = F.regexp_extract(
        "_metadata.file_name", rf"\A([0-9]+)\.{extension}\z", 1
    ).try_cast("long")
    return files_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.coalesce(file_no, F.xxhash64("_metadata.file_path")).alias("file_no"),
        to_utc_timestamp_ntz(F.col("_metadata.file_modification_time")).alias(
            "modified_at"
        ),
        F.col("value").alias("text"),
    )


def _infer_numeric_types(sheet: DataFrame) -> dict[int, str]:
    """Map column index to inferred type for columns whose non-null cells are all numeric."""
    cell = F.col("cell")
    non_null_cells = sheet.select(F.posexplode("cells").alias("place", "cell")).dropna()
    all_numeric = F.bool_and(cell.rlike(NUMBER_PATTERN))
    all_integer = F.bool_and(cell.try_cast("long").isNotNull())
    dtype = F.when(all_numeric & all_integer, "long").when(all_numeric, "double")
    return dict(
        non_null_cells.groupBy("place").agg(dtype.alias("kind")).dropna().collect()
    )


def _read_json_lines(
    spark: SparkSession,
    path: str,
    table: str,
    filter_col: str,
    filter_value: str | None,
) -> DataFrame:
    df = spark.read.json(
        path, f"{SCHEMAS[table]}, {filter_col} STRING", mode="FAILFAST"
    )
    return (
        df if filter_value is None else df.filter(F.col(filter_col) == filter_value)
    ).drop(filter_col)
