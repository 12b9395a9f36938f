"""Parse uploaded CSV guest sheets, each with its own header, into one typed table.

Spark's CSV reader expects the same header in all files and silently repairs malformed quoting, so the
sheets are tokenized with the regular expressions in ``functions.csv`` instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.csv import NUMBER_PATTERN, RECORD_PATTERN, parse_csv_record
from tablemates.functions.text import null_if_empty
from tablemates.sources.exports import read_whole_files

# Maps each output column to its heading in the source sheets.
SHEET_HEADINGS = {
    "email_address": "Email Address",
    "first_name": "First Name",
    "last_name": "Last Name",
    "company": "Company",
    "notes": "Notes",
    "seats": "Seats",
}

_SHEET = rf"\A{RECORD_PATTERN}(?:\r?\n{RECORD_PATTERN})*+\z"
_NEXT_RECORD = rf"({RECORD_PATTERN})(?:\r?\n|\z)"
_BLANK_RECORD = r'\A(?:"")?+(?:,(?:"")?+)*+\z'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<event id>/<sheet id>.csv`` files. ``event_id`` is null outside an event subfolder."""
    event_id = F.regexp_extract("path", r"/(?:event_id=)?([0-9]+)/[^/]*\z", 1).try_cast(
        "long"
    )
    return read_whole_files(spark, folder, "csv").select(
        F.col("file_no").alias("sheet_id"),
        event_id.alias("event_id"),
        F.col("text").alias("csv_text"),
        "path",
    )


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Parse each sheet's non-blank data records into guest rows numbered from 1, including rejected rows.

    A rejected row has a ``reason`` and its ``raw`` text. It is either a record with more cells than its header or,
    if ``row_no`` is null, a whole sheet that is empty, has malformed quoting or lacks the email column.
    """
    positions = [
        F.array_position("header", heading).alias(column)
        for column, heading in SHEET_HEADINGS.items()
    ]
    sheets_with_header = (
        _with_header(sheets)
        .withColumns({"place": F.struct(*positions), "width": F.size("header")})
        .withColumn(
            "reason",
            F.expr(
                "coalesce(reason, if(place.email_address = 0, 'no_address_column', NULL))"
            ),
        )
        .withColumn("raw", F.when(F.isnotnull("reason"), F.col("csv_text")))
    )
    parsed = _explode_records(sheets_with_header).selectExpr(
        "sheet_id",
        "row_no",
        "event_id",
        *(
            f"nullif(get(cells, int(place.{column}) - 1), '') AS {column}"
            for column in SHEET_HEADINGS
        ),
        "place.first_name > 0 AND place.last_name > 0 AS has_names",
        "coalesce(reason, if(size(cells) > width, 'too_many_cells', NULL)) AS reason",
        "if(size(cells) > width, record, raw) AS raw",
    )
    return parsed.withColumn("seats", _parse_number(F.col("seats")))


def extract_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return each non-empty data cell of the parseable sheets with its ``heading`` (if any), text and numeric value."""
    return (
        _explode_records(_with_header(sheets))
        .select("*", F.posexplode_outer("cells").alias("place", "text"))
        .filter("text != ''")
        .selectExpr(
            "sheet_id",
            "row_no",
            "place + 1 AS column_no",
            "get(header, place) AS heading",
            "text",
        )
        .withColumns(
            {
                "heading": null_if_empty("heading"),
                "number": _parse_number(F.col("text")),
            }
        )
    )


def _with_header(sheets: DataFrame) -> DataFrame:
    """Add each sheet's ``records``, its parsed ``header``, and a rejection ``reason`` if it cannot be parsed."""
    records = F.when(
        F.col("csv_text").rlike(_SHEET),
        F.regexp_extract_all("csv_text", F.lit(_NEXT_RECORD)),
    )
    reason = F.when(null_if_empty("csv_text").isNull(), "empty_sheet").when(
        F.isnull("records"), "broken_quoting"
    )
    return (
        sheets.withColumn(
            "csv_text", F.regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
        )
        .withColumn("records", records)
        .withColumns(
            {"header": parse_csv_record(F.get("records", 0)), "reason": reason}
        )
    )


def _explode_records(sheets: DataFrame) -> DataFrame:
    """Explode non-blank data records into rows with ``row_no`` and ``cells``. A rejected sheet yields one row."""
    data_records = F.filter(
        "records", lambda record, i: (i > 0) & ~record.rlike(_BLANK_RECORD)
    )
    return (
        sheets.select(
            "*",
            F.posexplode_outer(F.when(F.isnull("reason"), data_records)).alias(
                "i", "record"
            ),
        )
        .filter("reason IS NOT NULL OR record IS NOT NULL")
        .withColumns(
            {"row_no": F.col("i") + 1, "cells": parse_csv_record(F.col("record"))}
        )
    )


def _parse_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
