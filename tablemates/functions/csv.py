"""Regex patterns and column expressions for parsing RFC 4180 CSV, with either LF or CRLF line endings.

The quantifiers are possessive, so matching runs in linear time and does not grow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_csv_record(record: Column) -> Column:
    """Parse a well-formed CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
        ),
        unquote,
    )
