"""Read a worksheet exported as one or more CSV files, resolving columns by each file's own header.

Spark's CSV reader maps columns by position, so it misaligns files whose questions were reordered, and in
multiline mode it reads each file in a single task. This module instead reads the files as lines of text, which
are splittable, and uses a running count of quotes to determine which lines belong to the same record.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.csv import RECORD_PATTERN, parse_csv_record
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.ordered import with_exclusive_prefix_sum
from tablemates.sources.tables import SchemaError

MAX_HEADERS = 1000


def read_cells(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> tuple[list[str], DataFrame]:
    """Return the sheet's headings and its data records, each with a ``row_no`` and ``cells`` in heading order.

    Files are ordered by name and headings by first occurrence. Headings are compared exactly, so ``Notes``,
    ``notes`` and a blank heading are all distinct. A cell is null if it is empty or if its file lacks the heading.

    Raises ``SchemaError`` with the file name if a file lacks a ``required`` heading or if cells cannot be mapped
    to headings unambiguously: malformed quoting, non-empty cells beyond the header, or a duplicate heading whose
    positions differ between files.
    """
    with Scratch() as scratch:
        records = _read_records(spark, str(path), scratch)
        header = F.min("row_no").alias("header_no"), F.min_by("cells", "row_no").alias(
            "header"
        )
        files = scratch.write(records.groupBy("file").agg(*header))
        headers = _distinct_headers(files) or [Row(header=[], file=str(path))]
        for header, file in headers:
            if missing := [heading for heading in required if heading not in header]:
                raise SchemaError(f"{file} lacks the headings {missing}")
        columns = _merge_header_columns(headers)
        layouts = [(header, _places(header, columns)) for header, _ in headers]
        layouts = spark.createDataFrame(
            layouts, "header array<string>, places array<int>"
        )
        files = files.join(F.broadcast(layouts), "header").selectExpr(
            "* EXCEPT (header)", "size(header) AS width"
        )
        data_rows = skew_join(records, files, "file").filter("row_no > header_no")
        overflow_rows = data_rows.filter(
            "exists(slice(cells, width + 1, size(cells)), cell -> cell != '')"
        )
        _raise_on_invalid_rows(
            overflow_rows.select("file", F.array_join("cells", ",")),
            "has a record with more cells than headings",
        )
        aligned = data_rows.selectExpr(
            "row_no",
            "transform(places, place -> nullif(get(cells, place), '')) AS cells",
        )
        return [heading for heading, _ in columns], write_scratch_table(aligned)


def _read_records(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Read CSV records as ``file``, a global ``row_no`` and parsed ``cells``, skipping empty lines."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )
    lines = scratch.write(lines)
    order_by = ["file", "block", "line_no"]
    quote_states = with_exclusive_prefix_sum(
        lines, [], order_by, F.col("flips"), "flipped"
    ).withColumns(
        {
            "starts_inside": F.expr("int(flipped % 2)"),
            "ends_inside": F.expr("int((flipped + flips) % 2)"),
        }
    )
    lines = scratch.write(
        with_exclusive_prefix_sum(
            quote_states, [], order_by, 1 - F.col("ends_inside"), "row_no"
        ),
        replaces=lines,
    )

    # Validate quoting per line first, so an unbalanced quote cannot pull the rest of a file into one record.
    balanced = F.expr(
        """concat(repeat('"', starts_inside), line, repeat('"', ends_inside))"""
    )
    first_invalid = F.min(
        F.when(
            ~balanced.rlike(rf"\A{RECORD_PATTERN}\r?\z"), F.struct(*order_by, "line")
        )
    )["line"]
    last_row = F.max(F.struct(*order_by, "line", "ends_inside"))
    errors = lines.groupBy("file").agg(
        F.coalesce(
            first_invalid, F.when(last_row["ends_inside"] == 1, last_row["line"])
        )
    )
    _raise_on_invalid_rows(errors.toDF("file", "line").dropna(), "has broken quoting")

    is_single_line = F.expr("starts_inside + ends_inside = 0")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))[
        "line"
    ]
    multiline = (
        lines.filter(~is_single_line)
        .groupBy("file", "row_no")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    records = lines.filter(is_single_line).select(multiline.columns).union(multiline)
    records = records.withColumn("line", F.regexp_replace("line", r"\r\z", "")).filter(
        "line != ''"
    )
    return scratch.write(
        records.select(
            "file", "row_no", parse_csv_record(F.col("line")).alias("cells")
        ),
        replaces=lines,
    )


def _raise_on_invalid_rows(invalid_rows: DataFrame, message: str) -> None:
    """Raise ``SchemaError`` for the first (file, text) row of ``invalid_rows`` in sort order, if any."""
    if row := invalid_rows.toDF("file", "text").orderBy("file", "text").first():
        raise SchemaError(f"{row.file} {message}: {row.text[:200]!r}")


def _distinct_headers(files: DataFrame) -> list[Row]:
    """Collect each distinct ``header`` with the first ``file`` that uses it."""
    headers = (
        files.groupBy("header")
        .agg(F.min("file").alias("file"))
        .orderBy("file")
        .limit(MAX_HEADERS + 1)
        .collect()
    )
    if len(headers) > MAX_HEADERS:
        raise SchemaError(
            f"Files with over {MAX_HEADERS} different headers are not one sheet; do they lack headers?"
        )
    return headers


def _merge_header_columns(headers: Sequence[Row]) -> list[tuple[str, int]]:
    """Merge headers into one list of columns, each identified by (heading, occurrence index within its header)."""
    first_seen = {}
    for header, file in headers:
        for heading, positions in _positions_by_heading(header).items():
            first_positions, first_file = first_seen.setdefault(
                heading, (positions, file)
            )
            if (
                positions != first_positions
                and max(len(positions), len(first_positions)) > 1
            ):
                raise SchemaError(
                    f"The columns headed {heading!r} in {file} cannot be matched with {first_file}"
                )
    return list(
        dict.fromkeys(
            column for header, _ in headers for column in _column_positions(header)
        )
    )


def _column_positions(header: Sequence[str]) -> dict[tuple[str, int], int]:
    """Map each (heading, occurrence index) pair to its position in the header."""
    positions = _positions_by_heading(header)
    return {
        (heading, positions[heading].index(position)): position
        for position, heading in enumerate(header)
    }


def _places(
    header: Sequence[str], columns: Sequence[tuple[str, int]]
) -> list[int | None]:
    return list(map(_column_positions(header).get, columns))


def _positions_by_heading(header: Sequence[str]) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position, heading in enumerate(header):
        positions[heading].append(position)
    return positions
