"""Jobs that ingest raw API pages and sheets, upsert them into the stored tables, and validate all inputs.

Each loader tracks its processed inputs in a ledger table. The ledger, the records and the rejects are
committed atomically, so a restart neither loses nor duplicates data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.fields import FIELD_TAGS, field_value
from tablemates.operators import validation
from tablemates.operators.identity import count_tiers, resolve_members
from tablemates.operators.ledger import (
    build_attendance_ledger,
    count_entries,
    union_entries,
    with_person_keys,
)
from tablemates.operators.members import build_subscriber_profiles
from tablemates.operators.merges import merge_members, merge_orders
from tablemates.operators.orders import line_summary, join_orders_to_events
from tablemates.operators.rosters import build_roster, roster_changes
from tablemates.plans.inputs import (
    read_dated_lines,
    read_events,
    read_interests,
    read_subscribers,
)
from tablemates.scaling.lineage import Scratch, materialize
from tablemates.session import session_settings
from tablemates.sources.output import Commit, OutputFolder
from tablemates.sources.pages import (
    JSON_SETTINGS,
    parse_member_pages,
    parse_order_pages,
    read_page_files,
)
from tablemates.sources.sheets import (
    parse_sheets,
    read_sheet_files,
    extract_sheet_cells,
)
from tablemates.sources.tables import check_schemas, read_table, read_tables

_PAGE_PARSERS = {"members": parse_member_pages, "orders": parse_order_pages}
_MERGES = {
    "members": ("list_members", merge_members),
    "orders": ("ticket_orders", merge_orders),
}


def member_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Ingest new member pages from ``api_pages`` or JSON files in ``pages_dir`` into ``member_records``."""
    output = OutputFolder(spark, output_dir, "member_pages_ingest")
    with output.commit() as commit:
        commit.append(
            "member_records", _load_pages(commit, data_dir, pages_dir, "members")
        )
    return output.read("member_records").select(
        "page_id",
        "record_no",
        "fetched_at",
        *_member_summary(),
        F.expr("coalesce(array_size(map_keys(merge_fields)), 0) AS n_fields"),
        "last_changed",
    )


def order_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Ingest new order pages from ``api_pages`` or JSON files in ``pages_dir`` into ``order_records``."""
    output = OutputFolder(spark, output_dir, "order_pages_ingest")
    with output.commit() as commit:
        commit.append(
            "order_records", _load_pages(commit, data_dir, pages_dir, "orders")
        )
    return output.read("order_records").select(
        "page_id", "record_no", "fetched_at", *_order_summary()
    )


def member_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Upsert fetched pages into the ``members`` snapshot. Stale records never overwrite newer ones."""
    with OutputFolder(spark, output_dir, "member_snapshot_upsert").commit() as commit:
        merged = _merge_pages(commit, data_dir, pages_dir, "members")
    return merged.select(*_member_summary(), "last_changed", "outcome", "page_id")


def order_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Upsert fetched pages into ``orders``: deduplicate, update amended orders and insert missing ones."""
    with OutputFolder(spark, output_dir, "order_table_upsert").commit() as commit:
        merged = _merge_pages(commit, data_dir, pages_dir, "orders")
    return merged.select(*_order_summary(), "outcome")


def roster_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published ``rosters`` from newly fetched pages, and report added, removed and changed entries.

    A single commit writes the merged ``members`` and ``orders`` and the new rosters, and appends this refresh's diff
    to ``roster_changes``, tagged with ``refresh_no``. Returns the net change since the ``first_rosters`` baseline,
    which is built from the stored tables alone on the first run.
    """
    events = read_events(spark, data_dir)
    interests = read_interests(spark, data_dir)

    def build_event_rosters(members: DataFrame, orders: DataFrame) -> DataFrame:
        return build_roster(
            join_orders_to_events(orders, events),
            build_subscriber_profiles(members),
            interests,
        )

    output = OutputFolder(spark, output_dir, "roster_refresh_run")
    if "rosters" not in output.tables():
        with output.commit() as commit:
            initial_rosters = build_event_rosters(
                *read_tables(spark, data_dir, "list_members", "ticket_orders")
            )
            commit.replace("rosters", commit.replace("first_rosters", initial_rosters))
    refresh_no = output.notes.get("refresh_no", 0) + 1
    with output.commit(refresh_no=refresh_no) as commit:
        members, orders = (
            _merge_pages(commit, data_dir, None, resource)
            for resource in ("members", "orders")
        )
        changes = roster_changes(
            output.read("rosters"),
            commit.replace("rosters", build_event_rosters(members, orders)),
        )
        commit.append(
            "roster_changes", changes.withColumn("refresh_no", F.lit(refresh_no))
        )
    return roster_changes(output.read("first_rosters"), output.read("rosters"))


def sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Ingest new guest sheets from ``sheet_files`` or CSV files in ``sheets_dir`` into ``sheet_guests``."""
    output = OutputFolder(spark, output_dir, "sheet_ingest")
    sheets = _read_sheets(spark, data_dir, sheets_dir)
    with output.commit() as commit:
        commit.append(
            "sheet_guests",
            _load_incrementally(
                commit, sheets, "sheet_id", "loaded_sheets", parse_sheets
            ),
        )
    return output.read("sheet_guests")


def sheet_scan(
    spark: SparkSession, data_dir: str, sheets_dir: str | None = None
) -> DataFrame:
    """Return every non-empty cell of the uploaded sheets with its column header, without assuming a schema."""
    return extract_sheet_cells(_read_sheets(spark, data_dir, sheets_dir))


def sheet_match_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Parse and resolve all CSV guest sheets into ``matched_guests``, and report match tier counts per sheet."""
    sheets = _read_sheets(spark, data_dir, sheets_dir)
    guests, rejects = _split_rejects(materialize(parse_sheets(sheets)))
    output = OutputFolder(spark, output_dir, "sheet_match_report").publish(
        matched_guests=resolve_members(guests, read_subscribers(spark, data_dir)),
        quarantine=rejects,
    )
    counts = count_tiers(output.read("matched_guests"), ["sheet_id"])
    return (
        sheets.select("sheet_id", "event_id")
        .join(counts, "sheet_id", "left")
        .fillna(0, counts.columns[1:])
    )


def attendance_ledger_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Combine tickets, external lists, sheets, sign-ins and seating into a ledger of expected and actual attendance.

    Writes four tables in a single commit: ``ledger``, ``set_aside`` (entries with neither a member match nor an
    email), ``entry_counts`` (by source and match tier) and ``quarantine`` (sheets and records that fail to parse).
    """
    sheet_guests, rejects = _split_rejects(
        materialize(parse_sheets(_read_sheets(spark, data_dir, sheets_dir)))
    )
    guests, attendees = (
        read_table(spark, data_dir, name) for name in ("guest_rows", "attendees")
    )
    entries = union_entries(
        read_dated_lines(spark, data_dir), guests, sheet_guests, attendees
    )
    with Scratch() as scratch:
        entries = with_person_keys(
            entries, read_subscribers(spark, data_dir), scratch.write
        )
        output = OutputFolder(spark, output_dir, "attendance_ledger_run").publish(
            ledger=build_attendance_ledger(entries, read_events(spark, data_dir)),
            set_aside=entries.filter("person_key IS NULL").drop(
                "member_id", "person_key"
            ),
            entry_counts=count_entries(entries),
            quarantine=rejects,
        )
    return output.read("ledger")


def input_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the violations of each input validation rule and write the failing items to ``failures``.

    Raises ``SchemaError`` before anything is written if a column is missing or has the wrong type.
    """
    check_schemas(spark, data_dir, *validation.CHECKED_TABLES)
    rules = validation.build_input_rules(
        {name: read_table(spark, data_dir, name) for name in validation.CHECKED_TABLES}
    )
    output = OutputFolder(spark, output_dir, "input_validation_report")
    output.publish(failures=validation.find_failing_items(rules))
    return validation.summarise_checks(rules, output.read("failures"))


def _load_incrementally(
    commit: Commit,
    inputs: DataFrame,
    key: str,
    ledger: str,
    parse_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse inputs not yet in the ledger, mark them as processed, quarantine rejects and return the valid records.

    The ledger also stores the source ``path`` of file-based inputs.
    """
    inputs = (
        inputs
        if "path" in inputs.columns
        else inputs.withColumn("path", F.lit(None).cast("string"))
    )
    pending = inputs.join(
        commit.output.read_or_empty(ledger, like=inputs).select(key), key, "left_anti"
    )
    records, rejects = _split_rejects(materialize(parse_fn(pending)))
    commit.side_by_side(
        commit.append, quarantine=rejects, **{ledger: pending.select(key, "path")}
    )
    return records


def _load_pages(
    commit: Commit, data_dir: str, pages_dir: str | None, resource: str
) -> DataFrame:
    spark = commit.output.spark
    pages = (
        read_page_files(spark, pages_dir, resource)
        if pages_dir
        else read_table(spark, data_dir, "api_pages")
    )
    with session_settings(spark, JSON_SETTINGS):
        resource_pages = pages.filter(F.col("resource") == resource)
        return _load_incrementally(
            commit, resource_pages, "page_id", "loaded_pages", _PAGE_PARSERS[resource]
        )


def _merge_pages(
    commit: Commit, data_dir: str, pages_dir: str | None, resource: str
) -> DataFrame:
    """Merge the stored table with the new records and the fetched records retained by previous merges."""
    output, (table, merge_fn) = commit.output, _MERGES[resource]
    incoming = _load_pages(commit, data_dir, pages_dir, resource)
    retained = (
        output.read_or_empty(resource, like=incoming)
        .filter("page_id IS NOT NULL")
        .select(*incoming.columns)
    )
    return commit.replace(
        resource,
        merge_fn(read_table(output.spark, data_dir, table), incoming.union(retained)),
    )


def _read_sheets(
    spark: SparkSession, data_dir: str, sheets_dir: str | None
) -> DataFrame:
    return (
        read_sheet_files(spark, sheets_dir)
        if sheets_dir
        else read_table(spark, data_dir, "sheet_files")
    )


def _split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parser output into valid records and rejects.

    Rejects keep only ``reason``, ``raw`` and the first two columns, which identify their source location.
    """
    rejects = parsed.filter("reason IS NOT NULL").select(
        *parsed.columns[:2], "reason", "raw"
    )
    return parsed.filter("reason IS NULL").drop("reason", "raw"), rejects


def _member_summary() -> list[Column | str]:
    fields = [
        field_value(FIELD_TAGS[column]).alias(column)
        for column in ("company", "survey_flag")
    ]
    return [F.col("id").alias("member_id"), "email_address", "status", *fields]


def _order_summary() -> list[Column | str]:
    return ["order_id", "customer.email_address", "processed_at", *line_summary()]
