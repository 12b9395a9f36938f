"""Event preparation jobs: reminders, rosters and the end-to-end pipeline."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_date
from tablemates.models.grouping import GROUP_COUNT, group_roster
from tablemates.operators import rosters
from tablemates.operators.calendar import select_event, undated_events
from tablemates.operators.orders import (
    join_orders_to_events,
    order_lines,
    summarise_orders,
    filter_orders_for_event,
)
from tablemates.plans.inputs import read_events, read_interests, read_subscribers
from tablemates.plans.orders import calendar_event_orders
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import check_schemas, read_table


def rsvp_without_survey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    event_date: str | None = None,
    event_name: str | None = None,
    normalize_email: bool = True,
) -> DataFrame:
    """Find orders from subscribers who have not completed the survey, for all events or a single event.

    Calendar rows without a valid date cannot join to orders and are written to ``undated_events``. If
    ``normalize_email`` is false, buyer emails containing uppercase letters do not match.
    """
    if (event_date is None) != (event_name is None):
        raise ValueError("Give both event_date and event_name, or neither")
    orders = read_table(spark, data_dir, "ticket_orders")
    events = read_events(spark, data_dir)
    undated = undated_events(events)
    if event_date is not None:
        orders = filter_orders_for_event(orders, event_date, event_name)
        events = select_event(events, event_date, event_name)
    OutputFolder(spark, output_dir, "rsvp_without_survey").publish(
        undated_events=undated
    )
    pending_orders = rosters.filter_survey_pending_orders(
        join_orders_to_events(orders, events),
        read_subscribers(spark, data_dir),
        normalize_email,
    )
    return pending_orders.selectExpr(
        "event_id",
        "order_id",
        "member_id",
        "* EXCEPT (event_id, order_id, member_id, n_matching_lines)",
    )


def survey_reminder_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: str = "2023-07-01",
) -> DataFrame:
    """Build one survey reminder per email address with a ticket for an event on or after ``run_date``.

    Writes ``reminders_<year>_<month>_<day>``, so a rerun overwrites only the table for the same date.
    """
    table = f"reminders_{parse_date(run_date):%Y_%m_%d}"
    upcoming_events = rosters.filter_upcoming_events(
        read_events(spark, data_dir), run_date
    )
    orders = read_table(spark, data_dir, "ticket_orders")
    reminders = rosters.build_address_reminders(
        orders, upcoming_events, read_subscribers(spark, data_dir)
    )
    return (
        OutputFolder(spark, output_dir, "survey_reminder_list")
        .publish(**{table: reminders})
        .read(table)
    )


def event_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``rosters``: each event's ticket-holding members with their company and current interests."""
    roster = rosters.build_roster(
        calendar_event_orders(spark, data_dir),
        read_subscribers(spark, data_dir),
        read_interests(spark, data_dir),
    )
    return (
        OutputFolder(spark, output_dir, "event_roster")
        .publish(rosters=roster)
        .read("rosters")
    )


def orders_members_join(
    spark: SparkSession, data_dir: str, normalize_email: bool = True
) -> DataFrame:
    """Return every order placed by a subscriber, enriched with that subscriber's details."""
    orders = summarise_orders(read_table(spark, data_dir, "ticket_orders"))
    return rosters.join_subscribers(
        orders, read_subscribers(spark, data_dir), normalize_email
    )


def event_preparation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = GROUP_COUNT,
    run_name: str = "first",
) -> DataFrame:
    """Build rosters, reminders and groups for all events from the raw tables, and return the manifest.

    Each stage commits separately, with ``manifest`` last. A rerun with the same arguments skips
    completed stages. A new ``run_name`` reruns every stage in the same output directory.
    """
    check_schemas(
        spark,
        data_dir,
        "event_calendar",
        "ticket_orders",
        "list_members",
        "survey_responses",
    )
    orders = read_table(spark, data_dir, "ticket_orders")
    events = read_events(spark, data_dir)
    subscribers = read_subscribers(spark, data_dir)
    interests = read_interests(spark, data_dir)
    output = OutputFolder(spark, output_dir, "event_preparation_run")
    stages: dict[str, Callable[[], DataFrame]] = {
        "quarantine": lambda: _find_unparseable_inputs(events, orders),
        "event_orders": lambda: join_orders_to_events(orders, events).drop(
            "n_matching_lines"
        ),
        "rosters": lambda: rosters.build_roster(
            output.read("event_orders"), subscribers, interests
        ),
        "reminders": lambda: rosters.build_member_reminders(
            output.read("event_orders"), subscribers
        ),
        "groups": lambda: group_roster(output.read("rosters"), k),
        "manifest": lambda: _build_manifest(events, output),
    }
    run_config = {"name": run_name, "input": str(data_dir), "k": k}
    completed_stages = (
        output.notes["finished"] if output.notes.get("run") == run_config else []
    )
    for table, build in stages.items():
        if table not in completed_stages:
            completed_stages = [*completed_stages, table]
            with output.commit(run=run_config, finished=completed_stages) as commit:
                commit.replace(table, build())
    return output.read("manifest")


def _find_unparseable_inputs(events: DataFrame, orders: DataFrame) -> DataFrame:
    invalid_dates = undated_events(events).selectExpr(
        "'event_calendar'", "string(event_id)", "event_date", "reason"
    )
    invalid_titles = (
        order_lines(orders)
        .filter("NOT is_valid")
        .selectExpr(
            "'ticket_orders'",
            "order_id || '/' || line_no",
            "product_title",
            "'unreadable_title'",
        )
    )
    return invalid_dates.union(invalid_titles).toDF(
        "table_name", "item_id", "value", "reason"
    )


def _build_manifest(events: DataFrame, output: OutputFolder) -> DataFrame:
    """Compute per-event counts from the committed tables, so the manifest is always consistent with them."""
    aggs_by_table = {
        "event_orders": ["count(*) AS n_orders"],
        "reminders": ["count(*) AS n_reminders"],
        "rosters": ["count(*) AS n_roster"],
        "groups": [
            "count(*) AS n_grouped",
            "int(count(DISTINCT group_no)) AS n_groups",
        ],
    }
    manifest = events.selectExpr("event_id", "event_day IS NOT NULL AS date_ok")
    for table, aggs in aggs_by_table.items():
        manifest = manifest.join(
            output.read(table).groupBy("event_id").agg(*map(F.expr, aggs)),
            "event_id",
            "left",
        )
    return manifest.fillna(0)
