"""Jobs that process ticket orders and the event calendar."""

from pyspark.sql import DataFrame, SparkSession

from tablemates.operators import sales
from tablemates.operators.calendar import with_key_collisions
from tablemates.operators.orders import (
    deduplicate_orders,
    line_summary,
    join_orders_to_events,
    order_lines,
    summarise_orders,
    find_unmatched_titles,
    filter_orders_for_event,
)
from tablemates.plans.inputs import read_dated_lines, read_events
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table

# Default event for the single-event jobs.
DEFAULT_EVENT_DATE = "2023-12-17"
DEFAULT_EVENT_NAME = "Winter Summit"


def event_orders(
    spark: SparkSession,
    data_dir: str,
    event_date: str = DEFAULT_EVENT_DATE,
    event_name: str = DEFAULT_EVENT_NAME,
) -> DataFrame:
    """Return orders containing a ticket for the given event, with the buyer and all product titles."""
    return summarise_orders(
        filter_orders_for_event(
            read_table(spark, data_dir, "ticket_orders"), event_date, event_name
        )
    )


def event_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ticket date label and the number of events sharing its join key (label and name)."""
    events = with_key_collisions(read_events(spark, data_dir))
    return events.select(
        "event_id", "event_name", "event_day", "date_label", "n_same_key"
    )


def order_lines_parsed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode orders into the ``order_lines`` table, parsing titles into date label, event name and ticket name."""
    lines = order_lines(read_table(spark, data_dir, "ticket_orders"))
    output_df = lines.selectExpr(
        "* EXCEPT (processed_at, quantity, price_cents)", "quantity", "price_cents"
    )
    return (
        OutputFolder(spark, output_dir, "order_lines_parsed")
        .publish(order_lines=output_df)
        .read("order_lines")
    )


def calendar_event_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to calendar events using their ticket titles."""
    return join_orders_to_events(
        read_table(spark, data_dir, "ticket_orders"), read_events(spark, data_dir)
    )


def order_lines_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line to the matching event closest to its order date."""
    return read_dated_lines(spark, data_dir).select(
        "order_id",
        "line_no",
        "event_id",
        "event_day",
        "buyer",
        "ticket_name",
        "lead_days",
        "n_candidates",
    )


def unmatched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket titles that match no event and would leave their buyers off every roster."""
    return find_unmatched_titles(
        read_table(spark, data_dir, "ticket_orders"), read_events(spark, data_dir)
    )


def ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers, tickets and revenue by ticket type, event and chapter, with a grand total."""
    return sales.total_tickets(read_dated_lines(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for buyer cohorts defined by the quarter of their first order."""
    return sales.cohort_retention(read_table(spark, data_dir, "ticket_orders"))


def approx_booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of booking lead time by chapter and ticket type."""
    return sales.booking_lead_quantiles(read_dated_lines(spark, data_dir))


def order_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with a summary of their lines."""
    return _build_order_overview(read_table(spark, data_dir, "ticket_orders"))


def event_order_filter(
    spark: SparkSession,
    data_dir: str,
    event_date: str = DEFAULT_EVENT_DATE,
    event_name: str = DEFAULT_EVENT_NAME,
) -> DataFrame:
    """Return orders containing a ticket for the given event, with a summary of their lines."""
    return _build_order_overview(
        filter_orders_for_event(
            read_table(spark, data_dir, "ticket_orders"), event_date, event_name
        )
    )


def order_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its buyer and all product titles."""
    return summarise_orders(read_table(spark, data_dir, "ticket_orders"))


def _build_order_overview(orders: DataFrame) -> DataFrame:
    return deduplicate_orders(orders).select(
        "order_id", "email_address", "processed_at", *line_summary()
    )
