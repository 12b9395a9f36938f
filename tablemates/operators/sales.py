"""Ticket sales aggregations: revenue, daily bookings, cohort retention and booking lead time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemates.functions.dates import seconds_between
from tablemates.functions.text import match_key
from tablemates.functions.titles import is_valid_title, title_event_key, parse_title


def ticket_count() -> Column:
    """Return the number of tickets on an order line, defaulting to 1 when the quantity is null."""
    return F.coalesce("quantity", F.lit(1))


def total_tickets(dated_lines: DataFrame) -> DataFrame:
    """Roll up orders, buyers, tickets and revenue by ticket type, event and chapter, with a grand total.

    A second distinct count would triple the rows to aggregate. Each order's lines come from one source
    row and are few, so orders are counted by flagging their first line at each rollup level instead.
    """
    rollup_cols = ["chapter", "event_id", "ticket_name"]
    order_window = Window.partitionBy("order_id").orderBy(*rollup_cols)
    level_keys = [F.struct("order_id", *rollup_cols[:depth]) for depth in (3, 2, 1, 0)]
    first_line_flags = F.array(
        *(~key.eqNullSafe(F.lag(key).over(order_window)) for key in level_keys)
    )
    level = F.bit_count(F.grouping_id())
    totals = (
        dated_lines.withColumns(
            {"tickets": ticket_count(), "is_first": first_line_flags}
        )
        .rollup(*rollup_cols)
        .agg(
            F.get(F.lit(["ticket", "event", "chapter", "total"]), level).alias(
                "level_name"
            ),
            F.get(
                F.array(*(F.expr(f"count_if(is_first[{i}])") for i in range(4))), level
            ).alias("n_orders"),
            F.count_distinct("buyer").alias("n_buyers"),
            F.sum("tickets").alias("n_tickets"),
            F.expr("sum(tickets * coalesce(price_cents, 0)) AS revenue_cents"),
        )
    )
    return totals.selectExpr("level_name", "* EXCEPT (level_name)")


def daily_tickets(orders: DataFrame) -> DataFrame:
    """Count orders and tickets per order date and event (parsed from the title). Expects deduplicated orders.

    Each order is counted on its first line per event, so this is a single aggregation and supports streaming.
    """
    lines = (
        orders.filter("processed_at IS NOT NULL")
        .withColumn("keys", F.transform("lines.product_title", title_event_key))
        .selectExpr(
            "to_date(processed_at) AS order_day",
            "keys",
            "posexplode(lines) AS (position, line)",
        )
        .selectExpr(
            "order_day",
            "line.*",
            "array_position(keys, keys[position]) = position + 1 AS is_first",
        )
        .filter(is_valid_title("product_title"))
    )
    return (
        lines.withColumns(parse_title("product_title", F.lit(True)))
        .groupBy("order_day", "date_label", "event_name")
        .agg(
            F.count_if("is_first").alias("n_orders"),
            F.sum(ticket_count()).alias("n_tickets"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase quarter's cohort that orders in each later quarter.

    The collected arrays are bounded at one entry per calendar quarter, regardless of order volume.
    """
    purchases = orders.select(
        match_key("customer.email_address").alias("buyer"),
        F.trunc(F.to_date("processed_at"), "quarter").alias("quarter"),
    ).dropna()
    return (
        purchases.groupBy("buyer")
        .agg(F.collect_set("quarter").alias("quarters"))
        .selectExpr(
            "array_min(quarters) AS cohort_start", "explode(quarters) AS quarter"
        )
        .groupBy(
            "cohort_start",
            F.expr("int(months_between(quarter, cohort_start) / 3) AS quarters_since"),
        )
        .agg(F.count("*").alias("n_active"))
        .groupBy("cohort_start")
        .agg(
            F.collect_list(F.struct("quarters_since", "n_active")).alias("activity"),
            F.min_by("n_active", "quarters_since").alias("cohort_size"),
        )
        .select("cohort_start", F.inline("activity"), "cohort_size")
        .withColumn("retention", F.expr("n_active / cohort_size"))
    )


def booking_lead_quantiles(dated_lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 lead time (seconds from order to event day) per chapter and ticket type.

    Each percentile is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    lead_time = seconds_between(
        "processed_at", F.col("event_day").cast("timestamp_ntz")
    )
    return (
        dated_lines.filter("processed_at IS NOT NULL")
        .groupBy("chapter", "ticket_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.percentile_approx(lead_time, [0.1, 0.5, 0.9], accuracy).alias("leads"),
        )
        .selectExpr(
            "* EXCEPT (leads)",
            "leads[0] AS p10_seconds",
            "leads[1] AS p50_seconds",
            "leads[2] AS p90_seconds",
        )
    )
