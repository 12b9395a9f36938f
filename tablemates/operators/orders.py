"""Transform ticket orders and match them to events by product title."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import date_label, parse_date
from tablemates.functions.text import match_key
from tablemates.functions.titles import (
    event_key,
    is_valid_title,
    concat_titles,
    title_event_key,
    parse_title,
)
from tablemates.scaling.joins import skew_join


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate by ``order_id`` and add a top-level ``email_address``. The store may send an order twice."""
    return orders.withColumn(
        "email_address", F.col("customer.email_address")
    ).dropDuplicates(["order_id"])


def filter_orders_for_event(
    orders: DataFrame, event_date: str | datetime.date, event_name: str
) -> DataFrame:
    """Keep the orders with a line matching the event's date label and exact name. Raise if the date is invalid."""
    key = event_key(date_label(F.lit(parse_date(event_date))), F.lit(event_name))
    return orders.filter(
        F.exists(
            "lines.product_title",
            lambda title: title.startswith(key) & (title_event_key(title) == key),
        )
    )


def summarise_orders(orders: DataFrame) -> DataFrame:
    """Return each order's customer email address and its product titles concatenated in line order."""
    titles = concat_titles("lines.product_title").alias("order_line_product_titles")
    return orders.select("order_id", "customer.email_address", titles).distinct()


def line_summary() -> list[Column]:
    """Return non-null columns for an order's ``n_lines``, concatenated ``titles`` and ``total_quantity``."""
    return [
        F.expr("coalesce(array_size(lines), 0) AS n_lines"),
        concat_titles("lines.product_title").alias("titles"),
        F.expr(
            "coalesce(aggregate(array_compact(lines.quantity), 0L, (sum, n) -> sum + n), 0) AS total_quantity"
        ),
    ]


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode deduplicated orders into lines and parse each title into date label, event name and ticket name."""
    lines = (
        deduplicate_orders(orders)
        .selectExpr(
            "order_id",
            "processed_at",
            "email_address",
            "posexplode(lines) AS (position, line)",
        )
        .selectExpr(
            "order_id",
            "position + 1 AS line_no",
            "processed_at",
            "email_address",
            "line.*",
        )
        .withColumn("is_valid", is_valid_title("product_title"))
    )
    return lines.withColumns(parse_title("product_title", F.col("is_valid")))


def join_orders_to_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Join orders to events on ``event_key``, returning one row per matching event and order.

    Titles do not include a year, so events with the same date label and name all match the same orders.
    """
    order_keys = (
        orders.selectExpr(
            "order_id", "customer.email_address", "lines.product_title AS titles"
        )
        .distinct()
        .withColumns(
            {
                "keys": F.transform("titles", title_event_key),
                "titles": concat_titles("titles"),
            }
        )
        .withColumn("event_key", F.explode_outer(F.array_distinct("keys")))
        .withColumn(
            "n_matching_lines", F.expr("size(filter(keys, key -> key = event_key))")
        )
    )
    event_keys = events.select("event_key", "event_id").filter("event_key IS NOT NULL")
    return skew_join(order_keys, event_keys, "event_key").selectExpr(
        "event_id",
        "order_id",
        "email_address",
        "n_matching_lines",
        "titles AS order_line_product_titles",
    )


def assign_lines_to_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each ticket line to the matching event closest to the order date.

    Ties and orders without a timestamp resolve to the lowest ``event_id``. Unmatched lines are dropped.
    A date label fixes the day and month, so each key collects at most one candidate per year.
    """
    candidates = (
        events.filter("event_key IS NOT NULL")
        .groupBy("event_key", "event_day")
        .agg(
            F.min(F.struct("event_id", "event_day", "chapter")).alias("edition"),
            F.count("*").alias("entries"),
        )
        .groupBy("event_key")
        .agg(
            F.collect_list("edition").alias("editions"),
            F.sum("entries").cast("int").alias("n_candidates"),
        )
    )
    order_date = F.to_date("processed_at")
    candidate_distances = F.transform(
        "editions",
        lambda event: F.struct(
            F.abs(F.datediff(event["event_day"], order_date)), event.alias("edition")
        ),
    )
    lines = order_lines(orders).withColumn(
        "event_key", event_key("date_label", "event_name")
    )
    return (
        skew_join(lines, candidates, "event_key")
        .withColumn("nearest", F.array_min(candidate_distances)["edition"])
        .select(
            "order_id",
            "line_no",
            "processed_at",
            "nearest.*",
            "event_name",
            match_key("email_address").alias("buyer"),
            "ticket_name",
            "quantity",
            "price_cents",
            F.datediff("nearest.event_day", order_date).alias("lead_days"),
            "n_candidates",
        )
    )


def find_unmatched_titles(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return the product titles that match no event, with the likely ``reason`` and their line and order counts."""
    titles = (
        order_lines(orders)
        .fillna({"product_title": ""})
        .groupBy("order_id", "product_title")
        .agg(F.count("*").alias("n_lines"), F.max("processed_at").alias("processed_at"))
        .groupBy("product_title")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_orders"),
            F.max("processed_at").alias("last_ordered_at"),
        )
        .withColumn("is_valid", is_valid_title("product_title"))
        .withColumns(parse_title("product_title", F.col("is_valid")))
    )
    join_keys = ["date_label", "event_name"]
    unmatched = skew_join(
        titles, events.select(*join_keys).dropna().distinct(), join_keys, "left_anti"
    )
    known_names = (
        events.selectExpr("event_name", "true AS name_known").dropna().distinct()
    )
    reason = F.when(~F.col("is_valid"), "malformed").when(
        F.col("name_known"), "wrong_date"
    )
    return skew_join(unmatched, known_names, "event_name", "left").select(
        "product_title",
        reason.otherwise("unknown_event").alias("reason"),
        "n_lines",
        "n_orders",
        "last_ordered_at",
    )
