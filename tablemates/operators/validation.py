"""Row-level data quality checks for job inputs."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_calendar_date, survey_time
from tablemates.functions.text import as_column, null_if_empty
from tablemates.operators.access import has_invalid_role
from tablemates.operators.flags import has_invalid_status, with_member_known
from tablemates.operators.orders import deduplicate_orders, order_lines
from tablemates.scaling.joins import skew_join

CHECKED_TABLES = (
    "event_calendar",
    "ticket_orders",
    "survey_responses",
    "status_updates",
    "shared_files",
    "list_members",
    "field_catalog",
)


class RuleSet(NamedTuple):
    """Checks evaluated in a single pass over ``items``. ``fails`` maps check names to failure conditions."""

    table: str
    items: DataFrame
    item_id: Column | str
    fails: Mapping[str, Column]


def build_input_rules(tables: Mapping[str, DataFrame]) -> list[RuleSet]:
    """Build the nine input checks. ``tables`` maps each name in ``CHECKED_TABLES`` to its DataFrame."""
    orders = tables["ticket_orders"]
    members = tables["list_members"]
    updates = with_member_known(
        tables["status_updates"].dropDuplicates(["update_id"]), members
    )
    tags = members.select("id", F.explode(F.map_keys("merge_fields")).alias("tag"))
    unknown_tags = (
        skew_join(tags, tables["field_catalog"], "tag", "left_anti")
        .groupBy("id")
        .count()
    )
    is_email_missing = null_if_empty("email_address").isNull()
    return [
        RuleSet(
            "event_calendar",
            tables["event_calendar"],
            "event_id",
            {"event_date": parse_calendar_date("event_date").isNull()},
        ),
        RuleSet(
            "ticket_orders",
            order_lines(orders),
            F.concat_ws("/", "order_id", "line_no"),
            {"product_title": ~F.col("is_valid")},
        ),
        RuleSet(
            "ticket_orders",
            deduplicate_orders(orders),
            "order_id",
            {"buyer_email": is_email_missing},
        ),
        RuleSet(
            "survey_responses",
            tables["survey_responses"],
            "response_id",
            {
                "response_time": survey_time("submitted").isNull(),
                "response_email": is_email_missing,
            },
        ),
        RuleSet(
            "status_updates",
            updates,
            "update_id",
            {
                "update_status": has_invalid_status(),
                "update_member": ~F.col("member_known"),
            },
        ),
        RuleSet(
            "shared_files",
            tables["shared_files"],
            "file_id",
            {"file_role": has_invalid_role()},
        ),
        RuleSet(
            "list_members",
            members.join(unknown_tags, "id", "left"),
            "id",
            {"member_tags": F.isnotnull("count")},
        ),
    ]


def find_failing_items(rules: list[RuleSet]) -> DataFrame:
    """Return one ``(table_name, item_id, check_name)`` row per item and failed check."""
    check_results = [
        rule_set.items.select(
            F.lit(rule_set.table).alias("table_name"),
            as_column(rule_set.item_id).cast("string").alias("item_id"),
            F.explode(
                F.array(
                    *(F.when(fails, name) for name, fails in rule_set.fails.items())
                )
            ).alias("check_name"),
        )
        for rule_set in rules
    ]
    return reduce(DataFrame.union, check_results).filter("check_name IS NOT NULL")


def summarise_checks(rules: list[RuleSet], failures: DataFrame) -> DataFrame:
    """Return checked and failed item counts for every check, including checks on empty tables."""
    checked_counts = [
        rule_set.items.agg(F.count("*").alias("n_checked")).select(
            F.explode(F.lit(list(rule_set.fails))).alias("check_name"), "n_checked"
        )
        for rule_set in rules
    ]
    failed_counts = failures.groupBy("check_name").agg(F.count("*").alias("n_failed"))
    return (
        reduce(DataFrame.union, checked_counts)
        .join(failed_counts, "check_name", "left")
        .fillna(0)
    )
