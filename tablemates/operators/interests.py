"""Interest analysis from survey history: trends, frequent itemsets and top topics by company."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemates.functions.text import match_key
from tablemates.functions.topics import (
    TOPIC_SEPARATOR,
    extract_topic_tokens,
    topic_tokens,
)
from tablemates.operators.responses import (
    get_latest_responses,
    filter_timestamped_responses,
)
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.scaling.ordered import as_of_join, with_previous_value
from tablemates.scaling.ranking import latest_per_key, top_n_per_group

_RESPONSE_COLUMNS = ("email_address", "survey_timestamp", "response_id", "topics")
_RECENCY_ORDER = ("survey_timestamp", "response_id")


def get_latest_interests(responses: DataFrame) -> DataFrame:
    """Return the id, timestamp and ``interests`` (distinguishing topic tokens) of the latest response per email."""
    latest_responses = get_latest_responses(
        responses.select("response_id", "submitted", "email_address", "topics")
    )
    return latest_responses.select(
        "email_address",
        "response_id",
        "survey_timestamp",
        extract_topic_tokens("topics").alias("interests"),
    )


def get_responses_as_of_event(
    attendees: DataFrame, events: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each attendee's latest response submitted on or before the event day, matched by email."""
    attendee_keys = attendees.select(
        "attendee_id", "event_id", match_key("email_address").alias("email_address")
    )
    visits = skew_join(
        attendee_keys,
        events.selectExpr("event_id", "event_day AS day"),
        "event_id",
        "left",
    )
    history = filter_timestamped_responses(responses).select(
        *_RESPONSE_COLUMNS, F.to_date("survey_timestamp").alias("day")
    )
    daily_latest = latest_per_key(history, ["email_address", "day"], _RECENCY_ORDER)
    return as_of_join(
        visits,
        daily_latest,
        ["email_address"],
        "day",
        "attendee_id",
        "response_id",
        "answer",
    ).select(
        "attendee_id",
        "event_id",
        "answer.response_id",
        "answer.survey_timestamp",
        "answer.topics",
        F.datediff("day", "answer.day").alias("age_days"),
    )


def find_topic_changes(responses: DataFrame) -> DataFrame:
    """Return one row per topic added or dropped between consecutive responses from the same email."""
    history = (
        filter_timestamped_responses(responses)
        .select(*_RESPONSE_COLUMNS)
        .withColumn("topics", topic_tokens("topics"))
    )
    lagged = with_previous_value(
        history,
        ["email_address"],
        _RECENCY_ORDER,
        F.struct("response_id", "topics"),
        "previous",
    )
    changes_sql = """concat(
        transform(array_except(topics, previous.topics), topic -> (topic AS topic, 'added' AS change_kind)),
        transform(array_except(previous.topics, topics), topic -> (topic AS topic, 'dropped' AS change_kind)))"""
    return lagged.filter("previous.topics != topics").selectExpr(
        "email_address",
        "response_id",
        "previous.response_id AS previous_response_id",
        "survey_timestamp",
        f"inline({changes_sql})",
    )


def compute_monthly_trend(responses: DataFrame) -> DataFrame:
    """Count the people whose latest response includes each topic, as of each month with responses.

    Each response contributes +1 to its topics in the month it is submitted and -1 in the month it is
    superseded, which avoids a cross join of people and months. Every window partition and array holds
    at most one entry per calendar month. The null topic is a sentinel that counts all respondents.
    """
    month = F.trunc(F.to_date("survey_timestamp"), "month")
    history = filter_timestamped_responses(responses).select(
        *_RESPONSE_COLUMNS, month.alias("month")
    )
    email_window = Window.partitionBy("email_address").orderBy("month")
    deltas = materialize(
        latest_per_key(history, ["email_address", "month"], _RECENCY_ORDER)
        .withColumn("replaced_in", F.lead("month").over(email_window))
        .withColumn(
            "topic",
            F.explode(
                F.array_append(topic_tokens("topics"), F.lit(None).cast("string"))
            ),
        )
        .selectExpr("topic", "stack(2, month, 1, replaced_in, -1) AS (month, step)")
        .filter("month IS NOT NULL")
        .groupBy("topic", "month")
        .agg(F.sum("step").alias("step"))
    )
    topic_window = Window.partitionBy("topic").orderBy("month")
    running_totals = (
        deltas.withColumn("n_interested", F.sum("step").over(topic_window))
        .withColumn("until", F.lead("month").over(topic_window))
        .filter("n_interested > 0")
        .withColumn("months", deltas.agg(F.collect_set("month")).scalar())
        .selectExpr(
            "explode(filter(months, m -> m >= month AND (m < until OR until IS NULL))) AS month_start",
            "topic",
            "n_interested",
        )
    )
    respondent_counts = running_totals.filter("topic IS NULL").selectExpr(
        "month_start", "n_interested AS n_people"
    )
    shares = skew_join(
        running_totals.filter("topic IS NOT NULL"), respondent_counts, "month_start"
    )
    return shares.withColumn("pct", F.expr("100 * n_interested / n_people"))


def find_frequent_itemsets(
    interests: DataFrame, min_support: float = 0.02
) -> DataFrame:
    """Find itemsets of two or more ``interests`` with support of at least ``min_support``, using FP-growth."""
    baskets = materialize(interests.select("interests"))
    n_baskets = max(baskets.count(), 1)
    # Subtract 0.5 so floating-point error cannot drop an itemset that is exactly at the threshold.
    min_count = math.ceil(Fraction(str(min_support)) * n_baskets) - 0.5
    model = FPGrowth(
        itemsCol="interests", minSupport=max(min_count, 0) / n_baskets
    ).fit(baskets)
    itemsets = materialize(
        model.freqItemsets.withColumn("support", F.col("freq") / n_baskets)
    )
    topic_supports = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS topic", "support AS topic_support"
    )
    itemset_topics = itemsets.filter("size(items) > 1").select(
        F.array_join(F.sort_array("items"), TOPIC_SEPARATOR).alias("bundle"),
        F.size("items").alias("n_topics"),
        F.col("freq").alias("n_people"),
        "support",
        F.explode("items").alias("topic"),
    )
    expected_support_sql = "aggregate(sort_array(collect_list(topic_support)), 1D, (product, s) -> product * s)"
    return (
        skew_join(itemset_topics, topic_supports, "topic")
        .groupBy("bundle", "n_topics", "n_people", "support")
        .agg(F.expr(f"support / {expected_support_sql} AS lift"))
    )


def rank_company_topics(
    subscribers: DataFrame, interests: DataFrame, top_n: int = 3, min_profiled: int = 5
) -> DataFrame:
    """Return the ``top_n`` interests of each company with at least ``min_profiled`` subscribers who responded."""
    employees = subscribers.select(
        "email_address", match_key("company").alias("company")
    ).dropna()
    respondents = skew_join(
        employees, interests.select("email_address", "interests"), "email_address"
    )
    counts = materialize(
        respondents.selectExpr(
            "company", "explode(array_append(interests, string(NULL))) AS topic"
        )
        .groupBy("company", "topic")
        .agg(F.count("*").alias("n_interested"))
    )
    respondent_counts = counts.filter("topic IS NULL").selectExpr(
        "company", "n_interested AS n_profiled"
    )
    top_topics = top_n_per_group(
        counts.filter("topic IS NOT NULL"),
        ["company"],
        [F.desc("n_interested"), "topic"],
        top_n,
    )
    return top_topics.join(
        respondent_counts.filter(F.col("n_profiled") >= min_profiled), "company"
    ).selectExpr(
        "company",
        "rank_no",
        "topic",
        "n_interested",
        "n_profiled",
        "100 * n_interested / n_profiled AS pct",
    )
