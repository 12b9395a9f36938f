"""Jobs that process interest survey responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.topics import topic_tokens
from tablemates.operators import interests
from tablemates.operators.responses import (
    get_latest_responses,
    describe_vocabulary,
    list_topics,
    format_profiles,
    with_indicators,
    with_topic_columns,
)
from tablemates.plans.inputs import read_events, read_interests, read_subscribers
from tablemates.scaling.lineage import materialize
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table


def all_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    long_layout: bool = False,
) -> DataFrame:
    """Multi-hot encode every response over the topics found in the data.

    Writes ``responses`` with one ``Topic: <token>`` column per token or, if ``long_layout`` is set,
    with a single ``topic_tokens`` array column.
    """
    responses = _read_responses(spark, data_dir).withColumn(
        "email_address", F.lower("email_address")
    )
    encoded, vocabulary = _encode_topics(responses, responses, long_layout)
    OutputFolder(spark, output_dir, "all_responses").publish(responses=encoded)
    return with_indicators(responses.drop("remarks"), vocabulary)


def latest_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    long_layout: bool = False,
) -> DataFrame:
    """Publish one interest profile per email address, based on its latest response.

    Writes ``profiles`` with the same topic columns as ``all_responses``, so a topic found only in
    superseded responses is retained as a column of zeros.
    """
    responses = _read_responses(spark, data_dir)
    latest = materialize(get_latest_responses(responses))
    encoded, vocabulary = _encode_topics(latest, responses, long_layout)
    OutputFolder(spark, output_dir, "latest_responses").publish(
        profiles=format_profiles(encoded)
    )
    return with_indicators(latest, vocabulary).select(
        "email_address",
        "first_name",
        "last_name",
        "survey_timestamp",
        "response_id",
        "indicators",
        "n_topics",
    )


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics per topic column to identify retired topics and near-duplicate spellings."""
    return describe_vocabulary(_read_responses(spark, data_dir))


def interests_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attendee's latest response as of the event date."""
    attendees = read_table(spark, data_dir, "attendees")
    return interests.get_responses_as_of_event(
        attendees, read_events(spark, data_dir), _read_responses(spark, data_dir)
    )


def topic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics each respondent added or dropped between consecutive responses."""
    return interests.find_topic_changes(_read_responses(spark, data_dir))


def topic_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents per topic and month, using their latest response as of that month."""
    return interests.compute_monthly_trend(_read_responses(spark, data_dir))


def topic_bundles(
    spark: SparkSession, data_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Find frequent itemsets of topics to use as event themes."""
    return interests.find_frequent_itemsets(
        read_interests(spark, data_dir), min_support
    )


def company_topic_profile(
    spark: SparkSession, data_dir: str, top: int = 3, min_profiled: int = 5
) -> DataFrame:
    """Return the top topics among each company's subscribers."""
    subscribers = read_subscribers(spark, data_dir)
    return interests.rank_company_topics(
        subscribers, read_interests(spark, data_dir), top, min_profiled
    )


def newest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each email address, with all source columns."""
    return get_latest_responses(_read_responses(spark, data_dir))


def response_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each email address in the profile schema, without topic columns."""
    return format_profiles(newest_responses(spark, data_dir))


def topics_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's raw topics with one 0/1 indicator column per topic."""
    responses = _read_responses(spark, data_dir).select("response_id", "topics")
    return with_topic_columns(responses, list_topics(responses))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def _encode_topics(
    df: DataFrame, responses: DataFrame, long_layout: bool
) -> tuple[DataFrame, list[str] | DataFrame]:
    """Return ``df`` with its topics encoded in the requested layout, and the vocabulary of all ``responses``."""
    if long_layout:
        return df.withColumn("topic_tokens", topic_tokens("topics")), responses
    topics = list_topics(responses)
    return with_topic_columns(df, topics), topics
