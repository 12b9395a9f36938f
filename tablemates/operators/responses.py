"""Select each person's latest interest survey response and encode topics as 0/1 indicator columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import survey_time
from tablemates.functions.text import (
    get_exact_names,
    quoted,
    string_array_literal,
    with_exact_names,
)
from tablemates.functions.topics import TOPIC_PREFIX, topic_tokens
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import materialize
from tablemates.scaling.ordered import with_row_index
from tablemates.scaling.ranking import latest_per_key
from tablemates.session import MAX_TOPIC_COLUMNS, max_topic_columns

# The leading columns of the profile table, with their headings.
PROFILE_HEADINGS = {
    "email_address": "Email Address",
    "first_name": "First Name",
    "last_name": "Last Name",
    "survey_timestamp": "Survey Timestamp",
}


class VocabularyTooLargeError(ValueError):
    """Raised when the number of distinct topics exceeds the topic column limit."""


def filter_responses_with_email(responses: DataFrame) -> DataFrame:
    """Keep responses with an email address, lowercase it, and add ``survey_timestamp`` (null if unparseable)."""
    return responses.filter("email_address != ''").withColumns(
        {
            "email_address": F.lower("email_address"),
            "survey_timestamp": survey_time("submitted"),
        }
    )


def filter_timestamped_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with both an email address and a parseable timestamp."""
    return filter_responses_with_email(responses).filter("survey_timestamp IS NOT NULL")


def get_latest_responses(responses: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row per email address. Unparseable timestamps sort oldest; ties go to the highest id."""
    order_by = ["survey_timestamp", "response_id"]
    return latest_per_key(
        filter_responses_with_email(responses),
        ["email_address"],
        order_by,
        **aggregates,
    )


def format_profiles(profiles: DataFrame) -> DataFrame:
    """Move the ``PROFILE_HEADINGS`` columns to the front, rename them, and drop the raw answer and import flag."""
    excluded = {*PROFILE_HEADINGS, "submitted", "topics", "imported"}
    other_columns = [
        quoted(column) for column in profiles.columns if column not in excluded
    ]
    ordered = profiles.select(*PROFILE_HEADINGS, *other_columns)
    return with_exact_names(
        ordered,
        [
            *PROFILE_HEADINGS.values(),
            *get_exact_names(ordered)[len(PROFILE_HEADINGS) :],
        ],
    )


def unpivot_profiles(profiles: DataFrame) -> DataFrame:
    """Unpivot a profile table to long format, skipping its leading columns, empty values and zero topic indicators."""
    exprs = [
        (
            f"string(nullif({quoted(name)}, 0))"
            if dtype == "int"
            else f"string({quoted(name)})"
        )
        for name, dtype in profiles.dtypes
    ]
    index = F.col("place")
    headings = string_array_literal(get_exact_names(profiles))
    return (
        profiles.selectExpr(
            f"{exprs[0]} AS email_address",
            f"posexplode(array({', '.join(exprs)})) AS (place, answer)",
        )
        .filter((index >= len(PROFILE_HEADINGS)) & (F.col("answer") != ""))
        .select(
            "email_address",
            (index + 1).alias("column_no"),
            headings[index].alias("heading"),
            "answer",
        )
    )


def list_topics(responses: DataFrame) -> list[str]:
    """Return the distinct topic tokens in code point order. Raise if they exceed the topic column limit."""
    limit = max_topic_columns(responses.sparkSession)
    topics = [
        row.topic
        for row in _explode_topics(responses)
        .select("topic")
        .distinct()
        .limit(limit + 1)
        .collect()
    ]
    if len(topics) > limit:
        raise VocabularyTooLargeError(
            f"Over {limit} topics: raise {MAX_TOPIC_COLUMNS} or ask for the long layout"
        )
    return sorted(topics)


def with_topic_columns(responses: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Append a 0/1 indicator column ``Topic: <token>`` for each of ``topics``.

    Tokens that differ only in case get separate columns. In the DataFrame, later variants have a numeric suffix,
    as in ``Topic: payouts (2)``; their exact names are restored when writing to an output folder.
    """
    flags = [
        f"int(array_contains(_places, {index})) AS _topic_{index}"
        for index in range(len(topics))
    ]
    encoded = responses.withColumn("_places", _places(topics)).selectExpr(
        "* EXCEPT (_places)", *flags
    )
    return with_exact_names(
        encoded,
        [*get_exact_names(responses), *(TOPIC_PREFIX + topic for topic in topics)],
    )


def with_indicators(
    responses: DataFrame, vocabulary: Sequence[str] | DataFrame
) -> DataFrame:
    """Append ``indicators``, a string with a ``0`` or ``1`` per vocabulary token, and ``n_topics``, the count of ones.

    ``vocabulary`` is a list of tokens, or a DataFrame of responses whose tokens are never collected to the driver.
    """
    if isinstance(vocabulary, DataFrame):
        tokens = materialize(_explode_topics(vocabulary).select("topic").distinct())
        indexed_topics = skew_join(
            _explode_topics(responses),
            with_row_index(tokens, [], ["topic"], "place"),
            "topic",
        )
        indices = indexed_topics.groupBy("response_id").agg(
            F.expr("sort_array(collect_list(int(place))) AS _places")
        )
        indexed = skew_join(responses, indices, "response_id", "left")
        indexed = indexed.withColumn("_places", F.expr("coalesce(_places, array())"))
        vocab_size = tokens.count()
    else:
        indexed = responses.withColumn("_places", _places(vocabulary))
        vocab_size = len(vocabulary)
    bit_segments = "transform(_places, (place, i) -> lpad('1', place - coalesce(get(_places, i - 1), -1), '0'))"
    return indexed.selectExpr(
        "* EXCEPT (_places)",
        f"rpad(array_join({bit_segments}, ''), {vocab_size}, '0') AS indicators",
        "size(_places) AS n_topics",
    )


def describe_vocabulary(responses: DataFrame) -> DataFrame:
    """Return each token's column number and name, counts in all and latest responses, and number of spellings."""
    answers = responses.selectExpr("topics", "false AS is_current").unionByName(
        get_latest_responses(
            responses.select("response_id", "submitted", "email_address", "topics")
        ).selectExpr("topics", "true AS is_current")
    )
    usage = materialize(
        answers.select(F.explode(topic_tokens("topics")).alias("topic"), "is_current")
        .groupBy("topic")
        .agg(
            F.expr("count_if(NOT is_current) AS n_responses"),
            F.expr("count_if(is_current) AS n_current"),
        )
        .withColumn("spelling", F.trim(F.lower("topic")))
    )
    indexed = with_row_index(usage, [], ["topic"], "place")
    return with_group_aggregates(
        indexed, "spelling", F.count("*").cast("int").alias("n_spellings")
    ).select(
        "topic",
        F.expr("int(place + 1) AS column_no"),
        F.concat(F.lit(TOPIC_PREFIX), "topic").alias("column_name"),
        "n_responses",
        "n_current",
        "n_spellings",
    )


def _explode_topics(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id", F.explode(topic_tokens("topics")).alias("topic")
    )


def _places(topics: Sequence[str]) -> Column:
    """Return the zero-based index in ``topics`` of each response token, or -1 if it is not found."""
    vocabulary = string_array_literal(topics)
    return F.transform(
        topic_tokens("topics"),
        lambda token: (F.array_position(vocabulary, token) - 1).cast("int"),
    )
