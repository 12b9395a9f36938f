"""Streaming jobs that incrementally update survey profiles and topic counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.topics import topic_tokens
from tablemates.operators.responses import (
    filter_responses_with_email,
    get_latest_responses,
)
from tablemates.sources.output import Commit, OutputFolder
from tablemates.streaming.runner import CATCH_UP, MicroBatchConfig, relay, run_stream
from tablemates.streaming.state import (
    latest_choices_per_key,
    choice_count_deltas,
    with_earlier_turn,
)


def stream_latest_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = CATCH_UP,
) -> DataFrame:
    """Upsert the latest response and the response count for each email address into ``profiles``."""
    responses = pace.read(spark, data_dir, "survey_responses").drop(
        "imported", "remarks"
    )
    profiles = get_latest_responses(responses, n_responses=F.count("*")).select(
        "email_address",
        "response_id",
        "survey_timestamp",
        "first_name",
        "last_name",
        "topics",
        "n_responses",
    )

    def apply_batch(updated_profiles: DataFrame, commit: Commit) -> None:
        commit.upsert("profiles", updated_profiles, ["email_address"])

    output = OutputFolder(spark, output_dir, "stream_latest_responses")
    return run_stream(profiles, output, apply_batch, pace).read("profiles")


def stream_topic_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = CATCH_UP,
) -> DataFrame:
    """Incrementally update ``topic_counts``, retracting a response's topics when a newer response supersedes it."""
    topic_choices = filter_responses_with_email(
        pace.read(spark, data_dir, "survey_responses")
    ).select(
        F.col("email_address").alias("voter"),
        F.struct("survey_timestamp", "response_id").alias("rank"),
        topic_tokens("topics").alias("choices"),
    )

    def apply_batch(batch_deltas: DataFrame, commit: Commit) -> None:
        combined = output.read_or_empty("topic_counts", like=batch_deltas).union(
            batch_deltas
        )
        counts = combined.groupBy("topic").agg(F.sum("n_people").alias("n_people"))
        commit.replace("topic_counts", counts.filter("n_people > 0"))

    output = OutputFolder(spark, output_dir, "stream_topic_counts")
    with relay(
        latest_choices_per_key(topic_choices), output, with_earlier_turn, pace
    ) as upstream:
        deltas = choice_count_deltas(upstream.rows).toDF("topic", "n_people")
        return run_stream(deltas, output, apply_batch, pace, fed_by=upstream).read(
            "topic_counts"
        )
