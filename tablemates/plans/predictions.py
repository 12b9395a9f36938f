"""Jobs that train models on the community's history. Jobs with a cutoff date train only on data before it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_date
from tablemates.models import matching, preferences, segments
from tablemates.models.attendance import TurnoutModel, bookings_with_outcome
from tablemates.models.logistic import LogisticModel
from tablemates.operators.linkage import find_fuzzy_name_matches
from tablemates.operators.members import build_member_profiles
from tablemates.plans.inputs import (
    read_dated_lines,
    read_events,
    read_interests,
    read_resolved_guests,
    read_subscribers,
)
from tablemates.scaling.lineage import materialize, write_scratch_table
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table, read_tables


def interest_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster respondents into ``k`` segments based on their latest survey response.

    Writes each segment's size and topic percentages to ``segments``.
    """
    interests = materialize(read_interests(spark, data_dir))
    assignments = materialize(segments.segment_people(interests, k))
    output = OutputFolder(spark, output_dir, "interest_segments")
    output.publish(segments=segments.describe_segments(assignments))
    distances = segments.with_distance_to_segment(assignments, output.read("segments"))
    return distances.select("email_address", "segment_no", "squared_distance")


def choose_group_count(
    spark: SparkSession, data_dir: str, min_k: int = 2, max_k: int = 10
) -> DataFrame:
    """Compare clusterings of all attendees over a range of ``k`` to help choose the number of groups."""
    return segments.compare_cluster_counts(
        read_table(spark, data_dir, "attendees"), range(min_k, max_k + 1)
    )


def guest_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2022-01-01",
) -> DataFrame:
    """Train a guest-member match classifier on organisers' reviews before ``cutoff`` and score the later pairs.

    Writes ``model``, which ``guest_match_suggestions`` or ``LogisticModel.from_table`` can load.
    """
    is_before_cutoff = F.to_date("reviewed_at") < parse_date(cutoff)
    reviews, guests, members = read_tables(
        spark, data_dir, "match_reviews", "guest_rows", "list_members"
    )
    pairs = materialize(
        matching.with_match_features(reviews, guests, build_member_profiles(members))
    )
    model = matching.fit_match_model(pairs.filter(is_before_cutoff))
    OutputFolder(spark, output_dir, "guest_match_model").publish(
        model=model.to_table(spark)
    )
    return matching.score_matches(pairs.filter(~is_before_cutoff), model).drop(
        "reviewed_at"
    )


def guest_match_suggestions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, max_edits: int = 2
) -> DataFrame:
    """Suggest the most likely member for each unmatched guest from their fuzzy name matches.

    Loads the model saved by ``guest_match_model`` if ``model_dir`` is set; otherwise trains on all reviews.
    """
    reviews, guests, members = read_tables(
        spark, data_dir, "match_reviews", "guest_rows", "list_members"
    )
    profiles = build_member_profiles(members)
    if model_dir:
        model = LogisticModel.from_table(OutputFolder(spark, model_dir).read("model"))
    else:
        model = matching.fit_match_model(
            matching.with_match_features(reviews, guests, profiles)
        )
    unmatched = read_resolved_guests(spark, data_dir).filter("match_tier = 'none'")
    candidates = write_scratch_table(
        find_fuzzy_name_matches(unmatched, read_subscribers(spark, data_dir), max_edits)
    )
    return matching.select_best_matches(
        matching.with_match_features(candidates, guests, profiles), model
    )


def no_show_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Predict which ticket holders will sign in at events on or after ``cutoff``.

    Writes ``model`` and ``history``, the two components of a ``TurnoutModel``.
    """
    is_before_cutoff = F.col("event_day") < parse_date(cutoff)
    guests = read_table(spark, data_dir, "guest_rows")
    bookings = materialize(
        bookings_with_outcome(read_dated_lines(spark, data_dir), guests)
    )
    model = TurnoutModel.fit(bookings.filter(is_before_cutoff))
    output = OutputFolder(spark, output_dir, "no_show_model")
    output.publish(model=model.regression.to_table(spark), history=model.history)
    return model.score(bookings.filter(~is_before_cutoff)).select(
        "event_id", "buyer", "came", "show_probability"
    )


def topic_interest_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-01-01", n_topics: int = 10
) -> DataFrame:
    """Predict interests from booking history for buyers whose latest response is missing or not before ``cutoff``.

    ``actual`` holds the ground-truth label from later survey responses and is never used for training.
    """
    interests = materialize(read_interests(spark, data_dir))
    training_interests = interests.filter(
        F.to_date("survey_timestamp") < parse_date(cutoff)
    )
    predictions = preferences.predict_interests(
        read_dated_lines(spark, data_dir), training_interests, n_topics
    )
    return (
        predictions.join(
            interests.withColumnRenamed("email_address", "buyer"), "buyer", "left"
        )
        .select(
            "buyer",
            F.explode("probabilities").alias("topic", "interest_probability"),
            "interests",
        )
        .selectExpr(
            "* EXCEPT (interests)", "int(array_contains(interests, topic)) AS actual"
        )
    )


def event_invitations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-01-01",
    size: int = 20,
    excluded: Sequence[str] = ("boxoffice@desk.example",),
) -> DataFrame:
    """Write ``invitations``, listing the past buyers most likely to book each event from ``cutoff`` onwards.

    ``excluded`` lists email addresses that order on behalf of others and should not be invited.
    """
    ranked_invitees = preferences.rank_invitees(
        read_dated_lines(spark, data_dir),
        read_events(spark, data_dir),
        cutoff,
        size,
        excluded,
    )
    return (
        OutputFolder(spark, output_dir, "event_invitations")
        .publish(invitations=ranked_invitees)
        .read("invitations")
    )
