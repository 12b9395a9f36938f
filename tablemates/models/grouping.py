"""Assign each event's attendees to discussion groups using k-means."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import full_name, quoted
from tablemates.functions.topics import TOPIC_PREFIX, topic_tokens
from tablemates.functions.vectors import sparse_vector
from tablemates.models.kmeans import kmeans_per_group
from tablemates.models.projection import with_principal_coordinates
from tablemates.models.spectral import with_spectral_labels
from tablemates.operators.features import (
    BADGE_FEATURES,
    COMPANY_FEATURE,
    FeatureSpec,
    feature_vector,
    with_company_spread,
)
from tablemates.operators.splitting import SEED, halve_groups
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize

GROUP_COUNT = 5


def cluster_attendees(
    attendees: DataFrame,
    k: int = GROUP_COUNT,
    spec: FeatureSpec = BADGE_FEATURES,
    seed: int = SEED,
    spectral: bool = False,
    id_column: str = "attendee_id",
    within: str = "event_id",
) -> DataFrame:
    """Cluster attendees with k-means on their topics and the company feature.

    Returns ``attendee_id`` (from ``id_column``), ``event_id`` (from ``within``), the company feature and
    ``cluster_no``. With ``spectral``, the company feature comes from spectral clustering instead of
    sequential numbering.
    """
    people = attendees.select(
        quoted(id_column), quoted(within), spec.company, spec.topic_vector(attendees)
    )
    people = people.toDF("attendee_id", "event_id", "company", "topics")
    spec = replace(spec, company_column="company")
    featurized = (
        with_spectral_labels(people, spec)
        if spectral
        else with_company_spread(people, spec)
    )
    features = sparse_vector(F.array_append("topics", F.col(COMPANY_FEATURE))).alias(
        "features"
    )
    points = featurized.select("attendee_id", "event_id", COMPANY_FEATURE, features)
    return kmeans_per_group(points, ["event_id"], k, seed)


def form_groups(
    attendees: DataFrame,
    groups_to_split: DataFrame | Sequence[int] = (),
    k: int = GROUP_COUNT,
    spec: FeatureSpec = BADGE_FEATURES,
    seed: int = SEED,
    spectral: bool = False,
    id_column: str = "attendee_id",
    within: str = "event_id",
) -> DataFrame:
    """Cluster the rows for each value of the ``within`` column, then split the listed clusters in half.

    Accepts any DataFrame whose ``id_column`` is unique per ``within`` value. The result keeps all input columns
    except the ignored topics, and adds the company feature, ``cluster_no`` and the final ``group_no``.
    """
    clustered = materialize(
        cluster_attendees(attendees, k, spec, seed, spectral, id_column, within)
    )
    halved = halve_groups(clustered, groups_to_split, "cluster_no", seed)
    added_columns = [COMPANY_FEATURE, "cluster_no", "group_no"]
    groups = halved.select(
        "attendee_id", "event_id", *added_columns[:2], "new_group"
    ).toDF(id_column, within, *added_columns)
    return skew_join(
        spec.without_ignored(attendees).drop(*added_columns),
        groups,
        [id_column, within],
    )


def labelled_map(
    attendees: DataFrame, group_column: str, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Project each attendee's feature vector to ``x`` and ``y``, with their name as ``label`` and ``group_column``.

    Reuses the company feature if it is already present, as in the output of ``form_groups``.
    """
    featurized = (
        attendees
        if COMPANY_FEATURE in attendees.columns
        else with_company_spread(attendees, spec)
    )
    label = full_name("first_name", "last_name")
    features = feature_vector(attendees, spec)
    points = featurized.select(
        "attendee_id",
        "event_id",
        label.alias("label"),
        group_column,
        features.alias("features"),
    )
    return with_principal_coordinates(
        points, "event_id", len(spec.topics(attendees)) + 1
    )


def group_roster(
    roster: DataFrame, k: int = GROUP_COUNT, seed: int = SEED
) -> DataFrame:
    """Assign a ``group_no`` to each roster member with a survey response, based on their ``topics`` and company."""
    respondents = roster.filter("response_id IS NOT NULL")
    people = with_company_spread(
        respondents.selectExpr(
            "event_id", "member_id AS attendee_id", "company", "topics"
        )
    )
    selected_topics = F.transform(
        topic_tokens("topics"), lambda token: F.concat(F.lit(TOPIC_PREFIX), token)
    )
    features = sparse_vector(F.array(COMPANY_FEATURE), ones=selected_topics)
    points = people.select(
        "event_id", F.col("attendee_id").alias("member_id"), features.alias("features")
    )
    return kmeans_per_group(points, ["event_id"], k, seed).selectExpr(
        "event_id", "member_id", "cluster_no AS group_no"
    )
