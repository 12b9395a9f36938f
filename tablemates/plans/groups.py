"""Jobs that form, inspect and adjust discussion groups."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.text import quoted
from tablemates.models import grouping
from tablemates.models.balancing import balance_groups
from tablemates.models.spectral import with_spectral_labels
from tablemates.operators import features, groups, seating, splitting
from tablemates.operators.features import (
    BADGE_FEATURES,
    COMPANY_FEATURE,
    SURVEY_FEATURES,
    FeatureSpec,
)
from tablemates.operators.linkage import cluster_company_names, with_canonical_company
from tablemates.plans.inputs import read_chapter_profiles
from tablemates.scaling.lineage import materialize
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table, read_table_as_stored


def discussion_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = grouping.GROUP_COUNT,
    company_scaling: float = BADGE_FEATURES.company_scaling,
    ignored_topics: Sequence[str] | None = BADGE_FEATURES.ignored_topics,
    groups_to_split: Sequence[int] | None = None,
    company_labels: int | None = None,
    spectral: bool = False,
    topic_prefix: str = BADGE_FEATURES.topic_prefix,
    company_column: str = BADGE_FEATURES.company_column,
) -> DataFrame:
    """Cluster each event's attendees by interest, favoring mixed companies, then split the listed groups in half.

    Every attendee column whose name contains ``topic_prefix`` is used as a feature, except for ``ignored_topics``.
    ``groups_to_split`` applies to every event and defaults to each event's list in the calendar.
    Writes ``grouped_attendees`` and ``group_sizes``, whose ``stage`` is before or after splitting.
    """
    spec = FeatureSpec(
        topic_prefix, ignored_topics, company_column, company_scaling, company_labels
    )
    split_targets = (
        read_table(spark, data_dir, "event_calendar")
        if groups_to_split is None
        else groups_to_split
    )
    attendees = read_table_as_stored(spark, data_dir, "attendees")
    grouped = grouping.form_groups(attendees, split_targets, k, spec, spectral=spectral)
    with OutputFolder(spark, output_dir, "discussion_groups").commit() as commit:
        grouped = commit.replace("grouped_attendees", grouped)
        stages = grouped.selectExpr(
            "event_id",
            "stack(2, 'before', cluster_no, 'after', group_no) AS (stage, group_no)",
        )
        commit.replace(
            "group_sizes",
            stages.groupBy(*stages.columns).agg(F.count("*").alias("n_attendees")),
        )
    return grouped.select("attendee_id", "event_id", "cluster_no", "group_no")


def formed_group_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups_dir: str | None = None,
    also_split: Sequence[int] = (),
    topic_prefix: str = BADGE_FEATURES.topic_prefix,
    company_column: str = BADGE_FEATURES.company_column,
) -> DataFrame:
    """Report group sizes, profiles and PCA coordinates for ``discussion_groups``, for hosts to review before seating.

    Groups are computed from scratch or read from ``groups_dir``, the output of that job or of this one. Those in
    ``also_split`` are split in half without reclustering. Writes ``grouped_attendees``, ``group_sizes``,
    ``topic_shares``, ``colleague_mixing`` and ``group_map`` in a single commit.
    """
    spec = FeatureSpec(topic_prefix, company_column=company_column)
    if groups_dir:
        grouped = OutputFolder(spark, groups_dir).read("grouped_attendees")
        spec = replace(spec, ignored_topics=None)
    else:
        attendees = read_table_as_stored(spark, data_dir, "attendees")
        grouped = grouping.form_groups(
            attendees, read_table(spark, data_dir, "event_calendar"), spec=spec
        )
    if also_split:
        split_df = splitting.halve_groups(grouped, also_split, "group_no")
        grouped = split_df.withColumn("group_no", F.col("new_group")).select(
            *map(quoted, grouped.columns)
        )
    with OutputFolder(spark, output_dir, "formed_group_report").commit() as commit:
        grouped = commit.replace("grouped_attendees", grouped)
        sizes, shares, _, coordinates = commit.side_by_side(
            commit.replace,
            group_sizes=groups.count_groups(grouped, "group_no"),
            topic_shares=groups.topic_shares(grouped, "group_no", spec),
            colleague_mixing=groups.colleague_mixing(grouped, "group_no", spec),
            group_map=grouping.labelled_map(grouped, "group_no", spec),
        )
    join_keys = ["attendee_id", "event_id", "group_no"]
    profiled = groups.with_group_profile(
        grouped.select(*join_keys, spec.company), sizes, shares, spec
    )
    return profiled.select(
        *join_keys, "group_size", "top_topic", "top_pct", "n_colleagues"
    ).join(coordinates, join_keys)


def own_column_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    id_column: str = "member_id",
    within: str = "chapter",
    topic_prefix: str = SURVEY_FEATURES.topic_prefix,
    company_column: str = "Employer",
    ignored_topics: Sequence[str] | None = SURVEY_FEATURES.ignored_topics,
    company_scaling: float = SURVEY_FEATURES.company_scaling,
    k: int = grouping.GROUP_COUNT,
    groups_to_split: Sequence[int] = (),
) -> DataFrame:
    """Form groups from any ``table`` in the input directory, using configurable topic and company columns.

    If no table is given, groups each chapter's subscribers by their survey profiles, including write-ins.
    Writes ``grouped`` (the table with its group assignments), ``group_sizes`` and ``topic_shares``.
    """
    spec = FeatureSpec(topic_prefix, ignored_topics, company_column, company_scaling)
    people = (
        read_table_as_stored(spark, data_dir, table)
        if table
        else read_chapter_profiles(spark, data_dir)
    )
    grouped = grouping.form_groups(
        people, groups_to_split, k, spec, id_column=id_column, within=within
    )
    topic_columns = spec.topics(people)
    with OutputFolder(spark, output_dir, "own_column_groups").commit() as commit:
        grouped = commit.replace("grouped", grouped)
        assignments = grouped.selectExpr(
            f"{quoted(within)} AS event_id", "group_no", *map(quoted, topic_columns)
        )
        commit.side_by_side(
            commit.replace,
            group_sizes=groups.count_groups(assignments, "group_no").withColumnRenamed(
                "event_id", within
            ),
            topic_shares=groups.topic_shares(
                assignments, "group_no", spec
            ).withColumnRenamed("event_id", within),
        )
    n_topics = F.size(F.array_remove(spec.topic_vector(people), 0.0)).alias("n_topics")
    n_features = F.lit(len(topic_columns)).alias("n_features")
    return grouped.select(
        quoted(id_column),
        quoted(within),
        n_features,
        n_topics,
        COMPANY_FEATURE,
        "group_no",
    )


def kmeans_groups(
    spark: SparkSession, data_dir: str, k: int = grouping.GROUP_COUNT
) -> DataFrame:
    """Cluster each event's attendees, as a preview for choosing the groups to split."""
    clustered = grouping.cluster_attendees(
        read_table_as_stored(spark, data_dir, "attendees"), k
    )
    return clustered.select("attendee_id", "event_id", "cluster_no")


def balanced_groups(spark: SparkSession, data_dir: str, max_size: int = 8) -> DataFrame:
    """Form equal-sized groups that share interests and separate colleagues, without manual splitting."""
    return balance_groups(_read_attendees(spark, data_dir), max_size)


def company_family_groups(
    spark: SparkSession, data_dir: str, max_size: int = 8
) -> DataFrame:
    """Form balanced groups using canonical company names, so that spelling variants count as one company."""
    attendees = _read_attendees(spark, data_dir)
    canonicalized = materialize(
        with_canonical_company(attendees, cluster_company_names(attendees))
    )
    return balance_groups(canonicalized, max_size)


def grouping_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score host-assigned, k-means and balanced groups on the same attendees."""
    assigned = _read_attendees(spark, data_dir).filter("host_group IS NOT NULL")

    def score_assignments(assignments: DataFrame, group_column: str) -> DataFrame:
        return groups.score_grouping(
            materialize(assigned.join(assignments, ["attendee_id", "event_id"])),
            group_column,
        )

    scores = {
        "host": groups.score_grouping(assigned),
        "kmeans": score_assignments(grouping.cluster_attendees(assigned), "cluster_no"),
        "balanced": score_assignments(balance_groups(assigned), "group_no"),
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(method).alias("method"), "*")
            for method, df in scores.items()
        ),
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    topic_prefix: str = BADGE_FEATURES.topic_prefix,
    ignored_topics: Sequence[str] | None = BADGE_FEATURES.ignored_topics,
    company_column: str = BADGE_FEATURES.company_column,
    company_scaling: float = BADGE_FEATURES.company_scaling,
) -> DataFrame:
    """Build the clustering features: binary topic flags and a low-weight company dissimilarity feature."""
    spec = FeatureSpec(topic_prefix, ignored_topics, company_column, company_scaling)
    attendees = read_table_as_stored(spark, data_dir, "attendees")
    topic_columns = map(quoted, spec.topics(attendees))
    return features.prepare_features(attendees, spec).select(
        "attendee_id", "event_id", *topic_columns, COMPANY_FEATURE
    )


def topic_feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw topic columns used for clustering."""
    attendees = _read_attendees(spark, data_dir)
    return attendees.select(
        "attendee_id", "event_id", *BADGE_FEATURES.topics(attendees)
    )


def company_spread_feature(
    spark: SparkSession, data_dir: str, company_labels: int | None = None
) -> DataFrame:
    """Return each attendee's company and the dissimilarity feature that separates them from their colleagues."""
    df = features.with_company_spread(
        _read_attendees(spark, data_dir), FeatureSpec(company_labels=company_labels)
    )
    return df.select("attendee_id", "event_id", "company", COMPANY_FEATURE)


def company_spectral_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event's attendees by spectral clustering on company distance, which tends to separate colleagues."""
    return with_spectral_labels(
        _read_attendees(spark, data_dir).select("attendee_id", "event_id", "company")
    )


def company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct companies among each event's attendees."""
    return features.count_companies(_read_attendees(spark, data_dir))


def company_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each attendee's company as a sparse one-hot vector over the companies at their event."""
    return features.with_company_one_hot(
        _read_attendees(spark, data_dir).select("attendee_id", "event_id", "company")
    )


def company_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each room's distance matrix: 0 between colleagues and 1 between all others."""
    return features.compute_room_distances(_read_attendees(spark, data_dir))


def pca_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each event's attendee interests onto two principal components, for inspecting the groups."""
    return grouping.labelled_map(_read_attendees(spark, data_dir), "host_group")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attendees in each host-assigned group, to help decide which to split."""
    return groups.count_groups(_read_attendees(spark, data_dir))


def topic_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each group interested in each topic, flagging the maximum per group and per topic."""
    return groups.topic_shares(_read_attendees(spark, data_dir))


def popularity_peaks(
    spark: SparkSession, data_dir: str, per: str = "group"
) -> DataFrame:
    """List each group's top topics or, with ``per="topic"``, each topic's top groups."""
    if per not in ("group", "topic"):
        raise ValueError(f"per must be 'group' or 'topic', not {per!r}")
    return (
        topic_popularity(spark, data_dir)
        .filter(f"is_{per}_peak")
        .select("event_id", "host_group", "topic", "pct")
    )


def group_mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each event's groups separate colleagues, compared with random assignment."""
    return groups.colleague_mixing(_read_attendees(spark, data_dir))


def split_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split each group listed in the event calendar in half, incrementing subsequent group numbers."""
    return splitting.halve_groups(
        _read_group_assignments(spark, data_dir),
        read_table(spark, data_dir, "event_calendar"),
    )


def split_group(spark: SparkSession, data_dir: str, group: int = 1) -> DataFrame:
    """Split the given group in half at every event, incrementing subsequent group numbers."""
    return splitting.halve_groups(_read_group_assignments(spark, data_dir), [group])


def split_until_fits(
    spark: SparkSession, data_dir: str, max_size: int = 8
) -> DataFrame:
    """Repeatedly split oversized groups in half until none exceeds ``max_size``."""
    return splitting.halve_until_fit(_read_group_assignments(spark, data_dir), max_size)


def seat_late_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the existing group with the nearest interest centroid for each late attendee."""
    return seating.suggest_groups(_read_attendees(spark, data_dir))


def similar_attendees(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """For each attendee, find the people from other companies with the most similar interests."""
    return seating.find_similar_attendees(_read_attendees(spark, data_dir), top)


def _read_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attendees")


def _read_group_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_attendees(spark, data_dir).select(
        "attendee_id", "event_id", "host_group"
    )
