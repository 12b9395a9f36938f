"""Segment the whole community by clustering on interests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.vectors import binary_variance, mean_vector, sparse_vector
from tablemates.models.kmeans import kmeans_per_group
from tablemates.operators.features import BADGE_FEATURES, FeatureSpec
from tablemates.operators.splitting import SEED
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize


def segment_people(interests: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``segment_no`` using global k-means on ``interests``, collapsing duplicates into weighted points."""
    points = (
        interests.groupBy("interests")
        .count()
        .withColumn("features", sparse_vector(ones="interests"))
    )
    segments = kmeans_per_group(points, [], k, seed, weight=F.col("count"))
    return skew_join(
        interests,
        segments.selectExpr("interests", "cluster_no AS segment_no"),
        "interests",
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size (``n_people``) and the percentage (``pct``) interested in each of its topics.

    A segment whose members have no interests gets a single row with a null topic.
    """
    sizes = segmented.groupBy("segment_no").agg(F.count("*").alias("n_people"))
    topic_counts = (
        segmented.select("segment_no", F.explode("interests").alias("topic"))
        .groupBy("segment_no", "topic")
        .count()
    )
    return skew_join(sizes, topic_counts, "segment_no", "left").selectExpr(
        "segment_no", "n_people", "topic", "100 * count / n_people AS pct"
    )


def with_distance_to_segment(segmented: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the ``squared_distance`` from each person's binary interest vector to their segment's centroid.

    Given topic proportions ``p``, this is the sum of all ``p ** 2`` plus ``1 - 2 * p`` for each of the
    person's topics, which avoids building a dense vector over the vocabulary.
    """
    join_keys = ["segment_no", "interests"]
    proportions = segments.selectExpr(
        "segment_no", "topic", "CAST(coalesce(pct, 0) / 100 AS decimal(13, 12)) AS p"
    )
    selected_topics = (
        segmented.select(*join_keys)
        .distinct()
        .withColumn("topic", F.explode("interests"))
    )
    topic_terms = (
        skew_join(selected_topics, proportions, ["segment_no", "topic"])
        .groupBy(*join_keys)
        .agg(F.expr("sum(1 - 2 * p) AS _own"))
    )
    squared_norms = proportions.groupBy("segment_no").agg(F.expr("sum(p * p) AS _norm"))
    return (
        skew_join(
            skew_join(segmented, squared_norms, "segment_no"),
            topic_terms,
            join_keys,
            "left",
        )
        .withColumn("squared_distance", F.expr("double(_norm + coalesce(_own, 0))"))
        .drop("_norm", "_own")
    )


def compare_cluster_counts(
    attendees: DataFrame,
    k_values: Sequence[int] = range(2, 11),
    min_gain: float = 0.1,
    spec: FeatureSpec = BADGE_FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all attendees for each ``k`` in ``k_values``, returning one row per ``k`` and interest pattern.

    ``within_ss`` is the within-cluster sum of squares. ``is_chosen`` marks the elbow: the first ``k`` where
    the next gives a relative improvement of at most ``min_gain``, or the largest ``k`` if there is none.
    """
    k_values = sorted(k_values)
    patterns = attendees.groupBy(spec.topic_vector(attendees).alias("flags")).agg(
        F.count("*").alias("n_attendees")
    )
    points = materialize(patterns.withColumn("features", sparse_vector("flags")))
    trials = points.withColumn("k", F.explode(F.lit(k_values)))
    clustered = materialize(
        kmeans_per_group(trials, ["k"], F.col("k"), seed, weight=F.col("n_attendees"))
    )
    clusters = clustered.groupBy("k", "cluster_no").agg(
        F.sum("n_attendees").alias("n"),
        mean_vector("flags", len(spec.topics(attendees)), "n_attendees").alias("p"),
    )
    cluster_ss = F.col("n") * binary_variance("p")
    totals = clusters.groupBy("k").agg(
        F.sum(cluster_ss.cast("decimal(28, 10)")).cast("double")
    )
    within_ss = dict.fromkeys(k_values, 0.0) | dict(totals.collect())
    elbow_candidates = (
        k
        for k, next_k in zip(k_values, k_values[1:])
        if within_ss[k] - within_ss[next_k] <= min_gain * within_ss[k]
    )
    return clustered.select(
        "k",
        F.array_join(F.col("flags").cast("array<int>"), "").alias("pattern"),
        "n_attendees",
        "cluster_no",
        F.map_from_arrays(F.lit(k_values), F.lit(list(within_ss.values())))[
            F.col("k")
        ].alias("within_ss"),
        (F.col("k") == next(elbow_candidates, k_values[-1])).alias("is_chosen"),
    )
