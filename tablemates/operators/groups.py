"""Discussion group reports. All reports exclude attendees without a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemates.functions.text import (
    get_exact_names,
    null_if_empty,
    quoted,
    string_array_literal,
)
from tablemates.functions.vectors import binary_variance, mean_vector
from tablemates.operators.features import BADGE_FEATURES, FeatureSpec
from tablemates.scaling.joins import skew_join, with_group_aggregates


def count_groups(attendees: DataFrame, group_column: str = "host_group") -> DataFrame:
    """Return ``n_attendees`` per event and group, with their ``share`` of the event's grouped attendees."""
    sizes = (
        attendees.filter(F.isnotnull(group_column))
        .groupBy("event_id", group_column)
        .agg(F.count("*").alias("n_attendees"))
    )
    with_totals = with_group_aggregates(
        sizes, "event_id", F.sum("n_attendees").alias("n_grouped")
    )
    return with_totals.withColumn("share", F.expr("n_attendees / n_grouped")).drop(
        "n_grouped"
    )


def topic_shares(
    attendees: DataFrame,
    group_column: str = "host_group",
    spec: FeatureSpec = BADGE_FEATURES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute each topic's mean per group as a percentage, ignoring nulls.

    Numeric ``extra_columns`` are treated as additional topics. ``is_group_peak`` marks each group's
    top topics and ``is_topic_peak`` marks each topic's top groups within the event, including ties.
    """
    topics = [*spec.topics(attendees), *extra_columns]
    exact_names = dict(zip(attendees.columns, get_exact_names(attendees)))
    values_sql = f"CAST(array({', '.join(f'double({quoted(topic)})' for topic in topics)}) AS array<double>)"
    shares = (
        attendees.filter(F.isnotnull(group_column))
        .selectExpr(
            "event_id", group_column, f"posexplode({values_sql}) AS (place, value)"
        )
        .groupBy("event_id", group_column, "place")
        .agg(
            F.count("value").alias("n_answers"),
            F.expr("100 * sum(value) / count(value) AS pct"),
        )
    )
    # Each window partition has one row per topic, regardless of group size.
    group_max_pct = F.max("pct").over(Window.partitionBy("event_id", group_column))
    return with_group_aggregates(
        shares, ["event_id", "place"], F.max("pct").alias("event_best")
    ).select(
        "event_id",
        group_column,
        string_array_literal([exact_names[topic] for topic in topics])[
            F.col("place")
        ].alias("topic"),
        "n_answers",
        "pct",
        F.coalesce(F.col("pct") == group_max_pct, F.lit(False)).alias("is_group_peak"),
        F.expr("coalesce(pct = event_best, false) AS is_topic_peak"),
    )


def with_group_profile(
    attendees: DataFrame,
    sizes: DataFrame,
    shares: DataFrame,
    spec: FeatureSpec = BADGE_FEATURES,
) -> DataFrame:
    """Add ``group_size``, ``top_topic``, ``top_pct`` and ``n_colleagues`` for each attendee's ``group_no``.

    ``sizes`` comes from ``count_groups`` and ``shares`` from ``topic_shares``. Ties for the top topic are
    broken by name in ascending order.
    """
    group_keys = ["event_id", "group_no"]
    top_topic_aggregates = F.min("topic").alias("top_topic"), F.max("pct").alias(
        "top_pct"
    )
    top_topics = (
        shares.filter("is_group_peak").groupBy(*group_keys).agg(*top_topic_aggregates)
    )
    profiles = skew_join(
        sizes.selectExpr(*group_keys, "n_attendees AS group_size"),
        top_topics,
        group_keys,
        "left",
    )
    n_colleagues = F.greatest(F.count(null_if_empty(spec.company)) - 1, F.lit(0)).alias(
        "n_colleagues"
    )
    return skew_join(
        with_group_aggregates(
            attendees, [*group_keys, spec.company_column], n_colleagues
        ),
        profiles,
        group_keys,
    )


def colleague_mixing(
    attendees: DataFrame,
    group_column: str = "host_group",
    spec: FeatureSpec = BADGE_FEATURES,
) -> DataFrame:
    """Count colleague pairs per event: in total, in the same group, and expected in the same group by chance.

    Pair counts are derived from group sizes without generating the pairs.
    """
    group_company_counts = (
        attendees.filter(F.isnotnull(group_column))
        .groupBy(
            "event_id",
            F.col(group_column).alias("label"),
            null_if_empty(spec.company).alias("firm"),
        )
        .count()
    )
    grouping_sets = [
        ["event_id", "label", "firm"],
        ["event_id", "label"],
        ["event_id", "firm"],
    ]
    return (
        group_company_counts.groupingSets(grouping_sets, "event_id", "label", "firm")
        .agg(F.sum("count").alias("n"), F.expr("grouping(firm) = 1 AS is_group"))
        .withColumn("pairs", F.expr("CAST(n AS decimal(19)) * (n - 1) div 2"))
        .groupBy("event_id")
        .agg(
            F.expr(
                "sum(if(label IS NULL AND firm IS NOT NULL, pairs, 0)) AS colleague_pairs"
            ),
            F.expr(
                "sum(if(label IS NOT NULL AND firm IS NOT NULL, pairs, 0)) AS pairs_together"
            ),
            F.expr(
                "max(if(label IS NOT NULL AND firm IS NOT NULL, n, 0)) AS max_colleagues"
            ),
            F.expr("sum(if(is_group, n * (n - 1D), 0)) AS in_one_group"),
            F.expr("sum(if(is_group, n, 0)) AS n"),
        )
        .selectExpr(
            "event_id",
            "colleague_pairs",
            "pairs_together",
            "if(n > 1, colleague_pairs * in_one_group / (n * (n - 1D)), 0) AS expected_together",
            "max_colleagues",
        )
    )


def score_grouping(
    attendees: DataFrame,
    group_column: str = "host_group",
    spec: FeatureSpec = BADGE_FEATURES,
) -> DataFrame:
    """Compute grouping metrics per event: group size balance, same-group colleague pairs and interest spread.

    ``interest_spread`` is the mean squared distance from each attendee's topic vector to their group's centroid.
    """
    sum_of_squares = F.col("n") * binary_variance("mean")
    event_stats = (
        attendees.filter(F.isnotnull(group_column))
        .withColumn("_interests", spec.topic_vector(attendees))
        .groupBy("event_id", group_column)
        .agg(
            F.count("*").alias("n"),
            mean_vector("_interests", len(spec.topics(attendees))).alias("mean"),
        )
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_groups"),
            F.min("n").alias("smallest_group"),
            F.max("n").alias("largest_group"),
            (F.sum(sum_of_squares) / F.sum("n")).alias("interest_spread"),
        )
    )
    return event_stats.join(
        colleague_mixing(attendees, group_column, spec).select(
            "event_id", "pairs_together"
        ),
        "event_id",
    )
