"""Per-attendee recommendations: the nearest group for unassigned attendees, and similar attendees to meet."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import null_if_empty
from tablemates.functions.vectors import mean_vector, squared_distance
from tablemates.operators.features import BADGE_FEATURES, FeatureSpec
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import materialize
from tablemates.scaling.ranking import top_n_per_group
from tablemates.scaling.tasks import (
    factorize_column,
    group_for_arrow,
    salted_join,
    with_tiles,
)
from tablemates.session import max_group_rows

TIE_TOLERANCE = 1e-9
_GROUPS_PER_TASK = 256
_PATTERNS_PER_STEP = 128


def suggest_groups(
    attendees: DataFrame,
    group_col: str = "host_group",
    spec: FeatureSpec = BADGE_FEATURES,
) -> DataFrame:
    """For each unassigned attendee, suggest the group at their event with the nearest interest centroid.

    Ties within ``TIE_TOLERANCE`` go to the lowest group number. Distances are computed once per
    distinct interest vector, regardless of how many attendees share it.
    """
    features = attendees.select(
        "attendee_id",
        "event_id",
        F.col(group_col).alias("suggested_group"),
        null_if_empty(spec.company).alias("firm"),
        spec.topic_vector(attendees).alias("interests"),
    )
    assigned = features.filter("suggested_group IS NOT NULL")
    unassigned = features.filter("suggested_group IS NULL").drop("suggested_group")
    centroid = mean_vector("interests", len(spec.topics(attendees))).alias("centre")
    centroids = assigned.groupBy("event_id", "suggested_group").agg(centroid)
    query_keys = ["event_id", "interests"]
    distances = materialize(
        salted_join(
            centroids,
            unassigned.select(*query_keys).distinct(),
            ["event_id"],
            "suggested_group",
            _GROUPS_PER_TASK,
        )
        .groupBy(
            *query_keys,
            squared_distance("interests", "centre").alias("squared_distance")
        )
        .agg(F.min("suggested_group").alias("suggested_group"))
    )
    nearest = (
        with_group_aggregates(
            distances, query_keys, F.min("squared_distance").alias("least")
        )
        .filter(F.col("squared_distance") <= F.col("least") + TIE_TOLERANCE)
        .groupBy(*query_keys)
        .agg(F.min("suggested_group"), F.min_by("squared_distance", "suggested_group"))
        .toDF(*query_keys, "suggested_group", "squared_distance")
    )
    colleague_keys = ["event_id", "suggested_group", "firm"]
    colleague_counts = (
        assigned.filter("firm IS NOT NULL").groupBy(*colleague_keys).count()
    )
    return skew_join(
        skew_join(unassigned, nearest, query_keys),
        colleague_counts,
        colleague_keys,
        "left",
    ).selectExpr(
        "attendee_id",
        "event_id",
        "suggested_group",
        "squared_distance",
        "coalesce(count, 0) AS n_colleagues",
    )


def find_similar_attendees(
    attendees: DataFrame, top_n: int = 3, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Return each attendee's ``top_n`` non-colleagues at the same event, ranked by Jaccard similarity of interests.

    The result is exact without an all-pairs join. Attendees with identical interests are pruned to
    ``top_n`` representatives per company and ``2 * top_n`` overall, which preserves the best ``top_n``
    after excluding any one company or attendee. The same limits produce a shortlist of representatives
    for each distinct interest pattern, and each attendee's matches come from their pattern's shortlist.
    """
    features = attendees.select(
        "attendee_id",
        "event_id",
        # Give attendees without a company a unique placeholder so they are never treated as colleagues.
        F.coalesce(
            F.concat(F.lit("c"), null_if_empty(spec.company)),
            F.expr("'a' || attendee_id"),
        ).alias("firm"),
        F.concat_ws("", *spec.topic_flags(attendees).values()).alias("pattern"),
    ).filter("contains(pattern, '1')")
    pattern_keys = ["event_id", "pattern"]
    top_per_company = top_n_per_group(
        features, [*pattern_keys, "firm"], ["attendee_id"], top_n
    )
    representatives = top_n_per_group(
        top_per_company, pattern_keys, ["attendee_id"], 2 * top_n
    ).drop("rank_no")
    tiled = with_tiles(
        representatives, ["event_id"], "pattern", max_group_rows(attendees.sparkSession)
    )

    def build_tile_shortlists(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("attendee_id")
        digits = np.frombuffer(
            "".join(tile["pattern"].to_pylist()).encode(), np.uint8
        ).reshape(len(tile), -1)
        query_idx, match_idx, scores = _select_top_candidates(
            digits == ord("1"), factorize_column(tile, "firm"), top_n
        )
        queries = tile.take(query_idx)
        matches = tile.take(match_idx)
        columns = [
            queries["event_id"],
            queries["pattern"],
            matches["attendee_id"],
            matches["firm"],
            pa.array(scores),
        ]
        return pa.table(columns, schema.names)

    schema = features.selectExpr(
        *pattern_keys,
        "attendee_id AS match_id",
        "firm AS match_firm",
        "0D AS similarity"
    ).schema
    shortlists = (
        group_for_arrow(tiled, ["event_id", "tile"])
        .applyInArrow(build_tile_shortlists, schema)
        .distinct()
    )
    candidates = skew_join(features, shortlists, pattern_keys).filter(
        "firm != match_firm"
    )
    top_matches = top_n_per_group(
        candidates,
        ["event_id", "attendee_id"],
        [F.desc("similarity"), "match_id"],
        top_n,
    )
    return top_matches.select(
        "attendee_id", "rank_no", "event_id", "match_id", "similarity"
    )


def _select_top_candidates(
    interests: np.ndarray, company_codes: np.ndarray, top_n: int
) -> tuple[np.ndarray, ...]:
    """Select the ``2 * top_n`` most similar rows for one query row per pattern, at most ``top_n`` per company."""
    query_idx = np.unique(interests, axis=0, return_index=True)[1]
    interests = interests.astype(float)
    set_sizes = interests.sum(axis=1)
    results = []
    for batch in np.array_split(query_idx, -(-len(query_idx) // _PATTERNS_PER_STEP)):
        intersection_sizes = interests[batch] @ interests.T
        similarity = intersection_sizes / (
            set_sizes[batch, None] + set_sizes - intersection_sizes
        )
        rows = np.arange(len(batch))
        company_counts = np.zeros((len(batch), company_codes.max() + 1), int)
        for _ in range(2 * top_n):
            match_idx = similarity.argmax(axis=1)
            best_scores = similarity[rows, match_idx]
            results.append(
                (
                    batch[best_scores > 0],
                    match_idx[best_scores > 0],
                    best_scores[best_scores > 0],
                )
            )
            similarity[rows, match_idx] = 0
            company_counts[rows, company_codes[match_idx]] += 1
            capped_rows = rows[company_counts[rows, company_codes[match_idx]] == top_n]
            similarity[capped_rows] *= (
                company_codes != company_codes[match_idx[capped_rows], None]
            )
    return tuple(np.concatenate(column) for column in zip(*results))
