"""Predict buyers' topic interests and event affinity from their booking history.

Scores are summed as decimals so that results do not depend on task completion order.
"""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_date
from tablemates.models.logistic import logit, sigmoid
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.scaling.ranking import top_n_per_group

# Pseudo-count of buyers used to smooth each word's topic rate toward the prior.
WORD_SMOOTHING = 50
HALF_LIFE_DAYS = 730
# Additive weights of a past booking for an upcoming event: any booking, same chapter, same chapter and event name.
AFFINITY_LEVELS = (((), 0.001), (("chapter",), 1.0), (("chapter", "event_name"), 0.5))


def predict_interests(
    dated_lines: DataFrame, profiles: DataFrame, n_topics: int = 10
) -> DataFrame:
    """Predict a ``probabilities`` map over the most common profile topics for each ``buyer`` without a profile.

    Uses naive Bayes on the words in event names. Each word shifts a topic's log-odds by the difference between
    profiled buyers of events with that word and all profiles. The shifts are then averaged over each buyer's
    events. ``profiles`` must have ``email_address`` and ``interests`` columns.
    """
    profiles = profiles.selectExpr("email_address AS buyer", "interests")
    topic_counts = (
        profiles.select(F.explode("interests").alias("topic")).groupBy("topic").count()
    )
    top_topics = (
        topic_counts.orderBy(F.desc("count"), "topic").limit(n_topics).collect()
    )
    n_profiles = profiles.count()
    topics = (
        F.lit([topic for topic, _ in top_topics]).cast("array<string>").alias("topic")
    )
    priors = (
        F.lit([(count + 1) / (n_profiles + 2) for _, count in top_topics])
        .cast("array<double>")
        .alias("prior")
    )

    bookings = dated_lines.select("buyer", "event_name").dropna().distinct()
    enriched_bookings = materialize(skew_join(bookings, profiles, "buyer", "left"))
    name_log_odds = _event_name_log_odds(
        enriched_bookings.select(
            "*", F.posexplode(F.arrays_zip(topics, priors)).alias("place", "target")
        )
    )
    mean_evidence = F.array(
        *(F.expr(f"avg(evidence[{i}])") for i in range(len(top_topics)))
    )
    probabilities = F.zip_with(
        priors, mean_evidence, lambda prior, evidence: sigmoid(logit(prior) + evidence)
    )
    return (
        skew_join(
            enriched_bookings.filter("interests IS NULL"), name_log_odds, "event_name"
        )
        .groupBy("buyer")
        .agg(F.map_from_arrays(topics, probabilities).alias("probabilities"))
    )


def rank_invitees(
    dated_lines: DataFrame,
    events: DataFrame,
    since: str | datetime.date,
    top_n: int = 20,
    excluded_buyers: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_n`` past buyers by ``score`` for each event on or after ``since``.

    The score sums a buyer's earlier bookings with exponential time decay, weighted by similarity to the
    event (``AFFINITY_LEVELS``). Scores are cumulative across levels, so the top buyers must be among the
    top buyers at one of the event's three levels. This avoids a cross join of events and buyers.
    """
    since = parse_date(since)
    recency_weight = F.pow(
        0.5, F.datediff(F.lit(since), "event_day") / HALF_LIFE_DAYS
    ).cast("decimal(10, 9)")
    past_bookings = materialize(
        dated_lines.filter(
            (F.col("event_day") < since)
            & F.isnotnull("buyer")
            & ~F.col("buyer").isin(*excluded_buyers)
        )
        .select(
            "buyer",
            "event_id",
            "chapter",
            "event_name",
            recency_weight.alias("freshness"),
        )
        .distinct()
    )
    upcoming_events = events.filter(F.col("event_day") >= since).select(
        "event_id", "chapter", "event_name"
    )
    sort_order = [F.desc("score"), "buyer"]

    candidates = []
    parent_scores = None
    parent_keys = []
    for level_keys, weight in AFFINITY_LEVELS:
        scores = past_bookings.groupBy("buyer", *level_keys).agg(
            (F.sum("freshness").cast("double") * weight).alias("score")
        )
        if level_keys:
            scores = skew_join(
                scores, parent_scores.withColumnRenamed("score", "wider"), parent_keys
            )
            scores = scores.withColumn("score", F.expr("score + wider")).drop("wider")
            top_buyers = skew_join(
                upcoming_events,
                top_n_per_group(scores, level_keys, sort_order, top_n),
                level_keys,
            )
        else:
            global_top = (
                scores.orderBy(*sort_order)
                .limit(top_n)
                .agg(F.collect_list(F.struct("buyer", "score")))
            )
            top_buyers = upcoming_events.withColumn(
                "leaders", global_top.scalar()
            ).select("event_id", F.inline("leaders"))
        candidates.append(top_buyers.select("event_id", "buyer", "score"))
        parent_scores = scores
        parent_keys = ["buyer", *level_keys]

    scored = (
        reduce(DataFrame.union, candidates)
        .groupBy("event_id", "buyer")
        .agg(F.max("score").alias("score"))
    )
    return top_n_per_group(scored, ["event_id"], sort_order, top_n).select(
        "event_id", "rank_no", "buyer", "score"
    )


def _event_name_log_odds(bookings: DataFrame) -> DataFrame:
    """Sum the log-odds contributions of each event name's words per ``target`` topic, ordered by ``place``."""
    counts = bookings.groupBy("event_name", "place", "target.prior").agg(
        F.count("interests").alias("n"),
        F.expr("count_if(array_contains(interests, target.topic)) AS n_interested"),
    )
    name_words = F.array_distinct(
        F.regexp_extract_all(F.lower("event_name"), F.lit(r"(\p{L}+)"))
    )
    words = materialize(counts).withColumn("word", F.explode_outer(name_words))
    prior = F.col("prior")
    smoothed_rate = (F.sum("n_interested") + WORD_SMOOTHING * prior) / (
        F.sum("n") + WORD_SMOOTHING
    )
    log_odds_ratio = logit(smoothed_rate) - logit(prior)
    # Most words are uninformative, so soft-threshold each log-odds ratio by its standard error.
    std_error = 1 / F.sqrt((F.sum("n") + WORD_SMOOTHING) * prior * (1 - prior))
    evidence = F.signum(log_odds_ratio) * F.greatest(
        F.abs(log_odds_ratio) - std_error, F.lit(0)
    )
    word_evidence = words.groupBy("word", "place", "prior").agg(
        evidence.cast("decimal(12, 8)").alias("evidence")
    )
    return (
        skew_join(words, word_evidence.drop("prior"), ["word", "place"])
        .groupBy("event_name", "place")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("event_name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, evidence))).evidence AS evidence"
            )
        )
    )
