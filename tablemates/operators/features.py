"""Attendee feature engineering: topic flags and per-event company encodings.

Attendee tables have an ``event_id`` and an ``attendee_id`` that is unique within the event.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import get_exact_names, quoted
from tablemates.functions.topics import TOPIC_PREFIX, UNIVERSAL_TOPIC
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.scaling.ordered import group_sizes, with_row_index
from tablemates.scaling.tasks import pairs_in_tiles

COMPANY_FEATURE = "company_dissimilarity"


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for the attendee feature columns and the weight of the company feature.

    A topic is any column whose name contains ``topic_prefix`` and is not ignored. A higher
    ``company_scaling`` pushes colleagues into different groups at the cost of shared interests. The
    default has only a small effect; ``balance_groups`` guarantees a spread. The feature's cardinality
    is capped by the event's company count; at very large events, a small ``company_labels`` keeps it
    from outweighing the topics.
    """

    topic_prefix: str = "topic_"
    ignored_topics: Sequence[str] | None = ("topic_online_risk",)
    company_column: str = "company"
    company_scaling: float = 0.1
    company_labels: int | None = None

    def __post_init__(self):
        if self.company_labels is not None and self.company_labels < 1:
            raise ValueError("company_labels must be at least 1")

    @property
    def company(self) -> Column:
        """The company column."""
        return F.col(quoted(self.company_column))

    def topics(self, attendees: DataFrame) -> list[str]:
        """Return the topic column names in schema order."""
        return [
            column
            for column, name in self._kept(attendees).items()
            if self.topic_prefix in name
        ]

    def without_ignored(self, attendees: DataFrame) -> DataFrame:
        """Drop any ignored topic columns. Matching is case-sensitive."""
        return attendees.selectExpr(*map(quoted, self._kept(attendees)))

    def topic_flags(self, attendees: DataFrame) -> dict[str, Column]:
        """Map each topic to an expression that is 1 if its value is 1, and 0 otherwise."""
        return {
            topic: F.expr(_topic_flag_sql(topic)) for topic in self.topics(attendees)
        }

    def topic_vector(self, attendees: DataFrame) -> Column:
        """Return the topic flags as an array of doubles."""
        return F.expr(
            f"CAST(array({', '.join(map(_topic_flag_sql, self.topics(attendees)))}) AS array<double>)"
        )

    def _kept(self, attendees: DataFrame) -> dict[str, str]:
        """Map each non-ignored column to its exact name."""
        name_pairs = zip(attendees.columns, get_exact_names(attendees))
        return {
            column: name
            for column, name in name_pairs
            if name not in (self.ignored_topics or ())
        }


def _topic_flag_sql(topic: str) -> str:
    return f"int({quoted(topic)} <=> 1)"


BADGE_FEATURES = FeatureSpec()
SURVEY_FEATURES = FeatureSpec(
    TOPIC_PREFIX, (TOPIC_PREFIX + UNIVERSAL_TOPIC,), "Company"
)


def count_companies(
    attendees: DataFrame, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Return the attendee count, exact distinct company count and largest company size per event.

    Null counts as one company.
    """
    return (
        attendees.groupBy("event_id", spec.company)
        .count()
        .groupBy("event_id")
        .agg(
            F.sum("count").alias("n_attendees"),
            F.count("*").alias("n_companies"),
            F.max("count").alias("largest_company_size"),
        )
    )


def with_company_spread(
    attendees: DataFrame, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Add ``company_dissimilarity``, a small value that differs between colleagues.

    It is the attendee's row index within their event and company, ordered by id, modulo the label
    count and multiplied by ``company_scaling``.
    """
    company_keys = ["event_id", spec.company_column]
    company_sizes = materialize(group_sizes(attendees, company_keys))
    indexed = with_row_index(
        attendees, company_keys, ["attendee_id"], "_turn", company_sizes
    )
    if spec.company_labels is None:
        label_counts = company_sizes.groupBy("event_id").agg(
            F.count("*").alias("_labels")
        )
        indexed = skew_join(indexed, label_counts, "event_id")
    else:
        indexed = indexed.withColumn("_labels", F.lit(spec.company_labels))
    feature = F.expr("_turn % _labels") * float(spec.company_scaling)
    return indexed.withColumn(COMPANY_FEATURE, feature).drop("_turn", "_labels")


def prepare_features(
    attendees: DataFrame, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Drop ignored topics, convert the remaining topics to 0/1 flags and add the company feature."""
    return with_company_spread(
        spec.without_ignored(attendees).withColumns(spec.topic_flags(attendees)), spec
    )


def feature_vector(attendees: DataFrame, spec: FeatureSpec = BADGE_FEATURES) -> Column:
    """Build the vector for grouping and mapping: topic flags, then the company feature, with no further scaling."""
    return F.concat(spec.topic_vector(attendees), F.array(COMPANY_FEATURE))


def with_company_one_hot(
    attendees: DataFrame, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Add the company as a sparse one-hot vector over the event's companies in code point order.

    The vector has length ``vector_size`` and a 1 at ``hot_index``, which is null for a null company.
    """
    join_keys = ["event_id", spec.company_column]
    vocabulary = attendees.select("event_id", spec.company).dropna().distinct()
    company_index = with_row_index(
        vocabulary, ["event_id"], [spec.company], "hot_index"
    )
    vector_sizes = vocabulary.groupBy("event_id").agg(F.count("*").alias("vector_size"))
    encoded = skew_join(
        skew_join(attendees, vector_sizes, "event_id", "left"),
        company_index,
        join_keys,
        "left",
    )
    return encoded.withColumns(
        {
            "vector_size": F.expr("int(coalesce(vector_size, 0))"),
            "hot_index": F.expr("int(hot_index)"),
        }
    )


def compute_room_distances(
    attendees: DataFrame, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Compute each room's company distance matrix in long format: 0 between colleagues, 1 otherwise.

    The result has one row per pair of attendees in a room, so it is meant for export and has no
    downstream jobs. Oversized rooms are split into tiles that are computed by separate tasks.
    """
    room_keys = ["event_id", "room_id"]
    assigned = attendees.filter("room_id IS NOT NULL").select(
        *room_keys, "attendee_id", spec.company.alias("company")
    )
    return pairs_in_tiles(assigned, room_keys, "attendee_id").selectExpr(
        *room_keys,
        "a.attendee_id AS id_a",
        "b.attendee_id AS id_b",
        "int(NOT a.company <=> b.company) AS distance",
    )
