"""Closed-form spectral clustering of attendees, where two attendees are connected if their companies differ.

The affinity graph is complete multipartite, so the leading eigenvectors of its normalised affinity matrix are
known without building it. The constant eigenvector is followed by all within-company contrasts, with
eigenvalue 0, and then by the contrasts among attendees of the smallest companies.

A cluster's indicator vector lies in the span of the first kind if and only if the cluster contains the same
proportion of every company. Round-robin assignment by company is the closest integer approximation, and fills
as many clusters as the largest company has attendees. Any remaining clusters come from the second kind,
and each contains a single attendee from one of the smallest companies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.operators.features import (
    BADGE_FEATURES,
    COMPANY_FEATURE,
    FeatureSpec,
    count_companies,
)
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.ordered import with_row_index


def with_spectral_labels(
    attendees: DataFrame, spec: FeatureSpec = BADGE_FEATURES
) -> DataFrame:
    """Add the event's ``n_companies``, a ``spectral_label`` in ``[0, n_companies)`` and the scaled company feature.

    Each event is labeled as a whole and uses every label. Colleagues share a label only if they outnumber the labels.
    """
    with_company_size = with_group_aggregates(
        attendees, ["event_id", spec.company_column], F.count("*").alias("_colleagues")
    )
    indexed = with_row_index(
        with_company_size,
        ["event_id"],
        [F.desc("_colleagues"), spec.company, "attendee_id"],
        "_seat",
    )
    row_index = F.col("_seat")
    n_labels = F.col("n_companies")
    n_round_robin_labels = F.least("largest_company_size", n_labels)
    singleton_label = n_labels - (F.col("n_attendees") - row_index)
    label = (
        F.when(singleton_label >= n_round_robin_labels, singleton_label)
        .otherwise(row_index % n_round_robin_labels)
        .cast("int")
    )
    feature = label % (spec.company_labels or n_labels) * float(spec.company_scaling)
    return (
        skew_join(indexed, count_companies(attendees, spec), "event_id")
        .withColumns({"spectral_label": label, COMPANY_FEATURE: feature})
        .drop("_colleagues", "_seat", "n_attendees", "largest_company_size")
    )
