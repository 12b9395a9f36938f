"""Tests for grouping and prediction quality, evaluated on the large tables and on held-out rows."""

import math

import pytest

from tablemates.operators.audience import estimate_top_companies
from tablemates.plans import audience, groups, identity, network, orders, predictions
from tablemates.plans.orders_sql import DATED_LINES
from tests import laws
from tests.support import area_under_roc, rows


def test_event_clusters_meet_explained_variance_threshold(spark, large):
    result = groups.discussion_groups(spark, large.path).toArrow()
    laws.discussion_groups(result, large)
    events = list(laws.events_with_vectors(result, large))
    inertia = sum(
        laws.sum_squared_distances(vectors, event.cluster_no)
        for event, vectors in events
    )
    assert (
        inertia / sum(laws.sum_squared_distances(vectors) for _, vectors in events)
        <= 0.62
    )


def test_chapter_groups_meet_explained_variance_threshold(spark, large):
    result = groups.own_column_groups(spark, large.path).toArrow()
    laws.own_column_groups(result, large)
    chapters = list(laws.chapters_with_vectors(result, large))
    inertia = sum(
        laws.sum_squared_distances(vectors, chapter.group_no)
        for chapter, vectors in chapters
    )
    assert (
        inertia / sum(laws.sum_squared_distances(vectors) for _, vectors in chapters)
        <= 0.65
    )


def test_person_directory_agrees_with_held_out_match_reviews(spark, large):
    result = identity.person_directory(spark, large.path).toArrow()
    laws.person_directory(result, large)
    person_ids = {
        (kind, record): person_id for kind, record, person_id, *_ in rows(result)
    }
    reviews = large.pandas("FROM match_reviews WHERE reviewed_at >= '2022-01-01'")
    pairs = zip(reviews.guest_id.astype(str), reviews.member_id)
    linked = reviews.assign(
        linked=[
            person_ids.get(("guest", g), 0) == person_ids.get(("member", m))
            for g, m in pairs
        ]
    )
    false_positive_rate, recall = linked.groupby("same_person").linked.mean()
    names = large.pandas(
        """SELECT 'guest' AS kind, guest_id::VARCHAR AS record, lower(last_name) AS name
           FROM guest_rows WHERE name != ''
           UNION ALL SELECT 'member', id, lower(merge_fields['LNAME']) AS name FROM list_members WHERE name != ''"""
    )
    grouped = names.assign(
        person=[person_ids[key] for key in zip(names.kind, names.record)]
    ).groupby(["person", "name"])
    purity = grouped.size().groupby("person").max().sum() / len(names)
    assert recall >= 0.82 and false_positive_rate <= 0.03 and purity >= 0.9


def test_balanced_groups_outperform_random_assignment(spark, large):
    result = groups.balanced_groups(spark, large.path).toArrow()
    laws.balanced_groups(result, large)
    cost = random_baseline = 0
    for event, vectors in laws.events_with_vectors(result, large):
        n = len(event)
        cost += laws.sum_squared_distances(vectors[:, :-1], event.group_no)
        random_baseline += (
            laws.sum_squared_distances(vectors[:, :-1])
            * (n - math.ceil(n / 8))
            / max(n - 1, 1)
        )
    assert cost / random_baseline <= 0.85


def test_colleagues_share_spectral_labels_less_often_than_chance(spark, large):
    result = groups.company_spectral_labels(spark, large.path).toArrow()
    laws.company_spectral_labels(result, large)
    labelled = result.to_pandas()

    def count_pairs(*keys):
        sizes = labelled.groupby(["event_id", *keys], dropna=False).size()
        return (sizes * (sizes - 1) / 2).groupby("event_id").sum()

    random_baseline = (
        count_pairs("company") * count_pairs("spectral_label") / count_pairs()
    ).sum()
    assert count_pairs("company", "spectral_label").sum() / random_baseline <= 0.75


def test_contact_circles_are_cohesive_and_bounded_in_size(spark, large):
    result = network.contact_circles(spark, large.path).toArrow()
    laws.contact_circles(result, large)
    regulars = result.to_pandas()
    assert (regulars.inside_share > 0.5).mean() >= 0.85
    assert regulars.circle_size.max() / len(regulars) <= 0.15


def test_interest_segments_meet_explained_variance_threshold(spark, large):
    result = predictions.interest_segments(spark, large.path).toArrow()
    laws.interest_segments(result, large)
    people, vectors = laws.people_with_vectors(result, large)
    assert people.squared_distance.sum() / laws.sum_squared_distances(vectors) <= 0.75


def test_match_model_auc_on_held_out_reviews(spark, large):
    scored = predictions.guest_match_model(spark, large.path).toArrow().to_pandas()
    assert area_under_roc(scored.same_person, scored.match_probability) >= 0.85


def test_no_show_model_auc_on_held_out_bookings(spark, large):
    scored = predictions.no_show_model(spark, large.path).toArrow().to_pandas()
    assert area_under_roc(scored.came, scored.show_probability) >= 0.6


def test_interest_model_auc_on_held_out_responses(spark, large):
    scored = (
        predictions.topic_interest_model(spark, large.path)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    auc_scores = [
        area_under_roc(topic.actual, topic.interest_probability)
        for _, topic in scored.groupby("topic")
    ]
    assert len(auc_scores) == 10 and sum(auc_scores) / 10 >= 0.55


def test_invitations_meet_lift_threshold(spark, large):
    invited = set(
        rows(
            predictions.event_invitations(spark, large.path).select("event_id", "buyer")
        )
    )
    booked = large.rows(f"""SELECT DISTINCT event_id, buyer FROM ({DATED_LINES})
            WHERE event_day >= '2023-01-01' AND buyer IN ({laws.PAST_BUYERS})""")
    random_baseline = len(booked) * 20 / len(large.rows(laws.PAST_BUYERS))
    assert len(invited.intersection(booked)) / random_baseline >= 5


@pytest.mark.parametrize("name", ["approx_audience_reach", "approx_top_companies"])
def test_sketches_stay_within_error_bounds(spark, large, name):
    getattr(laws, name)(getattr(audience, name)(spark, large.path).toArrow(), large)


def test_lead_time_quantiles_stay_within_error_bounds(spark, large):
    laws.approx_booking_lead(
        orders.approx_booking_lead(spark, large.path).toArrow(), large
    )


def test_finds_frequent_companies_when_cardinality_exceeds_sketch_capacity(spark):
    company = "CASE WHEN id % 200 = 0 THEN 'enough' WHEN id % 260 = 1 THEN 'too few' ELSE string(id) END AS company"
    actual = rows(estimate_top_companies(spark.range(400_000).selectExpr(company)))
    assert actual == [("enough", pytest.approx(2000, abs=400), 400_000)]
