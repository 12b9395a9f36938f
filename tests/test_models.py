"""Tests for the numerical kernels and for data leakage past the prediction cut-off."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablemates.functions.vectors import sparse_vector
from tablemates.models import lloyd, lloyd_blocks
from tablemates.models.attendance import TurnoutModel, bookings_with_outcome
from tablemates.models.grouping import labelled_map
from tablemates.models.kmeans import kmeans_per_group
from tablemates.models.logistic import LogisticModel
from tablemates.models.spectral import with_spectral_labels
from tablemates.models.subspace import SparsePoints, fit_principal_axes
from tablemates.plans import predictions
from tablemates.plans.inputs import read_dated_lines
from tablemates.plans.orders_sql import DATED_LINES, LABELLED_EVENTS
from tablemates.session import MAX_GROUP_ROWS, session_settings
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table
from tests import laws
from tests.awkward_tables import generate_edge_case_tables
from tests.support import Tables, assert_same_rows, make_df, rows, spy_on


def run_kmeans(
    spark, groups: list[np.ndarray], k, weights: list[np.ndarray] | None = None
) -> list[np.ndarray]:
    """Return the k-means labels for each group of vectors. ``k`` may be an expression over the group's ``number``."""
    group_ids = np.repeat(range(len(groups)), [len(group) for group in groups])
    weights = np.concatenate(weights) if weights else np.ones(len(group_ids))
    vectors = [vector for group in groups for vector in group.astype(float).tolist()]
    df = make_df(
        spark,
        row=range(len(group_ids)),
        number=group_ids,
        dense=vectors,
        weight=weights,
    ).repartition(3)
    df = df.withColumn("features", sparse_vector("dense"))
    labels = (
        kmeans_per_group(df, ["number"], k, 888, F.col("weight"))
        .toArrow()
        .sort_by("row")["cluster_no"]
    )
    return [labels.to_numpy()[group_ids == group_id] for group_id in range(len(groups))]


def test_kmeans_assigns_points_to_nearest_centroid_regardless_of_row_order(spark):
    rng = np.random.default_rng(1)
    groups = [
        rng.integers([2, 2, 10], size=(rng.integers(1, 41), 3)) * [1, 1, 0.1]
        for _ in range(140)
    ]
    k = F.col("number") % 7 + 1
    reversed_labels = run_kmeans(spark, [group[::-1] for group in groups], k)
    for group_id, labels in enumerate(run_kmeans(spark, groups, k)):
        assert laws.count_misplaced(groups[group_id], labels, group_id % 7 + 1) == 0
        assert (labels == reversed_labels[group_id][::-1]).all()


@pytest.mark.parametrize(
    "sums_per_row", [0, 200, 10**6], ids=["joined sums", "shared sums", "few reports"]
)
def test_distributed_kmeans_matches_single_task_kmeans(
    spark, monkeypatch, sums_per_row
):
    monkeypatch.setattr(lloyd_blocks, "SUMS_PER_ROW", sums_per_row)
    report_counts = spy_on(
        monkeypatch, lloyd_blocks, "_with_winners", lambda _, reports: len(reports)
    )
    rng = np.random.default_rng(1)
    blobs = (rng.normal(size=(200, 2)) + 4 * rng.integers(2, size=(200, 2))).round(3)
    groups = [
        blobs,
        np.eye(2).repeat(20, 0),
        np.eye(30),
        rng.integers(2, size=(150, 6)),
        np.zeros((15, 2)),
        np.eye(3),
    ]
    weights = [rng.integers(1, 4, len(group)) for group in groups]
    results = []
    for limit in (12, 10**9):
        with session_settings(spark, {MAX_GROUP_ROWS: str(limit)}):
            results.append(run_kmeans(spark, groups, 4, weights))
    for vectors, weight, distributed_labels, single_task_labels in zip(
        groups, weights, *results
    ):
        assert (distributed_labels == single_task_labels).all()
        assert (
            laws.count_misplaced(
                vectors.repeat(weight, 0), distributed_labels.repeat(weight), 4
            )
            == 0
        )
    assert bool(report_counts) == (sums_per_row == 10**6)


@pytest.mark.parametrize("sums_per_row", [0, 10**6], ids=["joined sums", "shared sums"])
def test_converged_restarts_and_groups_stop_iterating(spark, monkeypatch, sums_per_row):
    def count_active(state, *_) -> tuple[int, int]:
        return state.selectExpr(
            "count(DISTINCT group)", f"count(DISTINCT group, slot % {lloyd.RESTARTS})"
        ).first()

    monkeypatch.setattr(lloyd_blocks, "SUMS_PER_ROW", sums_per_row)
    active = spy_on(monkeypatch, lloyd_blocks, "_step", count_active)
    with session_settings(spark, {MAX_GROUP_ROWS: "12"}):
        run_kmeans(spark, [np.arange(40)[:, None], np.eye(2).repeat(20, 0)], 2)
    assert (
        active[0] == (2, 20)
        and active[-1] < (1, 10)
        and active == sorted(active, reverse=True)
    )


@pytest.mark.parametrize("limit", ["12", "1000"])
def test_kmeans_raises_when_not_converged(spark, monkeypatch, limit):
    monkeypatch.setattr(lloyd, "MAX_STEPS", 2)
    with session_settings(spark, {MAX_GROUP_ROWS: limit}), pytest.raises(
        Exception, match="did not settle"
    ):
        run_kmeans(spark, [np.eye(20)], 4)


@pytest.mark.parametrize(
    ("n_points", "size"), [(1, 40), (2, 40), (300, 17), (60, 60), (2000, 1500)]
)
def test_subspace_iteration_finds_principal_axes_for_noise_and_equal_variances(
    n_points, size
):
    noise = np.random.default_rng(0).random((n_points, size)) < 5 / size
    anisotropic_noise = noise * np.append(300.0, np.ones(size - 1))
    for vectors in (
        noise.astype(float),
        anisotropic_noise,
        np.eye(n_points, size),
        np.ones((n_points, size))[:50],
    ):
        points = SparsePoints(
            *vectors.nonzero(), vectors[vectors != 0], np.ones(len(vectors))
        )
        laws.check_principal_components(
            vectors, fit_principal_axes(points, size).place(points)
        )


def test_single_task_and_distributed_pca_handle_1500_topic_columns(spark, tmp_path):
    # Synthetic data: three clusters with 30 topics each, plus a few random topics per attendee. Event 3 has no topics.
    rng = np.random.default_rng(0)
    events = np.repeat([0, 1, 2, 3], [400, 30, 1, 5])
    cluster_mask = rng.integers(3, size=(len(events), 1)) == np.arange(1500) // 30
    multi_hot = (
        rng.random(cluster_mask.shape) < np.where(cluster_mask, 0.6, 0.003)
    ) & (events != 3)[:, None]
    names = dict.fromkeys(["first_name", "last_name", "company"], ["A"] * len(events))
    topics = {
        f"topic_{i}": column.astype(np.int32) for i, column in enumerate(multi_hot.T)
    }
    attendees = pa.table(
        {"attendee_id": range(len(events)), "event_id": events, "host_group": events}
        | names
        | topics
    )
    pq.write_table(attendees, tmp_path / "wide.parquet")
    with session_settings(spark, {MAX_GROUP_ROWS: "150"}):
        projected = labelled_map(
            spark.read.parquet(str(tmp_path / "wide.parquet")), "host_group"
        ).toPandas()
    for _, event in projected.groupby("event_id"):
        laws.check_principal_components(
            multi_hot[event.attendee_id].astype(float), event[["x", "y"]].to_numpy()
        )
    assert len(projected) == len(events)


def test_spectral_normalised_cut_is_no_worse_than_dense_solution(spark):
    rng = np.random.default_rng(1)
    company_sizes = [
        rng.choice([1, 1, 1, 1, 2, 2, 3, 5], rng.integers(5, 20)) for _ in range(60)
    ]
    events = [np.repeat(range(len(sizes)), sizes) for sizes in company_sizes]
    affinities = [
        (companies[:, None] != companies).astype(float) for companies in events
    ]
    embeddings = []
    for affinity, sizes in zip(affinities, company_sizes):
        sqrt_d = np.sqrt(affinity.sum(axis=1))[:, None]
        embeddings.append(
            100
            * np.linalg.eigh(affinity / sqrt_d / sqrt_d.T).eigenvectors[
                :, -len(sizes) :
            ]
            / sqrt_d
        )
    dense = run_kmeans(
        spark,
        embeddings,
        F.lit([len(sizes) for sizes in company_sizes])[F.col("number").cast("int")],
    )

    def normalised_cut(matrix: np.ndarray, labels: np.ndarray) -> float:
        return sum(
            matrix[mask][:, ~mask].sum() / matrix[mask].sum()
            for mask in labels == np.unique(labels)[:, None]
        )

    event_ids = np.repeat(range(len(events)), [len(companies) for companies in events])
    attendees = make_df(
        spark,
        attendee_id=range(len(event_ids)),
        event_id=event_ids,
        company=np.concatenate(events),
    )
    labels = (
        with_spectral_labels(attendees)
        .toArrow()
        .sort_by("attendee_id")["spectral_label"]
        .to_numpy()
    )
    for i, affinity in enumerate(affinities):
        assert (
            normalised_cut(affinity, labels[event_ids == i])
            <= normalised_cut(affinity, dense[i]) + 1e-9
        )


def test_spectral_labels_separate_colleagues_at_small_and_large_events(spark):
    attendees = spark.range(5050).selectExpr(
        "id AS attendee_id",
        "int(id < 50) AS event_id",
        "if(id < 50, id % 10, id % 100) AS company",
    )
    by_event = with_spectral_labels(attendees).groupBy("event_id")
    counts = by_event.agg(
        F.count_distinct("spectral_label"),
        F.count_distinct("company", "spectral_label"),
    )
    assert rows(counts) == [(0, 100, 5000), (1, 10, 50)]


def test_single_class_model_predicts_smoothed_base_rate(spark):
    train_df = make_df(spark, x=[1.0, None], label=[1, 1])
    model = LogisticModel.fit(train_df, ["x"], "label")
    assert LogisticModel.from_table(model.to_table(spark)) == model
    assert rows(train_df.select(model.probability())) == [(pytest.approx(0.75),)] * 2


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Return the edge-case tables with rows reversed and post-cut-off reviews, sign-ins and responses changed."""
    tables = generate_edge_case_tables(seed=1)
    future_ids = {
        event["event_id"]
        for event in tables["event_calendar"]
        if (event["event_date"] or "") >= "2023"
    }
    tables["guest_rows"] = [
        guest | {"list_kind": "webcast"} if guest["event_id"] in future_ids else guest
        for guest in tables["guest_rows"]
    ]
    for review in tables["match_reviews"]:
        review["same_person"] ^= review["reviewed_at"] >= datetime(2022, 1, 1)
    for response in tables["survey_responses"]:
        if "/2023 " in (response["submitted"] or ""):
            response["topics"] = "Something else"
    return Tables.write(
        tmp_path_factory.mktemp("other_future"),
        **{name: t[::-1] for name, t in tables.items()},
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predictions.guest_match_model, "same_person"),
        (predictions.no_show_model, "came"),
        (predictions.topic_interest_model, "actual"),
    ],
)
def test_predictions_are_independent_of_future_outcomes_and_row_order(
    spark, awkward, other_future, job, outcome
):
    baseline, perturbed = (
        job(spark, tables.path).toArrow() for tables in (awkward, other_future)
    )
    assert rows(baseline) != rows(perturbed)
    assert rows(baseline.drop_columns(outcome)) == rows(perturbed.drop_columns(outcome))


def test_saved_turnout_model_reproduces_scores(spark, awkward, tmp_path):
    scored = predictions.no_show_model(spark, awkward.path, tmp_path)
    output = OutputFolder(spark, tmp_path)
    model = TurnoutModel(
        LogisticModel.from_table(output.read("model")), output.read("history")
    )
    guests = read_table(spark, awkward.path, "guest_rows")
    bookings = bookings_with_outcome(
        read_dated_lines(spark, awkward.path), guests
    ).where("year(event_day) >= 2023")
    assert rows(model.score(bookings).select(scored.columns)) == rows(scored)


def test_saved_match_model_generates_suggestions(spark, small, tmp_path):
    predictions.guest_match_model(spark, small.path, tmp_path)
    laws.guest_match_suggestions(
        predictions.guest_match_suggestions(spark, small.path, tmp_path).toArrow(),
        small,
    )


def test_invitations_select_top_scoring_buyers(spark, small):
    brute_force_sql = f"""
        SELECT e.event_id, sum(round(0.5 ** ((DATE '2023-01-01' - p.event_day) / 730), 9) * (0.001 + if(
                   p.chapter IS NOT DISTINCT FROM e.chapter, if(p.event_name = e.event_name, 1.5, 1), 0))) AS score
        FROM ({LABELLED_EVENTS}) e,
             (SELECT DISTINCT buyer, event_id, event_day, chapter, event_name FROM ({DATED_LINES})) p
        WHERE e.event_day >= '2023-01-01' AND p.event_day < '2023-01-01' AND buyer != 'boxoffice@desk.example'
        GROUP BY e.event_id, buyer
        QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY score DESC) <= 20"""
    invitations = (
        predictions.event_invitations(spark, small.path)
        .select("event_id", "score")
        .toArrow()
    )
    assert len(invitations) > 0
    assert_same_rows(invitations, small.sql(brute_force_sql))
