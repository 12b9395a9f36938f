"""Tests for feature engineering, group splitting and reports on synthetic events."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemates.models import balancing, circle_moves, swaps
from tablemates.models.balancing import balance_groups
from tablemates.models.circles import find_circles
from tablemates.models.grouping import form_groups
from tablemates.models.swaps import swap_until_converged
from tablemates.operators import network
from tablemates.operators.features import (
    SURVEY_FEATURES,
    FeatureSpec,
    compute_room_distances,
    with_company_spread,
)
from tablemates.operators.groups import colleague_mixing, topic_shares
from tablemates.operators.network import rank_connectors, find_repeated_meetings
from tablemates.operators.splitting import halve_groups, halve_until_fit
from tablemates.plans.network_sql import CONNECTOR_RANK
from tablemates.scaling.lineage import Scratch
from tablemates.scaling.tasks import pairs_in_tiles
from tablemates.session import MAX_GROUP_ROWS, session_settings
from tablemates.sources.tables import read_table
from tests import laws
from tests.support import Tables, assert_same_rows, make_df, rows, spy_on


def make_event_attendees(spark, **columns):
    size = len(next(iter(columns.values())))
    return make_df(spark, attendee_id=list(range(size)), event_id=[1] * size, **columns)


def test_company_spread_labels_colleagues_round_robin(spark):
    attendees = make_event_attendees(spark, company=["A", "A", "A", "B", None, None])
    assert [row[-1] for row in rows(with_company_spread(attendees))] == [
        0,
        0.1,
        0.2,
        0,
        0,
        0.1,
    ]
    with_two_labels = with_company_spread(attendees, FeatureSpec(company_labels=2))
    assert [row[-1] for row in rows(with_two_labels)] == [0, 0.1, 0, 0, 0, 0.1]


@pytest.mark.parametrize(
    ("ignored", "expected"), [(None, 2), ([], 2), (["t: absent"], 2), (["t: a.b"], 1)]
)
def test_ignore_list_can_be_empty_or_contain_missing_topics(spark, ignored, expected):
    attendees = make_event_attendees(spark, **{"t: a.b": [1], "old t: c": [0]})
    assert len(FeatureSpec("t: ", ignored).topics(attendees)) == expected


@pytest.mark.parametrize(
    ("sizes", "listed", "expected"),
    [
        ({1: 5, 2: 4, 3: 3}, [1], {1: 3, 2: 2, 3: 4, 4: 3}),
        ({1: 1, 2: 2}, [1], {1: 1, 3: 2}),
        ({1: 5, 2: 4, 3: 3}, [3, 1, 3], {1: 3, 2: 2, 3: 4, 4: 1, 5: 2}),
        ({1: 5, 2: 4}, [], {1: 5, 2: 4}),
    ],
)
def test_halving_renumbers_subsequent_groups(spark, sizes, listed, expected):
    halved = halve_groups(
        make_event_attendees(spark, host_group=list(Counter(sizes).elements())), listed
    )
    assert Counter(row[-1] for row in rows(halved)) == expected


def test_halving_is_random_but_deterministic_per_seed(spark):
    attendees = make_event_attendees(spark, host_group=[1] * 1000)
    halved = rows(halve_groups(attendees, [1]))
    assert halved == rows(
        halve_groups(attendees.orderBy(F.desc("attendee_id")).repartition(3), [1])
    )
    assert halved != rows(halve_groups(attendees, [1], seed=1))
    assert abs(np.corrcoef(range(1000), [row[-1] for row in halved])[0, 1]) < 0.1


@pytest.mark.parametrize("max_size", [1, 3, 8])
def test_repeated_halving_matches_recursive_reference(spark, max_size):
    def split_sizes(n):
        return (
            [n]
            if n <= max_size
            else split_sizes(n - round(n / 2)) + split_sizes(round(n / 2))
        )

    attendees = make_event_attendees(
        spark, host_group=[n for n in range(1, 71) for _ in range(n)]
    )
    sizes = Counter(
        rows(halve_until_fit(attendees, max_size).select("final_group", "group_size"))
    )
    expected = enumerate((size for n in range(1, 71) for size in split_sizes(n)), 1)
    assert sizes == {(group_no, size): size for group_no, size in expected}


def test_topic_share_peaks_include_ties(spark):
    attendees = make_event_attendees(
        spark, host_group=[1, 1, 2, 2], topic_a=[1, 1, 0, 1], topic_b=[0, 1, 1, 0]
    )
    assert [row[1:] for row in rows(topic_shares(attendees))] == [
        (1, "topic_a", 2, 100, True, True),
        (1, "topic_b", 2, 50, False, True),
        (2, "topic_a", 2, 50, True, False),
        (2, "topic_b", 2, 50, True, True),
    ]


@pytest.mark.parametrize("spectral", [False, True])
def test_form_groups_recovers_known_clusters(spark, spectral):
    topics = {
        f"Topic: No. {topic}": [int(i % 3 == topic) for i in range(30)]
        for topic in range(3)
    }
    attendees = make_event_attendees(
        spark,
        Company=list("ABCDE") * 6,
        **topics,
        **{"Topic: Online risk": [0, 1] * 15},
    )
    grouped = form_groups(attendees, [1], k=3, spec=SURVEY_FEATURES, spectral=spectral)
    assert grouped.columns == [
        *attendees.columns[:-1],
        "company_dissimilarity",
        "cluster_no",
        "group_no",
    ]
    actual = rows(grouped)
    assert len({(row[0] % 3, row[-2]) for row in actual}) == 3
    assert Counter(row[-1] for row in actual) == {1: 5, 2: 5, 3: 10, 4: 10}


def test_clustering_preserves_extra_columns_of_any_type(spark):
    attendees = make_event_attendees(
        spark, company=["A", "B"], topic_a=[0, 1]
    ).selectExpr(
        "*",
        "map('k', company) AS m",
        "TIMESTAMP '2021-03-14 09:30:00Z' AS t",
        "array(1.5, NULL) AS a",
        "(1, '') AS s",
    )
    assert rows(form_groups(attendees).select(attendees.columns)) == rows(attendees)


def test_higher_company_scaling_separates_more_colleagues(spark):
    topics = {
        f"topic_{topic}": [int(i % 8 == topic) for i in range(40)] for topic in range(8)
    }
    attendees = make_event_attendees(spark, company=list("ABCDEFGH") * 5, **topics)

    def count_pairs_together(scaling):
        clustered = form_groups(attendees, spec=FeatureSpec(company_scaling=scaling))
        return colleague_mixing(clustered, "cluster_no").first().pairs_together

    assert count_pairs_together(0) == 80 and count_pairs_together(2) < 20


def test_oversized_room_yields_each_pair_once(spark):
    pairs = compute_room_distances(
        make_event_attendees(spark, room_id=[1] * 1001, company=["A"] * 1000 + [None])
    )
    totals = pairs.selectExpr("count(*)", "count(DISTINCT id_a, id_b)", "sum(distance)")
    assert rows(totals) == [(500_500, 500_500, 1000)]


def test_skewed_room_and_email_keys_avoid_pair_explosion(spark):
    # Synthetic data: 30,000 people share one room, each is also in a room of two, and "desk" is in every room.
    size = 30_000
    visits = spark.range(size).selectExpr(
        "id", "explode(array(-1, id div 2)) AS event_id", "1L AS room_id"
    )
    attendees = visits.selectExpr(
        "*",
        "explode(array(string(id), 'desk')) AS email_address",
        "string(id) AS company",
    )
    pairs = (
        find_repeated_meetings(attendees).groupBy("n_events", "n_as_colleagues").count()
    )
    assert rows(pairs) == [(2, 0, size // 2), (2, 2, size)]
    ranked = rank_connectors(attendees, iterations=1).selectExpr(
        "min(n_contacts)", "max(n_contacts)", "sum(score)"
    )
    assert rows(ranked) == [(size, size, pytest.approx(1))]


def test_ranking_avoids_pair_explosion_for_two_large_shared_rooms(spark):
    size = 30_000
    attendees = spark.range(size).selectExpr(
        "string(id) AS email_address",
        "explode(array(1, 2)) AS event_id",
        "1 AS room_id",
        "'' AS company",
    )
    ranked = rank_connectors(attendees).groupBy("n_contacts", "score").count()
    assert rows(ranked) == [(size - 1, pytest.approx(1 / size), size)]


def test_edge_count_stays_linear_with_two_shared_rooms_and_different_third_rooms(
    spark, monkeypatch
):
    size = 30_000
    edge_counts = spy_on(monkeypatch, network, "_ties", lambda edges, *_: edges.count())
    attendees = spark.range(size).selectExpr(
        "string(id) AS email_address",
        "explode(array(-1, -2, id div 2)) AS event_id",
        "1 AS room_id",
        "'' AS company",
    )
    ranked = (
        rank_connectors(attendees, iterations=2)
        .groupBy("n_contacts", F.round(F.col("score") * size, 6))
        .count()
    )
    assert rows(ranked) == [(size - 1, 1, size)] and edge_counts[0] <= 3 * size


def test_ranks_are_exact_when_large_rooms_overlap_within_and_across_events(
    spark, tmp_path
):
    # Synthetic data: 150 people across 4 events of 4 rooms, with per-room attendance probabilities from 0 to 1.
    seats = np.argwhere(
        np.random.default_rng(0).random((150, 4, 4))
        < np.linspace(0, 1, 150)[:, None, None] ** 2
    )
    attendees = [
        {"email_address": f"p{person}", "event_id": event, "room_id": room}
        for person, event, room in seats
    ]
    tables = Tables.write(tmp_path, attendees=attendees)
    assert_same_rows(
        rank_connectors(read_table(spark, tables.path, "attendees")),
        tables.sql(CONNECTOR_RANK),
    )


def test_pairs_for_skewed_key_are_spread_across_partitions(spark):
    skewed_df = spark.range(2000).selectExpr("id div 2000 AS rooms", "id AS person")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        partition_sizes = [
            n
            for _, n in rows(
                pairs_in_tiles(skewed_df, ["rooms"], "person")
                .groupBy(F.spark_partition_id())
                .count()
            )
        ]
    assert sum(partition_sizes) == 2000 * 1999 // 2 and max(
        partition_sizes
    ) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize("max_rows", ["16", "10000"])
def test_balancing_finds_swap_between_any_two_groups(spark, max_rows):
    # Round-robin assignment by ID gives each of the five groups a single topic, except for one swapped pair.
    interests = [person % 5 for person in range(40)]
    interests[0], interests[2] = interests[2], interests[0]
    attendees = make_event_attendees(
        spark,
        company=[""] * 40,
        **{
            f"topic_{t}": [int(interest == t) for interest in interests]
            for t in range(5)
        },
    )
    with session_settings(spark, {MAX_GROUP_ROWS: max_rows}):
        groups = np.array([group for *_, group in rows(balance_groups(attendees))]) - 1
    assert len(set(zip(interests, groups))) == 5
    assert (
        swap_until_converged(np.eye(5)[interests], groups, np.arange(40), np.ones(40))
        == groups
    ).all()


def test_balancing_finds_single_improving_swap_across_distant_blocks(spark):
    # Of 18 groups of two in nine blocks, only groups 1 and 17 can be improved by a swap.
    interests = [0] * 36
    interests[0], interests[18], interests[16], interests[34] = 1, 2, 1, 2
    attendees = make_event_attendees(
        spark,
        company=[""] * 36,
        **{
            f"topic_{t}": [int(interest == t) for interest in interests]
            for t in range(3)
        },
    )
    with session_settings(spark, {MAX_GROUP_ROWS: "4"}):
        groups = [group for *_, group in rows(balance_groups(attendees, max_size=2))]
    assert len(set(zip(interests, groups))) == 18


def test_balancing_reaches_local_optimum_across_many_blocks_and_tiles(
    spark, monkeypatch
):
    # A third of the attendees share a company and two topics, so the per-company limit rules out many improving swaps.
    monkeypatch.setattr(swaps, "SEATS_PER_TILE", 100)
    monkeypatch.setattr(swaps, "PATTERNS_PER_TILE", 20)
    rng = np.random.default_rng(0)
    searches = spy_on(monkeypatch, balancing, "swaps_across_tasks", lambda *_: 1)
    companies = rng.choice(
        ["big"] * 15 + [""] * 5 + list("abcdefghijklmnopqrstuvwxy"), 403
    )
    vectors = (
        (rng.random((403, 5)) < 0.3)
        | (companies == "big")[:, None] & (np.arange(5) < 2)
    ).astype(int)
    attendees = make_event_attendees(
        spark, company=companies, **{f"topic_{t}": vectors[:, t] for t in range(5)}
    )
    with session_settings(spark, {MAX_GROUP_ROWS: "200"}):
        groups = np.array([group for *_, group in rows(balance_groups(attendees))]) - 1
    assert searches and laws.count_improving_swaps(vectors, groups, companies) == 0


def test_balancing_pass_count_grows_slowly_with_block_count(spark, monkeypatch):
    passes = spy_on(monkeypatch, balancing, "_swap_in_blocks", lambda *_: 1)
    pass_counts = []
    for size in (800, 16_000):
        vectors = np.random.default_rng(0).integers(2, size=(size, 4))
        attendees = make_event_attendees(
            spark,
            company=[""] * size,
            **{f"topic_{t}": vectors[:, t] for t in range(4)},
        )
        with session_settings(spark, {MAX_GROUP_ROWS: "400"}):
            balance_groups(attendees)
        pass_counts.append(len(passes) - sum(pass_counts))
    assert pass_counts[1] <= pass_counts[0] + 4


def test_circles_converge_across_blocks_as_frontier_shrinks(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: 40 clubs of ten meet four times with one random guest. One member of each club attends a
    # shared event, and "desk" attends every club meeting.
    rng, seats = np.random.default_rng(0), [
        (person, -1) for person in range(0, 400, 10)
    ]
    for event_id in range(160):
        guests = [
            *(event_id // 4 * 10 + rng.choice(10, 7, replace=False)),
            *rng.integers(400, size=1),
            "desk",
        ]
        seats += [(person, event_id) for person in guests]
    attendees = [
        {"email_address": f"p{person}", "event_id": event, "room_id": 1}
        for person, event in seats
    ]
    tables = Tables.write(tmp_path, attendees=attendees)
    frontier_sizes = spy_on(
        monkeypatch,
        circle_moves,
        "_sweep",
        lambda _, seats, active, *rest: active.count(),
    )
    with session_settings(spark, {MAX_GROUP_ROWS: "35"}):
        laws.contact_circles(
            find_circles(read_table(spark, tables.path, "attendees")).toArrow(), tables
        )
    assert frontier_sizes[-1] < frontier_sizes[0] / 2


def test_only_people_in_changed_rooms_are_reevaluated_after_merge(spark, monkeypatch):
    # Each of the two rooms has a circle of three and one person who would gain by joining it.
    circles = [0, 0, 0, 3, 4, 4, 4, 7]
    members = make_df(spark, person=range(8), circle=circles, n_seats=[1] * 8)
    seated = members.selectExpr(
        "person",
        "circle",
        "(person div 4 AS event_id, 1L AS room_id) AS room",
        "3L AS others",
    )
    circle_counts = seated.groupBy("room", "others", "circle").agg(
        F.count("*").alias("n")
    )
    frontier_sizes = spy_on(
        monkeypatch,
        circle_moves,
        "_sweep",
        lambda _, seats, active, *rest: active.count(),
    )
    with Scratch() as scratch:
        changed = seated.filter("person = 0")
        moved, _ = circle_moves.move_until_converged(
            seated.drop("circle"), members, circle_counts, scratch, changed
        )
        assert rows(moved.select("person", "circle")) == list(
            enumerate([0, 0, 0, 0, 4, 4, 4, 7])
        )
    assert frontier_sizes == [4]


def test_circles_stay_separate_when_everyone_shares_one_event(spark):
    # Synthetic data: three clubs of six each meet four times, with one member absent from each meeting.
    seats = [
        (f"{club}-{i}", 10 * club + event)
        for club in (1, 2, 3)
        for i in range(6)
        for event in {0, 1, 2, 3} - {i}
    ]
    people, events = zip(*seats, *{(person, 0) for person, _ in seats})
    attendees = make_df(spark, email_address=people, event_id=events).selectExpr(
        "*", "1 AS room_id", "'' AS company"
    )
    circles = rows(find_circles(attendees).select("email_address", "circle_id"))
    assert circles == [(person, f"{person[0]}-0") for person in sorted(set(people))]


def test_sweep_joins_only_frontier_seats_and_rooms(spark, monkeypatch):
    members = make_df(
        spark,
        person=range(40),
        circle=[person // 4 for person in range(40)],
        n_seats=[1] * 40,
    )
    seated = members.selectExpr(
        "person",
        "circle",
        "(circle AS event_id, 1L AS room_id) AS room",
        "3L AS others",
    )
    circle_counts = seated.groupBy("room", "others", "circle").agg(
        F.count("*").alias("n")
    )
    sizes = spy_on(
        monkeypatch,
        circle_moves,
        "_sweep",
        lambda _, *tables: [table.count() for table in tables[:3]],
    )
    with Scratch() as scratch:
        changed = circle_counts.filter("circle = 0").select("room")
        circle_moves.move_until_converged(
            seated.drop("circle"), members, circle_counts, scratch, changed
        )
    assert sizes == [[4, 4, 1]]
