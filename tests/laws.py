"""Brute-force and invariant checks for jobs whose expected output cannot be defined by a single SQL query.

Each job's check is named after the job and takes its result and its input tables.
"""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablemates.plans.audience_sql import EXACT_AUDIENCE_REACH, EXACT_COMPANY_COUNTS
from tablemates.plans.events_sql import PREPARATION_COUNTS
from tablemates.plans.groups_sql import (
    ATTENDEE_SIMILARITIES,
    ATTENDEE_VECTORS,
    COMPANY_COUNT,
    FEATURE_MATRIX,
    SPLIT_GROUP_COUNTS,
)
from tablemates.plans.identity_sql import MATCHED_GUESTS
from tablemates.plans.members_sql import SUBSCRIBERS
from tablemates.plans.orders_sql import DATED_LINES, LABELLED_EVENTS
from tablemates.plans.responses_sql import CURRENT_RESPONSES, RESPONSES, VOCABULARY
from tests.support import Tables, assert_same_rows, rows


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def find_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return set(components.values())


def sum_squared_distances(vectors: np.ndarray, labels=None) -> float:
    """Return the sum of squared distances to the global centroid, or to per-label centroids if labels are given."""
    df = pd.DataFrame(vectors)
    centroids = (
        df.mean()
        if labels is None
        else df.groupby(np.asarray(labels)).transform("mean")
    )
    return float(((df - centroids) ** 2).to_numpy().sum())


def count_misplaced(vectors: np.ndarray, labels, k: int) -> int:
    """Validate k-means labels and count the rows that are closer to another cluster's centroid."""
    labels = np.asarray(labels)
    n_distinct = len(np.unique(vectors, axis=0))
    assert set(labels) == set(range(1, min(k, n_distinct) + 1))
    assert len(np.unique(np.column_stack([vectors, labels]), axis=0)) == n_distinct
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    return int(
        (
            distances[np.arange(len(labels)), labels - 1] > distances.min(axis=1) + 1e-9
        ).sum()
    )


def count_improving_swaps(vectors: np.ndarray, groups: np.ndarray, companies) -> int:
    """Count swaps that reduce the within-group sum of squares without exceeding either company's per-group cap."""
    names, codes = np.unique([name or "" for name in companies], return_inverse=True)
    one_hot = np.eye(groups.max() + 1)[groups]
    counts = one_hot.T @ np.eye(len(names))[codes]
    sums = one_hot.T @ vectors
    sizes = one_hot.sum(axis=0)
    has_capacity = (counts < np.ceil(counts.sum(axis=0) / len(sizes))) | (names == "")
    can_move = has_capacity[groups[:, None], codes] | (codes[:, None] == codes)
    swapped_sums = sums[groups, None] - vectors[:, None] + vectors
    gains = (
        (swapped_sums**2).sum(axis=2) - (sums[groups, None] ** 2).sum(axis=2)
    ) / sizes[groups, None]
    return int(
        (
            (gains + gains.T > 1e-9)
            & can_move
            & can_move.T
            & (groups[:, None] != groups)
        ).sum()
    )


def check_principal_components(vectors: np.ndarray, scores: np.ndarray) -> None:
    """Assert that ``scores`` is the projection of the centred vectors onto their first two principal components."""
    centred = vectors - vectors.mean(axis=0)
    eigenvalues = np.append(np.linalg.svd(centred, compute_uv=False), 0)[:2] ** 2
    assert np.allclose(scores.T @ scores, np.diag(eigenvalues), rtol=1e-6, atol=1e-6)
    assert np.allclose(
        centred @ (centred.T @ scores), scores * eigenvalues, rtol=1e-6, atol=1e-6
    )


def events_with_vectors(result: pa.Table, tables: Tables):
    """Assert that every attendee appears exactly once, then yield each event's result rows and feature vectors."""
    features = tables.pandas(FEATURE_MATRIX).set_index("attendee_id")
    assert_same_rows(
        result.select(["attendee_id", "event_id"]), features.event_id.items()
    )
    for _, event in result.to_pandas().groupby("event_id"):
        yield event, features.loc[event.attendee_id].drop(columns="event_id").to_numpy(
            float
        )


def flatten_members(result: pa.Table, tables: Tables) -> None:
    tags = [tag for (tag,) in tables.rows("SELECT tag FROM field_catalog")]
    members = tables.rows(
        "SELECT id, email_address, status, merge_fields FROM list_members"
    )
    assert_same_rows(
        result,
        [
            (*base_values, *map(dict(fields or []).get, tags))
            for *base_values, fields in members
        ],
    )


def topics_multi_hot(result: pa.Table, tables: Tables) -> None:
    vocabulary = [topic for (topic,) in tables.rows(VOCABULARY)]
    assert all(
        name.startswith(f"Topic: {topic}")
        for name, topic in zip(result.column_names[2:], vocabulary)
    )
    responses = tables.rows(f"SELECT response_id, topics, tokens FROM ({RESPONSES})")
    assert_same_rows(
        result,
        [
            (*row, *(int(topic in tokens) for topic in vocabulary))
            for *row, tokens in responses
        ],
    )


def _sheet_records(tables: Tables):
    for sheet_id, event_id, text in tables.rows(
        "FROM sheet_files WHERE csv_text IS NOT NULL"
    ):
        try:
            header, *records = csv.reader(
                io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=True
            )
        except (csv.Error, ValueError):
            continue
        for row_no, record in enumerate(filter(any, records), 1):
            yield sheet_id, row_no, event_id, header, record


def _number(text: str) -> float | None:
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def _sheet_guests(tables: Tables):
    for *row_key, header, record in _sheet_records(tables):
        if "Email Address" in header and len(record) <= len(header):
            cells = dict(reversed(list(zip(header, record))))
            values = [
                cells.get(h) or None
                for h in (
                    "Email Address",
                    "First Name",
                    "Last Name",
                    "Company",
                    "Notes",
                )
            ]
            yield *row_key, *values, _number(cells.get("Seats", "")), {
                "First Name",
                "Last Name",
            } <= set(header)


def sheet_scan(result: pa.Table, tables: Tables) -> None:
    expected = [
        (sheet_id, row_no, column_no, column_name, text, _number(text))
        for sheet_id, row_no, _, header, record in _sheet_records(tables)
        for column_no, (column_name, text) in enumerate(zip_longest(header, record), 1)
        if text
    ]
    assert_same_rows(result, expected)


def sheet_ingest(result: pa.Table, tables: Tables) -> None:
    assert_same_rows(result, _sheet_guests(tables))


def sheet_match_report(result: pa.Table, tables: Tables) -> None:
    def key(*parts):
        return tuple(part.lower() for part in parts) if all(parts) else object()

    lookup = defaultdict(list)
    for member_id, email, _, first, last, secondary_email, *_ in tables.rows(
        SUBSCRIBERS
    ):
        for match_key in (
            key("email", email),
            key("email2", secondary_email),
            key("name", first, last),
        ):
            lookup[match_key].append(member_id)
    tier_counts = defaultdict(Counter)
    members = defaultdict(set)
    for sheet_id, _, _, email, first, last, *_ in _sheet_guests(tables):
        matches = [
            lookup[key("email", email)],
            lookup[key("email2", email)],
            lookup[key("name", first, last)],
        ]
        tier = next(
            (i for i, ids in enumerate(matches) if len(ids) == 1),
            3 if any(matches) else 4,
        )
        tier_counts[sheet_id][tier] += 1
        members[sheet_id].update(matches[tier] if tier < 3 else [])
    expected = [
        (
            sheet,
            event,
            tier_counts[sheet].total(),
            *(tier_counts[sheet][i] for i in range(5)),
            len(members[sheet]),
        )
        for sheet, event in tables.rows("SELECT sheet_id, event_id FROM sheet_files")
    ]
    assert_same_rows(result, expected)


def event_preparation_run(result: pa.Table, tables: Tables) -> None:
    assert_same_rows(result.drop_columns("n_groups"), tables.sql(PREPARATION_COUNTS))
    for n_grouped, n_groups in rows(result.select(["n_grouped", "n_groups"])):
        assert min(n_grouped, 1) <= n_groups <= min(n_grouped, 5)


def _fuzzy_name_pairs(tables: Tables) -> list[tuple]:
    names_sql = "lower(first_name || ' ' || last_name) FROM ({}) WHERE first_name != '' AND last_name != ''"
    guests = tables.rows(
        f"SELECT guest_id, {names_sql.format(MATCHED_GUESTS)} AND match_tier = 'none'"
    )
    members = tables.rows(f"SELECT member_id, {names_sql.format(SUBSCRIBERS)}")
    pairs = [
        (guest, member, edit_distance(a, b))
        for guest, a in guests
        for member, b in members
    ]
    return [pair for pair in pairs if pair[2] <= 2]


def fuzzy_name_match(result: pa.Table, tables: Tables) -> None:
    assert_same_rows(result, _fuzzy_name_pairs(tables))


def guest_match_suggestions(result: pa.Table, tables: Tables) -> None:
    candidates = _fuzzy_name_pairs(tables)
    assert set(rows(result.select(["guest_id", "member_id", "edit_distance"]))) <= set(
        candidates
    )
    assert_same_rows(
        result.select(["guest_id", "n_candidates"]),
        Counter(pair[0] for pair in candidates).items(),
    )
    assert all(0 <= p <= 1 for p in result["match_probability"].to_pylist())


def _company_families(spellings) -> set[frozenset]:
    stems = {
        name: stem
        for name in spellings
        if name and (stem := name.lower().strip(" ").removesuffix(", inc."))
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(stems.items(), 2)
        if x == y or (min(len(x), len(y)) >= 8 and edit_distance(x, y) == 1)
    ]
    return find_components(stems, edges)


def company_name_variants(result: pa.Table, tables: Tables) -> None:
    raw_names = tables.rows(
        "SELECT company FROM guest_rows UNION ALL SELECT merge_fields['COMPANY'] FROM list_members"
    )
    counts = Counter(spelling for (spelling,) in raw_names)
    expected = [
        (
            spelling,
            counts[spelling],
            min(variants, key=lambda name: (-counts[name], name)),
            len(variants),
        )
        for variants in _company_families(counts)
        for spelling in variants
    ]
    assert_same_rows(result, expected)


def approx_audience_reach(result: pa.Table, tables: Tables) -> None:
    exact = tables.sql(EXACT_AUDIENCE_REACH)
    assert_same_rows(result.drop_columns("n_people"), exact.drop_columns("n_people"))
    for (*_, estimate), (*_, exact_count) in zip(rows(result), rows(exact)):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def approx_booking_lead(result: pa.Table, tables: Tables) -> None:
    groups = tables.rows(
        f"""SELECT chapter, ticket_name, count(*), list(floor(epoch(event_day) - epoch(processed_at)))
            FROM ({DATED_LINES}) WHERE processed_at IS NOT NULL GROUP BY ALL"""
    )
    assert [row[:3] for row in rows(result)] == [group[:3] for group in groups]
    for row, (*_, leads) in zip(rows(result), groups):
        for p, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert estimate in leads
            assert (
                np.less(leads, estimate).mean() <= p + 0.01
                and np.less_equal(leads, estimate).mean() >= p - 0.01
            )


def approx_top_companies(result: pa.Table, tables: Tables) -> None:
    exact = dict(tables.rows(EXACT_COMPANY_COUNTS))
    total = sum(exact.values())
    assert {company for company, n in exact.items() if n >= 0.005 * total} <= set(
        result["company"].to_pylist()
    )
    for company, estimate, n_total in rows(result):
        assert n_total == total and exact[company] >= 0.004 * total
        assert abs(estimate - exact[company]) <= 0.001 * total


def kmeans_groups(result: pa.Table, tables: Tables) -> None:
    events = events_with_vectors(result, tables)
    assert sum(
        count_misplaced(vectors, event.cluster_no, 5) for event, vectors in events
    ) <= 0.01 * len(result)


def discussion_groups(result: pa.Table, tables: Tables) -> None:
    kmeans_groups(result, tables)
    splits = dict(
        tables.rows(
            "SELECT event_id, list_distinct(groups_to_split) FROM event_calendar"
        )
    )
    _check_group_split(
        rows(result.select(["event_id", "cluster_no", "group_no"])),
        lambda event: splits.get(event) or [],
    )


def formed_group_report(result: pa.Table, tables: Tables) -> None:
    _check_pca_projection(result, tables)
    attendees = tables.pandas("FROM attendees").merge(result.to_pandas())
    topics = sorted(
        set(attendees.filter(like="topic_").columns) - {"topic_online_risk"}
    )
    for _, group in attendees.groupby(["event_id", "group_no"]):
        topic_pcts = (100 * group[topics].astype(float).mean()).round(9).dropna()
        expected_top = (
            {(topic_pcts.idxmax(), topic_pcts.max())} if len(topic_pcts) else set()
        )
        assert (
            set(zip(group.top_topic.dropna(), group.top_pct.dropna().round(9)))
            == expected_top
        )
        company_counts = Counter(filter(None, group.company))
        assert list(group.n_colleagues) == [
            max(company_counts[company] - 1, 0) for company in group.company
        ]
        assert set(group.group_size) == {len(group)}


def roster_vectors(members: pd.DataFrame, within: str):
    """Yield each ``within`` group and its k-means vectors from ``member_id``, ``company`` and ``interests`` rows."""
    for _, group in members.sort_values("member_id").groupby(within):
        topics, companies = sorted(
            {topic for interests in group.interests for topic in interests}
        ), list(group.company)
        round_robin = [
            companies[:i].count(company) % len(set(companies))
            for i, company in enumerate(companies)
        ]
        multi_hot = [
            [topic in interests for topic in topics]
            for interests in map(set, group.interests)
        ]
        yield group, np.column_stack(
            [
                np.reshape(multi_hot, (len(group), len(topics))),
                0.1 * np.array(round_robin),
            ]
        )


def chapters_with_vectors(result: pa.Table, tables: Tables):
    members = tables.pandas(
        f"""SELECT id AS member_id, merge_fields['CHAPTER'] AS chapter, merge_fields['COMPANY'] AS company, interests
            FROM list_members m JOIN ({CURRENT_RESPONSES}) r ON r.email_address = lower(m.email_address)
            WHERE status = 'subscribed' AND chapter != ''"""
    )
    assert_same_rows(
        result.select(["member_id", "chapter"]), zip(members.member_id, members.chapter)
    )
    return roster_vectors(members.merge(result.to_pandas()), "chapter")


def own_column_groups(result: pa.Table, tables: Tables) -> None:
    assert set(result["n_features"].to_pylist()) <= {
        len(set(tables.rows(VOCABULARY)) - {("Online risk",)})
    }
    for chapter, vectors in chapters_with_vectors(result, tables):
        assert np.allclose(chapter.company_dissimilarity, vectors[:, -1])
        assert list(chapter.n_topics) == list(vectors[:, :-1].sum(axis=1))
        assert count_misplaced(vectors, chapter.group_no, 5) == 0


def person_directory(result: pa.Table, tables: Tables) -> None:
    records = tables.pandas(
        """SELECT 'guest' AS record_kind, guest_id::VARCHAR AS record_id, event_id, if(
               contains(email_address, '@'), to_json([lower(email_address), lower(first_name), lower(last_name)]), NULL
           ) AS signature FROM guest_rows UNION ALL SELECT 'member', id, NULL, NULL FROM list_members"""
    )
    assert_same_rows(result.select([0, 1]), zip(records.record_kind, records.record_id))
    linked = records.merge(result.to_pandas())
    assert (linked.groupby("signature").person_id.nunique() == 1).all()
    events_by_person = linked.groupby("person_id").event_id
    assert (linked.n_records == events_by_person.transform("size")).all()
    assert (linked.n_events == events_by_person.transform("nunique")).all()
    assert (
        sum(linked.person_id == linked.record_kind + ":" + linked.record_id)
        == events_by_person.ngroups
    )


def split_groups(result: pa.Table, tables: Tables) -> None:
    assert_same_rows(result.drop_columns("new_group"), tables.sql(SPLIT_GROUP_COUNTS))
    splits = dict(
        tables.rows(
            "SELECT event_id, list_distinct(groups_to_split) FROM event_calendar"
        )
    )
    _check_group_split(
        rows(result.select(["event_id", "host_group", "new_group"])),
        lambda event: splits.get(event) or [],
    )


def split_group(result: pa.Table, tables: Tables) -> None:
    assert_same_rows(
        result.select([0, 1, 2]), tables.sql(SPLIT_GROUP_COUNTS).select([0, 1, 2])
    )
    _check_group_split(
        rows(result.select(["event_id", "host_group", "new_group"])), lambda event: [1]
    )


def _check_group_split(assignments: list[tuple], get_groups_to_split) -> None:
    expected = Counter()
    for (event, old_group), size in Counter(
        assignment[:2] for assignment in assignments
    ).items():
        new_group = old_group + sum(
            label < old_group for label in get_groups_to_split(event)
        )
        n_moved = round(size / 2) if old_group in get_groups_to_split(event) else 0
        expected.update(
            {
                (event, old_group, new_group): size - n_moved,
                (event, old_group, new_group + 1): n_moved,
            }
        )
    assert Counter(assignments) == expected


def split_until_fits(result: pa.Table, tables: Tables) -> None:
    def get_split_sizes(n: int) -> list[int]:
        return (
            [n]
            if n <= 8
            else get_split_sizes(n - round(n / 2)) + get_split_sizes(round(n / 2))
        )

    assignments = tables.sql(
        "SELECT attendee_id, event_id, host_group FROM attendees WHERE host_group IS NOT NULL"
    )
    assert_same_rows(result.select(assignments.column_names), assignments)
    expected, group_counts = [], Counter()
    for (event, group), n in Counter(
        rows(assignments.drop_columns("attendee_id"))
    ).items():
        for size in get_split_sizes(n):
            group_counts[event] += 1
            expected += [
                (event, group, len(get_split_sizes(n)), group_counts[event], size)
            ] * size
    assert_same_rows(result.drop_columns("attendee_id"), expected)


def balanced_groups(result: pa.Table, tables: Tables) -> None:
    _check_balance(
        result, tables, dict(tables.rows("SELECT attendee_id, company FROM attendees"))
    )


def company_family_groups(result: pa.Table, tables: Tables) -> None:
    raw_names = dict(tables.rows("SELECT attendee_id, company FROM attendees"))
    canonical = {
        name: min(variants)
        for variants in _company_families(set(raw_names.values()))
        for name in variants
    }
    _check_balance(
        result,
        tables,
        {attendee: canonical.get(name, name) for attendee, name in raw_names.items()},
    )


def circle_mixed_groups(result: pa.Table, tables: Tables) -> None:
    _check_balance(
        result, tables, dict(rows(result.select(["attendee_id", "circle_id"])))
    )


def grouping_comparison(result: pa.Table, tables: Tables) -> None:
    scores = {(method, event): row for method, event, *row in rows(result)}
    assigned = tables.pandas(f"FROM ({ATTENDEE_VECTORS}) WHERE host_group IS NOT NULL")
    assert len(result) == 3 * assigned.event_id.nunique()
    for event_id, event in assigned.groupby("event_id"):
        sizes, assignments = event.host_group.value_counts(), zip(
            event.company, event.host_group
        )
        mean_sq_dist = pytest.approx(
            sum_squared_distances(np.stack(event.interests), event.host_group)
            / len(event)
        )
        n_colleague_pairs = sum(
            a == b and bool(a[0]) for a, b in combinations(assignments, 2)
        )
        assert scores["host", event_id] == [
            len(sizes),
            sizes.min(),
            sizes.max(),
            mean_sq_dist,
            n_colleague_pairs,
        ]
        assert scores["balanced", event_id][0] == math.ceil(len(event) / 8)
        assert 1 <= scores["kmeans", event_id][0] <= 5


def _check_balance(result: pa.Table, tables: Tables, company: dict) -> None:
    for event, vectors in events_with_vectors(result, tables):
        n_groups, sizes = math.ceil(len(event) / 8), event.group_no.value_counts()
        assert (
            sorted(sizes.index) == list(range(1, n_groups + 1))
            and sizes.max() - sizes.min() <= 1
        )
        assignments = [
            (company[id_], group)
            for id_, group in zip(event.attendee_id, event.group_no)
            if company[id_]
        ]
        headcount = Counter(name for name, _ in assignments)
        assert all(
            n <= math.ceil(headcount[name] / n_groups)
            for (name, _), n in Counter(assignments).items()
        )
        companies = [company[id_] for id_ in event.attendee_id]
        assert (
            count_improving_swaps(
                vectors[:, :-1], event.group_no.to_numpy() - 1, companies
            )
            == 0
        )


def company_spectral_labels(result: pa.Table, tables: Tables) -> None:
    n_companies = dict(
        tables.rows(f"SELECT event_id, n_companies FROM ({COMPANY_COUNT})")
    )
    for event, _ in events_with_vectors(result, tables):
        assert set(event.spectral_label) == set(
            range(n_companies[event.event_id.iloc[0]])
        )
        assert np.allclose(event.company_dissimilarity, 0.1 * event.spectral_label)


def pca_coordinates(result: pa.Table, tables: Tables) -> None:
    labels = tables.sql(
        "SELECT attendee_id, event_id, first_name || ' ' || last_name, host_group FROM attendees"
    )
    assert_same_rows(result.drop_columns(["x", "y"]), labels)
    _check_pca_projection(result, tables)


def _check_pca_projection(result: pa.Table, tables: Tables) -> None:
    for event, vectors in events_with_vectors(result, tables):
        check_principal_components(vectors, event[["x", "y"]].to_numpy())


def similar_attendees(result: pa.Table, tables: Tables) -> None:
    candidates = defaultdict(dict)
    for attendee, match, event, _, similarity in tables.rows(ATTENDEE_SIMILARITIES):
        candidates[attendee, event][match] = similarity
    top_matches = [
        (attendee, rank, event, similarity)
        for (attendee, event), similarities in candidates.items()
        for rank, similarity in enumerate(
            sorted(similarities.values(), reverse=True)[:3], 1
        )
    ]
    assert_same_rows(result.drop_columns("match_id"), top_matches)
    assert all(
        candidates[attendee, event][match] == score
        for attendee, _, event, match, score in rows(result)
    )
    assert len(set(rows(result.select(["attendee_id", "match_id"])))) == len(result)


def contact_circles(result: pa.Table, tables: Tables) -> None:
    seats = tables.pandas(
        """SELECT DISTINCT lower(email_address) AS email_address, event_id, room_id
           FROM attendees WHERE email_address != '' AND room_id IS NOT NULL"""
    )
    room_key = ["event_id", "room_id"]
    seats = seats[seats.groupby("email_address").event_id.transform("nunique") >= 2]
    seats = seats.assign(
        others=seats.groupby(room_key).event_id.transform("size") - 1
    ).query("others > 0")
    assert sorted(result["email_address"].to_pylist()) == sorted(
        set(seats.email_address)
    )
    seats = seats.merge(result.to_pandas())
    _check_circle_stability(seats, room_key)
    for circle_id, circle in seats.groupby("circle_id"):
        inside_share = (
            circle.groupby(room_key).event_id.transform("size") - 1
        ) / circle.others
        assert inside_share.mean() > 0.5 and np.allclose(
            circle.cohesion, inside_share.mean()
        )
        assert np.allclose(
            circle.inside_share,
            inside_share.groupby(circle.email_address).transform("mean"),
        )
        assert circle_id == circle.email_address.min() and set(circle.circle_size) == {
            circle.email_address.nunique()
        }


def _check_circle_stability(seats: pd.DataFrame, room_key: list[str]) -> None:
    """Assert that no attendee has a higher contact weight with another circle than with their own.

    Another circle only counts in rooms where it has strictly the most attendees.
    """
    counts = seats.groupby([*room_key, "circle_id"]).size().rename("n").reset_index()
    dominant = counts[
        counts.n == counts.groupby(room_key).n.transform("max")
    ].drop_duplicates(room_key, keep=False)
    external = seats.merge(dominant.rename(columns={"circle_id": "leader"})).query(
        "leader != circle_id"
    )
    max_weight = (
        (external.n / external.others)
        .groupby([external.email_address, external.leader])
        .sum()
        .groupby(level=0)
        .max()
    )
    assert (
        max_weight
        <= seats.groupby("email_address").inside_share.sum()[max_weight.index] + 1e-6
    ).all()


def people_with_vectors(
    result: pa.Table, tables: Tables
) -> tuple[pd.DataFrame, np.ndarray]:
    interests = dict(
        tables.rows(f"SELECT email_address, interests FROM ({CURRENT_RESPONSES})")
    )
    df = result.to_pandas()
    vocabulary = [topic for (topic,) in tables.rows(VOCABULARY)]
    assert sorted(df.email_address) == sorted(interests)
    return df, np.array(
        [
            [topic in interests[email] for topic in vocabulary]
            for email in df.email_address
        ],
        float,
    )


def interest_segments(result: pa.Table, tables: Tables) -> None:
    people, vectors = people_with_vectors(result, tables)
    if len(people):
        assert count_misplaced(vectors, people.segment_no, 5) <= 0.01 * len(people)
        centroids = pd.DataFrame(vectors).groupby(people.segment_no).transform("mean")
        assert np.allclose(
            people.squared_distance,
            ((vectors - centroids) ** 2).sum(axis=1),
            rtol=0,
            atol=1e-8,
        )


def choose_group_count(result: pa.Table, tables: Tables) -> None:
    patterns = tables.rows(
        f"SELECT array_to_string(interests, ''), count(*) FROM ({ATTENDEE_VECTORS}) GROUP BY 1"
    )
    assert_same_rows(
        result.select([0, 1, 2]),
        [(k, *pattern) for k in range(2, 11) for pattern in patterns],
    )
    trials, within_ss = result.to_pandas(), {}
    for k, trial in trials.groupby("k"):
        attendees = trial.loc[trial.index.repeat(trial.n_attendees)]
        vectors = np.array([list(pattern) for pattern in attendees.pattern], float)
        assert count_misplaced(vectors, attendees.cluster_no, k) <= 0.01 * len(
            attendees
        )
        within_ss[k] = sum_squared_distances(vectors, attendees.cluster_no)
        assert list(set(trial.within_ss)) == [pytest.approx(within_ss[k])]
    elbow_k = next(
        (k for k in list(within_ss)[:-1] if within_ss[k + 1] >= 0.9 * within_ss[k]), 10
    )
    assert (trials.is_chosen == (trials.k == elbow_k)).all()


def guest_match_model(result: pa.Table, tables: Tables) -> None:
    holdout = tables.sql(
        "SELECT * EXCLUDE (reviewed_at) FROM match_reviews WHERE reviewed_at >= '2022-01-01'"
    )
    assert_same_rows(result.select(holdout.column_names), holdout)
    assert all(
        0 <= p <= 1 and predicted == (p >= 0.5) for *_, p, predicted in rows(result)
    )


def no_show_model(result: pa.Table, tables: Tables) -> None:
    holdout = tables.sql(
        f"""SELECT DISTINCT event_id, buyer, (EXISTS (
                FROM guest_rows WHERE event_id = l.event_id AND lower(email_address) = buyer AND list_kind = 'door'
            ))::INT FROM ({DATED_LINES}) l WHERE buyer IS NOT NULL AND event_day >= '2023-01-01'"""
    )
    assert_same_rows(result.drop_columns("show_probability"), holdout)
    assert all(0 <= p <= 1 for p in result["show_probability"].to_pylist())


def topic_interest_model(result: pa.Table, tables: Tables) -> None:
    expected = tables.sql(
        f"""WITH early AS (FROM ({CURRENT_RESPONSES}) WHERE survey_timestamp < '2022-01-01'),
            targets AS (
                SELECT topic FROM (SELECT unnest(interests) AS topic FROM early)
                GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 10
            )
            SELECT buyer, topic, list_contains(interests, topic)::INT
            FROM (SELECT buyer FROM ({DATED_LINES}) WHERE buyer IS NOT NULL EXCEPT SELECT email_address FROM early)
            LEFT JOIN ({CURRENT_RESPONSES}) ON email_address = buyer, targets"""
    )
    assert_same_rows(result.drop_columns("interest_probability"), expected)
    assert all(0 <= p <= 1 for p in result["interest_probability"].to_pylist())


PAST_BUYERS = f"""
SELECT DISTINCT buyer FROM ({DATED_LINES}) WHERE event_day < '2023-01-01' AND buyer != 'boxoffice@desk.example'
"""


def event_invitations(result: pa.Table, tables: Tables) -> None:
    candidates = {buyer for (buyer,) in tables.rows(PAST_BUYERS)}
    upcoming_events = tables.rows(
        f"SELECT event_id FROM ({LABELLED_EVENTS}) WHERE event_day >= '2023-01-01'"
    )
    ranks = range(1, min(20, len(candidates)) + 1)
    assert_same_rows(
        result.select([0, 1]),
        [(event, rank) for (event,) in upcoming_events for rank in ranks],
    )
    for _, invitations in result.to_pandas().sort_values("rank_no").groupby("event_id"):
        assert invitations.buyer.is_unique and set(invitations.buyer) <= candidates
        assert (
            invitations.score.is_monotonic_decreasing
            and np.isfinite(invitations.score).all()
        )
