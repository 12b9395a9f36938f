"""Local search for swaps between groups that improve interest similarity while respecting company limits.

A seat's ``pull`` holds per-topic gain coefficients: how much its group gains if the occupant has that topic. The
gain of a swap has one term per seat: the dot product of its coefficients and the change in its interests. Each
term therefore depends only on the incoming interest pattern, not on the attendee's identity or current group.

A group is a row of ``event_id``, ``group_no`` and ``seats``. Each seat has an ``attendee_id``, binary ``interests``,
a numeric company ID (``firm``), that company's per-group limit, and a flag for the event's major companies.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch
from tablemates.scaling.tasks import to_matrix, salted_join, repartition_by_key

# Gains below this threshold are treated as rounding error.
MIN_GAIN = 1e-9
SEATS_PER_TILE = 2000
PATTERNS_PER_TILE = 2000
OFFERS_PER_BLOCK = 1000
# Tiles are processed in strips of this many seats so that the gains fit in the CPU cache.
SEATS_PER_STRIP = 32
_OFFER = ["event_id", "pattern", "attendee_id", "group_no", "firm", "closed"]


def topic_counts() -> Column:
    """Count the attendees interested in each topic across a group's ``seats``."""
    merge_sql = (
        "(counts, seat) -> zip_with(counts, seat.interests, (n, has) -> n + has)"
    )
    return F.expr(
        f"aggregate(seats, transform(seats[0].interests, has -> 0), {merge_sql})"
    )


def swap_until_converged(
    vectors: np.ndarray, groups: np.ndarray, companies: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Greedily apply each group's best swap until none remain, and return each attendee's zero-based group.

    Runs in a single task. A group is requeued only when it changes, as a swap can be found from either side.
    """
    occupants = np.argsort(groups, kind="stable")
    sizes = np.bincount(groups)
    seat_groups = groups[occupants]
    offsets = np.cumsum(sizes) - sizes
    # The gain from swapping seats i and j is ``left_factors[i] @ right_factors[j]``.
    left_factors, right_factors = np.zeros((2, len(groups), 2 * vectors.shape[1] + 2))

    def get_seats(group: int) -> slice:
        return slice(offsets[group], offsets[group] + sizes[group])

    def update_factors(group: int) -> None:
        group_vectors = vectors[occupants[get_seats(group)]]
        size = sizes[group]
        coefficients = (
            2 * (group_vectors.sum(axis=0) - group_vectors) - (size - 1)
        ) / size
        seat_terms = [
            coefficients,
            -(coefficients * group_vectors).sum(axis=1, keepdims=True),
        ]
        attendee_terms = [group_vectors, np.ones((size, 1))]
        left_factors[get_seats(group)], right_factors[get_seats(group)] = np.hstack(
            seat_terms + attendee_terms
        ), np.hstack(attendee_terms + seat_terms)

    def has_capacity(seat: int, attendee: int) -> bool:
        n_colleagues = np.count_nonzero(
            companies[occupants[get_seats(seat_groups[seat])]] == companies[attendee]
        )
        return (
            n_colleagues < limits[attendee]
            or companies[occupants[seat]] == companies[attendee]
        )

    def build_feasibility_mask(group_seats: slice) -> np.ndarray:
        same_company = companies[occupants[group_seats], None] == companies[occupants]
        below_limit = (
            np.add.reduceat(same_company, offsets, axis=1, dtype=np.int32)
            < limits[occupants[group_seats], None]
        )
        return same_company | below_limit.repeat(sizes, axis=1) & (
            same_company.sum(axis=0, dtype=np.int32) < limits[occupants]
        )

    def find_best_swap(group_seats: slice) -> tuple[int, int] | None:
        gains = left_factors[group_seats] @ right_factors.T
        gains[:, group_seats] = 0
        row, other_seat = divmod(gains.argmax(), len(groups))
        seat = group_seats.start + row
        if gains[row, other_seat] > MIN_GAIN and not (
            has_capacity(seat, occupants[other_seat])
            and has_capacity(other_seat, occupants[seat])
        ):
            gains *= build_feasibility_mask(group_seats)
            row, other_seat = divmod(gains.argmax(), len(groups))
        return (
            (group_seats.start + row, other_seat)
            if gains[row, other_seat] > MIN_GAIN
            else None
        )

    queue = deque(range(len(sizes)))
    is_queued = np.ones(len(sizes), bool)
    for group in queue:
        update_factors(group)
    while queue:
        is_queued[group := queue.popleft()] = False
        if swap := find_best_swap(get_seats(group)):
            occupants[[*swap]] = occupants[[*swap[::-1]]]
            for changed_group in seat_groups[[*swap]]:
                update_factors(changed_group)
                queue.extend([] if is_queued[changed_group] else [changed_group])
                is_queued[changed_group] = True
    return seat_groups[np.argsort(occupants)]


def swaps_across_tasks(groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Find improving swaps with no group in common, as rows of ``event_id``, ``attendee_id`` and ``new_group``.

    An event has no rows only if it has no improving swap. Seats are compared with patterns to avoid a self-join.
    Every improving swap benefits at least one side, so each seat first proposes the patterns that would improve its
    group. Seats with those patterns respond if the gain exceeds their own loss, and only these candidates are joined.
    """
    with Scratch() as staging:
        seats = staging.write(_build_seats(groups))
        patterns = staging.write(
            seats.select("event_id", "pattern", "interests", "major_firm").distinct()
        )
        proposals = staging.write(_generate_candidate_moves(seats, patterns))
        max_gains = proposals.groupBy("event_id", "pattern", "wanted").agg(
            F.max("gain").alias("gain")
        )
        bids = max_gains.groupBy("event_id", "pattern").agg(
            F.collect_list(F.struct("wanted", "gain")).alias("bids")
        )
        responses = staging.write(
            _generate_candidate_moves(
                seats, patterns.join(bids, ["event_id", "pattern"])
            )
        )
        return scratch.write(
            _resolve_swap_conflicts(_find_improving_swaps(proposals, responses))
        )


def _build_seats(groups: DataFrame) -> DataFrame:
    """Explode groups into seats, adding gain coefficients (``pull``) and other companies at their limit (``closed``).

    Major companies are at their limit in many groups, so they are hashed into ``pattern`` to prune infeasible moves.
    """
    at_limit_sql = "filter(seats, seat -> size(filter(seats, other -> other.firm = seat.firm)) >= seat.firm_limit).firm"
    group_stats = groups.withColumns(
        {
            "counts": topic_counts(),
            "full": F.expr(at_limit_sql),
            "size": F.size("seats"),
        }
    )
    return group_stats.select("*", F.inline("seats")).selectExpr(
        "* EXCEPT (seats, counts, `full`, size, firm_limit, is_major)",
        "zip_with(counts, interests, (n, has) -> (2 * (n - has) - (size - 1)) / size) AS pull",
        "array_except(`full`, array(firm)) AS closed",
        "if(is_major, firm, NULL) AS major_firm",
        "xxhash64(interests, major_firm) AS pattern",
    )


def _generate_candidate_moves(seats: DataFrame, patterns: DataFrame) -> DataFrame:
    """Compute each seat's ``gain`` per ``wanted`` pattern, keeping moves where the gain plus any bid is positive."""

    def count_blocks(df: DataFrame, prefix: str, block_size: int) -> DataFrame:
        return df.groupBy("event_id").agg(
            F.ceil(F.count("*") / block_size).alias(f"{prefix}_blocks")
        )

    def group_by_tile(
        df: DataFrame, hashed_dim: str, hash_key: str, replicated_dim: str
    ) -> GroupedData:
        replicated = skew_join(df, grid, "event_id").selectExpr(
            "*",
            f"pmod(xxhash64({hash_key}), {hashed_dim}_blocks) AS {hashed_dim}_block",
            f"explode(sequence(0, {replicated_dim}_blocks - 1)) AS {replicated_dim}_block",
        )
        return repartition_by_key(
            replicated.toDF(*replicated.columns), tile_keys
        ).groupBy(*tile_keys)

    tile_keys = ["event_id", "seat_block", "pattern_block"]
    grid = count_blocks(seats, "seat", SEATS_PER_TILE).join(
        count_blocks(patterns, "pattern", PATTERNS_PER_TILE), "event_id"
    )
    tiles = group_by_tile(seats, "seat", "attendee_id", "pattern").cogroup(
        group_by_tile(patterns, "pattern", "pattern", "seat")
    )
    schema = StructType(
        [*seats.select(_OFFER).schema, *StructType.fromDDL("wanted long, gain double")]
    )
    return tiles.applyInArrow(_score_moves_in_tile, schema)


def _score_moves_in_tile(seats: pa.Table, patterns: pa.Table) -> pa.Table:
    candidates = [(*np.empty((2, 0), np.intp), np.empty(0))]
    if len(seats) and len(patterns):
        coefficients = to_matrix(seats, "pull")
        pattern_vectors = to_matrix(patterns, "interests")
        current_scores = (coefficients * to_matrix(seats, "interests")).sum(axis=1)
        strips = (
            _iter_bid_candidates(seats, patterns)
            if "bids" in patterns.column_names
            else _iter_improving_candidates(
                coefficients, current_scores, pattern_vectors
            )
        )
        for rows, columns, bids in strips:
            gains = (
                np.einsum("ij,ij->i", coefficients[rows], pattern_vectors[columns])
                - current_scores[rows]
            )
            is_improving = gains + bids > MIN_GAIN / 2
            candidates.append(
                (rows[is_improving], columns[is_improving], gains[is_improving])
            )
    rows, columns, gains = map(np.concatenate, zip(*candidates))
    moves = (
        seats.select(_OFFER)
        .take(rows)
        .append_column("wanted", patterns["pattern"].take(columns))
    )
    blocked_companies = moves["closed"].combine_chunks()
    move_indices = pc.list_parent_indices(blocked_companies)
    is_feasible = np.ones(len(moves), bool)
    incoming_companies = (
        patterns["major_firm"].combine_chunks().take(columns).take(move_indices)
    )
    is_feasible[
        move_indices.filter(
            pc.equal(blocked_companies.flatten(), incoming_companies)
        ).to_numpy()
    ] = False
    return moves.append_column("gain", pa.array(gains)).filter(is_feasible)


def _iter_improving_candidates(
    coefficients: np.ndarray, current_scores: np.ndarray, pattern_vectors: np.ndarray
) -> Iterator[tuple]:
    """Yield seat indices, improving pattern indices and a zero bid per strip, skipping seats that cannot improve."""
    improvable_seats = np.flatnonzero(
        coefficients.clip(min=0).sum(axis=1) - current_scores > MIN_GAIN / 2
    )
    for start in range(0, len(improvable_seats), SEATS_PER_STRIP):
        strip = improvable_seats[start : start + SEATS_PER_STRIP]
        rows, columns = (
            coefficients[strip] @ pattern_vectors.T
            > current_scores[strip, None] + MIN_GAIN / 2
        ).nonzero()
        yield strip[rows], columns, 0


def _iter_bid_candidates(seats: pa.Table, patterns: pa.Table) -> Iterator[tuple]:
    """Yield seat indices, the patterns bidding for each seat's pattern, and each bidder's maximum gain per strip."""
    bids = patterns["bids"].combine_chunks()
    target_patterns, gains = (field.to_numpy() for field in bids.flatten().flatten())
    bidders = pc.list_parent_indices(bids).to_numpy()
    sort_order = target_patterns.argsort()
    seat_patterns = seats["pattern"].to_numpy()
    starts, ends = (
        target_patterns.searchsorted(seat_patterns, side, sort_order)
        for side in ("left", "right")
    )
    seats_with_bids = np.flatnonzero(ends > starts)
    for start in range(0, len(seats_with_bids), SEATS_PER_STRIP):
        strip = seats_with_bids[start : start + SEATS_PER_STRIP]
        bid_indices = np.concatenate(
            [sort_order[starts[seat] : ends[seat]] for seat in strip]
        )
        yield strip.repeat(ends[strip] - starts[strip]), bidders[bid_indices], gains[
            bid_indices
        ]


def _find_improving_swaps(proposals: DataFrame, responses: DataFrame) -> DataFrame:
    side_sql = "(attendee_id, group_no, firm, closed, gain)"
    join_keys = ["event_id", "pattern", "wanted"]
    proposal_side = proposals.selectExpr(*join_keys, f"{side_sql} AS a")
    response_side = responses.selectExpr(
        "event_id",
        "wanted AS pattern",
        "pattern AS wanted",
        "attendee_id",
        f"{side_sql} AS b",
    )
    return salted_join(
        response_side, proposal_side, join_keys, "attendee_id", OFFERS_PER_BLOCK
    ).filter(
        f"""a.gain + b.gain > {MIN_GAIN} AND a.group_no != b.group_no
            AND NOT array_contains(a.closed, b.firm) AND NOT array_contains(b.closed, a.firm)"""
    )


def _resolve_swap_conflicts(swaps: DataFrame) -> DataFrame:
    """Keep only the swaps that rank best for both of their groups, breaking ties by hash."""
    moves_sql = "array((a.attendee_id, b.group_no AS new_group), (b.attendee_id, a.group_no AS new_group))"
    swap_sql = f"(round(a.gain + b.gain, 9) AS gain, xxhash64(a.attendee_id, b.attendee_id) AS lot, {moves_sql} AS moves)"
    candidates = swaps.selectExpr(
        "event_id",
        f"{swap_sql} AS swap",
        "explode(array(a.group_no, b.group_no)) AS group_no",
    )
    best_per_group = candidates.groupBy("event_id", "group_no").agg(
        F.max("swap")["moves"].alias("moves")
    )
    return (
        best_per_group.groupBy("event_id", "moves")
        .count()
        .filter("count = 2")
        .select("event_id", F.inline("moves"))
    )
