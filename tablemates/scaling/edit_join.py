"""Exact edit-distance join that avoids comparing all pairs of strings.

When a string is split into segments, ``k`` edits affect at most ``k`` of them. The other segments
stay intact, shifted by at most one position per edit. Each right string is indexed by a signature of
the remainder for every choice of ``k`` removed segments, and each left string probes every signature
it could match. The number of signatures per string does not depend on its length. This extends the
partition filter of Li, Deng, Wang and Feng ("Pass-Join", VLDB 2011).

Strings that share a signature differ only in the removed segments. Oversized buckets are not
compared pairwise: the same filter is applied again to the removed segments. Because an edit adds
or removes at most one character, two character bitmasks prune most remaining candidates before any
distance is computed.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import write_scratch_table
from tablemates.scaling.tasks import repartition_by_key

INTACT_SEGMENTS = 3
# Maximum number of right strings that a single probe is compared with directly.
MAX_BUCKET = 256


def edit_join(
    left: DataFrame, right: DataFrame, max_edits: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Join the distinct strings of two single-column DataFrames that are within ``max_edits`` of each other.

    The two columns must have different names. The result contains both, plus the exact ``edit_distance`` in
    code points.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    n_segments = max_edits + INTACT_SEGMENTS
    left_texts = _prepare_distinct_texts(left)
    right_texts = _prepare_distinct_texts(right)
    matches = []
    while True:
        probes = _generate_segment_signatures(
            left_texts, max_edits, n_segments, length_changes=(-1, 0, 1)
        )
        index = _generate_segment_signatures(
            right_texts, max_edits, n_segments, length_changes=(0,)
        )
        bucket_sizes = index.filter("can_be_cut_again").groupBy("remainder").count()
        hot_keys = write_scratch_table(
            bucket_sizes.filter(F.col("count") > max_bucket_size).select("remainder")
        )
        matches.append(
            _verify_candidate_pairs(
                probes, skew_join(index, hot_keys, "remainder", "left_anti"), max_edits
            )
        )
        if hot_keys.isEmpty():
            return (
                reduce(DataFrame.union, matches)
                .distinct()
                .toDF(*left.columns, *right.columns, "edit_distance")
            )
        left_texts, right_texts = (
            write_scratch_table(
                skew_join(signatures, hot_keys, "remainder", "left_semi").distinct()
            )
            for signatures in (probes, index)
        )


def _prepare_distinct_texts(texts: DataFrame) -> DataFrame:
    return (
        texts.toDF("text")
        .dropna()
        .distinct()
        .selectExpr("text", "0L AS remainder", "text AS part")
    )


def _char_bitmask(column: str) -> Column:
    """Return a bitmask with one bit set for each code point in the string, modulo 64."""
    return F.expr(
        f"aggregate(split({column}, ''), 0L, (mask, letter) -> mask | shiftleft(1L, ascii(letter)))"
    )


def _segment_layouts(
    max_edits: int, n_segments: int, length_changes: Sequence[int]
) -> list[tuple[tuple, tuple]]:
    """List the segments to remove and the shift after each. Shifts between adjacent removals affect no text."""
    layouts = {}
    for removed in combinations(range(n_segments), max_edits):
        for deltas in product(length_changes, repeat=max_edits):
            cuts, shifts = (-1, *removed, n_segments), (0, *accumulate(deltas))
            intact_shifts = tuple(
                shift
                for shift, (before, after) in zip(shifts, pairwise(cuts))
                if after > before + 1
            )
            layouts.setdefault((cuts, intact_shifts, shifts[-1]), []).append(shifts)
    return [
        (cuts, (*min(group, key=lambda shifts: sum(map(abs, shifts))), 0))
        for (cuts, *_), group in layouts.items()
    ]


def _generate_segment_signatures(
    df: DataFrame, max_edits: int, n_segments: int, length_changes: Sequence[int]
) -> DataFrame:
    """For each layout of ``part``, hash the remaining text and emit the removed text as the new ``part``.

    A layout specifies the segments to remove and the shift of the text after each. Segment boundaries
    are based on the part's length before those shifts.
    """
    layouts = ", ".join(
        f"named_struct('cut', array{cuts}, 'moved', array{shifts})"
        for cuts, shifts in _segment_layouts(max_edits, n_segments, length_changes)
    )

    def boundary_sql(segment: str, span_index: int) -> str:
        return f"(size * ({segment}) div {n_segments} + moved[{span_index}])"

    def substring_sql(start: str, end: str) -> str:
        return f"substring(part, {start} + 1, {end} - {start})"

    starts = [boundary_sql(f"cut[{i}] + 1", i) for i in range(max_edits + 1)]
    ends = [boundary_sql(f"cut[{i + 1}]", i) for i in range(max_edits + 1)]
    return (
        repartition_by_key(df, ["text"])
        .withColumn("letters", _char_bitmask("text"))
        .selectExpr("text", "letters", "remainder", "part", f"inline(array({layouts}))")
        .withColumn("size", F.expr(f"bigint(length(part)) - moved[{max_edits}]"))
        .selectExpr(
            "text",
            "letters",
            f"xxhash64(remainder, size, cut, {', '.join(map(substring_sql, starts, ends))}) AS remainder",
            f"concat({', '.join(map(substring_sql, ends, starts[1:]))}) AS part",
            f"size >= {n_segments} AS can_be_cut_again",
        )
    )


def _verify_candidate_pairs(
    probes: DataFrame, index: DataFrame, max_edits: int
) -> DataFrame:
    # Prevent a broadcast: Spark's size estimate ignores the many signatures per string.
    right = index.selectExpr(
        "remainder", "text AS other", "letters AS other_letters"
    ).hint("merge")
    lower_bound = F.expr(
        "greatest(bit_count(letters & ~other_letters), bit_count(other_letters & ~letters))"
    )
    distance = F.levenshtein("text", "other", max_edits)
    # Both sides come straight from a shuffle, so AQE can split a plain join, and its single numeric key sorts faster.
    candidates = probes.join(right, "remainder")
    return candidates.filter((lower_bound <= max_edits) & (distance >= 0)).select(
        "text", "other", distance
    )
