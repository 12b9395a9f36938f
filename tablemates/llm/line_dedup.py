"""Near-duplicate line removal using a deletion-neighbourhood join built from native Spark functions.

A variant of a line marks ``max_edits`` positions and optionally deletes the character at each. Two lines are
within the edit distance if and only if they share a variant with the same positions (Bocek, Hunt and Stiller,
"Fast similarity search in large dictionaries", 2007). All lines sharing a variant are therefore near duplicates,
so each is verified only against the earliest one rather than pairwise.

A line has two variants per character, and nearly all are unique. For one edit, candidates are pruned
coarse to fine with no false negatives: first half of the line is deleted, then progressively smaller
blocks, and single characters only from a block whose surrounding context matches another line's.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.llm.columns import (
    WORD_PATTERN,
    let,
    record,
    text_key,
    sanitized_text,
    with_lookup,
)
from tablemates.llm.sieve import filter_by_keys
from tablemates.scaling.joins import rows_with_duplicate_key, skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.tasks import repartition_by_key
from tablemates.session import limit_broadcast_threshold

# Line lengths are rounded down to a multiple of this for splitting, so that most lines have only one block layout.
LENGTH_STEP = 16
# Each pass splits a gap into at most MAX_BLOCKS blocks, until none is longer than MAX_GAP.
MAX_BLOCKS, MAX_GAP = 32, 256


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from ``text``, and list their line numbers in ``removed_lines``.

    No rows are dropped. Null and empty texts are unchanged, and a text with all its lines removed becomes
    empty. Rows with the same ``doc_id`` and text count as one document and get the same result. Empty input gives
    empty output, and other columns are preserved. A text is never split across tasks, so the longest must fit in one.
    """
    with limit_broadcast_threshold(docs.sparkSession), Scratch() as scratch:
        by_document = _find_duplicate_lines(docs, max_edits, scratch).groupBy(
            "place.doc_id", "place.text_key"
        )
        removed = write_scratch_table(
            by_document.agg(F.sort_array(F.collect_set("place.line_no")).alias("lines"))
        )

    def remove_lines(matched: Column) -> Column:
        def join_remaining(lines: Column) -> Column:
            line_numbers = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), matched["lines"]
            )
            return F.array_join(
                F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
            )

        text = F.when(matched.isNull(), F.col("text")).otherwise(
            let(F.split(sanitized_text(), "\n"), join_remaining)
        )
        return record(text=text, removed_lines=F.coalesce(matched["lines"], F.array()))

    return with_lookup(
        docs, removed, {"doc_id": F.col("doc_id"), "text_key": text_key()}, remove_lines
    )


def repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Find lines within ``max_edits`` character edits of any earlier line in the corpus, even a removed one.

    Returns ``doc_id``, a zero-based ``line_no``, ``earlier_doc_id``, ``earlier_line_no`` and ``edits``. Lines are
    ordered by ``doc_id``, nulls first, then by line number; texts with the same id are ordered by their hash.
    Lines without a word are ignored. A ``max_edits`` above 1 generates about ``length ** max_edits`` variants
    per line and is only practical for short lines.
    """
    with limit_broadcast_threshold(docs.sparkSession), Scratch() as scratch:
        duplicates = _find_duplicate_lines(docs, max_edits, scratch)
        best_matches = duplicates.groupBy("place").agg(
            F.min(F.struct("edits", "earlier")).alias("to")
        )
        earlier_cols = [
            F.col(f"to.earlier.{name}").alias(f"earlier_{name}")
            for name in ("doc_id", "line_no")
        ]
        return write_scratch_table(
            best_matches.select(
                "place.doc_id", "place.line_no", *earlier_cols, "to.edits"
            )
        )


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """Return rows of ``place``, ``earlier`` and ``edits``. Identical lines are deduplicated first on a 128-bit hash."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    line, lines = F.col("line"), _explode_lines(docs)
    half_hashes = F.transform(
        _cuts(line, lambda length: F.greatest(length / 2, F.lit(1))),
        lambda cut: _context_hash(line, cut),
    )
    digest = {"high": F.xxhash64(line), "low": F.xxhash64(F.lit(1), line)}
    hashed = scratch.write(
        lines.withColumns({**digest, "halves": half_hashes}).drop("line")
    )
    distinct = scratch.write(
        hashed.groupBy(*digest).agg(
            F.min(F.struct("place", "halves")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    first_occurrences = distinct.filter("copies > 1").select(
        *digest, F.col("first.place").alias("earlier")
    )
    exact_duplicates = skew_join(hashed, first_occurrences, list(digest)).filter(
        "place != earlier"
    )
    exact_duplicates = exact_duplicates.select(
        "place", "earlier", F.lit(0).alias("edits")
    )
    if max_edits == 0:
        return exact_duplicates

    candidates = distinct.select("first.place")
    if max_edits == 1:
        candidates = rows_with_duplicate_key(
            distinct.select("first.place", F.explode("first.halves").alias("half")),
            "half",
        )
    line_key = F.xxhash64("place")
    candidates = filter_by_keys(
        lines, line_key, scratch.write(candidates.select(line_key.alias("place")))
    )
    gaps = scratch.write(
        candidates.select("place", F.lit(0).alias("context"), line.alias("gap"))
    )
    while max_edits == 1 and not gaps.filter(F.length("gap") > MAX_GAP).isEmpty():
        gaps = scratch.write(
            rows_with_duplicate_key(_split_gaps(gaps), "context"), replaces=gaps
        )
    return exact_duplicates.union(
        _verify_near_duplicates(repartition_by_key(gaps, ["place"]), max_edits)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    split_docs = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        F.split(sanitized_text(), "\n").alias("lines"),
    )
    lines = split_docs.select(
        "doc_id", "text_key", F.posexplode_outer("lines").alias("line_no", "line")
    )
    line_id = F.struct("doc_id", "text_key", "line_no").alias("place")
    return lines.filter(F.col("line").rlike(WORD_PATTERN)).select(line_id, "line")


def _cuts(line: Column, block_size_fn: Callable[[Column], Column]) -> Column:
    """List every single-block deletion as the remaining prefix length (``head``) and suffix length (``tail``).

    Blocks are laid out for the line's rounded length, and for that of a line one character shorter. Two
    lines one edit apart therefore share a layout, and match outside the block that contains the edit.
    """

    def build_layout(length: Column) -> Column:
        size = block_size_fn(length).cast("int")
        starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), size)
        return F.transform(
            starts,
            lambda start: record(
                head=start,
                tail=F.greatest(length - start - size, F.lit(0)),
                layout=length,
            ),
        )

    def round_lengths(length: Column) -> Column:
        return F.array_distinct(
            F.array(*(value - value % LENGTH_STEP for value in (length, length - 1)))
        )

    return F.flatten(F.transform(let(F.length(line), round_lengths), build_layout))


def _context_hash(line: Column, cut: Column) -> Column:
    return F.xxhash64(cut, F.left(line, cut["head"]), F.right(line, cut["tail"]))


def _split_gaps(gaps: DataFrame) -> DataFrame:
    """Split each ``gap`` into blocks, and return each as a new gap with a hash of its full surrounding ``context``."""
    gap, cut = F.col("gap"), F.col("cut")
    cuts = _cuts(
        gap,
        lambda length: F.greatest(
            F.sqrt(length), length / MAX_BLOCKS, F.lit(LENGTH_STEP)
        ),
    )
    block = F.substring(
        gap, cut["head"] + 1, F.col("length") - cut["head"] - cut["tail"]
    )
    exploded = gaps.withColumn("length", F.length(gap)).withColumn(
        "cut", F.explode_outer(cuts)
    )
    return exploded.select(
        "place",
        F.xxhash64("context", _context_hash(gap, cut)).alias("context"),
        block.alias("gap"),
    )


def _verify_near_duplicates(gaps: DataFrame, max_edits: int) -> DataFrame:
    """Join the gaps on their deletion variants, and verify each one's edit distance to the variant's earliest gap."""
    position, remaining = F.col("spot"), F.col("rest")
    variants = gaps.withColumns(
        {"spot": F.lit(0), "rest": F.col("gap"), "marks": F.col("context")}
    )
    shortened = F.overlay(remaining, F.lit(""), position + 1, 1)
    next_variants = F.when(
        position < F.length(remaining), F.array(remaining, shortened)
    ).otherwise(F.array(remaining))
    for _ in range(max_edits):
        variants = (
            variants.withColumn(
                "spot", F.explode(F.sequence(position, F.length(remaining)))
            )
            .withColumn("rest", F.explode(next_variants))
            .withColumn("marks", F.xxhash64("marks", position))
        )
    gap_struct = F.struct("place", "context", "gap").alias("own")
    variants = variants.select(
        F.xxhash64("marks", remaining).alias("variant"), gap_struct
    )
    variant_groups = variants.groupBy("variant").agg(
        F.min("own").alias("first"), F.count("*").alias("holders")
    )
    edit_distance = F.levenshtein("own.gap", "first.gap", max_edits)
    # Force a sort-merge join: Spark's size estimate ignores the many variants per gap and could trigger a broadcast.
    return (
        skew_join(
            variants, variant_groups.filter("holders > 1").hint("merge"), "variant"
        )
        .filter("own.place != first.place AND own.context = first.context")
        .select(
            "own.place",
            F.col("first.place").alias("earlier"),
            edit_distance.alias("edits"),
        )
        .filter("edits >= 0")
    )
