"""Audit how term distributions diverge between the sources of a corpus, per language.

A group is a (language, source) pair. Term IDs are assigned by descending frequency within each language, so that
small counts are adjacent. Each group's segment tree is split at a fixed height into term ID ranges (the ``stretch``
column). A task loads one range for a bounded number of groups into a ``CountForest``, and Spark sums the partial
distances. This bounds task size even with a large vocabulary, a skewed source or a large number of sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.llm.batches import to_list_array, run_starts, limit_batch_bytes
from tablemates.llm.columns import sanitized_text
from tablemates.llm.count_trees import CountForest
from tablemates.llm.sieve import prefilter_by_keys
from tablemates.llm.terms import COUNT_SLICE_BYTES, count_terms, sorted_slices
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.ordered import with_row_index
from tablemates.scaling.ranking import top_n_per_group
from tablemates.scaling.tasks import group_for_arrow, with_tiles

# Fixed-point scale for relative frequencies (parts per billion).
WHOLE = 1_000_000_000
STRETCH_HEIGHT = 12
GROUPS_PER_BLOCK = 20
GROUP = ["lang", "source"]
_TALLIES = "lang string, term string, n_docs long, n_uses long, uses array<struct<source:string,count:long>>"


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings: ``min_documents`` is the minimum document frequency per language; ``smoothing`` is additive."""

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50

    def __post_init__(self) -> None:
        if min(self.min_documents, self.smoothing, self.top_terms) < 1:
            raise ValueError(f"Impossible settings: {self}")

    def mass(self, n_uses: Column, n_terms: Column) -> Column:
        """Return the sum of smoothed counts over the vocabulary."""
        return n_uses + self.smoothing * n_terms

    def share(self, count: str, mass: str) -> Column:
        """Return a term's smoothed fixed-point frequency, at least 1. Decimals keep it exact for any count."""
        return F.expr(
            f"1 + (CAST({count} + {self.smoothing} AS DECIMAL(20)) * {WHOLE}) DIV {mass}"
        )

    def shares(self, counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
        """Compute ``share`` in NumPy for every combination of ``masses`` and ``counts``."""
        return (
            1
            + (counts.astype(object) + self.smoothing)
            * WHOLE
            // masses[:, None].astype(object)
        ).astype(np.int64)


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return exact, full-text divergence metrics: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Where ``part`` is ``pair``, the item is another source in the same language, and the value is the L1 distance
    between their relative term frequencies. Where it is ``term``, the item is one of the ``top_terms`` most
    overrepresented terms occurring in the source, and the value is its relative frequency there minus that in the
    language. Ranks start at 1, by descending value, with ties broken by item byte order. Terms contain no digits.

    Null texts, languages and sources are treated as empty. Groups without terms still produce pairs, with value 0
    if the language's vocabulary is empty. Duplicate rows are all counted. Empty input returns no rows, and only
    ``text``, ``lang`` and ``source`` are read.
    """
    rows = docs.select(*(sanitized_text(name).alias(name) for name in (*GROUP, "text")))
    with Scratch() as scratch:
        with limit_batch_bytes(docs.sparkSession, COUNT_SLICE_BYTES):
            partials = scratch.write(rows.mapInArrow(_count_batch_terms, _TALLIES))
        vocabulary = _vocabulary(partials, config, scratch)
        counts = scratch.write(
            _group_term_counts(partials, vocabulary), replaces=partials
        )
        groups = scratch.write(_group_stats(rows, counts, vocabulary, config))
        pairs = scratch.write(_pairwise_distances(groups, counts, config))
        order = [F.desc("value"), "item"]
        parts = {
            "pair": with_row_index(pairs, GROUP, order, "rank").withColumn(
                "rank", F.expr("int(rank + 1)")
            ),
            "term": top_n_per_group(
                _score_terms(groups, counts, config),
                GROUP,
                order,
                config.top_terms,
                "rank",
            ),
        }
        pair_df, term_df = (
            df.select(*GROUP, F.lit(name).alias("part"), "item", "value", "rank")
            for name, df in parts.items()
        )
        return write_scratch_table(pair_df.union(term_df))


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and per-source counts for each batch slice, language and term."""
    for docs in sorted_slices(batches, *GROUP):
        postings = count_terms(docs["text"], with_digits=False)
        if not len(postings.codes):
            continue
        langs, sources = (
            docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in GROUP
        )
        groups = np.cumsum(np.diff(langs << 32 | sources, prepend=0) != 0)
        lang_starts, group_starts = (
            run_starts(postings.codes << 32 | ids[postings.rows])
            for ids in (langs, groups)
        )
        by_source = [
            docs["source"].take(postings.rows[group_starts]),
            np.add.reduceat(postings.counts, group_starts),
        ]
        offsets = np.append(
            np.searchsorted(group_starts, lang_starts), len(group_starts)
        )
        yield pa.record_batch(
            {
                "lang": docs["lang"].take(postings.rows[lang_starts]),
                "term": postings.terms.take(postings.codes[lang_starts]),
                "n_docs": np.diff(lang_starts, append=len(postings.codes)),
                "n_uses": np.add.reduceat(postings.counts, lang_starts),
                "uses": to_list_array(
                    pa.StructArray.from_arrays(by_source, ["source", "count"]), offsets
                ),
            }
        )


def _vocabulary(
    partials: DataFrame, config: AuditConfig, scratch: Scratch
) -> DataFrame:
    """Return the terms that meet ``min_documents``, with their ``lang_count`` and per-language ``term_id``."""
    totals = partials.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_uses").alias("lang_count")
    )
    terms = scratch.write(
        totals.filter(F.col("n_docs") >= config.min_documents).drop("n_docs")
    )
    return scratch.write(
        with_row_index(terms, ["lang"], [F.desc("lang_count"), "term"], "term_id"),
        replaces=terms,
    )


def _group_term_counts(partials: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate partial counts into a ``count`` for each vocabulary term in each group where it occurs."""
    join_key = F.struct("lang", "term")
    candidates = prefilter_by_keys(
        partials.select("lang", "term", "uses"), join_key, vocabulary.select(join_key)
    )
    source_counts = skew_join(candidates, vocabulary, ["lang", "term"]).select(
        *vocabulary.columns, F.inline("uses")
    )
    return source_counts.groupBy(*vocabulary.columns, "source").agg(
        F.sum("count").alias("count")
    )


def _group_stats(
    rows: DataFrame, counts: DataFrame, vocabulary: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return every group in the input with its ``mass`` and its language's ``n_terms`` and ``lang_mass``."""
    lang_stats = vocabulary.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_uses")
    )
    totals = counts.groupBy(*GROUP).agg(F.sum("count").alias("uses"))
    groups = skew_join(
        skew_join(rows.select(*GROUP).distinct(), totals, GROUP, "left"),
        lang_stats,
        "lang",
        "left",
    )
    masses = (
        config.mass(F.col(f"{prefix}uses"), F.col("n_terms")).alias(f"{prefix}mass")
        for prefix in ("", "lang_")
    )
    return groups.fillna(0).select(*GROUP, "n_terms", *masses)


def _score_terms(
    groups: DataFrame, counts: DataFrame, config: AuditConfig
) -> DataFrame:
    excess = config.share("count", "mass") - config.share("lang_count", "lang_mass")
    scores = skew_join(counts, groups, GROUP).select(
        *GROUP, F.col("term").alias("item"), excess.alias("value")
    )
    return scores.filter("value > 0")


def _pairwise_distances(
    groups: DataFrame, counts: DataFrame, config: AuditConfig
) -> DataFrame:
    height = STRETCH_HEIGHT
    leaf = F.struct((F.col("term_id") % 2**height).alias("place"), "count")
    range_leaves = counts.groupBy(
        *GROUP, F.shiftright("term_id", height).alias("stretch")
    )
    range_leaves = range_leaves.agg(F.collect_list(leaf).alias("leaves"))
    last_range_id = F.shiftright(F.greatest(F.col("n_terms") - 1, F.lit(0)), height)
    term_ranges = groups.withColumn(
        "stretch", F.explode(F.sequence(F.lit(0).cast("long"), last_range_id))
    )
    tiled_ranges = with_tiles(
        term_ranges, ["lang", "stretch"], "source", GROUPS_PER_BLOCK
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, height, config)

    trees = skew_join(tiled_ranges, range_leaves, [*GROUP, "stretch"], "left")
    partial_distances = group_for_arrow(
        trees, ["lang", "stretch", "tile"]
    ).applyInArrow(compare, "lang string, one string, other string, value long")
    distances = partial_distances.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    return distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _compare_tile(tile: pa.Table, height: int, config: AuditConfig) -> pa.Table:
    """Compute the partial distance over one term ID range for each pair of groups uniquely assigned to this tile."""
    tile = tile.sort_by("source")
    first_row = tile.select(["n_terms", "stretch", "tile"]).slice(0, 1).to_pylist()[0]
    left, right = np.triu_indices(len(tile), 1)
    if len(set(first_row["tile"])) > 1:
        blocks = tile["block"].to_numpy()
        left, right = np.stack([left, right])[:, blocks[left] != blocks[right]]

    leaves = tile["leaves"].combine_chunks()
    positions, counts = (column.to_numpy() for column in leaves.flatten().flatten())
    forest = CountForest(
        len(tile), height, pc.list_parent_indices(leaves).to_numpy(), positions, counts
    )
    masses, scales = np.unique(
        np.maximum(tile["mass"].to_numpy(), 1), return_inverse=True
    )
    frequencies = config.shares(forest.leaf_counts, masses)
    # Padding leaves past the last term look like zero-count terms, so subtract their contribution.
    n_padding = max((first_row["stretch"] + 1 << height) - first_row["n_terms"], 0)
    padding_distances = n_padding * np.abs(
        frequencies[scales[left], 0] - frequencies[scales[right], 0]
    )
    distances = (
        forest.distances(left, right, scales, frequencies).values - padding_distances
    )
    key_cols = {
        "lang": tile["lang"].take(left),
        "one": tile["source"].take(left),
        "other": tile["source"].take(right),
    }
    return pa.table(key_cols | {"value": distances})
