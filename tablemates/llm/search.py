"""Ranked lexical search: exact BM25 top-k retrieval using term-at-a-time scoring with accumulator pruning.

The inverted index is a table of postings, partitioned by document into segments of bounded size, so a term that
occurs in every document does not become a hot key. Within a segment, query terms are processed rarest first. New
accumulators are created only while the remaining terms could still raise an unseen document to the k-th partial
score. After that, only the remaining candidates are looked up in the long posting lists (Moffat and Zobel, TOIS
1996; Turtle and Flood, IPM 1995). Scoring uses corpus-wide statistics, so the union of the per-segment top k
contains the global top k.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemates.llm.batches import (
    to_list_array,
    to_flat_view,
    offsets_to_row_indices,
    run_starts,
    limit_batch_bytes,
)
from tablemates.llm.columns import sanitized_text
from tablemates.llm.terms import (
    COUNT_SLICE_BYTES,
    count_terms,
    sorted_slices,
    extract_terms,
)
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.ranking import top_n_per_group
from tablemates.scaling.tasks import group_for_arrow

# Each task processes one segment and a block of queries with about this many terms.
TERMS_PER_BLOCK = 200_000
# Query terms are broadcast up to this total size. Larger sets use a shuffle join with the index.
MAX_BROADCAST_BYTES = 16 << 20
# Sentinel term that lists all documents in a segment, with their lengths as counts. Real terms are never empty.
EVERY_DOCUMENT = ""
_BYTES_PER_ASKED_TERM = 64
_INDEX = "segment long, term string, n_docs long, n_uses long, rows array<int>, counts array<int>, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order."""

    k1_tenths: int = 8
    b_pct: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_pct <= 100:
            raise ValueError(f"Impossible settings: {self}")

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the IDF weight of a term that occurs in ``doc_freq`` of ``n_docs`` documents."""
        return F.floor(1000 * F.log(float(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def dampings(
        self, doc_lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, for a corpus of ``n_terms`` term occurrences."""
        relative_lengths = doc_lengths.astype(object) * (self.b_pct * n_docs) // n_terms
        return self.k1_tenths * (100 - self.b_pct + relative_lengths.astype(np.int64))

    def gains(
        self, weights: np.ndarray, counts: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        counts = counts.astype(np.int64)
        return weights * (1_000_000_000 * counts // (1000 * counts + length_norms))


class Postings(NamedTuple):
    """A term's posting list: the sorted ``rows``, their score contributions and the maximum contribution."""

    rows: np.ndarray
    gains: np.ndarray
    bound: int


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Build a temporary index of the documents and run ``search`` on it."""
    with Scratch() as scratch, limit_batch_bytes(docs.sparkSession, COUNT_SLICE_BYTES):
        return search(scratch.write(build_index(docs)), queries, k, scoring)


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of the full texts without a shuffle, with one row per segment and term.

    Persist the table before searching it; it can then be reused across searches. Null and empty texts have no terms
    and are skipped. Duplicate rows are indexed as separate documents. Only ``doc_id`` and ``text`` are read.
    """
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(_build_segments, _INDEX)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each query.

    Only positive scores are returned, and ties are broken by ascending ``doc_id``, nulls last. Rows with the same
    ``query_id``, including null, form a single query, whose terms are deduplicated regardless of text length.
    A null or empty query returns no hits, as does an empty index. Only ``query_id`` and ``text`` are read
    from ``queries``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Scratch() as scratch:
        term_array = F.array_append(
            F.array_distinct(extract_terms(sanitized_text())), EVERY_DOCUMENT
        )
        query_terms = scratch.write(
            queries.select("query_id", F.explode(term_array).alias("term")).distinct()
        )
        n_query_terms, n_bytes = query_terms.agg(
            F.count("*"), F.sum(F.octet_length("term") + _BYTES_PER_ASKED_TERM)
        ).first()

        def broadcast_if_small(terms: DataFrame) -> DataFrame:
            return (
                F.broadcast(terms) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else terms
            )

        term_stats = skew_join(
            index,
            broadcast_if_small(query_terms.select("term").distinct()),
            "term",
            "left_semi",
        ).groupBy("term")
        term_stats = scratch.write(
            term_stats.agg(
                F.sum("n_docs").alias("n_docs"), F.sum("n_uses").alias("n_uses")
            )
        )
        n_docs, n_terms = term_stats.filter(F.col("term") == EVERY_DOCUMENT).drop(
            "term"
        ).first() or (0, 0)
        weights = term_stats.select(
            "term", scoring.weight(F.col("n_docs"), n_docs).alias("weight")
        )

        block = F.pmod(
            F.xxhash64("query_id"),
            F.lit(max(math.ceil(n_query_terms / TERMS_PER_BLOCK), 1)),
        ).alias("block")
        block_terms = query_terms.groupBy(block, "term").agg(
            F.collect_list(F.struct("query_id")).alias("askers")
        )
        postings = skew_join(
            index.drop("n_docs", "n_uses"),
            broadcast_if_small(skew_join(block_terms, weights, "term")),
            "term",
        )

        def search_segment(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, k, scoring, n_docs, n_terms)

        schema = StructType(
            [
                query_terms.schema["query_id"],
                *StructType.fromDDL("doc_id long, score long"),
            ]
        )
        hits = group_for_arrow(postings, ["segment", "block"]).applyInArrow(
            search_segment, schema
        )
        top_hits = top_n_per_group(
            hits, ["query_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
        )
        return write_scratch_table(
            top_hits.select("query_id", "rank", "doc_id", "score")
        )


def accumulate_scores(
    posting_lists: Sequence[Postings], n_rows: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate rows left after pruning and their exact scores. The top ``k`` are always included."""
    scores = np.zeros(n_rows, np.int64)
    is_candidate = np.zeros(n_rows, bool)
    candidates = np.empty(0, np.int32)
    remaining_bound = sum(postings.bound for postings in posting_lists)
    kth_score = 0
    for rows, contributions, bound in posting_lists:
        # An unseen document that can only equal the k-th score may win the tie-break, so it still gets an accumulator.
        if remaining_bound >= kth_score:
            candidates = np.concatenate([candidates, rows[~is_candidate[rows]]])
            is_candidate[rows] = True
            scores[rows] += contributions
        else:
            candidates = candidates[scores[candidates] + remaining_bound >= kth_score]
            positions = np.minimum(rows.searchsorted(candidates), len(rows) - 1)
            scores[candidates] += contributions[positions] * (
                rows[positions] == candidates
            )
        remaining_bound -= bound
        if len(candidates) >= k:
            kth_score = np.partition(scores[candidates], -k)[-k]
    return candidates, scores[candidates]


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one index segment per slice. Rows are sorted by ``doc_id``, so ties can be broken by row index."""
    for segment_id, docs in enumerate(
        sorted_slices(batches, "doc_id"), TaskContext.get().partitionId() << 32
    ):
        term_counts = count_terms(docs["text"], with_digits=True)
        if not len(term_counts.codes):
            continue
        doc_lengths = np.bincount(term_counts.rows, term_counts.counts).astype(np.int64)
        nonempty_rows = np.flatnonzero(doc_lengths)
        starts = run_starts(term_counts.codes)
        doc_ids = to_list_array(docs["doc_id"], np.array([0, len(docs)]))
        yield _build_index_batch(
            segment_id,
            pa.array([EVERY_DOCUMENT]),
            np.zeros(1, np.intp),
            nonempty_rows,
            doc_lengths[nonempty_rows],
            doc_ids,
        )
        terms = term_counts.terms.take(term_counts.codes[starts])
        yield _build_index_batch(
            segment_id,
            terms,
            starts,
            term_counts.rows,
            term_counts.counts,
            pa.nulls(len(terms), doc_ids.type),
        )


def _build_index_batch(
    segment: int,
    terms: pa.Array,
    starts: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
    doc_ids: pa.Array,
) -> pa.RecordBatch:
    offsets = np.append(starts, len(rows))
    return pa.record_batch(
        {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "n_docs": np.diff(offsets),
            "n_uses": np.add.reduceat(counts, starts),
            "rows": to_list_array(rows.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
            "doc_ids": doc_ids,
        }
    )


def _search_segment(
    segment: pa.Table, k: int, scoring: Bm25, n_docs: int, n_terms: int
) -> pa.Table:
    """Return the top ``k`` documents in one segment for each query in one block."""
    is_sentinel = pc.equal(segment["term"], EVERY_DOCUMENT)
    sentinel_row = segment.filter(is_sentinel)
    doc_ids, nonempty_rows, doc_lengths = (
        sentinel_row[name][0].values for name in ("doc_ids", "rows", "counts")
    )
    length_norms = np.zeros(len(doc_ids), np.int64)
    length_norms[nonempty_rows.to_numpy()] = scoring.dampings(
        doc_lengths.to_numpy(), n_docs, n_terms
    )

    terms_by_idf = segment.filter(pc.invert(is_sentinel)).sort_by(
        [("weight", "descending")]
    )
    (rows, offsets), (counts, _) = (
        to_flat_view(terms_by_idf[name].combine_chunks()) for name in ("rows", "counts")
    )
    contributions = scoring.gains(
        terms_by_idf["weight"].to_numpy()[offsets_to_row_indices(offsets)],
        counts,
        length_norms[rows],
    )
    posting_lists = [
        Postings(rows[a:b], contributions[a:b], int(contributions[a:b].max()))
        for a, b in pairwise(offsets.tolist())
    ]

    queries_by_term = terms_by_idf["askers"].combine_chunks()
    query_ids = (
        queries_by_term.flatten()
        .field("query_id")
        .dictionary_encode(null_encoding="encode")
    )
    postings_by_query = [[] for _ in range(len(query_ids.dictionary))]
    for query_idx, term_idx in zip(
        query_ids.indices.to_pylist(),
        pc.list_parent_indices(queries_by_term).to_pylist(),
    ):
        postings_by_query[query_idx].append(posting_lists[term_idx])

    hits = [np.empty((3, 0), np.int64)]
    for query_idx, query_postings in enumerate(postings_by_query):
        candidates, scores = accumulate_scores(query_postings, len(doc_ids), k)
        top_k = np.lexsort([candidates, -scores])[: min(k, np.count_nonzero(scores))]
        hits.append(
            np.stack([np.full(len(top_k), query_idx), candidates[top_k], scores[top_k]])
        )
    query_indices, doc_rows, scores = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "query_id": query_ids.dictionary.take(query_indices),
            "doc_id": doc_ids.take(doc_rows),
            "score": scores,
        }
    )
