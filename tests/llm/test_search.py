"""Compare ranked search with brute-force scoring of every query-document pair. All texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemates.llm import search as searching
from tablemates.llm.search import (
    Bm25,
    Postings,
    accumulate_scores,
    build_index,
    rank_documents,
    search,
)
from tablemates.llm.terms import LETTER_TERM_PATTERN, TERM_PATTERN, count_terms
from tests.llm.corpus import ODD_TEXTS, TextGenerator, documents, terms_in
from tests.support import rows

QUERIES_SCHEMA = "query_id long, text string"


def brute_force_search(
    docs: list[tuple], queries: list[tuple], k: int, bm25: Bm25 = Bm25()
) -> list[tuple]:
    doc_terms = [(doc_id, terms_in(text)) for doc_id, text in docs if terms_in(text)]
    n_docs = len(doc_terms)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def score(query_terms: set[str], term_freqs: Counter) -> int:
        length_norm = bm25.k1_tenths * (
            100 - bm25.b_pct + bm25.b_pct * term_freqs.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms & term_freqs.keys()
        )

    hits = []
    for query_id in {query_id for query_id, _ in queries}:
        query_terms = {
            term for qid, text in queries if qid == query_id for term in terms_in(text)
        }
        top_k = rows(
            (-score(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in doc_terms
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows(hits)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and queries that cover score ties, duplicates, null IDs and very long texts."""
    generator = TextGenerator(1)
    texts = [
        *ODD_TEXTS,
        generator.text(40_000),
        *map(generator.text, range(1, 200)),
        *["Tied, tied 42."] * 25,
    ]
    docs = [
        (None if i % 50 == 7 else 1000 - 7 * i, text) for i, text in enumerate(texts)
    ]
    query_texts = [
        *ODD_TEXTS,
        "42 TIED",
        "unheard",
        generator.text(5000),
        *map(generator.text, range(1, 40)),
    ]
    return docs + docs[20:23], [
        *enumerate(query_texts),
        (None, "a again"),
        (4, "a"),
        (5, "ka lo"),
    ]


def make_documents_df(spark, docs: list[tuple]):
    return documents(
        spark, [text for _, text in docs], doc_id=[doc_id for doc_id, _ in docs]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aZ09 _-\x00\x1f\x7fÉé🙂\xa0\n", max_size=30), max_size=5),
    st.booleans(),
)
def test_term_counts_match_regex_reference(texts, with_digits):
    result = count_terms(pa.array(["skipped", *texts])[1:], with_digits)
    actual = zip(
        result.rows.tolist(),
        result.terms.take(result.codes).to_pylist(),
        result.counts.tolist(),
    )
    expected = [
        terms_in(text, TERM_PATTERN if with_digits else LETTER_TERM_PATTERN)
        for text in texts
    ]
    assert rows(actual) == rows(
        (row, *item) for row, terms in enumerate(expected) for item in terms.items()
    )


def test_top_k_matches_brute_force(spark, corpus):
    docs, queries = corpus
    conflicting_cols = dict.fromkeys(
        ["term", "score", "rank", "segment", "block", "rows"], F.lit("mine")
    )
    ranked_df = rank_documents(
        make_documents_df(spark, docs).withColumns(conflicting_cols),
        spark.createDataFrame(queries, QUERIES_SCHEMA).withColumns(
            conflicting_cols | {"doc_id": F.lit(1)}
        ),
    )
    assert rows(ranked_df) == brute_force_search(docs, queries, 10)


def test_stored_index_supports_multiple_query_blocks_without_broadcast(
    spark, cluster_scale, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(searching, "TERMS_PER_BLOCK", 100)
    monkeypatch.setattr(searching, "MAX_BROADCAST_BYTES", 0)
    docs = corpus[0]
    queries = [(f"q{query_id}", text) for query_id, text in corpus[1]]
    build_index(make_documents_df(spark, docs).repartition(9)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = spark.createDataFrame(queries, ["query_id", "text"])
    for k, bm25 in ((1, Bm25()), (30, Bm25(12, 75))):
        assert rows(search(index_df, queries_df, k, bm25)) == brute_force_search(
            docs, queries, k, bm25
        )


def test_term_in_every_document_scores_zero(spark):
    docs_df = documents(spark, ["common"] * 999 + ["common rare"])
    ranked_df = rank_documents(
        docs_df,
        spark.createDataFrame([(1, "common"), (2, "rare common")], QUERIES_SCHEMA),
    )
    assert rows(ranked_df.drop("score")) == [(2, 1, 999)]


def test_empty_inputs_return_no_results(spark):
    for texts, queries in (([], [(1, "a")]), (["a"], []), ([None, "?!"], [(1, "a")])):
        ranked_df = rank_documents(
            documents(spark, texts), spark.createDataFrame(queries, QUERIES_SCHEMA)
        )
        assert (
            ranked_df.columns == ["query_id", "rank", "doc_id", "score"]
            and ranked_df.collect() == []
        )


def test_common_terms_only_update_existing_accumulators():
    rare = Postings(np.arange(0, 5000, 1000), np.array([90, 80, 70, 20, 10]), 90)
    common = Postings(np.arange(5000), np.arange(5000) // 250, 19)
    candidates, scores = accumulate_scores([rare, common], 5000, k=2)
    assert dict(zip(candidates.tolist(), scores.tolist())) == {
        0: 90,
        1000: 84,
        2000: 78,
    }


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 3), min_size=1), min_size=1
    ),
    st.integers(1, 4),
)
def test_pruning_keeps_top_k_documents_including_ties(term_scores, k):
    postings = [
        Postings(*np.array(sorted(by_row.items())).T, max(by_row.values()))
        for by_row in term_scores
    ]
    expected = np.array(
        [sum(by_row.get(row, 0) for by_row in term_scores) for row in range(12)]
    )
    candidates, scores = accumulate_scores(postings, 12, k)
    assert (scores == expected[candidates]).all() and len(set(candidates)) == len(
        candidates
    )
    assert set(np.flatnonzero(expected >= max(np.sort(expected)[-k], 1))) <= set(
        candidates
    )
