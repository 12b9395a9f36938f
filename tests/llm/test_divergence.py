"""Tests comparing the source divergence audit with brute-force sums over all terms. All text is synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemates.llm import divergence
from tablemates.llm.count_trees import CountForest
from tablemates.llm.divergence import AuditConfig, audit_sources
from tablemates.llm.terms import LETTER_TERM_PATTERN
from tests.llm.corpus import ODD_TEXTS, TextGenerator, documents, terms_in
from tests.support import rows


def make_count_forest(counts: np.ndarray) -> CountForest:
    return CountForest(
        len(counts),
        counts.shape[1].bit_length() - 1,
        *counts.nonzero(),
        counts[counts > 0],
    )


def brute_force_divergence(docs: list[tuple], config: AuditConfig) -> list[tuple]:
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for lang, source, text in docs:
        term_freqs[lang or ""][source or ""] += terms_in(text, LETTER_TERM_PATTERN)
        doc_freqs[lang or ""].update(terms_in(text, LETTER_TERM_PATTERN).keys())
    for lang, sources in term_freqs.items():
        vocabulary = [
            term for term, n in doc_freqs[lang].items() if n >= config.min_documents
        ]

        def normalize(counts: Counter) -> np.ndarray:
            smoothed = [counts[term] + config.smoothing for term in vocabulary]
            return np.array(
                [1 + 10**9 * count // sum(smoothed) for count in smoothed], int
            )

        for source, counts in sources.items():
            shares = normalize(counts)
            excess = shares - normalize(sum(sources.values(), Counter()))
            pairs = [
                (-abs(shares - normalize(sources[other])).sum(), other)
                for other in sources.keys() - {source}
            ]
            terms = [
                (-value, term)
                for value, term in zip(excess, vocabulary)
                if value > 0 and counts[term]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[: config.top_terms]),
            ):
                results += [
                    (lang, source, part, item, -int(key), rank)
                    for rank, (key, item) in enumerate(items, 1)
                ]
    return rows(results)


def test_tree_distances_match_dense_l1_distances():
    rng = np.random.default_rng(0)
    counts = rng.poisson(50 / np.arange(1, 257), (7, 256))
    counts[5], counts[6] = counts[0], 0
    forest = make_count_forest(counts)
    scales = np.array([0, 1, 2, 2, 1, 0, 2])
    weights = rng.integers(10**9, size=(3, len(forest.leaf_counts)))
    dense = weights[scales[:, None], np.searchsorted(forest.leaf_counts, counts)]
    left, right = np.triu_indices(7)
    assert (
        forest.distances(left, right, scales, weights).values
        == abs(dense[left] - dense[right]).sum(axis=1)
    ).all()


def test_deduplicates_identical_subtrees_and_pair_evaluations():
    forest = make_count_forest(
        np.tile([[1, 0, 0, 2], [1, 0, 2, 2], [1, 0, 0, 2]], 1024)
    )
    assert forest.n_nodes < 45 and forest.roots[0] == forest.roots[2]
    weights = forest.leaf_counts[None]
    different, identical = (
        forest.distances(np.array([0]), np.array([i]), np.zeros(3, int), weights)
        for i in (1, 2)
    )
    assert different.values.tolist() == [2048] and different.n_priced == 13
    assert identical.values.tolist() == [0] and identical.n_priced == 0


@pytest.mark.parametrize(
    ("height", "groups_per_block"), [(12, 20), (3, 2)], ids=["one tile", "many tiles"]
)
def test_audit_matches_brute_force(
    spark, cluster_scale, monkeypatch, height, groups_per_block
):
    monkeypatch.setattr(divergence, "STRETCH_HEIGHT", height)
    monkeypatch.setattr(divergence, "GROUPS_PER_BLOCK", groups_per_block)
    generator = TextGenerator(1)
    sources = ["hot"] * 4 + [None, "", "Z", "é", "\uffff", "🙂"]
    texts = [
        *ODD_TEXTS * 3,
        generator.text(30_000),
        *map(generator.text, range(1, 150)),
    ]
    docs = [
        (generator.choice(["xx", "xx", "", None]), generator.choice(sources), text)
        for text in texts
    ]
    docs += [
        ("xx", "silent", None),
        ("xx", "digits", "1 2"),
        *[("xx", source, "ka ka lo") for source in "aabb"],
    ]
    docs += [
        ("rare", "one", "once"),
        ("rare", "other", "twice twice"),
        *[("alone", "only", "word")] * 3,
    ]
    langs, source_names, texts = map(list, zip(*docs))
    conflicting_cols = dict.fromkeys(
        ["term", "count", "value", "item", "part", "rank", "tile"], F.lit("mine")
    )
    config = AuditConfig(min_documents=3, top_terms=7)
    result_df = audit_sources(
        documents(spark, texts, lang=langs, source=source_names).withColumns(
            conflicting_cols
        ),
        config,
    )
    assert rows(result_df) == brute_force_divergence(docs, config)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(documents(spark, [])).collect() == []


def test_shares_are_exact_when_intermediates_exceed_64_bits(spark):
    count, total = 3 * 10**13 - 6, 9 * 10**13
    share_df = spark.createDataFrame([(count, total)], "n long, mass long").select(
        AuditConfig().share("n", "mass")
    )
    assert (
        share_df.first()[0]
        == AuditConfig().shares(np.array([count]), np.array([total]))[0, 0]
        == 333_333_334
    )
