"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablemates.llm import jaccard
from tablemates.llm.jaccard import (
    PartEnum,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tablemates.llm.linking import label_within_blocks
from tests.laws import find_components
from tests.llm.corpus import ODD_TEXTS, TextGenerator, collect_by_doc_id, documents
from tests.support import rows


def shingles_of(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate clusters near the threshold and across size bands, a transitive chain, and boilerplate-heavy texts."""
    generator = TextGenerator(1)
    texts = [*ODD_TEXTS, "A b", "a  B", "É", "é", "1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    for length in (9, 20, 33, 36, 40, 66, 70, 130, 140, 260, 600):
        words = generator.words(length)
        texts += [
            " ".join(words[: round((length - 4) * fraction) + 4])
            for fraction in (1, 0.76, 0.55, 0.4)
        ]
        for _ in range(30 if length == 140 else 5):
            changed = set(
                generator.sample(range(length), generator.randint(1, 1 + length // 25))
            )
            texts.append(
                " ".join(
                    f"new{generator.random()}" if i in changed else word
                    for i, word in enumerate(words)
                )
            )
    chain_words = generator.words(400)
    boilerplate = generator.text(80)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{boilerplate} {generator.text(length)}" for length in range(2, 60, 2)]
    return generator.sample(texts, len(texts)) + texts[-3:]


def find_similar_pairs(
    texts: list[str | None], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    sets = list(enumerate(map(shingles_of, texts)))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(90, parts=5, left_out=2), PartEnum(50, parts=2)],
    ids=str,
)
def test_signature_overlap_exceeds_slack_at_threshold(scheme):
    rng = np.random.default_rng(0)
    for union in [*range(1, 200), *rng.integers(200, 3000, 50).tolist()]:
        shingles = rng.integers(2**64, size=union, dtype=np.uint64)
        overlap = -(-union * scheme.threshold_pct // 100)
        for n_exclusive in {0, (union - overlap) // 2}:
            smaller = shingles[: n_exclusive + overlap]
            larger = shingles[n_exclusive:]
            band = scheme.bands(len(smaller))[-1]
            (a, slack_a), (b, slack_b) = scheme.signatures(
                smaller, band
            ), scheme.signatures(larger, band)
            assert band in scheme.bands(len(larger)) and len(
                np.intersect1d(a, b)
            ) > max(slack_a, slack_b)


@pytest.mark.parametrize("quick_signatures", [1, 8])
def test_components_match_brute_force(
    spark, cluster_scale, monkeypatch, texts, quick_signatures
):
    monkeypatch.setattr(jaccard, "QUICK_SIGNATURES", quick_signatures)
    components = find_components(range(len(texts)), find_similar_pairs(texts))
    expected = [
        (doc, len(shingles_of(texts[doc])), min(ids), doc == min(ids))
        for ids in components
        for doc in ids
    ]
    assert rows(jaccard_components(documents(spark, texts)).drop("text_key")) == sorted(
        expected
    )


def test_every_pair_is_listed_once(spark, cluster_scale, texts):
    pairs, membership = jaccard_pairs(documents(spark, texts), PartEnum(70))
    first_ids = [[other or "" for other in texts].index(text or "") for text in texts]
    edges = find_similar_pairs(texts, 70)
    assert rows(pairs) == [
        (i, j) for i, j in edges if (first_ids[i], first_ids[j]) == (i, j)
    ]
    assert rows(membership) == [
        (doc, first_ids[doc], sum(doc in edge for edge in edges))
        for doc in range(len(texts))
    ]


def test_drop_near_duplicates_keeps_lowest_id_per_group(spark):
    texts = [
        "one two",
        "One  two",
        "one two",
        "",
        "",
        None,
        "other",
        "alone",
        "other",
        "tied",
        "TIED",
    ]
    deduped = drop_near_duplicates(
        documents(spark, texts, doc_id=[7, 3, None, 1, 2, 4, 7, None, 7, 8, 8])
    )
    assert collect_by_doc_id(deduped, "text") in [
        ["", "", "One  two", None, "other", tied, "alone"] for tied in ("tied", "TIED")
    ]


def test_comparisons_scale_subquadratically_on_templated_pages(spark):
    comparisons = spark.sparkContext.accumulator(0)
    generator = TextGenerator(2)

    class CountingPartEnum(PartEnum):
        def comparer(self, sets: pa.Array):
            are_linked = PartEnum.comparer(self, sets)
            return lambda left, right: comparisons.add(len(left)) or are_linked(
                left, right
            )

    def make_page() -> str:
        changed = generator.sample(range(200), 9)
        return " ".join(
            f"own{generator.random()}" if i in changed else f"word{i}"
            for i in range(200)
        )

    counts = []
    template = " ".join(f"word{i}" for i in range(200))
    for size in (1000, 2000):
        jaccard_components(
            documents(spark, [template, *(make_page() for _ in range(size))]),
            CountingPartEnum(),
        )
        counts.append(comparisons.value - sum(counts))
    assert counts[1] < min(2.5 * counts[0], 10 * 2000)


def test_leading_outlier_does_not_split_component(spark):
    def make_comparer(payloads: pa.Array):
        is_duplicate = payloads.to_numpy(zero_copy_only=False)
        return lambda left, right: is_duplicate[left] & is_duplicate[right]

    nodes = spark.range(3000).selectExpr(
        "id AS node", "8 AS n_bytes", "id > 0 AS payload"
    )
    members = nodes.selectExpr(
        "node", "n_bytes", "explode(if(payload, array(1, 2), array(1))) AS bucket"
    )
    assert rows(
        label_within_blocks(members, nodes, make_comparer)
        .groupBy("label")
        .count()
        .select("count")
    ) == [(2999,)]


def test_connects_large_component_with_linear_work_and_bounded_task_size(spark):
    comparisons = spark.sparkContext.accumulator(0)
    oversized_blocks = spark.sparkContext.accumulator(0)

    def make_comparer(payloads: pa.Array):
        oversized_blocks.add(len(payloads) > 1000)

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            comparisons.add(len(right))
            return np.ones(len(right), bool)

        return are_linked

    nodes = spark.range(30_000).select(
        F.col("id").alias("node"),
        F.lit(8).alias("n_bytes"),
        F.lit("x").alias("payload"),
    )
    labels = label_within_blocks(
        nodes.drop("payload").withColumn("bucket", F.lit(1)), nodes, make_comparer
    )
    assert rows(labels.groupBy("label").count().select("count")) == [(30_000,)]
    assert comparisons.value < 31_000 and not oversized_blocks.value
