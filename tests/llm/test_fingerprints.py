"""Tests for edit fingerprint properties, exact distance checks, and classes against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemates.llm import fingerprints, queries
from tablemates.llm.anchors import AnchoredWalkSketcher
from tablemates.llm.banding import merge_saturated_buckets
from tablemates.llm.edit_distance import (
    EditDistanceChecker,
    aligns_within,
    bounded_distance,
)
from tablemates.llm.fingerprints import (
    EditEmbedding,
    edit_classes,
    text_symbols,
    with_fingerprints,
)
from tablemates.scaling.lineage import Scratch
from tests.laws import find_components, edit_distance
from tests.llm.corpus import ODD_TEXTS, TextGenerator, collect_by_doc_id, documents
from tests.support import recorded_plans, rows, spy_on


def close_pairs(
    texts: list[str | None], max_edit_share: float
) -> list[tuple[int, int]]:
    left, right = np.triu_indices(len(texts), 1)
    are_close = EditDistanceChecker(
        pa.array([text or "" for text in texts]), max_edit_share
    )(left, right)
    return list(zip(left[are_close].tolist(), right[are_close].tolist()))


def anchored_bands(texts: list[str], max_edit_share: float = 0.1) -> list[set[int]]:
    sketcher = AnchoredWalkSketcher(max_edit_share)
    bands = [set() for _ in texts]
    for scale, row_indices, samples in sketcher.sketches(
        *text_symbols(pa.array(texts))
    ):
        for row_index, keys in zip(
            row_indices, sketcher.bands(samples, scale).tolist()
        ):
            bands[row_index].update(keys)
    return bands


@pytest.mark.parametrize("seed", range(8))
def test_bounded_distance_is_exact_and_greedy_alignment_never_underestimates(seed):
    generator = TextGenerator(seed)
    text = generator.text(90)
    shorter, longer = sorted(
        [text, generator.edited(text[5 * seed :], 10 * seed)], key=len
    )
    distance = edit_distance(longer, shorter)
    for limit in range(len(longer) - len(shorter), distance + 20):
        assert min(bounded_distance(longer, shorter, limit), limit + 1) == min(
            distance, limit + 1
        )
        assert limit >= distance or not aligns_within(longer, shorter, limit)
    assert aligns_within(longer, shorter, distance + 20)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.text("ab🙂", max_size=40),
    st.text("ab🙂", max_size=40),
    st.text("a", max_size=60),
)
def test_bounded_check_matches_edit_distance(a, b, middle):
    a = a[:5] + middle + a[5:]
    b = b[:3] + middle + b[3:]
    distance = edit_distance(a, b)
    length = max(len(a), len(b))
    for limit in {distance - 1, distance, length // 10} & set(range(length)):
        assert bool(close_pairs([a, b], (limit + 0.5) / length)) == (distance <= limit)


def test_large_batch_lower_bound_has_no_false_negatives():
    generator = TextGenerator(3)
    passage = generator.text(150)
    texts = [
        generator.edited(
            passage[:pos] + generator.text(50)[:length] + passage[pos + n_deleted :],
            length % 7,
        )
        for pos, n_deleted in ((0, 0), (300, 0), (300, 60), (len(passage), 0))
        for length in range(0, 300, 23)
    ]
    checker = EditDistanceChecker(pa.array(texts), 0.1)
    batched = close_pairs(texts, 0.1)
    assert batched == [
        pair
        for pair in zip(*np.triu_indices(len(texts), 1))
        if checker(*np.reshape(pair, (2, 1)))
    ]
    assert 100 < len(batched) < 1000


def test_fingerprint_is_independent_of_row_order_and_partitioning(spark):
    texts = [
        *ODD_TEXTS,
        *(TextGenerator(seed).text(10 + 40 * seed) for seed in range(8)),
    ]
    expected = collect_by_doc_id(
        with_fingerprints(documents(spark, texts).coalesce(1)), "fingerprint"
    )
    assert (
        collect_by_doc_id(
            with_fingerprints(documents(spark, texts[::-1]).repartition(7)),
            "fingerprint",
        )
        == expected[::-1]
    )
    assert len(set(expected)) == len({text or "" for text in texts})


def test_similarity_decreases_with_edits_at_any_position(spark):
    generator = TextGenerator(1)
    embedding = EditEmbedding()
    pairs = [
        (edits, text, generator.edited(text, edits))
        for edits in (0, 2, 20, 200)
        for text in map(generator.text, [300] * 10)
    ]
    long_text = generator.text(6000)
    pairs += [(300, long_text, long_text[:-3000] + generator.text(600)[:3000])]
    pairs += [(400, generator.text(300), generator.text(300)) for _ in range(30)]
    pairs_df = spark.createDataFrame(
        pairs, "doc_id long, a string, b string"
    ).withColumns({side: embedding.fingerprint(F.col(side)) for side in "ab"})
    means = pairs_df.groupBy("doc_id").agg(
        F.avg(embedding.likeness(F.col("a"), F.col("b"))).alias("likeness")
    )
    identical, few_edits, some_edits, many_edits, new_suffix, unrelated = (
        collect_by_doc_id(means, "likeness")
    )
    assert (
        1 == identical > few_edits > 0.85 > some_edits > many_edits > unrelated
        and unrelated < 0.02
    )
    assert 0.8 < new_suffix < 0.98


def test_edit_classes_have_high_recall_and_no_false_positives(spark, cluster_scale):
    generator, texts = TextGenerator(2), list(ODD_TEXTS)
    for size in [2] * 30 + [40]:
        original = "A header that every page has.\n" + generator.text(
            generator.randint(30, 250)
        )
        texts += [
            generator.edited(original, generator.randint(0, len(original) // 150))
            for _ in range(size)
        ]
        texts.append(
            original[: len(original) * 2 // 3]
            + generator.text(100)[: len(original) // 3]
        )
    edges = close_pairs(texts, 0.1)
    classes = collect_by_doc_id(edit_classes(documents(spark, texts)), "class_id")
    assert all(
        classes[doc] in component
        for component in find_components(range(len(texts)), edges)
        for doc in component
    )
    small_group_edges = [(i, j) for i, j in edges if j < len(texts) - 41]
    for expected_edges in (edges, small_group_edges):
        assert sum(classes[i] == classes[j] for i, j in expected_edges) >= 0.95 * len(
            expected_edges
        )
    assert classes[:2] == [0, 0]


def test_shuffles_only_duplicate_and_linked_texts_and_only_once_by_key(
    spark, cluster_scale, monkeypatch
):
    # The texts and the typo are synthetic.
    generator = TextGenerator(8)
    copied, edited, *unique_texts = (generator.text(60) for _ in range(22))
    grouped = [
        (5, copied),
        (5, copied),
        (None, copied),
        (7, edited),
        (6, edited + "!"),
        (9, None),
        (8, ""),
    ]
    singletons = [
        (None, unique_texts[0]),
        (7, unique_texts[1]),
        *enumerate(unique_texts[2:], 10),
    ]
    shuffled_counts = spy_on(
        monkeypatch, fingerprints, "with_classes", lambda df, *_: df.count()
    )
    with recorded_plans() as plans:
        classes = edit_classes(
            spark.createDataFrame(grouped + singletons, "doc_id long, text string")
        )
    expected = [
        (5, 5),
        (5, 5),
        (None, 5),
        (7, 6),
        (6, 6),
        (9, 8),
        (8, 8),
        *((doc, doc) for doc, _ in singletons),
    ]
    assert rows(classes.select("doc_id", "class_id")) == rows(expected)
    assert shuffled_counts == [len(grouped)]
    assert sum("partial_first(sketches" in plan for plan in plans[spark]) == 1
    comparison_plans = [
        plan for plan in plans[spark] if "partial_first(payload" in plan
    ]
    assert len(comparison_plans) == 2 and all(
        "SortMergeJoin [node#" in plan for plan in comparison_plans
    )


def test_groups_shifted_and_heavily_edited_copies_with_originals(spark):
    # The texts, headers and typos are synthetic.
    generator, texts = TextGenerator(4), []
    for n_words in (40, 300, 300, 2000):
        to_prefix, to_trim, to_edit = (generator.text(n_words) for _ in range(3))
        texts += [
            to_prefix,
            generator.text(n_words)[: len(to_prefix) // 10] + to_prefix,
        ]
        texts += [
            to_trim,
            to_trim[len(to_trim) // 10 :],
            to_edit,
            generator.edited(to_edit, len(to_edit) // 12),
        ]
    long_text = generator.text(20_000)[:100_000]
    texts += [long_text, generator.edited(long_text, 2000)]
    assert collect_by_doc_id(edit_classes(documents(spark, texts)), "class_id") == [
        doc - doc % 2 for doc in range(len(texts))
    ]


@pytest.mark.parametrize("max_edit_share", [0, 0.1, 0.9])
def test_anchor_bands_are_independent_of_batching(max_edit_share):
    texts = [*ODD_TEXTS[1:], *map(TextGenerator(5).text, range(1, 200, 7))]
    assert anchored_bands(texts, max_edit_share) == [
        anchored_bands([text], max_edit_share)[0] for text in texts
    ]


@pytest.mark.parametrize(
    ("n_chars", "n_pairs"), [(30, 100), (300, 100), (3000, 40), (100_000, 3)]
)
def test_near_duplicates_at_threshold_share_a_band(n_chars, n_pairs):
    # The texts and all edits are synthetic.
    generator = TextGenerator(
        7, " ".join(a + b for a in "bcdfghklmnprstvz" for b in "aeiou")
    )
    texts = [generator.text(n_chars // 3)[:n_chars] for _ in range(n_pairs)]
    mutations = [
        lambda text: generator.text(n_chars // 9)[: n_chars // 10] + text,
        lambda text: generator.edited(text, n_chars // 10),
        lambda text: "".join(text[i : i + 9] + "#" for i in range(0, n_chars, 10)),
        lambda text: "".join(
            generator.edited(text[i], 1) + text[i + 1 : i + 20]
            for i in range(0, n_chars, 20)
        ),
    ]
    for mutate in mutations:
        pairs = zip(anchored_bands(texts), anchored_bands([*map(mutate, texts)]))
        assert (
            sum(
                bool(original_bands & edited_bands)
                for original_bands, edited_bands in pairs
            )
            >= 0.9 * n_pairs
        )


def test_job_has_90_percent_recall_and_no_false_positives(spark, data_dir):
    texts = collect_by_doc_id(
        queries.read_documents(spark, data_dir / "sf0.01"), "text"
    )
    classes = collect_by_doc_id(
        queries.edit_fingerprints(spark, data_dir / "sf0.01"), "class_id"
    )
    edges = close_pairs(texts, 0.1)
    assert all(
        classes[doc] in component
        for component in find_components(range(len(texts)), edges)
        for doc in component
    )
    detected = [classes[i] == classes[j] for i, j in edges if texts[i] != texts[j]]
    assert len(detected) > 20 and sum(detected) >= 0.9 * len(detected)


def test_merging_saturated_buckets_preserves_candidate_pairs(spark):
    def collect_pairs(df) -> set[tuple]:
        candidates = df.join(
            df.toDF("other", "other_label", "bucket"), "bucket"
        ).filter("label < other_label")
        return set(rows(candidates.select("node", "other").distinct()))

    nodes = spark.range(400).selectExpr(
        "id AS node", "if(id < 390, id div 250, id) AS label"
    )
    members = nodes.selectExpr("*", "explode(sequence(1000L, 1040L)) AS bucket")
    members = members.filter(
        "pmod(xxhash64(node, bucket), 100) < if(bucket < 1035, 80, 5)"
    )
    with Scratch() as scratch:
        merged = merge_saturated_buckets(members, nodes, scratch)
        assert (
            collect_pairs(merged) >= collect_pairs(members)
            and merged.count() < members.count() / 10
        )


def test_ngram_count_filter_rejects_unrelated_texts_and_keeps_pairs_at_threshold(
    monkeypatch,
):
    # The texts and their evenly spaced typos are synthetic.
    text, other = (
        TextGenerator(6).text(600)[start : start + 1000] for start in (0, 1000)
    )
    evenly_edited = [
        "".join(text[i : i + 9] + typo for i in range(0, 1000, 10))
        for typo in ("", "#")
    ]
    for variant in (
        *evenly_edited,
        text[100:],
        text[:900],
        other[:50] + text[:950],
        text[50:] + other[:50],
    ):
        assert close_pairs([text, variant], 0.1)
    monkeypatch.setattr(
        EditDistanceChecker,
        "_within",
        lambda self, longer, *_: np.ones(len(longer), bool),
    )
    assert not close_pairs([text, other], 0.1)
