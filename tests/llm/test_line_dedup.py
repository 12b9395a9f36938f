"""Tests for line deduplication against brute-force pairwise edit distances."""

import pytest

from tablemates.llm.line_dedup import dedup_lines, repeated_lines
from tablemates.llm.queries_sql import DEDUPLICATED_TEXTS
from tests.laws import edit_distance
from tests.llm.corpus import (
    ODD_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    run_duckdb_query,
)
from tests.support import assert_same_rows, recorded_plans, rows


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_repeated_lines_match_brute_force(spark, max_edits):
    generator = TextGenerator(max_edits)
    originals = [
        "".join(generator.choices("abé🙂", k=length))
        for length in [1, 2, 3, 5, 15, 16, 17, 31, 32, 33]
    ]
    lines = [
        generator.edited(generator.choice(originals), generator.randint(0, 3), "abé🙂")
        for _ in range(150)
    ]
    docs = documents(
        spark,
        ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)],
    )

    def is_similar(a: str, b: str) -> bool:
        return (
            bool(a and b)
            and abs(len(a) - len(b)) <= max_edits
            and edit_distance(a, b) <= max_edits
        )

    matches = {
        5 * doc + pos: (5 * src_doc + src_pos, edits)
        for doc, pos, src_doc, src_pos, edits in rows(repeated_lines(docs, max_edits))
    }
    assert set(matches) == {
        i
        for i, line in enumerate(lines)
        if any(is_similar(line, other) for other in lines[:i])
    }
    assert all(
        j < i and edits == edit_distance(lines[i], lines[j])
        for i, (j, edits) in matches.items()
    )


def test_detects_single_edit_at_every_position_in_long_lines(spark, cluster_scale):
    texts = []
    for length in (47, 48, 49, 400):
        line = TextGenerator(length).text(200).replace("\n", " ")[:length]
        variants = [
            line[:i] + inserted + line[i + n_deleted :]
            for i in range(length + 1)
            for inserted, n_deleted in (("", 1), ("é", 0), ("é", 1))
        ]
        texts += [line, "\n".join(variants), f"@{line}@"]
    expected = ["" if i % 3 == 1 else text for i, text in enumerate(texts)]
    assert collect_by_doc_id(dedup_lines(documents(spark, texts)), "text") == expected


def test_detects_near_duplicates_of_very_long_lines(spark):
    line = TextGenerator(1).text(60_000).replace("\n", " ")[:320_000]
    texts = [
        line,
        *(
            line[:i] + "é" + line[i + n_deleted :]
            for i in (0, 9_999, 10_000, 319_999)
            for n_deleted in (0, 1)
        ),
        line[1:],
    ]
    assert rows(
        repeated_lines(documents(spark, [*texts, f"ü{line}ü"])).select("doc_id")
    ) == [(n,) for n in range(1, 10)]


def test_edge_case_texts_match_sql(spark):
    docs = documents(
        spark, [*ODD_TEXTS, "one\n\n \none\n\nome\r\ntwo\n", "é\ne"]
    ).select("doc_id", "text")
    assert_same_rows(
        dedup_lines(docs),
        run_duckdb_query(DEDUPLICATED_TEXTS, documents=docs.toArrow()),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    docs = documents(
        spark,
        ["shared\nown line", "shared\nown line", "shared", "other text"],
        doc_id=[1, 1, None, 1],
    )
    assert rows(dedup_lines(docs).select("doc_id", "text")) == [
        (1, "other text"),
        (1, "own line"),
        (1, "own line"),
        (None, "shared"),
    ]


def test_line_variants_are_never_broadcast(spark):
    with recorded_plans() as plans:
        assert collect_by_doc_id(
            dedup_lines(documents(spark, ["one long line", "one lung line"])), "text"
        ) == ["one long line", ""]
    joins = [
        line
        for plan in plans[spark]
        for line in plan.splitlines()
        if "Join" in line and "variant#" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
