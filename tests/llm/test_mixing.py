"""Tests for source mixing against a baseline that sorts each source by hash."""

import pytest
from pyspark.sql import functions as F

from tablemates.llm import mixing
from tablemates.llm.mixing import (
    cyclic_weights,
    named_weights,
    plan_mix,
    materialize_mix,
)
from tests.llm.corpus import documents
from tests.support import rows


def test_redistributes_excess_by_weight_within_source_caps(spark):
    sizes = {"Z": 10, "a": 100, "é": 60, "🙂": 0, None: 230}
    docs = documents(
        spark, ["w " * size for size in sizes.values()], source=list(sizes)
    )
    mix_plan = plan_mix(docs, cyclic_weights([3, 1, 2]), [1.5, 9], max_repeats=2)
    assert dict(
        rows(mix_plan.where("budget = 1.5").select("source", "target"))
    ) == pytest.approx({"Z": 20, "a": 200, "é": 120, "🙂": 0, None: 260})
    assert rows(mix_plan.where("budget = 9").select("doc_id", "copies")) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 0),
        (4, 2),
    ]


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_thresholds_match_full_sort_and_mixes_are_nested(
    spark, cluster_scale, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    source_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 9 > 0 THEN 'small' WHEN id % 2 = 0 THEN 'unwanted' END"
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        "nullif(repeat('w ', id % 23), '') AS text",
    )
    weights = named_weights({"hot": 1, "small": 1, None: 0.1})
    mix_plan = (
        plan_mix(docs, weights, [0.1, 0.3, 0.9], max_repeats=2.5)
        .toArrow()
        .to_pandas()
        .sort_values("draw")
    )
    for _, group in mix_plan.query("size > 0").groupby(
        ["source", "budget"], dropna=False
    ):
        full_passes, remainder = divmod(group.target.iloc[0], group["size"].sum())
        assert (
            group.copies
            == full_passes + (group["size"].cumsum() - group["size"] / 2 <= remainder)
        ).all()
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 11
    copies = mix_plan.pivot(index="doc_id", columns="budget", values="copies")
    assert len(copies) == 20_000 and (copies.diff(axis=1).fillna(0) >= 0).all(axis=None)
    assert not mix_plan.query("size == 0 or source == 'unwanted'").copies.any()


def test_upsampling_is_independent_of_row_order(spark):
    docs = documents(
        spark,
        ["one two", "one two", "three", "four five six", None],
        doc_id=[1, 1, None, 2, 3],
    )
    original, reordered = (
        rows(
            materialize_mix(
                plan_mix(df, cyclic_weights([1]), [2.5], 3, F.length("text"))
            ).select("doc_id", "copy_no")
        )
        for df in (docs, docs.orderBy(F.desc("text")).coalesce(1))
    )
    assert original == reordered and original.count((1, 3)) in (0, 2)
    assert [row for row in original if row[1] == 2] == [
        (1, 2),
        (1, 2),
        (2, 2),
        (None, 2),
    ]
