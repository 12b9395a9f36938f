"""Tests that the scaling primitives match brute-force results and distribute hot keys across tasks."""

import math
from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablemates.plans.members import members_without_survey
from tablemates.plans.orders import event_orders
from tablemates.scaling import ordered
from tablemates.scaling.components import connected_components
from tablemates.scaling.edit_join import (
    _generate_segment_signatures,
    _prepare_distinct_texts,
    edit_join,
)
from tablemates.scaling.joins import with_group_aggregates
from tablemates.scaling.lineage import (
    CHECKPOINT_SETTING,
    Scratch,
    new_scratch_path,
    get_checkpoint_dir,
)
from tablemates.scaling.ordered import (
    with_row_index,
    with_previous_value,
    with_exclusive_prefix_sum,
)
from tablemates.scaling.ranking import top_n_per_group
from tablemates.scaling.tasks import salted_join
from tablemates.session import MAX_GROUP_ROWS, session_settings
from tests.laws import find_components, edit_distance
from tests.support import assert_same_rows, make_df, rows, spy_on


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows, the null key a tenth, and other keys a few each."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id div 5 END AS key"
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id", key_expr, "if(id % 997 < 9, id, NULL) AS value"
    )


@pytest.mark.parametrize("key", ["key", "coalesce(key, 1)"])
def test_skew_join_splits_hot_key_despite_adjacent_aggregations(
    spark, skewed, cluster_scale, key
):
    with_counts = with_group_aggregates(
        skewed.withColumn("key", F.expr(key)), "key", F.count("*").alias("n")
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, settings):
        assert "skew=true" in executed_plan(
            with_counts.groupBy("key").agg(F.sum(F.col("id") * F.col("n")))
        )


def test_partitioned_scans_match_window_functions(spark, skewed, cluster_scale):
    order = [F.desc("id")]
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = F.col("value")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        for actual, expected in [
            (with_row_index(skewed, ["key"], order, "x"), F.count("*").over(window)),
            (
                with_exclusive_prefix_sum(skewed, ["key"], order, value, "x"),
                F.coalesce(F.sum(value).over(window), F.lit(0)),
            ),
            (
                with_previous_value(skewed, ["key"], order, value, "x"),
                F.last(value, True).over(window),
            ),
        ]:
            assert_same_rows(actual, skewed.withColumn("x", expected))


def test_hot_key_is_spread_across_partitions(spark, skewed, cluster_scale):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        indexed_df = with_row_index(skewed, ["key"], ["id"], "place").withColumn(
            "task", F.spark_partition_id()
        )
        hot_rows = indexed_df.toArrow().to_pandas().query("key == 0")
    assert hot_rows.task.value_counts().max() < 0.6 * len(hot_rows)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in executed_plan(top_n_per_group(skewed, ["key"], ["id"], 3))


def test_salted_join_matches_unsalted_join(spark, skewed):
    small_df = make_df(spark, key=[0, 0, 0, 7, -1], other=list("abcde"))
    assert_same_rows(
        salted_join(skewed, small_df, ["key"], "id", block_rows=50),
        skewed.join(small_df, "key"),
    )


@pytest.mark.parametrize(
    ("limit", "most_edges"), [("3", math.inf), ("3", 1000), ("50", 1000)]
)
def test_connected_components_handles_long_chains_and_hubs(spark, limit, most_edges):
    rng = Random(1)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    a, b = zip(*edges)
    with session_settings(spark, {MAX_GROUP_ROWS: limit}):
        labels = (
            connected_components(make_df(spark, a=a, b=b), most_edges=most_edges)
            .toArrow()
            .to_pandas()
        )
    assert set(labels.groupby("label").node.agg(frozenset)) == find_components(
        {*a, *b}, edges
    )


@pytest.mark.parametrize(
    ("max_edits", "max_bucket"),
    [(0, 256), (1, 256), (2, 256), (3, 256), (1, 2), (2, 4)],
)
def test_edit_join_matches_brute_force(spark, max_edits, max_bucket):
    rng = Random(max_edits)

    def generate_texts():
        suffixes = {
            "".join(rng.choices("ab🙂", k=rng.randint(0, 7))) for _ in range(90)
        }
        return [
            prefix + suffix
            for suffix in sorted(suffixes)
            for prefix in ("", "one long start ")
        ]

    left, right = generate_texts(), generate_texts()
    expected = [
        (a, b, distance)
        for a, b in product(left, right)
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    actual = edit_join(
        make_df(spark, a=[*left, None]),
        make_df(spark, b=right * 2),
        max_edits,
        max_bucket,
    )
    assert_same_rows(actual, expected)


def test_edit_join_signatures_have_unique_remainders(spark):
    lookups = _generate_segment_signatures(
        _prepare_distinct_texts(make_df(spark, a=["abcdefghijklmnopqrst"])),
        2,
        5,
        (-1, 0, 1),
    )
    assert lookups.count() == lookups.select("remainder").distinct().count() == 74


def test_edit_join_keeps_pairs_when_every_edit_changes_character_set(spark):
    rng = Random(5)
    alphabet = "abcdefghijklmnopqrstuvwxyz .\né李🙂"

    def apply_random_edit(text: str) -> str:
        pos = rng.randint(0, len(text))
        return (
            text[:pos]
            + rng.choice(["", *rng.choices(alphabet, k=2)])
            + text[pos + rng.randint(0, 1) :]
        )

    left = {
        "".join(rng.sample(alphabet, length)) for length in range(16) for _ in range(3)
    }
    right = {
        apply_random_edit(apply_random_edit(text))
        for text in sorted(left)
        for _ in range(12)
    }
    expected = [
        (a, b, distance)
        for a, b in product(left, right)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        edit_join(make_df(spark, a=list(left)), make_df(spark, b=list(right)), 2),
        expected,
    )


def test_edit_join_does_not_truncate_long_strings(spark):
    text = "abcdefghij" * 2000
    actual = edit_join(
        make_df(spark, a=[text]), make_df(spark, b=["x" + text + "y", text + "xyz"]), 2
    )
    assert rows(actual) == [(text, "x" + text + "y", 2)]


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, small):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(status,subscribed)" in executed_plan(
            members_without_survey(spark, small.path)
        )
        assert "price_cents" not in executed_plan(event_orders(spark, small.path))


def test_scratch_deletes_only_its_own_superseded_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    df = spark.read.parquet(str(tmp_path / "input"))
    root_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(root_dir.glob("tablemates-*"))
    with Scratch() as scratch:
        for _ in range(3):
            df = scratch.write(df.selectExpr("id + 1 AS id"), replaces=df)
            assert len(set(root_dir.glob("tablemates-*")) - existing_paths) == 1
        assert rows(df) == [(3,), (4,), (5,)]
    assert (
        set(root_dir.glob("tablemates-*")) == existing_paths
        and (tmp_path / "input").exists()
    )


def mock_session(master: str, setting: str | None) -> Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory yet."""
    return Mock(
        conf={CHECKPOINT_SETTING: setting},
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_is_under_configured_checkpoint_dir():
    session = mock_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(session).startswith("hdfs:///shared/tablemates-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(get_checkpoint_dir(mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_session("yarn", None))


def test_write_together_preserves_table_order_and_cleans_up(spark):
    with Scratch() as scratch:
        original_conf = spark.conf.getAll
        tables = scratch.write_together(*map(spark.range, (1000, 1, 3)))
        assert [table.count() for table in tables] == [
            1000,
            1,
            3,
        ] and spark.conf.getAll == original_conf
        paths = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_as_of_join_counts_only_candidate_hot_keys(spark, cluster_scale, monkeypatch):
    key_counts = spy_on(
        monkeypatch, ordered, "group_sizes", lambda sizes, *_: sizes.count()
    )
    left = spark.range(1000).selectExpr(
        "if(id < 300, NULL, id) AS key", "id AS time", "id AS left_id"
    )
    right = left.withColumnRenamed("left_id", "right_id")
    matched = ordered.as_of_join(
        left, right, ["key"], "time", "left_id", "right_id", "match"
    )
    assert rows(matched.select("left_id", "match.right_id")) == [
        (i, i) for i in range(1000)
    ]
    assert 0 < sum(key_counts) < 70
