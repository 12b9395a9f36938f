"""End-to-end tests for the corpus jobs and pipeline on full tables."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablemates.cli import main
from tablemates.llm import queries, queries_sql
from tablemates.llm.__main__ import JOBS
from tablemates.llm.pieces import decode_pieces
from tablemates.sources.output import OutputFolder
from tests.llm.corpus import collect_by_doc_id, run_duckdb_query
from tests.support import assert_same_rows, recorded_plans


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (queries.line_dedup, "DEDUPLICATED_TEXTS"),
        (queries.host_quality, "HOST_VERDICTS"),
        (queries.jaccard_join, "JACCARD_COMPONENTS"),
        (queries.benchmark_search, "BEST_DOCUMENTS_PER_ITEM"),
        (queries.source_divergence, "SOURCE_DIVERGENCES"),
    ],
)
def test_job_matches_reference_sql(spark, small, job, definition):
    result = job(spark, small.path).toArrow()
    tables = {
        name: pq.read_table(f"{small.path}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    expected = run_duckdb_query(getattr(queries_sql, definition), **tables)
    assert result.column_names == expected.column_names and len(result) > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job", [queries.line_dedup, queries.host_quality, queries.chat_formatting]
)
def test_native_job_avoids_python_udfs_and_cross_joins(spark, small, tmp_path, job):
    with recorded_plans() as plans:
        job(spark, small.path).write.parquet(str(tmp_path / "result"))
    assert plans[spark] and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans[spark])
    )


def test_cli_writes_result(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr("tablemates.cli.build_session", lambda name: spark)
    main(
        ["token_counts", small.path, "--output-dir", str(tmp_path)],
        {job.__name__: job for job in JOBS},
    )
    assert_same_rows(
        OutputFolder(spark, tmp_path).read("result"),
        queries.token_counts(spark, small.path),
    )


def test_readme_example_writes_nested_mixes(spark, small, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    example = next(
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "plan_mix" in code
    )
    exec(
        example.replace("/data", small.path).replace("/out", str(tmp_path)),
        {"spark": spark},
    )
    mixes = (
        pq.read_table(tmp_path / "mixes").to_pandas().groupby("budget", observed=True)
    )
    (small_ids, large_ids), (small_tokens, large_tokens) = (
        mixes.doc_id.agg(set),
        mixes.n_tokens.sum(),
    )
    assert small_ids < large_ids and large_tokens / small_tokens == pytest.approx(
        5, rel=0.4
    )


def test_pipeline_applies_every_stage(spark, small):
    mix = collect_by_doc_id(decode_pieces(corpus_pipeline.run(spark, small.path)))
    originals = {
        row["doc_id"]: row["text"]
        for row in collect_by_doc_id(queries.read_documents(spark, small.path))
    }
    texts = {row["doc_id"]: row["decoded"] for row in mix}
    assert all(
        row["round_trip"] and row["n_chars"] == len(row["decoded"]) for row in mix
    )
    assert all(
        set(text.split("\n")) <= set(originals[doc_id].split("\n"))
        for doc_id, text in texts.items()
    )
    spam_ids = {
        doc_id
        for doc_id, text in originals.items()
        if text.count("!!") > len(text) / 20
    }
    assert spam_ids and not spam_ids & texts.keys() and len(texts) > len(originals) / 2
    assert (
        max(
            Counter(
                line for text in texts.values() for line in text.split("\n")
            ).values()
        )
        == 1
    )
    assert set(Counter(row["doc_id"] for row in mix).values()) == {1, 2}
