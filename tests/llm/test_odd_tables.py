"""Tests for all operators and stages on nulls, duplicates, very long text, column name collisions and empty input."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablemates import llm
from tablemates.llm.fingerprints import edit_classes
from tablemates.llm.host_rules import apply_host_rules
from tablemates.llm.pii import bootstrap_tagger, with_pii_spans
from tablemates.llm.token_counts import with_token_counts
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, TextGenerator, documents
from tests.support import assert_same_rows, rows

# The pipeline stages cover five operators. Operators that take other tables or write files are tested separately.
STEPS = dict(corpus_pipeline.STAGES) | {
    "token_counts": lambda spark, docs, folder: with_token_counts(docs),
    "personal_data": lambda spark, docs, folder: with_pii_spans(
        docs, bootstrap_tagger(docs, steps=20)
    ),
    "edit_classes": lambda spark, docs, folder: edit_classes(docs),
    "host_rules": lambda spark, docs, folder: apply_host_rules(docs, keep=docs.columns),
}
FILTERS = [name for name, _ in corpus_pipeline.STAGES[:-1]]


def internal_column_names() -> set[str]:
    """Return the column names that the operators use internally."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = re.findall(r'(?:alias|withColumn|col)\("([a-z_]+)"', source)
    return {
        *names,
        "_result",
        "_result_",
        "_right_key_0",
        "_label",
        "_rows",
        "budget",
        "taken",
    } - set(DOCUMENTS.names)


def check_odd_rows(spark, name: str, folder: str) -> None:
    generator = TextGenerator(1)
    texts = [
        *ODD_TEXTS,
        generator.text(40_000).replace("\n", " "),
        *map(generator.text, range(60, 80)),
    ]
    texts, doc_ids = texts + texts[-2:], [
        *range(len(texts)),
        len(texts) - 2,
        len(texts) - 1,
    ]
    docs = documents(
        spark,
        texts,
        doc_id=[None if n % 7 == 1 else n for n in doc_ids],
        lang=[None if n % 5 == 1 else "xx" for n in doc_ids],
        source=[None if n % 4 == 1 else f"s{n % 3}" for n in doc_ids],
    )
    docs = docs.withColumn("n_chars", F.nullif("n_chars", F.lit(1)))
    extra_cols = sorted(internal_column_names())
    baseline = STEPS[name](spark, docs, folder).toArrow()
    with_collisions = STEPS[name](
        spark, docs.withColumns(dict.fromkeys(extra_cols, F.lit("mine"))), folder
    ).toArrow()
    assert len(baseline) >= 15 if name in FILTERS else len(baseline) == len(texts)
    assert_same_rows(with_collisions.select(baseline.column_names), baseline)
    if name in FILTERS:
        assert with_collisions.column_names == DOCUMENTS.names + extra_cols
        assert set(rows(with_collisions.select(extra_cols))) == {
            ("mine",) * len(extra_cols)
        }
    if name == "piece_encoding":
        kept_cols = [
            f"{column} (2)" if column in baseline.column_names else column
            for column in extra_cols
        ]
        assert "score (2)" in kept_cols and set(
            rows(with_collisions.select(kept_cols))
        ) == {("mine",) * len(extra_cols)}


def check_no_rows(spark, name: str, folder: str) -> None:
    assert STEPS[name](spark, documents(spark, []), folder).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently because a single case leaves most cores idle."""
    folder = tmp_path_factory.mktemp("labels")
    labels = {
        "doc_id": [*range(30), 20, None],
        "quality": [None] + [1] * 31,
        "toxic": [0, None] * 16,
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["check"], case["name"]): pool.submit(
                partial(case["check"], spark.newSession(), case["name"], folder)
            )
            for case in cases
        }


@pytest.mark.parametrize("name", STEPS)
@pytest.mark.parametrize("check", [check_odd_rows, check_no_rows])
def test_step_handles_edge_cases(checks, check, name):
    checks[check, name].result()
