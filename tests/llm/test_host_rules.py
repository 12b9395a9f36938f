"""Tests for quality rules and host-level filtering. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemates.llm.host_rules import fit_beta_prior, extract_domain, apply_host_rules
from tablemates.llm.queries_sql import HOST_VERDICTS
from tests.llm.corpus import ODD_TEXTS, TextGenerator, documents, run_duckdb_query
from tests.support import assert_same_rows, make_df, rows


def test_metrics_and_verdicts_match_sql(spark):
    generator = TextGenerator(1)
    texts = [
        *ODD_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "# $\n \n \n# $\n# $\r",
        *map(generator.text, range(40, 70)),
    ]
    texts += [" ".join(generator.choices("abc", k=length)) for length in range(1, 60)]
    docs = documents(
        spark,
        texts,
        source=[[None, "a", "b", "c"][i // 9 % 4] for i in range(len(texts))],
    )
    expected = run_duckdb_query(HOST_VERDICTS, documents=docs.toArrow())
    assert_same_rows(apply_host_rules(docs).select(expected.column_names), expected)


def test_rejects_valid_documents_from_spam_host_but_not_low_volume_host(
    spark, cluster_scale
):
    generator = TextGenerator(2)
    host_counts = {f"fine{i}": (4, 36) for i in range(30)} | {
        "spam": (36, 4),
        "small": (2, 1),
    }
    pages = [
        (host, generator.text(n_words))
        for host, (bad, good) in host_counts.items()
        for n_words in [5] * bad + [80] * good
    ]
    docs = documents(
        spark,
        [text for _, text in pages],
        source=[f"https://WWW.{host}.example/p?q" for host, _ in pages],
    )
    result = apply_host_rules(docs, extract_domain(F.col("source"))).filter(
        "n_words = 80"
    )
    verdicts = dict(rows(result.select("host", "kept").distinct()))
    assert verdicts == {f"{host}.example": host != "spam" for host in host_counts}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    hosts = make_df(
        spark, n_docs=sizes, n_failed=rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.15)
