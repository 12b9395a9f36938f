"""Compare corpus jobs on full tables with plain Python reference implementations."""

import hashlib
import html
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece

from tablemates.llm import queries
from tablemates.llm.pii_patterns import KINDS
from tablemates.llm.quality import ASSUMED_CLEAN_FRACTION
from tablemates.llm.vocabulary import read_model
from tests.llm.corpus import collect_by_doc_id, reference_pii_spans
from tests.support import rows


@pytest.fixture(scope="module")
def docs(small) -> list[dict]:
    return (
        pq.read_table(f"{small.path}/documents.parquet").sort_by("doc_id").to_pylist()
    )


def words_in(text: str) -> list[bytes]:
    return text.encode().split()


def test_piece_ids_and_token_counts_match_sentencepiece(spark, small, docs):
    expected = sentencepiece.SentencePieceProcessor(model_proto=read_model()).encode(
        [doc["text"] for doc in docs]
    )
    assert (
        collect_by_doc_id(queries.piece_encoding(spark, small.path), "piece_ids")
        == expected
    )
    assert collect_by_doc_id(
        queries.token_counts(spark, small.path), "n_tokens"
    ) == list(map(len, expected))


def test_unigram_piece_ids_and_token_counts_match_sentencepiece(spark, small, docs):
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=read_model(as_unigram=True)
    )
    expected = processor.encode([doc["text"] for doc in docs])
    assert (
        collect_by_doc_id(queries.unigram_encoding(spark, small.path), "piece_ids")
        == expected
    )
    assert collect_by_doc_id(
        queries.unigram_token_counts(spark, small.path), "n_tokens"
    ) == list(map(len, expected))


def test_personal_data_matches_reference(spark, small, docs):
    actual = collect_by_doc_id(queries.personal_data(spark, small.path))
    for row, doc in zip(actual, docs, strict=True):
        spans = reference_pii_spans(doc["text"])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert set(serialized) <= set(row["spans"].split(",")) and (
            re.search("[0-9@]", doc["text"]) or not row["spans"]
        )
    assert any(row["n_email"] for row in actual)


def test_source_mix_matches_reference(spark, small, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words_in(doc["text"]))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = {}
    remaining_budget = 1.5 * sizes.total()
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            2 * sizes[source],
            remaining_budget / sum(weights.values()) * weights.pop(source),
        )
        remaining_budget -= targets[source]
    mix = queries.source_mix(spark, small.path).toPandas().sort_values("doc_id")
    assert (
        list(mix["size"]) == [len(words_in(doc["text"])) for doc in docs]
        and (mix.taken <= 2 * mix["size"]).all()
    )
    for source, group in mix.groupby("source"):
        assert set(group.source_size) == {sizes[source]} and list(
            set(group.target)
        ) == [pytest.approx(targets[source])]
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max()


def test_host_quality_metrics_match_reference(spark, small, docs):
    for row, doc in zip(
        collect_by_doc_id(queries.host_quality(spark, small.path)), docs, strict=True
    ):
        words = words_in(doc["text"])
        lines = list(filter(words_in, doc["text"].split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            start + offset
            for start, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
        assert (
            row.items()
            >= {
                "n_words": len(words),
                "word_chars": len(b"".join(words).decode()),
                "n_symbols": sum(map(doc["text"].count, "#*$%&|<>")),
                "n_dup_lines": len(lines) - len(set(lines)),
                "n_repeat_words": len(repeated),
                "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
            }.items()
        )


def test_chat_formatting_matches_reference(spark, small):
    texts = defaultdict(str)
    loss_spans = defaultdict(list)
    turns = pq.read_table(
        f"{small.path}/conversations.parquet",
        columns=["conv_id", "turn", "role", "text"],
    )
    for conv_id, _, role, text in rows(turns):
        content = html.escape(text, quote=False).replace("&gt;", ">")
        texts[conv_id] += f'<turn role="{role}">'
        if role == "assistant" and content:
            loss_spans[conv_id].append(
                {"start": len(texts[conv_id]), "end": len(texts[conv_id] + content)}
            )
        texts[conv_id] += f"{content}</turn>\n"
    formatted_df = queries.chat_formatting(spark, small.path).select(
        "conv_id", "formatted", "loss_spans"
    )
    assert rows(formatted_df) == [
        (conv_id, text, loss_spans[conv_id]) for conv_id, text in texts.items()
    ]


def test_perplexity_thresholds_match_exact_quantile_reference(spark, small):
    held_out_df = queries.read_documents(spark, small.path).where(
        "pmod(xxhash64(text), 5) = 0"
    )
    calibration_ids = collect_by_doc_id(
        held_out_df.join(queries.read_trusted_ids(spark, small.path), "doc_id"),
        "doc_id",
    )
    scored = queries.perplexity_quality(spark, small.path).toPandas().dropna()
    for _, group in scored.groupby("lang"):
        trusted = group.perplexity[group.doc_id.isin(calibration_ids)]
        sample, quantile = (
            (sorted(trusted), 0.98)
            if len(trusted)
            else (sorted(group.perplexity), ASSUMED_CLEAN_FRACTION)
        )
        threshold = sample[math.ceil(quantile * len(sample)) - 1] * (
            1.25 + len(sample) ** -0.5
        )
        assert list(set(group.max_perplexity)) == [pytest.approx(threshold, rel=0.002)]
        assert (group.kept == (group.perplexity <= group.max_perplexity)).all()
    assert 0.5 < scored.kept.mean() < 1
