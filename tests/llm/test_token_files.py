"""Test that token files round-trip the reference tokenizer's output exactly. All texts are synthetic."""

import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tablemates.llm import queries
from tablemates.llm.elias_fano import EliasFano
from tablemates.llm.token_files import TokenShard, read_token_files, write_token_files
from tablemates.llm.token_ids import IdEncoder, read_tokenizer
from tests.llm.corpus import ODD_TEXTS, TextGenerator, collect_by_doc_id, documents
from tests.support import rows

PIECES = [
    *" \n\t.,!'aZ7é🙂\xa0\x85\u2003\u3000\x1f",
    "  ",
    "\n\n",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> IdEncoder:
    return IdEncoder(read_tokenizer())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)), st.integers(1, 300))
def test_elias_fano_round_trip(values, repeats):
    values = np.sort(np.array(values, np.uint64)).repeat(repeats)
    stream = io.BytesIO(EliasFano.encode(values).to_bytes() + b"rest")
    indices = np.arange(len(values))[::-1]
    assert (
        EliasFano.read(stream).select(indices) == values[indices]
    ).all() and stream.read() == b"rest"


def test_elias_fano_is_near_entropy_bound_and_rejects_invalid_input():
    offsets = np.random.default_rng(0).geometric(1 / 1000, 100_000).cumsum()
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.25
    )
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(offsets[::-1])


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_splitting_preserves_token_ids(library, encoder, texts):
    ids, offsets = encoder(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(library, text) for text in texts
    ]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, library, tmp_path):
    generator = TextGenerator(1)
    texts = [
        *ODD_TEXTS,
        generator.text(40_000),
        *map(generator.text, range(1, 120)),
        *["same"] * 3,
    ]
    doc_ids = [
        None,
        -(2**63),
        2**63 - 1,
        None,
        *generator.choices(range(-50, 50), k=len(texts) - 7),
        7,
        7,
        7,
    ]
    conflicting_cols = dict.fromkeys(
        ["start", "name", "origin", "text_key", "n_tokens"], F.lit("mine")
    )
    docs_df = documents(spark, texts, doc_id=doc_ids).withColumns(conflicting_cols)
    manifest = write_token_files(
        docs_df, tmp_path / "a corpus", 50256, shard_tokens=2000
    ).collect()
    stored = read_token_files(spark, tmp_path / "a corpus").orderBy("start").collect()
    assert [(row.doc_id,) for row in stored] == rows(zip(doc_ids))
    expected = [
        (doc_id, [*encode_token_ids(library, text), 50256])
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert rows((row.doc_id, row.token_ids) for row in stored) == rows(expected)
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(len(row.token_ids) for row in stored)
    )

    on_disk = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("*/*.ids"))]
    )
    assert len(manifest) > 5 and on_disk.tolist() == [
        token for row in stored for token in row.token_ids
    ]


def test_custom_tokenizer_with_large_vocabulary_uses_wide_ids_and_encodes_full_texts(
    spark, tmp_path
):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "new york": 70_000, "paris": 1}, "?")
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.Split("/", "removed"),
    )
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "cities.json"))
    docs_df = documents(
        spark, ["New York/Paris/Rome", "paris"], doc_id=[2**63 - 1, -(2**63)]
    ).coalesce(1)
    write_token_files(docs_df, tmp_path / "corpus", 9, tmp_path / "cities.json")
    assert collect_by_doc_id(
        read_token_files(spark, tmp_path / "corpus"), "token_ids"
    ) == [[1, 9], [70_000, 1, 0, 9]]


def test_empty_input_writes_empty_corpus_and_overwrite_is_rejected(spark, tmp_path):
    assert write_token_files(documents(spark, []), tmp_path, 2).collect() == []
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), tmp_path, 2)


def test_ignores_shards_not_in_manifest_and_rejects_truncated_shards(
    spark, library, tmp_path
):
    texts = list(map(TextGenerator(2).text, range(1, 60)))
    shard = (
        write_token_files(documents(spark, texts), tmp_path, 2).orderBy("name").first()
    )
    assert TokenShard(str(tmp_path), shard.name).token_ids(5, 6)[0].tolist() == [
        *encode_token_ids(library, texts[5]),
        2,
    ]
    # Simulate an orphan file from a failed task attempt, then a truncated shard.
    (tmp_path / "00000000-000000-lost.ids").write_bytes(b"half")
    assert read_token_files(spark, tmp_path).count() == len(texts)
    (tmp_path / f"{shard.name}.ids").write_bytes(b"cut")
    with pytest.raises(ValueError, match="length"):
        TokenShard(str(tmp_path), shard.name)


def test_token_files_job_matches_reference_tokenizer(spark, small, library):
    expected, start = [], 0
    for doc in collect_by_doc_id(queries.read_documents(spark, small.path)):
        ids = np.array([*encode_token_ids(library, doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(queries.token_files(spark, small.path)) == expected
