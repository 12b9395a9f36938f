"""Tests for token encoding, decoding and counting against SentencePiece and brute-force segmentation."""

import math
from array import array

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tablemates.llm.pieces import (
    best_paths,
    decode_pieces,
    encode_pieces,
    explode_segmentations,
    viterbi,
)
from tablemates.llm.token_counts import count_pieces, with_token_counts
from tablemates.llm.vocabulary import PieceVocabulary, read_model
from tests.llm.corpus import ODD_TEXTS, TextGenerator, collect_by_doc_id, documents

TEXTS = [
    *ODD_TEXTS,
    "a literal ▁ mark",
    *(TextGenerator(seed).text(150) for seed in range(12)),
]
# A synthetic vocabulary in which many segmentations of different lengths have the same score.
TIED_PIECES = {
    "▁": -1.5,
    "a": -1.5,
    "b": -1.5,
    "ab": -3,
    "ba": -3,
    "▁a": -2.5,
    "aba": -4.5,
    "bb": -3.25,
    "▁▁": -3,
}


def make_unigram_model(pieces: dict[str, float]) -> bytes:
    model = ModelProto(
        pieces=[
            {"piece": "<unk>", "type": "UNKNOWN"},
            *({"piece": p, "score": s} for p, s in pieces.items()),
        ]
    )
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = (
        "identity",
        False,
    )
    return model.SerializeToString()


def all_segmentations(
    text: str, pieces: dict[str, float]
) -> list[tuple[float, list[int]]]:
    if not text:
        return [(0.0, [])]
    return [
        (score + suffix_score, [piece_id, *suffix_ids])
        for piece_id, (piece, score) in enumerate(pieces.items(), 1)
        if text.startswith(piece)
        for suffix_score, suffix_ids in all_segmentations(text[len(piece) :], pieces)
    ]


def test_ids_and_counts_match_sentencepiece(spark):
    reference = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    encoded = collect_by_doc_id(
        with_token_counts(encode_pieces(documents(spark, TEXTS)))
    )
    assert [row["piece_ids"] for row in encoded] == [
        reference.encode(text or "") for text in TEXTS
    ]
    assert all(row["n_tokens"] == len(row["piece_ids"]) for row in encoded)
    assert [row["text"] for row in encoded if not row["round_trip"]] == [
        "a literal ▁ mark"
    ]


def test_unigram_conversion_changes_only_model_type_and_scores(tmp_path):
    before, after = (
        ModelProto.FromString(read_model(as_unigram=as_unigram))
        for as_unigram in (False, True)
    )
    assert after.trainer_spec.model_type == after.trainer_spec.UNIGRAM
    scores = [piece.score for piece in after.pieces if piece.type == piece.NORMAL]
    assert scores == sorted(scores, reverse=True) and sum(
        map(math.exp, scores)
    ) == pytest.approx(1, abs=0.01)
    before.trainer_spec.model_type = after.trainer_spec.model_type
    for old, new in zip(before.pieces, after.pieces):
        old.score = new.score
    assert before == after
    (path := tmp_path / "tied.model").write_bytes(make_unigram_model(TIED_PIECES))
    assert read_model(path, as_unigram=True) == path.read_bytes()


def test_unigram_ids_counts_and_n_best_match_sentencepiece(spark):
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=read_model(as_unigram=True)
    )
    encoded = with_token_counts(
        encode_pieces(documents(spark, TEXTS), n_best=5, as_unigram=True),
        as_unigram=True,
    )
    for row, text in zip(collect_by_doc_id(decode_pieces(encoded)), TEXTS, strict=True):
        assert row["piece_ids"] == reference.encode(text or "") and row[
            "n_tokens"
        ] == len(row["piece_ids"])
        assert row["decoded"] == (text or "").replace("▁", " ")
        # SentencePiece's n-best search sums in float32 and prunes its queue, so it is only exact on short texts.
        if text and len(text) < 2000:
            expected = [
                sum(reference.get_score(ids))
                for ids in reference.nbest_encode_as_ids(text, 5)
            ]
            losses = [
                row["score"] - alternative["score"]
                for alternative in row["alternatives"]
            ]
            assert losses == [expected[0] - score for score in expected[1:]]


def test_viterbi_matches_bpe_on_random_piece_sequences():
    reference = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    vocabulary = PieceVocabulary(read_model())
    generator = TextGenerator(1)
    pieces = [surface.decode(errors="replace") for surface in vocabulary.surfaces]
    for _ in range(5000):
        parts = generator.choices(
            pieces[: generator.choice([500, 3000, None])], k=generator.randint(1, 5)
        )
        text = "x" + "".join(
            part * generator.choice([1, 1, 1, 2, 19]) for part in parts
        )
        expected = reference.encode(text)
        assert array("d", viterbi(vocabulary, f" {text}"))[2:].tolist() == expected
        assert count_pieces(vocabulary, f" {text}") == len(expected)


@pytest.mark.parametrize(
    "pieces",
    [TIED_PIECES, TIED_PIECES | {"b▁a": -3.5}],
    ids=["within words", "across words"],
)
def test_ties_and_unknown_tokens_match_sentencepiece_and_n_best_matches_brute_force(
    spark, tmp_path, pieces
):
    (model_path := tmp_path / "tied.model").write_bytes(make_unigram_model(pieces))
    generator = TextGenerator(1)
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    texts = [
        "".join(generator.choices(alphabet, k=generator.randint(1, 13)))
        for alphabet in ["aab ", "ab zé"] * 150
    ]
    docs = documents(spark, texts)
    assert collect_by_doc_id(with_token_counts(docs, model_path), "n_tokens") == [
        len(reference.encode(text)) for text in texts
    ]
    ranked = (
        explode_segmentations(encode_pieces(docs, model_path, n_best=3))
        .toPandas()
        .sort_values("rank")
    )
    for doc_id, group in ranked.groupby("doc_id"):
        paths = [(score, list(ids)) for score, ids in zip(group.score, group.piece_ids)]
        assert paths[0][1] == reference.encode(texts[doc_id])
        if all_paths := all_segmentations(
            "▁" + texts[doc_id].replace(" ", "▁"), pieces
        ):
            assert [score for score, _ in paths] == sorted(
                (score for score, _ in all_paths), reverse=True
            )[:3]
            assert all(path in all_paths and paths.count(path) == 1 for path in paths)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_reads_model_type_and_user_defined_symbols_from_file(spark, tmp_path, kind):
    # Integer scores resemble BPE merge ranks, but as unigram scores they rank "ab" below "a" followed by "b".
    integer_scores = {"▁": -1, "a": -1, "b": -1, "ab": -5, "<": -2, "|": -2, "a<": -1}
    model = ModelProto.FromString(
        read_model() if kind == "bpe" else make_unigram_model(integer_scores)
    )
    for symbol in ("<|user|>", "<|user|>b", "▁b<a"):
        model.pieces.add(piece=symbol, type="USER_DEFINED")
    (path := tmp_path / "own.model").write_bytes(model.SerializeToString())
    generator = TextGenerator(1)
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [
        "abab",
        *(
            "".join(generator.choices([*"ab <é", "<|user|>"], k=size % 9))
            for size in range(300)
        ),
    ]
    encoded = collect_by_doc_id(
        with_token_counts(encode_pieces(documents(spark, texts), path), path)
    )
    assert [row["piece_ids"] for row in encoded] == reference.encode(texts)
    assert all(row["n_tokens"] == len(row["piece_ids"]) for row in encoded)


def test_best_paths_lists_every_path_once_in_loss_order():
    paths = best_paths(
        PieceVocabulary(make_unigram_model(TIED_PIECES)), [" abab", " abba"], 1000
    )
    assert sorted(sum(words, []) for _, words in paths) == sorted(
        ids for _, ids in all_segmentations("▁abab▁abba", TIED_PIECES)
    )
    assert [loss for loss, _ in paths] == sorted(loss for loss, _ in paths)


def test_best_paths_scales_to_many_ties():
    paths = best_paths(
        PieceVocabulary(make_unigram_model(TIED_PIECES)), ["ab" * 20_000], 5
    )
    assert [loss for loss, _ in paths] == [0] * 5


def test_every_segmentation_decodes_to_original_text(spark):
    decoded = decode_pieces(
        explode_segmentations(encode_pieces(documents(spark, TEXTS), n_best=6))
    )
    assert all(
        row["decoded"] == (row["text"] or "").replace("▁", " ")
        for row in collect_by_doc_id(decoded)
    )


def test_splits_long_text_without_spaces_into_short_lattices():
    words = PieceVocabulary(read_model()).split(
        pa.array(["数据处理的结果很好。\n" * 50_000])
    )
    assert max(map(len, words.distinct)) < 12


def test_invalid_ids_decode_to_placeholders(spark):
    # Deliberately invalid ID lists: nulls, out-of-vocabulary IDs, control IDs, and a lone 0xFF byte.
    id_lists = [None, [], [None], [99_999], [1, 2], [258]]
    invalid_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    )
    assert collect_by_doc_id(decode_pieces(invalid_df), "decoded") == [
        "",
        "",
        "⁇ ",
        "⁇ ",
        "",
        "�",
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61ff62")).cast("string").alias("text"),
    )
    assert collect_by_doc_id(
        decode_pieces(encode_pieces(docs)).drop("text"), "decoded"
    ) == ["a�b"]
