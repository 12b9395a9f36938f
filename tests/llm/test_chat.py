"""Tests for chat formatting: lossless round trips and typed content parts. All conversations are synthetic."""

import re
from random import Random

from pyspark.sql import functions as F

from tablemates.llm.chat import (
    PartVisitor,
    format_chats,
    extract_masked_text,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTENT_FIELDS = "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int"
TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, content array<struct<{CONTENT_FIELDS}, parts: array<struct<{CONTENT_FIELDS}>>>>"
TAGS = ['<turn role="user">', "</turn>", "<image/>"]
MARKUP = [
    *TAGS,
    "&",
    "&lt;",
    "&amp;",
    "&quot;",
    "lt;",
    '"',
    "\\",
    "\n",
    "\r",
    "🙂",
    "ok",
]


def collect_formatted(formatted_df):
    text = F.col("formatted")
    columns = {
        "turns": parse_turns(text),
        "loss": extract_masked_text(text, F.col("loss_spans")),
    }
    return formatted_df.withColumns(columns).orderBy("conv_id", "first_char").collect()


def test_escapes_markup_in_text_and_roles_and_splits_at_turn_boundaries(
    spark, cluster_scale
):
    rng = Random(0)
    turns = [
        (
            conv,
            turn,
            rng.choice(["user", "assistant", "assistant", *TAGS]),
            "".join(rng.choices(MARKUP, k=turn % 7)),
        )
        for conv, n_turns in enumerate([1, 2, 5, 300])
        for turn in range(n_turns)
    ]
    segments = collect_formatted(
        format_chats(
            spark.createDataFrame(rng.sample(turns, len(turns)), TURNS_SCHEMA),
            segment_chars=1000,
        )
    )
    assert [(row.conv_id, *turn) for row in segments for turn in row.turns] == [
        (conv, role, text) for conv, _, role, text in turns
    ]
    assert "".join(row.loss for row in segments) == "".join(
        text for *_, role, text in turns if role == "assistant"
    )
    assert all(
        row.n_turns == len(row.turns)
        and len(row.formatted) < 1200
        and not row.attachments
        for row in segments
    )
    assert all(
        b.first_char == a.first_char + len(a.formatted)
        for a, b in zip(segments[3:], segments[4:])
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", text) for text in "bab"],
        (None, 0, "user", "x"),
    ]
    conflicting_cols = dict.fromkeys(
        ["parts", "fragments", "turn_start", "formatted", "_slice"], F.lit(1)
    )
    null_id_chat, chat = collect_formatted(
        format_chats(
            spark.createDataFrame(turns, TURNS_SCHEMA).withColumns(conflicting_cols)
        )
    )
    assert null_id_chat.formatted == '<turn role="user">x</turn>\n'
    assert chat.turns == [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    assert chat.loss == "abb"


def test_handles_empty_input_and_very_long_turn(spark):
    assert (
        collect_formatted(format_chats(spark.createDataFrame([], TURNS_SCHEMA))) == []
    )
    (row,) = collect_formatted(
        format_chats(
            spark.createDataFrame([(1, 0, "assistant", "<é> " * 200_000)], TURNS_SCHEMA)
        )
    )
    assert row.loss == row.turns[0].text == "<é> " * 200_000


def test_renders_attachments_as_ordered_placeholders_with_token_counts(spark):
    document_part = {
        "type": "document",
        "uri": "r.pdf",
        "pages": 2,
        "parts": [{"text": "p. 1"}, {"type": "image", "uri": "f.png"}],
    }
    user_parts = [
        {"type": "text", "text": "Look <here>"},
        {"type": "IMAGE", "uri": "a.png", "width": 1024, "height": 600},
        None,
        {"type": "audio", "uri": "b.ogg", "seconds": 2.1},
        document_part,
    ]
    assistant_parts = [
        {"text": "A cat"},
        {"type": "video", "uri": "c.mp4"},
        {"text": "."},
    ]
    turns_df = spark.createDataFrame(
        [
            (1, 0, "user", user_parts),
            (1, 1, "assistant", assistant_parts),
            (1, 2, "user", None),
        ],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = collect_formatted(
        format_chats(
            turns_df, "content", PartVisitor(tokens_per_tile=10, tokens_per_page=100)
        )
    )
    assert row.formatted == (
        '<turn role="user">Look &lt;here><image/><audio/><document/>p. 1<image/></turn>\n'
        '<turn role="assistant">A cat<unknown/>.</turn>\n<turn role="user"></turn>\n'
    )
    assert [(item.uri, item.n_tokens) for item in row.attachments] == [
        ("a.png", 40),
        ("b.ogg", 53),
        ("r.pdf", 200),
        ("f.png", 10),
        ("c.mp4", 1),
    ]
    assert all(
        row.formatted[item.start : item.end] == f"<{item.kind}/>"
        for item in row.attachments
    )
    assert row.loss == "A cat." and row.n_tokens == 304 + 7 + 6


def test_records_all_attachment_offsets_for_turn_with_many_parts(spark):
    parts = [
        part
        for i in range(20_000)
        for part in ({"text": "é" * (i % 7)}, {"type": "image"})
    ]
    row = format_chats(
        spark.createDataFrame([(1, 0, "user", parts)], TYPED_TURNS_SCHEMA), "content"
    ).first()
    assert [item.start for item in row.attachments] == [
        match.start() for match in re.finditer("<image", row.formatted)
    ]
    assert len(row.attachments) == 20_000
