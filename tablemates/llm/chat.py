"""Format chat turns with typed content parts using only built-in Spark functions.

Each turn is rendered as ``<turn role="user">content</turn>`` followed by a newline. A visitor flattens its parts
in order: text is escaped, and images, audio clips and documents become placeholders such as ``<image/>``.
Every control token starts with ``<``, which is escaped in both text and roles, so input cannot inject one.
``unescape`` reverses the escaping losslessly.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemates.llm.columns import record, word_count
from tablemates.scaling.ordered import with_exclusive_prefix_sum

# Escape sequences for text and roles, applied in this order.
TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
ROLE_ESCAPES = TEXT_ESCAPES | {'"': "&quot;"}
TURN_END = "</turn>"
TURN_PATTERN = f'<turn role="([^"]*+)">(?s:(.*?)){TURN_END}'


@dataclass(frozen=True)
class ContentPart:
    """A struct column holding one content part. Fields missing from the schema resolve to null."""

    value: Column
    fields: StructType

    def __getitem__(self, name: str) -> Column:
        return self.value[name] if name in self.fields.names else F.lit(None)


@dataclass(frozen=True)
class PartVisitor:
    """Render each type of content part as text fragments with their token counts.

    A part is a struct with a ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds``, ``pages``
    and, for documents, nested ``parts``. A missing size defaults to one tile, second or page.
    Override a ``visit_`` method to customize how that type is rendered.
    """

    text_tokens: Callable[[Column], Column] = word_count
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit_all(self, parts: Column, part_schema: StructType) -> Column:
        """Render an array of parts as a flat array of fragments, preserving order."""
        fragments = F.transform(
            F.coalesce(parts, F.array()),
            lambda part: self.visit(ContentPart(part, part_schema)),
        )
        return F.flatten(fragments)

    def visit(self, part: ContentPart) -> Column:
        """Dispatch on the part's type, treating a missing type as text."""
        part_type = F.coalesce(F.lower(part["type"]), F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(_make_attachment("unknown", part, F.lit(1)))
        )

    def visit_text(self, part: ContentPart) -> Column:
        """Render the part's escaped text."""
        text = F.coalesce(part["text"], F.lit(""))
        return _make_fragment("text", escape(text), self.text_tokens(text))

    def visit_image(self, part: ContentPart) -> Column:
        """Render a placeholder whose token count scales with the number of tiles covering the image."""
        tiles_x, tiles_y = (
            _ceil_at_least_one(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return _make_attachment("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: ContentPart) -> Column:
        """Render a placeholder whose token count scales with the clip's duration."""
        seconds = F.coalesce(part["seconds"], F.lit(1.0))
        return _make_attachment(
            "audio", part, _ceil_at_least_one(seconds * self.tokens_per_second)
        )

    def visit_document(self, part: ContentPart) -> Column:
        """Render a placeholder whose token count scales with the page count, followed by any extracted content."""
        fragments = [
            _make_attachment(
                "document",
                part,
                _ceil_at_least_one(part["pages"]) * self.tokens_per_page,
            )
        ]
        fragments.append(self.visit_text(part))
        if "parts" in part.fields.names:
            fragments.append(
                self.visit_all(part["parts"], part.fields["parts"].dataType.elementType)
            )
        return F.concat(*fragments)


def format_chats(
    turns: DataFrame,
    parts_col: str | None = None,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``), reading content from the ``parts_col`` array or else ``text``.

    Returns ``conv_id``, ``first_char``, ``n_turns``, ``formatted``, ``loss_spans``, ``attachments`` and ``n_tokens``.
    ``loss_spans`` covers only the text of ``loss_role`` turns. ``attachments`` lists the placeholders in order
    with their ``uri`` and expanded ``n_tokens``, which count toward the row's ``n_tokens``. Offsets are
    zero-based, end-exclusive code point positions in ``formatted``.

    Each conversation produces one row unless it exceeds ``segment_chars``. Longer conversations are split at turn
    boundaries so that no task has to hold one in full; ``first_char`` is the row's offset in the conversation.

    Turns are sorted by turn number (nulls last), then by role and content; duplicates are preserved. Null roles,
    text and part arrays are treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input
    returns no rows, and other columns are ignored. Turns are never split, so each must fit in a task's memory.
    """
    content = (
        F.col(parts_col)
        if parts_col
        else F.array(record(text=F.col("text").cast("string")))
    )
    parts_df = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        content.alias("parts"),
    )
    opening_tag = F.concat(
        F.lit('<turn role="'), escape(F.col("role"), ROLE_ESCAPES), F.lit('">')
    )
    fragments = F.concat(
        _make_fragment("marker", opening_tag, F.lit(1)),
        visitor.visit_all(
            F.col("parts"), parts_df.schema["parts"].dataType.elementType
        ),
        _make_fragment("marker", F.lit(f"{TURN_END}\n"), F.lit(1)),
    )
    flat_df = parts_df.select("conv_id", "turn", "role", fragments.alias("fragments"))
    order = [F.asc_nulls_last("turn"), "role", "fragments"]
    offsets_df = with_exclusive_prefix_sum(
        flat_df, ["conv_id"], order, _total_length(F.col("fragments")), "turn_start"
    )
    return _assemble_segments(offsets_df, loss_role, segment_chars)


def escape(text: Column, escapes: dict[str, str] = TEXT_ESCAPES) -> Column:
    """Escape ``text`` so that it contains no control tokens."""
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape`` for both text and roles."""
    for raw, escaped in reversed(ROLE_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat into each turn's ``role`` and unescaped ``text``, leaving placeholders in the text."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: record(role=unescape(role), text=unescape(text)),
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Concatenate and unescape the text covered by ``spans``."""
    slices = F.transform(
        spans,
        lambda span: F.substring(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return unescape(F.array_join(slices, ""))


def _assemble_segments(
    offsets_df: DataFrame, loss_role: str, segment_chars: int
) -> DataFrame:
    def annotate(fragment: Column, end: Column) -> Column:
        start = F.col("turn_start") + end - F.length(fragment["content"])
        return record(
            start=start,
            has_loss=(F.col("role") == loss_role) & (fragment["kind"] == "text"),
            of=fragment,
        )

    end_offsets = _prefix_sums(
        F.transform(
            "fragments", lambda fragment: F.length(fragment["content"]).cast("long")
        )
    )
    annotated = F.filter(
        F.zip_with("fragments", end_offsets, annotate),
        lambda item: item["of"]["content"] != "",
    )
    segments_df = offsets_df.groupBy(
        "conv_id", F.floor(F.col("turn_start") / segment_chars)
    ).agg(
        F.min("turn_start").alias("first_char"),
        F.count("*").alias("n_turns"),
        F.sort_array(F.flatten(F.collect_list(annotated))).alias("items"),
    )

    def to_span(item: Column, *extra_fields: str) -> Column:
        start = (item["start"] - F.col("first_char")).cast("int")
        end = start + F.length(item["of"]["content"])
        return record(
            start=start, end=end, **{name: item["of"][name] for name in extra_fields}
        )

    attachments = F.filter(
        "items", lambda item: ~item["of"]["kind"].isin("text", "marker")
    )
    return segments_df.select(
        "conv_id",
        "first_char",
        "n_turns",
        F.array_join("items.of.content", "").alias("formatted"),
        F.transform(
            F.filter("items", lambda item: item["has_loss"]), lambda item: to_span(item)
        ).alias("loss_spans"),
        F.transform(
            attachments, lambda item: to_span(item, "kind", "uri", "n_tokens")
        ).alias("attachments"),
        F.aggregate(
            "items.of.n_tokens", F.lit(0).cast("long"), lambda acc, n: acc + n
        ).alias("n_tokens"),
    )


def _make_fragment(
    kind: str, content: Column, n_tokens: Column, uri: Column | None = None
) -> Column:
    uri = F.lit(uri).cast("string")
    return F.array(
        record(
            content=content, kind=F.lit(kind), uri=uri, n_tokens=n_tokens.cast("long")
        )
    )


def _make_attachment(kind: str, part: ContentPart, n_tokens: Column) -> Column:
    return _make_fragment(kind, F.lit(f"<{kind}/>"), n_tokens, part["uri"])


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("long")


def _total_length(fragments: Column) -> Column:
    return F.aggregate(
        fragments,
        F.lit(0).cast("long"),
        lambda acc, fragment: acc + F.length(fragment["content"]),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums by adding it to itself at doubling strides (Hillis-Steele scan)."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
    )
