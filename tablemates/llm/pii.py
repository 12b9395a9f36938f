"""PII detection using regex patterns and a character-level BiLSTM-CRF. Pattern matches always take precedence."""

from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablemates.llm.batches import map_slices
from tablemates.llm.columns import sanitized_text
from tablemates.llm.pii_examples import generate_synthetic_examples
from tablemates.llm.pii_patterns import (
    KINDS,
    Span,
    find_pattern_spans,
    find_valid_cards,
)
from tablemates.llm.tagger import TRAINING_STEPS, SpanTagger

EXCERPT_CHARS = 200
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def with_pii_spans(
    docs: DataFrame, tagger: SpanTagger, min_log_odds: float = 10.0
) -> DataFrame:
    """Add ``spans``: the ``kind`` and the ``start`` and ``end`` code point offsets of the PII in each full text.

    Spans are sorted by kind, then by start. All pattern matches (``by_pattern``) are included, even when two kinds
    overlap. Tagger spans of any length are added if they overlap no pattern match and outscore the no-span labelling
    by ``min_log_odds``. The tagger sees a number's format but cannot verify its check digit, so a predicted card span
    is reduced to the numbers that pass the Luhn check, each as a separate span.

    Null and empty texts have no spans. Rows are processed independently without a shuffle, so duplicate rows,
    null ids and empty tables need no special handling.
    """
    kind_order = {
        kind: rank for rank, kind in enumerate(dict.fromkeys(KINDS + tagger.kinds))
    }

    def detect_spans(texts: pa.Array) -> pa.Array:
        results = []
        has_digit_or_at = pc.match_substring_regex(texts, "[0-9@]")
        for text, may_match, predicted in zip(
            texts.to_pylist(),
            has_digit_or_at.to_pylist(),
            tagger.find(texts, min_log_odds),
        ):
            pattern_spans = find_pattern_spans(text) if may_match else []
            tagger_spans = _drop_overlapping(
                pattern_spans,
                [valid for span in predicted for valid in _validate_span(span, text)],
            )
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in tagger_spans
            ]
            results.append(
                sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))
            )
        return pa.array(results, _SPANS_TYPE)

    return docs.withColumn(
        "spans",
        map_slices(
            sanitized_text(),
            lambda: detect_spans,
            from_arrow_type(_SPANS_TYPE).simpleString(),
        ),
    )


def train_tagger(
    labelled: DataFrame,
    max_examples: int = 20_000,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on rows of ``text`` and ``spans``, where each span has a ``kind``, ``start`` and ``end``.

    Each example is an excerpt around a span or at a random offset in a text. At most ``max_examples`` are
    sampled by hash and collected to the driver. Null and out-of-bounds spans are ignored.
    """

    def is_valid_span(span: Column) -> Column:
        return (
            span.kind.isNotNull()
            & span.start.between(0, span.end - 1)
            & (span.end <= F.col("length"))
        )

    text = F.col("text")
    df = labelled.select(
        sanitized_text().alias("text"), F.coalesce("spans", F.array()).alias("spans")
    )
    df = df.withColumn("length", F.length(text)).withColumn(
        "spans", F.filter("spans", is_valid_span)
    )
    excerpt_starts = F.transform(
        "spans",
        lambda span: F.greatest(span.start - EXCERPT_CHARS // 3, F.lit(0)).cast("int"),
    )
    df = df.withColumn(
        "first",
        F.explode(F.array_append(excerpt_starts, _random_excerpt_start(text, seed))),
    )

    start = F.col("first")
    end = F.col("first") + EXCERPT_CHARS
    clipped_spans = F.transform(
        F.filter("spans", lambda span: (span.end > start) & (span.start < end)),
        lambda span: F.struct(
            span.kind,
            F.greatest(span.start, start) - start,
            F.least(span.end, end) - start,
        ),
    )
    examples = df.select(
        F.substring(text, start + 1, EXCERPT_CHARS).alias("text"),
        clipped_spans.alias("spans"),
    )
    return SpanTagger.fit(_sample(examples, max_examples, seed), steps, seed=seed)


def bootstrap_tagger(
    docs: DataFrame,
    max_excerpts: int = 4000,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger without labels by injecting synthetic PII into at most ``max_excerpts`` short corpus excerpts."""
    text = F.col("text")
    excerpts = docs.select(sanitized_text().alias("text")).select(
        F.substring(text, _random_excerpt_start(text, seed) + 1, EXCERPT_CHARS).alias(
            "text"
        )
    )
    examples = generate_synthetic_examples(
        [row.text for row in _sample(excerpts, max_excerpts, seed)], 25 * steps, seed
    )
    return SpanTagger.fit(examples, steps, seed=seed)


def _random_excerpt_start(text: Column, seed: int) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(seed), text),
        F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1)),
    ).cast("int")


def _sample(df: DataFrame, max_rows: int, seed: int) -> list:
    """Collect up to ``max_rows`` rows, sampled by text hash. Pre-filtering stops every task from sending that many."""
    hash_fraction = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**52)) / 2**52
    sampled = (
        df.withColumn("draw", hash_fraction)
        .where(F.col("draw") < 2 * max_rows / max(df.count(), 1))
        .distinct()
    )
    return sampled.orderBy("draw", *df.columns).limit(max_rows).drop("draw").collect()


def _validate_span(span: Span, text: str) -> list[Span]:
    return (
        find_valid_cards(text, span)
        if span.kind == "card"
        else [_include_opening_bracket(span, text)]
    )


def _include_opening_bracket(span: Span, text: str) -> Span:
    """Extend the span to include the preceding opening bracket if the span closes it, as in an area code."""
    value = text[span.start : span.end]
    needs_bracket = text[span.start - 1 : span.start] == "(" and value.count(
        ")"
    ) > value.count("(")
    return span._replace(start=span.start - needs_bracket)


def _drop_overlapping(existing: list[Span], candidates: list[Span]) -> list[Span]:
    """Return the ``candidates`` that do not overlap any ``existing`` span."""
    if not existing or not candidates:
        return candidates
    starts, ends = zip(*sorted((span.start, span.end) for span in existing))
    running_max_end = [0, *accumulate(ends, max)]
    return [
        span
        for span in candidates
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
