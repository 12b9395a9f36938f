"""Tests for PII patterns and the tagger's numerics and accuracy. All addresses and numbers are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemates.llm import tagger as tagging
from tablemates.llm.pii import bootstrap_tagger, train_tagger, with_pii_spans
from tablemates.llm.pii_examples import generate_synthetic_examples
from tablemates.llm.pii_patterns import Span, passes_luhn, find_pattern_spans
from tests.llm.corpus import (
    ODD_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    reference_pii_spans,
)

CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def tagger(spark):
    generator = TextGenerator(1)
    return bootstrap_tagger(
        documents(spark, [*ODD_TEXTS, *(generator.text(60) for _ in range(400))])
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é07", "255", "256", "1.2.", "b.org", "+1555", CARD_NUMBER]
        ),
        max_size=25,
    ).map("".join)
)
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_long_character_runs_and_luhn_check():
    assert (
        find_pattern_spans("@ " + "a" * 500_000 + " " + "1" * 500_000 + ".1.1.1") == []
    )
    assert [passes_luhn(f"7992739871{digit}") for digit in range(10)] == [
        digit == 3 for digit in range(10)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = tagging.Weights(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in tagging.init_weights(3, 4, rng)
        )
    )
    symbols = rng.integers(5, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    for name, gradient in (
        tagging.loss_and_gradients(weights, symbols, tags)[1]._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        perturbed = [
            weights._replace(**{name: getattr(weights, name) + sign * delta})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            tagging.loss_and_gradients(params, symbols, tags)[0] for params in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_inference_matches_training_scores_in_window_core_for_any_text_bounds():
    rng = np.random.default_rng(0)
    margin = tagging.MARGIN
    weights = tagging.Weights(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in tagging.init_weights(3, 4, rng)
        )
    )
    steps = np.arange(2 * margin + 9)[:, None]
    starts, ends = np.array(
        [*product([0, 1, margin - 1, margin], range(margin + 1, len(steps) + 1))]
    ).T
    in_text = (starts <= steps) & (steps < ends)
    symbols = np.where(in_text, rng.integers(128, size=in_text.shape), tagging._EDGE)
    expected = tagging._tag_scores(
        weights, tagging._run_bilstm(weights, symbols), symbols.shape
    )[margin:-margin]
    in_core = in_text[margin:-margin]
    assert tagging.predict_tag_scores(weights, symbols).mT[in_core] == pytest.approx(
        expected.mT[in_core], abs=1e-9
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    indices = np.array([1, 2, 3, 4, 7, 9, 10])
    scores = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))

    def score(tags: tuple[int, ...]) -> float:
        path = np.zeros(12, int)
        path[indices] = tags
        return scores[range(7), tags].sum() + transitions[path[:-1], path[1:]].sum()

    assert tuple(tagging.viterbi_decode(indices, scores, transitions)) == max(
        product(range(3), repeat=7), key=score
    )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    texts, labels = zip(
        *generate_synthetic_examples(
            [TextGenerator(seed).text(30) for seed in range(50, 90)], 1500, seed=7
        )
    )
    predicted, expected = (
        {(i, *span) for i, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (tagger.find(pa.array(texts)), labels)
    )
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger):
    email = "kalo.mine [at] sura [dot] org"
    prose = TextGenerator(2).text(200)
    starts = range(tagging.CORE - len(email) - 2, tagging.CORE + 3)
    predicted = tagger.find(
        pa.array([f"{prose[-start + 1:]} {email} {prose}" for start in starts])
    )
    assert predicted == [[Span("email", start, start + len(email))] for start in starts]


def test_tagger_supplements_patterns_without_flagging_clean_text(spark, tagger):
    values = [
        "ne@example.com",
        "lo(at)example(dot)net",
        "10.0.0.1",
        CARD_NUMBER,
        "(415) 555-0134",
    ]
    text = "🙂 " + " kalo mine ".join(values[2:] + values[:2]) + " sura."
    pii_spans, *clean_doc_spans = collect_by_doc_id(
        with_pii_spans(
            documents(spark, [text, *ODD_TEXTS, TextGenerator(3).text(30_000)]), tagger
        ),
        "spans",
    )
    assert [text[span["start"] : span["end"]] for span in pii_spans] == values
    assert [span["by_pattern"] for span in pii_spans] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert not any(clean_doc_spans)


def test_windowed_tagging_approximates_full_text_tagging(tagger, monkeypatch):
    examples = [
        text
        for text, _ in generate_synthetic_examples(
            [TextGenerator(seed).text(30) for seed in range(20)], 200, seed=3
        )
    ]
    texts = pa.array(
        [" ".join(examples[start : start + 20]) for start in range(0, 200, 20)]
    )
    windowed_spans = {
        (row, span) for row, spans in enumerate(tagger.find(texts)) for span in spans
    }
    monkeypatch.setattr(tagging, "CORE", 10_000)
    full_text_spans = {
        (row, span) for row, spans in enumerate(tagger.find(texts)) for span in spans
    }
    assert len(full_text_spans) > 80 and len(
        windowed_spans ^ full_text_spans
    ) <= 0.02 * len(full_text_spans)


def detect_pii_values(spark, tagger, texts: list[str]) -> list[list[tuple[str, str]]]:
    detected = collect_by_doc_id(
        with_pii_spans(documents(spark, texts), tagger), "spans"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, detected)
    ]


def test_card_detection_requires_valid_check_digit_and_splits_adjacent_numbers(
    spark, tagger
):
    first = "4111111111111111"
    second = "5500005555555559"
    short = "3782 822463 10005"
    invalid = "4111111111111112"
    values = [
        f"{first} {second}",
        f"{invalid} {second}",
        short,
        invalid,
        CARD_NUMBER[:-1] + "2",
    ]
    detected = detect_pii_values(
        spark, tagger, [f"Kalo mine {value} sura te." for value in values]
    )
    assert detected == [
        [("card", first), ("card", second)],
        [("card", second)],
        [("card", short)],
        [],
        [],
    ]


def test_precision_and_recall_on_unseen_formats(spark, tagger):
    expected = [
        ("email", "j.r.smith [at] mail [dot] example [dot] ac [dot] jp"),
        ("email", "ada_l.99(at)example(dot)museum"),
        ("email", "team (at) example (dot) org"),
        ("email", "bo[at]example[dot]com"),
        ("ip", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"),
        ("ip", "fe80::1ff:fe23:4567:890a"),
        ("ip", "192.168.0[.]12"),
        ("card", "3782-822463-10005"),
        ("card", "378282246310005"),
        ("card", "3056 930902 5904"),
        ("phone", "(020) 7946 0958"),
        ("phone", "(415)555-0134"),
        ("phone", "1-800-555-0199"),
        ("phone", "415 555 0134"),
    ]
    non_pii = [
        "3.14159",
        "v2.10.3",
        "1984/85",
        "12,345,678",
        "978-3-16-148410-0",
        "2024-03-10T02:15:00Z",
        "1920x1080",
    ]
    non_pii += [
        "0xDEADBEEF",
        "A4",
        "-12.5",
        "4111 1111 1111 1112",
        "pp. 101-117",
        "1e-9",
        "#ff00aa",
        "std::vector",
    ]
    texts = [
        f"Kalo mine {value} sura te."
        for value in [value for _, value in expected] + non_pii
    ]
    detected = {
        value
        for doc_values in detect_pii_values(spark, tagger, texts)
        for value in doc_values
    }
    assert len(detected & set(expected)) >= 0.75 * max(len(detected), len(expected))


def test_learns_custom_pii_kind_from_labelled_spans(spark):
    generator = TextGenerator(4)
    examples = [(None, None), ("short", [None, ("badge", 2, 99), (None, 0, 1)])]
    for _ in range(300):
        prefix = generator.text(generator.randint(1, 40))
        examples.append(
            (
                f"{prefix} ID-{generator.randint(10000, 99999)} {generator.text(10)}",
                [("badge", len(prefix) + 1, len(prefix) + 9)],
            )
        )
    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    badge_tagger = train_tagger(spark.createDataFrame(examples, schema), steps=150)
    assert badge_tagger.find(pa.array(["Kalo mine ID-40412 sura."])) == [
        [Span("badge", 10, 18)]
    ]


def test_keeps_short_spans_of_custom_pii_kind(spark):
    generator = TextGenerator(5)
    prefixes = [" ".join(generator.words(generator.randint(1, 10))) for _ in range(300)]
    examples = [
        (
            f"{prefix} Ada Li {generator.text(5)}",
            [("name", len(prefix) + 1, len(prefix) + 7)],
        )
        for prefix in prefixes
    ]
    name_tagger = tagging.SpanTagger.fit(examples, steps=400)
    assert detect_pii_values(spark, name_tagger, ["Kalo mine Ada Li sura."]) == [
        [("name", "Ada Li")]
    ]
