"""Test the Kneser-Ney tables against a recursive reference model, and the quality classifier on unseen documents."""

import math
from collections import Counter, defaultdict

import pytest

from tablemates.llm.kneser_ney import FALLBACK_DISCOUNTS, LanguageModel, Ngrams
from tablemates.llm.quality import classify_by_perplexity
from tests.llm.corpus import ODD_TEXTS, TextGenerator, collect_by_doc_id, documents
from tests.support import make_df


class ReferenceNgramModel:
    def __init__(self, sequences: list[list[str]], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        raw = Counter(
            gram[-n:]
            for tokens in sequences
            for gram in self.windows(tokens)
            for n in range(1, order + 1)
        )
        continuation_counts = Counter(gram[1:] for gram in raw)
        counts = {
            gram: (
                n
                if len(gram) == order or gram[0] == "<start>"
                else continuation_counts[gram]
            )
            for gram, n in raw.items()
        }
        self.held = Counter((len(gram), count) for gram, count in counts.items())
        for gram, count in counts.items():
            self.followers[gram[:-1]][gram[-1]] = count

    def windows(self, tokens: list[str]) -> list[tuple]:
        padded = ("<start>",) * (self.order - 1) + (*tokens, "<end>")
        return [padded[start : start + self.order] for start in range(len(tokens) + 1)]

    def discounts(self, order: int) -> list[float]:
        n = [self.held[order, count] for count in range(5)]
        estimates = (
            [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(n[1:])
            else [0]
        )
        return [0, *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS)]

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.followers[()]) + 1)
        backoff = self.probability(gram[1:])
        counts = self.followers[gram[:-1]]
        discounts = self.discounts(len(gram))
        freq = counts.get(gram[-1], 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            (freq - discounts[min(freq, 3)] + discount_mass * backoff)
            / sum(counts.values())
            if counts
            else backoff
        )

    def perplexity(self, tokens: list[str]) -> float | None:
        log_probs = [math.log(self.probability(gram)) for gram in self.windows(tokens)]
        return math.exp(-sum(log_probs) / len(log_probs)) if tokens else None


@pytest.mark.parametrize("ngrams", [Ngrams(5, "chars"), Ngrams(2, "words")], ids=str)
def test_perplexity_matches_reference_with_and_without_join(
    spark, cluster_scale, ngrams
):
    def tokenize(text: str | None) -> list:
        return (
            list(text or "")
            if ngrams.unit == "chars"
            else (text or "").encode().split()
        )

    generators = {"xx": TextGenerator(1), None: TextGenerator(2, "bé dro ül fan zi")}
    train_docs = [
        (generator.text(length), lang)
        for lang, generator in generators.items()
        for length in range(1, 60)
    ]
    ref_models = {
        lang: ReferenceNgramModel(
            [tokenize(t) for t, doc_lang in train_docs if doc_lang == lang],
            ngrams.order,
        )
        for lang in generators
    }
    context = ref_models["xx"].windows(tokenize(train_docs[30][0]))[9][:-1]
    vocabulary = [*ref_models["xx"].followers[()], "?"]
    assert sum(
        ref_models["xx"].probability((*context, token)) for token in vocabulary
    ) == pytest.approx(1)

    eval_docs = [
        (text, lang)
        for lang in [*generators, "unseen"]
        for text in [*ODD_TEXTS, train_docs[9][0], TextGenerator(1).text(50)]
    ]
    expected = [
        ref_models[lang].perplexity(tokenize(text)) if lang in ref_models else None
        for text, lang in eval_docs
    ]
    train_df, eval_df = (
        documents(spark, [t for t, _ in split], lang=[lang for _, lang in split])
        for split in (train_docs, eval_docs)
    )
    model = LanguageModel.train(train_df, ngrams)
    for hot_ngrams in (0, 100, 100_000):
        actual = collect_by_doc_id(
            model.with_perplexity(eval_df, hot_ngrams), "perplexity"
        )
        assert actual == [
            value and pytest.approx(value, rel=1e-6) for value in expected
        ]


def test_rejects_low_quality_and_keeps_unseen_clean_documents(spark):
    xx_gen = TextGenerator(1)
    yy_gen = TextGenerator(2, "bé dro ül fan zi")
    clean = [
        (generator.text(80), lang)
        for _ in range(200)
        for generator, lang in ((xx_gen, "xx"), (yy_gen, "yy"))
    ]
    # Deliberately corrupted texts: all caps, symbols, random edits, wrong language, null and blank.
    corrupted = [
        xx_gen.text(80).upper(),
        xx_gen.text(80).replace(" ", "### "),
        xx_gen.edited(xx_gen.text(80), 200),
        yy_gen.text(80),
        None,
        " ",
    ]
    texts, langs = zip(
        *clean, *((text, "xx") for text in corrupted), ("no model judges this", "zz")
    )
    classified_df = classify_by_perplexity(
        documents(spark, texts, lang=langs),
        make_df(spark, doc_id=[*range(200), 0, None, -5]),
    )
    *keep_flags, unknown_lang_kept = collect_by_doc_id(classified_df, "kept")
    assert (
        sum(keep_flags[200:400]) >= 198
        and not any(keep_flags[400:])
        and unknown_lang_kept
    )
