"""Interpolated modified Kneser-Ney n-gram models, one per language, trained and applied as DataFrames.

Estimation follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). The model is stored as one additive weight per n-gram: its log-probability gain over
the backoff estimate, plus its log backoff weight as a context. A text's log-probability is then
the sum of its n-gram counts times those weights, which is a plain join, partitioned by n-gram.

The most frequent n-grams would be hot keys in that join, so a fixed number of them are broadcast and summed map-side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.llm import batches
from tablemates.llm.columns import record, text_key, sanitized_text, with_lookup
from tablemates.llm.sieve import collect_bitmap, might_contain
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import Scratch, write_scratch_table

# Padding tokens added before and after every text.
START, END = -1, -2
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are fixed-point integers with this scale, so that sums do not depend on summation order.
WEIGHT_SCALE = 1 << 24
HOT_NGRAMS = 1 << 18
_NGRAM_COUNT_SCHEMA = "language long, gram array<long>, n long"


class NgramWindows(NamedTuple):
    """Dictionary-encoded sliding windows: a flat view of ``codes`` into distinct ``grams`` and their ``languages``."""

    grams: np.ndarray
    languages: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Ngrams:
    """N-gram settings: the maximum ``order`` and the token ``unit``, either ``"chars"`` or ``"words"``."""

    order: int = 5
    unit: str = "chars"

    def __post_init__(self) -> None:
        if self.order < 1 or self.unit not in ("chars", "words"):
            raise ValueError(f"Impossible settings: {self}")

    def windows(self, texts: pa.Array, languages: np.ndarray) -> NgramWindows:
        """Return each text's sliding windows: one of only ``START``, then one ending at each token and at ``END``."""
        tokens, offsets = (
            batches.code_points(texts)
            if self.unit == "chars"
            else batches.word_hashes(texts)
        )
        tokens, padded_offsets = batches.pad_rows(
            tokens.astype(np.int64), offsets, [START] * self.order, [END]
        )
        hashes = batches.window_hashes(tokens.view(np.uint64), self.order).view(
            np.int64
        )
        hashes = np.delete(
            hashes, (padded_offsets[1:-1, None] - np.arange(1, self.order)).ravel()
        )
        lengths = np.diff(offsets) + 2
        hashes += np.repeat(languages, lengths)
        encoded = pa.array(hashes).dictionary_encode()
        offsets = batches.lengths_to_offsets(lengths)
        codes = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int32)
        representatives[codes] = np.arange(len(codes), dtype=np.int32)
        rows = np.searchsorted(offsets, representatives, "right") - 1
        grams = tokens[
            (representatives + rows * (self.order - 1))[:, None] + np.arange(self.order)
        ]
        return NgramWindows(grams, languages[rows], codes, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its n-gram settings and a ``weights`` table of ``key``, ``weight`` and ``frequency``."""

    ngrams: Ngrams
    weights: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, ngrams: Ngrams = Ngrams()) -> "LanguageModel":
        """Train one model per ``lang`` on all its full texts. Null is its own language; empty texts are skipped."""
        texts = docs.select(
            _language_hash().alias("language"), sanitized_text().alias("text")
        ).filter("text != ''")
        with Scratch() as scratch, batches.limit_batch_bytes(docs.sparkSession):
            raw_counts = texts.mapInArrow(
                partial(_count_windows, ngrams=ngrams), _NGRAM_COUNT_SCHEMA
            )
            counts = scratch.write(
                _adjusted_counts(
                    raw_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
                )
            )
            terms = scratch.write(
                _interpolation_terms(
                    counts, scratch.write(_estimate_discounts(counts))
                ),
                replaces=counts,
            )
            return cls(
                ngrams, write_scratch_table(_additive_weights(terms, ngrams.order))
            )

    def with_perplexity(
        self, docs: DataFrame, hot_ngrams: int = HOT_NGRAMS
    ) -> DataFrame:
        """Add each full text's per-token ``perplexity`` under the model for its ``lang``, counting the end token.

        It is null if the text has no tokens or its language has no model. ``hot_ngrams`` limits how many n-grams
        are broadcast and does not affect the result.
        """
        hot_table = self._commonest(hot_ngrams).toArrow().sort_by("key")
        known = (
            hot_table["key"].to_numpy(),
            hot_table["weight"].to_numpy(),
            collect_bitmap(self.weights.select("key")),
        )
        doc_key = F.xxhash64("doc_id", _language_hash(), text_key())
        texts = docs.select(
            doc_key.alias("entry"),
            _language_hash().alias("language"),
            sanitized_text().alias("text"),
        )
        counts = texts.mapInArrow(
            partial(
                _sum_hot_and_count_cold,
                ngrams=self.ngrams,
                known=docs.sparkSession.sparkContext.broadcast(known),
            ),
            "entry long, key long, n long, hot_weight long, n_predicted long",
        )
        total_weight = F.sum(
            F.col("hot_weight") + F.col("n") * F.coalesce("weight", F.lit(0))
        )
        is_defined = (total_weight != 0) & (F.max("n_predicted") > 1)
        perplexity = F.when(
            is_defined, F.exp(-total_weight / WEIGHT_SCALE / F.sum("n_predicted"))
        )
        scores = (
            skew_join(counts, self.weights, "key", "left")
            .groupBy("entry")
            .agg(perplexity.alias("perplexity"))
        )
        with batches.limit_batch_bytes(docs.sparkSession):
            scores = write_scratch_table(scores)
        return with_lookup(
            docs,
            scores,
            {"entry": doc_key},
            lambda matched: record(perplexity=matched["perplexity"]),
        )

    def _commonest(self, limit: int) -> DataFrame:
        """Return up to ``limit`` of the most frequent n-grams, with a cutoff from a histogram of a few hundred bins."""
        bucket = F.floor(8 * F.log2("frequency"))
        histogram = sorted(self.weights.groupBy(bucket).count().collect(), reverse=True)
        totals = accumulate(size for _, size in histogram)
        return self.weights.filter(
            bucket
            > next(
                (low for (low, _), total in zip(histogram, totals) if total > limit), -1
            )
        )


def _language_hash() -> Column:
    return F.xxhash64("lang")


def _last(n: Column) -> Column:
    return F.slice("gram", F.size("gram") - n + 1, n)


def _count_windows(
    rows: Iterator[pa.RecordBatch], ngrams: Ngrams
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row_slice in batches.iter_slices(batch["text"]):
            windows = ngrams.windows(
                batch["text"][row_slice], batch["language"][row_slice].to_numpy()
            )
            grams = batches.to_list_array(
                windows.grams.ravel(), np.arange(len(windows.grams) + 1) * ngrams.order
            )
            counts = pa.record_batch(
                {
                    "language": windows.languages,
                    "gram": grams,
                    "n": np.bincount(windows.codes),
                }
            )
            yield counts.filter(windows.grams[:, -1] != START)


def _adjusted_counts(raw_counts: DataFrame) -> DataFrame:
    """Return the n-grams of all orders with their raw ``frequency`` and their adjusted ``count`` for smoothing.

    The adjusted count is the continuation count, i.e. the number of distinct preceding tokens. Highest-order
    n-grams and those at the start of a text have no preceding token, so they use the raw frequency.
    """
    length = F.col("length")
    preceding_token = F.get("gram", F.size("gram") - length - 1)
    continuations = (
        raw_counts.withColumn("length", F.explode(F.sequence(F.lit(1), F.size("gram"))))
        .groupBy(
            "language", _last(length).alias("gram"), preceding_token.alias("before")
        )
        .agg(F.sum("n").alias("n"))
    )
    use_raw_count = (F.count("before") == 0) | (F.col("gram")[0] == START)
    count = F.when(use_raw_count, F.sum("n")).otherwise(F.count("before"))
    return continuations.groupBy("language", "gram").agg(
        F.sum("n").alias("frequency"), count.alias("count")
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate three ``discounts`` per language and order from the counts of counts for 1 to 4."""
    n_with_count = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(n_with_count[1], n_with_count[1] + 2 * n_with_count[2])
    estimates = [
        k - (k + 1) * scale * F.try_divide(n_with_count[k + 1], n_with_count[k])
        for k in (1, 2, 3)
    ]
    is_valid = (F.least(*n_with_count.values()) > 0) & (F.least(*estimates) > 0)
    discounts = F.when(is_valid, F.array(*estimates)).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    return counts.groupBy("language", F.size("gram").alias("length")).agg(
        discounts.alias("discounts")
    )


def _interpolation_terms(counts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute each n-gram's ``share`` and its context's ``backoff``: P(n-gram) = share + backoff * P(shorter suffix).

    Unigrams back off to a uniform distribution over the vocabulary plus one unknown token. That factor is
    included in their backoff weight, so the empty n-gram has probability 1.
    """
    length = F.col("length")
    discounted = skew_join(
        counts.withColumn("length", F.size("gram")), discounts, ["language", "length"]
    ).withColumns(
        {
            "discount": F.col("discounts")[F.least("count", F.lit(3)).cast("int") - 1],
            "context": F.xxhash64("language", F.slice("gram", 1, length - 1)),
        }
    )
    totals = (
        F.sum("count").alias("total"),
        F.sum("discount").alias("freed"),
        F.count("*").alias("followers"),
    )
    discounted_prob = (F.col("count") - F.col("discount")) / F.col("total")
    backoff = (
        F.col("freed")
        / F.col("total")
        / F.when(length == 1, F.col("followers") + 1).otherwise(1)
    )
    return with_group_aggregates(
        discounted.drop("discounts"), "context", *totals
    ).select(
        "language",
        "gram",
        "length",
        "frequency",
        discounted_prob.alias("share"),
        backoff.alias("backoff"),
    )


def _interpolate_probabilities(terms: DataFrame) -> DataFrame:
    """Compute the interpolated ``probability`` of each n-gram in ``terms``, keyed by its hash in ``suffix``."""
    gram_key = F.xxhash64("language", "gram")
    suffixes = F.transform(
        F.sequence(F.lit(1), "length"),
        lambda length: F.xxhash64("language", _last(length)),
    )
    keyed_terms = terms.select(
        gram_key.alias("step"), F.struct("length", "share", "backoff").alias("term")
    )
    chains = skew_join(
        terms.select(gram_key.alias("suffix"), F.explode(suffixes).alias("step")),
        keyed_terms,
        "step",
    )
    sorted_terms = F.sort_array(F.collect_list("term"))
    probability = F.aggregate(
        sorted_terms,
        F.lit(1.0),
        lambda acc, term: term["share"] + term["backoff"] * acc,
    )
    return chains.groupBy("suffix").agg(probability.alias("probability"))


def _additive_weights(terms: DataFrame, order: int) -> DataFrame:
    length = F.col("length")
    log_backoff = F.log(F.min("backoff"))
    with_suffix = terms.withColumn("suffix", F.xxhash64("language", _last(length - 1)))
    gain = F.log1p(
        F.col("share") / (F.col("backoff") * F.coalesce("probability", F.lit(1.0)))
    )
    observed = skew_join(
        with_suffix,
        _interpolate_probabilities(terms.filter(length < order)),
        "suffix",
        "left",
    )
    contexts = terms.groupBy("language", F.slice("gram", 1, length - 1)).agg(
        log_backoff, F.sum("frequency")
    )
    # Every window counts the empty context, but a text has one more window than predictions, so cancel one out.
    correction = (
        terms.filter(length == 1)
        .groupBy("language", F.array(F.lit(START)))
        .agg(-log_backoff, F.sum("frequency"))
    )
    contributions = (
        observed.select("language", "gram", gain.alias("weight"), "frequency")
        .union(contexts)
        .union(correction)
    )
    key = batches.map_slices(
        F.concat(F.array("language"), "gram"), lambda: _ngram_keys, "long"
    )
    weight = F.round(F.col("weight") * WEIGHT_SCALE).cast("long")
    keyed = contributions.select(key.alias("key"), weight.alias("weight"), "frequency")
    return keyed.groupBy("key").agg(
        F.sum("weight").alias("weight"), F.max("frequency").alias("frequency")
    )


def _suffix_keys(languages: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Hash every suffix of each n-gram. Row n holds the keys of the last n tokens, starting at n = 0."""
    keys = [batches.splitmix64(languages.view(np.uint64))]
    for tokens in grams.view(np.uint64).T[::-1]:
        keys.append(batches.splitmix64(keys[-1] + tokens))
    return np.array(keys).view(np.int64)


def _ngram_keys(lists: pa.Array) -> pa.Array:
    """Compute the join key of each list, which holds a language hash followed by an n-gram."""
    values, offsets = batches.to_flat_view(lists)
    lengths = np.diff(offsets) - 1
    grams = values.take(offsets[1:, None] + np.arange(-lengths.max(), 0), mode="clip")
    return pa.array(
        _suffix_keys(values[offsets[:-1]], grams)[lengths, np.arange(len(lengths))]
    )


def _sum_hot_and_count_cold(
    rows: Iterator[pa.RecordBatch], ngrams: Ngrams, known: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Per text, yield a row with its total hot n-gram weight, and a count row per cold n-gram the model may contain."""
    hot_keys, hot_weights, bitmap = known.value
    hot_keys = np.append(hot_keys, np.iinfo(np.int64).max)
    hot_weights = np.append(hot_weights, 0)
    columns = ["entry", "key", "n", "hot_weight", "n_predicted"]
    for batch in rows:
        for row_slice in batches.iter_slices(batch["text"]):
            doc_keys = batch["entry"][row_slice].to_numpy()
            windows = ngrams.windows(
                batch["text"][row_slice], batch["language"][row_slice].to_numpy()
            )
            keys = _suffix_keys(windows.languages, windows.grams)
            hot_indices = np.searchsorted(hot_keys, keys)
            is_hot = hot_keys[hot_indices] == keys
            sums = batches.row_sums(
                (hot_weights[hot_indices] * is_hot).sum(axis=0)[windows.codes],
                windows.offsets,
            )
            yield pa.record_batch(
                [
                    doc_keys,
                    doc_keys,
                    np.zeros_like(sums),
                    sums,
                    np.diff(windows.offsets) - 1,
                ],
                columns,
            )

            needs_lookup = ~is_hot & might_contain(bitmap, keys)
            cold_windows = np.flatnonzero(needs_lookup.any(axis=0)[windows.codes])
            lengths, indices = np.nonzero(needs_lookup[:, windows.codes[cold_windows]])
            cold_doc_keys = doc_keys[
                np.searchsorted(windows.offsets, cold_windows[indices], "right") - 1
            ]
            lookups = pa.table(
                {
                    "entry": cold_doc_keys,
                    "key": keys[lengths, windows.codes[cold_windows[indices]]],
                }
            )
            lookups = lookups.group_by(["entry", "key"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            for counts in lookups.to_batches():
                yield pa.record_batch(
                    [*counts.columns, *np.zeros((2, len(counts)), np.int64)], columns
                )
