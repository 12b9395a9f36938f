"""Document quality rules and host-level filtering based on failure rates.

Observed rates are unreliable for hosts with few documents, so they are shrunk towards a beta prior fitted
across all hosts (empirical Bayes smoothing). This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import quoted
from tablemates.llm.columns import (
    WORD_PATTERN,
    let,
    record,
    sanitized_text,
    with_fields,
    with_lookup,
    words,
)
from tablemates.scaling.lineage import write_scratch_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
# Bounds on the prior's effective sample size in documents, regardless of the variance across hosts.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_pct: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the ``text_metrics`` columns."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_pct * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_pct * F.col("n_lines"),
        }


def extract_domain(url: Column) -> Column:
    """Extract the lowercase URL host without a leading ``www.`` or ``m.``, or null if there is no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate document-level and host-level quality rules.

    Returns one row per input row with the ``keep`` columns, the ``text_metrics`` and the results of both checks.
    ``failed_rules`` lists the rules the document fails, and ``base_failed`` is true if it is too short or has
    too many repeated words. ``host_failure_rate`` is the smoothed fraction of the host's documents that fail any
    rule. A document is ``kept`` if it passes every rule and its host is not ``host_rejected``. Values exactly
    at a threshold pass.

    Null texts have no words and fail as too short. Documents with a null host skip the host-level check.
    Duplicate rows each count towards their host's rate. Texts are read once and are not shuffled unless listed
    in ``keep``; the longest must fit in task memory. Empty input yields empty output.
    """
    metrics_df = docs.withColumn(
        "host", F.col(quoted(host)) if isinstance(host, str) else host
    )
    metrics_df = with_fields(
        metrics_df.select(*map(quoted, dict.fromkeys([*keep, "host", "text"]))),
        text_metrics(),
    )
    failures = rules.failures()
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in failures.items()))
    )
    evaluated_df = write_scratch_table(
        metrics_df if "text" in keep else metrics_df.drop("text")
    ).withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": failures["too_short"] | failures["repeated_words"],
        }
    )

    def build_result(host_stats: Column) -> Column:
        is_rejected = F.coalesce(host_stats["rejected"], F.lit(False))
        is_kept = ~is_rejected & (F.size("failed_rules") == 0)
        return record(
            host_failure_rate=host_stats["failure_rate"],
            host_rejected=is_rejected,
            kept=is_kept,
        )

    return with_lookup(
        evaluated_df,
        evaluate_hosts(evaluated_df, rules),
        {"host": F.col("host")},
        build_result,
    )


def evaluate_hosts(
    evaluated_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into per-rule counts, a smoothed failure rate and a rejection flag."""
    host_stats = write_scratch_table(
        evaluated_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
            *(
                F.count_if(F.array_contains("failed_rules", name)).alias(f"n_{name}")
                for name in rules.failures()
            ),
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + (alpha + beta))
    return host_stats.withColumns(
        {
            "failure_rate": smoothed_rate,
            "rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return ``(alpha, beta)``.

    Hosts are weighted equally so that a very large host cannot dominate the prior. Sampling noise from small
    hosts is subtracted from the observed variance first.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = (
        host_stats.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs")))
        .fillna(0)
        .first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if 0 < mean < 1 and noise < 1
        else 1
    )
    strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def text_metrics() -> Column:
    """Return a struct of counts over the full ``text``, with words delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``SYMBOLS``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by a word trigram that occurs more than once.
    """

    def compute_metrics(tokenized: Column) -> Column:
        text = tokenized["text"]
        tokens = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(tokens) > REPEAT_WINDOW, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return record(**{name: value.cast("long") for name, value in counts.items()})

    def tokenize(text: Column) -> Column:
        return record(
            text=text,
            words=words(text),
            lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )

    return let(let(sanitized_text(), tokenize), compute_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent in O(n log n), without a shuffle."""
    n_ngrams = F.size(tokens) - (REPEAT_WINDOW - 1)
    shifted = [
        F.slice(tokens, shift + 1, n_ngrams).alias(f"word_{shift}")
        for shift in range(REPEAT_WINDOW)
    ]
    ngrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_ngrams).alias("start"))
    )

    def find_repeated_positions(sorted_ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            is_equal = F.lit(True)
            for shift in reversed(range(REPEAT_WINDOW)):
                is_equal &= (
                    sorted_ngrams[i][f"word_{shift}"]
                    == sorted_ngrams[i - 1][f"word_{shift}"]
                )
            return is_equal

        def get_word_positions(i: Column) -> Column:
            return F.array(
                *(
                    sorted_ngrams[j]["start"] + shift
                    for j in (i - 1, i)
                    for shift in range(REPEAT_WINDOW)
                )
            )

        return F.flatten(
            F.transform(
                F.filter(F.sequence(F.lit(1), n_ngrams - 1), equals_previous),
                get_word_positions,
            )
        )

    return F.size(F.array_distinct(let(ngrams, find_repeated_positions)))
