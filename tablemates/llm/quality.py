"""Perplexity-based quality filter: keep documents that a language model trained on trusted text scores like trusted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemates.llm.columns import (
    WORD_PATTERN,
    record,
    text_key,
    sanitized_text,
    with_lookup,
)
from tablemates.llm.kneser_ney import LanguageModel, Ngrams
from tablemates.llm.sieve import filter_by_keys
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import write_scratch_table

# Quantiles are estimated from a log-perplexity histogram with this many bins per unit, accurate to within 0.1%.
BINS_PER_UNIT = 1000
# Fraction of a language's documents assumed to be clean when it has no trusted held-out texts.
ASSUMED_CLEAN_FRACTION = 0.75


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    ngrams: Ngrams = Ngrams(),
    quantile: float = 0.98,
    margin: float = 0.25,
    held_out_one_in: int = 5,
) -> DataFrame:
    """Add ``perplexity``, the ``max_perplexity`` threshold for the document's ``lang``, and a ``kept`` flag.

    ``trusted_ids`` holds the ``doc_id`` of known-good documents. One text in ``held_out_one_in`` is flagged as
    ``held_out``, and the remaining trusted texts train a Kneser-Ney model per language. The threshold is based on
    the ``quantile`` of the language's trusted, held-out perplexities, so it is independent of how much low-quality
    text the corpus contains. Languages without such texts fall back to the upper quartile of all their documents.
    That value is multiplied by ``1 + margin + 1 / sqrt(n)``, where n is the sample size. The threshold is inclusive.

    Null texts and texts without words are rejected. A null ``lang`` is treated as its own language. Languages
    without trusted text cannot be scored: perplexity is null and documents with words are kept. Duplicate rows
    are all counted and get the same result, and rows with a null id are never trusted. Empty input gives empty output.
    Texts are never split, so task memory must be a few dozen times the size of the longest text.
    """
    if not 0 < quantile <= 1 or held_out_one_in < 2:
        raise ValueError(
            "quantile must lie above 0 and up to 1, and held_out_one_in must be at least 2"
        )
    trusted_ids = trusted_ids.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    ).dropna()
    is_held_out = F.pmod(text_key(), held_out_one_in) == 0
    model = LanguageModel.train(
        filter_by_keys(docs.filter(~is_held_out), F.col("doc_id"), trusted_ids), ngrams
    )
    scored = model.with_perplexity(
        docs.withColumns(
            {"kept": sanitized_text().rlike(WORD_PATTERN), "held_out": is_held_out}
        )
    )
    flagged = skew_join(
        scored.select("doc_id", "lang", "perplexity", "held_out"),
        trusted_ids.distinct().withColumn("trusted", F.lit(True)),
        "doc_id",
        "left",
    )
    is_calibration_row = F.col("held_out") & F.col("trusted").isNotNull()
    thresholds = write_scratch_table(
        perplexity_limits(flagged, is_calibration_row, quantile, margin)
    )

    def apply_threshold(lookup_row: Column) -> Column:
        within_threshold = F.coalesce(
            F.col("perplexity") <= lookup_row["max_perplexity"], F.lit(True)
        )
        return record(
            max_perplexity=lookup_row["max_perplexity"],
            kept=F.col("kept") & within_threshold,
        )

    return with_lookup(scored, thresholds, {"lang": F.col("lang")}, apply_threshold)


def perplexity_limits(
    scored: DataFrame, is_calibration_row: Column, quantile: float, margin: float
) -> DataFrame:
    """Compute ``max_perplexity`` per ``lang`` from its calibration rows, or from all its rows if it has none."""
    histogram = (
        scored.filter(F.col("perplexity").isNotNull())
        .groupBy("lang", F.ceil(F.log("perplexity") * BINS_PER_UNIT).alias("bin"))
        .agg(
            F.count_if(is_calibration_row).alias("calibrating"),
            F.count("*").alias("rows"),
        )
    )
    # Each window partition has one row per bin, so only thousands of rows regardless of the document count.
    lang_window = Window.partitionBy("lang")
    has_calibration_rows = F.sum("calibrating").over(lang_window) > 0
    calibration_cols = {
        "counted": F.when(has_calibration_rows, F.col("calibrating")).otherwise(
            F.col("rows")
        ),
        "quantile": F.when(has_calibration_rows, quantile).otherwise(
            ASSUMED_CLEAN_FRACTION
        ),
    }
    cumulative_cols = {
        "total": F.sum("counted").over(lang_window),
        "so_far": F.sum("counted").over(lang_window.orderBy("bin")),
    }
    threshold = F.exp(F.min("bin") / BINS_PER_UNIT) * (
        1 + margin + 1 / F.sqrt(F.max("total"))
    )
    return (
        histogram.withColumns(calibration_cols)
        .withColumns(cumulative_cols)
        .filter("so_far >= quantile * total")
        .groupBy("lang")
        .agg(threshold.alias("max_perplexity"))
    )
