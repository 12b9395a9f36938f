"""Pipeline that builds a tokenised training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. Intermediate results
are checkpointed to Parquet, so losing an executor never recomputes more than one stage.

Every stage returns an empty table for empty input and passes extra columns through unchanged, regardless of their
names. Texts are never truncated, so a task needs memory for a few dozen times the size of the longest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.cli import main
from tablemates.functions.text import make_unique_names
from tablemates.llm.columns import WORD_PATTERN, apply_on_columns
from tablemates.llm.jaccard import drop_near_duplicates
from tablemates.llm.line_dedup import dedup_lines
from tablemates.llm.mixing import materialize_mix
from tablemates.llm.pieces import ENCODED_COLUMNS, encode_pieces
from tablemates.llm.quality import classify_by_perplexity
from tablemates.llm.queries import read_documents, read_trusted_ids, plan_standard_mix
from tablemates.scaling.lineage import Scratch, write_scratch_table


def keep_likely_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by perplexity, using a language model trained on the trusted documents.

    Null texts and texts with no words are dropped. Documents exactly at the threshold are kept, as are those whose
    language (including null) has no trusted text. Duplicate rows get the same result, and null ids are never trusted.
    """
    trusted_ids = read_trusted_ids(spark, sf_dir)
    return apply_on_columns(
        docs,
        ["doc_id", "text", "lang"],
        lambda df: classify_by_perplexity(df, trusted_ids).filter("kept"),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result.

    Null and empty texts are unchanged. Rows with the same id and text count as one document and get the same result.
    """
    should_keep = (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    deduped_df = apply_on_columns(
        docs, ["doc_id", "text"], lambda df: dedup_lines(df).filter(should_keep)
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null texts and texts with no words are all kept. The similarity threshold is inclusive. Duplicate rows are
    reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its share of the standard mix.

    Null is treated as its own source, a null text has zero words, and each duplicate row counts towards its source.
    """
    return apply_on_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: materialize_mix(plan_standard_mix(df)),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece ids, N-best alternative segmentations and a round-trip decoding check.

    Null and empty texts have no pieces, the tokenizer breaks ties, and each duplicate row is encoded. An input
    column that collides with an output column gets a suffix, so ``score`` becomes ``score (2)``.
    """
    input_names = make_unique_names([*ENCODED_COLUMNS, *docs.columns])[
        len(ENCODED_COLUMNS) :
    ]
    return encode_pieces(docs.toDF(*input_names)).drop("text")


STAGES = [
    ("quality_classifier", keep_likely_text),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (_, last_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.write(stage(spark, docs, sf_dir), replaces=docs)
        return write_scratch_table(last_stage(spark, docs, sf_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and tokenise the documents."""
    return run(spark, data_dir)


if __name__ == "__main__":
    main(jobs={"training_mix": training_mix})
