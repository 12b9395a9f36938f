"""Jobs that run each corpus operator over the full tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.llm.chat import format_chats
from tablemates.llm.divergence import AuditConfig, audit_sources
from tablemates.llm.fingerprints import edit_classes
from tablemates.llm.host_rules import apply_host_rules
from tablemates.llm.jaccard import jaccard_components
from tablemates.llm.line_dedup import dedup_lines
from tablemates.llm.mixing import cyclic_weights, plan_mix
from tablemates.llm.pieces import encode_pieces
from tablemates.llm.pii import bootstrap_tagger, with_pii_spans
from tablemates.llm.pii_patterns import KINDS
from tablemates.llm.quality import classify_by_perplexity
from tablemates.llm.search import rank_documents
from tablemates.llm.token_counts import with_token_counts
from tablemates.llm.token_files import read_token_files, write_token_files
from tablemates.scaling.lineage import new_scratch_path
from tablemates.sources.tables import read_table_as_stored

# Standard data mix: source weights (assigned round-robin), budget relative to corpus size, and maximum epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table_as_stored(spark, data_dir, "documents")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that ``labels`` marks as high quality and does not flag as toxic."""
    return (
        read_table_as_stored(spark, data_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan the standard mix of ``docs``."""
    return plan_mix(docs, cyclic_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_REPEATS)


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with its four best segmentations, and check that it round-trips."""
    return _select_encoding_columns(
        encode_pieces(read_documents(spark, data_dir), model_path)
    )


def unigram_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with its four best segmentations under fixed unigram scores, regardless of model type."""
    return _select_encoding_columns(
        encode_pieces(read_documents(spark, data_dir), model_path, as_unigram=True)
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in every document."""
    return with_token_counts(read_documents(spark, data_dir), model_path).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens that ``unigram_encoding`` produces for every document."""
    counts = with_token_counts(
        read_documents(spark, data_dir), model_path, as_unigram=True
    )
    return counts.select("doc_id", "lang", "source", "n_tokens")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, removing those within edit distance 1 of an earlier line."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: pattern match counts by kind, a digest of the matches, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return with_pii_spans(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *map(count_matches, KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_added"),
    )


def edit_fingerprints(
    spark: SparkSession, data_dir: str, max_edit_share: float = 0.1
) -> DataFrame:
    """Fingerprint every document and cluster near-duplicates by edit distance."""
    return edit_classes(read_documents(spark, data_dir), max_edit_share).drop(
        "text_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is included in the standard mix."""
    mix_plan = plan_standard_mix(read_documents(spark, data_dir))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by the quality rules and its host's failure rate, using ``source`` as the host."""
    classified = apply_host_rules(read_documents(spark, data_dir), host="source")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return classified.select(
        *leading_cols,
        *(name for name in classified.columns if name not in leading_cols),
    )


def chat_formatting(
    spark: SparkSession, data_dir: str, parts: str | None = None
) -> DataFrame:
    """Format every conversation for training, from its ``text`` or from the typed content in the column ``parts``."""
    return format_chats(read_table_as_stored(spark, data_dir, "conversations"), parts)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by its perplexity under a model trained on trusted documents in its language."""
    classified = classify_by_perplexity(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )
    return classified.select("doc_id", "lang", "perplexity", "max_perplexity", "kept")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose five-word shingle sets have Jaccard similarity of at least 75%."""
    return jaccard_components(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Retrieve the top ``k`` documents for each ``benchmark`` item to surface possible contamination in the corpus."""
    items = read_table_as_stored(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    return rank_documents(read_documents(spark, data_dir), items, k).withColumnRenamed(
        "query_id", "item_id"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    corpus_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Write all documents as token files, and read back each document's offset, length and checksum.

    ``corpus_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    corpus_dir = corpus_dir or new_scratch_path(spark)
    write_token_files(
        read_documents(spark, data_dir), corpus_dir, end_id, tokenizer_path
    )
    stored = read_token_files(spark, corpus_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_divergence(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = AuditConfig.min_documents,
    top_terms: int = AuditConfig.top_terms,
) -> DataFrame:
    """Report pairwise term distribution divergence between sources per language, and each source's distinctive terms."""
    return audit_sources(
        read_documents(spark, data_dir), AuditConfig(min_documents, top_terms=top_terms)
    )


def _select_encoding_columns(encoded: DataFrame) -> DataFrame:
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select(
        "doc_id", n_pieces, "piece_ids", "score", "alternatives", "round_trip"
    )
