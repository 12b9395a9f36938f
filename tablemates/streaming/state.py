"""Stateful streaming operators that access only the state store keys present in each micro-batch.

State values are bounded in size, even for hot keys. Operators that need two queries are split into three functions:
the upstream query, the transform that ``runner.relay`` applies to its batches, and the downstream query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.scaling.ordered import with_row_index
from tablemates.streaming.runner import bundle, part

# Persisted state depends on the page size, so it must not change for an existing job.
PAGE_ENTRIES = 1000
# Batches with more multi-page keys than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_KEYS = 10_000


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where it first appears. Only the keys are stored in state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = [
                batch[column].dictionary_encode(null_encoding="encode").indices
                for column in key
            ]
            yield batch.take(
                np.unique(np.column_stack(key_codes), axis=0, return_index=True)[1]
            )

    # Streaming deduplication has no map-side combine, so all rows of a hot key would otherwise go to one task.
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def latest_choices_per_key(records: DataFrame) -> DataFrame:
    """Track each ``voter``'s latest ``choices`` by ``rank`` and running record count, bundled with the input keys."""
    latest = records.groupBy("voter").agg(
        F.max_by("choices", "rank").alias("choices"), F.count("*").alias("turn")
    )
    return bundle(standing=latest, arrivals=records.select("voter"))


def with_earlier_turn(batch: DataFrame) -> DataFrame:
    """Add ``earlier``, each key's record count before this batch, to a batch from ``latest_choices_per_key``."""
    new_counts = part(batch, "arrivals").groupBy("voter").count()
    return (
        part(batch, "standing")
        .join(new_counts, "voter")
        .selectExpr("* EXCEPT (count)", "turn - count AS earlier")
    )


def choice_count_deltas(turns: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 for each ``choice`` in an update and -1 for each in the version it supersedes."""
    lookups = turns.filter("earlier > 0").selectExpr("voter", "earlier AS turn")
    by_version = turns.unionByName(lookups, allowMissingColumns=True).groupBy(
        "voter", "turn"
    )
    superseded = by_version.agg(
        F.max("choices").alias("choices"), F.count("*").alias("uses")
    ).filter("uses = 2")
    deltas = turns.selectExpr("choices", "1L AS change").union(
        superseded.selectExpr("choices", "-1L")
    )
    return deltas.selectExpr("explode(choices) AS choice", "change")


def with_join_side_counts(entries: DataFrame) -> DataFrame:
    """Bundle a stream of ``key``, ``is_question`` and ``entry`` with running row counts per key and join side."""
    side_counts = F.count_if("is_question").alias("n_questions"), F.count_if(
        ~F.col("is_question")
    ).alias("n_answers")
    return bundle(entries=entries, counts=entries.groupBy("key").agg(*side_counts))


def into_pages(batch: DataFrame) -> DataFrame:
    """Group a batch from ``with_join_side_counts`` into ``entries`` arrays by key, join side and ``page``.

    Only entries of multi-page keys are indexed. All others go on the first page, and carry their key's counts
    only if the opposite join side has rows to look up.
    """
    entries = part(batch, "entries")
    counts = part(batch, "counts")
    count_cols = ["n_questions", "n_answers"]
    side_cols = ["key", "is_question"]
    is_multi_page = F.greatest(*count_cols) > PAGE_ENTRIES
    hot_keys = materialize(counts.filter(is_multi_page))
    side_sizes = hot_keys.selectExpr(
        "key", "stack(2, true, n_questions, false, n_answers) AS (is_question, _rows)"
    )
    if hot_keys.count() <= MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)

    indexed = with_row_index(
        skew_join(entries, hot_keys, "key").distinct(),
        side_cols,
        ["entry"],
        "place",
        side_sizes,
    )
    page = F.expr(
        f"(if(is_question, n_questions, n_answers) - 1 - place) DIV {PAGE_ENTRIES}"
    )
    matched_keys = counts.filter(~is_multi_page & (F.least(*count_cols) > 0))
    matched_keys = matched_keys.withColumn(
        "is_question", F.expr("explode(array(true, false))")
    )
    single_page = skew_join(entries, hot_keys, "key", "left_anti").unionByName(
        matched_keys, allowMissingColumns=True
    )
    paged = (
        indexed.withColumn("page", page)
        .drop("place")
        .unionByName(single_page.withColumn("page", F.lit(0)))
    )
    aggregates = *(F.max(column).alias(column) for column in count_cols), F.collect_set(
        "entry"
    ).alias("entries")
    return (
        paged.groupBy(*side_cols, "page").agg(*aggregates).filter("size(entries) > 0")
    )


def get_affected_join_rows(pages: DataFrame) -> DataFrame:
    """Store both join sides in state and emit the probe rows each batch may affect, with all their lookup rows.

    New probe rows (``is_question``) fetch the lookup side of their key; new lookup rows fetch both sides.
    """
    fetch_counts = pages.selectExpr(
        "key", "stack(2, false, n_answers, true, if(is_question, 0, n_questions))"
    )
    requests = fetch_counts.toDF("key", "is_question", "n").filter("n > 0")
    requests = requests.selectExpr(
        "key",
        "is_question",
        f"explode(sequence(0, (n - 1) DIV {PAGE_ENTRIES})) AS page",
    )
    by_page = pages.unionByName(requests, allowMissingColumns=True).groupBy(
        requests.columns
    )
    affected_pages = by_page.agg(F.flatten(F.collect_list("entries")).alias("entries"))
    return affected_pages.select("key.*", "is_question", F.inline("entries"))
