"""Upsert fetched records into the stored tables.

The latest version of a record is the maximum under a total order, so merges are idempotent and
independent of page order and batching. A merged row keeps the ``fetched_at``, ``page_id`` and
``record_no`` of its version (null for a stored version) and can be used as input to a later merge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.scaling.ranking import latest_per_key

FETCH_ORDER = ("fetched_at", "page_id", "record_no")


def merge_members(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert members, keeping each one's most recently changed row in full and preferring fetched rows on ties.

    Fetched pages have no sign-up time, so ``joined_at`` always comes from the stored row.
    """
    merged = _upsert(
        stored,
        fetched,
        "id",
        ("last_changed", *FETCH_ORDER),
        _joined_at=F.max("joined_at"),
    )
    return merged.withColumn("joined_at", F.col("_joined_at")).drop("_joined_at")


def merge_orders(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert orders, keeping each one's latest fetched version, or a single stored row if none was fetched."""
    return _upsert(stored, fetched, "order_id", FETCH_ORDER)


def _upsert(
    stored: DataFrame,
    fetched: DataFrame,
    key: str,
    order_by: Sequence[str],
    **aggregates
) -> DataFrame:
    outcome = "CASE WHEN page_id IS NULL THEN 'kept' WHEN _was_stored THEN 'updated' ELSE 'inserted' END"
    versions = stored.unionByName(fetched, allowMissingColumns=True)
    latest = latest_per_key(
        versions,
        [key],
        order_by,
        _was_stored=F.expr("any(page_id IS NULL)"),
        **aggregates
    )
    return latest.withColumn("outcome", F.expr(outcome)).drop("_was_stored")
