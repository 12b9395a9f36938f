"""SparkSession defaults and job configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECK_SCHEMAS = "spark.tablemates.checkSchemas"
MAX_GROUP_ROWS = "spark.tablemates.maxGroupRows"
MAX_TOPIC_COLUMNS = "spark.tablemates.maxTopicColumns"

SMALL_BROADCAST_BYTES = 256 * 1024
_BROADCAST_LIMITS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next three settings only reduce planning time, which adds up over a job's many steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tablemates",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_broadcast_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the auto-broadcast thresholds within a ``with`` block, preserving any that are already lower.

    Spark estimates a stored table by its compressed size, which for narrow rows is a small fraction of what
    the driver has to collect and hold in memory.
    """
    thresholds = {key: spark.conf.get(key) for key in _BROADCAST_LIMITS}
    keys_to_cap = [
        key
        for key, size in thresholds.items()
        if size and _parse_byte_size(size) > SMALL_BROADCAST_BYTES
    ]
    return session_settings(
        spark, dict.fromkeys(keys_to_cap, str(SMALL_BROADCAST_BYTES))
    )


def schema_checks_enabled(spark: SparkSession) -> bool:
    """Return whether tables are validated against their declared schemas before being read."""
    return spark.conf.get(CHECK_SCHEMAS, "false").lower() == "true"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size that is always safe to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "10000"))


def max_topic_columns(spark: SparkSession) -> int:
    """Return the maximum number of topic columns per table; jobs that need more raise an error."""
    return int(spark.conf.get(MAX_TOPIC_COLUMNS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
