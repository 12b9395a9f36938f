"""Run streaming queries that write each micro-batch to an output folder with exactly-once semantics."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemates.scaling.lineage import materialize
from tablemates.session import session_settings
from tablemates.sources import files
from tablemates.sources.output import Commit, OutputFolder
from tablemates.sources.tables import stream_table

# State never expires here, so store it on disk rather than on the heap unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_WATCH_SECONDS = 1


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger. With an ``interval`` such as ``"1 minute"``, the job runs until stopped."""

    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream with the configured batch size."""
        return stream_table(spark, data_dir, table, self.files_per_batch)


CATCH_UP = MicroBatchConfig()


class UpstreamStage(NamedTuple):
    """An upstream stage's output stream (``rows``) and the ``query`` that produces it."""

    rows: DataFrame
    query: StreamingQuery


def bundle(**streams: DataFrame) -> DataFrame:
    """Multiplex named streams into one so they share micro-batches. Use ``part`` to extract each from a batch."""
    wrapped = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped)


def part(batch: DataFrame, name: str) -> DataFrame:
    """Extract the rows of the named stream from a batch multiplexed by ``bundle``."""
    return batch.filter(F.col(name).isNotNull()).select(f"{name}.*")


def run_stream(
    stream: DataFrame,
    output: OutputFolder,
    apply_batch: Callable[[DataFrame, Commit], None],
    pace: MicroBatchConfig,
    fed_by: UpstreamStage | None = None,
) -> OutputFolder:
    """Call ``apply_batch`` on each micro-batch of new or updated rows and commit its writes together.

    Each commit records the batch ID, so a batch that Spark replays after a restart is not applied twice.
    If the upstream stage passed as ``fed_by`` fails, its exception is propagated.
    """

    def commit_once(rows: DataFrame, batch_id: int) -> None:
        if batch_id > output.notes.get("last_batch", -math.inf):
            with output.commit(last_batch=batch_id) as commit:
                apply_batch(rows, commit)

    with _managed_query(stream, commit_once, output, "_stream", pace) as query:
        while not query.awaitTermination(_WATCH_SECONDS):
            if fed_by and (upstream_error := fed_by.query.exception()):
                raise upstream_error
    if "last_batch" not in output.notes:
        # No input files have arrived yet. Commit an empty batch so the output tables exist for readers.
        commit_once(_empty_batch(stream), batch_id=-1)
    return output


@contextmanager
def relay(
    stream: DataFrame,
    output: OutputFolder,
    step: Callable[[DataFrame], DataFrame],
    pace: MicroBatchConfig,
    rebalance: bool = True,
) -> Iterator[UpstreamStage]:
    """Apply ``step`` to each micro-batch, stage the results as Parquet, and read them back as a second stream.

    Spark cannot key state on the output of another stateful operator, so such jobs need two queries. Each batch is
    published as a folder, atomically and exactly once. Like Spark's checkpoints, this requires atomic renames.
    Disable ``rebalance`` to skip an extra shuffle when ``step`` already ends with an evenly distributed one.
    """
    spark = output.spark
    staging_dir = f"{output.path}/_relay"

    def publish_once(rows: DataFrame, batch_id: int) -> None:
        if not files.exists(
            spark, batch_path := f"{staging_dir}/ready/{batch_id:012d}"
        ):
            transformed = step(rows).hint("rebalance") if rebalance else step(rows)
            transformed.write.parquet(
                temp_path := f"{staging_dir}/drafts/{uuid.uuid4().hex}"
            )
            files.move_into_place(spark, temp_path, batch_path)

    files.create_folder(spark, f"{staging_dir}/ready")
    reader = spark.readStream.schema(step(_empty_batch(stream)).schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    with _managed_query(stream, publish_once, output, "_relay/progress", pace) as query:
        if not pace.interval:
            query.awaitTermination()
        yield UpstreamStage(
            reader.parquet(f"{staging_dir}/ready", recursiveFileLookup=True), query
        )


@contextmanager
def _managed_query(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    output: OutputFolder,
    name: str,
    pace: MicroBatchConfig,
) -> Iterator[StreamingQuery]:
    spark = output.spark
    checkpoint = f"{output.path}/{name}"
    if "last_batch" in output.notes and not files.exists(spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new input cannot be told from old; use a new output folder"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Replayed batches must also be computed so that Spark's state store advances.
        rows = materialize(batch)
        # Stateful streams disable adaptive query execution, but the handler's joins need it for skewed keys.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handle(rows, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(
        spark,
        {key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()},
    ):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        yield query
    finally:
        query.stop()


def _empty_batch(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)
