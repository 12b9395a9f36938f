"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablemates.session import session_settings
from tablemates.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are not read again once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    A directory is required except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablemates-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tablemates-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def write_scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet table so that Spark has accurate size statistics.

    A checkpoint keeps Spark's size estimate, which every join multiplies. Small results are then
    overestimated, and in a loop the estimate grows until planning takes longer than execution.
    """
    return _write(frame, new_scratch_path(frame.sparkSession))


class Scratch:
    """Context manager that tracks a computation's scratch tables and deletes any that remain on exit.

    It only deletes directories created by its own ``write`` method. Use ``write_scratch_table`` for
    results that must outlive the ``with`` block.
    """

    def __init__(self) -> None:
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.free(*(table for table, _ in self._written.values()))

    def write(self, frame: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
        """Write ``frame`` as ``write_scratch_table`` does, then delete the scratch table it ``replaces``."""
        path = new_scratch_path(frame.sparkSession)
        table = _write(frame, path)
        self._written[id(table)] = table, path
        self.free(replaces)
        return table

    def write_together(self, *frames: DataFrame) -> list[DataFrame]:
        """Write independent DataFrames concurrently."""
        spark = frames[0].sparkSession
        # The writes share a session, so keep the setting applied until all of them finish.
        with session_settings(
            spark, _SHUFFLE_CLEANUP_SETTINGS
        ), ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(self.write), frame)
                for frame in frames
            ]
        return [future.result() for future in futures]

    def free(self, *tables: DataFrame | None) -> None:
        """Delete the given scratch tables, ignoring any not returned by this instance's ``write``."""
        for table in tables:
            if id(table) in self._written:
                fs, hadoop_path = files.resolve_hadoop_path(
                    table.sparkSession, self._written.pop(id(table))[1]
                )
                fs.delete(hadoop_path, True)


def _write(frame: DataFrame, path: str) -> DataFrame:
    with session_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
