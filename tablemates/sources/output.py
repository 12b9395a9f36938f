"""A job's output folder of Parquet tables, with atomic multi-table commits.

New data is always written to a new subfolder, ``<table>/<commit>-<id>``, and becomes visible only once
a manifest, ``_commits/<commit>.json``, references it. Readers therefore never see a partial write, an
interrupted job leaves the previous state intact, and nothing is ever overwritten or deleted. Concurrent
writers to the same output folder are not supported.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemates.scaling.lineage import new_scratch_path
from tablemates.scaling.ranking import latest_per_key
from tablemates.sources import files
from tablemates.sources.parquet import read_parquet, write_parquet

# Tiered compaction: this many folders of one tier are merged into a single folder of the next. This
# keeps the folder count of a long-running stream low while rewriting each row only a few times.
FOLDERS_PER_MERGE = 16


class OutputFolder:
    """The tables under ``path`` as of its latest commit.

    If no path is given, a new folder inside ``spark.checkpoint.dir`` is used. The first ``job`` to commit
    owns the folder, which prevents another job from accidentally reusing its tables and progress.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, job: str | None = None
    ):
        self.spark = spark
        self.job = job
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)
        self._number = self._newest_commit() if path else 0
        self._state = {"job": job, "tables": {}, "notes": {}}
        if self._number:
            self._state = json.loads(
                files.read_text(spark, self._commit_path(self._number))
            )

    @property
    def notes(self) -> dict:
        """Progress metadata recorded by previous commits."""
        return dict(self._state["notes"])

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return sorted(self._state["tables"])

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's Parquet folders, oldest first."""
        return [
            f"{self.path}/{folder}"
            for folder in self._state["tables"][table]["folders"]
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders from superseded versions and interrupted runs, which no new reader needs."""
        data_folders = (
            f"{self.path}/{table}/{name}"
            for table in self.tables()
            for name in files.list_subfolders(self.spark, f"{self.path}/{table}")
            if re.fullmatch(r"[0-9]{8}-[0-9a-f]{8}", name)
            and int(name[:8]) <= self._number
        )
        return sorted(set(data_folders).difference(*map(self.folders, self.tables())))

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of a table.

        Column names that differ only in case are numbered; ``functions.text.get_exact_names`` returns the originals.
        """
        return _read(self, self._state["tables"][table])

    def read_or_empty(self, table: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it has no commits yet."""
        return self.read(table) if table in self._state["tables"] else like.limit(0)

    @contextmanager
    def commit(self, **notes) -> Iterator["Commit"]:
        """Atomically commit all writes made inside the ``with`` block, with ``notes`` as metadata."""
        if self._state["job"] != self.job:
            raise ValueError(
                f"{self.path} holds the tables of {self._state['job']}; give each job its own folder"
            )
        commit = Commit(self, self._number + 1, dict(self._state["tables"]))
        yield commit
        manifest = {
            "job": self.job,
            "tables": commit.entries,
            "notes": self.notes | notes,
        }
        files.create_text(
            self.spark, self._commit_path(commit.number), json.dumps(manifest, indent=1)
        )
        self._number, self._state = commit.number, manifest

    def publish(self, **tables: DataFrame) -> "OutputFolder":
        """Replace the given tables in one commit."""
        with self.commit() as commit:
            commit.side_by_side(commit.replace, **tables)
        return self

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:08d}.json"

    def _newest_commit(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Commit:
    """The staged writes of one commit. Each write returns its rows read back from storage for downstream reuse."""

    def __init__(self, output: OutputFolder, number: int, entries: dict):
        self.output = output
        self.number = number
        self.entries = entries

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        self.entries.pop(table, None)
        return self.append(table, df)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        return self.upsert(table, df, [])

    def upsert(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert ``df`` into the table on ``key_columns``. ``df`` must have at most one row per key."""
        previous_entry = self.entries.get(table, {"folders": [], "additions": 0})
        new_folder = self._write(table, df)
        new_entry = {
            "folders": [new_folder],
            "key": list(key_columns),
            "schema": df.schema.jsonValue(),
        }
        folders = previous_entry["folders"] + new_entry["folders"]
        write_count = previous_entry["additions"] + 1
        tier_write_count = write_count
        while tier_write_count % FOLDERS_PER_MERGE == 0:
            compacted = _read(
                self.output, new_entry | {"folders": folders[-FOLDERS_PER_MERGE:]}
            )
            folders[-FOLDERS_PER_MERGE:] = [self._write(table, compacted)]
            tier_write_count //= FOLDERS_PER_MERGE
        self.entries[table] = new_entry | {"folders": folders, "additions": write_count}
        return _read(self.output, new_entry)

    def side_by_side(
        self, write_fn: Callable[[str, DataFrame], DataFrame], **tables: DataFrame
    ) -> list[DataFrame]:
        """Apply ``replace`` or ``append`` to several tables concurrently."""
        inherit_context = inheritable_thread_target(self.output.spark)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inherit_context(write_fn), table, df)
                for table, df in tables.items()
            ]
        return [future.result() for future in futures]

    def _write(self, table: str, df: DataFrame) -> str:
        folder = f"{table}/{self.number:08d}-{uuid.uuid4().hex[:8]}"
        write_parquet(df, f"{self.output.path}/{folder}")
        return folder


def _read(output: OutputFolder, entry: dict) -> DataFrame:
    def scan(*folders: str) -> DataFrame:
        paths = (f"{output.path}/{folder}" for folder in folders)
        return read_parquet(output.spark, StructType.fromJson(entry["schema"]), *paths)

    if not entry["key"] or len(entry["folders"]) == 1:
        return scan(*entry["folders"])
    versions = [
        scan(folder).withColumn("_version", F.lit(version))
        for version, folder in enumerate(entry["folders"])
    ]
    return latest_per_key(
        reduce(DataFrame.union, versions), entry["key"], ["_version"]
    ).drop("_version")
