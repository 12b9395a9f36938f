"""Static tables, such as the member list, loaded into Spark's state store for per-key lookups.

A stream-static join would scan the whole table for every micro-batch. Instead, the table is streamed in once,
unioned with the stream's lookup requests and aggregated by key. In update mode, that aggregation returns the
entries for only the keys requested in each batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.scaling.joins import with_group_aggregates
from tablemates.sources import files
from tablemates.sources.output import OutputFolder

# Keys with more rows than this go to an overflow table, which is read only by batches that request such a key.
MAX_ROWS_PER_KEY = 1000


class StateTable:
    """A lookup table of static ``rows`` indexed by ``key``, for one stream. Rows with a null key column never match.

    On startup, the job loads a new version of the table if the source files of ``rows`` have changed.
    Otherwise, those files are not read.
    """

    def __init__(
        self, output: OutputFolder, name: str, rows: DataFrame, key: Sequence[str]
    ):
        self._spark = output.spark
        self._folder = f"{output.path}/_tables/{name}"
        self._key = list(key)
        self._schema = rows.schema
        counted = with_group_aggregates(
            rows.dropna(subset=self._key), key, F.count("*").alias("_rows")
        )
        fits_in_state = F.col("_rows") <= MAX_ROWS_PER_KEY
        rows_agg = F.collect_list(
            F.when(fits_in_state, F.struct(*rows.drop(*key).columns))
        ).alias("rows")
        self._version = self._version_of(rows)
        self._entries = counted.groupBy(F.struct(*key).alias("key")).agg(
            rows_agg, F.lit(self._version).alias("version")
        )
        if not files.exists(self._spark, self._path("complete", self._version)):
            files.create_folder(self._spark, self._path("begun", self._version))
            counted.filter(~fits_in_state).drop("_rows").write.parquet(
                self._path("crowded", self._version)
            )
            self._entries.write.parquet(self._path("entries", self._version))
            files.create_folder(self._spark, self._path("complete", self._version))

    def ask(self, keys: DataFrame) -> DataFrame:
        """Return lookup results for a stream containing the key columns. Pass each result batch to ``rows``."""
        reader = self._spark.readStream.schema(self._entries.schema)
        entries = reader.parquet(f"{self._folder}/entries", recursiveFileLookup=True)
        requests = keys.select(
            F.struct(*self._key).alias("key"), F.lit(True).alias("is_asked")
        )
        combined = entries.unionByName(requests, allowMissingColumns=True)
        # Also emit every row under a null sentinel key, so each batch sees the latest table version in state.
        with_sentinel = combined.selectExpr(
            "stack(2, key, rows, NULL, NULL) AS (key, rows)", "version", "is_asked"
        )
        aggregates = (
            "max(version) AS version",
            "max_by(rows, version) AS rows",
            "any(is_asked) AS is_asked",
        )
        return (
            with_sentinel.groupBy("key")
            .agg(*map(F.expr, aggregates))
            .filter("is_asked")
            .drop("is_asked")
        )

    def rows(self, results: DataFrame) -> DataFrame:
        """Return the table rows for the keys requested in one batch. May include rows for other overflow keys."""
        version, has_overflow = results.agg(
            F.max("version"), F.expr("any(size(rows) = 0)")
        ).first()
        matched = (
            results.filter(F.col("version") == version)
            .select("key.*", F.inline("rows"))
            .select(self._schema.names)
        )
        if has_overflow:
            return matched.union(
                results.sparkSession.read.schema(self._schema).parquet(
                    self._path("crowded", version)
                )
            )
        return matched

    def _version_of(self, rows: DataFrame) -> str:
        """Return a version ID (sequence number and input file digest), reusing the last if complete and unchanged."""
        digest = 0
        if input_files := rows.inputFiles():
            listing = self._spark.read.format("binaryFile").load(input_files)
            digest = listing.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        files.create_folder(self._spark, f"{self._folder}/begun")
        version_count = len(files.list_subfolders(self._spark, f"{self._folder}/begun"))
        last_version, next_version = (
            f"{n:08d}_{digest}" for n in (version_count, version_count + 1)
        )
        return (
            last_version
            if files.exists(self._spark, self._path("complete", last_version))
            else next_version
        )

    def _path(self, kind: str, version: str) -> str:
        return f"{self._folder}/{kind}/{version}"
