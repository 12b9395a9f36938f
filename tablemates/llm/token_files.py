"""Read and write a tokenised training corpus as concatenated token ids with Elias-Fano encoded document offsets.

A corpus is a directory of shards sorted by ``doc_id``. Each shard consists of two files:

- ``<name>.ids`` contains only raw little-endian token ids, so it can be memory-mapped.
- ``<name>.index`` contains a ``HEADER``, the document offsets (including the final end offset), and the ``doc_id``
  values relative to the minimum. Both lists are Elias-Fano encoded, totalling about two bytes per document.

Each task attempt writes to unique file names. A shard is committed only once it is listed in the ``manifest``
Parquet table, which is written last, so a lost executor or a cancelled job never exposes a partial corpus.
"""

import io
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemates.llm.batches import (
    FlatView,
    to_list_array,
    lengths_to_offsets,
    pad_rows,
    run_starts,
    iter_slices,
    limit_batch_bytes,
)
from tablemates.llm.columns import text_key, sanitized_text
from tablemates.llm.elias_fano import EliasFano
from tablemates.llm.token_ids import IdEncoder, read_tokenizer
from tablemates.scaling.lineage import Scratch
from tablemates.scaling.ordered import with_exclusive_prefix_sum
from tablemates.session import shuffle_partitions
from tablemates.sources import files

# Header layout: magic bytes, bytes per token id, and the shard's minimum doc_id.
HEADER, MARK = "<7sBq", b"TOKEF01"
SHARD_TOKENS, SHARD_DOCUMENTS = 1 << 28, 1 << 20
_SLICE_BYTES = 6 << 20
_TOKENS_PER_READ = 1 << 21
_DOCUMENTS_PER_READ = 1 << 14
_SHARD_STAT_COLUMNS = (
    "n_docs",
    "n_tokens",
    "first_doc_id",
    "last_doc_id",
    "index_bytes",
)
_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string()} | dict.fromkeys(_SHARD_STAT_COLUMNS, pa.int64())
)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise each document in full, append ``end_id``, write a new corpus to ``path`` and return its manifest.

    The manifest lists each shard's ``name``, ``n_docs``, ``n_tokens``, ``doc_id`` range and global token offset
    ``start``. Shards roll over soon after ``shard_tokens`` tokens, but never split a document, however long it is.
    ``path`` must be writable by PyArrow from every executor.

    A null or empty text produces a document containing only ``end_id``. Duplicate rows are kept. Ties on ``doc_id``
    are broken by a hash of the text, and null ids sort last. Empty input produces an empty manifest. Only the
    ``doc_id`` and ``text`` columns are read.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_path)
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be at least 0 and below 2 ** 31")
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a corpus")
    id_bytes = 2 if max(IdEncoder(definition).highest_id, end_id) < 2**16 else 4
    tokenizer = spark.sparkContext.broadcast({"definition": definition})
    write_partition = partial(
        _write_shards,
        _resolve_uri(spark, path),
        tokenizer,
        end_id,
        id_bytes,
        shard_tokens,
    )
    # The text hash and source partition id salt the range key, so a repeated doc_id does not become a hot key.
    sort_keys = F.asc_nulls_last("doc_id"), "text_key", "origin"
    tiebreakers = text_key().alias("text_key"), F.spark_partition_id().alias("origin")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text", *tiebreakers)
    sorted_docs = keyed_docs.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with Scratch() as scratch, limit_batch_bytes(spark, _SLICE_BYTES):
        texts = sorted_docs.select("doc_id", sanitized_text().alias("text"))
        shards = scratch.write(
            texts.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        manifest = with_exclusive_prefix_sum(
            shards, [], ["name"], F.col("n_tokens"), "start"
        )
        manifest.orderBy("name").write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus manifest, which has one row per shard."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or little-endian uint32 bytes if ``as_bytes`` is set. Each shard is read by one task.
    """
    shards = read_manifest(spark, path).select("name", "start")
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    partitioned_shards = shards.repartitionByRange(max(shards.count(), 1), "name")
    return partitioned_shards.mapInArrow(
        partial(_read_shards, _resolve_uri(spark, path), as_bytes), schema
    )


class TokenShard:
    """Random-access reader for ranges of documents in one shard. Only the index is held in memory."""

    def __init__(self, folder: str, name: str):
        self._system, root = FileSystem.from_uri(folder)
        self._ids_path = f"{root}/{name}.ids"
        with self._system.open_input_stream(f"{root}/{name}.index") as stream:
            index = io.BytesIO(stream.read())
        magic, self._id_bytes, self._lowest_doc_id = struct.unpack(
            HEADER, index.read(struct.calcsize(HEADER))
        )
        if magic != MARK:
            raise ValueError(f"{name}.index in {folder} is no index of token ids")
        self._bounds = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)
        if (
            self._system.get_file_info(self._ids_path).size
            != self._id_bytes * self.starts([len(self)])[0]
        ):
            raise ValueError(
                f"{name}.ids in {folder} does not have the length that its index gives"
            )

    def __len__(self) -> int:
        return self._bounds.count - 1

    def starts(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the given documents' token offsets within the shard. Index ``len(self)`` gives the end offset."""
        return self._bounds.select(doc_indices).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ``doc_id`` of each document in the index range ``[start, end)``."""
        relative_ids = self._doc_ids.select(
            np.arange(start, min(end, self._doc_ids.count))
        ).view(np.int64)
        return pa.concat_arrays(
            [
                pa.array(relative_ids + self._lowest_doc_id),
                pa.nulls(end - start - len(relative_ids), pa.int64()),
            ]
        )

    def token_ids(self, start: int, end: int) -> FlatView:
        """Read the token ids of the documents in the index range ``[start, end)``."""
        offsets = self.starts(np.arange(start, end + 1))
        with self._system.open_input_file(self._ids_path) as ids_file:
            data = ids_file.read_at(
                int(offsets[-1] - offsets[0]) * self._id_bytes,
                int(offsets[0]) * self._id_bytes,
            )
        return np.frombuffer(data, f"<u{self._id_bytes}"), offsets - offsets[0]


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against Spark's Hadoop filesystem and return a PyArrow-compatible URI."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, str(path))
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _get_cached_encoder(tokenizer: Broadcast) -> IdEncoder:
    """Return this Python worker's encoder, stored on the broadcast value so its word cache persists across tasks."""
    worker_cache = tokenizer.value
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = IdEncoder(worker_cache["definition"])
    return worker_cache["encoder"]


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    id_bytes: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's token ids to shards named in document order, yielding one manifest row per shard."""
    fs, root = FileSystem.from_uri(folder)
    slice_bytes = min(5 * _SLICE_BYTES // 4, shard_tokens)
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], slice_bytes)
    )
    for shard_no, first_chunk in enumerate(chunks):
        name = f"{TaskContext.get().partitionId():08d}-{shard_no:06d}-{uuid.uuid4().hex[:8]}"
        doc_ids, lengths = [], np.empty(0, np.int64)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}.ids") as stream:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = pad_rows(
                    *_get_cached_encoder(tokenizer)(chunk["text"]), [], [end_id]
                )
                stream.write(ids.astype(f"<u{id_bytes}").tobytes())
                doc_ids += chunk["doc_id"].drop_null().to_pylist()
                lengths = np.append(lengths, np.diff(offsets))
                if lengths.sum() >= shard_tokens or len(lengths) >= SHARD_DOCUMENTS:
                    break
        index = _serialize_index(np.array(doc_ids, np.int64), lengths, id_bytes)
        with fs.open_output_stream(f"{root}/{name}.index") as stream:
            stream.write(index)
        stats = (
            len(lengths),
            int(lengths.sum()),
            min(doc_ids, default=None),
            max(doc_ids, default=None),
            len(index),
        )
        yield pa.record_batch([[value] for value in (name, *stats)], _MANIFEST_SCHEMA)


def _serialize_index(doc_ids: np.ndarray, lengths: np.ndarray, id_bytes: int) -> bytes:
    min_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    sequences = EliasFano.encode(lengths_to_offsets(lengths)), EliasFano.encode(
        (doc_ids - min_doc_id).view(np.uint64)
    )
    return struct.pack(HEADER, MARK, id_bytes, min_doc_id) + b"".join(
        sequence.to_bytes() for sequence in sequences
    )


def _read_shards(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(folder, entry["name"])
        for start, end in _iter_read_ranges(shard):
            ids, offsets = shard.token_ids(start, end)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(start, end),
                    "start": entry["start"] + shard.starts([start]) + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": (
                        _to_binary_array(ids, offsets)
                        if as_bytes
                        else to_list_array(ids.astype(np.int32), offsets)
                    ),
                }
            )


def _iter_read_ranges(shard: TokenShard) -> Iterator[tuple[int, int]]:
    for start in range(0, len(shard), _DOCUMENTS_PER_READ):
        doc_indices = np.arange(start, min(start + _DOCUMENTS_PER_READ, len(shard)))
        for chunk in np.split(
            doc_indices, run_starts(shard.starts(doc_indices) // _TOKENS_PER_READ)[1:]
        ):
            yield int(chunk[0]), int(chunk[-1]) + 1


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
