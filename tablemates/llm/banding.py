"""Find the few LSH bands, out of hundreds per text, that are shared by texts with different labels.

Only sketches are stored; bands are recomputed from them. Bands are shuffled to their shards in packed arrays, each
at most twice per batch of sketches, so a large group of duplicates does not create a hot key. Each shard reports the
bands it received more than once, and only those are materialized as rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.llm.batches import run_starts, splitmix64, iter_slices, utf8_bytes
from tablemates.llm.sieve import collect_bitmap, might_contain
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch
from tablemates.scaling.tasks import group_for_arrow
from tablemates.session import shuffle_partitions

# Maps (scale, matrix of sketches at that scale, slice of bands) to one row of 64-bit band keys per sketch.
BandHasher = Callable[[int, np.ndarray, slice], np.ndarray]

BANDS_PER_SHARD = 2_500_000
# Cap on the average bands per sketch in one shuffle. Any more are split across passes to keep shuffle files small.
BANDS_PER_PASS = 96
# A label saturates a bucket when the bucket holds at least this count and this fraction of the label's texts.
FILLING_TEXTS, FILLING_SHARE = 64, 1 / 8
_SLICE_BYTES = 1 << 16


def find_shared_bands(
    sketches: DataFrame,
    bander: BandHasher,
    scratch: Scratch,
    max_bands: int | None = None,
) -> DataFrame:
    """Return a row for each band that a sketch shares with another label, with the band key in ``bucket``.

    ``sketches`` must have ``label``, ``scale`` and ``samples``; extra columns are passed through. ``max_bands`` limits
    the bands checked per sketch. The result includes a few false positives, more when a label spans many batches.
    """
    spark = sketches.sparkSession
    band_slice = slice(max_bands)
    sketch_counts = sketches.groupBy("scale", F.length("samples")).count().collect()
    n_bands = sum(
        bander(scale, np.zeros((1, size // 2), np.uint16), band_slice).size * n
        for scale, size, n in sketch_counts
    )
    n_passes = n_bands // (BANDS_PER_PASS * sum(n for *_, n in sketch_counts) + 1) + 1
    n_shards = max(
        shuffle_partitions(spark), math.ceil(n_bands / n_passes / BANDS_PER_SHARD)
    )
    with Scratch() as pass_scratch:
        duplicate_dfs = []
        for pass_index in range(n_passes):
            emit_tags = partial(
                _emit_band_tags,
                bander,
                slice(pass_index, max_bands, n_passes),
                n_shards,
            )
            tags_df = sketches.select("label", "scale", "samples").mapInArrow(
                emit_tags, "shard long, tags binary"
            )
            duplicate_dfs.append(
                pass_scratch.write(
                    group_for_arrow(tags_df, ["shard"]).applyInArrow(
                        _find_duplicate_tags, "mark long"
                    )
                )
            )
        bloom_filter = spark.sparkContext.broadcast(
            collect_bitmap(reduce(DataFrame.union, duplicate_dfs))
        )

    def filter_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, bands in _iter_bands(batch, bander, band_slice):
                hits = np.flatnonzero(
                    might_contain(bloom_filter.value, bands.view(np.int64))
                )
                hits = hits[
                    might_contain(
                        bloom_filter.value,
                        splitmix64(_to_shard_tags(bands.take(hits), n_shards)).view(
                            np.int64
                        ),
                    )
                ]
                matched_rows = batch.drop_columns(["scale", "samples"]).take(
                    rows[hits // bands.shape[1]]
                )
                yield matched_rows.append_column(
                    "bucket", pa.array(bands.take(hits).view(np.int64))
                )

    schema = (
        sketches.drop("scale", "samples").withColumn("bucket", F.col("label")).schema
    )
    return scratch.write(sketches.mapInArrow(filter_bands, schema))


def merge_saturated_buckets(
    members: DataFrame, labelled_texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge all buckets saturated by the same large label, so that its texts have one row each instead of hundreds.

    ``labelled_texts`` has one row per text. A merged bucket holds all of its label's texts, so no candidate pair is lost.
    """
    bucket_counts = (
        members.groupBy("bucket", "label")
        .agg(F.count("*").alias("held"))
        .filter(F.col("held") >= FILLING_TEXTS)
    )
    saturated_df = skew_join(
        bucket_counts, labelled_texts.groupBy("label").count(), "label"
    ).filter(f"held >= {FILLING_SHARE} * count")
    dominant_labels = scratch.write(
        saturated_df.groupBy("bucket").agg(
            F.expr("max_by(label, (held, label)) AS label")
        )
    )
    if dominant_labels.isEmpty():
        return members
    dominant_df = skew_join(
        labelled_texts, dominant_labels.select("label").distinct(), "label"
    ).withColumn("bucket", F.col("label"))
    non_dominant_df = skew_join(
        members, dominant_labels, ["bucket", "label"], "left_anti"
    )
    non_dominant_df = skew_join(
        non_dominant_df, dominant_labels.toDF("bucket", "pool"), "bucket"
    ).withColumn("bucket", F.col("pool"))
    unsaturated_df = skew_join(
        members, dominant_labels.select("bucket"), "bucket", "left_anti"
    )
    return scratch.write(
        unsaturated_df.unionByName(dominant_df).unionByName(
            non_dominant_df.drop("pool").distinct()
        ),
        replaces=members,
    )


def _iter_bands(
    batch: pa.RecordBatch, bander: BandHasher, chosen: slice
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row indices, band keys)`` for chunks of rows with the same scale."""
    scales = batch["scale"].to_numpy()
    for scale in np.unique(scales).tolist():
        rows = np.flatnonzero(scales == scale)
        samples = batch["samples"].take(rows)
        for chunk in iter_slices(samples, _SLICE_BYTES):
            yield rows[chunk], bander(
                scale,
                utf8_bytes(samples[chunk])[0].view("<u2").reshape(len(rows[chunk]), -1),
                chosen,
            )


def _to_shard_tags(bands: np.ndarray, n_shards: int) -> np.ndarray:
    """Replace each band's high 32 bits with the shard id they map to, so only the low 32 bits need to be shuffled."""
    return ((bands >> 32) * n_shards >> 32) << 32 | bands & 0xFFFFFFFF


def _emit_band_tags(
    bander: BandHasher, chosen: slice, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        band_chunks = [
            _dedup_bands_by_label(bands, labels[rows])
            for rows, bands in _iter_bands(batch, bander, chosen)
        ]
        tags = np.sort(_to_shard_tags(np.concatenate(band_chunks), n_shards))
        tags = np.delete(tags, np.flatnonzero(tags[2:] == tags[:-2]))
        starts = run_starts(shards := (tags >> 32).astype(np.int64))
        packed = [
            part.tobytes() for part in np.split(tags.astype(np.uint32), starts)[1:]
        ]
        yield pa.record_batch(
            {"shard": shards[starts], "tags": pa.array(packed, pa.binary())}
        )


def _dedup_bands_by_label(bands: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Flatten the band keys, deduplicating within each run of consecutive rows with the same label."""
    starts = run_starts(labels)
    sizes = np.diff(starts, append=len(labels))
    runs = (
        np.sort(bands[start : start + size], None)
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1])
    )
    return np.concatenate(
        [bands[starts[sizes == 1]].ravel(), *(run[run_starts(run)] for run in runs)]
    )


def _find_duplicate_tags(shard: pa.Table) -> pa.Table:
    """Return two Bloom filter hashes per duplicate tag. With only one, most filter hits would be false positives."""
    tags = np.sort(np.frombuffer(b"".join(shard["tags"].to_pylist()), np.uint32))
    tags = tags[1:][tags[1:] == tags[:-1]]
    tags = tags[run_starts(tags)].astype(np.uint64) | shard["shard"][0].as_py() << 32
    return pa.table({"mark": np.concatenate([tags, splitmix64(tags)]).view(np.int64)})
