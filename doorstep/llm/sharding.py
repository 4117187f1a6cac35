"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second loads
each bucket, permutes it with Fisher-Yates and writes it. The concatenated buckets form a uniform
permutation of the corpus (Rao 1961; Sandelius 1962), which is split into shards of equal row count.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.arrays import lengths_to_offsets
from doorstep.llm.batches import configure_arrow_batch_size
from doorstep.sources.scratch import materialize_with_metrics

SHARDS = 40
SEED = 42
BUCKET_BYTES = 32 * 2**20
RECORD_OVERHEAD_BYTES = 16

_ROWS_PER_BATCH = 1024
_COPIES_PER_TASK = 1000


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one. The layout depends only on the rows and the arguments,
    not on partitioning or retries. Null and empty texts are treated like any other value, texts
    larger than a bucket are not split, and duplicate rows are placed independently. Existing
    ``shard`` or ``slot`` columns are replaced. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    configure_arrow_batch_size(docs.sparkSession)
    records = docs.drop("shard", "slot").select(F.struct("*").alias("record"))
    record_json = F.to_json("record", {"timeZone": "UTC"})
    records = records.select("record", F.unhex(F.sha1(record_json)).alias("digest"))

    record_bytes = F.octet_length(record_json).cast("long") + RECORD_OVERHEAD_BYTES
    digest_stats, metrics = materialize_with_metrics(
        records.groupBy("digest").agg(
            F.count("*").alias("copies"), F.sum(record_bytes).alias("bytes")
        ),
        "census",
        {"bytes": F.sum("bytes"), "repeats": F.count_if(F.col("copies") > 1)},
    )
    num_buckets = math.ceil((metrics["bytes"] or 1) / bucket_bytes)
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), "digest", "copy"), num_buckets)
        .cast("int")
        .alias("bucket")
    )

    bucket_counts = np.zeros(num_buckets, np.int64)
    counts_table = _explode_copies(digest_stats).groupBy(bucket).count().toArrow()
    bucket_counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
    bucket_starts = lengths_to_offsets(bucket_counts)
    shard_starts = -(np.arange(shards) * -bucket_counts.sum() // shards)

    def shuffle_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        rows = pa.concat_batches(buffered)
        buffered.clear()
        bucket_id = rows["bucket"][0].as_py()
        if len(rows) != bucket_counts[bucket_id]:
            raise RuntimeError("the input changed between the two passes")
        sort_keys = rows.select(["digest", "copy"]).append_column(
            "row", pa.array(range(len(rows)))
        )
        sorted_indices = sort_keys.sort_by(
            [("digest", "ascending"), ("copy", "ascending")]
        )["row"]
        order = sorted_indices.take(
            fisher_yates(len(rows), np.random.default_rng([abs(seed), bucket_id]))
        )
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch_records = rows["record"].take(order.slice(start, _ROWS_PER_BATCH))
            positions = bucket_starts[bucket_id] + start + np.arange(len(batch_records))
            shard = (np.searchsorted(shard_starts, positions, "right") - 1).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "record": batch_records,
                    "slot": positions - shard_starts[shard],
                    "shard": shard,
                }
            )

    if metrics["repeats"]:
        deduplicated = records.groupBy("digest").agg(
            F.first("record").alias("record"), F.count("*").alias("copies")
        )
        numbered = _explode_copies(deduplicated)
    else:
        numbered = records.withColumn("copy", F.lit(0).cast("long"))
    partitioned = numbered.select("record", "digest", "copy", bucket).repartitionById(
        num_buckets, "bucket"
    )
    schema = records.schema[:1].add("slot", "long").add("shard", "integer")
    return partitioned.mapInArrow(shuffle_bucket, schema).select(
        "record.*", "slot", "shard"
    )


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write :func:`shuffle_into_shards` output as Parquet partitioned by shard, and read it back.

    ``path`` must not exist. Each bucket is written by the task that shuffled it, so reading a
    shard's files in part-number order yields its rows in slot order.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``. Large counts are split over tasks."""

    def explode_range(source: DataFrame, first: Column) -> DataFrame:
        last = F.least(first + _COPIES_PER_TASK, "copies") - 1
        return source.select(
            *df.columns, F.explode(F.sequence(first, last)).alias("copy")
        )

    step = F.lit(_COPIES_PER_TASK).cast("long")
    overflow_starts = F.when(
        F.col("copies") > step, F.sequence(step, F.col("copies") - 1, step)
    )
    overflow = df.withColumn("first", F.explode(overflow_starts)).repartition(
        "digest", "first"
    )
    return explode_range(df, F.lit(0).cast("long")).union(
        explode_range(overflow, F.col("first"))
    )
