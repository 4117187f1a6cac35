"""Build shingle sets sorted by ascending corpus frequency, as prefix filtering requires.

Documents are hash-partitioned into chunks, and each chunk gets the corpus-wide frequencies of its
shingles (64-bit hashes) from the counting exchange. A frequency is occasionally overestimated. This
changes the order in the same way for all documents, so results are unaffected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    lengths_to_parent_indices,
)
from doorstep.llm.batches import sanitized_text
from doorstep.llm.counting import COUNTS_SCHEMA, Exchange, read_totals
from doorstep.llm.words import WHITE_SPACE, split_words

CHUNK_BYTES = 4 * 2**20

_ROW_BYTES = 16
_SETS_SCHEMA = "size long, digest binary, shared array<long>, typicality long"


def build_shingle_sets(
    docs: DataFrame, width: int, threshold_percent: int, chunk_bytes: int
) -> DataFrame:
    """Return the set of lower-cased word shingles for each distinct row of ``docs(doc_id, text)``.

    ``size`` is the number of shingles and ``digest`` identifies the set. ``shared`` lists the
    shingles that also occur in other rows, rarest first. ``digest`` and ``shared`` are null if less
    than ``threshold_percent`` of the shingles are shared, since no other row can then meet the
    similarity threshold. ``typicality`` is highest for a near-duplicate cluster's consensus text.
    """
    texts = docs.select("doc_id", sanitized_text())
    row_hash = F.xxhash64("doc_id", "text")
    sizes = texts.groupBy(row_hash, F.octet_length("text").alias("bytes")).count()
    total_bytes, max_copies = sizes.agg(
        F.sum(sizes.bytes + _ROW_BYTES), F.max("count")
    ).first()
    if max_copies and max_copies > 1:
        # Deduplicate first, since all copies of a row would hash to the same chunk.
        texts = texts.distinct()
    exchange = Exchange.among(math.ceil((total_bytes or 1) / chunk_bytes))
    counter = _ShingleCounter(width, threshold_percent, exchange)
    chunked = texts.withColumn("chunk", F.pmod(row_hash, exchange.nodes))

    counts = chunked.groupBy("chunk").applyInArrow(
        lambda chunk: counter.count(chunk), COUNTS_SCHEMA
    )
    schema = f"{texts.schema[:1].toDDL()}, {_SETS_SCHEMA}"
    cogrouped = chunked.groupBy("chunk").cogroup(
        exchange.totals(counts).groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda chunk, totals: counter.order(chunk, totals), schema
    )


@dataclass(frozen=True)
class _ShingleCounter:
    width: int
    percent: int
    exchange: Exchange

    def count(self, chunk: pa.Table) -> pa.Table:
        hashes, _ = self._shingles(chunk)
        run_starts = np.flatnonzero(is_run_start(hashes))
        counts = np.diff(run_starts, append=len(hashes))
        return self.exchange.send(chunk["chunk"][0].as_py(), hashes[run_starts], counts)

    def order(self, chunk: pa.Table, totals: pa.Table) -> pa.Table:
        hashes, row_ids = self._shingles(chunk)
        frequency = read_totals(totals)[np.cumsum(is_run_start(hashes)) - 1].astype(
            np.int64
        )
        num_rows = len(chunk)
        sizes = np.bincount(row_ids, minlength=num_rows)
        shared_sizes = np.bincount(row_ids[frequency > 1], minlength=num_rows)
        is_candidate = (sizes > 0) & (100 * shared_sizes >= self.percent * sizes)

        indices = np.flatnonzero(is_candidate[row_ids])
        indices = indices[np.lexsort((frequency[indices], row_ids[indices]))]
        hashes, row_ids, frequency = (
            hashes[indices],
            row_ids[indices],
            frequency[indices],
        )
        offsets = lengths_to_offsets(sizes * is_candidate)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end]) if end > start else None
            for start, end in zip(offsets, offsets[1:])
        ]
        # A near-duplicate's median frequency is about its cluster size. Much rarer shingles are edits.
        median = frequency[(offsets[row_ids] + offsets[row_ids + 1]) // 2]
        votes = np.where(2 * frequency < median, -1, frequency <= 2 * median)
        shared = to_list_array(
            hashes[frequency > 1].view(np.int64), row_ids[frequency > 1], num_rows
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": shared.take(
                    pa.array(np.arange(num_rows), mask=~is_candidate)
                ),
                "typicality": np.bincount(row_ids, votes, num_rows).astype(np.int64),
            }
        )

    def _shingles(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle hash, row index) pairs, sorted, as two parallel arrays."""
        words = split_words(chunk["text"].combine_chunks(), WHITE_SPACE, lower=True)
        hashes, counts = words.window_hashes(self.width)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        row_ids = lengths_to_parent_indices(counts)[order]
        is_distinct = is_run_start(hashes) | is_run_start(row_ids)
        return hashes[is_distinct], row_ids[is_distinct]
