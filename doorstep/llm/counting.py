"""Compute corpus-wide counts of 64-bit keys and return them to each chunk that has the key.

One row per key would shuffle several times the corpus size. Instead, a chunk sends each bucket one
packed row with its distinct keys in that bucket and their counts. The bucket responds with the
totals in the same order. With very many chunks, those rows would hold one key each, and a hot key
present in every chunk would overload its bucket. In that case rows are routed through relay nodes,
which partially aggregate and forward them. No node's fan-in or fan-out exceeds ``fan``.

A bucket compares only 32 bits of each key, so collisions occasionally inflate a total. Every chunk
then sees the same inflated value.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorstep.llm.arrays import lengths_to_offsets, is_run_start

MAX_FANOUT = 2**15
COUNTS_SCHEMA = "receiver long, sender long, keys binary, counts binary"

_TOTALS = "receiver long, sender long, totals binary"
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle that aggregates key counts with bounded fan-in and fan-out.

    Chunk, relay and bucket ids have ``hops`` digits in base ``fan``. Each hop replaces one more
    digit of the sender's id with the corresponding digit of the key's bucket id.
    """

    fan: int
    hops: int

    @classmethod
    def among(cls, num_chunks: int, max_fanout: int = MAX_FANOUT) -> "Exchange":
        hops = max(1, math.ceil(math.log(num_chunks, max_fanout)))
        return cls(math.ceil(num_chunks ** (1 / hops)), hops)

    @property
    def nodes(self) -> int:
        return self.fan**self.hops

    def send(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build a node's :data:`COUNTS_SCHEMA` rows. ``keys`` must be distinct and sorted."""
        stride = self.fan ** (self.hops - hop)
        bucket = ((keys >> 32) * self.nodes >> 32).astype(np.int64)
        receiver = bucket // stride * stride + sender % stride
        starts = np.flatnonzero(is_run_start(receiver))
        lengths = np.diff(starts, append=len(keys))
        return pa.table(
            {
                "receiver": receiver[starts],
                "sender": np.full(len(starts), sender),
                "keys": _pack(keys, lengths, self._key_type(hop)),
                "counts": _pack(counts, lengths),
            }
        )

    def totals(self, counts: DataFrame, hop: int = 1) -> DataFrame:
        """Return a response per row of ``counts``, decoded per sender by :func:`read_totals`."""

        def sum_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, inverse = np.unique(
                _unpack(requests["keys"], self._key_type(hop)), return_inverse=True
            )
            sums = np.minimum(
                np.bincount(inverse, _unpack(requests["counts"])), _MAX_COUNT
            )
            return keys, inverse, sums

        def compute_totals(requests: pa.Table) -> pa.Table:
            _, inverse, sums = sum_by_key(requests)
            return _build_responses(requests, sums[inverse])

        def forward_counts(requests: pa.Table) -> pa.Table:
            keys, _, sums = sum_by_key(requests)
            return self.send(requests["receiver"][0].as_py(), keys, sums, hop + 1)

        def relay_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
            _, inverse, _ = sum_by_key(requests)
            return _build_responses(requests, read_totals(responses)[inverse])

        by_receiver = counts.groupBy("receiver")
        if hop == self.hops:
            return by_receiver.applyInArrow(compute_totals, _TOTALS)
        next_hop_totals = self.totals(
            by_receiver.applyInArrow(forward_counts, COUNTS_SCHEMA), hop + 1
        )
        return by_receiver.cogroup(next_hop_totals.groupBy("sender")).applyInArrow(
            relay_totals, _TOTALS
        )

    def _key_type(self, hop: int) -> type:
        return np.uint32 if hop == self.hops else np.uint64


def read_totals(responses: pa.Table) -> np.ndarray:
    """Return the total for each key a node sent, in the order the keys were sent."""
    return _unpack(responses.sort_by("receiver")["totals"])


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    lengths = pc.binary_length(requests["counts"]).to_numpy() // np.uint32().itemsize
    return requests.select(["receiver", "sender"]).append_column(
        "totals", _pack(totals, lengths)
    )


def _pack(values: np.ndarray, lengths: np.ndarray, dtype: type = np.uint32) -> pa.Array:
    """Pack each segment of ``values`` into one binary value."""
    offsets = (dtype().itemsize * lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(dtype))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack(packed: pa.ChunkedArray, dtype: type = np.uint32) -> np.ndarray:
    segments = pa.concat_arrays(packed.chunks or [pa.array([], pa.binary())])
    return np.frombuffer(
        segments.buffers()[2], dtype, segments.total_values_length // dtype().itemsize
    )
