"""Order state for the stitching stream, stored as Arrow tables.

This module is pickled by value and shipped with the tasks. It imports nothing from the package,
so the package does not need to be installed on executors.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for a time or offset that isn't known yet. Smaller than any real value.
UNKNOWN = -(2**63)

# Times are epoch seconds. ``details`` holds the placed event's attributes, opaque to this module.
VERSION_SCHEMA = (
    "order_id string, details string, placed long, picked long, delivered long"
)
ORDER_SCHEMA = f"{VERSION_SCHEMA}, placed_offset long, seen_ms long"
STATE_SCHEMA = "orders binary"

_TIME_COLUMNS = ["placed", "picked", "delivered"]
_VERSION_COLUMNS = ["details", *_TIME_COLUMNS]
_PLACEMENT_COLUMNS = ["details", "placed", "placed_offset"]
_UPDATE_SCHEMA = pa.schema(
    dict.fromkeys(["order_id", "details"], pa.string())
    | dict.fromkeys([*_TIME_COLUMNS, "placed_offset"], pa.int64())
)

# An order's messages are minutes apart, so several of Spark's small Arrow batches are merged at once.
# Merging needs many times the memory of its input.
_BYTES_PER_MERGE = 2 * 2**20


def combine_news(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate consecutive batches of updates to one row per order before the shuffle."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_MERGE:
            yield from _merge_updates(pa.Table.from_batches(buffer)).to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _merge_updates(pa.Table.from_batches(buffer)).to_batches()


def update_block_state(
    idle_timeout_ms: int, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge updates into one block's state, and emit the orders they complete or correct."""
    now_ms = state.getCurrentProcessingTimeMs()
    tables = [
        pa.table(
            [chunk[name].to_numpy() for name in _UPDATE_SCHEMA.names], _UPDATE_SCHEMA
        )
        for chunk in chunks
    ]
    updates = pa.concat_tables([_UPDATE_SCHEMA.empty_table(), *tables])
    updates = updates.append_column("seen_ms", pa.array(np.full(len(updates), now_ms)))
    previous = _deserialize_state(state.get[0]) if state.exists else updates.slice(0, 0)
    previous = previous.filter(
        pc.greater_equal(previous["seen_ms"], now_ms - idle_timeout_ms)
    )

    merged = _merge_updates(pa.concat_tables([previous, updates]))
    if not len(merged):
        state.remove()
        return
    state.update((_pack(merged),))
    state.setTimeoutDuration(idle_timeout_ms)

    aligned_previous = previous.take(
        pc.index_in(merged["order_id"], previous["order_id"])
    )
    is_unchanged = [
        pc.equal(merged[name], aligned_previous[name]).fill_null(False).to_numpy()
        for name in _VERSION_COLUMNS
    ]
    is_known = [merged[name].to_numpy() != UNKNOWN for name in _TIME_COLUMNS]
    emitted = merged.filter(np.all(is_known, axis=0) & ~np.all(is_unchanged, axis=0))
    if len(emitted):
        yield pd.DataFrame(
            {name: emitted[name].to_numpy() for name in ("order_id", *_VERSION_COLUMNS)}
        )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize state store rows into batches of orders."""
    for batch in batches:
        for block in batch["orders"]:
            yield from _deserialize_state(block.as_py()).to_batches()


def _merge_updates(updates: pa.Table) -> pa.Table:
    """Return one row per order with each status's latest time, breaking ties by highest offset."""
    value_cols = updates.column_names[1:]
    sorted_updates = updates.sort_by(
        [("placed", "ascending"), ("placed_offset", "ascending")]
    )
    aggregations = [
        (name, "last" if name in _PLACEMENT_COLUMNS else "max") for name in value_cols
    ]
    orders = sorted_updates.group_by("order_id", use_threads=False).aggregate(
        aggregations
    )
    return orders.rename_columns(["order_id", *value_cols])


def _pack(orders: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, orders.schema, options=options) as writer:
        writer.write_table(orders)
    return sink.getvalue().to_pybytes()


def _deserialize_state(serialized: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
