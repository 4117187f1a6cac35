"""Unit tests for the streaming state that assembles orders from events, using a fake clock."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.rules import LIFECYCLE, MILESTONES
from doorstep.streaming.order_state import (
    UNKNOWN,
    update_block_state,
    combine_news,
    unpack_blocks,
)

TIMEOUT_MS = 100


class FakeGroupState:
    """Test double for Spark's ``GroupState``, holding one block of orders."""

    def __init__(self):
        self.get = None
        self._now_ms = 0

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def getCurrentProcessingTimeMs(self):
        return self._now_ms

    def setTimeoutDuration(self, duration_ms):
        assert duration_ms == TIMEOUT_MS

    def receive(self, now_ms: int, *events: tuple[str, str, int, int]) -> list[tuple]:
        """Process a micro-batch of ``(order_id, status, second, offset)`` and return emitted rows."""
        self._now_ms = now_ms
        updates = [
            pa.RecordBatch.from_pylist(
                [make_order_update(*event) for event in events], ORDER_UPDATE_SCHEMA
            )
        ]
        chunks = [chunk.to_pandas().assign(block=0) for chunk in combine_news(updates)]
        emitted = update_block_state(TIMEOUT_MS, chunks, self)
        return [tuple(row) for chunk in emitted for row in chunk.to_numpy().tolist()]


ORDER_UPDATE_SCHEMA = pa.schema(
    {"order_id": pa.string(), "details": pa.string()}
    | dict.fromkeys([*MILESTONES, "placed_offset"], pa.int64())
)


def make_order_update(order_id: str, status: str, second: int, offset: int) -> dict:
    update = dict.fromkeys([*MILESTONES, "placed_offset"], UNKNOWN) | {status: second}
    if status == "placed":
        update |= {"details": f"from {offset}", "placed_offset": offset}
    return update | {"order_id": order_id}


def test_order_is_emitted_on_completion_and_reemitted_only_on_correction():
    state = FakeGroupState()
    assert state.receive(0, ("A", "delivered", 30, 0), ("A", "placed", 10, 1)) == []
    assert state.receive(1, ("A", "picked", 20, 2)) == [("A", "from 1", 10, 20, 30)]
    assert state.receive(2, ("A", "picked", 20, 3), ("A", "delivered", 29, 4)) == []
    corrected = state.receive(3, ("A", "delivered", 31, 5))
    assert corrected == [("A", "from 1", 10, 20, 31)]
    assert state.receive(4, ("A", "placed", 10, 6)) == [("A", "from 6", 10, 20, 31)]


def test_idle_timeout_is_tracked_per_order_within_block():
    state = FakeGroupState()
    state.receive(
        0,
        *[
            (order_id, status, 1, 0)
            for order_id in "AB"
            for status in ("placed", "picked")
        ],
    )
    state.receive(60, ("A", "cooking", 1, 1))
    completed = state.receive(120, ("A", "delivered", 2, 2), ("B", "delivered", 2, 3))
    assert [order_id for order_id, *_ in completed] == ["A"]
    assert state.receive(221) == []
    assert not state.exists


EVENT = st.tuples(st.sampled_from("AB"), st.sampled_from(LIFECYCLE), st.integers(-1, 2))


@settings(deadline=None, database=None)
@given(st.lists(EVENT, min_size=8, max_size=30), st.integers(1, 30), st.randoms())
def test_orders_converge_to_latest_version_for_any_arrival_order_and_batch_size(
    messages, batch_size, rng
):
    events = [(*event, offset) for offset, event in enumerate(messages)]
    latest = {event[:2]: event for event in sorted(events)}
    expected = [
        (
            order_id,
            f"from {latest[order_id, 'placed'][3]}",
            *[latest[order_id, s][2] for s in MILESTONES],
        )
        for order_id in "AB"
        if all((order_id, status) in latest for status in MILESTONES)
    ]

    rng.shuffle(events)
    state, versions = FakeGroupState(), []
    for start in range(0, len(events), batch_size):
        versions += state.receive(0, *events[start : start + batch_size])
    assert len(set(versions)) == len(versions)
    assert sorted({version[0]: version for version in versions}.values()) == expected


def test_combining_updates_buffers_only_a_few_megabytes():
    updates = [make_order_update(f"O{i:0999}", "placed", 1, i) for i in range(1000)]
    pending_batches = iter(
        [pa.RecordBatch.from_pylist(updates, ORDER_UPDATE_SCHEMA)] * 40
    )
    next(combine_news(pending_batches))
    assert len(list(pending_batches)) >= 36


def test_state_is_compressed_and_uncompressed_state_is_still_readable():
    state = FakeGroupState()
    state.receive(
        0, *[(f"O{n}", status, 1, n) for n in range(1000) for status in MILESTONES[:2]]
    )
    orders = pa.Table.from_batches(
        unpack_blocks([pa.record_batch({"orders": state.get})])
    )
    assert len(orders) == 1000 and len(state.get[0]) < orders.nbytes / 3

    uncompressed = pa.BufferOutputStream()
    with pa.ipc.new_stream(uncompressed, orders.schema) as writer:
        writer.write_table(orders)
    state.update((uncompressed.getvalue().to_pybytes(),))
    assert state.receive(1, ("O7", "delivered", 2, 1000)) == [("O7", "from 7", 1, 1, 2)]
