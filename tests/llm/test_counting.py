from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from doorstep.llm.counting import COUNTS_SCHEMA, MAX_FANOUT, Exchange, read_totals
from doorstep.llm.shingles import CHUNK_BYTES


@pytest.mark.parametrize("max_fan, hops", [(30, 1), (6, 2), (3, 3)])
def test_totals_match_reference_counts_for_any_hop_count(spark, max_fan, hops):
    exchange = Exchange.among(26, max_fan)
    rng = np.random.default_rng(1)
    assert exchange.hops == hops and exchange.fan <= max_fan and exchange.nodes >= 26

    key_pool = rng.integers(2**64, size=400, dtype=np.uint64)
    shared_keys = np.array([0, 2**64 - 1], np.uint64)
    chunks = [
        np.append(rng.choice(key_pool, 7 * n), shared_keys)
        for n in range(exchange.nodes)
    ]
    chunk_counts = [np.unique(keys, return_counts=True) for keys in chunks]
    messages = [
        exchange.send(chunk_id, *key_counts)
        for chunk_id, key_counts in enumerate(chunk_counts)
    ]
    assert max(map(len, messages)) <= max_fan
    assert (
        max(Counter(pa.concat_tables(messages)["receiver"].to_pylist()).values())
        <= max_fan
    )

    responses = exchange.totals(
        spark.createDataFrame(pa.concat_tables(messages), COUNTS_SCHEMA)
    ).toArrow()
    expected = Counter(np.concatenate(chunks).tolist())
    for chunk_id, (keys, _) in enumerate(chunk_counts):
        totals = read_totals(responses.filter(pc.field("sender") == chunk_id))
        assert totals.tolist() == [expected[key] for key in keys.tolist()]


def test_two_hops_scale_to_100_terabytes():
    assert Exchange.among(1) == Exchange(fan=1, hops=1)
    exchange = Exchange.among(10**14 // CHUNK_BYTES)
    assert exchange.hops == 2 and exchange.fan < MAX_FANOUT
