from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from doorstep.llm.queries import shuffled_shards
from doorstep.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from doorstep.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *[generate_text(n, 5) for n in range(495)],
]


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(num_shards)]) <= 1


def test_fisher_yates_is_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(counts) == 6 and all(880 < count < 1120 for count in counts.values())


def test_written_shards_contain_each_row_once_in_slot_order(spark, tmp_path):
    docs = documents(spark, TEXTS).withColumn("a.map", F.create_map("doc_id", "text"))
    path = tmp_path / "shards"
    shuffled = shuffle_into_shards(docs, 7, bucket_bytes=60_000)
    stored = collect_by_id(write_shards(shuffled, str(path)))
    assert [stored[doc_id].text for doc_id in range(len(TEXTS))] == TEXTS
    assert stored[3]["a.map"] == {3: "one"} and stored[3].bucket == "clash"
    assert_balanced_and_contiguous(stored.values(), 7)

    tables = [
        pq.ParquetFile(file).read() for file in sorted(path.glob("shard=2/*.parquet"))
    ]
    assert len(tables) > 1
    assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
        range(72)
    )
    positions = [
        stored[doc_id].shard * 72 + stored[doc_id].slot for doc_id in range(len(TEXTS))
    ]
    assert abs(np.corrcoef(positions, range(len(TEXTS)))[0, 1]) < 0.15
    with pytest.raises(AnalysisException):
        write_shards(shuffled, str(path))


def test_shard_layout_depends_on_seed_not_partitioning(spark):
    def collect_layout(docs, seed):
        shuffled = shuffle_into_shards(docs, seed=seed, bucket_bytes=100_000)
        return sorted(shuffled.select("doc_id", "shard", "slot").collect())

    docs = documents(spark, TEXTS)
    assert (
        collect_layout(docs.repartition(5), 1)
        == collect_layout(docs, 1)
        != collect_layout(docs, 2)
    )


def test_hot_key_duplicates_are_distributed_across_all_shards(spark):
    docs = spark.range(7500).select(F.greatest("id", F.lit(2499)).alias("doc_id"))
    rows = shuffle_into_shards(docs, shards=10, bucket_bytes=20_000).collect()
    assert len(rows) == 7500
    assert_balanced_and_contiguous(rows, 10)
    hot_counts = Counter(row.shard for row in rows if row.doc_id == 2499)
    assert hot_counts.total() == 2500 and all(
        190 < hot_counts[shard] < 310 for shard in range(10)
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    null_docs = spark.createDataFrame([(None, None)] * 3, "doc_id long, text string")
    rows = shuffle_into_shards(null_docs).collect()
    assert len(rows) == 3
    assert_balanced_and_contiguous(rows, 40)
    empty_df = shuffle_into_shards(documents(spark, []))
    assert write_shards(empty_df, str(tmp_path / "none")).collect() == []


def test_shuffled_shards_query_returns_all_documents(spark, medium_data):
    rows_by_id = collect_by_id(shuffled_shards(spark, medium_data))
    assert_balanced_and_contiguous(rows_by_id.values(), 40)
    for doc in read_table(spark, medium_data, "documents").collect():
        assert rows_by_id[doc.doc_id][1:3] == (
            len(doc.text.encode()) + 16,
            crc32(doc.text.encode()),
        )
