from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doorstep.llm import queries
from doorstep.llm.batches import map_texts, slice_batches
from doorstep.llm.columns import prefix_scan
from doorstep.llm.tables import salted_join
from doorstep.llm.words import WHITE_SPACE, split_words
from doorstep.session import session_settings
from doorstep.sources.datasets import table_path
from doorstep.specs import sql_spec
from tests.comparing import assert_same_table
from tests.llm.corpora import ascii_lower, split_on_whitespace


@settings(deadline=None)
@given(st.lists(st.text("aBÉ \n\x0b\x00\u00a0\U0001f600")))
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts]).slice(1), WHITE_SPACE, lower=True)
    expected = [split_on_whitespace(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])


def test_slice_batches_does_not_split_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 9, "", "d"]})
    assert [len(part) for part in slice_batches([batch], 4)] == [2, 1, 2]


def test_invalid_utf8_is_passed_to_kernels_as_replacement_characters(spark):
    # Intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    echoed = map_texts(
        docs, lambda: lambda texts: {"echo": texts.to_pylist()}, "echo string"
    )
    assert echoed.first().echo == "a\ufffdb"


def test_prefix_scan_computes_cumulative_sums(spark):
    arrays = [list(range(3, 3 + length)) for length in range(18)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    summed = df.select(prefix_scan(F.col("numbers"))).collect()
    assert [row[0] for row in summed] == [list(accumulate(array)) for array in arrays]


def test_salted_join_matches_plain_join_and_reduces_skew(spark):
    skewed_df = spark.range(3000).select(
        "id", F.nullif(F.least("id", F.lit(9)), F.lit(0)).alias("key")
    )
    lookup_df = spark.range(10).select(
        (F.col("id") % 5 + 5).alias("key"), F.col("id").alias("value")
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        salted_df = salted_join(
            skewed_df, lookup_df, "key", "id", "left", rows_per_salt=50
        )
        assert_same_table(salted_df, skewed_df.join(lookup_df, "key", "left"))
        partition_counts = salted_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 2000


@pytest.mark.parametrize("name", ["url_verdicts", "benchmark_contamination"])
def test_query_matches_sql_spec(spark, medium_data, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(table_path(medium_data, table)).create(table)
        expected = conn.sql(sql_spec(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, medium_data), expected)
