from collections import Counter

import pytest

import corpus_pipeline
from doorstep.llm.tables import read_table
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.sessions import side_by_side


@pytest.fixture(scope="module")
def planted(spark, small_data):
    """Return the small corpus plus synthetic cases for each filter, with negative or high ids."""
    docs = read_table(spark, small_data, "documents")
    doc_text = docs.filter("doc_id = 0").first().text
    benchmark_text = read_table(spark, small_data, "benchmark").first().text
    cases = {-1: None, -2: "", -3: "1234 5678", -4: "天气很好", -5: benchmark_text}
    cases |= {9001: doc_text, 9002: f"{doc_text} the"}
    rows = [(doc_id, text, None, None, None) for doc_id, text in cases.items()]
    return with_clashing_columns(docs.union(spark.createDataFrame(rows, docs.schema)))


def test_each_stage_transforms_previous_stage_output(
    spark, small_data, planted, tmp_path
):
    docs, id_counts = planted, [Counter(row.doc_id for row in planted.collect())]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "sharding" or docs.columns == planted.columns
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = id_counts

    assert raw.keys() - language_filtered.keys() == {-1, -2, -3, -4}
    assert {
        9001,
        9002,
    } <= language_filtered.keys() - deduplicated.keys() and 0 in deduplicated
    assert -5 in deduplicated.keys() - decontaminated.keys() and len(
        decontaminated
    ) > 0.7 * len(raw)
    assert mixed.keys() < decontaminated.keys() and set(mixed.values()) == {1, 2, 3}
    assert sharded == mixed
    assert docs.select("shard", "slot").distinct().count() == mixed.total()


def test_each_stage_handles_edge_case_rows(spark, small_data):
    duplicate_row = (3, "the quiet harbour", "en", "a", 17)
    rows = [
        (1, None, "en", "a", None),
        (2, "", None, None, 0),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (None, "the other harbour", None, "a", 17),
        (4, generate_text(1, 100_000), "en", "a", None),
    ]
    schema = read_table(spark, small_data, "documents").schema

    def get_output_ids(session, stage_name):
        docs = with_clashing_columns(session.createDataFrame(rows, schema))
        result_df = dict(corpus_pipeline.STAGES)[stage_name](session, docs, small_data)
        assert set(result_df.columns) == set(docs.columns)
        return [row.doc_id for row in result_df.orderBy("doc_id").collect()]

    with side_by_side(spark, get_output_ids, dict(corpus_pipeline.STAGES)) as futures:
        assert {name: future.result() for name, future in futures.items()} == {
            "language_id": [None, 3, 3, 4],
            "jaccard_join": [None, 1, 2, 3, 4],
            "decontamination": [None, 1, 2, 3, 3, 4],
            "source_mixing": [None, 3, 3, 4],
            "sharding": [None, 1, 2, 3, 3, 4],
        }


def test_keeps_corpus_without_language_labels(spark, small_data):
    docs = spark.createDataFrame(
        [(1, "some words", None)], "doc_id long, text string, lang string"
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, small_data).count() == 1


def test_cli_writes_no_shards_for_empty_corpus(
    spark, small_data, tmp_path, monkeypatch
):
    for name in ("documents", "benchmark"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _name: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", str(tmp_path), f"{tmp_path}/shards"]
    )
    corpus_pipeline.main()
    assert [file.name for file in tmp_path.glob("shards/[!.]*")] == ["_SUCCESS"]
