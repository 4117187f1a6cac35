import random
from collections import Counter, defaultdict

import pytest

from doorstep.llm import mixing
from doorstep.llm.queries import source_mix
from doorstep.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    split_on_whitespace,
    with_clashing_columns,
)

SOURCES = ["hot"] * 40 + ["B"] * 8 + ["a"] * 5 + ["", "É", None, None]


def make_corpus(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return with_clashing_columns(docs)


def build_schedule(docs):
    sizes = mixing.compute_document_sizes(docs)
    return mixing.build_fair_schedule(
        sizes,
        mixing.compute_source_targets(sizes, mixing.assign_round_robin_weights(sizes)),
    )


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    random_rows = [
        (n, rng.choice(SOURCES), "w " * rng.randint(1, 30)) for n in range(1500)
    ]
    return random_rows + [
        (2000 + n, "wordless" if n < 3 else "a", t)
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.fixture(scope="module")
def schedule(spark, rows):
    return build_schedule(make_corpus(spark, rows)).orderBy("served").collect()


def test_schedule_is_weighted_fair_queue_truncated_at_budget(rows, schedule):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_on_whitespace(text))
    targets = reference_targets(sizes)
    served = Counter()
    for entry in schedule:
        served[entry.source] += entry["size"]
        assert entry.finish == pytest.approx(
            served[entry.source] / targets[entry.source]
        )
        assert entry.served == served.total()
        assert entry["pass"] == (served[entry.source] - 1) // sizes[entry.source]
    assert [entry.finish for entry in schedule] == sorted(
        entry.finish for entry in schedule
    )
    assert sizes.total() - 30 < served.total() <= sizes.total()
    assert all(abs(served[source] - target) <= 60 for source, target in targets.items())
    assert max(Counter(entry.doc_id for entry in schedule).values()) == 3


def test_schedule_is_independent_of_row_order(spark, rows, schedule):
    schedule_df = build_schedule(make_corpus(spark, rows[::-1]).repartition(3))
    assert schedule_df.orderBy("served").collect() == schedule


def test_respects_custom_weights_and_budget(spark):
    sizes = mixing.compute_document_sizes(
        make_corpus(spark, [(n, "abc"[n % 3], "w w") for n in range(300)])
    )
    weight_rows = [("a", 1), ("a", 2), ("b", 1), ("c", None)]
    weights = spark.createDataFrame(weight_rows, ["source", "weight"])
    schedule_df = mixing.build_fair_schedule(
        sizes, mixing.compute_source_targets(sizes, weights, budget=80)
    )
    assert Counter(entry.source for entry in schedule_df.collect()) == {
        "a": 30,
        "b": 10,
    }


def test_samples_whole_documents_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a", "w " * 50_000),
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
    ]
    docs = make_corpus(spark, rows + [(n, "b", "w " * 5000) for n in range(10, 60)])
    sampled_df = mixing.sample_documents(docs, build_schedule(docs))
    assert sampled_df.columns == docs.columns
    assert Counter(
        row.doc_id for row in sampled_df.filter("source = 'a'").collect()
    ) == {None: 3, 1: 6}


def test_schedule_is_empty_for_corpus_without_words_or_rows(spark):
    for rows in ([], [(1, None, None)]):
        assert build_schedule(make_corpus(spark, rows)).collect() == []


def test_each_source_is_within_one_document_of_target(spark, medium_data):
    mix_by_id = collect_by_id(source_mix(spark, medium_data))
    rows_by_source = defaultdict(list)
    for doc in read_table(spark, medium_data, "documents").collect():
        assert mix_by_id[doc.doc_id]["size"] == len(split_on_whitespace(doc.text))
        rows_by_source[doc.source].append(mix_by_id[doc.doc_id])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
        assert all(
            row.taken in [row["size"] * copies for copies in range(4)]
            for row in source_rows
        )
