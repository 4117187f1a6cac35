import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from doorstep.llm import jaccard
from doorstep.llm.jaccard import (
    drop_near_duplicates,
    find_similarity_components,
    build_similarity_graph,
)
from doorstep.llm.queries import jaccard_components
from doorstep.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
)


def brute_force_similarities(texts, width, percent):
    """Compare all pairs; return each id's shingle set and the Jaccard similarity of each edge."""
    shingles, edges = {}, {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[i : i + width]) for i in starts}
    for left, right in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            edges[left, right] = intersection_size / union_size
    return shingles, edges


def brute_force_components(texts, width=5, percent=80):
    """Return the shingle count and connected component for each document id."""
    shingles, edges = brute_force_similarities(texts, width, percent)
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in edges:
        low, high = sorted((components[left], components[right]))
        if low != high:
            components = {
                n: low if label == high else label for n, label in components.items()
            }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), components[doc_id])
        for doc_id in shingles
    }


def apply_random_edits(rng, text, num_edits, vocab_size):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        new_word = f"W{rng.randrange(vocab_size)}"
        words[pos : pos + rng.randint(0, 1)] = [new_word] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates(seed, vocab_size):
    rng = random.Random(seed)
    texts = [generate_text(n, rng.randint(2, 120), vocab_size) for n in range(25)]
    while len(texts) < 400:
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randint(0, 5), vocab_size)
        )
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS * 2


parametrize_settings = pytest.mark.parametrize(
    ("width", "percent", "vocabulary"), [(5, 80, 5000), (2, 60, 12), (1, 75, 60)]
)


@parametrize_settings
def test_components_match_brute_force(spark, width, percent, vocabulary):
    texts = generate_near_duplicates(width, vocabulary)
    components_df = find_similarity_components(
        documents(spark, texts), width, percent, chunk_bytes=20_000
    )
    assert collect_by_id(components_df) == brute_force_components(
        dict(enumerate(texts)), width, percent
    )


@parametrize_settings
def test_graph_edges_match_brute_force(spark, width, percent, vocabulary):
    texts = generate_near_duplicates(width, vocabulary)
    texts += [
        f"{generate_text(99, 60, vocabulary)} ending{n}" for n in range(12)
    ]  # one prefix group
    shingles, edges = brute_force_similarities(dict(enumerate(texts)), width, percent)
    canonical_ids = {
        n: min(m for m in shingles if shingles[m] == s) if s else n
        for n, s in shingles.items()
    }
    degree = Counter(node for pair in edges for node in pair)

    graph = build_similarity_graph(
        documents(spark, texts), width, percent, chunk_bytes=20_000
    )
    assert collect_by_id(graph.membership) == {
        n: (n, len(shingles[n]), canonical_ids[n], degree[n]) for n in shingles
    }
    assert sorted(graph.pairs.collect()) == [
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_graph_handles_duplicate_rows_null_ids_and_pair_at_threshold(spark):
    words = generate_text(1, 104).split()
    full_text = " ".join(words)
    prefix = " ".join(words[:84])
    rows = [
        (5, full_text),
        (3, full_text),
        (3, full_text),
        (None, prefix),
        (8, None),
        (9, ""),
    ]
    graph = build_similarity_graph(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert graph.pairs.collect() == [(None, 3, 0.8)]
    assert graph.membership.orderBy("doc_id").collect() == [
        (None, 80, None, 2),
        (3, 100, 3, 2),
        (5, 100, 3, 2),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    texts = [" ".join(part) for part in (words, words[:84], words[21:])]
    texts += [f"{long_text} {generate_text(n, 9000)}" for n in (3, 4)] + [
        f"{generate_text(5, 500)} {long_text}"[:-9000]
    ]
    texts += ["a b c", "A  b\nc", "a b", "a b c d"]
    components = collect_by_id(find_similarity_components(documents(spark, texts)))
    assert [components[doc_id].component_id for doc_id in (0, 1, 2, 6, 7, 8, 9)] == [
        0,
        0,
        2,
        6,
        6,
        8,
        9,
    ]
    assert components == brute_force_components(dict(enumerate(texts)))


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    texts = [apply_random_edits(rng, base_text, 2, 10**9) for _ in range(2500)]
    components_df = find_similarity_components(documents(spark, texts))
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(pair_counts) < 3 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (7, text_b),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        3,
        7,
        8,
        9,
    ]


def test_heavily_duplicated_row_counts_as_one_document(spark):
    docs = documents(
        spark, [generate_text(1, 30), generate_text(1, 31), generate_text(2, 30)]
    )
    duplicated_df = docs.withColumn(
        "again", F.explode(F.sequence(F.lit(0), F.col("doc_id") * 5000))
    )
    assert collect_by_id(find_similarity_components(duplicated_df)) == {
        0: (0, 26, 0),
        1: (1, 27, 0),
        2: (2, 26, 2),
    }


def test_handles_empty_input(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []
    assert [df.collect() for df in build_similarity_graph(documents(spark, []))] == [
        [],
        [],
    ]


def test_query_matches_brute_force(spark, medium_data):
    texts = dict(
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(
        jaccard_components(spark, medium_data)
    ) == brute_force_components(texts)
