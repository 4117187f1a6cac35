import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.decontamination import find_contamination, remove_spans
from doorstep.llm.fm_index import FMIndex, WaveletTree, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    generate_text,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOLS = st.lists(st.sampled_from([1, 2, 3, 9]), max_size=150)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_findings(text, items, window_size):
    matches = list(re.finditer(WORD_PATTERN, ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_mask = [" "] * len(matches)
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item_text))
        width = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_mask[i : i + width] = "x" * width
                matched_ids.add(item_id)
    runs = [run.span() for run in re.finditer("x+", "".join(hit_mask))]
    spans = [
        (start, end, matches[start].start(), matches[end - 1].end())
        for start, end in runs
    ]
    return (
        len(words),
        hit_mask.count("x"),
        sorted(map(str, matched_ids - {None})),
        spans,
    )


@settings(deadline=None)
@given(SYMBOLS)
def test_suffix_array_and_wavelet_ranks_match_reference(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    decoded, ranks = WaveletTree(np.array(text), 10).symbol_and_rank(
        np.arange(len(text))
    )
    assert decoded.tolist() == text
    assert ranks.tolist() == [text[:i].count(symbol) for i, symbol in enumerate(text)]


@settings(deadline=None)
@given(SYMBOLS, st.lists(st.integers(-1, 4), min_size=1, max_size=4), st.integers(1, 9))
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_rate):
    index = FMIndex(np.array(symbols, int), sample_rate)
    length = np.array([len(pattern)])
    [start], [count] = index.search(np.array(pattern), length, length)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 400}])
def test_findings_match_brute_force_search(spark, sizes):
    rng = random.Random(2)

    def make_random_text(num_words):
        words = rng.choices(["a", "B", "b", "é", "É", "\U0001f600x", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n, make_random_text(rng.randint(3, 9))) for n in range(5, 15)] + [
        (None, make_random_text(4))
    ]
    items += [items[0], (20, items[1][1]), (21, None), (22, "..."), (23, "ONE")]
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text(rng.randint(1, 90)) for _ in range(80)],
        make_random_text(30_000),
    ]
    docs = documents(spark, texts)
    benchmark = make_benchmark(spark, items)
    findings_by_id = collect_by_id(find_contamination(docs, benchmark, 4, **sizes))
    for doc_id, text in enumerate(texts):
        row = findings_by_id[doc_id]
        actual = (row.n_words, row.n_hit, row.item_ids, list(map(tuple, row.spans)))
        assert actual == reference_findings(text, items, 4)


def test_flags_five_percent_overlap_and_removes_spans(spark):
    item = generate_text(1, 13)
    head, tail = item.split(" ", 1)
    texts = [
        f"{generate_text(2, 247)} {item}",
        f"{generate_text(2, 248)} {item}",
        head,
        tail,
        None,
    ]
    docs = documents(spark, [*texts, f"É: {item.upper()}! ü ({item})"])
    findings = find_contamination(docs.union(docs), make_benchmark(spark, [(1, item)]))
    findings_by_id = collect_by_id(findings)
    assert [findings_by_id[n].contaminated for n in range(6)] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]

    cleaned_df = remove_spans(docs, findings)
    assert cleaned_df.columns == docs.columns
    expected = [
        f"{generate_text(2, 247)} ",
        f"{generate_text(2, 248)} ",
        head,
        tail,
        None,
        "É: ! ü ()",
    ]
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == expected


def test_handles_empty_benchmark_and_empty_corpus(spark):
    [row] = find_contamination(
        documents(spark, ["a b"]), make_benchmark(spark, [])
    ).collect()
    assert row[:6] == (0, 2, 0, [], False, [])
    assert find_contamination(
        documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
