import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from doorstep.llm.fertility import evaluate_quality, measure_fertility
from doorstep.llm.queries import fertility_verdicts
from doorstep.llm.repetition import COUNT_COLUMNS
from doorstep.llm.tables import read_table
from doorstep.llm.vocabularies import read_vocabularies
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_on_whitespace,
)

ENGLISH = (
    "The ferry left the harbour at dawn, and most passengers stayed on deck to watch the coast "
    "fade while gulls followed the wake and a child counted every lighthouse along the cliffs."
)
RUSSIAN = (
    "Паром вышел из гавани на рассвете, и почти все пассажиры остались на палубе, чтобы смотреть, "
    "как исчезает берег, пока чайки летели следом, а ребёнок считал маяки."
)


@pytest.fixture(scope="module")
def vocabularies():
    return read_vocabularies()


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_base_counts_match_reference(spark, vocabularies):
    phrase = generate_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{phrase} y {phrase}",
        phrase,
        generate_text(2, 200_000, 3),
    ]
    results = collect_by_id(evaluate_quality(documents(spark, texts), vocabularies))
    for doc_id, text in enumerate(texts):
        assert [results[doc_id][name] for name in COUNT_COLUMNS] == reference_counts(
            text
        )
        assert results[doc_id].base_failed and not results[doc_id].kept


def test_base_rule_thresholds_are_inclusive(spark, vocabularies):
    phrase = generate_text(1, 9)
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        *[f"{phrase} {generate_text(3, n)} {phrase}" for n in (41, 42)],
    ]
    results = collect_by_id(evaluate_quality(documents(spark, texts), vocabularies))
    assert [results[doc_id].base_failed for doc_id in range(4)] == [
        True,
        False,
        True,
        False,
    ]


def test_metrics_match_full_text_tokenization(spark, vocabularies):
    texts = [ENGLISH, RUSSIAN, "runes ᚠᚢᚦ and\n\n\U0001f9ff  beads"]
    metrics = collect_by_id(
        measure_fertility(documents(spark, [*texts, None]), vocabularies)
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    for doc_id, text in enumerate(texts):
        tokens = tokenizer.encode(" ".join(split_on_whitespace(text)))
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert metrics[doc_id].fertility[0][1:4] == pytest.approx(
            (
                sum(map(len, split_on_whitespace(text))) / len(tokens),
                sum(map(tokenizer.is_byte, tokens)) / len(tokens),
                -sum(p * math.log2(p) for p in probabilities),
            )
        )
    assert metrics[2].fertility[1].byte_fallback_share > 0.5
    assert metrics[3].fertility[0].chars_per_token is None
    assert [metrics[n].band_group for n in (0, 1, 3)] == ["LATIN", "CYRILLIC", "NONE"]


def test_bands_are_computed_per_script(spark, vocabularies):
    outliers = {
        "chars_per_token": " ".join(f"q{n * 7919}zx#{n}" for n in range(30)),
        "byte_fallback_share": ENGLISH + " \U0001f9ff\U0001fa77\U0001f9a9\U0001faa4",
        "token_variety": " ".join(
            "buy" if bit == "1" else "today" for bit in f"{7**14:b}"[:26]
        ),
    }
    clean_texts = [f"{text} {n}" for text in (ENGLISH, RUSSIAN) for n in range(6)]
    results = collect_by_id(
        evaluate_quality(
            documents(spark, [*outliers.values(), *clean_texts]), vocabularies
        )
    )
    for doc_id, metric in enumerate(outliers):
        assert metric in results[doc_id].out_of_band and not results[doc_id].kept
    assert all(results[len(outliers) + i].kept for i in range(len(clean_texts)))


def test_entropy_is_compared_among_texts_of_similar_length(spark, vocabularies):
    words = ENGLISH.split() + RUSSIAN.split()[:6]

    def sample_words(seed, count):
        return random.Random(seed).choices(words, k=count)

    clean_texts = [
        " ".join(sample_words(seed, count)) for seed in range(7) for count in (60, 3000)
    ]
    menu_text = " | ".join(sample_words(9, 3000))
    results = collect_by_id(
        evaluate_quality(documents(spark, [menu_text, *clean_texts]), vocabularies)
    )
    assert "token_entropy" in results.pop(0).out_of_band
    assert not any("token_entropy" in row.out_of_band for row in results.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabularies):
    docs = documents(spark, [ENGLISH]).withColumn("lang", F.lit(None))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    assert [row.kept for row in evaluate_quality(docs, vocabularies).collect()] == [
        True
    ] * 3
    assert evaluate_quality(documents(spark, []), vocabularies).collect() == []


def test_bands_reject_low_quality_and_keep_high_quality_documents(spark, medium_data):
    results_df = fertility_verdicts(spark, medium_data).filter("NOT base_failed")
    labeled_df = results_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.35
