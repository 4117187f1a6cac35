import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doorstep.llm.language import (
    identify_language,
    is_rejected,
    filter_identified_documents,
    fit_profiles,
)
from doorstep.llm.queries import language_predictions
from doorstep.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

SAMPLES = [
    (
        "en",
        "The weather is fine and the children are walking through the old town together.",
    ),
    ("en", "There is nothing that they would rather do on a morning like this one."),
    ("de", "Das Wetter ist schön und die Kinder gehen zusammen durch die alte Stadt."),
    ("el", "Ο καιρός είναι καλός και τα παιδιά περπατούν μαζί στην παλιά πόλη."),
    ("hi", "मौसम अच्छा है और बच्चे पुराने शहर में घूम रहे हैं।"),
    (None, "zzz zzz"),
    ("digits", "12345"),
    ("missing", None),
]


def train_profiles(spark, samples, **kwargs):
    return fit_profiles(
        spark.createDataFrame(samples, "lang string, text string"), **kwargs
    )


def reference_profile(text, size):
    normalized = [
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    ]
    padded = [f" {word} " for word in "".join(normalized).split()]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_predictions_match_reference_out_of_place_distances(spark):
    profiles = {
        lang: reference_profile(
            " ".join(text for label, text in SAMPLES if label == lang), 120
        )
        for lang in ("de", "el", "en", "hi")
    }
    long_text = "und " * 5000 + "the town " * 90_000
    texts = [*EDGE_CASE_TEXTS, "die Kinder", "ΤΑ ΠΑΙΔΙΆ", "बच्चे हैं", long_text]
    predictions = collect_by_id(
        identify_language(
            documents(spark, texts), train_profiles(spark, SAMPLES, size=120), 30
        )
    )
    for doc_id, text in enumerate(texts):
        doc_profile = reference_profile(text, 30)
        (distance, lang), (runner_up, _), *_ = sorted(
            (
                sum(
                    abs(p.index(ngram) - rank) if ngram in p else 120
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, p in profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / (120 * len(doc_profile))))
            if doc_profile
            else ("und", 0)
        )
        assert predictions[doc_id][1:3] == expected
        assert predictions[doc_id].margin == pytest.approx(
            1 - distance / runner_up if doc_profile else 0
        )
    assert [predictions[doc_id].lang_pred for doc_id in range(7, 11)] == [
        "de",
        "el",
        "hi",
        "en",
    ]


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark):
    docs = documents(spark, ["the children are walking", "天气很好", "\u0301 42", None])
    predictions_df = identify_language(docs.union(docs), train_profiles(spark, SAMPLES))
    assert sorted(
        row.doc_id for row in predictions_df.filter(is_rejected()).collect()
    ) == [1, 1, 2, 2, 3, 3]
    assert {
        row.lang_pred for row in predictions_df.filter("doc_id >= 2").collect()
    } == {"und"}


def test_filter_preserves_all_columns_without_shuffle(spark):
    docs = documents(spark, ["the children are walking", "天气很好", None])
    docs = docs.withColumns(
        {"doc_id": F.lit(None), "margin": F.lit([1]), "a.b": F.lit(b"b")}
    )
    filtered_df = filter_identified_documents(docs, train_profiles(spark, SAMPLES))
    assert filtered_df.columns == docs.columns and filtered_df.collect() == docs.take(1)
    assert "Exchange" not in filtered_df._jdf.queryExecution().simpleString()


def test_handles_ties_empty_inputs_and_too_many_languages(spark):
    docs = documents(spark, ["abc"])
    tied_samples = [("yy", "abc"), ("xx", "abc")]
    assert identify_language(docs, train_profiles(spark, tied_samples)).first() == (
        0,
        "xx",
        1.0,
        0.0,
    )
    assert identify_language(docs, train_profiles(spark, [])).first() == (
        0,
        "und",
        0.0,
        0.0,
    )
    assert (
        identify_language(
            documents(spark, []), train_profiles(spark, tied_samples)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        train_profiles(spark, tied_samples, max_languages=1)


def test_rejects_text_equidistant_from_two_languages(spark):
    docs = documents(spark, ["abc"])
    samples = [("xx", "abc"), ("yy", "abc"), ("zz", "uvw")]
    for train_samples, expected_rejected in (
        (samples, 1),
        (samples[1:], 0),
        (samples[:1], 0),
    ):
        predictions_df = identify_language(docs, train_profiles(spark, train_samples))
        assert predictions_df.filter(is_rejected()).count() == expected_rejected
        assert predictions_df.filter(is_rejected(min_margin=0)).count() == 0


def test_holdout_accuracy(spark, medium_data):
    holdout_df = language_predictions(spark, medium_data).filter("held_out")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    labeled_df = holdout_df.join(read_table(spark, medium_data, "documents"), "doc_id")
    assert labeled_df.agg(F.avg(is_correct)).first()[0] >= 0.98
