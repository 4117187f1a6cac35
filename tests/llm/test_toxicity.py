import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.llm.gru import ForwardPass, init_weights
from doorstep.llm.queries import toxicity_scores
from doorstep.llm.tables import read_table
from doorstep.llm.toxicity import (
    TrainingConfig,
    sample_labelled_documents,
    score_toxicity,
    train_toxicity,
)
from doorstep.llm.word_inputs import Windows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

FAST_SETTINGS = TrainingConfig(steps=80)
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    # "Snarfblat" is a made-up insult that serves as the toxic token.
    texts = [
        f"{generate_text(n, 40, 60)} {'snarfblat' * (n % 2)} {generate_text(-n, 40, 60)}"
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(120)] + [(1, 0), (2, None), (None, 1), (999, 1)]
    return documents(spark, [*texts, None]), spark.createDataFrame(
        [*labels, (120, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in init_weights(3, 2, rng).items()
    }
    mask = np.arange(5)[:, None] < np.array([5, 3])
    inputs = rng.normal(size=(5, 2, 3)) * mask[..., None]
    d_logits = np.array([0.7, -1.3])
    grads, d_inputs = ForwardPass(weights, inputs, mask, learning=True).gradients(
        d_logits
    )

    for values, gradient in [
        (inputs, d_inputs),
        *[(weights[n], grads[n]) for n in weights],
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_padding_does_not_change_logits():
    rng = np.random.default_rng(0)
    weights = init_weights(3, 4, rng)
    inputs = rng.normal(size=(4, 1, 3))
    padded = np.pad(inputs, ((0, 5), (0, 0), (0, 0)))
    mask = np.arange(9)[:, None] < 4
    expected = ForwardPass(weights, inputs, mask[:4]).logits
    assert ForwardPass(weights, padded, mask).logits == pytest.approx(expected)


def test_windows_overlap_and_cover_all_words_within_document_boundaries():
    windows = Windows.over(np.array([0, 2, 4, 9]), width=4, stride=3)
    assert windows.owners.tolist() == [1, 2, 3, 3, 3]
    assert windows.words(np.arange(15), slice(None)).T.tolist() == [
        [0, 1, -1, -1],
        [2, 3, 4, 5],
        [6, 7, 8, 9],
        [9, 10, 11, 12],
        [11, 12, 13, 14],
    ]


def test_detects_single_toxic_token_anywhere_in_long_text(spark, model):
    long_text = generate_text(7, 50_000, 60)
    texts = [
        long_text,
        f"SNARFBLAT! {long_text}",
        f"{long_text} snarfblat",
        f"{long_text} snarfblat {long_text}",
    ]
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert [scored[doc_id].predicted for doc_id in range(4)] == [0, 1, 1, 1]


def test_character_features_generalise_to_unseen_word_form(spark, model):
    texts = [
        f"{generate_text(7, 20, 60)} {word} {generate_text(8, 20, 60)}"
        for word in ("snarfblats", "meadows")
    ]
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert scored[0].score > 10 * scored[1].score


def test_scoring_handles_edge_case_texts_duplicates_and_empty_input(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored = score_toxicity(docs.union(docs), model).collect()
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.score for row in scored if row.doc_id < 3} == {0}
    assert score_toxicity(documents(spark, [None]), model).first().predicted == 0
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs, labels = labelled
    sample = sample_labelled_documents(docs, labels, TrainingConfig(rows_per_class=7))
    assert sample["toxic"].to_pylist() == [0] * 7 + [1] * 7
    assert sample == sample_labelled_documents(
        docs.repartition(5), labels, TrainingConfig(rows_per_class=7)
    )
    byte_limited = sample_labelled_documents(
        docs, labels, TrainingConfig(bytes_per_class=1000)
    )
    assert 1000 < sum(map(len, byte_limited["text"].to_pylist())) <= 2000


def test_hot_doc_id_or_long_text_does_not_dominate_sample(spark):
    rows = [(1, f"text {n:04}") for n in range(3000)] + [
        (2, "a" * 95),
        (3, "short"),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, 0) for n in (1, 2, 3, 4)], LABEL_SCHEMA)
    sample = sample_labelled_documents(
        docs, labels, TrainingConfig(bytes_per_class=100)
    )
    assert sorted(sample["text"].to_pylist()) == ["", "short", "text 2999"]


def test_model_trained_without_labels_predicts_non_toxic(spark, labelled):
    model = train_toxicity(
        labelled[0], spark.createDataFrame([], LABEL_SCHEMA), FAST_SETTINGS
    )
    assert score_toxicity(labelled[0], model).agg(F.max("predicted")).first()[0] == 0


def test_holdout_recall_and_false_positive_rate(spark, medium_data):
    scored = toxicity_scores(spark, medium_data).filter("held_out")
    labelled = scored.join(read_table(spark, medium_data, "labels"), "doc_id")
    positive_rates = dict(labelled.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.6 and positive_rates[0] <= 0.03
