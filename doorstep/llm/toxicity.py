"""Score toxicity with an attention-pooled bidirectional GRU over word and character features.

The network scores overlapping windows of a text, and the text takes the maximum window score, so
one insult in a long document is not diluted. Labels are document-level, so training works the same
way: each step trains on the currently highest-scoring window of each document.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_parent_indices,
    ranges,
)
from doorstep.llm.batches import Kernel, map_texts, sanitized_text
from doorstep.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from doorstep.llm.word_inputs import (
    EMBEDDING_SIZE,
    INPUT_SIZE,
    PADDING,
    Windows,
    WordFeatures,
)
from doorstep.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts, split_words
from doorstep.operators.joins import union_all
from doorstep.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3

_WINDOWS_PER_BATCH = 1024
_UNKNOWN = -1  # last entry of the lookup tables, which stays zero
_MIN_BATCHES = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for single-process training. The first two fields cap the labelled sample size."""

    rows_per_class: int = 2000
    bytes_per_class: int = 8 * 2**20
    window: int = 32
    stride: int = 24
    hidden: int = 12
    steps: int = 250
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.03
    evidence_prior: float = (
        6.0  # smoothing pseudo-counts, split in proportion to class totals
    )
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    settings: TrainingConfig
    feature_keys: np.ndarray
    embeddings: np.ndarray
    evidence: np.ndarray
    weights: Weights

    def scorer(self) -> Kernel:
        feature_index = pd.Index(self.feature_keys)

        def score(texts: pa.Array) -> dict:
            words = _tokenize(texts)
            keys = WordFeatures.keys_of(words.vocabulary)
            feature_ids = map(feature_index.get_indexer, (keys.words, keys.ngrams))
            inputs = WordFeatures(*feature_ids, keys.ngram_counts).inputs(
                self.embeddings, self.evidence
            )
            windows = Windows.over(
                words.counts, self.settings.window, self.settings.stride
            )
            max_logits = np.full(len(texts), -np.inf)
            np.maximum.at(
                max_logits,
                windows.owners,
                _compute_logits(self.weights, inputs, words.ids, windows),
            )
            window_counts = np.bincount(windows.owners, minlength=len(texts))
            return {"score": sigmoid(max_logits), "n_windows": window_counts}

        return score


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score ``docs(doc_id, text)`` and return ``doc_id``, ``score``, ``n_windows``, ``predicted``.

    A score at or above the threshold predicts 1. Null texts and texts with no words score 0. Long
    texts are not truncated, duplicate rows are preserved, and empty input returns no rows.
    """
    scored = map_texts(docs, model.scorer, "score double, n_windows long")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the output of :func:`sample_labelled_documents`.

    If the sample is empty, all texts get the same low score.
    """
    sample = sample_labelled_documents(docs, labels, settings)
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig
) -> pa.Table:
    """Sample untruncated texts from ``docs(doc_id, text)`` with their ``labels(doc_id, toxic)``.

    Each class is sampled up to its row limit by a seeded hash of the ids, then its longest texts
    are dropped until it fits its byte limit. Null labels are ignored, an id with multiple labels
    or texts takes the maximum of each, and identical texts are deduplicated within a class.
    """
    toxic = F.col("toxic").cast("int")
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    doc_labels = labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = union_all(
        doc_labels.where(toxic == label)
        .orderBy(sample_hash, "doc_id")
        .limit(settings.rows_per_class)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", sanitized_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.octet_length("text") <= settings.bytes_per_class)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("toxic", "text")
        .agg(F.min(sample_hash).alias("lot"))
        .withColumn("bytes", F.octet_length("text"))
    )
    with scratch_scope():
        texts = materialize(texts, "labelled")
        sizes = texts.drop("text").toArrow().to_pandas().sort_values(["bytes", "lot"])
        over_limit = sizes[
            sizes.groupby("toxic")["bytes"].cumsum() > settings.bytes_per_class
        ]
        for cutoff in over_limit.drop_duplicates("toxic").itertuples():
            wins_tie = (F.col("bytes") == cutoff.bytes) & (F.col("lot") < cutoff.lot)
            texts = texts.where(
                (toxic != cutoff.toxic) | (F.col("bytes") < cutoff.bytes) | wins_tie
            )
        sort_keys = [(name, "ascending") for name in ("toxic", "lot", "text")]
        return texts.toArrow().sort_by(sort_keys).select(["text", "toxic"])


def fit(
    texts: pa.Array, labels: np.ndarray, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on in-memory texts. Deterministic for the same inputs and settings."""
    if not 0 < settings.stride <= settings.window:
        raise ValueError(
            "the stride must be positive and leave no gaps between windows"
        )
    words = _tokenize(texts)
    keys = WordFeatures.keys_of(words.vocabulary)
    feature_ids, feature_keys = pd.factorize(np.concatenate([keys.words, keys.ngrams]))
    features = WordFeatures(
        *np.split(feature_ids.astype(np.int32), [len(keys.words)]), keys.ngram_counts
    )
    del keys, feature_ids

    non_empty = np.flatnonzero(words.counts)
    num_batches = min(
        len(non_empty), max(_MIN_BATCHES, len(non_empty) // settings.batch_size)
    )
    batch_indices = [non_empty[i::num_batches] for i in range(num_batches)]
    batches = [
        _TrainingBatch(words, indices, labels[indices], settings)
        for indices in batch_indices
    ]
    counts = np.zeros((2, len(feature_keys) + 1))
    for batch in batches:
        counts += batch.feature_uses(features.take(batch.vocabulary), counts.shape[1])

    rng = np.random.default_rng(settings.seed)
    weights = init_weights(INPUT_SIZE, settings.hidden, rng)
    embeddings = np.zeros((EMBEDDING_SIZE, counts.shape[1]), np.float32)
    optimiser = Adam(weights)
    for step in range(settings.steps if batches else 0):
        batch = batches[step % num_batches]
        progress = step / settings.steps
        batch_features = features.take(batch.vocabulary)
        # Use out-of-fold counts, so the ratios are as noisy as they will be on unseen texts.
        log_ratios = _compute_log_count_ratios(
            counts - batch.feature_uses(batch_features, counts.shape[1]), settings
        )
        inputs = batch_features.inputs(embeddings, log_ratios)
        ids = batch.worst_windows(
            weights,
            inputs,
            log_ratios[batch_features.words] if progress < 0.1 else None,
        )

        mask = ids != PADDING
        result = ForwardPass(weights, inputs[ids], mask, learning=True)
        grads, d_inputs = result.gradients(
            (sigmoid(result.logits) - batch.toxic) / ids.shape[1]
        )
        optimiser.step(grads, settings.learning_rate * (1 - progress))
        batch_features.take(ids[mask]).descend(
            embeddings, settings.embedding_rate * d_inputs[mask]
        )

    retained_ids = np.append(np.flatnonzero(counts.sum(axis=0) > 1), _UNKNOWN)
    tables = (
        embeddings.take(retained_ids, axis=1),
        _compute_log_count_ratios(counts, settings)[retained_ids],
    )
    return ToxicityModel(settings, feature_keys[retained_ids[:-1]], *tables, weights)


class _TrainingBatch:
    """A mini-batch of training texts, with word ids remapped to a batch-local vocabulary."""

    def __init__(
        self,
        words: TokenizedTexts,
        indices: np.ndarray,
        labels: np.ndarray,
        settings: TrainingConfig,
    ):
        counts = words.counts[indices]
        ids = words.ids[ranges(lengths_to_offsets(words.counts)[indices], counts)]
        self.vocabulary, self._ids = np.unique(ids, return_inverse=True)
        self.toxic = labels.astype(np.float32)
        self._windows = Windows.over(counts, settings.window, settings.stride)
        has_word = np.zeros((len(indices), len(self.vocabulary)), bool)
        has_word[lengths_to_parent_indices(counts), self._ids] = True
        self._holders = [
            has_word[labels == label].sum(axis=0, dtype=np.int32) for label in (0, 1)
        ]

    def feature_uses(self, batch_features: WordFeatures, table_size: int) -> np.ndarray:
        """Count the distinct (text, word) pairs that have each feature, per class."""
        return np.stack(
            [
                batch_features.totals(doc_freqs, table_size)
                for doc_freqs in self._holders
            ]
        )

    def worst_windows(
        self, weights: Weights, inputs: np.ndarray, warmup_scores: np.ndarray | None
    ) -> np.ndarray:
        """Return the word ids of each text's highest-scoring window.

        Pass per-word ``warmup_scores`` to rank windows while the network is still untrained.
        """
        windows = self._windows
        if warmup_scores is None:
            scores = _compute_logits(weights, inputs, self._ids, windows)
        else:
            scores = np.append(warmup_scores, -np.inf)[
                windows.words(self._ids, slice(None))
            ].max(axis=0)
        order = np.lexsort((-scores, windows.owners))
        return windows.words(self._ids, order[is_run_start(windows.owners)])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _compute_log_count_ratios(
    counts: np.ndarray, settings: TrainingConfig
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of toxic to clean texts."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    clean, toxic = (
        1 + counts * (totals.sum() / totals / settings.evidence_prior)
    ).astype(np.float32)
    return np.log(toxic / clean)


def _compute_logits(
    weights: Weights, inputs: np.ndarray, ids: np.ndarray, windows: Windows
) -> np.ndarray:
    logits = np.empty(len(windows.owners))
    for start in range(0, len(logits), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        word_ids = windows.words(ids, batch)
        logits[batch] = ForwardPass(
            weights, inputs.take(word_ids, axis=0), word_ids != PADDING
        ).logits
    return logits
