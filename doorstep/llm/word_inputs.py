"""Word-level input features and sliding windows for a recurrent network.

A word has two kinds of features: the word itself, and two n-grams per character. One is the 5-gram
centered on the character. The other is the prefix ending at it, which matches a stem regardless of
suffix. Every feature has a learned embedding and a fixed log-count ratio between the classes
(Wang and Manning, ACL 2012). The log-count ratios allow training on just a few hundred labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from doorstep.llm.words import HASH_MULTIPLIER, encode_code_points, hash_words

EMBEDDING_SIZE = 6
INPUT_SIZE = 2 * EMBEDDING_SIZE + 4
PADDING = -1

_SPACE = ord(" ")


@dataclass(frozen=True)
class WordFeatures:
    """The features of a set of distinct words, as hash keys or embedding table indices."""

    words: np.ndarray
    ngrams: np.ndarray  # concatenated across all words
    ngram_counts: np.ndarray

    @classmethod
    def keys_of(cls, vocabulary: pa.Array) -> "WordFeatures":
        lowercased = pc.utf8_lower(vocabulary)
        code_points, lengths = encode_code_points(lowercased)
        padded = np.pad(code_points, 2, constant_values=_SPACE).astype(np.uint64)
        left2, left, center, right, right2 = (
            padded[i : i + len(code_points)] for i in range(5)
        )
        trigram = left << 42 | center << 21 | right
        outer = left2 * (left != _SPACE) << 22 | right2 * (right != _SPACE) << 1 | 1
        terms = center * HASH_MULTIPLIER ** ranges(1, lengths).astype(np.uint64)
        sums = np.cumsum(terms)
        prefix_hashes = sums - np.repeat(
            (sums - terms)[lengths_to_offsets(lengths)[:-1]], lengths
        )
        ngrams = np.stack([trigram + outer * HASH_MULTIPLIER, prefix_hashes], axis=1)
        ngram_keys = ngrams.compress(center != _SPACE, axis=0).ravel()
        return cls(hash_words(lowercased), ngram_keys, 2 * (lengths - 1))

    def take(self, indices: np.ndarray) -> "WordFeatures":
        counts = self.ngram_counts[indices]
        ngrams = self.ngrams[
            ranges(lengths_to_offsets(self.ngram_counts)[indices], counts)
        ]
        return WordFeatures(self.words[indices], ngrams, counts)

    def totals(self, weights: np.ndarray, table_size: int) -> np.ndarray:
        """For each table row, sum the ``weights`` of the words that have that feature."""
        ngram_totals = np.bincount(
            self.ngrams, np.repeat(weights, self.ngram_counts), table_size
        )
        return np.bincount(self.words, weights, table_size) + ngram_totals

    def inputs(self, embeddings: np.ndarray, log_ratios: np.ndarray) -> np.ndarray:
        """Return each word's input vector, plus a final row of zeros for :data:`PADDING`."""
        starts = lengths_to_offsets(self.ngram_counts)[:-1]
        counts = self.ngram_counts
        ngram_log_ratios = log_ratios.take(self.ngrams)
        columns = [
            *embeddings.take(self.words, axis=1),
            *[
                np.add.reduceat(dim.take(self.ngrams), starts) / counts
                for dim in embeddings
            ],
            log_ratios.take(self.words),
            np.add.reduceat(ngram_log_ratios, starts) / counts,
            np.maximum.reduceat(ngram_log_ratios, starts),
            np.ones(len(starts)),
        ]
        return np.pad(np.stack(columns, axis=1, dtype=np.float32), ((0, 1), (0, 0)))

    def descend(self, embeddings: np.ndarray, input_grads: np.ndarray) -> None:
        """Update the embeddings in place by gradient descent, given gradients of :meth:`inputs`."""
        word_grads, ngram_grads = np.split(input_grads[:, : 2 * EMBEDDING_SIZE].T, 2)
        for dim, word_grad, ngram_grad in zip(embeddings, word_grads, ngram_grads):
            grad_per_ngram = (ngram_grad / self.ngram_counts).astype(dim.dtype)
            np.subtract.at(dim, self.words, word_grad)
            np.subtract.at(
                dim, self.ngrams, np.repeat(grad_per_ngram, self.ngram_counts)
            )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` words, ``stride`` words apart, that cover every word."""

    starts: np.ndarray  # offsets into the concatenated words of all texts
    ends: np.ndarray
    owners: np.ndarray
    width: int

    @classmethod
    def over(cls, word_counts: np.ndarray, width: int, stride: int) -> "Windows":
        max_starts = np.maximum(word_counts - width, 0)
        counts = (word_counts > 0) + -(-max_starts // stride)
        text_ids = lengths_to_parent_indices(counts)
        offsets = lengths_to_offsets(word_counts)
        starts = offsets[text_ids] + np.minimum(
            ranges(0, counts) * stride, max_starts[text_ids]
        )
        return cls(
            starts, np.minimum(starts + width, offsets[text_ids + 1]), text_ids, width
        )

    def words(self, ids: np.ndarray, indices: slice | np.ndarray) -> np.ndarray:
        """Return the selected windows' word ids, one column each, padded with :data:`PADDING`."""
        positions = self.starts[indices] + np.arange(self.width)[:, None]
        return np.where(
            positions < self.ends[indices], ids.take(positions, mode="clip"), PADDING
        )
