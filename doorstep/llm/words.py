"""Vectorized word tokenization that avoids creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from doorstep.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges

WHITE_SPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2**64 divided by the golden ratio; multiplying by it mixes the bits (Fibonacci hashing).
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated, dictionary-encoded words of a batch of texts."""

    ids: np.ndarray  # each word's index in the vocabulary
    vocabulary: pa.Array
    counts: np.ndarray  # the number of words in each text
    byte_ranges: (
        np.ndarray
    )  # each word's start and end offsets in the ``encode_utf8`` output

    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.counts)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each window of ``width`` words, and the window count per text.

        A non-empty text with fewer than ``width`` words produces one window.
        """
        starts = lengths_to_offsets(self.counts + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[ranges(starts[:-1], self.counts)] = hash_words(self.vocabulary)[self.ids]
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIER
        window_counts = count_ngrams(self.counts, width)
        return hashes[ranges(starts[:-1], window_counts)], window_counts


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def count_ngrams(word_counts: np.ndarray, width: int) -> np.ndarray:
    return np.maximum(word_counts - width + 1, word_counts > 0)


def encode_utf8(texts: pa.Array, separator: str = " ") -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by ``separator``, and their offsets."""
    delimited = pc.binary_join_element_wise(texts.cast(pa.string()), "", separator)
    offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    return delimited.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets


def encode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text and return the concatenated code points and per-text lengths."""
    utf32_bytes = encode_utf8(texts)[0].decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), pc.utf8_length(texts).to_numpy() + 1


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = False
) -> TokenizedTexts:
    """Split texts into non-empty words on the ASCII ``separators``. ``lower`` only affects A-Z."""
    data, text_offsets = encode_utf8(texts, chr(separators[0]))
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    byte_ranges = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    starts, ends = byte_ranges.T
    tokens = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data.translate(_LOWER_CASE if lower else None, separators)),
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_offsets))
    return TokenizedTexts(
        tokens.indices.to_numpy(), tokens.dictionary, counts, byte_ranges
    )
