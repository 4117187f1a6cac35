"""Word, symbol and repetition counts for the quality rules that need no tokeniser vocabulary."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from doorstep.llm.words import WHITE_SPACE, TokenizedTexts, split_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def fails_base_rules() -> Column:
    """Flag rows that are too short or too repetitive, based on :data:`COUNT_COLUMNS`."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def compute_base_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute :data:`COUNT_COLUMNS` for each text, given its whitespace-separated words."""
    doc_indices = words.owners()

    def sum_per_document(vocab_values: pa.Array) -> np.ndarray:
        return np.bincount(
            doc_indices, vocab_values.to_numpy()[words.ids], len(texts)
        ).astype(np.int64)

    return {
        "n_words": words.counts,
        "word_chars": sum_per_document(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_document(
            pc.count_substring_regex(words.vocabulary, SYMBOLS)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.bincount(
            doc_indices[_in_repeated_window(words)], minlength=len(texts)
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, b"\n")
    doc_indices = lines.owners()
    is_nonblank = (
        pc.binary_length(pc.ascii_trim(lines.vocabulary, WHITE_SPACE)).to_numpy() > 0
    )
    is_duplicate = pd.Index(doc_indices.astype(np.int64) << 32 | lines.ids).duplicated()
    return np.bincount(
        doc_indices[is_duplicate & is_nonblank[lines.ids]], minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    hashes, window_counts = words.window_hashes(REPEAT_WINDOW)
    is_repeated = pd.Index(
        hashes + lengths_to_parent_indices(window_counts).astype(np.uint64)
    ).duplicated(keep=False)
    window_starts = ranges(lengths_to_offsets(words.counts)[:-1], window_counts)[
        is_repeated
    ]
    repeat_mask = np.zeros(len(words.ids), dtype=bool)
    for offset in range(REPEAT_WINDOW):
        repeat_mask[window_starts + offset] = True
    return repeat_mask
