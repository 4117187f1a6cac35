"""Language identification with rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent n-grams of one to three characters, taken from lowercased,
space-padded words. Frequency ties are broken by code point order. The distance from a document to
a language is the out-of-place measure: the sum of rank differences over the document's profile.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.arrays import lengths_to_offsets, ranges
from doorstep.llm.batches import (
    map_texts,
    configure_arrow_batch_size,
    slice_batches,
    sanitized_text,
)
from doorstep.llm.words import encode_code_points

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 2000
MIN_SCORE = 0.35
MIN_MARGIN = 0.03

_SLICE_BYTES = 2**19
_CODE_POINT_BITS = 21
_SPACE = 1  # index of the space in every alphabet; 0 pads n-grams shorter than three characters


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams per language, each packed as three code points in one integer."""

    ranked_ngrams: dict[str, np.ndarray]
    size: int  # also the penalty for an n-gram missing from a language's profile


def fit_profiles(
    docs: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Count n-grams over the full texts of ``docs(text, lang)`` and rank them per language.

    Rows with no language or no letters are ignored; duplicate rows are counted each time. Counts
    are pre-aggregated before the shuffle, so a dominant language does not become a hot key.
    Profiles are sent to every task, so exceeding ``max_languages`` raises ``ValueError``.
    """

    def count_batch_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            languages = batch["lang"].dictionary_encode()
            lang_indices, ngrams, counts = _count_ngrams(
                batch["text"], languages.indices.to_numpy()
            )
            columns = {
                "lang": languages.dictionary.take(lang_indices),
                "ngram": ngrams,
                "uses": counts,
            }
            yield pa.record_batch(columns)

    configure_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).dropna(
        subset="lang"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("uses"), "ngram")
    profile_rows = (
        labelled.mapInArrow(count_batch_ngrams, "lang string, ngram long, uses long")
        .groupBy("lang", "ngram")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"])
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    return LanguageProfiles(
        {lang: np.array(ngrams, np.int64) for lang, ngrams in profile_rows}, size
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_profile_size: int = DOCUMENT_PROFILE_SIZE,
    carry: Iterable[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, ``lang_pred``, ``score`` and ``margin`` for ``docs(text)``.

    Predicts the nearest language, breaking ties by name. The score is
    ``1 - distance / max_distance`` and the margin is ``1 - distance / runner_up_distance``. A text
    that is null or has no letters gets ``und`` with both set to 0, as does every text if there are
    no profiles. Texts are not truncated, duplicate rows are preserved, and empty input gives an
    empty result.
    """

    def predict_batch(texts: pa.Array) -> dict:
        doc_indices, ngrams, doc_ranks = _build_document_profiles(
            texts, document_profile_size
        )
        max_distance = np.bincount(doc_indices, minlength=len(texts)) * profiles.size
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        best_lang = np.zeros(len(texts), np.int64)
        best_distance = np.where(max_distance > 0, np.inf, 0)
        runner_up = max_distance
        for lang_index, lang_ngrams in enumerate(
            profiles.ranked_ngrams.values(), start=1
        ):
            lang_ranks = np.full(len(unique_ngrams), np.inf)
            _, matched_indices, matched_ranks = np.intersect1d(
                unique_ngrams, lang_ngrams, True, return_indices=True
            )
            lang_ranks[matched_indices] = matched_ranks
            out_of_place = np.minimum(
                np.abs(lang_ranks[inverse] - doc_ranks), profiles.size
            )
            distance = np.bincount(doc_indices, out_of_place, len(texts))
            best_lang[distance < best_distance] = lang_index
            runner_up = np.minimum(runner_up, np.maximum(best_distance, distance))
            best_distance = np.minimum(best_distance, distance)
        return {
            "lang_pred": pa.array([UNDETERMINED, *profiles.ranked_ngrams]).take(
                best_lang
            ),
            "score": np.where(
                best_lang > 0, 1 - best_distance / np.maximum(max_distance, 1), 0.0
            ),
            "margin": np.where(
                best_lang > 0,
                (runner_up - best_distance) / np.maximum(runner_up, 1),
                0.0,
            ),
        }

    output_schema = "lang_pred string, score double, margin double"
    return map_texts(docs, lambda: predict_batch, output_schema, carry, _SLICE_BYTES)


def is_rejected(min_score: float = MIN_SCORE, min_margin: float = MIN_MARGIN) -> Column:
    """Flag :func:`identify_language` results that are undetermined or have a low score or margin.

    Set ``min_margin`` to 0 when closely related languages have separate profiles.
    """
    is_low_confidence = (F.col("score") < min_score) | (F.col("margin") < min_margin)
    return (F.col("lang_pred") == UNDETERMINED) | is_low_confidence


def filter_identified_documents(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop rows whose prediction is rejected, keeping all columns. Uses one scan and no join."""
    predictions = identify_language(docs, profiles, carry=[F.struct("*").alias("row")])
    return predictions.filter(~is_rejected(min_score, min_margin)).select("row.*")


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((doc_indices << 32) - counts, kind="stable")
    ranks = ranges(0, np.bincount(doc_indices, minlength=len(texts)))
    top_indices = order[ranks < size]
    return doc_indices[top_indices], ngrams[top_indices], ranks[ranks < size]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, n-grams and their counts per group, sorted by ``(group id, n-gram)``."""
    symbols, lengths, alphabet = _encode_characters(texts)
    base = len(alphabet)
    # Sorting dominates the runtime, so use the narrowest key dtype the alphabet allows.
    key_type = np.min_scalar_type((int(group_ids.max()) + 1) * base**3)
    symbols = symbols.astype(key_type)
    prev_symbols = np.roll(symbols, 1)
    next_symbols = np.roll(symbols, -1)
    group_offsets = np.repeat(group_ids.astype(key_type) * base**3, lengths)
    in_word = symbols != _SPACE
    bigram_keys = group_offsets + (prev_symbols * base + symbols) * base
    keys = [
        (group_offsets + symbols * base**2)[in_word],
        bigram_keys[in_word | (prev_symbols != _SPACE)],
        (bigram_keys + next_symbols)[in_word],
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)

    ngrams = np.zeros(len(keys), np.int64)
    for position in range(3):
        keys, symbol = np.divmod(keys, base)
        ngrams |= alphabet[symbol] << (position * _CODE_POINT_BITS)
    return keys.astype(np.int64), ngrams, counts


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts over their sorted lowercase alphabet as ``(indices, lengths, alphabet)``."""
    code_points, lengths = encode_code_points(texts)
    unique_points = np.flatnonzero(np.bincount(code_points))
    characters = [chr(point) for point in unique_points]
    normalized = [
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    ]
    alphabet, inverse = np.unique([0, *map(ord, normalized)], return_inverse=True)

    symbol_lookup = np.zeros(unique_points[-1] + 1, np.int32)
    is_letter = np.zeros(unique_points[-1] + 1, bool)
    symbol_lookup[unique_points], is_letter[unique_points] = inverse[1:], [
        c.isalpha() for c in characters
    ]
    has_letter = np.logical_or.reduceat(
        is_letter[code_points], lengths_to_offsets(lengths)[:-1]
    )
    return (
        np.where(np.repeat(has_letter, lengths), symbol_lookup[code_points], _SPACE),
        lengths,
        alphabet,
    )
