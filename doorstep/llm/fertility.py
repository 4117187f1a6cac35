"""Quality filters based on tokeniser fertility.

Public vocabularies were trained on ordinary prose, so they encode it with few, varied tokens.
Markup, all-caps text and encoded data need many more, out-of-vocabulary characters fall back to
byte tokens, and spam repeats a few tokens. Typical values differ by language, so each language (or
script, if the language is unknown) gets tolerance bands around its own medians. Entropy also grows
with length, so its narrow band is fitted on texts of similar length within the group.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from doorstep.llm.batches import Kernel, map_texts
from doorstep.llm.repetition import COUNT_COLUMNS, compute_base_counts, fails_base_rules
from doorstep.llm.tables import materialize_for_join
from doorstep.llm.vocabularies import Tokeniser, Vocabulary
from doorstep.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    encode_code_points,
    split_words,
)
from doorstep.sources.scratch import materialize

MEASURES = ("chars_per_token", "byte_fallback_share", "token_entropy", "token_variety")
NO_SCRIPT = "NONE"

# As prose gets longer, its entropy plateaus near that of this many equally likely tokens.
VARIETY_TOKENS = 256
# Length classes bucket word_chars on a log scale, two per doubling. The last starts at 8,192.
LAST_LENGTH_CLASS = 26

_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Tolerances:
    """Allowed deviation of a document's measures from its group's medians."""

    chars_per_token: tuple[float, float] = (0.7, 1.6)  # multipliers of the median
    extra_fallback_share: float = 0.1  # added to the median
    least_entropy: float = 0.9  # multiplier of the length class median
    least_variety: float = (
        0.86  # multiplier of the median; also covers sparse length classes
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Measure ``docs(doc_id, text[, lang])``, then fit and apply bands over the whole dataset.

    Returns one row per input row, so duplicates are each evaluated and each count towards the
    medians. A null or empty text has zero counts and null measures and fails the base rules.
    Texts are never truncated. Empty input produces an empty result.
    """
    metrics = materialize(measure_fertility(docs, vocabularies), "fertility")
    return apply_bands(metrics, fit_bands(metrics, tolerances))


def measure_fertility(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id``, the base counts, ``band_group`` and ``fertility`` for each row.

    ``band_group`` is ``lang``, or the dominant script if ``lang`` is null or absent.
    ``fertility`` holds the :data:`MEASURES` for each vocabulary. They are computed as if words were
    separated by single spaces, so layout is ignored and each distinct word in a slice is tokenised
    only once. ``token_variety`` is the entropy normalised for the text's length.
    """

    def make_kernel() -> Kernel:
        tokenisers = [vocabulary.open() for vocabulary in vocabularies]

        def measure_batch(texts: pa.Array) -> dict:
            words = split_words(texts, WHITE_SPACE)
            columns = compute_base_counts(texts, words) | {
                "script": _detect_dominant_scripts(texts)
            }
            unique_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
            for index, tokeniser in enumerate(tokenisers):
                columns[f"v{index}"] = _compute_measures(
                    words, unique_words, columns["word_chars"], tokeniser
                )
            return columns

        return measure_batch

    measure_fields = ", ".join(f"{name}: double" for name in MEASURES)
    fields = [f"{name} long" for name in COUNT_COLUMNS] + ["script string"]
    fields += [
        f"v{index} struct<{measure_fields}>" for index in range(len(vocabularies))
    ]
    lang = (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    fertility = [
        F.struct(F.lit(vocabulary.name).alias("vocabulary"), f"v{index}.*")
        for index, vocabulary in enumerate(vocabularies)
    ]
    return map_texts(
        docs, make_kernel, ", ".join(fields), ("doc_id", lang), _SLICE_BYTES
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        F.coalesce("lang", "script").alias("band_group"),
        F.array(*fertility).alias("fertility"),
    )


def fit_bands(metrics: DataFrame, tolerances: Tolerances = Tolerances()) -> DataFrame:
    """Fit ``bands`` for each vocabulary and measure, per ``band_group`` and ``length_class``.

    The medians are exact, over all documents that pass the base rules. The measures are rounded
    first, so each task shuffles a small histogram regardless of how many documents a language has.
    """
    valid_docs = metrics.filter(~fails_base_rules())
    valid_docs = valid_docs.select("band_group", _length_class(), F.inline("fertility"))

    def compute_medians(keys: list[str], *names: str) -> DataFrame:
        return valid_docs.groupBy(keys).agg(
            *[F.median(F.round(name, 2)).alias(name) for name in names]
        )

    group_keys = ["band_group", "vocabulary"]
    length_keys = ["band_group", "vocabulary", "length_class"]
    medians = (
        compute_medians(
            group_keys, "chars_per_token", "byte_fallback_share", "token_variety"
        )
        .withColumn(
            "length_class", F.explode(F.sequence(F.lit(0), F.lit(LAST_LENGTH_CLASS)))
        )
        .join(compute_medians(length_keys, "token_entropy"), length_keys, "left")
    )
    chars_per_token, fallback_share, entropy, variety = map(F.col, MEASURES)
    bounds = [
        [chars_per_token * factor for factor in tolerances.chars_per_token],
        [F.lit(0.0), fallback_share + tolerances.extra_fallback_share],
        [entropy * tolerances.least_entropy, F.lit(float("inf"))],
        [variety * tolerances.least_variety, F.lit(float("inf"))],
    ]
    bands = [
        F.struct(low.alias("low"), high.alias("high")).alias(name)
        for name, (low, high) in zip(MEASURES, bounds)
    ]
    by_vocabulary = F.map_from_entries(
        F.collect_list(F.struct("vocabulary", F.struct(*bands)))
    )
    return medians.groupBy("band_group", "length_class").agg(
        by_vocabulary.alias("bands")
    )


def apply_bands(metrics: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``out_of_band`` (the names of the failing measures).

    A measure fails if it is outside its band for any vocabulary. Bounds are inclusive, and any
    value passes where no band could be fitted.
    """

    def flag_out_of_band(name: str) -> Column:
        def is_out_of_band(entry: Column) -> Column:
            band = F.try_element_at("bands", entry["vocabulary"])[name]
            return ~entry[name].between(band["low"], band["high"])

        return F.when(F.exists("fertility", is_out_of_band), name)

    out_of_band = F.array_compact(F.array(*map(flag_out_of_band, MEASURES)))
    with_length_class = metrics.select("*", _length_class())
    return with_length_class.join(
        materialize_for_join(bands, "bands"), ["band_group", "length_class"], "left"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        fails_base_rules().alias("base_failed"),
        (~fails_base_rules() & (F.size(out_of_band) == 0)).alias("kept"),
        out_of_band.alias("out_of_band"),
        "band_group",
        "fertility",
    )


def _length_class() -> Column:
    log_bucket = (2 * F.log2(F.col("word_chars") + 1)).cast("int")
    return F.least(log_bucket, F.lit(LAST_LENGTH_CLASS)).alias("length_class")


def _compute_measures(
    words: TokenizedTexts,
    unique_words: list[str],
    char_counts: np.ndarray,
    tokeniser: Tokeniser,
) -> pa.StructArray:
    num_docs = len(words.counts)
    vocab_size = len(tokeniser.is_fallback)
    word_tokens, lengths = tokeniser.tokens_of(unique_words)
    tokens_per_word = lengths[words.ids]
    tokens = word_tokens[
        ranges(lengths_to_offsets(lengths)[words.ids], tokens_per_word)
    ]
    keys = (
        np.repeat(words.owners().astype(np.int64) * vocab_size, tokens_per_word)
        + tokens
    )
    keys, counts = np.unique(keys, return_counts=True)
    doc_indices, token_ids = np.divmod(keys, vocab_size)

    total_tokens = np.bincount(doc_indices, counts, num_docs)
    probs = counts / total_tokens[doc_indices]
    entropy = np.bincount(doc_indices, -probs * np.log2(probs), num_docs).astype(float)
    values = [
        char_counts / np.maximum(total_tokens, 1),
        np.bincount(doc_indices, counts * tokeniser.is_fallback[token_ids], num_docs)
        / np.maximum(total_tokens, 1),
        entropy,
        entropy / np.log2(np.clip(total_tokens, 2, VARIETY_TOKENS)),
    ]
    return pa.StructArray.from_arrays(
        values, MEASURES, mask=pa.array(total_tokens == 0)
    )


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return the script with the most letters in each text, breaking ties alphabetically."""
    code_points, lengths = encode_code_points(texts)
    letters = [
        cp for cp in np.flatnonzero(np.bincount(code_points)) if chr(cp).isalpha()
    ]
    # A letter's Unicode name starts with its script, as in GREEK SMALL LETTER PI.
    letter_scripts = [unicodedata.name(chr(cp), "UNNAMED").split()[0] for cp in letters]
    scripts, script_ids = np.unique(
        np.array(letter_scripts, dtype=str), return_inverse=True
    )
    script_lookup = np.zeros(code_points.max() + 1, np.int32)
    script_lookup[letters] = script_ids + 1

    num_scripts = len(scripts) + 1
    flat_indices = (
        lengths_to_parent_indices(lengths) * num_scripts + script_lookup[code_points]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_scripts).reshape(
        -1, num_scripts
    )
    counts[:, 0] = 0
    return pa.array([NO_SCRIPT, *scripts.tolist()]).take(counts.argmax(axis=1))
