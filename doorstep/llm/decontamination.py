"""Detect benchmark contamination in training documents using an FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes their words. It runs a
backward search for every benchmark n-gram, locates the matches and merges them into spans.
Document text is never shuffled; only each document's counts, item ids and spans are.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from doorstep.llm.batches import map_texts, sanitized_text
from doorstep.llm.columns import let
from doorstep.llm.fm_index import FMIndex
from doorstep.llm.tables import materialize_for_join, materialize_with_size
from doorstep.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    encode_utf8,
    split_words,
    count_ngrams,
)
from doorstep.operators.joins import union_all
from doorstep.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 4 * 2**20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find n-gram overlap between ``docs(doc_id, text)`` and ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    n-gram has ``window`` words; a shorter item forms a single n-gram. A document word inside a
    matching n-gram counts as a hit. The result has one row per distinct id and text, with
    ``doc_id``, ``n_words``, ``n_hit``, the matching ``item_ids`` (as sorted strings),
    ``contaminated`` (at least 5% of the words are hits), ``spans`` and ``text_hash``. A span is a
    maximal run of hits, given as zero-based, end-exclusive word and code point offsets.

    Null and empty texts have no words and never match. Long texts are indexed without truncation.
    Duplicate rows and items count once. An item with a null id can match, but is omitted from
    ``item_ids``. An empty benchmark flags no documents. A large one is sent to the tasks in blocks
    of about ``block_bytes``, with one pass over the documents per block.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text()
    ).distinct()
    items, size_bytes = materialize_with_size(items, "benchmark")
    num_blocks = max(1, math.ceil(size_bytes / block_bytes))

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        matches = map_texts(
            docs,
            lambda: _BenchmarkNgrams(block, window).search_shard,
            f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}",
            carry=("doc_id", F.xxhash64("text").alias("text_hash")),
            slice_bytes=shard_bytes,
        )
        return materialize(matches, "occurrences")

    by_doc = union_all(map(search_block, range(num_blocks))).groupBy(
        "doc_id", "text_hash", "n_words"
    )
    merged = by_doc.agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        _merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
    )
    hit_count = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s.end_word - s.first_word
    )
    meets_threshold = 100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words")
    return merged.withColumn("n_hit", hit_count).select(
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        ((F.col("n_hit") > 0) & meets_threshold).alias("contaminated"),
        "spans",
        "text_hash",
    )


def remove_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from the texts in ``docs``.

    All rows and other columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    doc_spans = contamination.filter(F.col("n_hit") > 0).select(
        "doc_id", "text_hash", "spans"
    )
    doc_spans = materialize_for_join(doc_spans, "spans")
    text, spans = docs["text"], doc_spans["spans"]
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long")),
        lambda start, end: F.substring(
            text, (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    clean_text = F.coalesce(F.array_join(clean_segments, ""), text).alias("text")
    join_condition = docs["doc_id"].eqNullSafe(doc_spans["doc_id"]) & (
        F.xxhash64(text) == doc_spans["text_hash"]
    )
    columns = [
        clean_text if name == "text" else docs[f"`{name}`"] for name in docs.columns
    ]
    return docs.join(doc_spans, join_condition, "left").select(columns)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, the union has a gap wherever a start is greater
    than the preceding end.
    """
    starts = F.sort_array(F.transform(spans, lambda s: F.array(s.first_word, s.start)))
    ends = F.sort_array(F.transform(spans, lambda s: F.array(s.end_word, s.end)))

    def merge_intervals(bounds: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(bounds[0], i)[0] > F.get(bounds[1], i - 1)[0], F.lit(True)
            )

        return F.zip_with(
            F.filter(bounds[0], lambda _, i: has_gap_before(i)),
            F.filter(bounds[1], lambda _, i: has_gap_before(i + 1)),
            lambda start, end: F.struct(start[0], end[0], start[1], end[1]),
        )

    return let(F.array(starts, ends), merge_intervals).cast(_SPANS_TYPE)


class _BenchmarkNgrams:
    """The word n-grams of one block of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        self._words = _tokenize(items["text"].combine_chunks())
        word_counts = self._words.counts
        ngram_counts = count_ngrams(word_counts, window)
        self._items = lengths_to_parent_indices(ngram_counts)
        self._lengths = np.minimum(word_counts, window)[self._items]
        self._ends = (
            ranges(lengths_to_offsets(word_counts)[:-1], ngram_counts) + self._lengths
        )

    def search_shard(self, texts: pa.Array) -> dict:
        words = _tokenize(texts)
        text_starts = lengths_to_offsets(words.counts + 1)
        sequence = np.full(text_starts[-1], _END_OF_TEXT, np.int32)
        sequence[ranges(text_starts[:-1], words.counts)] = words.ids + _FIRST_WORD
        index = FMIndex(sequence)

        word_to_symbol = pc.add(
            pc.index_in(self._words.vocabulary, words.vocabulary), _FIRST_WORD
        )
        symbols = word_to_symbol.fill_null(-1).to_numpy()[self._words.ids]
        first_row, row_count = index.search(symbols, self._ends, self._lengths)

        # Identical n-grams share an index row range, so deduplicate to locate each only once.
        has_match = row_count > 0
        matches = np.stack([first_row, row_count, self._lengths], axis=1)[has_match]
        phrases, ngram_to_phrase = np.unique(matches, axis=0, return_inverse=True)
        first_row, row_count, lengths = phrases.T
        positions = index.locate(ranges(first_row, row_count))
        phrase_ids = lengths_to_parent_indices(row_count)
        doc_indices = np.searchsorted(text_starts, positions, "right") - 1

        doc_phrases = pa.table(
            {"owner": doc_indices, "phrase": phrase_ids.astype(np.int64)}
        )
        item_ids = self._item_ids.take(self._items[has_match])
        phrase_items = pa.table(
            {"phrase": ngram_to_phrase.ravel(), "item": item_ids}
        ).drop_null()
        doc_items = _drop_duplicates(doc_phrases).join(
            _drop_duplicates(phrase_items), "phrase", join_type="inner"
        )
        doc_items = _drop_duplicates(doc_items.drop_columns("phrase")).sort_by("owner")
        return {
            "n_words": words.counts,
            "item_ids": to_list_array(
                doc_items["item"].combine_chunks(),
                doc_items["owner"].to_numpy(),
                len(texts),
            ),
            "spans": _build_spans(
                texts, words, text_starts, positions, positions + lengths[phrase_ids]
            ),
        }


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _build_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    text_starts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.ListArray:
    """Merge matches in the indexed sequence into spans with document-relative offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = np.searchsorted(text_starts, starts, "right") - 1

    data, byte_starts = encode_utf8(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_offsets = to_code_point_offsets(byte_starts[doc_indices])
    fields = [
        starts - text_starts[doc_indices],
        ends - text_starts[doc_indices],
        to_code_point_offsets(words.byte_ranges[starts - doc_indices, 0]) - doc_offsets,
        to_code_point_offsets(words.byte_ranges[ends - doc_indices - 1, 1])
        - doc_offsets,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), doc_indices, len(texts)
    )
