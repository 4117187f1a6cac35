"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
its source's cumulative word count up to and including that document, divided by the source's
target. Ordering by finish time consumes each source in proportion to its target, so every segment
of the mix has the right proportions and the mix can simply be truncated at the budget.

Only ids and sizes are shuffled. No source, however large, is sorted in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.numbers import total
from doorstep.llm.columns import word_count
from doorstep.llm.tables import materialize_for_join
from doorstep.operators.joins import join_null_safe
from doorstep.operators.numbering import add_row_numbers
from doorstep.sources.scratch import materialize, materialize_with_count

WEIGHT_CYCLE = (5, 2, 1)
MAX_PASSES = 3
SEED = 42

_MIN_RANGES = 1024
_ROWS_PER_RANGE = 200_000


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized ``(doc_id, source, size, rows)`` table, with sizes in words.

    A null text has size 0. Rows with the same id, source and size are one document that occurs
    ``rows`` times; every occurrence is counted, and they are sampled or skipped together.
    """
    sizes = docs.select(_document_size_columns())
    return materialize(
        sizes.groupBy(sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )


def assign_round_robin_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = sizes.select(F.isnull("source").alias("unnamed"), "source").distinct()
    numbered = add_row_numbers(
        *materialize_with_count(sources, "sources"), ["unnamed", "source"], "place"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return ``(source, source_size, target)`` in words, backed by a materialized table.

    ``budget`` defaults to the corpus size and is allocated by ``weights(source, weight)``. Each
    target is capped at ``max_passes`` times its source's size, and the excess is redistributed
    while uncapped sources remain. Null is treated as a regular source. A source without a positive
    weight gets a target of 0, and multiple weights for one source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum(_words()).alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left"), "source-sizes"
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_passes
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(cap, weight * words_per_weight).alias("target")
    return sources.select("source", "source_size", target)


def build_fair_schedule(
    sizes: DataFrame, targets: DataFrame, max_passes: int = MAX_PASSES, seed: int = SEED
) -> DataFrame:
    """Return one row of ``sizes`` for each time it is sampled, with ``pass`` and ``served``.

    ``served`` is the mix's cumulative word count, including the document, and defines the order.
    It never exceeds the sum of the targets. Documents are not split, so a source may fall short of
    its target by less than one document. Documents without words are never sampled. Finish time
    ties are broken by source. The result depends only on the rows and the seed, and is empty for
    empty input.
    """
    budget, corpus_size = targets.agg(
        F.round(total("target")), total("source_size")
    ).first()
    num_ranges = max(
        _MIN_RANGES, math.ceil(max_passes * sizes.count() / _ROWS_PER_RANGE)
    )
    positive_targets = materialize_for_join(
        targets.filter(F.col("target") > 0), "targets"
    )

    last_pass = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_passes - 1)
    )
    queued = (
        join_null_safe(
            sizes.filter(F.col("size") > 0), positive_targets, ["source"], "inner"
        )
        .withColumn("pass", F.explode(F.sequence(F.lit(0), last_pass.cast("int"))))
        .withColumn("lot", F.xxhash64(F.lit(seed), "pass", "doc_id", "size"))
    )
    # Hash-bucket each queue into a number of ranges proportional to its share of the corpus.
    num_queue_ranges = F.ceil(F.col("source_size") / max(corpus_size, 1) * num_ranges)
    bucketed = queued.withColumn("range", F.pmod("lot", num_queue_ranges))
    with_running_totals = _add_cumulative_words(
        bucketed, ["source", "pass"], ["lot", "doc_id", "size"], num_ranges
    )
    finish_time = (F.col("pass") * F.col("source_size") + F.col("served")) / F.col(
        "target"
    )
    with_finish_times = materialize(
        with_running_totals.select(*sizes.columns, "pass", finish_time.alias("finish")),
        "queues",
    )

    # Global range sort. A source's words are evenly distributed over its virtual time, so range
    # bounds need no sampling: a log scale keeps ranges few and small, however long a queue runs.
    bucketed = with_finish_times.withColumn(
        "range", F.floor(F.log1p("finish") * num_ranges)
    )
    schedule = _add_cumulative_words(bucketed, [], ["finish", "source"], num_ranges)
    return schedule.filter(F.col("served") <= budget)


def count_document_samples(schedule: DataFrame) -> DataFrame:
    """Return ``(doc_id, source, size, times)`` for each document in the mix."""
    return schedule.groupBy("doc_id", "source", "size").agg(F.count("*").alias("times"))


def sample_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each row of ``docs``, with all columns, once per occurrence in the schedule."""
    sample_counts = materialize_for_join(count_document_samples(schedule), "taken")
    keyed_docs = docs.select(F.struct("*").alias("row"), *_document_size_columns())
    sampled = join_null_safe(
        keyed_docs, sample_counts, ["doc_id", "source", "size"], "inner"
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )


def _document_size_columns() -> list[Column]:
    return [
        F.col("doc_id"),
        F.col("source").cast("string"),
        word_count("text").alias("size"),
    ]


def _words() -> Column:
    return F.col("size") * F.col("rows")


def _add_cumulative_words(
    df: DataFrame, queue_keys: Sequence[str], order_cols: Sequence[str], num_ranges: int
) -> DataFrame:
    """Add ``served``, the running word count per queue, ordered by ``range`` then ``order_cols``.

    Each range is sorted independently and offset by the totals of the preceding ranges. Totals are
    summed in blocks, so no task reads more than about ``sqrt(num_ranges)`` of them.
    """
    range_keys = [*queue_keys, "range"]
    block_keys = [*queue_keys, "block"]

    def sum_preceding_words(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("words").over(window), F.lit(0))

    range_totals = df.groupBy(range_keys).agg(F.sum(_words()).alias("words"))
    range_totals = range_totals.withColumn(
        "block", F.floor(F.col("range") / math.isqrt(num_ranges))
    )
    block_totals = range_totals.groupBy(block_keys).agg(F.sum("words").alias("words"))
    block_offsets = block_totals.select(
        *block_keys, sum_preceding_words(queue_keys, "block").alias("start")
    )
    local_offsets = range_totals.withColumn(
        "offset", sum_preceding_words(block_keys, "range")
    )
    range_offsets = join_null_safe(
        local_offsets, block_offsets, block_keys, "inner"
    ).select(*range_keys, (F.col("start") + F.col("offset")).alias("shift"))
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = join_null_safe(
        df, materialize_for_join(range_offsets, "shifts"), range_keys, "inner"
    )
    cumulative_words = F.col("shift") + F.sum(_words()).over(running_window)
    return with_offsets.withColumn("served", cumulative_words).drop("range", "shift")
