"""Pipeline that turns raw documents into shuffled training shards.

Each stage's output is materialized as Parquet in shared storage and read by the next, so losing an
executor recomputes at most part of one stage. All stages but the last preserve the input columns.
Every stage processes the full text, passes extra columns through regardless of their names, and
returns empty output for empty input. Duplicates and benchmark-contaminated documents are dropped
by ``doc_id``, so rows with a null ``doc_id`` are retained.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm import mixing
from doorstep.llm.decontamination import find_contamination
from doorstep.llm.jaccard import drop_near_duplicates
from doorstep.llm.language import filter_identified_documents, fit_profiles
from doorstep.llm.sharding import shuffle_into_shards, write_shards
from doorstep.llm.tables import read_table, exclude_documents
from doorstep.session import build_session
from doorstep.sources.scratch import materialize

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's languages or are ambiguous between two.

    Texts without letters, including null and empty ones, are dropped. Rows with a null ``lang`` are
    not used to fit profiles but are still classified. Duplicate rows are kept or dropped together.
    If no language profile can be fitted, all rows are kept.
    """
    profiles = fit_profiles(docs)
    if not profiles.ranked_ngrams:
        log.warning("no document has both letters and a language, so none is rejected")
        return docs
    return filter_identified_documents(docs, profiles)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null, empty and blank texts never match other documents and are kept. Identical rows are reduced
    to one.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with 5% or more of their words in benchmark passages.

    All other rows are unchanged, including null and empty texts. Duplicate rows are kept or dropped
    together.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source weights.

    Texts without words are never sampled. Null is treated as a separate source. Duplicate rows each
    count towards their source and are sampled together.
    """
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes)
    )
    return mixing.sample_documents(docs, mixing.build_fair_schedule(sizes, targets))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows and add ``shard`` and ``slot``, replacing any columns with those names.

    Null and empty texts are sharded like any other, and duplicate rows are assigned independently.
    """
    return shuffle_into_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all :data:`STAGES` on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder for each shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
