"""Run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import mixing, secret_scan, sharding, url_rules, warc
from doorstep.llm.columns import assign_fold
from doorstep.llm.decontamination import find_contamination
from doorstep.llm.fertility import evaluate_quality
from doorstep.llm.jaccard import find_similarity_components
from doorstep.llm.language import identify_language, fit_profiles
from doorstep.llm.tables import materialize_for_join, read_table
from doorstep.llm.toxicity import score_toxicity, train_toxicity
from doorstep.llm.url_rules import ALLOW, BLOCK, site_rule
from doorstep.llm.vocabularies import read_vocabularies
from doorstep.operators.joins import join_null_safe
from doorstep.sources.scratch import scratch_folder

SITE_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word and repetition counts, tokeniser fertility and a quality verdict per document."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), read_vocabularies()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout's labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 4) == 2
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted", "n_windows"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "n_random",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching site rule, or else by non-content patterns."""
    rules = url_rules.create_rule_table(
        spark, [*SITE_RULES, *url_rules.NON_CONTENT_RULES]
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern_rule"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, using the corpus size as the mix budget."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes)
    )
    sample_counts = mixing.count_document_samples(
        mixing.build_fair_schedule(sizes, targets)
    )
    with_targets = join_null_safe(
        sizes, materialize_for_join(targets, "targets"), ["source"], "inner"
    )
    return (
        join_null_safe(
            with_targets, sample_counts, ["doc_id", "source", "size"], "left"
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .withColumn("taken", F.col("size") * F.coalesce("times", F.lit(0)))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards and read back each document's shard and slot."""
    shuffled = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"))
    written_shards = sharding.write_shards(
        shuffled, f"{scratch_folder(spark, 'shards')}/shards"
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return written_shards.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + sharding.RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and summarise the items hit."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_similarity_components(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 5) == 0
    return identify_language(docs, fit_profiles(docs.filter(~is_holdout))).select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "margin"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back a summary of each page's record."""
    pages = read_table(spark, data_dir, "pages")
    path = f"{scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.summarise_records(warc.read_chunks(spark, path)).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
        "intact",
    )
