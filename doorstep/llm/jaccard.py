"""Exact n-gram Jaccard self-join with grouped prefixes (Bouros, Ge and Mamoulis, PVLDB 2012).

Under a global shingle ordering, two similar sets must share a shingle among their first few, their
*prefixes*. Sets with the same size and prefix pass the same filters, so they form one *group*.
Filters run on group pairs, and only the remaining candidates are expanded to members and verified.

Thousands of near duplicates of one text still produce millions of matching pairs. When only
connected components are needed, the join runs in two passes. The first compares each group with
the most typical set (the *anchor*) for each of its prefix shingles, and assigns each set to the
*cluster* of its best matching anchor. The second joins all pairs across clusters. This skips
intra-cluster pairs without losing any other link.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.shingles import CHUNK_BYTES, build_shingle_sets
from doorstep.llm.tables import materialize_for_join, salted_join, exclude_documents
from doorstep.operators.components import connected_components
from doorstep.operators.joins import join_skewed_lookup
from doorstep.session import session_settings
from doorstep.sources.parquet import read_parquet
from doorstep.sources.scratch import materialize, scratch_folder, scratch_scope

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Every step materializes its output, so its shuffle files can be cleaned up afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SimilarityGraph(NamedTuple):
    """Similarity join result, in which rows with identical shingle sets share a representative."""

    pairs: DataFrame  # (doc_id, other_id, similarity) of representatives, the smaller id first
    membership: (
        DataFrame  # (doc_id, n_shingles, representative, n_links) of every document
    )


def find_similarity_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per distinct row of ``docs(doc_id, text)``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its
    distinct sequences of ``width`` words, or a single shingle of all its words if it has fewer.
    Two rows are linked if their Jaccard similarity is at least ``percent`` percent (inclusive),
    and ``component_id`` is the smallest id in the connected component.

    A null, empty or blank text has no shingles and is its own component. Long texts are not
    truncated. Duplicate rows count as one document. A row with a null id can link other rows, but
    never supplies the component id. Empty input gives an empty result.
    """
    output_dir = scratch_folder(docs.sparkSession, "components")
    with _prefix_index(docs, width, percent, chunk_bytes) as (
        shingle_sets,
        members,
        postings,
    ):
        clustered = materialize(
            _assign_anchor_clusters(members, postings, percent), "clusters"
        )
        edges = materialize(
            _find_cluster_edges(members, postings, clustered, percent), "bridges"
        )
        components = _assign_component_ids(
            shingle_sets, clustered, connected_components(edges)
        )
        return _materialize(components, f"{output_dir}/rows")


def build_similarity_graph(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    chunk_bytes: int = CHUNK_BYTES,
) -> SimilarityGraph:
    """Build the full graph behind :func:`find_similarity_components`, to review or rank merges.

    Rows with identical sets are represented by their smallest id, so exact duplicates add no
    pairs. ``n_links`` counts the other documents linked to a document, including exact duplicates.
    Cost grows with the number of pairs, which is quadratic within a group of near duplicates.

    A null, empty or blank text represents itself and has no links. Long texts are not truncated.
    The threshold is inclusive. Duplicate rows count as one document. A set whose rows all lack an
    id is represented by null, which sorts first in a pair. Empty input gives empty results.
    """
    output_dir = scratch_folder(docs.sparkSession, "links")
    with _prefix_index(docs, width, percent, chunk_bytes) as (
        shingle_sets,
        members,
        postings,
    ):
        nodes = members.select(
            "member", F.struct("member", "first_doc", "copies").alias("one")
        )
        edges = join_skewed_lookup(
            _find_similar_pairs(members, postings, percent), nodes, ["member"], "inner"
        )
        edges = join_skewed_lookup(
            edges, nodes.toDF("other", "two"), ["other"], "inner"
        )
        edges = materialize(edges.select("one", "two", "similarity"), "linked")
        ids = F.sort_array(F.array("one.first_doc", "two.first_doc"))
        pairs = edges.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )
        return SimilarityGraph(
            _materialize(pairs, f"{output_dir}/pairs"),
            _materialize(
                _count_links(shingle_sets, members, edges), f"{output_dir}/membership"
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep rows whose id is null or is a component id from :func:`find_similarity_components`.

    Rows with the same id and text are deduplicated, using their other values as the tiebreaker.
    """
    should_keep = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    keep_flags = (
        find_similarity_components(docs, width, percent)
        .groupBy("doc_id")
        .agg(should_keep)
    )
    retained_docs = exclude_documents(docs, keep_flags.filter(~F.col("stays")))
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return retained_docs
    grouped = retained_docs.select(F.struct("*").alias("row")).groupBy(
        "row.doc_id", F.md5("row.text")
    )
    return grouped.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")


@contextmanager
def _prefix_index(
    docs: DataFrame, width: int, percent: int, chunk_bytes: int
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield the shingle sets, distinct sets and postings. Scratch tables are deleted on exit."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF), scratch_scope():
        shingle_sets = materialize(
            build_shingle_sets(docs, width, percent, chunk_bytes), "shingle-sets"
        )
        members = materialize(_deduplicate_sets(shingle_sets, percent), "distinct-sets")
        yield shingle_sets, members, materialize(
            _build_postings(_aggregate_groups(members), percent), "postings"
        )


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def _meets_threshold(
    overlap: Column, size: str, other_size: str, percent: int
) -> Column:
    """Check that the overlap is at least ``percent`` of the union, in exact integer arithmetic."""
    return (100 + percent) * overlap >= percent * (F.col(size) + F.col(other_size))


def _min_overlap(percent: int) -> Column:
    return F.expr(f"({percent} * size + 99) div 100")


def _deduplicate_sets(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one ``member`` per distinct set that could have a link.

    Exact duplicates are combined before the shuffle. ``prefix`` excludes shingles unique to one
    document: they sort first and cannot match, and dropping them lets near duplicates share groups.
    """
    prefix = F.slice(
        "shared", 1, (F.size("shared") - _min_overlap(percent) + 1).cast("int")
    )
    return (
        shingle_sets.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            *[F.first(name).alias(name) for name in ("size", "shared", "typicality")],
            F.min("doc_id").alias("first_doc"),
            F.count("*").alias("copies"),
        )
        .withColumns({"member": F.monotonically_increasing_id(), "prefix": prefix})
        .withColumn("group", F.unhex(F.md5(F.to_json(F.struct("size", "prefix")))))
    )


def _aggregate_groups(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(
        F.first("size").alias("size"),
        F.first("prefix").alias("prefix"),
        F.max(F.struct("typicality", "copies", "member")).alias("leader"),
    )


def _build_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    ``rest`` counts the remaining shingles, including this one. It is an upper bound on the overlap
    with any set for which this is the first shared shingle.
    """
    shifted_prefix = F.array_prepend("prefix", F.lit(None).cast("long"))
    entries = F.arrays_zip(
        F.col("prefix").alias("shingle"), shifted_prefix.alias("previous")
    )
    return groups.select(
        "group",
        "size",
        "leader",
        (F.size("prefix") + _min_overlap(percent) - 1).alias("shared_size"),
        F.posexplode(F.slice(entries, 1, F.size("prefix"))).alias("place", "step"),
    ).select(
        "group",
        "size",
        "leader",
        "step.*",
        (F.col("shared_size") - F.col("place")).alias("rest"),
    )


def _assign_anchor_clusters(
    members: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Set each member's ``cluster`` to its most typical linked anchor, falling back to itself."""
    anchors = postings.groupBy("shingle").agg(
        F.max(F.struct("leader", "size", "rest")).alias("anchor")
    )
    group_pairs = (
        salted_join(postings.drop("leader"), anchors, "shingle", spread_by="group")
        .filter(
            _meets_threshold(
                F.least("rest", "anchor.rest"), "size", "anchor.size", percent
            )
        )
        .select("group", "anchor.leader")
        .distinct()
    )
    member_keys = members.select("member", "group", "digest", "first_doc")
    pairs = join_skewed_lookup(member_keys, group_pairs, ["group"], "inner").select(
        "member", "leader", F.col("leader.member").alias("other")
    )
    best_anchors = (
        _verified(pairs.filter(F.col("member") != F.col("other")), members, percent)
        .groupBy("member")
        .agg(F.max("leader")["member"].alias("cluster"))
    )
    cluster = F.coalesce("cluster", "member")
    return member_keys.join(best_anchors, "member", "left").withColumn(
        "cluster", cluster
    )


def _find_cluster_edges(
    members: DataFrame, postings: DataFrame, clustered: DataFrame, percent: int
) -> DataFrame:
    """Return every cluster pair ``(a, b)`` connected by at least one link."""
    pairs = _expand_part_pairs(
        _find_candidate_part_pairs(postings, clustered, percent), clustered
    ).select(
        "member",
        "other",
        F.col("part.cluster").alias("a"),
        F.col("other_part.cluster").alias("b"),
    )
    return _verified(pairs, members, percent).select("a", "b").distinct()


def _find_similar_pairs(
    members: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return each link ``(member, other, similarity)`` once, treating each group as a cluster."""
    grouped = members.select("member", "group", F.col("group").alias("cluster"))
    multi_member_parts = (
        _assign_parts(grouped).groupBy("part").count().filter(F.col("count") > 1)
    )
    group_pairs = _find_candidate_part_pairs(postings, grouped, percent).union(
        multi_member_parts.select("part", "part")
    )
    is_canonical_pair = (F.col("part") != F.col("other_part")) | (
        F.col("member") < F.col("other")
    )
    pairs = (
        _expand_part_pairs(group_pairs, grouped)
        .filter(is_canonical_pair)
        .select("member", "other")
    )
    return _verified(pairs, members, percent)


def _assign_parts(clustered: DataFrame) -> DataFrame:
    return clustered.select("member", F.struct("group", "cluster").alias("part"))


def _expand_part_pairs(part_pairs: DataFrame, clustered: DataFrame) -> DataFrame:
    """Expand each ``(part, other_part)`` pair into all of its ``(member, other)`` pairs."""
    parts = _assign_parts(clustered)
    part_pairs = materialize(part_pairs, "group-pairs")
    left_expanded = salted_join(parts, part_pairs, "part", spread_by="member")
    return join_skewed_lookup(
        left_expanded, parts.toDF("other", "other_part"), ["other_part"], "inner"
    )


def _find_candidate_part_pairs(
    postings: DataFrame, clustered: DataFrame, percent: int
) -> DataFrame:
    """Return the cross-cluster pairs of parts that pass the filters.

    A *part* is the subset of a group within one cluster. For each shingle, parts outside its
    largest cluster probe all others. Pairs that also share the previous shingle are skipped,
    because they have already been compared there.
    """
    clusters = clustered.select("group", "cluster").distinct()
    part_postings = materialize(
        join_skewed_lookup(clusters, postings.drop("leader"), ["group"], "inner"),
        "parts",
    )
    shingle_stats = (
        part_postings.groupBy("shingle", "cluster")
        .agg(F.count("*").alias("parts"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("parts", "cluster"))["cluster"].alias("largest"),
            F.min("size").alias("least_size"),
            F.count("*").alias("clusters"),
        )
        .filter(F.col("clusters") > 1)
    )
    candidates = materialize(
        join_skewed_lookup(part_postings, shingle_stats, ["shingle"], "inner")
        .filter(_meets_threshold(F.col("rest"), "size", "least_size", percent))
        .select(
            "shingle",
            F.struct("group", "cluster").alias("part"),
            "size",
            "rest",
            "previous",
            (F.col("cluster") != F.col("largest")).alias("probes"),
        ),
        "contested",
    )
    probes = candidates.filter("probes").select("shingle", F.struct("*").alias("probe"))
    is_canonical_pair = ~F.col("probes") | (
        F.col("part.cluster") < F.col("probe.part.cluster")
    )
    already_compared = F.coalesce(
        F.col("previous") == F.col("probe.previous"), F.lit(False)
    )
    return (
        salted_join(candidates, probes, "shingle", spread_by="part")
        .filter(is_canonical_pair & ~already_compared)
        .filter(
            _meets_threshold(
                F.least("rest", "probe.rest"), "size", "probe.size", percent
            )
        )
        .select(
            F.least("part", "probe.part").alias("part"),
            F.greatest("part", "probe.part").alias("other_part"),
        )
        .distinct()
    )


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Keep the ``pairs(member, other, ...)`` that meet the threshold and add ``similarity``.

    A set may appear in many pairs.
    """
    pairs = materialize(pairs, "pairs")
    paired_members = pairs.select(
        F.explode(F.array("member", "other")).alias("member")
    ).distinct()
    member_sets = members.select("member", "size", "shared")
    member_sets = member_sets.join(
        materialize_for_join(paired_members, "paired"), "member", "left_semi"
    )
    other_sets = member_sets.toDF("other", "other_size", "other_shared")
    with_other_sets = salted_join(pairs, other_sets, "other", spread_by="member")
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
    return (
        join_skewed_lookup(with_other_sets, member_sets, ["member"], "inner")
        .filter(_meets_threshold(overlap, "size", "other_size", percent))
        .select(*pairs.columns, similarity.alias("similarity"))
    )


def _assign_component_ids(
    shingle_sets: DataFrame, clustered: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document a component id, given the ``(node, component)`` of linked clusters."""
    clusters = (
        clustered.groupBy("cluster")
        .agg(F.min("first_doc").alias("first_doc"))
        .join(components.toDF("cluster", "component"), "cluster", "left")
        .withColumn("component", F.coalesce("component", "cluster"))
    )
    component_ids = clusters.groupBy("component").agg(
        F.min("first_doc").alias("component_id")
    )
    by_cluster = join_skewed_lookup(clusters, component_ids, ["component"]).select(
        "cluster", "component_id"
    )
    by_digest = join_skewed_lookup(clustered, by_cluster, ["cluster"]).select(
        "digest", "component_id"
    )
    return _join_to_documents(shingle_sets, by_digest, component_id=F.col("doc_id"))


def _count_links(
    shingle_sets: DataFrame, members: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each document's representative and link count from ``edges(one, two)``."""
    both_directions = F.array(
        F.struct("one.member", "two.copies"), F.struct("two.member", "one.copies")
    )
    link_counts = (
        edges.select(F.inline(both_directions))
        .groupBy("member")
        .agg(F.sum("copies").alias("near"))
    )
    by_digest = members.join(link_counts, "member", "left").select(
        "digest",
        F.col("first_doc").alias("representative"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
    )
    return _join_to_documents(
        shingle_sets, by_digest, representative=F.col("doc_id"), n_links=F.lit(0)
    )


def _join_to_documents(
    shingle_sets: DataFrame, by_digest: DataFrame, **defaults: Column
) -> DataFrame:
    """Join per-set columns to documents, using ``defaults`` for those that cannot have a link."""
    size = F.col("size").alias("n_shingles")
    singletons = shingle_sets.filter(F.isnull("digest")).select(
        "doc_id", size, *defaults.values()
    )
    linkable = join_skewed_lookup(
        shingle_sets.filter(F.isnotnull("digest")), by_digest, ["digest"]
    )
    return linkable.select("doc_id", size, *defaults).union(singletons)
