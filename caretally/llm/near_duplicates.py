"""Near-duplicate clustering using Order MinHash buckets and banded alignment.

Texts that share a sketch share a bucket. Any two similar texts in a bucket end up in the same
cluster (the ``class`` column), regardless of bucket size and without enumerating all pairs:

1. Exact duplicates are merged into one node.
2. Each node is aligned with the most central node of each of its buckets. This links most of a
   large duplicate cluster in linear time. Each resulting star graph is already a cluster, so
   connected components only runs on the centres of overlapping stars.
3. Only buckets that still span several clusters are revisited, and only for cross-cluster pairs.
   Large buckets are first regrouped by their texts' rarest shingles, at least one of which similar
   texts must share (prefix filtering; Xiao et al., 2008). This prunes texts that only share a
   common passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from caretally.cluster import write_scratch_table, repartition_if_small
from caretally.llm.bloom import split_by_id
from caretally.llm.corpus import nest_documents, id_and_text, text_digest
from caretally.llm.order_minhash import OrderMinHash, label_occurrences
from caretally.llm.tasks import Columns, to_list_array, map_slices, to_python_strings
from caretally.llm.text import sizes_to_offsets
from caretally.operators.components import connected_components
from caretally.operators.dedup import deduplicate
from caretally.operators.joins import LookupTable, salted_join

# Buckets above this size are regrouped by rare shingles. This affects cost but loses no matches.
_LARGE_BUCKET_THRESHOLD = 16
_PARITY_LONGS = 16
# Bitmaps within a group are compared in tiles of about this many nodes per side.
_TILE_NODES = 4096


def find_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept`` for every row.

    A cluster contains all rows transitively connected by text similarity. Case, punctuation and
    whitespace are ignored, and null text is treated as empty. ``class_id`` is the smallest id in
    the cluster, with nulls last. Exactly one row per cluster is ``kept``: a row with that id, even
    if the id is duplicated.
    """
    rows, clusters = _cluster_documents(documents, method)
    clustered = LookupTable(clusters, ["digest"], row_count="copies", stored=True).join(
        rows
    )
    is_singleton = isnull("winner")
    return clustered.select(
        "doc_id",
        when(is_singleton, col("doc_id"))
        .otherwise(col("winner.doc_id"))
        .alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (is_singleton | (col("row") == col("winner.row"))).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps. Unique rows are not shuffled."""
    rows, clusters = _cluster_documents(documents, method)
    cluster_lookup = LookupTable(clusters, ["digest"], row_count="copies", stored=True)
    duplicate_ids = write_scratch_table(
        cluster_lookup.join(rows, "left_semi").select("doc_id")
    )
    candidates, unique = split_by_id(documents, duplicate_ids)
    clustered = cluster_lookup.join(
        nest_documents(candidates).withColumn("digest", text_digest("document.text"))
    )
    same_id = equal_null("document.doc_id", "winner.doc_id")
    should_keep = isnull("winner") | (same_id & (col("digest") == col("winner.digest")))
    deduplicated = deduplicate(
        clustered.filter(should_keep), ["digest"], [col("document.text")]
    )
    return unique.union(deduplicated.select("document.*"))


def _cluster_documents(
    documents: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return row digests, and the canonical row and size for each digest in a multi-row cluster."""
    hashed_docs = documents.select(*id_and_text()).withColumn(
        "digest", text_digest("text")
    )
    schema = "doc_id long, digest binary, buckets array<long>"
    sketches = map_slices(
        hashed_docs, partial(_compute_sketches, method=method), schema
    )
    rows = write_scratch_table(
        sketches.withColumn("row", monotonically_increasing_id())
    )

    nodes = _build_candidate_nodes(rows)
    node_texts = _fetch_node_texts(hashed_docs, nodes.filter(isnotnull("buckets")))
    star_pairs = _stars(nodes.select("node", "centrality", inline("buckets")))
    nodes = _assign_star_clusters(nodes, _verify_pairs(star_pairs, node_texts, method))

    members = nodes.select("node", "class", inline("buckets"))
    cross_cluster_edges = _verify_pairs(
        _find_remaining_pairs(members, node_texts, method), node_texts, method
    )
    clustered = _merge_clusters(
        nodes.select("digest", "copies", "first", "class"),
        cross_cluster_edges.select("left_class", "right_class"),
    )
    canonical = clustered.groupBy("class").agg(
        F.min("first").alias("winner"),
        F.sum("copies").alias("class_size"),
        count("*").alias("nodes"),
    )
    canonical = _build_lookup(canonical.filter(col("class_size") > 1), "class", "nodes")
    duplicates = canonical.join(clustered.drop("first"), "inner").drop("class", "nodes")
    return rows.drop("buckets"), write_scratch_table(duplicates)


def _compute_sketches(batch: pa.RecordBatch, method: OrderMinHash) -> Columns:
    sketches = [
        method.sketch(shingles)
        for shingles in method.shingles(to_python_strings(batch["text"]))
    ]
    offsets = np.arange(len(batch) + 1) * method.sketches
    return (
        batch["doc_id"],
        batch["digest"],
        to_list_array(np.hstack(sketches).view(np.int64), offsets),
    )


def _build_candidate_nodes(rows: DataFrame) -> DataFrame:
    """Return ``node, digest, copies, first, buckets, centrality`` for candidate duplicates.

    ``buckets`` lists the buckets shared with another text and their sizes, or is null if there are
    none. Texts with no shared bucket and no exact duplicate are filtered out.
    """
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "row")
    texts = rows.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        any_value("buckets").alias("buckets"),
    )
    texts = write_scratch_table(texts.withColumn("node", col("first.row")))

    members = texts.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    members = _build_lookup(bucket_sizes, "bucket", "size").join(members, "inner")
    # Centrality counts sketch matches, since the text others were copied from has the most.
    shared_buckets = members.groupBy("node").agg(
        collect_list(struct("bucket", "size")).alias("buckets"),
        F.sum("size").alias("centrality"),
    )
    nodes = texts.drop("buckets").join(shared_buckets, "node", "left")
    return write_scratch_table(nodes.filter(isnotnull("buckets") | (col("copies") > 1)))


def _fetch_node_texts(hashed_docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch ``node, text`` for materialized nodes without shuffling the rest of the corpus."""
    node_keys = nodes.select("node", "digest", "first.doc_id")
    candidates, _ = split_by_id(hashed_docs, node_keys)
    distinct_texts = candidates.select("digest", "text").dropDuplicates(["digest"])
    return write_scratch_table(
        distinct_texts.join(node_keys, "digest").select("node", "text")
    )


def _stars(members: DataFrame) -> DataFrame:
    """Pair each bucket's most central node (``left``) with every other node in the bucket."""
    centres = members.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("left"),
        F.max("centrality").alias("centrality"),
        count("*").alias("size"),
    )
    right_nodes = members.select("bucket", col("node").alias("right"))
    pairs = _build_lookup(centres, "bucket", "size").join(right_nodes, "inner")
    return pairs.select("left", "right", "centrality").filter(
        col("left") != col("right")
    )


def _assign_star_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node a ``class`` from its edges to star centres (at most one per sketch)."""
    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), "left", "centrality"
    )
    assignments = endpoints.groupBy("node").agg(
        max_by("left", struct("centrality", "left")).alias("class"),
        collect_set("left").alias("centres"),
    )
    nodes = nodes.join(assignments, "node", "left").withColumn(
        "class", coalesce("class", "node")
    )
    nodes = write_scratch_table(nodes.drop("centrality"))
    centre_edges = nodes.select("class", explode("centres").alias("centre"))
    return _merge_clusters(nodes.drop("centres"), centre_edges)


def _merge_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters transitively connected by ``edges``, which are pairs of ``class`` ids."""
    components = connected_components(edges, *edges.columns).toDF("class", "root")
    joined = LookupTable(components, ["class"], stored=True).join(nodes)
    return write_scratch_table(
        joined.withColumn("class", coalesce("root", "class")).drop("root")
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep pairs that meet the similarity threshold. The ``left`` key may be heavily skewed."""
    columns = pairs.columns

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        encoded = batch["left_text"].dictionary_encode()
        left_docs, left_indices = (
            to_python_strings(encoded.dictionary),
            encoded.indices.to_pylist(),
        )
        right_docs = method.shingles(to_python_strings(batch["text"]))
        left_docs = [method.shingles([text])[0] for text in left_docs]
        is_similar = [
            method.similar(left_docs[i], right_doc)
            for i, right_doc in zip(left_indices, right_docs)
        ]
        return batch.select(columns).filter(is_similar).columns

    pairs = repartition_if_small(write_scratch_table(pairs.distinct()), "left")
    with_left_text = salted_join(
        pairs, node_texts.toDF("left", "left_text"), ["left"], "inner"
    )
    with_both_texts = with_left_text.join(node_texts.toDF("right", "text"), "right")
    return map_slices(with_both_texts, verify_batch, pairs.schema.toDDL())


def _find_remaining_pairs(
    members: DataFrame, node_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return candidates covering every similar pair that shares a bucket but not yet a cluster."""
    clustered = members.filter(col("size") > 2).drop("size")
    buckets = clustered.groupBy("bucket").agg(
        count("*").alias("size"), (F.min("class") < F.max("class")).alias("mixed")
    )
    unresolved = _build_lookup(buckets.filter("mixed"), "bucket", "size").join(
        clustered, "inner"
    )
    nodes = unresolved.groupBy("node").agg(
        any_value("class").alias("class"),
        (F.max("size") > _LARGE_BUCKET_THRESHOLD).alias("crowded"),
        collect_list(when(col("size") <= _LARGE_BUCKET_THRESHOLD, col("bucket"))).alias(
            "buckets"
        ),
    )
    schema = (
        "node long, class long, buckets array<long>, length int, parity array<long>,"
        " shingles array<long>"
    )
    profiled = map_slices(
        nodes.join(node_texts, "node"),
        partial(_compute_profiles, method=method),
        schema,
    )
    profiles = write_scratch_table(profiled)

    bucket_groups = profiles.select(
        "node", "class", explode("buckets").alias("group"), col("length").alias("reach")
    )
    groups = write_scratch_table(
        bucket_groups.unionByName(_group_by_rare_shingles(profiles, method))
    )
    return _find_cross_cluster_pairs(
        groups, profiles.select("node", "length", "parity"), method
    )


def _compute_profiles(batch: pa.RecordBatch, method: OrderMinHash) -> Columns:
    """Compute each text's length, parity bitmap and, for large buckets only, labelled shingles.

    Each shingle flips one bit of the bitmap, so the Hamming distance between two bitmaps is a lower
    bound on the size of the symmetric difference of their shingle sets.
    """
    sequences = method.shingles(to_python_strings(batch["text"]))
    labelled = [label_occurrences(shingles).view(np.int64) for shingles in sequences]
    num_bits = 64 * _PARITY_LONGS
    parity_bits = [
        np.bincount(shingles % num_bits, minlength=num_bits) & 1
        for shingles in labelled
    ]
    parity = np.packbits(np.hstack(parity_bits)).view(np.int64)
    output_shingles = [
        s if is_large else s[:0]
        for s, is_large in zip(labelled, batch["crowded"].to_pylist())
    ]
    return (
        *batch.select(["node", "class", "buckets"]).columns,
        [len(shingles) for shingles in labelled],
        to_list_array(parity, np.arange(len(batch) + 1) * _PARITY_LONGS),
        to_list_array(
            np.hstack(output_shingles),
            sizes_to_offsets([len(shingles) for shingles in output_shingles]),
        ),
    )


def _group_by_rare_shingles(profiles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Group texts by each shingle that could be the rarest one shared with a near duplicate.

    ``reach`` is the shingle's rank within its text, most frequent first. It is an upper bound on
    the overlap of two texts whose rarest shared shingle is this one.
    """
    postings = profiles.select(
        "node", "class", "length", explode("shingles").alias("group")
    )
    doc_freqs = (
        postings.groupBy("group")
        .agg(count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    freq_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("texts"), "group")
    )
    ranked = (
        _build_lookup(doc_freqs, "group", "texts")
        .join(postings, "inner")
        .withColumn("reach", freq_rank)
    )
    rare_shingles = ranked.filter(col("reach") >= method.least_overlap(col("length")))
    return rare_shingles.select("node", "class", "group", "reach")


def _find_cross_cluster_pairs(
    groups: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Pair nodes outside each group's largest cluster with nodes that may overlap enough to match.

    Both sides of a large group are split into blocks, so no task processes either side in full.
    """
    cluster_sizes = groups.groupBy("group", "class").count()
    group_stats = cluster_sizes.groupBy("group").agg(
        max_by("class", struct("count", "class")).alias("largest"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    mixed_groups = _build_lookup(
        group_stats.filter(col("strays") > 0), "group", "size"
    ).join(groups, "inner")
    entries = write_scratch_table(mixed_groups.join(profiles, "node"))

    entry = struct("node", "class", "length", "reach", "parity")
    is_minority = col("class") != col("largest")
    tile_keys = ["group", "down", "across"]
    minority_nodes = entries.filter(is_minority).withColumn(
        "down", _assign_block("strays")
    )
    minority_nodes = minority_nodes.withColumn(
        "across", _explode_blocks("size")
    ).select(*tile_keys, entry.alias("a"))
    all_nodes = entries.withColumn("across", _assign_block("size"))
    all_nodes = all_nodes.withColumn("down", _explode_blocks("strays"))
    all_nodes = all_nodes.select(
        *tile_keys, entry.alias("b"), is_minority.alias("stray")
    )

    def count_differing_bits(index: int) -> Column:
        return bit_count(col("a.parity")[index].bitwiseXOR(col("b.parity")[index]))

    min_overlap = method.least_overlap(greatest("a.length", "b.length"))
    max_hamming_distance = col("a.length") + col("b.length") - 2 * min_overlap
    is_candidate = (
        (~col("stray") | (col("a.class") < col("b.class")))
        & (least("a.reach", "b.reach") >= min_overlap)
        & (sum(map(count_differing_bits, range(_PARITY_LONGS))) <= max_hamming_distance)
    )
    pairs = all_nodes.join(minority_nodes, tile_keys).filter(is_candidate)
    endpoints = pairs.select("a.node", "b.node", "a.class", "b.class")
    return endpoints.toDF("left", "right", "left_class", "right_class")


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64("node"), ceil(col(count_col) / _TILE_NODES))


def _explode_blocks(count_col: str) -> Column:
    return explode(sequence(lit(0), ceil(col(count_col) / _TILE_NODES) - 1))


def _build_lookup(df: DataFrame, key: str, row_count: str) -> LookupTable:
    return LookupTable(write_scratch_table(df), [key], row_count, stored=True)
