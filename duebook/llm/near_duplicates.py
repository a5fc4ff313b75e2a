"""Exact and near-duplicate clustering with DartMinHash signatures and locality-sensitive hashing (LSH).

Each text is represented as a set of lowercase word shingles weighted by frequency. Texts whose signatures
match on a band share a bucket, and are linked if their exact weighted Jaccard similarity meets the threshold.
Clusters are the connected components of that graph. Buckets are never expanded into all pairs:

1. Exact duplicates are collapsed before any comparison.
2. Each text is compared only with the most central text in its buckets, and joins that star cluster if similar.
3. Large stars are removed from their buckets, and the texts they rejected repeat step 2. By the triangle inequality,
   only texts close to a large star's centre can match a member, so only those share a new bucket with it.
4. Buckets that still contain multiple stars are split into tiles of bounded size. Each tile compares texts from
   different stars by matrix multiplication and emits only the edges needed to connect them.

Very large clusters therefore cost a few comparisons per text, even when they share buckets. The remaining tile
work is proportional to the bucket size times the number of its texts outside the largest star.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
)
from duebook.llm.batches import (
    with_batch_columns,
    materialize,
    sanitized_text,
    unique_column_name,
)
from duebook.llm.darts import compute_dart_signatures
from duebook.llm.words import hash_words
from duebook.operators.components import connected_components
from duebook.operators.frames import union_all
from duebook.operators.joins import null_safe_join, bloom_prefilter

# A tile compares two blocks, each of about this many texts or shingles, whichever is reached first.
BLOCK_TEXTS, BLOCK_SHINGLES = 1 << 10, 1 << 19

LARGE_STAR_TEXTS = 128

# Number of shingle columns per matrix multiplication within a tile.
SHINGLES_PER_CHUNK = 2048


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
) -> DataFrame:
    """Return one row per document: `doc_id`, `class_id` (the lowest `doc_id` in its cluster) and `class_size`.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: by default 5e-5 at
    0.8 and 2e-10 at 0.9. Pairs below the threshold are never linked directly. A text shorter than a shingle counts
    as one shingle, so all texts without words, including nulls, form one cluster. Repeated rows count as duplicates.
    Rows with the same `doc_id` but different text are evaluated separately, and null ids sort last.
    """
    rows, texts = _cluster_documents(
        documents, threshold, shingle_words, bands, band_rows
    )
    return rows.join(texts, "digest").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
) -> DataFrame:
    """Keep one row with the lowest `doc_id` per `cluster_near_duplicates` cluster, preserving all columns."""
    _, texts = _cluster_documents(documents, threshold, shingle_words, bands, band_rows)
    key = unique_column_name(documents, "row_key")
    canonical_keys = texts.where(F.col("digest") == F.col("first.digest")).select(
        _row_key("first.doc_id", "digest").alias(key)
    )
    keyed = documents.withColumn(key, _row_key("doc_id", _text_digest()))
    # Deduplicate map-side before the join, which would otherwise shuffle every copy of a row to a single task.
    return keyed.dropDuplicates([key]).join(canonical_keys, key, "left_semi").drop(key)


def compute_weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their frequencies, and the distinct shingle count per text."""
    word_hashes, lengths = hash_words(texts)
    padded_lengths = np.maximum(lengths, width)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes
    hashes = mix64(rolling_hashes(padded, width))
    weighted_sets = [
        np.unique(hashes[start:end], return_counts=True)
        for start, end in zip(starts, starts + padded_lengths - width + 1)
    ]
    shingles, weights = zip(*weighted_sets)
    return (
        np.concatenate(shingles),
        np.concatenate(weights),
        np.array([len(distinct) for distinct in shingles]),
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(sanitized_text(), 256)), 1, 16)


def _row_key(doc_id: str, digest: Column | str) -> Column:
    """Build a non-null join key from the document id and text digest."""
    return F.concat_ws(":", F.col(doc_id).cast("string"), F.hex(digest))


def _cluster_documents(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    bands: int,
    band_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `digest` and, per digest, its `class_size` and canonical row (`first`: id and digest)."""

    def compute_buckets(text: pa.Array) -> dict:
        signatures = compute_dart_signatures(
            *compute_weighted_shingles(text, shingle_words), bands * band_rows
        )
        buckets = mix64(signatures).reshape(-1, band_rows).sum(axis=1).view(np.int64)
        return {"buckets": to_list_array(buckets, np.full(len(text), bands))}

    documents = documents.select("doc_id", "text", _text_digest().alias("digest"))
    rows = materialize(
        with_batch_columns(
            documents, compute_buckets, "buckets array<long>", text=sanitized_text()
        ).drop("text")
    )
    texts = rows.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))

    candidates = materialize(
        _with_shingles(_find_lsh_candidates(texts), documents, shingle_words)
    )
    stars = _build_star_clusters(candidates, threshold)
    intra_star_edges = stars.where(F.col("node") != F.col("star")).select(
        F.col("node").alias("a"), F.col("star").alias("b")
    )
    inter_star_edges = _links_between_stars(
        _assign_buckets(stars, candidates, threshold), candidates, threshold
    )
    components = connected_components(intra_star_edges.union(inter_star_edges))

    clustered = texts.drop("buckets").join(components, "node", "left")
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "node"))
    )
    canonical_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias(
        "first"
    )
    clusters = clustered.groupBy("component").agg(
        canonical_row, F.sum("copies").alias("class_size")
    )
    return rows.drop("buckets"), null_safe_join(
        clustered, clusters, ["component"]
    ).select("digest", "first", "class_size")


def _find_lsh_candidates(texts: DataFrame) -> DataFrame:
    """Return texts that share `buckets`, with their `centrality`: the total collision count across all bands."""
    memberships = texts.select("node", F.explode("buckets").alias("bucket"))
    buckets = memberships.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets with identical members.
    shared_buckets = buckets.where(F.col("size") > 1).groupBy("members", "size")
    shared_buckets = shared_buckets.agg(
        F.min("bucket").alias("bucket"), F.sum(F.col("size") - 1).alias("meetings")
    )
    candidates = memberships.join(shared_buckets, "bucket").groupBy("node")
    candidates = candidates.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("meetings").alias("centrality")
    )
    return materialize(
        candidates.join(texts.select("node", "doc_id", "digest"), "node")
    )


def _with_shingles(
    candidates: DataFrame, documents: DataFrame, shingle_words: int
) -> DataFrame:
    """Add a `shingles` set with one element per occurrence, so plain Jaccard similarity equals weighted Jaccard."""

    def expand_shingles(text: pa.Array) -> dict:
        shingles, weights, lengths = compute_weighted_shingles(text, shingle_words)
        occurrences = np.repeat(shingles.view(np.int64), weights) + concat_ranges(
            0, weights
        )
        return {
            "shingles": to_list_array(
                occurrences, np.add.reduceat(weights, lengths_to_offsets(lengths)[:-1])
            )
        }

    key = _row_key("doc_id", "digest").alias("key")
    source_texts = (
        bloom_prefilter(documents, candidates, "doc_id")
        .select(key, "text")
        .dropDuplicates(["key"])
    )
    candidate_texts = candidates.select(key, "node", "buckets", "centrality").join(
        source_texts, "key"
    )
    return with_batch_columns(
        candidate_texts, expand_shingles, "shingles array<long>", text=sanitized_text()
    ).drop("key", "text")


def _build_star_clusters(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return each candidate's `star`, its `similarity` to that star's centre, and the star's `is_large` flag."""
    assignments = []
    while True:
        stars = materialize(_assign_to_centres(candidates, threshold))
        star_sizes = stars.groupBy(F.col("star").alias("centre")).count()
        large_stars = materialize(star_sizes.where(F.col("count") > LARGE_STAR_TEXTS))
        assignments.append(
            stars.join(large_stars, "centre", "left_anti").withColumn(
                "is_large", F.lit(False)
            )
        )
        if large_stars.isEmpty():
            return union_all(assignments)
        large_star_candidates = stars.join(large_stars, "centre", "left_semi")
        is_member = F.col("star") == F.col("centre")
        assignments.append(
            large_star_candidates.where(is_member).withColumn("is_large", F.lit(True))
        )
        candidates = materialize(
            candidates.join(
                large_star_candidates.where(~is_member), "node", "left_semi"
            )
        )


def _assign_to_centres(candidates: DataFrame, threshold: float) -> DataFrame:
    """Set each candidate's `star` to the most central text in its buckets if similar enough, otherwise to itself."""
    rank = F.struct("centrality", "node").alias("rank")
    memberships = candidates.select("node", F.explode("buckets").alias("bucket"), rank)
    leaders = memberships.groupBy("bucket").agg(F.max("rank").alias("leader"))
    centres = (
        null_safe_join(memberships, leaders, ["bucket"])
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("centre"))
    )
    is_similar = F.col("similarity") >= threshold
    return _with_similarity(centres, candidates).select(
        "node",
        "buckets",
        "centre",
        F.when(is_similar, F.col("centre")).otherwise(F.col("node")).alias("star"),
        F.when(is_similar, F.col("similarity")).otherwise(1.0).alias("similarity"),
        F.greatest(F.size("shingles"), F.lit(BLOCK_SHINGLES // BLOCK_TEXTS)).alias(
            "load"
        ),
    )


def _with_similarity(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the node's columns and the Jaccard `similarity` to each (`node`, `centre`) pair."""
    centres = candidates.select(
        F.col("node").alias("centre"), F.col("shingles").alias("others")
    )
    joined = candidates.join(pairs, "node").join(centres, "centre")
    with_overlap = joined.withColumn(
        "overlap", F.size(F.array_intersect("shingles", "others"))
    )
    return with_overlap.withColumn(
        "similarity", F.expr("overlap / (size(shingles) + size(others) - overlap)")
    )


def _assign_buckets(
    stars: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return `bucket` memberships, moving each large star to a dedicated bucket that also includes nearby texts."""
    columns = ["node", "star", "load"]
    is_large = F.col("is_large")
    memberships = stars.select(*columns, is_large, F.explode("buckets").alias("bucket"))
    large_star_buckets = (
        memberships.where(is_large)
        .select("bucket", F.col("star").alias("centre"))
        .distinct()
    )
    # Compare each pair of large stars only once.
    should_compare = F.when(is_large, F.col("star") < F.col("centre")).otherwise(
        F.col("star") != F.col("centre")
    )
    pairs = (
        null_safe_join(memberships, large_star_buckets, ["bucket"])
        .where(should_compare)
        .select(*columns, "centre")
        .distinct()
    )
    radii = (
        stars.where(is_large)
        .groupBy(F.col("star").alias("centre"))
        .agg((1 - F.min("similarity")).alias("radius"))
    )
    scored_pairs = materialize(
        _with_similarity(pairs, candidates).select(*columns, "centre", "similarity")
    )
    neighbours = null_safe_join(scored_pairs, radii, ["centre"]).where(
        F.col("similarity") + F.col("radius") >= threshold - 1e-9
    )
    rebucketed = neighbours.select(*columns, "centre").union(
        stars.where(is_large).select(*columns, "star")
    )
    return memberships.where(~is_large).select(*columns, "bucket").union(rebucketed)


def _links_between_stars(
    seats: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (`a`, `b`) connecting stars with similar texts in one bucket, given bucket memberships `seats`."""
    loads = seats.groupBy("bucket", "star").agg(F.sum("load").alias("load"))
    buckets = loads.groupBy("bucket").agg(
        F.max_by("star", "load").alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("outer"),
        F.ceil(F.max("load") / BLOCK_SHINGLES).alias("inner"),
    )
    # The largest star fills the inner blocks, which are numbered last and never compared with each other.
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    is_inner = F.col("star") == F.col("largest")
    block = F.when(is_inner, n_outer + F.pmod(F.xxhash64("node"), n_inner)).otherwise(
        F.pmod(F.xxhash64("node"), n_outer)
    )
    block_assignment = F.struct(
        "bucket",
        block.alias("block"),
        F.when(is_inner, n_outer).otherwise(n_outer + n_inner).alias("meets"),
    )
    assigned = seats.join(materialize(buckets.where(n_outer > 0)), "bucket")
    assigned = assigned.groupBy("node", "star").agg(
        F.collect_list(block_assignment).alias("placings")
    )
    block_rows = assigned.join(candidates, "node").select(
        "star", "shingles", F.inline("placings")
    )
    tiled = block_rows.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    tiled = tiled.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return tiled.groupBy("bucket", "low", "high").applyInArrow(
        _make_tile_linker(threshold), "a long, b long"
    )


def _make_tile_linker(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Build a function that compares a tile's texts and emits at most one edge per star."""

    def link_tile(tile: pa.Table) -> pa.Table:
        block, low, high, star = (
            tile[name].to_numpy() for name in ("block", "low", "high", "star")
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        sizes = pc.list_value_length(tile["shingles"]).to_numpy()
        overlaps = _intersection_sizes(
            pc.list_flatten(tile["shingles"]).to_numpy(), sizes, left, right
        )
        is_similar = (
            overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
        )
        labels = star.copy()
        for row_index, match_mask in zip(left, is_similar):
            neighbour_labels = labels[right[match_mask]]
            if (neighbour_labels != labels[row_index]).any():
                labels[np.isin(labels, neighbour_labels)] = labels[row_index]
        merged_stars, first_indices = np.unique(star[labels != star], return_index=True)
        return pa.table({"a": merged_stars, "b": labels[labels != star][first_indices]})

    return link_tile


def _intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    is_shared = pd.Index(elements).duplicated(keep=False)
    set_indices, (columns, distinct) = parent_indices(sizes)[is_shared], pd.factorize(
        elements[is_shared]
    )
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(distinct), SHINGLES_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + SHINGLES_PER_CHUNK)
        incidence = np.zeros(
            (len(sizes), min(SHINGLES_PER_CHUNK, len(distinct) - start)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
