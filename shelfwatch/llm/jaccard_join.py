"""Jaccard similarity join on word n-gram (shingle) sets, using MinHash LSH and exact verification.

1. Deduplicate documents with identical shingle sets, keeping a count for each set.
2. Shuffle the band hashes, without the text, to find buckets shared by multiple sets.
3. Partition the sets that share a bucket into blocks of bounded size, co-locating near-duplicates.
   Each pair of blocks with a common bucket forms a tile, so a skewed bucket is spread across many
   tasks and every candidate pair belongs to exactly one tile.
4. Verify each tile's candidates against their full sets. A tile emits link counts and a spanning
   forest, so the output row count is linear in the size of a near-duplicate cluster.

Text is lowercased and split on ASCII whitespace. A text shorter than one n-gram only matches texts
with the same words, so null, empty and blank texts are duplicates of each other. Texts are never
truncated. Every input row counts as a document, even with a duplicate ``doc_id``, and a null
``doc_id`` sorts last. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwatch.llm import minhash
from shelfwatch.llm.batches import (
    to_binary_array,
    byte_strings,
    byte_view,
    utf8_bytes,
    with_arrow_columns,
)
from shelfwatch.llm.tables import materialize_lookup, null_safe_id, restore_doc_id
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.joins import null_safe_join
from shelfwatch.storage.scratch import stage

# Each set counts as at least this many n-grams, which bounds the number of sets per block.
_MIN_WEIGHT = 1024
_EDGES_PER_GROUP = 100_000


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``ngram``-word shingles meet the Jaccard ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Pairs below it are never linked. ``block_ngrams`` only sets task size.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_ngrams: int = 2**19


def cluster_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``class_id`` and ``n_links``.

    A cluster is a connected component of the similarity graph, and ``class_id`` is its smallest
    ``doc_id``. ``n_links`` counts the other directly linked documents, including exact duplicates.
    """
    members, sets = _deduplicate_shingle_sets(documents, settings)
    return null_safe_join(
        members, _cluster_sets(documents, sets, settings), ["digest"]
    ).select(
        restore_doc_id(F.col("doc_id")).alias("doc_id"),
        restore_doc_id(F.col("leader.first_id")).alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per cluster, choosing the smallest ``doc_id`` and preserving all columns."""
    members, sets = _deduplicate_shingle_sets(documents, settings)
    linked_sets = stage(
        _cluster_sets(documents, sets, settings).filter("n_links > 0"), "classes"
    )
    linked_members = (
        members.join(linked_sets, "digest", "left_semi")
        .select("doc_id", "key")
        .distinct()
    )
    representatives = linked_sets.filter("digest = leader.digest").select(
        "leader.first_id", "key"
    )

    def join_documents(lookup_df: DataFrame, how: str) -> DataFrame:
        lookup_df = materialize_lookup(lookup_df.toDF("id", "key"), "listed-rows")
        return documents.join(
            lookup_df,
            (null_safe_id() == lookup_df.id) & (_row_key() == lookup_df.key),
            how,
        )

    # A representative row may itself appear more than once in the input.
    deduplicated_df = (
        join_documents(representatives, "left_semi")
        .groupBy("doc_id", _row_key())
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )
    return join_documents(linked_members, "left_anti").union(deduplicated_df)


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Find similar document pairs, using one representative per distinct shingle set.

    Returns the unique pairs (``left_id``, ``right_id``, ``jaccard``) and the membership mapping
    (``doc_id``, ``representative_id``). Prefer ``cluster_near_duplicates`` for data with many
    near-duplicates.
    """
    members, sets = _deduplicate_shingle_sets(documents, settings)
    schema = "left_id long, right_id long, jaccard double"
    pairs = _apply_to_tiles(documents, sets, settings, _find_tile_pairs, schema)
    membership = members.join(sets, "digest").select(
        restore_doc_id(F.col("doc_id")).alias("doc_id"),
        restore_doc_id(F.col("first_id")).alias("representative_id"),
    )
    restored_ids = {
        id_col: restore_doc_id(F.col(id_col)) for id_col in ("left_id", "right_id")
    }
    return pairs.withColumns(restored_ids), membership


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _deduplicate_shingle_sets(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its set ``digest``, and each distinct set with its first row's ``key``."""
    banding = minhash.choose_banding(
        settings.threshold, settings.recall, settings.max_hashes
    )
    sketched_df = with_arrow_columns(
        documents.select(
            null_safe_id().alias("doc_id"), _row_key().alias("key"), "text"
        ),
        utf8_bytes(F.lower("text")),
        partial(_compute_sketches, settings.ngram, banding),
        digest=pa.binary(),
        size=pa.int64(),
        bands=pa.list_(pa.int64()),
    )
    sketches = stage(sketched_df.drop("text"), "sketches")
    sets = sketches.groupBy("digest", "size", "bands").agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct("doc_id", "key"))["key"].alias("key"),
        F.count("*").alias("copies"),
    )
    return sketches.select("doc_id", "key", "digest"), stage(sets, "distinct-sets")


def _compute_sketches(ngram: int, banding: minhash.Banding, texts: pa.Array) -> tuple:
    shingles, offsets = minhash.compute_shingle_sets(texts, ngram)
    band_hashes = minhash.compute_band_hashes(shingles, offsets, banding)
    return (
        _compute_digests(to_binary_array(shingles, offsets)),
        np.diff(offsets),
        list(band_hashes),
    )


def _compute_full_sets(ngram: int, texts: pa.Array) -> tuple:
    sets = to_binary_array(*minhash.compute_shingle_sets(texts, ngram))
    return _compute_digests(sets), sets


def _compute_digests(sets: pa.Array) -> list[bytes]:
    return list(map(xxh3_128_digest, byte_strings(sets)))


def _find_candidates(sets: DataFrame, block_ngrams: int) -> DataFrame:
    """Return the ``key``, shared ``buckets`` and ``block`` of each set that shares a bucket.

    Each set is assigned to a block by hash-partitioning its largest bucket, so the members of a
    bucket span only a few blocks.
    """
    bucket_entries = sets.select("key", "size", F.explode("bands").alias("bucket"))
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(
            F.count("*").alias("sets"),
            F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))).alias("n"),
        )
        .filter("sets > 1")
        .select("bucket", "sets", F.ceil(F.col("n") / block_ngrams).alias("parts"))
    )
    return (
        null_safe_join(bucket_entries.drop("size"), shared_buckets, ["bucket"])
        .groupBy("key")
        .agg(
            F.max(F.struct("sets", "bucket", "parts")).alias("home"),
            F.collect_set("bucket").alias("buckets"),
        )
        .selectExpr(
            "key", "buckets", "xxhash64(home.bucket, pmod(key, home.parts)) AS block"
        )
    )


def _apply_to_tiles(
    documents: DataFrame,
    sets: DataFrame,
    settings: JoinSettings,
    tile_func: Callable[[pa.Table, float], pa.Table],
    schema: str,
) -> DataFrame:
    """Replicate each full set to the tiles with its candidate pairs and apply ``tile_func``."""
    candidates = stage(_find_candidates(sets, settings.block_ngrams), "candidates")
    bucket_entries = candidates.select(
        "key", "block", F.explode("buckets").alias("bucket")
    )
    blocks_by_bucket = bucket_entries.groupBy("bucket").agg(
        F.collect_set("block").alias("blocks")
    )
    candidate_blocks = (
        null_safe_join(bucket_entries, blocks_by_bucket, ["bucket"])
        .groupBy("key", "block")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("partners"),
        )
    )
    texts = (
        documents.select(_row_key().alias("key"), "text")
        .join(
            materialize_lookup(candidates.select("key"), "candidate-keys"),
            "key",
            "left_semi",
        )
        .distinct()
    )
    full_sets = with_arrow_columns(
        texts.join(candidate_blocks, "key").join(sets.drop("size", "bands"), "key"),
        utf8_bytes(F.lower("text")),
        partial(_compute_full_sets, settings.ngram),
        found=pa.binary(),
        shingles=pa.binary(),
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        sorted_tile = tile.sort_by([("first_id", "ascending"), ("digest", "ascending")])
        return tile_func(sorted_tile, settings.threshold)

    return (
        full_sets.filter("found = digest")
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "low",
            "high",
            "block",
            "first_id",
            "digest",
            "copies",
            "buckets",
            "shingles",
        )
        .groupBy("low", "high")
        .applyInArrow(verify_tile, schema)
    )


def _iter_tile_links(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row, matching rows, similarities) for each tile row that matches later rows."""
    data, offsets = byte_view(tile["shingles"].combine_chunks())
    shingle_index = minhash.OverlapIndex(np.frombuffer(data, np.uint64), offsets // 8)
    bucket_lists = tile["buckets"].combine_chunks()
    bucket_index = minhash.OverlapIndex(
        bucket_lists.flatten().to_numpy(), bucket_lists.offsets.to_numpy()
    )
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    for row in range(len(blocks) - 1):
        is_candidate = (bucket_index.overlaps(row) > 0) & (
            is_single_block | (blocks != blocks[row])
        )
        candidates = row + 1 + np.flatnonzero(is_candidate[row + 1 :])
        if len(candidates):
            overlap = shingle_index.overlaps(row)[candidates]
            similarity = overlap / (
                shingle_index.sizes[row] + shingle_index.sizes[candidates] - overlap
            )
            is_match = similarity >= threshold
            if is_match.any():
                yield row, candidates[is_match], similarity[is_match]


def _find_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    ids = tile["first_id"].to_numpy()
    schema = pa.schema(
        {"left_id": pa.int64(), "right_id": pa.int64(), "jaccard": pa.float64()}
    )
    batches = (
        pa.record_batch(
            [np.full(len(matches), ids[row]), ids[matches], similarity], schema
        )
        for row, matches, similarity in _iter_tile_links(tile, threshold)
    )
    return pa.Table.from_batches(batches, schema).combine_chunks()


def _build_tile_forest(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked set's link count and root (the first set of its component) in the tile."""
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(doc_counts), np.int64)
    roots = np.arange(len(doc_counts))
    for row, matches, _ in _iter_tile_links(tile, threshold):
        link_counts[row] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[row]
        roots_to_merge = roots[np.append(matches, row)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    root_keys = tile.select(["first_id", "digest"]).take(roots).to_struct_array()
    return pa.table(
        {"digest": tile["digest"], "root": root_keys, "links": link_counts}
    ).filter(link_counts > 0)


def _cluster_sets(
    documents: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each set's ``digest``, ``key``, cluster representative (``leader``) and ``n_links``."""
    schema = "digest binary, root struct<first_id: long, digest: binary>, links long"
    linked_sets = stage(
        _apply_to_tiles(documents, sets, settings, _build_tile_forest, schema)
        .groupBy("digest")
        .agg(F.collect_set("root").alias("roots"), F.sum("links").alias("links"))
        .withColumn("node", F.array_min("roots")),
        "linked-sets",
    )
    # Trees from different tiles belong to the same cluster if they share a set.
    cross_tile_edges = linked_sets.select(
        "node", F.explode("roots").alias("root")
    ).filter("node != root")
    components = connected_components(
        _contract_edges(stage(cross_tile_edges.distinct(), "bridges")), "node", "root"
    )
    clustered_sets = null_safe_join(
        linked_sets.drop("roots"), components, ["node"], "left"
    )
    return sets.join(clustered_sets, "digest", "left").select(
        "digest",
        "key",
        F.coalesce("component", "node", F.struct("first_id", "digest")).alias("leader"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded-size groups of edges into stars with union-find, preserving components.

    This reduces the number of iterations the distributed connected components step needs.
    """

    def contract_group(group: pa.Table) -> pa.Table:
        group, parents = group.drop_columns("group"), {}

        def find_root(node: tuple) -> tuple:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for edge in group.to_pylist():
            min_root, max_root = sorted(
                find_root(tuple(endpoint.values())) for endpoint in edge.values()
            )
            parents[max_root] = min_root
        rows = [{"node": node, "root": find_root(node)} for node in list(parents)]
        return pa.Table.from_pylist(rows, group.schema)

    num_groups = edges.count() // _EDGES_PER_GROUP + 1
    partitioned_edges = edges.withColumn(
        "group", F.pmod(F.xxhash64("node", "root"), F.lit(num_groups))
    )
    return partitioned_edges.groupBy("group").applyInArrow(contract_group, edges.schema)
