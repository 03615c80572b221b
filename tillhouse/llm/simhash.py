"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Every fingerprint is therefore indexed under 64 signatures: for each
bit, that bit's segment with the bit as a wildcard. Matching fingerprints share a signature, so an
equi-join finds all candidate pairs, which are then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    pmod,
    xxhash64,
)

from tillhouse.llm.batches import chunk_by_size
from tillhouse.llm.rows import surrogate_row_key, join_decisions
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import repartition_evenly
from tillhouse.storage.scratch import MaterializeFn, materialize, workspace

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIRS_AT_ONCE = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 2048,
) -> DataFrame:
    """Group rows into connected components of matching fingerprints.

    Returns `doc_id`, the signed 64-bit `fingerprint`, the row's surrogate key `handle`, the
    `keeper` (the group's lowest key) and the group's lowest id as `component_id`. Fingerprints
    match if their Hamming distance is at most `max_distance`.

    Null, empty and blank texts have the fingerprint 0 and are matched like any other. Duplicate
    rows are preserved, a null id sorts first, and empty input gives empty output.

    Only distinct fingerprints are indexed. A skewed signature with more than `cell_size` of them
    is split into buckets that are compared pairwise. Each task emits only enough edges to preserve
    connectivity, so a group of near-duplicates is never expanded into all of its pairs.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 63"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(x.as_py() or b"", shingle_words) for x in texts], pa.int64()
        )

    fingerprint_col = arrow_udf(compute_fingerprints, "long")(
        col("text").cast("binary")
    )
    fingerprints_df = materialize(
        docs.select(
            _text_row_key().alias("handle"), fingerprint_col.alias("fingerprint")
        )
    )
    with workspace(docs.sparkSession) as materialize_temp:
        distinct_df = materialize_temp(
            fingerprints_df.groupBy("fingerprint").agg(F.min("handle").alias("handle"))
        )
        edges_df = materialize_temp(
            _build_similarity_edges(
                distinct_df.select("fingerprint"),
                max_distance,
                cell_size,
                materialize_temp,
            )
        )
        components_df = connected_components(
            edges_df, "one", "other", materialize_temp, ordered_passes=4
        )
        labelled_df = distinct_df.join(
            components_df, col("fingerprint") == col("node"), "left"
        )
        component = coalesce("component", "fingerprint").alias("component")
        labelled_df = materialize(
            labelled_df.select("fingerprint", "handle", component)
        )
    canonical_df = labelled_df.groupBy("component").agg(F.min("handle").alias("keeper"))
    groups_df = lookup_join(labelled_df, canonical_df, ["component"]).select(
        "fingerprint", "keeper"
    )
    return lookup_join(fingerprints_df, groups_df, ["fingerprint"]).selectExpr(
        "handle.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "handle",
        "keeper",
    )


def keep_one_per_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Deduplicate to one unchanged row per `find_near_duplicates` group, keeping the lowest id."""
    canonical_df = groups_df.filter("handle = keeper").select("handle").distinct()
    return join_decisions(docs, _text_row_key(), canonical_df).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with ASCII letters lowercased. A text with fewer than `shingle_words` words
    forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def _text_row_key() -> Column:
    return surrogate_row_key("text")


def _wildcard_signatures(max_distance: int) -> Column:
    """Build one signature per bit: its segment with the bit masked, and its index in the low 6 bits."""
    num_segments = max(max_distance // 2 + 1, 2)
    variants = []
    for low, high in pairwise(64 * n // num_segments for n in range(num_segments + 1)):
        for bit in range(low, high):
            mask = (1 << high - low) - 1 - (1 << bit - low)
            variants.append(
                f"(shiftrightunsigned(fingerprint, {low}) & {mask}L) * 64 + {bit}"
            )
    return expr(f"array({', '.join(variants)})")


def _build_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    cell_size: int,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connectivity as the full similarity graph."""
    index_df = repartition_evenly(fingerprints_df).withColumn(
        "signature", explode(_wildcard_signatures(max_distance))
    )
    skewed_df = materialize_temp(
        index_df.groupBy("signature").count().filter(col("count") > cell_size)
    )
    salt = pmod(xxhash64("fingerprint"), ceil(col("count") / cell_size))
    buckets_df = materialize_temp(
        lookup_join(index_df, skewed_df, ["signature"])
        .groupBy("signature", salt.alias("cell"))
        .agg(collect_list("fingerprint").alias("members"))
        .filter("cell IS NOT NULL OR size(members) > 1")
    )
    same_bucket_df = buckets_df.selectExpr("members AS ones", "members AS others")
    cross_bucket_df = (
        buckets_df.alias("a")
        .join(
            buckets_df.alias("b"), expr("a.signature = b.signature AND a.cell < b.cell")
        )
        .selectExpr("a.members AS ones", "b.members AS others")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(column.value_lengths().to_numpy() for column in batch.columns)
            for chunk in chunk_by_size(sizes, _PAIRS_AT_ONCE):
                yield _find_spanning_edges(
                    batch["ones"][chunk], batch["others"][chunk], max_distance
                )

    edges_df = repartition_evenly(same_bucket_df.union(cross_bucket_df)).mapInArrow(
        verify_candidates, "one long, other long"
    )
    # Near-duplicates share up to 64 signatures, so different tasks often emit the same edges.
    return edges_df.distinct()


def _find_spanning_edges(
    left_lists: pa.Array, right_lists: pa.Array, max_distance: int
) -> pa.RecordBatch:
    """Compare each list in `left_lists` with the corresponding right list by Hamming distance.

    Returns an edge from each non-root fingerprint to the lowest one in its connected component.
    """
    left = left_lists.flatten().to_numpy()
    right = right_lists.flatten().to_numpy()
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    for left_idx, right_idx in _iter_candidate_pairs(
        left_lists, right_lists, max_distance + 1
    ):
        is_match = (
            np.bitwise_count((left[left_idx] ^ right[right_idx]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(
            roots,
            node_ids[np.array([left_idx[is_match], len(left) + right_idx[is_match]])],
        )
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[roots][is_non_root]}
    )


def _iter_candidate_pairs(
    left_lists: pa.Array, right_lists: pa.Array, pieces: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs as indices into the flattened lists, in chunks of bounded size.

    In a large corpus, most signature collisions are false positives. To prune them, the bits are
    split into `pieces` bands. Fingerprints that differ in fewer than `pieces` bits must agree on a
    whole band, so a sort-based join on each band finds them. The bands are interleaved so that
    each includes bits outside the signature's segment.
    """

    def build_join_keys(lists: pa.Array, mask: np.uint64) -> np.ndarray:
        row_idx = pc.list_parent_indices(lists).to_numpy().astype(np.uint64)
        return (lists.flatten().to_numpy().view(np.uint64) & mask) ^ (
            row_idx * _HASH_MULTIPLIER
        )

    for band in range(pieces):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, pieces)))
        left_keys = build_join_keys(left_lists, mask)
        right_keys = build_join_keys(right_lists, mask)
        left_order = left_keys.argsort()
        right_order = right_keys.argsort()
        left_keys = left_keys[left_order]
        right_keys = right_keys[right_order]
        match_starts = right_keys.searchsorted(left_keys)
        match_counts = right_keys.searchsorted(left_keys, "right") - match_starts
        for chunk in chunk_by_size(match_counts, _PAIRS_AT_ONCE):
            counts = match_counts[chunk]
            offsets = np.repeat(
                match_starts[chunk] - np.cumsum(counts) + counts, counts
            )
            yield np.repeat(left_order[chunk], counts), right_order[
                offsets + np.arange(len(offsets))
            ]


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply union-find to the 2 x N array `edges` and return each node's lowest connected node."""
    edge_roots = roots[edges]
    while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edge_roots = roots[edge_roots]
    return roots
