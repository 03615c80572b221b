"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    edge_case_texts,
    generate_random_text,
)
from tests.support import make_df, collect_rows
from tillhouse.llm import queries, simhash
from tillhouse.llm.simhash import fingerprint, keep_one_per_group, find_near_duplicates
from tillhouse.storage.scratch import materialize

ALL_BITS = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def is_within_hamming_distance(left: int, right: int, max_distance: int) -> bool:
    return ((left ^ right) & ALL_BITS).bit_count() <= max_distance


def test_fingerprints_match_reference_implementation():
    for text in [*edge_case_texts(), "A b", "a\x0bB\x1cc d e f", "a b c d e", "a " * 9]:
        assert fingerprint((text or "").encode(), 4) & ALL_BITS == reference_simhash(
            text
        )


def test_sample_groups_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = collect_rows(pq.read_table(data_dir / "documents.parquet"), "doc_id", "text")
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if is_within_hamming_distance(hashes[a], hashes[b], 4)
    ]
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", min_id)
        for doc_id, min_id in connected_components(hashes, edges).items()
    ]
    assert collect_rows(queries.near_duplicate_groups(spark, str(data_dir))) == expected


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 512), (1, 512), (4, 512), (4, 6), (7, 20)]
)
def test_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, monkeypatch, distance, cell_size
):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 500)
    rng = random.Random(distance)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    fingerprints = [
        0,
        ALL_BITS,
        *(flip_random_bits(centre, rng.randint(1, 5)) for _ in range(200)),
    ]
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], distance + (rng.random() < 0.3))
            )
    fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}

    fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    edges_df = simhash._build_similarity_edges(
        fingerprints_df, distance, cell_size, materialize
    )
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if is_within_hamming_distance(a, b, distance)
    ]
    assert connected_components(
        fingerprints, edges_df.collect()
    ) == connected_components(fingerprints, expected_edges)


@pytest.mark.parametrize("segment_start", [0, 21, 42])
def test_random_segment_collisions_yield_few_candidate_pairs(segment_start):
    rng = random.Random(1)
    segment_mask = ((1 << 21) - 1) << segment_start
    cells = pa.array(
        [[rng.getrandbits(63) | segment_mask for _ in range(1000)] for _ in range(4)]
    )
    pair_batches = simhash._iter_candidate_pairs(cells[:2], cells[2:], pieces=5)
    assert sum(len(left) for left, _ in pair_batches) < 0.02 * 2 * 1000**2


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text, other_text = (
        generate_random_text(random.Random(seed), 3000) for seed in (1, 2)
    )
    rows = [
        (5, text + " end"),
        (2, text.upper()),
        (2, text.upper()),
        (2, other_text),
        (7, None),
    ]
    docs_df = documents(
        spark, [*rows, (8, ""), (9, " \n"), (None, "short"), (1, "Short")]
    )
    groups_df = find_near_duplicates(docs_df)
    assert collect_rows(groups_df, "doc_id", "component_id") == [
        *[(None, None), (1, None)],
        *[(2, 2), (2, 2), (2, 2), (5, 2)],
        *[(7, 7), (8, 7), (9, 7)],
    ]
    deduplicated_df = keep_one_per_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "short"), (2, text.upper()), (2, other_text), (7, None)]
    assert collect_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert keep_one_per_group(docs_df, find_near_duplicates(docs_df)).count() == 0
