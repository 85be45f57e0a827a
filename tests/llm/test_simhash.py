import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabulearn.llm.byte_index import PostingSearch, link_fingerprints, shard_layouts
from tabulearn.llm.components import UnionFind, connected_components
from tabulearn.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_prose,
    split_words,
)


def _to_signed_int64(value):
    return value - (value >> 63 << 64)


def _reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return _to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def _connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def _find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        pair
        for pair in pairs
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def _flip_bits(value, bits):
    return _to_signed_int64(value % 2**64 ^ sum(1 << bit for bit in bits))


def _make_near_duplicates():
    words = split_words(generate_prose(7, 1500))
    variants = [
        " ".join([*words[:index], "edit", *words[index + 1 :]])
        for index in (9, 500, 990)
    ]
    return list(enumerate([*variants, " ".join(words).upper()], 100))


@pytest.mark.parametrize(
    ("min_matches", "key_bytes"), [(1, 0), (2, 1), (4, 2), (4, 3), (8, 2)]
)
def test_shard_layouts_cover_all_matching_byte_combinations(min_matches, key_bytes):
    layouts = shard_layouts(min_matches, key_bytes)
    for matching_bytes in combinations(range(8), min_matches):
        assert any(set(layout) <= set(matching_bytes) for layout in layouts)


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(0, 2048), (4, 2048), (4, 16), (7, 200)]
)
def test_linked_components_match_brute_force(spark, distance, slice_rows):
    rng, fingerprints = random.Random(distance), {0, -1}
    for _ in range(60):
        value = _to_signed_int64(rng.getrandbits(64))
        for _ in range(5):
            changed_bytes = rng.sample(range(8), rng.choice([distance, distance + 1]))
            value = _flip_bits(
                value, [8 * byte + rng.randrange(8) for byte in changed_bytes]
            )
            fingerprints.add(value)
    fingerprints |= {
        _flip_bits(value, rng.sample(range(0, 64, 3), 3)) for _ in range(150)
    }

    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    edges = link_fingerprints(df, distance, slice_rows).collect()
    assert _connected_components(fingerprints, edges) == _connected_components(
        fingerprints, _find_pairs_within_distance(fingerprints, distance)
    )
    assert len(edges) < 8 * len(fingerprints)


def _search_one_tile(fingerprints):
    search = PostingSearch(np.array(list(fingerprints)), 4)
    search.search(*np.zeros((2, len(fingerprints)), int), layouts=[()])
    return search


def test_long_posting_lists_with_outliers_preserve_components():
    rng = random.Random(0)
    fingerprints = {
        _flip_bits(centre, rng.sample(range(40), num_flips))
        for centre in (0, 0xFFF << 40, -1 << 52)
        for num_flips in (2, 3, 5, 6, 7)
        for _ in range(120)
    }
    expected = _connected_components(
        fingerprints, _find_pairs_within_distance(fingerprints, 4)
    )
    assert 10 < len(set(expected.values())) < len(fingerprints) / 2
    assert (
        _connected_components(
            fingerprints, zip(*_search_one_tile(fingerprints).links(), strict=True)
        )
        == expected
    )


def test_search_cost_scales_linearly_with_cluster_size():
    rng = random.Random(0)
    for size in (2000, 20_000):
        fingerprints = {_flip_bits(0, rng.sample(range(64), 3)) for _ in range(size)}
        search = _search_one_tile(fingerprints)
        assert len(search.links()[0]) == len(fingerprints) - 1
        assert search.tallied < 100 * len(fingerprints)


def test_longer_shard_keys_find_the_same_links(spark):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 70_000)
    expected_pairs = {
        int(value): _flip_bits(int(value), [1, 20, 39, 63])
        for value in fingerprints[:200]
    }
    rows = np.append(fingerprints, list(expected_pairs.values()))[:, None]
    edges_df = link_fingerprints(
        spark.createDataFrame(rows, ["fingerprint"]), 4, slice_rows=2
    )
    assert set(map(frozenset, edges_df.collect())) == set(
        map(frozenset, expected_pairs.items())
    )


@pytest.mark.parametrize("task_links", [0, 100])
def test_connected_components_on_chain_star_and_pair_graphs(spark, task_links):
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(700, 900)
    ]
    edges += [(-5, -6), (-6, -5), (2**62, -(2**63)), (400, 400)]
    expected = _connected_components({node for edge in edges for node in edge}, edges)
    edges_df = spark.createDataFrame(edges, "left bigint, right bigint").coalesce(2)
    labels_df = connected_components(edges_df, task_links)
    actual = labels_df.groupBy("label").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, {*expected.values()})
    )

    nodes = np.unique(edges)
    union_find = UnionFind(len(nodes))
    for edge_batch in np.array_split(np.searchsorted(nodes, edges * 2), 7):
        union_find.link(*edge_batch.T)
    expected_roots = {node: min(component) for node, component in expected.items()}
    assert dict(zip(nodes, nodes[union_find.roots()], strict=True)) == expected_roots


def test_near_duplicate_clusters_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *_make_near_duplicates(),
        *((200 + seed, generate_prose(seed + 10)) for seed in range(30)),
    ]
    df = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumn("fingerprint", F.lit("x"))
    )
    fingerprints = [_reference_simhash(text) for _, text in rows]
    components = _connected_components(
        fingerprints, _find_pairs_within_distance(set(fingerprints), 4)
    )
    assert max(map(len, components.values())) > 1
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]

    def get_min_doc_id(value):
        doc_ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[value] and doc_id is not None
        ]
        return min(doc_ids, default=None)

    expected = [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in doc_fingerprints
    ]
    assert_same_rows(cluster_near_duplicates(df).collect(), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    unique_rows = [
        (1, generate_prose(1)),
        (1, generate_prose(2)),
        (None, generate_prose(3)),
        (5, None),
        _make_near_duplicates()[0],
    ]
    duplicate_rows = [
        (1, generate_prose(1)),
        (None, generate_prose(1)),
        (None, generate_prose(3)),
        (6, " "),
        *_make_near_duplicates()[1:],
    ]
    df = spark.createDataFrame(duplicate_rows + unique_rows, DOCUMENTS_SCHEMA).coalesce(
        2
    )
    df = df.withColumns({"member": F.lit("mine"), "fingerprint": F.lit(7)})
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.schema.simpleString() == df.schema.simpleString()
    assert_same_rows(
        deduplicated_df.collect(), [(*row, "mine", 7) for row in unique_rows]
    )


def test_handles_empty_input_and_rejects_invalid_distance(no_documents):
    assert cluster_near_duplicates(no_documents).collect() == []
    with pytest.raises(ValueError, match="0 to 7"):
        link_fingerprints(no_documents, 8)
