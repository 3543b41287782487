"""Tests for Golay keys, SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelbook.llm import golay
from panelbook.llm.components import connected_components
from panelbook.llm.queries import simhash_groups
from panelbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    with_components,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_extra_columns,
)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hash_array >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking fingerprints within Hamming distance 3."""
    roots = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [start]
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = [
                other
                for other in fingerprints.keys() - roots.keys()
                if any(
                    ((fingerprints[other] ^ fingerprints[node]) % 2**64).bit_count()
                    <= 3
                    for node in frontier
                )
            ]
    return roots


def test_golay_code_is_perfect_and_nearby_codewords_cover_one_bit_flips():
    codewords = golay.find_nearby_codewords(np.arange(1 << 23, dtype=np.int32))
    assert set(np.bincount(codewords[:, 0])) == {2048}
    words = np.random.default_rng(1).integers(1 << 23, size=5000)
    for bit in range(23):
        assert (codewords[words] == codewords[words ^ 1 << bit, :1]).any(1).all()


@pytest.mark.parametrize(
    "base", [0, 2**64 - 1, *map(random.Random(2).getrandbits, [64] * 10)]
)
def test_every_fingerprint_within_three_bits_shares_a_key(base):
    bit_masks = [1 << bit for bit in range(64)]
    neighbours = [
        base ^ sum(flips)
        for distance in (1, 2, 3)
        for flips in combinations(bit_masks, distance)
    ]
    base_keys, _ = golay.generate_fuzzy_keys(np.array([base], np.uint64))
    keys, row_indices = golay.generate_fuzzy_keys(np.array(neighbours, np.uint64))
    assert (
        len(set(row_indices[np.isin(keys, base_keys)].tolist()))
        == len(neighbours)
        == 43_744
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = golay.generate_fuzzy_keys(
        np.random.default_rng(3).integers(2**64, size=50_000, dtype="u8")
    )
    assert len(keys) < 40 * 50_000
    assert len(keys) - len(np.unique(keys)) < 500


@pytest.mark.parametrize("length", [1, 3])
def test_fingerprints_match_reference_simhash(spark, length):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "x y z " * 9,
        generate_text(1, 200_000),
        generate_text(2, 99).upper(),
    ]
    actual = dict(
        documents(spark, texts).select("doc_id", fingerprint("text", length)).collect()
    )
    expected = [reference_simhash(text, length) for text in texts]
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == expected


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes_df = documents(spark, ["Été  TWO\n"]).select(
        fingerprint(), F.xxhash64(F.lit("Été two"))
    )
    assert len(set(hashes_df.first())) == 1


@pytest.mark.parametrize("bucket_rows", [16, 1024])
def test_oversized_buckets_preserve_connected_components(spark, bucket_rows):
    rng = random.Random(4)
    centre = rng.getrandbits(63)
    chain = [rng.getrandbits(63)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(26), 5)) for _ in range(400)
    }
    for _ in range(100):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(63), 3)))
    fingerprints = {*cluster, *chain, ~centre, ~centre ^ 7, ~centre ^ 15 << 20}
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = dict(
        collect_rows(with_components(fingerprints_df, bucket_rows=bucket_rows))
    )
    assert actual == reference_connected_components(
        {value: value for value in fingerprints}
    )


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(-5000, 5000), 3000)
    paths = [nodes[:1000], nodes[1000:2000]]
    star = nodes[2000:]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges += [(star[0], leaf) for leaf in star[1:]]
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "node long, parent long"
    )
    expected = {
        node: min(component) for component in [*paths, star] for node in component
    }
    assert dict(collect_rows(connected_components(edges_df))) == expected


def test_corpus_groups_match_all_pairs_comparison(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs.collect()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints).items()
    ]
    assert sorted(collect_rows(simhash_groups(spark, small_folder))) == sorted(expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(6, 3000)
    other_text = generate_text(7, 50)
    unique_text = generate_text(8, 50)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (5, other_text),
        (None, unique_text),
    ]
    rows += [(9, None), (8, "")]
    docs = table(spark, rows, "doc_id long, text string")
    docs = with_extra_columns(
        docs, "fingerprint", "root", "copies", "_id_hash", "_document"
    )
    groups = collect_rows(group_near_duplicates(docs), "doc_id", "component_id")
    expected = [(5, 5), (5, 5), (7, 5), (None, 5), (5, 5), (None, None), (9, 8), (8, 8)]
    assert sorted(groups, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs)
    expected = [(5, text), (5, other_text), (None, unique_text), (8, "")]
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )
    assert deduplicated_df.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3 bits"):
        with_components(table(spark, [], "fingerprint long"), max_distance=4)
