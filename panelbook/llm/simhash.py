"""Near-duplicate detection using SimHash fingerprints and Golay-code bucket keys.

Identical fingerprints are deduplicated first, so any number of copies becomes one row. Distinct
fingerprints are bucketed by their fuzzy keys, and Hamming distances are verified within each bucket.
A bucket emits only the edges needed to connect its members, rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelbook.llm import golay
from panelbook.llm.blocks import (
    WHITESPACE,
    Block,
    compute_text_metrics,
    find_runs,
    spread,
    prefix_sums,
)
from panelbook.llm.components import (
    Pairs,
    as_stars,
    connected_components,
    build_group_edges,
    union_roots,
)
from panelbook.llm.ledger import IDENTITY, DocumentIndex
from panelbook.operators.joins import lookup
from panelbook.scratch import stage

SHINGLE_WORDS = 3
HASH_SEED = 42
BUCKET_ROWS = 1024


def _compute_fingerprints(shingle_words: int, block: Block) -> dict[str, np.ndarray]:
    in_word = ~WHITESPACE[block.data]
    starts, ends = find_runs(in_word)
    # Normalize to exactly one space after each word, so that every shingle is a contiguous slice.
    normalized = np.where(in_word, block.lowered().data, np.uint8(ord(" ")))
    in_word[ends] = True
    normalized, offsets = normalized[in_word].tobytes(), prefix_sums(ends - starts + 1)

    word_bounds = np.searchsorted(starts, block.bounds)
    word_counts = np.diff(word_bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices, start_words = spread(
        word_bounds[:-1], word_bounds[:-1] + shingle_counts
    )
    end_words = np.minimum(start_words + shingle_words, word_bounds[text_indices + 1])
    slices = zip(memoryview(offsets[start_words]), memoryview(offsets[end_words] - 1))
    hashes = np.fromiter(
        (xxh64_intdigest(normalized[a:b], HASH_SEED) for a, b in slices), np.uint64
    )

    has_shingles = shingle_counts > 0
    shingle_offsets = prefix_sums(shingle_counts)[:-1][has_shingles]
    fingerprints = np.zeros(len(block), np.uint64)
    for bit in range(64):
        majority = (
            2 * np.add.reduceat(hashes >> bit & 1, shingle_offsets)
            > shingle_counts[has_shingles]
        )
        fingerprints[has_shingles] |= majority.astype(np.uint64) << bit
    return {"fingerprint": fingerprints.view(np.int64)}


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long column.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. Each space-joined word
    shingle is hashed with XXH64, and a fingerprint bit is set if more than half of the hashes have
    it set. A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts
    without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    metrics = compute_text_metrics(
        lambda: partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        text_col,
    )
    return metrics["fingerprint"]


def _explode_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = golay.generate_fuzzy_keys(
            batch["fingerprint"].to_numpy().view(np.uint64)
        )
        yield pa.record_batch(
            [column.view(np.int64) for column in columns], ["bucket", "fingerprint"]
        )


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Split buckets until none exceeds ``bucket_rows``, without losing any near-duplicate pair.

    The bits that vary within an oversized bucket are assigned round-robin to ``max_distance + 1``
    bands. By the pigeonhole principle, a near-duplicate pair matches exactly in at least one band.
    Each band value becomes a new bucket with fewer varying bits.
    """
    num_bands = max_distance + 1
    masks = F.expr(f"""transform(sequence(0, {num_bands - 1}), hand -> aggregate(
            filter(
                filter(sequence(0, 63), bit -> getbit(varying, bit) = 1),
                (bit, turn) -> turn % {num_bands} = hand),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")
    fingerprint_col = F.col("fingerprint")
    varying_bits = (
        F.bit_or(fingerprint_col)
        .bitwiseXOR(F.bit_and(fingerprint_col))
        .alias("varying")
    )
    finished = []
    while True:
        sizes = members.groupBy("bucket").count()
        oversized = stage(
            sizes.filter(F.col("count") > bucket_rows).select("bucket"), "crowded"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, members)
        finished.append(lookup(members, oversized, ["bucket"], "left_anti"))
        members = stage(lookup(members, oversized, ["bucket"], "left_semi"), "members")
        band_masks = (
            members.groupBy("bucket")
            .agg(varying_bits)
            .select("bucket", masks.alias("masks"))
        )
        sub_bucket = F.xxhash64(
            "bucket", "mask", fingerprint_col.bitwiseAND(F.col("mask"))
        )
        members = (
            lookup(members, stage(band_masks, "hands"), ["bucket"])
            .withColumn("mask", F.explode("masks"))
            .select(sub_bucket.alias("bucket"), fingerprint_col)
        )


def _verify_candidate_pairs(
    max_distance: int, buckets: np.ndarray, fingerprints: np.ndarray
) -> Pairs:
    """Self-join sorted buckets one row offset at a time and connect pairs within ``max_distance``."""
    unsigned = fingerprints.view(np.uint64)
    rows = np.arange(len(buckets))
    roots = rows.copy()
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    offset = 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matched = rows[
            np.bitwise_count(unsigned[rows] ^ unsigned[rows + offset]) <= max_distance
        ]
        roots = union_roots(roots, matched, matched + offset)
        offset += 1
    is_child = roots != np.arange(len(roots))
    return as_stars(fingerprints[is_child], fingerprints[roots[is_child]])


def with_components(
    distinct_df: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's connected component.

    ``distinct_df`` must be materialized and unique on ``fingerprint``. Fingerprints are connected
    if their Hamming distance is at most ``max_distance``, with no false negatives. ``bucket_rows``
    bounds the work per row and does not affect the result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys cover distances from 0 to {golay.MAX_DISTANCE} bits."
        )
    if bucket_rows < 2**max_distance:
        raise ValueError(f"Buckets cannot be split below {2**max_distance} rows.")
    members = distinct_df.select("fingerprint").mapInArrow(
        _explode_bucket_keys, "bucket long, fingerprint long"
    )
    buckets = _split_oversized_buckets(members, max_distance, bucket_rows)
    nodes = connected_components(
        build_group_edges(buckets, partial(_verify_candidate_pairs, max_distance))
    )
    roots = nodes.withColumnRenamed("node", "fingerprint")
    with_roots = lookup(distinct_df, roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, :func:`fingerprint` and ``component_id`` of every row.

    ``component_id`` is the minimum id in the document's connected component, including its own.
    Null and empty texts share fingerprint 0, which is matched like any other. Duplicate rows each
    produce an output row. A row with a null id still connects other rows, and its ``component_id``
    is null only if no member has an id. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    fingerprinted = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprinted = stage(fingerprinted, "fingerprints")
    distinct_df = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    with_roots = stage(
        with_components(stage(distinct_df, "distinct"), max_distance), "roots"
    )
    # Most documents are singletons that keep their own id, so only join the larger groups.
    groups = (
        with_roots.groupBy("root")
        .agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("size"))
        .filter(F.col("size") > 1)
    )
    component_ids = lookup(with_roots, groups, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprinted, component_ids, ["fingerprint"], "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`group_near_duplicates` group.

    The row with the lowest id is kept, with null ids sorted last. Exact duplicates collapse to one
    row, and ties between distinct rows that share an id are broken by content hash. Null and empty
    texts form a single group. Empty input returns an empty DataFrame.
    """
    doc_index = DocumentIndex(
        docs, F.col("doc_id"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *IDENTITY)
    distinct_df = doc_index.entries.groupBy("fingerprint").agg(
        F.min(sort_key).alias("claim")
    )
    with_roots = with_components(stage(distinct_df, "distinct"), max_distance)
    return doc_index.apply(
        with_roots.groupBy("root").agg(F.min("claim").alias("claim")).select("claim.*")
    )
