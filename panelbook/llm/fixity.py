"""Integrity audits of web archive replicas using Merkle trees.

One tree is built per file and replica. Each leaf hashes a record's offsets and bytes, and a final
leaf covers any trailing bytes. Each internal node hashes its offset range and its ordered children.
The reference (*sealed*) trees come from the index, which stores each record's digest at write time.
An audit compares each root with its reference and descends only into mismatched branches.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbook.llm.warc import partition_for_reading, map_rows, iter_rows_with_file
from panelbook.scratch import stage

FAN_OUT = 32

_HASHED_RANGE_SCHEMA = (
    "file string, ordinal long, start long, end long, found_bytes long, sha256 string"
)
_READ_BUFFER_BYTES = 1 << 20
_NODE_KEY = ["file", "ordinal"]
_NODE_RANGE_COLUMNS = [*_NODE_KEY, "start", "end"]


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized node tables, one per tree level, ordered from leaves to roots.

    Each node has a ``replica`` (null for reference trees), a ``file``, an ``ordinal`` within its
    level, an expected byte range from ``start`` to ``end``, ``found_bytes`` and a ``digest``.
    """

    levels: list[DataFrame]
    fan_out: int


def _hash_ranges(directory: str, ranges: Iterable[dict]) -> Iterator[dict]:
    for row, file in iter_rows_with_file(directory, ranges):
        start = row["start"]
        file_size = file.size()
        hasher = hashlib.sha256()
        # The empty range after the last record is a sentinel meaning "read to end of file".
        end = max(
            start, file_size if row["end"] == start else min(file_size, row["end"])
        )
        for offset in range(start, end, _READ_BUFFER_BYTES):
            hasher.update(file.read_at(min(_READ_BUFFER_BYTES, end - offset), offset))
        yield {**row, "found_bytes": end - start, "sha256": hasher.hexdigest()}


def _node_digest(node_type: str, content_col: str) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(node_type), "start", "end", content_col), 256)


def _parent_ordinal(fan_out: int) -> Column:
    return F.floor(F.col("ordinal") / fan_out)


def build_merkle_trees(
    index_df: DataFrame, replicas: Mapping[str, str], fan_out: int = FAN_OUT
) -> MerkleTrees:
    """Build the reference trees from the index, along with the trees of each replica.

    ``replicas`` maps replica names to directories. Each byte of a replica is read once, with large
    files split across tasks. Only digests are shuffled.
    """
    if fan_out < 2:
        raise ValueError("A node must have room for at least two children.")
    records_df = index_df.select(*_NODE_RANGE_COLUMNS, "sha256").dropna(
        subset=_NODE_RANGE_COLUMNS
    )
    sentinels_df = records_df.groupBy("file").agg(
        (F.max("ordinal") + 1).alias("ordinal"),
        F.max("end").alias("start"),
        F.max("end").alias("end"),
        F.sha2(F.lit(""), 256).alias("sha256"),
    )
    sentinels_df = stage(sentinels_df, "tails")
    ranges_df = records_df.distinct().unionByName(sentinels_df)
    reference_df = ranges_df.withColumns(
        {
            "found_bytes": F.col("end") - F.col("start"),
            "replica": F.lit(None).cast("string"),
        }
    )
    partitioned_df = partition_for_reading(ranges_df.drop("sha256"))
    replica_dfs = [
        map_rows(
            partitioned_df, partial(_hash_ranges, directory), _HASHED_RANGE_SCHEMA
        ).withColumn("replica", F.lit(name))
        for name, directory in replicas.items()
    ]
    leaves_df = reduce(DataFrame.unionByName, replica_dfs, reference_df)
    levels = [
        stage(
            leaves_df.withColumn("digest", _node_digest("leaf", "sha256")).drop(
                "sha256"
            ),
            "nodes",
        )
    ]

    max_ordinal = sentinels_df.agg(F.max("ordinal")).first()[0] or 0
    while max_ordinal > 0:
        grouped_by_parent = levels[-1].groupBy(
            "replica", "file", _parent_ordinal(fan_out).alias("ordinal")
        )
        parents_df = grouped_by_parent.agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("found_bytes").alias("found_bytes"),
            F.sort_array(F.collect_list(F.struct("ordinal", "digest"))).alias(
                "children"
            ),
        )
        hashed_parents_df = parents_df.withColumn(
            "digest", _node_digest("node", "children.digest")
        )
        levels.append(stage(hashed_parents_df.drop("children"), "nodes"))
        max_ordinal //= fan_out
    return MerkleTrees(levels, fan_out)


def _join_reference_digests(nodes_df: DataFrame) -> DataFrame:
    """Return replica nodes with their ``sealed_digest`` and matching replicas (``intact_in``)."""
    replica = F.col("replica")
    digest = F.col("digest")
    node_window = Window.partitionBy(*_NODE_KEY)
    intact_replica = F.when(digest == F.col("sealed_digest"), replica)
    return (
        nodes_df.withColumn(
            "sealed_digest", F.max(F.when(replica.isNull(), digest)).over(node_window)
        )
        .withColumn(
            "intact_in", F.sort_array(F.collect_list(intact_replica).over(node_window))
        )
        .filter(replica.isNotNull())
    )


def traverse_mismatches(trees: MerkleTrees) -> list[DataFrame]:
    """Descend from the roots into mismatched branches and return the nodes compared per level."""
    visited_levels = [stage(_join_reference_digests(trees.levels[-1]), "compared")]
    for level_df in reversed(trees.levels[:-1]):
        mismatched_df = visited_levels[-1].filter(
            F.col("digest") != F.col("sealed_digest")
        )
        parent_keys_df = mismatched_df.select("file", F.col("ordinal").alias("parent"))
        children_df = level_df.withColumn("parent", _parent_ordinal(trees.fan_out))
        candidates_df = children_df.join(
            parent_keys_df, ["file", "parent"], "left_semi"
        ).drop("parent")
        visited_levels.append(stage(_join_reference_digests(candidates_df), "compared"))
    return visited_levels


def audit_replicas(
    index_df: DataFrame, replicas: Mapping[str, str], fan_out: int = FAN_OUT
) -> DataFrame:
    """Audit each replica, returning one row per intact file and one row per corrupted range.

    Each row has ``replica``, ``file``, ``start``, ``end``, ``found_bytes``, ``digest``,
    ``sealed_digest`` and ``intact_in``, the replicas from which the range can be repaired. Corrupted
    records also have their ``record_id``, ``page_id`` and ``url``. ``status`` is one of:

    - ``intact``: the file's root digest matches the reference.
    - ``altered``: the range holds different bytes. This includes records shifted by an insertion.
    - ``truncated`` or ``missing``: the file ends inside or before the range, or does not exist.
    - ``appended``: there are trailing bytes after the last record.

    Files not listed in the index are ignored, as are index rows with a null file, ordinal or
    offset. A record without a digest is never intact. Duplicate index rows count once, and extra
    columns are ignored. An empty index returns an empty result.
    """
    visited_levels = traverse_mismatches(
        build_merkle_trees(index_df, replicas, fan_out)
    )
    is_intact = F.col("digest") == F.col("sealed_digest")
    found_bytes = F.col("found_bytes")
    expected_bytes = F.col("end") - F.col("start")
    corruption_type = (
        F.when(expected_bytes == 0, "appended")
        .when(found_bytes == 0, "missing")
        .when(found_bytes < expected_bytes, "truncated")
        .otherwise("altered")
    )
    id_cols = ["record_id", "page_id", "url"]
    corrupted_df = (
        visited_levels[-1]
        .filter(~is_intact)
        .join(
            index_df.select(*_NODE_RANGE_COLUMNS, *id_cols), _NODE_RANGE_COLUMNS, "left"
        )
    )
    corrupted_df = corrupted_df.distinct().withColumn("status", corruption_type)
    intact_df = (
        visited_levels[0].filter(is_intact).withColumn("status", F.lit("intact"))
    )
    report_df = corrupted_df.unionByName(intact_df, allowMissingColumns=True)
    detail_cols = [
        "start",
        "end",
        "found_bytes",
        "digest",
        "sealed_digest",
        "intact_in",
    ]
    return report_df.select("replica", "file", "status", *detail_cols, *id_cols)
