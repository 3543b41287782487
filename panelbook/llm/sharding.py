"""Stratified sharding of documents that preserves the source distribution in every shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.llm.ledger import ID_HASH, IDENTITY, DocumentIndex
from panelbook.llm.seeded_order import seeded_uniform, with_prefix_sum
from panelbook.operators.joins import with_group_aggregates
from panelbook.scratch import stage


def assign_shards(
    docs: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a zero-based, contiguous ``slot`` within it.

    Rows are shuffled by the seed and ranked within each source (the ``stratify_by`` column). Rank
    r of n becomes the fractional rank (r + phase) / n, where a seeded per-source phase prevents
    small sources from clustering in the middle. All rows are ordered by fractional rank and split
    into shards whose row counts differ by at most one. Every shard, and every range of slots, then
    contains the sources in their overall proportions. No task sorts an entire source or shard, and
    texts are only moved in the final step.

    A null source is its own stratum. Text content is ignored, so null, empty and long texts are
    treated the same. Duplicate rows are shuffled independently and each gets a slot, as do rows
    without ids. Distinct rows that share an id are adjacent, in a deterministic order. If there are
    fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    doc_index = DocumentIndex(docs, F.col(stratify_by).cast("string").alias("stratum"))
    one = F.lit(1)
    shuffled = with_group_aggregates(
        doc_index.occurrences().withColumn(
            "place", seeded_uniform(seed, ID_HASH, "copy")
        ),
        ["stratum"],
        group_rows=F.count("*"),
    )
    fractional_rank = (F.col("rank") + seeded_uniform(seed, "stratum")) / F.col(
        "group_rows"
    )
    ranked = with_prefix_sum(shuffled, "rank", one, ["stratum"], [*IDENTITY, "copy"])
    ranked = stage(
        ranked.select(*IDENTITY, "copy", fractional_rank.alias("place")), "ranks"
    )

    total = max(ranked.count(), 1)
    all_rows = ranked.withColumn("group_rows", F.lit(total))
    assignments = (
        with_prefix_sum(all_rows, "position", one, [], [*IDENTITY, "copy"])
        .withColumn("shard", F.expr(f"position * {num_shards} div {total}"))
        .withColumn(
            "slot",
            F.expr(f"position - (shard * {total} + {num_shards - 1}) div {num_shards}"),
        )
    )
    return doc_index.apply(
        assignments.withColumn("shard", F.col("shard").cast("int")), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet to a new ``path``, partitioned into ``shard=<n>`` directories.

    A large shard is written by multiple tasks. Reading its files in name order preserves slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
