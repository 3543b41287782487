"""Tests that shards are balanced, deterministic and stratified by source, with contiguous slots."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from panelbook.llm.sharding import assign_shards, write_shards
from tests.compare import collect_rows
from tests.llm.corpus import documents, table, with_extra_columns

SOURCE_COUNTS = {"hot": 1201, "middle": 500, "small": 97, "rare": 7, None: 60}


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter(SOURCE_COUNTS).elements()
    return table(
        spark,
        [
            (doc_id, f"text {doc_id}", "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def sharded(docs):
    return assign_shards(docs, 7)


def collect_shards(sharded_df) -> list[list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return list(shards.values())


def test_shards_and_slices_preserve_source_proportions(sharded):
    shards = collect_shards(sharded)
    total = sum(SOURCE_COUNTS.values())
    assert sorted(row.doc_id for shard in shards for row in shard) == list(range(total))
    assert {len(shard) for shard in shards} == {total // 7, total // 7 + 1}
    for rows in [*shards, shards[0][:50], shards[3][100:180]]:
        counts = Counter(row.source for row in rows)
        assert all(
            abs(counts[name] - n * len(rows) / total) < 2
            for name, n in SOURCE_COUNTS.items()
        )
    hot_ids = [row.doc_id for row in shards[0] if row.source == "hot"]
    assert hot_ids != sorted(hot_ids) and max(hot_ids) - min(hot_ids) > 1000


def test_assignment_changes_with_seed_but_not_partitioning_or_extra_columns(
    docs, sharded
):
    def collect_assignments(df) -> list[tuple]:
        return sorted(collect_rows(df, "doc_id", "shard", "slot"))

    extra_columns_df = with_extra_columns(
        docs.repartition(6), "shard", "slot", "place", "rank", "stratum"
    )
    assert collect_assignments(
        assign_shards(extra_columns_df, 7)
    ) == collect_assignments(sharded)
    assert collect_assignments(assign_shards(docs, 7, seed=1)) != collect_assignments(
        sharded
    )


def test_duplicate_and_null_id_rows_each_get_a_slot(spark):
    rows = [(1, "copy", "en", "web")] * 600
    rows += [(None, f"own {i}", None, "web") for i in range(597)]
    rows += [
        (None, None, None, None),
        (1, "", "en", "web"),
        (2, "long " * 300_000, "en", "web"),
    ]
    shards = collect_shards(assign_shards(table(spark, rows), 4))
    assert Counter(row[:4] for shard in shards for row in shard) == Counter(rows)
    assert [len(shard) for shard in shards] == [300] * 4
    assert all(100 < sum(row.text == "copy" for row in shard) < 200 for shard in shards)


def test_handles_small_and_empty_inputs(spark):
    shards = collect_shards(assign_shards(documents(spark, ["a", "b", "c"]), 24))
    assert [len(shard) for shard in shards] == [1, 1, 1]
    assert assign_shards(documents(spark, []), 24).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)


def test_written_files_preserve_slot_order(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    for shard_id, rows in enumerate(collect_shards(sharded)):
        files = sorted((tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert written_ids == [row.doc_id for row in rows]
