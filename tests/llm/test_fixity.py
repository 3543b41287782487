"""Tests for WARC round trips and fixity audits. All pages and corruption are synthetic."""

import gzip
import hashlib
import shutil
from datetime import UTC, datetime
from itertools import batched

import pytest

from panelbook.llm.fixity import audit_replicas, build_merkle_trees, traverse_mismatches
from panelbook.llm.warc import INDEX_SCHEMA, index_archive, read_pages, write_archive
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, table, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    primary_dir = tmp_path_factory.mktemp("primary")
    rows = [(i, f"https://example.org/{i}", generate_text(i, 30)) for i in range(360)]
    index_df = write_archive(
        table(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(primary_dir),
        CAPTURED_AT,
        24_000,
    )
    file_entries = {}
    for entry in index_df.orderBy("file", "ordinal").collect():
        file_entries.setdefault(entry.file, []).append(entry)
    return primary_dir, index_df, file_entries


def corrupt_byte(path, offset: int) -> None:
    content = bytearray(path.read_bytes())
    content[offset] ^= 1
    path.write_bytes(content)


def test_edge_case_pages_round_trip_through_standard_warc_records(spark, tmp_path):
    warc_like_html = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    unchanged_rows = [(1, "http://a/?q=%20#top", warc_like_html)] * 2 + [
        (2, "http://b", generate_text(1, 300_000))
    ]
    rows = [*unchanged_rows, (None, None, None), (3, "http://c/ü\r\nX: y", "")]
    pages_df = with_extra_columns(table(spark, rows, PAGES_SCHEMA), "file", "start")
    index_df = write_archive(pages_df, f"file:{tmp_path}", CAPTURED_AT)
    expected = [
        *unchanged_rows,
        (None, "about:blank", ""),
        (3, "http://c/%C3%BC%0D%0AX:%20y", ""),
    ]
    assert_same_rows(collect_rows(read_pages(index_df, str(tmp_path))), expected)
    assert_same_rows(
        collect_rows(index_archive(spark, str(tmp_path))), collect_rows(index_df)
    )
    assert index_df.select("record_id").distinct().count() == 5
    for path in tmp_path.iterdir():
        records = gzip.decompress(path.read_bytes())
        assert records.startswith(b"WARC/1.1\r\nWARC-Type: ") and records.endswith(
            b"\r\n\r\n"
        )


def test_root_hashes_match_reference_merkle_tree(archive):
    primary_dir, index_df, file_entries = archive
    trees = build_merkle_trees(index_df, {"primary": str(primary_dir)}, fan_out=4)

    def make_node(
        node_type: str, start: int, end: int, *digests: str
    ) -> tuple[int, int, str]:
        payload = ":".join([node_type, str(start), str(end), *digests])
        return start, end, hashlib.sha256(payload.encode()).hexdigest()

    expected = set()
    for name, entries in file_entries.items():
        data = (primary_dir / name).read_bytes()
        ranges = [
            *[(entry.start, entry.end) for entry in entries],
            (len(data), len(data)),
        ]
        nodes = [
            make_node("leaf", start, end, hashlib.sha256(data[start:end]).hexdigest())
            for start, end in ranges
        ]
        for _ in trees.levels[1:]:
            groups = (list(zip(*children)) for children in batched(nodes, 4))
            nodes = [
                make_node("node", starts[0], ends[-1], *hashes)
                for starts, ends, hashes in groups
            ]
        [(_, _, root)] = nodes
        expected |= {("primary", name, root), (None, name, root)}
    assert set(collect_rows(trees.levels[-1], "replica", "file", "digest")) == expected


def test_audit_locates_every_type_of_corruption(archive, tmp_path):
    primary_dir, index_df, file_entries = archive
    altered, truncated, appended, missing, *intact = file_entries
    mirror_dir = shutil.copytree(
        primary_dir, tmp_path / "mirror", ignore=shutil.ignore_patterns(missing)
    )
    corrupt_byte(mirror_dir / altered, file_entries[altered][0].start)
    corrupt_byte(mirror_dir / altered, file_entries[altered][17].end - 1)
    (mirror_dir / truncated).write_bytes(
        (primary_dir / truncated).read_bytes()[: file_entries[truncated][-2].end - 5]
    )
    (mirror_dir / appended).write_bytes(
        (primary_dir / appended).read_bytes() + b"extra"
    )

    report = audit_replicas(
        index_df, {"primary": str(primary_dir), "mirror": str(mirror_dir)}, 4
    ).collect()
    corrupt_rows = [row for row in report if row.status != "intact"]
    records = [
        (file_entries[altered][0], "altered"),
        (file_entries[altered][17], "altered"),
    ]
    records += [(file_entries[truncated][-2], "truncated")]
    records += [
        (entry, "missing")
        for entry in [file_entries[truncated][-1], *file_entries[missing]]
    ]
    expected = [
        (entry.file, entry.start, entry.end, entry.page_id, status)
        for entry, status in records
    ]
    expected.append(
        (
            appended,
            file_entries[appended][-1].end,
            file_entries[appended][-1].end,
            None,
            "appended",
        )
    )
    actual = [
        (row.file, row.start, row.end, row.page_id, row.status) for row in corrupt_rows
    ]
    assert_same_rows(actual, expected)
    assert all(
        (row.replica, row.intact_in) == ("mirror", ["primary"]) for row in corrupt_rows
    )
    assert {(row.replica, row.file) for row in report if row.status == "intact"} == {
        *[("primary", name) for name in file_entries],
        *[("mirror", name) for name in intact],
    }


def test_audit_handles_duplicate_and_incomplete_index_rows(spark, archive):
    primary_dir, _, file_entries = archive
    first, *others = (entry.asDict() for entry in file_entries[min(file_entries)])
    incomplete_entries = [
        {**others[0], name: None} for name in ("file", "ordinal", "start", "end")
    ]
    entries = [{**first, "sha256": None}, *others] * 2 + incomplete_entries
    index_df = table(spark, [list(entry.values()) for entry in entries], INDEX_SCHEMA)
    report_df = audit_replicas(
        with_extra_columns(index_df, "digest", "replica"),
        {"only": str(primary_dir)},
        256,
    )
    assert collect_rows(report_df, "status", "page_id") == [
        ("altered", first["page_id"])
    ]


def test_traverses_only_mismatched_branch(archive, tmp_path):
    primary_dir, index_df, file_entries = archive
    mirror_dir = shutil.copytree(primary_dir, tmp_path / "mirror")
    corrupt_byte(mirror_dir / min(file_entries), 100)
    roots_df, *lower_levels = traverse_mismatches(
        build_merkle_trees(index_df, {"mirror": str(mirror_dir)}, fan_out=4)
    )
    assert roots_df.count() == len(file_entries)
    assert len(lower_levels) >= 3 and {level.count() for level in lower_levels} <= {
        2,
        3,
        4,
    }


def test_empty_archive_produces_empty_report(spark, tmp_path):
    index_df = write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT)
    assert audit_replicas(index_df, {"only": str(tmp_path)}).collect() == []
