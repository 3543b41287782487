"""Tests for the predefined corpus queries, using DuckDB as a reference for columns expressible in SQL."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from panelbook.llm import queries, queries_sql
from panelbook.sources.tables import table_path
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repetition_rules, queries_sql.REPETITION_COUNTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_HITS),
        (queries.secret_findings, queries_sql.BASE_SECRET_COUNTS),
    ],
    ids=["repetition", "contamination", "secrets"],
)
def test_query_matches_reference_sql(spark, small_folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(small_folder, name)}'"
            )
        expected = connection.sql(statement)
        assert_same_rows(
            collect_rows(query(spark, small_folder), *expected.columns),
            expected.fetchall(),
        )


def test_secret_digest_matches_base_spans(spark, small_folder):
    for row in queries.secret_findings(spark, small_folder).collect():
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("novel")
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()


def test_mixture_matches_domain_weights(spark, large_folder):
    mixture_df = queries.source_mixture(spark, large_folder)
    tokens = dict(
        collect_rows(
            mixture_df.groupBy("domain").agg(F.sum("n_tokens").alias("tokens"))
        )
    )
    weights = queries.MIXTURE_CONFIG.weights["domain"]
    tokens_per_weight = sum(tokens.values()) / sum(weights.values())
    assert tokens == pytest.approx(
        {name: weights[name] * tokens_per_weight for name in weights}, rel=0.02
    )


def test_every_document_is_sharded_with_size_and_checksum(spark, small_folder):
    texts = collect_rows(
        queries.read_corpus_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    sharded_rows = queries.stratified_shards(spark, small_folder).collect()
    assert sorted(row[:3] for row in sharded_rows) == sorted(expected)
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_sentence_token_counts_sum_to_document_total(spark, small_folder):
    sentences_df = queries.sentence_token_counts(spark, small_folder)
    totals_df = sentences_df.groupBy("doc_id", "n_tokens").agg(
        F.sum("tokens").alias("attributed")
    )
    assert totals_df.filter("attributed = n_tokens").count() == (
        queries.read_corpus_table(spark, small_folder, "documents").count()
    )
