"""Tests for text blocks and for computing text metrics on them in Spark."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from panelbook.llm.blocks import (
    BLOCK_BYTES,
    WHITESPACE,
    Block,
    iter_block_slices,
    find_runs,
)
from panelbook.llm.repetition import evaluate_repetition
from tests.builders import settings
from tests.compare import get_physical_plan
from tests.llm.corpus import documents


def test_byte_ranges_map_to_texts_and_code_points():
    block = Block(pa.array(["skipped", "é 😀x", "", "b"])[1:])
    starts, ends = find_runs(~WHITESPACE[block.data])
    assert block.pieces(starts, ends).to_pylist() == ["é", "😀x", "b"]
    assert block.owners(starts).tolist() == [0, 0, 2]
    assert np.transpose(block.code_points(starts, ends)).tolist() == [
        [0, 1],
        [2, 4],
        [0, 1],
    ]


def test_blocks_keep_texts_whole_and_exceed_size_limit_by_at_most_one_text():
    sizes = [10, BLOCK_BYTES // 2, 3 * BLOCK_BYTES, 0, 10]
    slices = iter_block_slices(pa.array(["x" * size for size in sizes]))
    assert [sizes[block_slice] for block_slice in slices] == [sizes[:3], sizes[3:]]
    assert list(iter_block_slices(pa.array([], pa.string()))) == []


def test_filter_on_metric_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        evaluate_repetition(documents(spark, ["text"])).filter("kept")
    )
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF2062")).cast("string").alias("text")
    )
    assert evaluate_repetition(malformed_df).select(
        "n_words", "word_chars"
    ).first() == (2, 3)


def test_arrow_batch_size_is_capped_unless_already_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {conf_key: "1g"}):
        evaluate_repetition(documents(spark, []))
        assert spark.conf.get(conf_key) == "1g"
        spark.conf.unset(conf_key)
        evaluate_repetition(documents(spark, []))
        assert spark.conf.get(conf_key) == str(7 * BLOCK_BYTES)
