"""Tests for PPM code lengths against a byte-by-byte reference coder, and for held-out accuracy."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelbook.llm.language import fit_context_trees, identify_languages
from panelbook.llm.queries import language_predictions
from panelbook.llm.seeded_order import with_sampling_key, sample_examples
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_extra_columns,
)

# Two synthetic languages.
TRAINING_TEXTS = {
    "aa": [generate_text(1, 300), generate_text(2, 5), "x"],
    "bb": [generate_text(3, 300, "čžñbdk漢"), "Ab\nab abc"],
}


def reference_code_length(text: str, training_texts: list[str], order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for length in range(min(order, i) + 1):
                counts_by_context[data[i - length : i]][byte] += 1
    data, bits = text.encode(), 0.0
    for i, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, i), -1, -1):
            if counts := counts_by_context.get(data[i - length : i]):
                total = sum(
                    counts[symbol] for symbol in counts.keys() - excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if counts[byte]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def examples(spark):
    rows = [
        (None, text, lang, None)
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    return table(
        spark, [*rows, rows[0], (1, "unlabelled", None, "web"), (2, None, "cc", "web")]
    )


@pytest.fixture(scope="module")
def trees(spark):
    return fit_context_trees(
        with_extra_columns(examples(spark), "label", "place", "gram")
    )


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference_coder(spark, trees, order):
    model = trees if order == trees.order else fit_context_trees(examples(spark), order)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(4, 200),
        generate_text(5, 200, "čžñbdk漢"),
        *TRAINING_TEXTS["aa"],
        "Ab\nac",
    ]
    results = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        expected = {
            lang: reference_code_length(text or "", lang_texts, order)
            for lang, lang_texts in TRAINING_TEXTS.items()
        }
        assert results[doc_id].code_bits == pytest.approx(expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark, trees):
    mostly_bb_text = f"{generate_text(6, 2000)} {generate_text(7, 200_000, 'čžñbdk漢')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 😀"),
        (4, mostly_bb_text),
        *[(None, "bako tisu")] * 2,
    ]
    docs_df = with_extra_columns(
        table(spark, rows, "doc_id long, text string"), "score", "code_bits"
    )
    actual = collect_rows(identify_languages(docs_df, trees), "lang_pred", "score")
    assert actual == [
        *[("und", 0.0)] * 3,
        ("bb", 1.0),
        *[("aa", pytest.approx(1, abs=0.01))] * 2,
    ]
    assert identify_languages(documents(spark, []), trees).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_df = table(spark, [(1, "same", "zz", None), (2, "same", "yy", None)])
    for training_df, expected in (
        (same_text_df, ("yy", 0.5)),
        (documents(spark, []), ("und", 0.0)),
    ):
        predictions_df = identify_languages(
            same_text_df, fit_context_trees(training_df)
        )
        assert collect_rows(predictions_df, "lang_pred", "score") == [expected] * 2


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(i, f"{i:0100d}", "rare" if i < 30 else "common", None) for i in range(900)]
    docs_df = with_sampling_key(table(spark, rows * 2), F.col("lang").alias("label"))
    sample, repartitioned_sample = (
        sorted(collect_rows(sample_examples(input_df, 4050, per_label=True)))
        for input_df in (docs_df, docs_df.repartition(7))
    )
    assert sample == repartitioned_sample
    assert Counter(label for label, _ in set(sample)) == {"rare": 21, "common": 21}


def test_held_out_accuracy_meets_threshold(spark, small_folder):
    ground_truth_df = spark.read.parquet(f"{small_folder}/documents.parquet")
    held_out_df = (
        language_predictions(spark, small_folder)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert held_out_df.agg(F.avg(is_correct)).first()[0] >= 0.98
