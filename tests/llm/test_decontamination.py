"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from panelbook.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        WORD_PATTERN.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
    )


def reference_contamination_scan(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            item_words[i : i + length]
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for i in range(len(words)):
            if words[i : i + length] in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item) for item in matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("max_windows", [1000, 30])
def test_single_and_multi_pass_scans_match_reference(spark, max_windows):
    rng = random.Random(1)

    def generate_random_text(num_words: int) -> str:
        vocabulary = ["a", "B", "ab", "é", "É", "7"]
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(i % 12, generate_random_text(rng.randrange(3, 12))) for i in range(16)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "one"),
        (None, "two words"),
        (23, items[0][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_random_text(rng.randrange(60)) for _ in range(150)],
    ]
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, ["text"], 4, max_windows
    )
    expected = [
        (doc_id, *reference_contamination_scan(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    assert sorted(collect_rows(result_df, *columns)) == expected


def test_span_offsets_refer_to_original_text(spark):
    question = "which of these eleven little words is the very last one"
    quoted = "WHICH of -- these eleven,\nlittle words is the very last"
    texts = [
        f"😀 é {generate_text(1, 200_000)} ({quoted}) Größe 42!",
        question[:28],
        question[29:],
    ]
    benchmark_df = table(
        spark, [(1, question, "größe 42")], "item_id long, q string, a string"
    )
    results = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark_df, fields=["q", "a"])
    )
    assert [texts[0][span.start : span.end] for span in results[0].spans] == [
        f"{quoted}) Größe 42"
    ]
    assert (results[0].n_hit, results[1].n_hit, results[2].n_hit) == (12, 0, 0)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, "a clean text", None, None)] * 2 + [
        (1, "the Answer", "en", "web")
    ] * 2
    docs_df = with_extra_columns(
        table(spark, rows), "contaminated", "spans", "item_ids"
    )
    benchmark_df = table(spark, [(1, "answer")], ITEMS_SCHEMA)
    assert sorted(collect_rows(find_contamination(docs_df, benchmark_df), "n_hit")) == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id is null").collect()
    )
    assert drop_contaminated(docs_df, table(spark, [], ITEMS_SCHEMA)).count() == 4
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
