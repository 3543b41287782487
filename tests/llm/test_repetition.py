"""Tests for repetition metrics, using a pure-Python n-gram count as a reference."""

import random
import re
from collections import Counter

import pytest

from panelbook.llm.repetition import (
    LINE_LIMIT,
    NGRAM_LIMITS,
    drop_repetitive,
    evaluate_repetition,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_extra_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def covered_words(words: list[str], ngram_size: int) -> list[str]:
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return [
        words[i]
        for i in {start + offset for start in starts for offset in range(ngram_size)}
    ]


def reference_repetition_metrics(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    word_chars = len("".join(words))
    dup_line_chars = sum(
        (count - 1) * len("".join(WORD_PATTERN.findall(line)))
        for line, count in line_counts.items()
    )
    shares = {
        n: len("".join(covered_words(words, n))) / max(word_chars, 1)
        for n in NGRAM_LIMITS
    }
    n_repeat_words = len(covered_words(words, 5))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    within_limits = all(shares[n] <= NGRAM_LIMITS[n] for n in shares)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": n_repeat_words,
        "dup_line_share": dup_line_chars / max(word_chars, 1),
        **{f"dup_{n}gram_share": share for n, share in shares.items()},
        "base_failed": base_failed,
        "kept": not base_failed
        and within_limits
        and dup_line_chars / word_chars <= LINE_LIMIT,
    }


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "😀#", " ", " ", " ", "\n", "\r\n", "\t"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)
    ]
    long_text = generate_text(1, 200_000) + "\n" + generate_text(1, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(2, 50),
        generate_text(2, 50),
        long_text,
    ]
    actual = collect_by_doc_id(
        evaluate_repetition(documents(spark, texts)).drop("text")
    )
    for doc_id, text in enumerate(texts):
        expected = reference_repetition_metrics(text or "")
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_each_rule_rejects_violating_text(spark):
    distinct_words = [f"w{i:03d}" for i in range(100)]
    texts_by_rule = {
        "n_words": " ".join(distinct_words[:9]),
        "n_repeat_words": " ".join(distinct_words[:44] + distinct_words[:5]),
        "dup_2gram_share": " ".join(word for word in distinct_words for _ in range(3)),
        "dup_line_share": "\n".join(f"{word}\nsubscribe" for word in distinct_words),
        None: " ".join(distinct_words[:45] + distinct_words[:5]),
    }
    actual = collect_by_doc_id(
        evaluate_repetition(documents(spark, texts_by_rule.values()))
    )
    assert [actual[doc_id].rejected_by for doc_id in range(5)] == list(texts_by_rule)
    assert [actual[doc_id].base_failed for doc_id in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_row = (None, generate_text(3, 40), None, None)
    docs = with_extra_columns(
        table(spark, [valid_row, valid_row, (1, None, "en", "web")]), "KEPT", "n_words"
    )
    assert sorted(row.kept for row in evaluate_repetition(docs).collect()) == [
        False,
        True,
        True,
    ]
    assert drop_repetitive(docs).collect() == docs.filter("doc_id is null").collect()
    assert drop_repetitive(docs).columns == docs.columns
    assert drop_repetitive(docs.select("text")).count() == 2
    assert evaluate_repetition(documents(spark, [])).collect() == []


def test_rejects_zero_ngram_size(spark):
    with pytest.raises(ValueError, match="at least one word"):
        evaluate_repetition(documents(spark, []), {0: 0.5})
