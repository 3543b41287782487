"""Tests for token attribution, using a brute-force interval join of tokens and sections as a reference."""

import os
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelbook.llm.token_counts import (
    PARAGRAPH_PATTERN,
    ATTRIBUTION_RULES,
    count_tokens_by_field,
    count_tokens_by_section,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_extra_columns,
)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SPAN_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name: string, start: int, end: int>>"
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 80),
    "It's <|endoftext|>...  Or not?!\n\n𝄞 ok",
    f"a{' ' * 700}b",
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def offsets():
    """Return a function that gets token offsets from ``tokenizers``, using the ``BPE_RANKS_FILE`` vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_attribution(
    token_offsets: list[tuple], spans: list[tuple], rule: str
) -> tuple:
    counts = [0.0] * len(spans)
    n_crossing = 0
    n_outside = 0
    for start, end in token_offsets:
        overlap_sizes = [
            min(end, span_end) - max(start, span_start)
            for span_start, span_end in spans
        ]
        overlaps = [(size, i) for i, size in enumerate(overlap_sizes) if size > 0]
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        for size, i in overlaps:
            counts[i] += {
                "largest": (size, i) == max(overlaps),
                "first": (size, i) == overlaps[0],
                "proportional": size / sum(size for size, _ in overlaps),
            }[rule]
    return len(token_offsets), n_crossing, n_outside, pytest.approx(counts)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_reference_interval_join(spark, offsets, rule):
    rng, rows = random.Random(2), []
    for doc_id, text in enumerate(TEXTS):
        boundaries = sorted(rng.choices(range(len(text or "") + 1), k=12))
        spans = [
            ("part", *span)
            for span in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, spans))
    actual = collect_by_doc_id(
        count_tokens_by_section(
            table(spark, rows, SPAN_DOCUMENTS_SCHEMA),
            BPE_RANKS_FILE,
            F.col("spans"),
            rule,
        )
    )
    for doc_id, text, spans in rows:
        row = actual[doc_id]
        counts = [section.tokens for section in actual[doc_id].sections]
        expected = reference_token_attribution(
            offsets(text), [span[1:] for span in spans], rule
        )
        assert (row.n_tokens, row.n_crossing, row.n_outside, counts) == expected


@pytest.mark.parametrize(
    "name", [BPE_RANKS_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_sentence_token_counts_sum_to_full_text_count(spark, offsets, name):
    encode = offsets
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    elif name.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
        encode = tokenizer.encode
    for row in count_tokens_by_section(
        documents(spark, TEXTS), tokenizer_path(name)
    ).collect():
        text = row.text or ""
        assert (
            row.n_tokens
            == len(encode(text))
            == sum(section.tokens for section in row.sections)
        )
        assert (
            "".join(text[section.start : section.end] for section in row.sections)
            == text
        )


def test_fields_are_tokenized_after_concatenation(spark):
    df = table(
        spark, [("the hou", "se is", None)], "prompt string, answer string, note string"
    )
    for rule, expected in (
        ("largest", [2, 1, 0]),
        ("proportional", [1 + 4 / 6, 1 + 2 / 6, 0]),
    ):
        row = count_tokens_by_field(df, BPE_RANKS_FILE, df.columns, "", rule).first()
        assert [section.name for section in row.sections] == df.columns
        assert [section.tokens for section in row.sections] == pytest.approx(expected)
    assert count_tokens_by_field(df, BPE_RANKS_FILE, df.columns).first().n_outside == 2


def test_clips_invalid_spans_and_names_sections_from_regex_groups(spark):
    spans = [
        ("late", 6, 99),
        ("early", -5, 9),
        ("inner", 2, 4),
        ("null", None, 3),
        None,
    ]
    docs = table(
        spark,
        [(1, "one two three", spans), (2, "no spans", None)],
        SPAN_DOCUMENTS_SCHEMA,
    )
    actual = collect_by_doc_id(
        count_tokens_by_section(docs, BPE_RANKS_FILE, F.col("spans"))
    )
    non_empty_sections = [
        tuple(section) for section in actual[1].sections if section.start < section.end
    ]
    assert non_empty_sections == [("early", 0, 9, 2.0), ("late", 9, 13, 1.0)]
    assert (actual[2].n_outside, actual[2].sections) == (2, [])

    row = count_tokens_by_section(
        docs, BPE_RANKS_FILE, r"(?P<title>^\w+)|(?P<body>.+)"
    ).first()
    assert [(section.name, section.tokens) for section in row.sections] == [
        ("title", 1),
        ("body", 2),
    ]


def test_handles_long_texts_edge_case_rows_and_column_name_collisions(spark):
    texts = ["word\n" * 250_000, " " * 1_100_000 + "x", "a" * 1_100_000, None, None]
    docs = with_extra_columns(
        table(spark, [(None, text, None, None) for text in texts]), "n_tokens"
    )
    counts = collect_rows(
        count_tokens_by_section(docs, BPE_RANKS_FILE, PARAGRAPH_PATTERN), "n_tokens"
    )
    assert counts == [(500_000,), (1_100_000,), (275_000,), (0,), (0,)]
    assert count_tokens_by_section(documents(spark, []), BPE_RANKS_FILE).collect() == []
    with pytest.raises(ValueError, match=re.escape(", ".join(ATTRIBUTION_RULES))):
        count_tokens_by_section(docs, BPE_RANKS_FILE, rule="nearest")
