"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines.

Words are delimited by ASCII whitespace, and only code points inside words count as characters.
A word n-gram is *duplicated* if it occurs at least twice in the same text. *Coverage* is the
fraction of characters inside any occurrence, including the first, with overlaps counted once.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.llm.blocks import (
    LINE_FEED,
    WHITESPACE,
    Block,
    make_byte_mask,
    find_runs,
    splitmix64,
    prefix_sums,
    with_text_metrics,
)
from panelbook.llm.ledger import filter_by_text_metrics

# Maximum allowed coverage by n-gram length. Long prose repeats most of its bigrams, so the limits
# for short n-grams only catch degenerate repetition.
NGRAM_LIMITS = {2: 0.90, 3: 0.70, 4: 0.50, 5: 0.30, 7: 0.26, 10: 0.22}
LINE_LIMIT = 0.20

# Base rule: a minimum word count and a cap on the share of words in duplicated base-length n-grams.
MIN_WORDS = 10
BASE_LENGTH = 5
MAX_REPEAT_PERCENT = 20

_IS_SYMBOL = make_byte_mask(b"#*$%&|<>")
_RADIX = 0x9E3779B97F4A7C15
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _RollingHash:
    """A polynomial rolling hash modulo 2^64 that hashes a window of any length in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        def powers(radix: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), radix, np.uint64))

        self._totals = prefix_sums(splitmix64(values) * powers(_RADIX))
        self._shifts = powers(pow(_RADIX, -1, 1 << 64))

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._totals[starts + length] - self._totals[starts]) * self._shifts[
            starts
        ]


def _factorize_ranges(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Encode byte ranges as integer ids, equal only for identical content in the same text."""
    content_ids = block.pieces(starts, ends).dictionary_encode().indices.to_numpy()
    return (block.owners(starts) + 1) << 32 | content_ids


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _compute_repetition_metrics(
    lengths: Sequence[int], block: Block
) -> dict[str, np.ndarray]:
    starts, ends = find_runs(~WHITESPACE[block.data])
    text_indices = block.owners(starts)
    char_starts, char_ends = block.code_points(starts, ends)
    char_offsets = prefix_sums(char_ends - char_starts)
    metrics = {
        "n_words": block.sum_per_text(text_indices),
        "word_chars": block.sum_per_text(text_indices, char_ends - char_starts),
        "n_symbols": block.sum_per_text(
            block.owners(np.flatnonzero(_IS_SYMBOL[block.data]))
        ),
    }

    def compute_coverage(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        covered_chars = block.sum_per_text(
            text_indices[start], char_offsets[end] - char_offsets[start]
        )
        return covered_chars / np.maximum(metrics["word_chars"], 1)

    rolling_hash = _RollingHash(_factorize_ranges(block, starts, ends))
    text_ends = np.cumsum(metrics["n_words"])
    # An n-gram can only be duplicated if its prefix is, so each length prunes the next's candidates.
    ngram_starts = np.arange(len(starts))
    for length in sorted({BASE_LENGTH, *lengths}):
        ngram_starts = ngram_starts[
            ngram_starts + length <= text_ends[text_indices[ngram_starts]]
        ]
        ngram_starts = ngram_starts[
            _is_duplicate(rolling_hash.windows(ngram_starts, length))
        ]
        clipped_ends = np.minimum(
            ngram_starts + length, np.append(ngram_starts[1:], len(starts))
        )
        metrics[f"dup_{length}gram_share"] = compute_coverage(
            ngram_starts, clipped_ends
        )
        if length == BASE_LENGTH:
            metrics["n_repeat_words"] = block.sum_per_text(
                text_indices[ngram_starts], clipped_ends - ngram_starts
            )

    line_spans = find_runs(block.data != LINE_FEED)
    first_word, end_word = np.searchsorted(starts, line_spans)
    is_dup_line = first_word < end_word
    is_dup_line[
        np.unique(_factorize_ranges(block, *line_spans), return_index=True)[1]
    ] = False
    metrics["n_dup_lines"] = block.sum_per_text(text_indices[first_word[is_dup_line]])
    metrics["dup_line_share"] = compute_coverage(
        first_word[is_dup_line], end_word[is_dup_line]
    )
    return metrics


def _first_failed_rule(limits: Mapping[str, float]) -> Column:
    n_words = F.col("n_words")
    return F.coalesce(
        F.when(n_words < MIN_WORDS, "n_words"),
        F.when(
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words,
            "n_repeat_words",
        ),
        *[F.when(F.col(name) > limit, name) for name, limit in limits.items()],
    )


def evaluate_repetition(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Compute repetition metrics for each text and flag the rows that pass as ``kept``. Adds:

    - ``n_words``, ``word_chars`` and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_repeat_words``: the number of words inside duplicated 5-grams.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line, and
      ``dup_line_share``, their fraction of the characters.
    - ``dup_<n>gram_share``: the coverage for each length in ``ngram_limits``.
    - ``rejected_by``: the first metric that violates its limit, or null if the text is ``kept``.
    - ``base_failed``: true if the text has under ten words or over 20% of them are repeat words.

    Results depend only on the full text, so duplicate rows get identical results and nulls in other
    columns have no effect. A null or empty text has 0 for every metric and fails the base rule. A
    metric exactly at its limit passes. Existing columns with these names are overwritten. Empty
    input produces empty output.
    """
    lengths = sorted(ngram_limits)
    if any(length < 1 for length in lengths):
        raise ValueError("An n-gram has at least one word.")
    limits = {f"dup_{length}gram_share": ngram_limits[length] for length in lengths}
    limits["dup_line_share"] = line_limit
    ddl_fields = [
        *[f"{name} long" for name in _COUNT_COLUMNS],
        *[f"{name} double" for name in limits],
    ]
    with_metrics = with_text_metrics(
        docs,
        lambda: partial(_compute_repetition_metrics, lengths),
        ", ".join(ddl_fields),
    )
    failed_rule = _first_failed_rule(limits)
    return with_metrics.withColumns(
        {
            "base_failed": failed_rule.isNotNull()
            & failed_rule.isin("n_words", "n_repeat_words"),
            "kept": failed_rule.isNull(),
            "rejected_by": failed_rule,
        }
    )


def drop_repetitive(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition` unchanged, including duplicate rows."""
    return filter_by_text_metrics(
        docs, lambda df: evaluate_repetition(df, ngram_limits, line_limit), "kept"
    )
