"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark are normalized the same way: ASCII letters are lowercased, and text is
tokenized on ASCII control characters, spaces and punctuation. The automaton holds every benchmark
window (word n-gram). It matches words rather than characters, which cuts it to a third of the size
and aligns each match with words in the original text.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.llm.blocks import (
    Block,
    make_byte_mask,
    records,
    find_runs,
    spread,
    with_text_metrics,
)
from panelbook.llm.ledger import filter_by_text_metrics
from panelbook.scratch import stage

WINDOW_WORDS = 10
# The automaton uses about 1.5 KB per window in every Python worker.
MAX_WINDOWS = 250_000

_WORD_PATTERN = r"[a-z0-9[^\x00-\x7F]]+"
_IS_WORD_BYTE = make_byte_mask(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_SPANS_SCHEMA = "array<struct<start: long, end: long, first_word: long, words: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}"
)


def extract_benchmark_windows(
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return distinct pairs of ``item_id`` (as a string) and ``window`` of normalized words.

    Each of the ``fields``, such as question and answer, is windowed separately. A field shorter
    than ``window_words`` produces a single window, and a field with no words produces none.
    """
    texts_df = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*[F.col(name).cast("string") for name in fields])).alias(
            "text"
        ),
    )
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        texts_df.withColumn(
            "words", F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(window_starts))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("window")
        )
        .distinct()
    )


def _encode_word_ids(word_ids: np.ndarray, vocabulary: pa.Array) -> str:
    """Encode each word ID as two characters from disjoint ranges, so matches align with words."""
    radix = math.isqrt(len(vocabulary)) + 1
    code_points = np.column_stack([1 + word_ids // radix, 1 + radix + word_ids % radix])
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _build_automaton(windows: Iterable[tuple[str | None, list[str]]]) -> tuple:
    """Return the vocabulary, the automaton, and each pattern's length and item IDs."""
    word_to_id, pattern_items = {}, defaultdict(list)
    for item_id, words in windows:
        pattern = tuple(word_to_id.setdefault(word, len(word_to_id)) for word in words)
        pattern_items[pattern] += [] if item_id is None else [item_id]
    vocabulary = pa.array(list(word_to_id), pa.string())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(pattern_items):
        automaton.add_word(_encode_word_ids(np.array(pattern), vocabulary), pattern_id)
    automaton.make_automaton()
    return (
        vocabulary,
        automaton,
        np.array(list(map(len, pattern_items)), int),
        list(pattern_items.values()),
    )


def _scan_block(
    matcher: tuple, block: Block, prior_item_ids: pa.Array, prior_spans: pa.Array
) -> dict:
    vocabulary, automaton, pattern_lengths, pattern_items = matcher
    lowercase_block = block.lowered()
    word_starts, word_ends = find_runs(_IS_WORD_BYTE[lowercase_block.data])
    word_text_indices = block.owners(word_starts)
    # One token per word. An out-of-vocabulary token before each text stops cross-text matches.
    text_offsets = np.searchsorted(word_starts, block.bounds[:-1]) + np.arange(
        1, len(block) + 1
    )
    tokens = np.full(len(word_starts) + len(block), len(vocabulary))
    word_ids = pc.index_in(
        lowercase_block.pieces(word_starts, word_ends), vocabulary
    ).fill_null(len(vocabulary))
    tokens[np.arange(len(word_starts)) + word_text_indices + 1] = word_ids.to_numpy()

    matches = (
        automaton.iter(_encode_word_ids(tokens, vocabulary)) if pattern_items else ()
    )
    last_char_indices, pattern_ids = (
        np.fromiter(chain.from_iterable(matches), int).reshape(-1, 2).T
    )
    match_ends = last_char_indices // 2 + 1
    start_counts = np.bincount(
        match_ends - pattern_lengths[pattern_ids], minlength=len(tokens) + 1
    )
    is_hit = (
        np.cumsum(start_counts - np.bincount(match_ends, minlength=len(tokens) + 1)) > 0
    )
    flat_prior_spans = prior_spans.flatten()
    span_starts = (
        text_offsets[prior_spans.value_parent_indices()]
        + flat_prior_spans.field("first_word").to_numpy()
    )
    is_hit[
        spread(span_starts, span_starts + flat_prior_spans.field("words").to_numpy())[1]
    ] = True

    item_ids = [set(ids) for ids in prior_item_ids.to_pylist()]
    match_text_indices = np.searchsorted(text_offsets, match_ends) - 1
    for text_index, pattern_id in set(
        zip(match_text_indices.tolist(), pattern_ids.tolist())
    ):
        item_ids[text_index].update(pattern_items[pattern_id])

    span_starts, span_ends = find_runs(is_hit)
    span_text_indices = np.searchsorted(text_offsets, span_ends) - 1
    start_char, end_char = block.code_points(
        word_starts[span_starts - span_text_indices - 1],
        word_ends[span_ends - span_text_indices - 2],
    )
    spans = records(
        start=start_char,
        end=end_char,
        first_word=span_starts - text_offsets[span_text_indices],
        words=span_ends - span_starts,
    )
    return {
        "n_words": block.sum_per_text(word_text_indices),
        "n_hit": block.sum_per_text(span_text_indices, span_ends - span_starts),
        "item_ids": list(map(sorted, item_ids)),
        "spans": block.list_per_text(span_text_indices, spans),
    }


def _with_matches(
    docs: DataFrame, windows: Iterable, prior_item_ids: Column, prior_spans: Column
) -> DataFrame:
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        _build_automaton(windows)
    )
    return with_text_metrics(
        docs,
        lambda: partial(_scan_block, broadcast_matcher.value),
        _FINDINGS_SCHEMA,
        prior_item_ids,
        prior_spans,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """Flag the words in each text that are covered by a matching benchmark window. Adds:

    - ``n_words``, ``n_hit`` (the number of flagged words) and ``contaminated`` (``n_hit > 0``).
    - ``item_ids``: the benchmark items with a matching window, sorted as strings.
    - ``spans``: each run of flagged words, with ``start`` and exclusive ``end`` in code points of
      the original text, the ``first_word`` index and the number of ``words``.

    The automaton is broadcast and each text is scanned once, without a shuffle. A benchmark with
    more than ``max_windows`` windows takes several checkpointed passes, with the same result.

    Each row's result depends only on its full text, so duplicate rows get identical results. Null
    and empty texts have no words and are clean, as is every text if the benchmark is empty. Items
    that share an ID count as one; an item with a null ID flags words but is not listed. Existing
    columns with the output names are overwritten. Empty input returns an empty result.
    """
    windows_df = extract_benchmark_windows(benchmark, fields, window_words)
    window_batches = batched(
        stage(windows_df, "windows").toLocalIterator(), max_windows
    )
    empty_matches = F.array().cast("array<string>"), F.array().cast(_SPANS_SCHEMA)
    matches_df = _with_matches(docs, next(window_batches, ()), *empty_matches)
    for window_batch in window_batches:
        matches_df = _with_matches(
            stage(matches_df, "matches"),
            window_batch,
            F.col("item_ids"),
            F.col("spans"),
        )
    return matches_df.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`. Others are unchanged, duplicates included."""
    detect_contamination = partial(find_contamination, benchmark=benchmark, **options)
    return filter_by_text_metrics(docs, detect_contamination, ~F.col("contaminated"))
