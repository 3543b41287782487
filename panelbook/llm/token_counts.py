"""Count document tokens and attribute them to sections or fields.

Tokenizing each section separately produces different tokens than a model sees, because tokens can
cross section boundaries. Instead, the full text is encoded once and the token character spans are
joined to the section spans. A token that overlaps several sections is attributed by a rule:

- ``largest``: assign it to the section with the largest overlap, with ties going to the later one.
- ``first``: assign it to the first section that it overlaps.
- ``proportional``: split it between the sections in proportion to their character overlap.

Under every rule, the section counts plus the tokens outside all sections sum to the total.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.llm.blocks import Block, records, spread, prefix_sums, with_text_metrics
from panelbook.llm.columns import sanitize_text
from panelbook.llm.vocabularies import Encoder, read_vocabulary, create_span_encoder

ATTRIBUTION_RULES = ("largest", "first", "proportional")

# Patterns that split an entire text into sections, each including its trailing whitespace.
SENTENCE_PATTERN = r"(?=[\s\S])[^.!?\n]*[.!?]*\s*"
PARAGRAPH_PATTERN = r"(?=[\s\S])[^\n]*\n*"

_SPAN_SCHEMA = "struct<name: string, start: long, end: long>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)

# Per section in a block: text index, name, and start and end code point offsets within that text.
_Sections = tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]


def _sections_from_pattern(pattern: re.Pattern, block: Block) -> _Sections:
    matches = [list(pattern.finditer(text)) for text in block.texts.to_pylist()]
    text_indices = np.repeat(np.arange(len(block)), list(map(len, matches)))
    names = pa.array(
        [match.lastgroup for text_matches in matches for match in text_matches],
        pa.string(),
    )
    bounds = np.array(
        [
            bound
            for text_matches in matches
            for match in text_matches
            for bound in match.span()
        ],
        int,
    )
    return text_indices, names, bounds[::2], bounds[1::2]


def _sections_from_spans(_: Block, spans: pa.Array) -> _Sections:
    names, starts, ends = spans.flatten().flatten()
    has_bounds = pc.and_(starts.is_valid(), ends.is_valid())
    starts, ends = (
        pc.if_else(has_bounds, bounds, 0).to_numpy() for bounds in (starts, ends)
    )
    text_indices = pc.list_parent_indices(spans).to_numpy()
    order = np.lexsort([starts, text_indices])
    return text_indices, names.take(order), starts[order], ends[order]


def _compute_token_shares(
    rule: str, token_indices: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Return each token-section overlap's share of its token. ``token_indices`` must be ascending."""
    is_first = np.diff(token_indices, prepend=-1) > 0
    if rule == "first":
        return is_first
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    if rule == "proportional":
        return overlaps / np.add.reduceat(overlaps, group_starts)[group_ids]
    priorities = overlaps * len(token_indices) + np.arange(len(token_indices))
    return priorities == np.maximum.reduceat(priorities, group_starts)[group_ids]


def _attribute_tokens(
    encode: Encoder,
    find_sections: Callable[..., _Sections],
    rule: str,
    block: Block,
    *args: pa.Array,
) -> dict[str, object]:
    # Convert to block-wide offsets, so that a single interval join covers all texts.
    lengths = pc.utf8_length(block.texts).to_numpy()
    text_offsets = prefix_sums(lengths + 1)
    section_rows, names, starts, ends = find_sections(block, *args)
    starts, ends = (
        text_offsets[section_rows] + bounds.clip(0, lengths[section_rows])
        for bounds in (starts, ends)
    )
    ends = np.maximum.accumulate(np.maximum(starts, ends))
    starts[1:] = np.maximum(starts[1:], ends[:-1])

    token_rows, token_starts, token_ends = encode(block)
    token_starts = token_starts + text_offsets[token_rows]
    token_ends = token_ends + text_offsets[token_rows]
    non_empty = np.flatnonzero(starts < ends)
    first_section = np.searchsorted(ends[non_empty], token_starts, "right")
    n_sections = np.searchsorted(starts[non_empty], token_ends) - first_section

    crossing = np.flatnonzero(n_sections > 1)
    token_indices, section_indices = spread(
        first_section[crossing], first_section[crossing] + n_sections[crossing]
    )
    token_indices = crossing[token_indices]
    section_indices = non_empty[section_indices]
    overlaps = np.minimum(token_ends[token_indices], ends[section_indices])
    overlaps -= np.maximum(token_starts[token_indices], starts[section_indices])
    exclusive_counts = np.bincount(
        non_empty[first_section[n_sections == 1]], minlength=len(starts)
    )
    counts = exclusive_counts + np.bincount(
        section_indices,
        _compute_token_shares(rule, token_indices, overlaps),
        len(starts),
    )

    local_bounds = {
        "start": starts - text_offsets[section_rows],
        "end": ends - text_offsets[section_rows],
    }
    return {
        "n_tokens": block.sum_per_text(token_rows),
        "n_crossing": block.sum_per_text(token_rows[crossing]),
        "n_outside": block.sum_per_text(token_rows[n_sections == 0]),
        "sections": block.list_per_text(
            section_rows, records(name=names, **local_bounds, tokens=counts)
        ),
    }


def _with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    rule: str,
    find_sections: Callable,
    text: str | Column,
    *spans: Column,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule is one of {', '.join(ATTRIBUTION_RULES)}.")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )

    def create_counter() -> Callable:
        return partial(
            _attribute_tokens,
            create_span_encoder(*vocabulary.value),
            find_sections,
            rule,
        )

    return with_text_metrics(docs, create_counter, _COUNTS_SCHEMA, *spans, text=text)


def count_tokens_by_section(
    docs: DataFrame,
    tokenizer_path: str,
    sections: str | Column = SENTENCE_PATTERN,
    rule: str = "largest",
) -> DataFrame:
    """Tokenize each full text and attribute the token counts to its sections. Adds:

    - ``n_tokens``, of which ``n_crossing`` overlap several sections and ``n_outside`` overlap none.
    - ``sections``, in text order: ``name``, ``start``, exclusive ``end`` and ``tokens``.

    ``sections`` is either a regular expression whose matches are the sections, named after their
    last named group, or an array column of ``name``, ``start`` and ``end`` in code points. Spans
    are clipped to the text, and overlapping characters belong to the earlier span. A span with null
    or reversed bounds is empty. A token that encodes part of a character overlaps that character.

    Rows are processed independently, so duplicate rows get identical counts. Null and empty texts
    have no tokens. Existing columns with these names are overwritten. Empty input returns an empty
    DataFrame.
    """
    if isinstance(sections, str):
        find_sections = partial(_sections_from_pattern, re.compile(sections))
        return _with_token_counts(docs, tokenizer_path, rule, find_sections, "text")
    spans = sections.cast(f"array<{_SPAN_SCHEMA}>")
    return _with_token_counts(
        docs, tokenizer_path, rule, _sections_from_spans, "text", spans
    )


def count_tokens_by_field(
    df: DataFrame,
    tokenizer_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens like :func:`count_tokens_by_section`, over the concatenation of ``fields``.

    Each field becomes a section with the same name. Null fields are treated as empty, and
    separators do not belong to any section.
    """
    values = [sanitize_text(name) for name in fields]
    strides = [F.length(value) + len(separator) for value in values[:-1]]
    spans = [
        F.struct(F.lit(name), start, start + F.length(value)).cast(_SPAN_SCHEMA)
        for name, value, start in zip(
            fields, values, accumulate(strides, initial=F.lit(0))
        )
    ]
    text = F.concat_ws(separator, *values)
    return _with_token_counts(
        df, tokenizer_path, rule, _sections_from_spans, text, F.array(*spans)
    )
