"""Detect credentials in text using regular expressions and compression-based scoring.

Three base patterns match common credential formats. In addition, any long string in a sensitive
context is a *candidate*. Its *novelty* is the number of bytes per character that it adds to the
Zstandard-compressed size of the surrounding text, using a dictionary of the corpus's words and
identifier parts. Ordinary identifiers compress well because their parts already appear in the
dictionary or the surrounding code. Random keys compress poorly and are reported.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbook.llm.blocks import (
    Block,
    iter_block_slices,
    make_byte_mask,
    map_text_batches,
    find_runs,
    with_text_metrics,
)
from panelbook.scratch import stage

# Kind -> (pattern, minimum secret length). The secret is the last group, or else the whole match.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*BASE_PATTERNS, NOVEL_KIND)

MIN_NOVELTY = 0.9
DICTIONARY_WORDS = 8192

# A string is sensitive if it follows a credential keyword or the username part of a URL.
_KEYWORD_PATTERN = (
    r"(?i:auth(?:[^o]|ori)|bearer|cookie|credential|key|pass(?:phrase|wd|word)|pwd|secret|session"
    r"|signature|token)|://[\w.-]+:"
)
# Prefixes that identify vendor-issued tokens.
_VENDOR_PREFIX_PATTERN = r"AIza|eyJ|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"
_CANDIDATE_PATTERN = r"[\w+/-]{12,}(?:\.[\w+/-]+)*=*"
_MAX_KEYWORD_DISTANCE = 48
_CONTEXT_CHARS = 256
# Zstandard does not search for matches in the last bytes of a block.
_PADDING = bytes(64)

_IS_LOWER = make_byte_mask(range(ord("a"), ord("z") + 1))
_IS_UPPER = make_byte_mask(range(ord("A"), ord("Z") + 1))
_PART_LENGTH_BOUNDS = (3, 24)
_FINDINGS_SCHEMA = """findings array<struct<
    kind: string, start: long, end: long, novelty: double, match_start: long>>"""

_Span = tuple[int, int]
_Finding = tuple[str, int, int, float | None, int]


def _iter_matching_texts(block: Block, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (row, text) pairs that match, prefiltered in Arrow as it is much faster than Python."""
    rows = pc.indices_nonzero(pc.match_substring_regex(block.texts, pattern))
    return zip(rows.to_pylist(), block.texts.take(rows).to_pylist())


def _find_candidates(block: Block) -> Iterator[tuple[int, str, list[_Span]]]:
    keyword_re, vendor_re, candidate_re = (
        re.compile(pattern, re.ASCII)
        for pattern in (_KEYWORD_PATTERN, _VENDOR_PREFIX_PATTERN, _CANDIDATE_PATTERN)
    )

    def is_sensitive(text: str, start: int, value: str) -> bool:
        before = text[max(start - _MAX_KEYWORD_DISTANCE, 0) : start].rpartition("\n")[2]
        # A long word can also follow "key" in prose, so require an assignment or a digit.
        is_value = before.rstrip(" \"'").endswith((":", "=")) or any(
            map(str.isdigit, value)
        )
        return bool(vendor_re.match(value) or is_value and keyword_re.search(before))

    for row, text in _iter_matching_texts(
        block, f"{_KEYWORD_PATTERN}|{_VENDOR_PREFIX_PATTERN}"
    ):
        matches = candidate_re.finditer(text)
        spans = [
            match.span()
            for match in matches
            if is_sensitive(text, match.start(), match[0])
        ]
        yield row, text, spans


def _mask_spans(text: str, spans: list[_Span], mask_char: str) -> str:
    """Replace each character inside ``spans`` with ``mask_char``. Spans must be sorted by start."""
    parts, cursor = [], 0
    for start, end in spans:
        parts += text[cursor:start], mask_char * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _count_identifier_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    def count_parts(block: Block) -> pa.Array:
        texts = block.texts.to_pylist()
        for row, text, spans in _find_candidates(block):
            texts[row] = _mask_spans(text, spans, " ")
        masked = Block(pa.array(texts, pa.string()))
        # An identifier part is a run of lowercase letters with an optional leading capital.
        starts, ends = find_runs(_IS_LOWER[masked.data])
        starts = starts - _IS_UPPER[masked.data[starts - 1]]
        in_bounds = (ends - starts).clip(*_PART_LENGTH_BOUNDS) == ends - starts
        return (
            masked.lowered().pieces(starts[in_bounds], ends[in_bounds]).value_counts()
        )

    counts = [
        count_parts(Block(batch["text"][rows]))
        for rows in iter_block_slices(batch["text"])
    ]
    table = pa.Table.from_struct_array(pa.chunked_array(counts))
    totals = table.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    yield from totals.rename_columns(["part", "uses"]).to_batches()


def build_identifier_dictionary(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> bytes:
    """Build a compression dictionary from the corpus's most frequent words and identifier parts.

    Candidates are excluded from the counts, so even a widely leaked key keeps a high novelty.
    """
    uses = F.col("uses")
    batch_counts = map_text_batches(
        docs, _count_identifier_parts, "part string, uses long"
    )
    counts = stage(batch_counts.groupBy("part").agg(F.sum(uses).alias("uses")), "parts")
    # Derive the frequency cutoff from a histogram, so that not every task has to return a top-k.
    n_more_frequent = F.sum("count").over(Window.orderBy(uses.desc())) - F.col("count")
    histogram = counts.groupBy(uses).count().withColumn("ahead", n_more_frequent)
    min_uses = histogram.filter(F.col("ahead") < max_words).agg(F.min(uses)).scalar()
    top_parts = (
        counts.filter(uses >= min_uses)
        .orderBy(uses.desc(), "part")
        .limit(max_words)
        .collect()
    )
    # Put the most frequent parts last: matches near the end of a dictionary are cheapest to encode.
    return " ".join(row.part for row in reversed(top_parts)).encode()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # These parameters store unmatched bytes as raw literals. Entropy coding only applies above a
    # certain length, and the resulting jump in size would obscure the few bytes being measured.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=17,
        window_log=20,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _compute_novelty(
    compressor: zstandard.ZstdCompressor, context: str, candidate: str
) -> float:
    """Return added bytes per character, original or lowercased if smaller, as name casing varies."""

    def compressed_size(prefix: str, value: str) -> int:
        # In a separate block, the candidate can reference the context without changing its encoding.
        stream = compressor.compressobj()
        stream.compress(prefix.encode())
        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        return len(stream.compress(f" {value}".encode() + _PADDING) + stream.flush())

    case_variants = (context, candidate), (context.lower(), candidate.lower())
    return min(
        compressed_size(prefix, value) - compressed_size(prefix, "")
        for prefix, value in case_variants
    ) / len(candidate)


def _detect_secrets(
    compressor: zstandard.ZstdCompressor, min_novelty: float, block: Block
) -> list[list[_Finding]]:
    findings = [[] for _ in range(len(block))]
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        compiled = re.compile(pattern, re.ASCII)
        for row, text in _iter_matching_texts(block, pattern):
            findings[row] += [
                (kind, *match.span(compiled.groups), None, match.start())
                for match in compiled.finditer(text)
                if len(match[compiled.groups]) >= min_length
            ]

    for row, text, spans in _find_candidates(block):
        # Mask all candidates in the context, or a repeated key would compress against its own copy.
        masked_text = _mask_spans(text, spans, " ")
        unreported = _mask_spans(
            text, sorted(finding[1:3] for finding in findings[row]), " "
        )
        for start, end in (
            span for span in spans if not unreported[slice(*span)].isspace()
        ):
            context = masked_text[end : end + _CONTEXT_CHARS]
            context += masked_text[max(start - _CONTEXT_CHARS, 0) : start]
            if (
                novelty := _compute_novelty(compressor, context, text[start:end])
            ) >= min_novelty:
                findings[row].append((NOVEL_KIND, start, end, novelty, start))
    return [
        sorted(
            row_findings,
            key=lambda finding: (finding[1], SECRET_KINDS.index(finding[0])),
        )
        for row_findings in findings
    ]


def _scan_block(
    compressor: zstandard.ZstdCompressor, min_novelty: float, block: Block
) -> dict:
    findings = _detect_secrets(compressor, min_novelty, block)
    redacted = [
        (
            _mask_spans(text.as_py(), [finding[1:3] for finding in row_findings], "*")
            if row_findings
            else None
        )
        for text, row_findings in zip(block.texts, findings)
    ]
    return {"findings": findings, "redacted": redacted}


def find_secrets(
    docs: DataFrame, dictionary: bytes, min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Scan each full text for secrets, using a :func:`build_identifier_dictionary` result. Adds:

    - ``findings``: ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start and
      then in ``SECRET_KINDS`` order. Base pattern findings of different kinds may overlap. A
      candidate that they do not cover is reported as ``novel`` if its ``novelty`` is at least
      ``min_novelty``. ``match_start`` is the start of the full match: the keyword for ``assign``,
      otherwise ``start``.
    - ``redacted``: the text with every character from ``start`` to ``end`` replaced by ``*``.

    Rows are scanned independently, so duplicate rows get identical findings. Null and empty texts
    have no findings and are left unchanged. Existing columns with these names are overwritten.
    Empty input returns an empty DataFrame.
    """
    scanned = with_text_metrics(
        docs,
        lambda: partial(_scan_block, _create_compressor(dictionary), min_novelty),
        f"{_FINDINGS_SCHEMA}, redacted string",
    )
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))
