"""Deobfuscation of leetspeak, inserted separators and repeated letters with a noisy-channel model.

The *channel* distorts an intended word into an observed form: ``1d10t``, ``i.d.i.o.t``,
``idiooot``. Each observed character has a few *candidates*, each with a cost, which together form a
lattice. The Viterbi algorithm finds the path that minimizes the sum of these costs and the
surprisal under a character language model. All costs are negative natural log probabilities.

The language model resets at each word boundary. Unambiguous spans therefore have a single path and
split a text into many small lattices, which are decoded as a batch.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.llm.blocks import (
    Block,
    iter_block_slices,
    map_text_batches,
    find_runs,
    spread,
    prefix_sums,
    with_text_metrics,
)

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Separators inserted between letters to split a word, up to three in a row.
FILLER_CHARS = " *,-./_~"

_LEET_COST = 2.5
_SYMBOL_COST = 7.0
_PUNCTUATION_COST = 2.0
_GAP_COST = 4.0
# In spaced-out text, word boundaries rarely use the same separator as the gaps between letters.
_HIDDEN_BOUNDARY_COST = 7.0
_DOUBLING_COST = 4.0
_RUN_COST = 0.5
# A word with a character whose surprisal exceeds this may have doubled letters or be split.
_SUSPICIOUS_COST_THRESHOLD = 7.0

# Model alphabet: 0 is a word boundary, 1 to 26 are a to z, and other letters hash into the rest.
_ALPHABET_SIZE = 40
_NGRAM_ORDER = 4
_NUM_STATES = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)
_CHUNK_CHARS = 128
_OVERLAP_CHARS = 32
_DROPPED = -1


def _build_symbol_table() -> np.ndarray:
    symbols = np.zeros(0x40000, np.uint8)
    for match in regex.finditer(
        r"[\p{L}\p{M}]+", "".join(map(chr, range(len(symbols))))
    ):
        symbols[slice(*match.span())] = 27 + np.arange(*match.span()) % (
            _ALPHABET_SIZE - 27
        )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols


_SYMBOLS = _build_symbol_table()
_LEET_TABLE = np.array(
    [[*map(ord, LEETSPEAK.get(chr(code), "")), 0, 0][:2] for code in range(128)]
)
_IS_FILLER = np.array([chr(code) in FILLER_CHARS for code in range(128)])


class Characters:
    """Newline-terminated texts stored in one array of code points."""

    def __init__(self, code_points: np.ndarray, bounds: np.ndarray) -> None:
        self.points, self.bounds = code_points, bounds
        self.symbols = _SYMBOLS.take(code_points, mode="clip")

    @classmethod
    def lowered(cls, block: Block) -> "Characters":
        """Create an instance from the lowercased texts of a block."""
        lowercase_block = Block(pc.utf8_lower(block.texts))
        code_points = np.frombuffer(
            str(lowercase_block.data, "utf-8").encode("utf-32-le"), "<i4"
        )
        return cls(
            code_points,
            prefix_sums(pc.utf8_length(lowercase_block.texts).to_numpy() + 1),
        )

    def texts(self, letters_only: bool = False) -> pa.Array:
        """Convert back to strings, replacing non-letters with spaces if ``letters_only`` is set."""
        code_points = (
            np.where(self.symbols > 0, self.points, ord(" "))
            if letters_only
            else self.points
        )
        joined = str(code_points, "utf-32-le")
        return pa.array(
            [joined[start : end - 1] for start, end in pairwise(self.bounds.tolist())],
            pa.string(),
        )


class _LiteralChars:
    """Character features and word boundaries of the observed text, before any decoding."""

    def __init__(self, characters: Characters) -> None:
        code_points = characters.points
        symbols = characters.symbols
        self.is_letter = symbols > 0
        self.is_leet = (_LEET_TABLE[:, 0] > 0).take(code_points, mode="clip")
        in_word = self.is_letter | self.is_leet
        self.starts, self.ends = find_runs(in_word)
        self.doubled = in_word & (code_points == np.roll(code_points, 1))
        tripled = self.doubled & np.roll(self.doubled, 1)
        self.in_run = tripled | np.roll(tripled, -1)
        # Encode each symbol and its preceding context within the word as an n-gram index.
        self.grams = symbols.astype(np.int32)
        prev_symbols = symbols
        for lag in range(1, _NGRAM_ORDER):
            prev_symbols = np.roll(prev_symbols * self.is_letter, 1)
            self.grams += prev_symbols * np.int32(_ALPHABET_SIZE**lag)


def _count_per_segment(mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment, from one start to the next."""
    next_segment_ids = np.searchsorted(starts, np.flatnonzero(mask), "right")
    return np.bincount(next_segment_ids, minlength=len(starts) + 1)[1:]


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER, np.int64)
    for row_slice in iter_block_slices(batch["text"]):
        observed = _LiteralChars(Characters.lowered(Block(batch["text"][row_slice])))
        is_obfuscated = (
            _count_per_segment(observed.is_leet | observed.in_run, observed.starts) > 0
        )
        observed.grams[
            spread(observed.starts[is_obfuscated], observed.ends[is_obfuscated] + 1)[1]
        ] = 0
        np.add.at(counts, observed.grams, 1)
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch([ngrams, counts[ngrams]], ["gram", "count"])


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model: the cost of each letter or word end given the previous three.

    N-grams are counted over the unobfuscated words of all texts, with Witten-Bell smoothing. The
    alphabet is fixed, so the model takes 10 MB regardless of corpus size.
    """
    batch_counts_df = map_text_batches(docs, _count_ngrams, "gram long, count long")
    ngram_totals = (
        batch_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        ngram_totals["gram"].to_numpy(),
        ngram_totals["count"].to_numpy(),
        _ALPHABET_SIZE**_NGRAM_ORDER,
    )
    probs = 1 / _ALPHABET_SIZE
    for backoff_level in reversed(range(_NGRAM_ORDER)):
        marginal_counts = counts.reshape([_ALPHABET_SIZE] * _NGRAM_ORDER).sum(
            tuple(range(backoff_level))
        )
        num_successors = np.maximum(
            np.count_nonzero(marginal_counts, -1, keepdims=True), 1
        )
        probs = (marginal_counts + num_successors * probs) / (
            marginal_counts.sum(-1, keepdims=True) + num_successors
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    # Additional non-letters between words carry no information, so they have zero cost.
    costs[0] = 0
    return costs


def viterbi(
    model: np.ndarray, candidates: np.ndarray, costs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the candidate at each position on the minimum-cost path through its lattice.

    Each position has a row of ``candidates`` and their ``costs``, which are infinite for unused
    entries. ``bounds`` delimits the lattices. All lattices advance in lockstep, keeping only the
    lowest-cost path into each model state. A character can be dropped only after a letter.
    """
    positions, ends = bounds[:-1], bounds[1:]
    states = np.zeros_like(positions)
    path_costs = np.zeros(len(positions))
    backpointers = []
    while len(active := np.flatnonzero(positions < ends)):
        path_indices, candidate_indices = np.nonzero(
            np.isfinite(costs[positions[active]])
        )
        parents = active[path_indices]
        positions = positions[parents]
        ends = ends[parents]
        states = states[parents]
        code_points = candidates[positions, candidate_indices]
        symbols = _SYMBOLS.take(code_points, mode="clip")
        ngrams = states * _ALPHABET_SIZE + symbols
        is_dropped = code_points == _DROPPED
        is_last = positions + 1 == ends
        surprisal = np.where(is_dropped, np.where(states > 0, 0, np.inf), model[ngrams])
        path_costs = (
            path_costs[parents] + costs[positions, candidate_indices] + surprisal
        )
        states = (
            np.where(is_dropped, states, ngrams % _NUM_STATES * (symbols > 0))
            * ~is_last
        )
        merge_keys = positions * _NUM_STATES + states
        order = np.lexsort([path_costs, merge_keys])
        best = order[np.diff(merge_keys[order], prepend=-1) > 0]
        backpointers.append(
            (parents[best], positions[best], code_points[best], is_last[best])
        )
        positions = positions[best] + 1
        ends = ends[best]
        states = states[best]
        path_costs = path_costs[best]

    decoded = np.empty(len(candidates), np.int32)
    best_paths = np.empty(0, int)
    for parents, positions, code_points, is_last in reversed(backpointers):
        best_paths = np.concatenate([best_paths, np.flatnonzero(is_last)])
        decoded[positions[best_paths]] = code_points[best_paths]
        best_paths = parents[best_paths]
    return decoded


def viterbi_chunked(
    model: np.ndarray, candidates: np.ndarray, costs: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Run :func:`viterbi` in chunks, so the number of steps is bounded for any lattice length.

    Long lattices are decoded as overlapping chunks, keeping only the middle of each. The model has
    three letters of context, so competing paths converge well within the overlap.
    """
    lattice_ids, positions = spread(bounds[:-1], bounds[1:])
    chunk_bounds = np.append(
        np.flatnonzero((positions - bounds[lattice_ids]) % _CHUNK_CHARS == 0),
        len(positions),
    )
    starts, ends = chunk_bounds[:-1], chunk_bounds[1:]
    padded_starts = np.maximum(starts - _OVERLAP_CHARS, bounds[lattice_ids[starts]])
    padded_ends = np.minimum(ends + _OVERLAP_CHARS, bounds[lattice_ids[starts] + 1])
    chunk_ids, positions = spread(padded_starts, padded_ends)
    decoded = viterbi(
        model,
        candidates[positions],
        costs[positions],
        prefix_sums(padded_ends - padded_starts),
    )
    return decoded[(starts[chunk_ids] <= positions) & (positions < ends[chunk_ids])]


def _find_ambiguous_spans(
    model: np.ndarray, code_points: np.ndarray, observed: _LiteralChars
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find spans with more than one possible decoding, merging words across suspected filler.

    Returns the span starts, the span ends, and the starts of gaps between evenly spaced characters.
    """
    starts, ends = observed.starts, observed.ends
    leet_counts = _count_per_segment(observed.is_leet, starts)
    repeat_counts = _count_per_segment(observed.doubled, starts)
    is_suspicious = (
        _count_per_segment(model[observed.grams] > _SUSPICIOUS_COST_THRESHOLD, starts)
        > 0
    )
    is_ambiguous = (
        leet_counts + _count_per_segment(observed.in_run, starts) > 0
    ) | is_suspicious & (repeat_counts > 0)

    is_single_char = ends - starts - repeat_counts == 1
    has_letter = ends - starts > leet_counts
    is_number = ~is_single_char & ~has_letter
    may_be_split = (
        is_single_char[:-1] & is_single_char[1:]
        | is_suspicious[:-1]
        | is_suspicious[1:]
    )
    gaps = np.flatnonzero(may_be_split & ~is_number[:-1] & ~is_number[1:])
    gap_first = ends[gaps]
    gap_last = starts[gaps + 1] - 1
    gap_chars = code_points[[gap_first, (gap_first + gap_last) // 2, gap_last]]
    is_filler_gap = _IS_FILLER.take(gap_chars, mode="clip").all(0) & (
        gap_last - gap_first < 3
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[gaps[is_filler_gap] + 1] = False
    gap_signatures = np.zeros(len(starts), int)
    gap_signatures[gaps] = (gap_chars[0] * 3 + gap_last - gap_first) * (
        is_filler_gap & is_single_char[gaps] & is_single_char[gaps + 1]
    )
    is_evenly_spaced = (gap_signatures > 0) & (
        (gap_signatures == np.roll(gap_signatures, 1))
        | (gap_signatures == np.roll(gap_signatures, -1))
    )

    first_word_indices = np.flatnonzero(is_span_start)
    needs_decoding = (
        _count_per_segment(is_ambiguous | ~is_span_start, first_word_indices) > 0
    )
    needs_decoding &= _count_per_segment(~has_letter, first_word_indices) < np.diff(
        first_word_indices, append=len(starts)
    )
    return (
        starts[is_span_start][needs_decoding],
        ends[np.roll(is_span_start, -1)][needs_decoding],
        ends[is_evenly_spaced],
    )


def deobfuscate_block(model: np.ndarray, block: Block) -> Characters:
    """Return the most likely intended form of each text in a block, lowercased."""
    characters = Characters.lowered(block)
    observed = _LiteralChars(characters)
    starts, ends, even_gap_starts = _find_ambiguous_spans(
        model, characters.points, observed
    )
    span_ids, positions = spread(starts, ends + 1)
    code_points = characters.points[positions]
    is_letter = observed.is_letter[positions]
    is_leet = observed.is_leet[positions]
    in_gap = ~is_letter & ~is_leet & (positions < ends[span_ids])
    in_run = observed.in_run[positions]
    leet_letters = _LEET_TABLE.take(code_points, 0, mode="clip")
    is_punctuation = (code_points == ord("!")) | in_gap & (code_points != ord(" "))
    is_spacing = np.isin(positions, even_gap_starts)

    keep_costs = np.select(
        [is_spacing, is_leet & in_run, is_punctuation, is_leet],
        [_HIDDEN_BOUNDARY_COST, _RUN_COST, _PUNCTUATION_COST, _SYMBOL_COST],
    )
    drop_costs = np.select(
        [
            is_spacing | in_run | in_gap & np.roll(in_gap, 1),
            observed.doubled[positions],
            in_gap,
        ],
        [_RUN_COST, _DOUBLING_COST, _GAP_COST],
        np.inf,
    )
    candidates = np.column_stack(
        [code_points, np.full(len(positions), _DROPPED), leet_letters]
    )
    costs = np.column_stack(
        [keep_costs, drop_costs, np.where(leet_letters > 0, _LEET_COST, np.inf)]
    )

    decoded = characters.points.copy()
    decoded[positions] = viterbi_chunked(
        model, candidates, costs, prefix_sums(ends + 1 - starts)
    )
    num_dropped_before = np.searchsorted(
        np.flatnonzero(decoded == _DROPPED), characters.bounds
    )
    return Characters(
        decoded[decoded != _DROPPED], characters.bounds - num_dropped_before
    )


def _deobfuscate_to_columns(model: np.ndarray, block: Block) -> dict[str, pa.Array]:
    return {"restored": deobfuscate_block(model, block).texts()}


def deobfuscate_texts(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add a ``restored`` column containing the full text, lowercased and deobfuscated.

    Numbers and words that are likely under the model are preserved. A null text becomes empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        docs,
        lambda: partial(_deobfuscate_to_columns, broadcast_model.value),
        "restored string",
    )
