"""Golay-code blocking keys: 64-bit fingerprints within Hamming distance 3 share at least one key.

The binary Golay code is perfect: each 23-bit word is within three bits of exactly one of 4,096
codewords, its nearest codeword. Flipping one bit of the word decodes to at most five other
codewords. Two words one bit apart can therefore each compute the other's nearest codeword, and both
can emit the lower of the two indices.

A single 12-bit index would give far too few buckets, so a fingerprint is split into two long 23-bit
segments and two short 9-bit segments. A key combines several segments, decoded or raw, into 30 to
35 bits. This gives 37 keys on average and keeps buckets small for tens of billions of texts.
"""

from itertools import combinations

import numpy as np

from panelbook.llm.blocks import splitmix64

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

# Fingerprint segments as (bit offset, width).
LONG_A, LONG_B, SHORT_C, SHORT_D = SEGMENTS = (0, 23), (23, 23), (46, 9), (55, 9)

# Each shape is (decoded segments, which may differ by one bit; segments that must match exactly).
# Every distribution of three bit errors over the four segments is covered by one of these shapes.
KEY_SHAPES = (
    # At most one error in each long segment, and one short segment with no errors.
    ((LONG_A, LONG_B), (SHORT_C,)),
    ((LONG_A, LONG_B), (SHORT_D,)),
    # Errors in both short segments leave at most one for the long segments.
    ((LONG_A,), (LONG_B,)),
    ((LONG_B,), (LONG_A,)),
    # Two errors in one long segment leave at most one for the other three.
    ((LONG_A,), (SHORT_C, SHORT_D)),
    ((), (LONG_A, SHORT_C)),
    ((), (LONG_A, SHORT_D)),
    ((LONG_B,), (SHORT_C, SHORT_D)),
    ((), (LONG_B, SHORT_C)),
    ((), (LONG_B, SHORT_D)),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a table of XOR masks, indexed by syndrome, that map a word to nearby codewords.

    The first mask gives the nearest codeword, and the rest give the other codewords that the word's
    one-bit neighbours decode to. If there are no others, the first mask fills all six columns.
    """
    bits = 1 << np.arange(_WORD_BITS)
    errors = np.array(
        [sum(flipped) for count in range(4) for flipped in combinations(bits, count)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    neighbour_masks = bits ^ errors[_compute_syndromes(errors[:, None] ^ bits)]
    alternates = [
        sorted(set(masks) - {error}) or [error] * 5
        for error, masks in zip(errors, neighbour_masks)
    ]
    return np.column_stack([errors, alternates]).astype(np.int32)


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word: its nearest, then its one-bit neighbours'."""
    return (
        words[:, None] ^ _CORRECTION_TABLE[_compute_syndromes(words)]
    ) >> _CHECK_BITS


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of unsigned fingerprints and a parallel array of their fingerprints."""
    codewords = {
        (offset, width): find_nearby_codewords(
            (fingerprints >> offset).astype(np.int64) % (1 << width)
        )
        for offset, width in (LONG_A, LONG_B)
    }
    all_keys, all_rows = [], []
    for shape_id, (decoded, exact) in enumerate(KEY_SHAPES):
        rows = np.arange(len(fingerprints))
        keys = fingerprints & np.uint64(
            sum((1 << width) - 1 << offset for offset, width in exact)
        )
        for offset, width in decoded:
            indices = codewords[offset, width][rows]
            emit_mask = indices < indices[:, :1]
            emit_mask[:, 0] = True
            selected = np.nonzero(emit_mask)[0]
            rows = rows[selected]
            keys = keys[selected] | indices[emit_mask].astype(np.uint64) << offset
        all_keys.append(splitmix64(keys) + np.uint64(shape_id))
        all_rows.append(rows)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_rows)]
