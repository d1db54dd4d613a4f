"""Hash keys that guarantee a collision between 64-bit fingerprints within Hamming distance 3.

The (23, 12) Golay code is perfect: every 23-bit segment is within three bits of exactly one
codeword. Flipping one bit leaves the segment within four bits of that codeword, and no segment has
more than six codewords within that distance. Their 12-bit indices therefore form a hash that
tolerates one bit error.

Each fingerprint is split into two 23-bit segments and two 9-bit segments. By the pigeonhole
principle, for any three bit errors, one of the `LAYOUTS` has no errors in its `EXACT` segments and
at most one in each `DECODED` segment. A layout's keys have 30 to 35 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b1100_0111_0101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_KEY_BITS = 35
_NONE = -1

# Bit offset and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 9), (55, 9))

# Segment matching modes. Each value is the number of bit errors tolerated in the segment.
EXACT, DECODED, UNUSED = 0, 1, MAX_DISTANCE
LAYOUTS = (
    (DECODED, UNUSED, EXACT, EXACT),
    (UNUSED, DECODED, EXACT, EXACT),
    (DECODED, DECODED, EXACT, UNUSED),
    (DECODED, DECODED, UNUSED, EXACT),
    (DECODED, EXACT, UNUSED, UNUSED),
    (EXACT, DECODED, UNUSED, UNUSED),
    (EXACT, UNUSED, EXACT, UNUSED),
    (EXACT, UNUSED, UNUSED, EXACT),
    (UNUSED, EXACT, EXACT, UNUSED),
    (UNUSED, EXACT, UNUSED, EXACT),
)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _errors_by_syndrome() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, by ascending Hamming weight."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    table = np.full((1 << _CHECK_BITS, 6), _NONE, np.int32)
    next_slot = [0] * len(table)
    for pattern, syndrome in zip(patterns, syndromes(np.array(patterns)).tolist()):
        table[syndrome, next_slot[syndrome]] = pattern
        next_slot[syndrome] += 1
    return table


_ERRORS = _errors_by_syndrome()


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return indices of codewords within four bits of each segment, nearest first, padded with -1."""
    errors = _ERRORS[syndromes(segments)]
    return np.where(errors == _NONE, _NONE, (segments[:, None] ^ errors) >> _CHECK_BITS)


def layout_keys(
    fingerprints: np.ndarray, layout: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the layout's hash keys, the fingerprint for each key, and a mask marking home keys.

    A fingerprint's home key is built from its nearest codewords. Two fingerprints within the
    layout's error tolerance each generate the other's home key. One collision is enough, so keys
    smaller than the home key are dropped.
    """
    keys = home_keys = np.zeros(len(fingerprints), np.int64)
    for (offset, width), mode in zip(SEGMENTS, LAYOUTS[layout]):
        segments = (fingerprints >> offset) & ((1 << width) - 1)
        if mode == EXACT:
            keys = keys << width | segments
            home_keys = home_keys << width | segments
        elif mode == DECODED:
            codewords = nearby_codewords(segments)
            rows, columns = np.nonzero(codewords != _NONE)
            keys = keys[rows] << _INDEX_BITS | codewords[rows, columns]
            home_keys = home_keys[rows] << _INDEX_BITS | codewords[rows, 0]
            fingerprints = fingerprints[rows]
    keep_mask = keys >= home_keys
    return (
        layout << _KEY_BITS | keys[keep_mask],
        fingerprints[keep_mask],
        (keys == home_keys)[keep_mask],
    )
