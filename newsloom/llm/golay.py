"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding a word and all its single-bit flips yields one or six codewords. Two words
within distance 2 are both within distance 1 of a common word, so they share at least one codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build the XOR masks that map a word's leading bits to its nearby codeword indices.

    The table has one row per syndrome, padded with -1.
    """
    error_positions = (
        bits for count in range(4) for bits in combinations(range(WORD_BITS), count)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    error_by_syndrome = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    bit_flips = error_patterns[: WORD_BITS + 1]
    syndromes = np.arange(len(error_patterns))[:, None] ^ _compute_syndromes(bit_flips)
    corrections = np.sort((bit_flips ^ error_by_syndrome[syndromes]) >> _CHECK_BITS)
    corrections[:, 1:][np.diff(corrections) == 0] = -1
    return np.sort(corrections)[:, -6:].astype(np.int16)


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``words`` and 12-bit indices of nearby codewords."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    positions, columns = np.nonzero(corrections >= 0)
    return positions, words[positions] >> _CHECK_BITS ^ corrections[positions, columns]
