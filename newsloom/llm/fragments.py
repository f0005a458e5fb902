"""Split texts into overlapping fragments so that identical windows share the same anchor.

A *window* is a fixed-length substring. Its *anchor* is its minimizer: the minimum hash among its
substrings of a given shorter length. Consecutive windows usually share an anchor, and a run of such
windows forms a *fragment*.
"""

from typing import NamedTuple

import numpy as np

from newsloom.llm.batches import enumerate_repeats, sliding_min

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of windows hashed per batch, sized to fit in the CPU cache.
_BATCH_SIZE = 1 << 15


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, data offset, window count and anchor."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    hashes = hashes * _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


def compute_substring_hashes(
    data: np.ndarray, length: int, step: int = 1
) -> np.ndarray:
    """Hash the ``length`` bytes at every ``step``-th position. ``length`` must be at least 8."""
    count = (len(data) - length) // step + 1
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix_hashes(hashes ^ np.ndarray(count, "<u8", data, offset, (step,)))
    return hashes


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Fragments:
    """Split the texts in ``data``, delimited by ``offsets``, into fragments.

    Each window belongs to exactly one fragment. A fragment has at most as many windows as can
    contain the same substring of ``anchor_size`` bytes.
    """
    max_windows = window_size - anchor_size + 1
    anchors = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    for batch_start in range(0, len(anchors), _BATCH_SIZE):
        hashes = compute_substring_hashes(
            data[batch_start : batch_start + _BATCH_SIZE + window_size - 1], anchor_size
        )
        anchors[batch_start : batch_start + _BATCH_SIZE] = sliding_min(
            hashes, max_windows
        )

    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    is_run_start[offsets[offsets < len(anchors)]] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    remaining_windows = offsets[text_indices + 1] - window_size + 1 - starts
    run_lengths = np.clip(remaining_windows, 0, np.diff(starts, append=len(anchors)))

    # Split runs longer than max_windows, which occur when periodic text repeats the same anchor.
    run_ids, part_ids = enumerate_repeats(-(-run_lengths // max_windows))
    window_counts = np.minimum(
        run_lengths[run_ids] - part_ids * max_windows, max_windows
    )
    return Fragments(
        text_indices[run_ids],
        starts[run_ids] + part_ids * max_windows,
        window_counts,
        mix_hashes(anchors[starts[run_ids]]),
    )
