"""Helpers for processing Arrow batches of documents as flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate amount of text a task processes at a time. Longer documents are not split.
SLICE_BYTES = 4 << 20


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing roughly ``SLICE_BYTES`` of ``text`` each."""
    for batch in filter(len, batches):
        _, offsets = to_bytes_and_offsets(batch["text"])
        for start, stop in pairwise(
            [*find_run_starts(offsets[:-1] // SLICE_BYTES), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def distinct_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows by ``document`` and sort them by id, nulls last."""
    doc_id, text_hash = batch["document"].flatten()
    sort_keys = [
        np.asarray(key) for key in (text_hash, doc_id.fill_null(0), doc_id.is_null())
    ]
    order = np.lexsort(sort_keys)
    return batch.take(order[find_run_starts(*(key[order] for key in sort_keys))])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based ordinal."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def group_min(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum of the integer ``values`` in its group."""
    minima = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, np.ascontiguousarray(values))
    return minima[group_ids]


def group_has_multiple_values(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, whether its group has more than one distinct value."""
    return group_min(group_ids, values) != ~group_min(group_ids, ~values)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        stride = min(current_width, width - current_width)
        values = np.minimum(values[:-stride], values[stride:])
        current_width += stride
    return values


def to_fixed_size_binary(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to an Arrow fixed-size binary array."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers)


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a byte matrix, returning each row's code and each code's first index."""
    codes = to_fixed_size_binary(matrix).dictionary_encode().indices.to_numpy()
    return codes, find_run_starts(np.maximum.accumulate(codes))
