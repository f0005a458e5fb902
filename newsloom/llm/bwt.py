"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the column-wise construction of Bauer, Cox, Rosone and Sciortino (2012). A file stores
the suffixes sorted so far, each as its preceding symbol and its LCP with the previous suffix. Each
round extends every string by one symbol to the left. It streams the file into the next one,
inserting the new suffixes and computing the insert positions for the next round. Only one block of
the file and a few integers per string are held in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from newsloom.llm.batches import find_run_starts

# Maximum string length, since each LCP value is stored in one byte.
MAX_LENGTH = 255

BLOCK_ROWS = 1 << 17

# Sentinel string id for an existing row that only needs its LCP updated.
_EXISTING_SUFFIX = -1


class _Edits(NamedTuple):
    """Suffix inserts and LCP-only updates that a round applies at the sorted ``rows``."""

    rows: np.ndarray
    strings: np.ndarray
    prefixes: np.ndarray


class BurrowsWheelerTransform(NamedTuple):
    """The sorted suffixes of a collection, beginning with each string's empty suffix.

    ``symbols`` holds the symbol preceding each suffix, except at the rows in ``whole``, which
    correspond to the full strings. ``prefixes`` holds each suffix's LCP with the previous one.
    Equal suffixes follow the order of their strings, longest first.
    """

    symbols: np.ndarray
    prefixes: np.ndarray
    whole: np.ndarray

    def suffix_rows(self, num_offsets: int) -> np.ndarray:
        """Return the inverse suffix array for the first ``num_offsets`` suffixes of each string."""
        symbols = self.symbols.astype(np.int16)
        symbols[self.whole] = -1
        next_suffix_rows = np.argsort(symbols, kind="stable")
        next_suffix_rows[: len(self.whole)] = np.arange(len(self.whole))
        rows = np.empty((num_offsets, len(self.whole)), np.int32)
        rows[0] = self.whole
        for offset in range(1, num_offsets):
            rows[offset] = next_suffix_rows[rows[offset - 1]]
        return rows.T


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return each ``min(values[start:stop])``, or ``MAX_LENGTH`` for an empty range at the end."""
    # Descending order makes the gaps between ranges empty, so reduceat does not scan them.
    bounds = np.stack([starts[::-1], stops[::-1]], axis=1).ravel()
    padded = np.append(values, np.uint8(MAX_LENGTH))
    return np.minimum.reduceat(padded, bounds)[-2::-2].astype(np.int16)


class _BlockScanner:
    """Scans a round's file block by block and computes the next round's edits.

    Uses the LF mapping: the rank of ``cX`` among suffixes starting with ``c`` equals the rank of
    ``X`` among rows with symbol ``c``. Its LCP is one more than the LCP of ``X`` and the previous
    row with that symbol.
    """

    def __init__(self) -> None:
        self.counts = np.zeros(256, np.int64)
        self.shared_since = np.full(256, -1, np.int16)
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(
        self, block: np.ndarray, new_rows: np.ndarray, new_string_ids: np.ndarray
    ) -> None:
        symbols, lcps = map(np.ascontiguousarray, block.T)
        order = np.argsort(symbols, kind="stable")
        starts = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order)
        counts = np.diff(starts, append=len(order))
        present_symbols = np.flatnonzero(counts)

        string_ids = np.full(len(order), _EXISTING_SUFFIX, np.int32)
        string_ids[new_rows] = new_string_ids
        needs_edit = (string_ids != _EXISTING_SUFFIX).take(order)
        needs_edit[1:] |= needs_edit[:-1]
        # A symbol's first row may follow a row inserted in an earlier block.
        needs_edit[starts[present_symbols]] = True
        edit_indices = np.flatnonzero(needs_edit)
        rows = order[edit_indices]
        edit_symbols = symbols[rows]
        previous_rows = order[edit_indices - 1]
        run_starts = find_run_starts(edit_symbols)
        previous_rows[run_starts] = -1
        min_lcps = _range_minima(lcps, previous_rows + 1, rows + 1)
        min_lcps[run_starts] = np.minimum(
            min_lcps[run_starts], self.shared_since[present_symbols]
        )
        ranks = edit_indices + (self.counts - starts)[edit_symbols]
        self.found.append((edit_symbols, ranks, string_ids[rows], min_lcps + 1))

        tail_starts = order[(starts + counts - 1)[present_symbols]] + 1
        tail_stops = np.full(len(present_symbols), len(order))
        self.shared_since = np.minimum(self.shared_since, lcps.min())
        self.shared_since[present_symbols] = _range_minima(
            lcps, tail_starts, tail_stops
        )
        self.counts += counts

    def edits(self, num_started: int, num_active: int) -> _Edits:
        """Return edits for the newly active strings' empty suffixes, then the extended suffixes."""
        new_string_ids = np.arange(num_started, num_active, dtype=np.int32)
        empty_suffixes = _Edits(
            new_string_ids, new_string_ids, np.zeros(len(new_string_ids), np.int16)
        )
        if not self.found:
            return empty_suffixes
        symbols, ranks, string_ids, lcps = map(
            np.concatenate, zip(*self.found, strict=True)
        )
        order = np.argsort(symbols, kind="stable")
        rows = ranks + (num_active + np.cumsum(self.counts) - self.counts)[symbols]
        extended_suffixes = (rows[order], string_ids[order], lcps[order])
        return _Edits(
            *map(np.concatenate, zip(empty_suffixes, extended_suffixes, strict=True))
        )


def _run_round(
    source: pa.NativeFile,
    target: pa.NativeFile,
    size: int,
    edits: _Edits,
    column: np.ndarray,
) -> _BlockScanner:
    """Stream ``source`` to ``target``, applying ``edits`` to produce ``size`` rows."""
    scanner = _BlockScanner()
    for start in range(0, size, BLOCK_ROWS):
        stop = min(start + BLOCK_ROWS, size)
        edit_slice = slice(*np.searchsorted(edits.rows, [start, stop]))
        rows = edits.rows[edit_slice] - start
        string_ids = edits.strings[edit_slice]
        insert_indices = np.flatnonzero(string_ids != _EXISTING_SUFFIX)
        new_rows = rows[insert_indices]
        new_string_ids = string_ids[insert_indices]
        is_existing = np.ones(stop - start, bool)
        is_existing[new_rows] = False
        entries = np.empty(stop - start, np.uint16)
        entries[is_existing] = np.frombuffer(
            source.read(2 * (len(entries) - len(insert_indices))), np.uint16
        )
        block = entries.view(np.uint8).reshape(-1, 2)
        block[:, 0][new_rows] = column[new_string_ids]
        block[:, 1][rows] = edits.prefixes[edit_slice]
        target.write(entries)
        scanner.add(block, new_rows, new_string_ids)
    return scanner


@contextmanager
def _task_temp_dir(parent_dir: str) -> Iterator[FileSystem]:
    """Create a temporary directory in ``parent_dir`` for one task attempt and delete it on exit."""
    fs, path = FileSystem.from_uri(f"{parent_dir.rstrip('/')}/bwt-{uuid.uuid4().hex}")
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)


def build_bwt(
    strings: np.ndarray, lengths: np.ndarray, work_dir: str
) -> BurrowsWheelerTransform:
    """Build the BWT of byte matrix rows truncated to ``lengths``. Requires at least one row."""
    longest_first = np.argsort(-lengths.astype(np.int16), kind="stable")
    columns = strings[longest_first].T.copy()
    lengths = lengths[longest_first]
    max_length = int(lengths[0])
    scanner, num_started, size = _BlockScanner(), 0, 0
    with _task_temp_dir(work_dir) as fs:
        fs.open_output_stream(str(max_length + 1)).close()
        for offset in range(max_length, -1, -1):
            num_active = np.count_nonzero(lengths >= offset)
            edits, num_started, size = (
                scanner.edits(num_started, num_active),
                num_active,
                size + num_active,
            )
            with (
                fs.open_input_stream(str(offset + 1)) as source,
                fs.open_output_stream(str(offset)) as target,
            ):
                scanner = _run_round(source, target, size, edits, columns[offset - 1])
            fs.delete_file(str(offset + 1))
        with fs.open_input_stream("0") as source:
            symbols, lcps = (
                np.frombuffer(source.read(2 * size), np.uint8).reshape(-1, 2).T
            )
    full_string_rows = np.empty(len(lengths), np.int64)
    is_new = edits.strings != _EXISTING_SUFFIX
    full_string_rows[longest_first[edits.strings[is_new]]] = edits.rows[is_new]
    return BurrowsWheelerTransform(symbols, lcps, full_string_rows)
