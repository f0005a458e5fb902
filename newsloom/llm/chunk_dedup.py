"""Passage deduplication using content-defined chunking.

Chunk boundaries are placed at the local minima of a rolling gear hash. Each such boundary depends
only on the surrounding bytes, not on earlier boundaries, so a passage is chunked the same way
wherever it appears, and an insertion affects only the chunks it touches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest, xxh32_intdigest

from newsloom.functions.expressions import to_aliased_columns
from newsloom.llm.batches import (
    distinct_documents,
    enumerate_repeats,
    factorize_rows,
    to_fixed_size_binary,
    to_bytes_and_offsets,
    sliding_min,
    slice_text_batches,
)
from newsloom.llm.corpus import DOCUMENT_KEY_TYPE, with_document_key
from newsloom.llm.spans import merge_spans, remove_byte_spans
from newsloom.operators.ordering import over
from newsloom.operators.skew import repartition_small_scan

# The hash shifts by one bit per byte, so its 16 bits depend on the last 16 bytes.
GEAR_WINDOW = 16
GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

_CHUNK_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start INT, stop INT, digest BINARY"


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]``, vectorized over all byte positions."""
    hashes, width = GEAR_TABLE[data], 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text at hash minima within ``radius`` bytes, roughly every ``2 * radius`` bytes.

    Repetitive text with no local minimum is split every ``max_bytes``. A boundary inside a
    multi-byte character is moved to the start of that character.
    """

    radius: int = 20
    max_bytes: int = 256

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries in ``data``, which holds texts delimited by ``offsets``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[self._content_cuts(data, offsets)] = True
        bounds = np.flatnonzero(is_boundary)
        chunk_indices, split_indices = enumerate_repeats(
            (np.diff(bounds) - 1) // self.max_bytes
        )
        is_boundary[
            _align_to_char_boundaries(
                data, bounds[chunk_indices] + (split_indices + 1) * self.max_bytes
            )
        ] = True
        return np.flatnonzero(is_boundary)

    def _content_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        hashes = compute_gear_hashes(data)
        radius = self.radius
        window_minima = sliding_min(hashes, radius)
        is_local_min = hashes[radius:-radius] < np.minimum(
            window_minima[: -radius - 1], window_minima[radius + 1 :]
        )
        cuts = np.flatnonzero(is_local_min) + radius
        text_indices = np.searchsorted(offsets, cuts, "right") - 1
        # Drop cut points near either end of a text, where the comparison includes adjacent texts.
        is_interior = (cuts - offsets[text_indices] >= radius + GEAR_WINDOW) & (
            offsets[text_indices + 1] - cuts > radius
        )
        return _align_to_char_boundaries(data, cuts[is_interior])


def _align_to_char_boundaries(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    for _ in range(3):
        cuts = cuts - (data[cuts] >> 6 == 0b10)
    return cuts


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    """Yield batches of chunks. Chunks already seen in the same slice get a null digest."""
    for batch in map(distinct_documents, slice_text_batches(batches)):
        data, offsets = to_bytes_and_offsets(batch["text"])
        bounds, raw_bytes = chunker.bounds(data, offsets), data.tobytes()
        digest_bytes = b"".join(
            [
                xxh3_128_digest(raw_bytes[start:stop])
                for start, stop in pairwise(bounds.tolist())
            ]
        )
        digests = np.frombuffer(digest_bytes, np.uint8).reshape(-1, 16)
        codes, first_indices = factorize_rows(digests)
        is_first = first_indices[codes] == np.arange(len(codes))
        text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        yield pa.record_batch(
            {
                "document": batch["document"].take(text_indices),
                "start": (bounds[:-1] - offsets[text_indices]).astype(np.int32),
                "stop": (bounds[1:] - offsets[text_indices]).astype(np.int32),
                "digest": pc.if_else(
                    is_first, to_fixed_size_binary(digests).cast(pa.binary()), None
                ),
            }
        )


def deduplicate_chunks(
    documents: DataFrame, chunker: Chunker = Chunker(), min_bytes: int = 64
) -> DataFrame:
    """Keep the first occurrence of every chunk in the corpus and remove the later ones.

    Occurrences are ordered by ``doc_id``, then position, so duplicates within a document are also
    removed. Null ids sort last, and different texts with the same id are ordered by hash. Duplicate
    rows count as one document and are not deduplicated against each other. Runs of duplicate chunks
    shorter than ``min_bytes`` are kept, since they are common phrases rather than passages.

    Returns, per row, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` of
    UTF-8 bytes and the remaining ``text``. Null text is treated as empty. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = repartition_small_scan(with_document_key(documents).drop("row"))
    chunks = texts.mapInArrow(partial(_chunk_batches, chunker=chunker), _CHUNK_SCHEMA)
    # To limit skew, a digest appears at most once per slice and nulls are salted by document.
    digest_window = over(
        ["digest", "IF(digest IS NULL, xxhash64(document), 0)"],
        ["document.doc_id NULLS LAST", "document.text_hash", "start"],
    )
    ranked = chunks.selectExpr("*", f"rank() {digest_window} AS occurrence")
    duplicates = ranked.filter("digest IS NULL OR occurrence > 1")
    merged_spans_expr = merge_spans("collect_set(struct(start, stop))")
    spans_to_remove = duplicates.groupBy("document").agg(
        *to_aliased_columns(
            spans=f"filter({merged_spans_expr}, run -> run.stop - run.start >= {min_bytes})"
        )
    )
    return remove_byte_spans(texts, spans_to_remove).selectExpr(
        "* EXCEPT (kept)", "CAST(kept AS STRING) AS text"
    )
