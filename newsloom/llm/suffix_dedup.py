"""Exact deduplication of substrings that occur in an earlier document, using suffix sorting.

A single Burrows-Wheeler transform (BWT) of the corpus would need one shuffle per byte of its
longest document. Instead, the corpus is split into :mod:`~newsloom.llm.fragments` and partitioned
into buckets by anchor hash, which co-locates identical windows. Each task then builds the
:mod:`~newsloom.llm.bwt` of one bucket.

1. Shuffle only the anchors. A fragment whose anchor occurs in no other document cannot be a
   duplicate and is pruned.
2. Shuffle the remaining fragments to their buckets and group suffixes that share a window-length
   prefix. Mark that window for removal in all but the group's document with the smallest id.
3. Join the marked spans back to their documents and remove them.

Frequent text does not cause skew. Each input slice sends a repeated anchor or fragment to its
bucket only once, and buckets that step 1 finds oversized are repartitioned by window hash.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from newsloom.functions.expressions import to_aliased_columns, struct
from newsloom.llm.batches import (
    distinct_documents,
    enumerate_repeats,
    factorize_rows,
    to_bytes_and_offsets,
    group_min,
    group_has_multiple_values,
    find_run_starts,
    slice_text_batches,
)
from newsloom.llm.bwt import build_bwt
from newsloom.llm.corpus import DOCUMENT_KEY_TYPE, TEXT, with_document_key
from newsloom.llm.fragments import (
    split_into_fragments,
    mix_hashes,
    compute_substring_hashes,
)
from newsloom.llm.parcels import PARCEL_SCHEMA, serialize_records, deserialize_records
from newsloom.llm.spans import SPANS_TYPE, remove_byte_spans
from newsloom.operators.skew import repartition_small_scan
from newsloom.session import (
    by_default,
    materialize_with_metrics,
    get_shared_folder,
    get_shuffle_partitions,
)
from newsloom.sources.folders import qualify_path

# Target number of windows per bucket. A bucket with more than twice as many is split.
COLLECTION_WINDOWS = 4 << 20

# Supported window lengths: anchors must fill a machine word and fragments must fit the BWT.
WINDOW_BYTES = range(16, 161)

# Makes Spark delete a query's shuffle files when it ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of fragments from oversized buckets to split into windows at a time.
_SPLIT_BATCH_SIZE = 1 << 14

# Record layouts for a document span and for the anchor of a span of window starts. ``tag`` is a
# truncated anchor hash; a collision only shuffles a fragment unnecessarily. If an anchor is
# ``shared`` by documents in a slice, one record holds their total window count in ``stands_for``.
_SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("text_hash", "i8"), ("start", "i4"), ("size", "u1")]
)
_ANCHOR_DTYPE = np.dtype(
    [*_SPAN_DTYPE.descr, ("tag", "u4"), ("shared", "?"), ("stands_for", "i4")]
)


def _slice_distinct_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop documents with a null id, slice the batches and deduplicate each slice."""
    with_id = (
        batch.filter(batch["document"].field("doc_id").is_valid()) for batch in batches
    )
    return map(distinct_documents, slice_text_batches(with_id))


def _build_records(
    dtype: np.dtype, batch: pa.RecordBatch, rows: np.ndarray, **fields
) -> np.ndarray:
    """Build one record per batch index in ``rows``, with its document key and ``fields``."""
    records = np.zeros(len(rows), dtype)
    for name in ("doc_id", "text_hash"):
        records[name] = batch["document"].field(name).to_numpy()[rows]
    for name, values in fields.items():
        records[name] = values
    return records


def _copy_texts(
    records: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Fill each record's ``text``. Its last byte is the length, so equal rows mean equal texts."""
    width = records["text"].shape[1]
    padded = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    records["text"] = padded[starts] * np.tri(width, k=-1, dtype=np.uint8)[lengths]
    records["text"][:, -1] = records["size"] = lengths


def _merge_spans_by_document(parcels: pa.Table) -> pa.Table:
    spans, keys = deserialize_records(parcels, _SPAN_DTYPE), ["doc_id", "text_hash"]
    spans = spans[np.lexsort([spans[name] for name in ("start", *keys)])]
    doc_starts = find_run_starts(*(spans[key] for key in keys))
    # Offset each document into its own range so one running maximum merges all overlapping spans.
    doc_idx, _ = enumerate_repeats(np.diff(doc_starts, append=len(spans)))
    starts = (doc_idx << 32) + spans["start"]
    max_ends = np.maximum.accumulate(starts + spans["size"])
    bounds = np.flatnonzero(
        np.concatenate([[True], starts[1:] > max_ends[:-1], [True]])
    )
    endpoints = [
        starts[bounds[:-1]].astype(np.int32),
        max_ends[bounds[1:] - 1].astype(np.int32),
    ]
    offsets = np.searchsorted(bounds, np.append(doc_starts, len(spans))).astype(
        np.int32
    )
    merged = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, ["start", "stop"])
    )
    documents = pa.StructArray.from_arrays(
        [spans[key][doc_starts] for key in keys], keys
    )
    return pa.table({"document": documents, "spans": merged})


def _aggregate_spans(parcels: DataFrame) -> DataFrame:
    """Merge serialized spans into one ``(document, spans)`` row per document."""
    schema = f"document {DOCUMENT_KEY_TYPE}, spans {SPANS_TYPE}"
    return parcels.groupBy("bucket").applyInArrow(_merge_spans_by_document, schema)


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets and implements the steps that run on executors.

    Windows from ``overfull`` buckets are redistributed over ``spare`` extra buckets, which are
    numbered after the first ``count``.
    """

    window: int
    count: int
    work_folder: str
    overfull: tuple[int, ...] = ()
    spare: int = 1

    @property
    def _anchor(self) -> int:
        return self.window // 2

    @property
    def most_windows(self) -> int:
        """Maximum number of windows in a fragment, all of which overlap."""
        return self.window - self._anchor + 1

    @property
    def _fragment(self) -> np.dtype:
        width = self.window + self.most_windows
        return np.dtype([*_SPAN_DTYPE.descr, ("settled", "?"), ("text", "u1", width)])

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32).astype(np.int64) % self.count

    def _by_document(self, records: np.ndarray) -> np.ndarray:
        return self._bucket(
            mix_hashes((records["doc_id"] ^ records["text_hash"]).view(np.uint64))
        )

    def _to_documents(self, records: np.ndarray) -> pa.Table:
        spans = records[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE)
        return pa.table(serialize_records(spans, self._by_document(spans)))

    def send_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract anchors from ``(document, text)`` batches and serialize them by bucket."""
        for batch in _slice_distinct_documents(batches):
            data, offsets = to_bytes_and_offsets(batch["text"])
            rows, starts, window_counts, anchors = split_into_fragments(
                data, offsets, self.window, self._anchor
            )
            group_ids, first_idx = factorize_rows(anchors.view(np.uint8).reshape(-1, 8))
            is_shared = group_has_multiple_values(group_ids, rows)
            is_first = first_idx[group_ids] == np.arange(len(group_ids))
            records = _build_records(
                _ANCHOR_DTYPE,
                batch,
                rows,
                start=starts - offsets[rows],
                size=window_counts,
                tag=anchors,
                shared=is_shared,
                stands_for=np.where(
                    is_shared & is_first,
                    np.bincount(group_ids, window_counts)[group_ids],
                    0,
                ),
            )
            doc_buckets = self._by_document(records)
            yield serialize_records(
                records,
                np.where(is_shared & ~is_first, doc_buckets, self._bucket(anchors)),
            )

    def find_candidates(self, parcels: pa.Table) -> pa.Table:
        """Return the window starts with a shared anchor, along with the bucket's ``load``."""
        records = deserialize_records(parcels, _ANCHOR_DTYPE)
        _, group_ids = np.unique(records["tag"], return_inverse=True)
        already_shared = np.bincount(group_ids, records["shared"])[group_ids] > 0
        candidates = records[
            already_shared | group_has_multiple_values(group_ids, records["doc_id"])
        ]
        load = int(
            np.where(
                candidates["shared"], candidates["stands_for"], candidates["size"]
            ).sum()
        )
        spans = self._to_documents(candidates)
        spans = spans.append_column(
            "collection", pa.repeat(parcels["bucket"][0], len(spans))
        )
        return spans.append_column("load", pa.repeat(load, len(spans)))

    def send_fragments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract and bucket the fragments whose windows start within each document's ``spans``."""
        for batch in _slice_distinct_documents(batches):
            data, offsets = to_bytes_and_offsets(batch["text"])
            rows, _ = enumerate_repeats(
                batch["spans"].value_lengths().fill_null(0).to_numpy()
            )
            span_starts, span_stops = (
                column.to_numpy() for column in batch["spans"].flatten().flatten()
            )
            lengths = span_stops - span_starts + self.window - 1
            bounds = np.append(0, np.cumsum(lengths))
            shifts = np.repeat(offsets[rows] + span_starts - bounds[:-1], lengths)
            span_bytes = data[np.arange(bounds[-1]) + shifts]

            span_idx, starts, window_counts, anchors = split_into_fragments(
                span_bytes, bounds, self.window, self._anchor
            )
            doc_offsets = span_starts[span_idx] + starts - bounds[span_idx]
            records = _build_records(
                self._fragment, batch, rows[span_idx], start=doc_offsets
            )
            _copy_texts(records, span_bytes, starts, window_counts + self.window - 1)
            yield from self._deal(records, self._bucket(anchors))

    def _deal(
        self, records: np.ndarray, buckets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Serialize fragments by bucket, splitting those in oversized buckets into windows.

        A duplicate of an earlier document's fragment is marked ``settled`` and its text is zeroed.
        """
        doc_ids = records["doc_id"]
        is_duplicate = doc_ids > group_min(factorize_rows(records["text"])[0], doc_ids)
        records["settled"], records["text"][is_duplicate] = is_duplicate, 0
        buckets = np.where(is_duplicate, self._by_document(records), buckets)
        needs_split = ~is_duplicate & np.isin(buckets, self.overfull)
        yield serialize_records(records[~needs_split], buckets[~needs_split])

        records = records[needs_split]
        for chunk_start in range(0, len(records), _SPLIT_BATCH_SIZE):
            chunk = records[chunk_start : chunk_start + _SPLIT_BATCH_SIZE]
            fragment_idx, window_offsets = enumerate_repeats(
                chunk["size"].astype(int) - self.window + 1
            )
            windows = chunk[fragment_idx]
            width = chunk["text"].shape[1]
            windows["start"] += window_offsets
            lengths = np.full(len(windows), self.window)
            _copy_texts(
                windows,
                chunk["text"].ravel(),
                fragment_idx * width + window_offsets,
                lengths,
            )
            hashes = compute_substring_hashes(
                windows["text"].ravel(), self.window, step=width
            )
            yield from self._deal(
                windows, self.count + (hashes % self.spare).astype(np.int64)
            )

    def _may_repeat(self, records: np.ndarray) -> np.ndarray:
        """Return a mask of the fragments that also share a longer anchor with another document.

        Short anchors produce more false positives as the corpus grows.
        """
        text_ids, first_idx = factorize_rows(records["text"])
        texts = records["text"][first_idx]
        sizes = records["size"][first_idx]
        doc_ids = records["doc_id"]
        data = texts[np.arange(texts.shape[1]) < sizes[:, None]]
        offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
        subfragments = split_into_fragments(
            data, offsets, self.window, 3 * self.window // 4
        )
        _, group_ids = np.unique(subfragments.anchors, return_inverse=True)
        is_shared = group_has_multiple_values(text_ids, doc_ids)[first_idx]
        already_shared = (
            np.bincount(group_ids, is_shared[subfragments.texts])[group_ids] > 0
        )
        is_shared[
            subfragments.texts[
                already_shared
                | group_has_multiple_values(
                    group_ids, doc_ids[first_idx][subfragments.texts]
                )
            ]
        ] = True
        return is_shared[text_ids]

    def _earliest_owners(
        self, texts: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per offset, the smallest document id with each text's window across ``texts``."""
        bwt = build_bwt(texts, texts[:, -1], self.work_folder)
        row_groups = np.cumsum(bwt.prefixes < self.window, dtype=np.int32)
        groups_by_offset = row_groups[bwt.suffix_rows(self.most_windows).T]
        unique_ids, ranks = np.unique(doc_ids, return_inverse=True)
        min_ranks = np.full(row_groups[-1] + 1, len(unique_ids), np.int32)
        for group_ids in groups_by_offset:
            np.minimum.at(min_ranks, group_ids, ranks.astype(np.int32))
        return (unique_ids[min_ranks[group_ids]] for group_ids in groups_by_offset)

    def find_repeats(self, parcels: pa.Table) -> pa.Table:
        """Return the duplicate byte spans to remove from the documents in one bucket."""
        records = deserialize_records(parcels, self._fragment)
        is_duplicate = records["settled"].copy()
        if len(
            pending := np.flatnonzero(~is_duplicate)[
                self._may_repeat(records[~is_duplicate])
            ]
        ):
            doc_ids, sizes, texts = (
                records[name][pending] for name in ("doc_id", "size", "text")
            )
            text_ids, first_idx = factorize_rows(texts)
            min_ids_by_offset = enumerate(
                self._earliest_owners(
                    texts[first_idx], group_min(text_ids, doc_ids)[first_idx]
                )
            )
            repeated = np.array(
                [
                    (min_ids[text_ids] < doc_ids) & (offset + self.window <= sizes)
                    for offset, min_ids in min_ids_by_offset
                ]
            )
            first = repeated.argmax(axis=0)
            last = len(repeated) - 1 - repeated[::-1].argmax(axis=0)
            is_duplicate[pending] = repeated.any(axis=0)
            records["start"][pending] += first
            records["size"][pending] = last - first + self.window
        return self._to_documents(records[is_duplicate])


def _key_and_measure_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(document, text)`` rows and the total text size in bytes.

    Every record carries its document key, and hashes do not compress, so the text hash is zeroed
    unless some id has more than one distinct text.
    """
    texts = with_document_key(documents).drop("row")
    stats_by_id = texts.groupBy("document.doc_id").agg(
        *to_aliased_columns(
            bytes="sum(octet_length(text))",
            ambiguous="min(document.text_hash) != max(document.text_hash)",
        )
    )
    total_bytes, has_ambiguous_ids = (
        stats_by_id.dropna().selectExpr("sum(bytes)", "bool_or(ambiguous)").first()
    )
    if not has_ambiguous_ids:
        key = struct(
            doc_id="bigint(doc_id)", text_hash=f"nvl2(doc_id, 0L, xxhash64({TEXT}))"
        )
        texts = documents.selectExpr(f"{key} AS document", f"{TEXT} AS text")
    return texts, total_bytes or 0


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 50, work_folder: str | None = None
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes, before any removals. Rows with the same id belong to one
    document and are never deduplicated against each other. Rows with a null id are left unchanged
    and cause no removals. Null text is treated as empty.

    Returns, per row, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans``
    and the remaining bytes as ``kept``, which may be cut mid-character. Other columns are ignored,
    and empty input gives an empty result.

    Tasks write their files to new subfolders of ``work_folder``, a path or URI that pyarrow can
    open. It defaults to the session's shared folder.
    """
    if min_bytes not in WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from {WINDOW_BYTES[0]} to {WINDOW_BYTES[-1]}"
        )
    spark = documents.sparkSession
    texts, total_bytes = _key_and_measure_documents(documents)
    num_buckets = max(
        math.ceil(total_bytes / COLLECTION_WINDOWS), get_shuffle_partitions(spark)
    )
    folder = work_folder or qualify_path(spark, get_shared_folder(spark)).replace(
        "s3a://", "s3://", 1
    )
    partitioner = _WindowPartitioner(min_bytes, num_buckets, folder)

    anchors = (
        repartition_small_scan(texts)
        .mapInArrow(partitioner.send_anchors, PARCEL_SCHEMA)
        .groupBy("bucket")
    )
    candidate_schema = f"{PARCEL_SCHEMA}, collection BIGINT, load BIGINT"
    max_load = 2 * COLLECTION_WINDOWS
    with by_default(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        candidates, metrics = materialize_with_metrics(
            anchors.applyInArrow(
                lambda parcels: partitioner.find_candidates(parcels), candidate_schema
            ),
            overfull=f"collect_set(IF(load > {max_load}, struct(collection, load), NULL))",
        )
    oversized_loads = dict(metrics["overfull"])
    num_extra_buckets = (
        sum(oversized_loads.values()) * partitioner.most_windows // max_load + 1
    )
    skew_partitioner = replace(
        partitioner, overfull=tuple(oversized_loads), spare=num_extra_buckets
    )

    # Use a left join, like the final join, so that both reuse the same shuffle of the texts.
    texts_with_spans = texts.join(_aggregate_spans(candidates), "document", "left")
    fragments = texts_with_spans.mapInArrow(
        skew_partitioner.send_fragments, PARCEL_SCHEMA
    ).groupBy("bucket")
    removals = fragments.applyInArrow(
        lambda parcels: skew_partitioner.find_repeats(parcels), PARCEL_SCHEMA
    )
    return remove_byte_spans(texts, _aggregate_spans(removals))
