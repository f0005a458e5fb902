"""Batch small records for shuffling into compressed parcels, one per input slice and bucket.

If each few-byte record were its own row, the row overhead would be several times the data size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from newsloom.llm.batches import find_run_starts

PARCEL_SCHEMA = "bucket BIGINT, records BIGINT, payload BINARY"


def serialize_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialise a structured array to one ``PARCEL_SCHEMA`` row per bucket, in columnar layout."""
    order = np.argsort(buckets, kind="stable")
    fields = [records[name][order] for name in records.dtype.names]
    bounds = np.append(find_run_starts(buckets[order]), len(order))
    codec = pa.Codec("zstd")
    payloads = [
        codec.compress(
            b"".join(field[start:end].tobytes() for field in fields), asbytes=True
        )
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
            "records": np.diff(bounds),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_records(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialise ``parcels`` into a single structured array of ``dtype``."""
    bounds = np.append(0, np.cumsum(parcels["records"])).tolist()
    records = np.empty(bounds[-1], dtype)
    codec = pa.Codec("zstd")
    for payload, (start, end) in zip(parcels["payload"], pairwise(bounds), strict=True):
        count = end - start
        data = codec.decompress(payload.as_buffer(), count * dtype.itemsize)
        for name, (field_dtype, offset) in dtype.fields.items():
            records[name][start:end] = np.frombuffer(
                data, field_dtype, count, count * offset
            )
    return records
