"""Transports for polling feeds. Each returns an attempt log in ``schemas.FEED_RESPONSES``."""

import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from newsloom import schemas
from newsloom.clock import Clock, utc_now
from newsloom.functions.expressions import time_literal
from newsloom.operators.feeds import succeeded
from newsloom.session import materialize_with_metrics, get_shuffle_partitions
from newsloom.settings import RetryPolicy
from newsloom.sources import http

_RESPONSE_SCHEMA = schemas.build_schema(
    feed_url=schemas.STRING,
    http_status=schemas.INT,
    wait_ms=schemas.INT,
    error_text=schemas.STRING,
    body=schemas.BINARY,
)


class Transport(Protocol):
    """Interface for polling feeds."""

    def poll(self, feeds_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return responses for each distinct ``feed_url``. The result may include other feeds."""


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses instead of making network requests."""

    responses: DataFrame

    def poll(self, feeds_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return all recorded responses; it is cheaper to filter polls later, without bodies."""
        return self.responses


@dataclass(frozen=True)
class HttpTransport:
    """Downloads feeds on the executors, with up to ``connections`` concurrent requests per task.

    Each attempt runs as one job over the feeds that have not yet succeeded, so no task idles
    during backoff. Responses are materialized to avoid downloading them again on executor loss.
    """

    connections: int = 16
    exchange: http.Exchange = http.exchange
    clock: Clock = utc_now

    def poll(self, feeds_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Poll every feed once, retrying failures according to ``policy``."""
        polled_at = time_literal(self.clock())
        download = partial(_download, self.exchange, self.connections, policy.timeout_s)
        pending_df = feeds_df.select("feed_url").distinct()
        attempt_dfs = []
        for attempt, backoff_s in enumerate(policy.waits(), start=1):
            time.sleep(backoff_s)
            # Set the partition count, or AQE would coalesce the small URL rows into one task.
            repartitioned_df = pending_df.repartition(
                get_shuffle_partitions(feeds_df.sparkSession), "feed_url"
            )
            responses_df, metrics = materialize_with_metrics(
                repartitioned_df.mapInArrow(download, _RESPONSE_SCHEMA).selectExpr(
                    f"monotonically_increasing_id() * {policy.attempts} + {attempt} AS response_id",
                    "feed_url",
                    f"{polled_at} AS polled_at",
                    f"{attempt} AS attempt",
                    "* EXCEPT (feed_url)",
                ),
                failing=f"count_if(NOT {succeeded(policy)})",
            )
            attempt_dfs.append(responses_df)
            if not metrics["failing"]:
                break
            pending_df = responses_df.where(f"NOT {succeeded(policy)}").select(
                "feed_url"
            )
        return reduce(DataFrame.union, attempt_dfs)


def _download(
    exchange: http.Exchange,
    connections: int,
    timeout_s: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def fetch(url: str) -> dict[str, Any]:
        start_time = time.monotonic()
        try:
            status, body = exchange(http.Request(url, timeout_s))
        except http.NETWORK_ERRORS as error:
            return {"feed_url": url, "error_text": str(error) or type(error).__name__}
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return {
            "feed_url": url,
            "http_status": status,
            "wait_ms": elapsed_ms,
            "body": body,
        }

    # Yield responses in small chunks to bound the task's memory usage.
    chunk_size = connections * 8
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                results = pool.map(
                    fetch, batch["feed_url"][start : start + chunk_size].to_pylist()
                )
                yield pa.RecordBatch.from_pylist(
                    list(results), to_arrow_schema(_RESPONSE_SCHEMA)
                )
