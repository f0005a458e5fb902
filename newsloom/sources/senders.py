"""Send request bodies from the executors to an ingest endpoint."""

import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from newsloom.settings import RetryPolicy
from newsloom.sources import http
from newsloom.sources.topics import RAW_TOPIC, DeliveryError

# Takes a request name and body, and raises OSError if delivery fails.
Sender = Callable[[str, str], None]


@dataclass(frozen=True)
class FolderSender:
    """Writes each body to ``<name>.json`` in a shared directory, so resending is idempotent."""

    folder: str

    def __call__(self, name: str, body: str) -> None:
        file_system, output_dir = fs.FileSystem.from_uri(
            re.sub(r"\As3a:", "s3:", self.folder)
        )
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(f"{output_dir}/{name}.json") as file:
            file.write(body.encode())


@dataclass(frozen=True)
class RestProxySender:
    """Posts each body to a Kafka REST proxy."""

    base_url: str
    topic: str = RAW_TOPIC
    api_key: str = field(default="", repr=False)
    timeout_s: float = 30
    exchange: http.Exchange = http.exchange

    def __call__(self, name: str, body: str) -> None:
        url = f"{self.base_url.rstrip('/')}/topics/{self.topic}"
        headers = {"Content-Type": "application/vnd.kafka.json.v2+json"}
        request = http.Request(url, self.timeout_s, body.encode(), headers)
        http.post(self.exchange, request, self.api_key)


def send_all(requests_df: DataFrame, sender: Sender, policy: RetryPolicy) -> DataFrame:
    """Send each row's ``request_name`` and ``body`` when the returned DataFrame is evaluated.

    The job fails if a request exhausts its retries. Materialize the result, or every action will
    resend the requests. Task retries also resend, which is safe: silver deduplicates by article.
    """

    def send_with_retries(name: str, body: str) -> None:
        for backoff_s in policy.waits():
            time.sleep(backoff_s)
            try:
                return sender(name, body)
            except http.NETWORK_ERRORS as error:
                last_error = error
        raise DeliveryError(
            f"{name} failed {policy.attempts} times: {last_error}"
        ) from last_error

    def send_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["request_name"], batch["body"], strict=True):
                send_with_retries(name.as_py(), body.as_py())
            yield batch

    return requests_df.mapInArrow(send_batches, requests_df.schema)
