"""Message topics backed by a Parquet directory or by Kafka."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession

from newsloom import schemas
from newsloom.functions.expressions import to_aliased_columns, text_literal
from newsloom.operators.ordering import sort_columns
from newsloom.session import materialize_with_metrics
from newsloom.sources import folders

RAW_TOPIC = "news.raw"

# Input limits per micro-batch. Any backlog is deferred to later batches.
FILES_PER_BATCH = 10_000
RECORDS_PER_BATCH = 10_000_000

# Each published batch's directory is named with this prefix and its starting offset.
_PUBLICATION_PREFIX = "from-"


class DeliveryError(RuntimeError):
    """Raised when records cannot be delivered to a topic or endpoint."""


class Topic(Protocol):
    """A log of keyed records."""

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset, with schema ``schemas.TOPIC_RECORDS``."""

    def publish(self, df: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Append ``record_key`` and ``record_value`` as UTF-8 and return the record count.

        Records with the same key are assigned increasing offsets in ``order_by`` order.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic with one Parquet directory per published batch. Offsets have gaps."""

    spark: SparkSession
    path: str
    name: str = RAW_TOPIC
    files_per_batch: int = FILES_PER_BATCH

    def read(self, batch_path: str | None = None) -> DataFrame:
        """Read all published records, or only those under ``batch_path``."""
        reader = self.spark.read.schema(schemas.TOPIC_RECORDS)
        escaped_path = folders.escape_glob(batch_path or self.path)
        return reader.parquet(escaped_path, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""
        schema = schemas.TOPIC_RECORDS
        return folders.stream_parquet(
            self.spark, self.path, schema, self.files_per_batch
        )

    def _next_offset(self) -> int:
        """Return the next offset, scanning only the last batch, or all files if there is none."""
        folders.make_folder(self.spark, self.path)
        pattern = f"{folders.escape_glob(self.path)}/{_PUBLICATION_PREFIX}*"
        last_path = max(folders.glob(self.spark, pattern), default=None)
        start_offset = (
            int(last_path.rpartition(_PUBLICATION_PREFIX)[2]) if last_path else -1
        )
        return (
            self.read(last_path)
            .selectExpr(f"greatest(max(kafka_offset), {start_offset}L) + 1")
            .first()[0]
        )

    def publish(self, df: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Append records, then read them back and raise ``DeliveryError`` on a count mismatch."""
        start_offset = self._next_offset()
        batch_path = f"{self.path}/{_PUBLICATION_PREFIX}{start_offset:019d}"
        sorted_df = df.orderBy(*sort_columns(order_by)) if order_by else df
        observation = Observation()
        sorted_df.observe(
            observation, *to_aliased_columns(records="count(*)")
        ).selectExpr(
            f"{start_offset}L + monotonically_increasing_id() AS kafka_offset",
            f"{text_literal(self.name)} AS topic",
            "CAST(record_key AS BINARY) AS record_key",
            "CAST(record_value AS BINARY) AS record_value",
            "current_timestamp() AS appended_at",
        ).write.parquet(
            batch_path
        )

        expected = observation.get["records"]
        delivered = self.read(batch_path).count()
        if delivered != expected:
            raise DeliveryError(
                f"{self.path} received {delivered} of {expected} records"
            )
        return delivered


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Offsets are scoped to a ``kafka_partition``. That is enough to order an article's deliveries,
    because records are keyed by article. Dead letters also record the partition.
    """

    spark: SparkSession
    servers: str
    name: str = RAW_TOPIC
    records_per_batch: int = RECORDS_PER_BATCH

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        kafka_df = self.spark.readStream.load(
            format="kafka", subscribe=self.name, **options
        )
        return kafka_df.selectExpr(
            "offset AS kafka_offset",
            "partition AS kafka_partition",
            "topic",
            "key AS record_key",
            "value AS record_value",
            "timestamp AS appended_at",
        )

    def publish(self, df: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Send records. The connector fails the job unless the brokers acknowledge all of them."""
        if order_by:
            # A key maps to one Kafka partition, which only preserves order per producer.
            df = df.repartition("record_key").sortWithinPartitions(
                *sort_columns(order_by)
            )
        materialized_df, metrics = materialize_with_metrics(df, records="count(*)")
        options = {"kafka.bootstrap.servers": self.servers, "kafka.acks": "all"}
        kafka_df = materialized_df.selectExpr(
            "record_key AS key", "record_value AS value"
        )
        kafka_df.write.save(format="kafka", topic=self.name, **options)
        return metrics["records"]
