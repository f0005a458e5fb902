"""Access to a service export: its tables, stores seeded from it, and its recorded responses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.failover import Failover, Provider
from newsloom.operators.medallion import to_gold, to_silver, to_silver_except
from newsloom.operators.skew import repartition_small_scan
from newsloom.plans import producer
from newsloom.session import new_scratch_path
from newsloom.settings import EnrichmentLimits
from newsloom.sources.dataset import read_table, table_path
from newsloom.sources.providers import RecordedProvider
from newsloom.sources.store import Store
from newsloom.sources.topics import FolderTopic
from newsloom.sources.transports import RecordedTransport, Transport

# The models in the recorded responses, in order of preference.
PRIMARY_MODEL = "primary/large"
FALLBACK_MODEL = "fallback/small"

# Recorded responses need no rate limiting.
UNTHROTTLED_ALLOWANCE = EnrichmentLimits(pace_s=0)


@dataclass(frozen=True)
class Export:
    """The tables in ``data_dir``, and the datasets derived from them on demand."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an exported table."""
        return read_table(self.spark, self.data_dir, name)

    def to_parse(self, name: str) -> DataFrame:
        """Read a table, repartitioning a small scan so its rows are parsed across all cores."""
        return repartition_small_scan(self.table(name))

    def bronze(self) -> DataFrame:
        """Return every ingested message."""
        return self.table("bronze_news")

    def silver(self) -> DataFrame:
        """Return one cleaned row per article."""
        return to_silver(self.bronze())

    def gold(self) -> DataFrame:
        """Return the articles with their reading metrics."""
        return to_gold(self.silver())

    def enrichments(self) -> DataFrame:
        """Return the stored model results."""
        return self.table("ai_results")

    def backlog(self) -> DataFrame:
        """Return the unenriched articles."""
        return to_silver_except(self.bronze(), self.enrichments())

    def runs(self) -> DataFrame:
        """Return the cycle run log."""
        return self.table("cycle_runs")

    def store(self, *table_names: str) -> Store:
        """Create a store with the named tables seeded from the export."""
        readers = {
            "bronze": self.bronze,
            "silver": self.silver,
            "enrichments": self.enrichments,
            "runs": self.runs,
        }
        seed_data = {name: readers[name]() for name in table_names}
        return Store(self.spark, new_scratch_path(self.spark, "store"), seed_data)

    def raw_topic(self) -> FolderTopic:
        """Return the topic of unconsumed records."""
        return FolderTopic(self.spark, table_path(self.data_dir, "raw_topic"))

    def new_topic(self) -> FolderTopic:
        """Create an empty topic to publish to."""
        return FolderTopic(self.spark, new_scratch_path(self.spark, "topic"))

    def transport(self) -> Transport:
        """Return a transport that replays the recorded feed responses."""
        return RecordedTransport(self.table("feed_responses"))

    def harvest(self, transport: Transport | None = None) -> producer.PollResult:
        """Poll the listed feeds, using the recorded responses by default."""
        return producer.harvest(self.table("feed_lists"), transport or self.transport())

    def failover(self, providers: Sequence[Provider] | None = None) -> Failover:
        """Build a failover chain from ``providers``, defaulting to the recorded providers."""
        if providers is None:
            replies = self.table("model_replies")
            providers = [
                RecordedProvider(m, replies) for m in (PRIMARY_MODEL, FALLBACK_MODEL)
            ]
        return Failover(providers)
