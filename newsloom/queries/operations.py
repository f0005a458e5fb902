"""Operational monitoring queries: health, runs, budget, backlog and latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import operations
from newsloom.queries.export import Export
from newsloom.sources.dataset import AS_OF


def ops_summary(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Summarize the last run, health, recent cycles and failures, and the enrichment backlog."""
    export = Export(spark, data_dir)
    return operations.summary(export.runs(), export.silver(), export.enrichments(), now)


def last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run timestamp, or null if the service has never run."""
    return Export(spark, data_dir).runs().selectExpr("max(run_at) AS last_run")


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 288 cycles, with row numbers for the listing and the charts."""
    return operations.recent_runs(Export(spark, data_dir).runs())


def budget_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily model budget usage and the time the budget was exhausted."""
    return operations.compute_daily_budget_usage(Export(spark, data_dir).runs())


def run_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive failed cycles and gaps between runs long enough to count as stale."""
    return operations.detect_incidents(Export(spark, data_dir).runs())


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly history of the enrichment backlog."""
    export = Export(spark, data_dir)
    return operations.backlog_history(export.silver(), export.enrichments())


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily publication-to-alert latency with the five-minute target."""
    export = Export(spark, data_dir)
    return operations.compute_alert_latency(export.silver(), export.enrichments())
