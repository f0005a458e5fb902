"""Access to a directory of named Parquet tables, such as an export of a running service."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas

TABLE_SCHEMAS = {
    "feed_lists": schemas.FEED_LISTS,
    "feed_responses": schemas.FEED_RESPONSES,
    "parsed_entries": schemas.PARSED_ENTRIES,
    "raw_topic": schemas.TOPIC_RECORDS,
    "dead_topic": schemas.DEAD_TOPIC,
    "bronze_news": schemas.BRONZE,
    "ai_results": schemas.ENRICHMENTS,
    "ai_updates": schemas.ENRICHMENT_WRITES,
    "model_replies": schemas.MODEL_REPLIES,
    "cycle_runs": schemas.RUNS,
    "search_terms": schemas.SEARCH_TERMS,
}

# Default as-of timestamp for queries over an export.
AS_OF = datetime(2026, 6, 28, 22, 0, tzinfo=UTC)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
