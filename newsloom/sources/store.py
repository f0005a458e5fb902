"""Catalog of the service's tables under a single root directory."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsloom import schemas
from newsloom.sources.tables import Table

_ARTICLE_KEY = ("article_id",)


class Store:
    """Provides the bronze, dead-letter, silver, gold, enrichment and run log tables.

    ``history`` maps table names to existing data, such as an export from a legacy system. That
    data is read in place and never modified, so it does not need to be copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: Mapping[str, DataFrame] | None = None,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._history = dict(history or {})
        self._read_only = read_only
        self.opened: dict[str, Table] = {}
        self.bronze = self.table("bronze", schemas.BRONZE)
        self.dead_letters = self.table("dead_letters", schemas.DEAD_TOPIC)
        self.silver = self.table("silver", schemas.SILVER, _ARTICLE_KEY)
        self.gold = self.table("gold", schemas.GOLD, _ARTICLE_KEY)
        self.enrichments = self.table("enrichments", schemas.ENRICHMENTS, _ARTICLE_KEY)
        self.runs = self.table("runs", schemas.RUN_LOG)

    @classmethod
    def open(cls, spark: SparkSession, root: str, read_only: bool = False) -> "Store":
        """Open a store and, unless ``read_only`` is set, create any missing base tables."""
        store = cls(spark, root, read_only=read_only)
        if not read_only:
            for table in (store.bronze, store.enrichments, store.runs):
                table.create()
        return store

    def table(
        self, name: str, schema: StructType, key_cols: Sequence[str] = ()
    ) -> Table:
        """Open a table and register it in ``opened``. Jobs use this for their own tables."""
        path = f"{self.root}/{name}"
        base_df = self._history.get(name)
        self.opened[name] = Table(
            self.spark, path, schema, key_cols, base_df, self._read_only
        )
        return self.opened[name]

    def position(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's committed offsets and state."""
        return f"{self.root}/positions/{job_name}"

    @property
    def main_tables(self) -> dict[str, Table]:
        """The tables read by the pages and the pipeline cycle, keyed by name."""
        return {
            "bronze": self.bronze,
            "enrichments": self.enrichments,
            "runs": self.runs,
            "silver": self.silver,
            "gold": self.gold,
        }

    def inventory(self) -> DataFrame:
        """Return one row per main table with a ``present`` flag and its current ``row_count``."""
        tables = self.main_tables
        args = ", ".join(
            f"'{name}', {table.exists()}, {name}" for name, table in tables.items()
        )
        return row_counts(tables).selectExpr(
            f"stack({len(tables)}, {args}) AS (table_name, present, row_count)"
        )


def row_counts(tables: Mapping[str, Table]) -> DataFrame:
    """Return a single row with one count column per table name; missing tables count as 0."""
    tagged_dfs = (
        table.read().selectExpr(f"'{name}' AS name") for name, table in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs).selectExpr(
        *(f"count_if(name = '{name}') AS {name}" for name in tables)
    )
