"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory and is committed once Spark adds the ``_SUCCESS``
marker. Files are never overwritten or deleted, so readers are isolated from writes, a job can
read the table it is replacing, and an upsert writes only its own rows (merge-on-read). Each
table supports a single writer.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom import schemas
from newsloom.sources import folders

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_COMMITTED_WRITE_PATTERN = re.compile(
    r"/(write=(\d+)\.(append|upsert|replace)\.([\w-]*)\.\w+)/_SUCCESS\Z"
)


class CommittedWrite(NamedTuple):
    """Metadata for a committed table write."""

    number: int
    mode: str
    label: str
    folder: str


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame. Arrow makes it a local relation, which needs no Python task."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


class Table:
    """A directory of writes, optionally layered over existing ``base`` data that is read in place.

    A write's optional ``label`` is an idempotency key: an append or upsert with an already
    committed label is a no-op, so micro-batches can be replayed safely. Each write returns its
    rows read back from storage, so downstream steps use the data that was actually committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        base: DataFrame | None = None,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.key = list(key)
        self._base = base
        self._read_only = read_only

    def writes(self) -> list[CommittedWrite]:
        """Return all committed writes, oldest first."""
        markers = folders.glob(
            self.spark, f"{folders.escape_glob(self.path)}/write=*/_SUCCESS"
        )
        matches = filter(None, map(_COMMITTED_WRITE_PATTERN.search, markers))
        writes = (
            CommittedWrite(int(match[2]), match[3], match[4], match[1])
            for match in matches
        )
        return sorted(writes, key=lambda write: (write.number, write.mode == "replace"))

    def exists(self) -> bool:
        """Return whether the table has base data or any committed write."""
        return self._base is not None or bool(self.writes())

    def version(self) -> int:
        """Return the latest write number, or 0 if there are no writes."""
        return max((write.number for write in self.writes()), default=0)

    def superseded(self) -> list[str]:
        """Return the directories superseded by a replace, which a retention policy can expire."""
        writes = self.writes()
        return [
            f"{self.path}/{write.folder}"
            for write in writes[: _last_replace_index(writes)]
        ]

    def history(self) -> DataFrame:
        """Return all row versions from the last replace onward, with their ``write_no``.

        Base data counts as write 0. This is cheaper than :meth:`read` when only keys are needed.
        """
        return self._versions(self.writes(), after=None)[0]

    def read(self, after: int | None = None) -> DataFrame:
        """Read the current rows, or those written ``after`` a version. A missing table is empty."""
        return self._current(self.writes(), after)

    def create(self) -> None:
        """Create an empty table with this schema if the table does not exist."""
        if not self.exists():
            self.append(self._scan([]))

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows. In a keyed table, their keys must not already exist."""
        return self._write(df, "append", label)

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        return self._write(df, "upsert", label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(df, "replace", label)

    def compact(self) -> None:
        """Compact all writes into one, so reads scan fewer files and have no upserts to merge.

        The version is unchanged, so incremental consumers have nothing to reprocess, and a write
        that commits during compaction is still ordered after it.
        """
        writes = self.writes()
        if writes and writes[-1].mode != "replace":
            df = self._current(writes, after=None).hint("rebalance")
            last_write = writes[-1]
            self._store(df, last_write.number, "replace", last_write.label)

    def _write(self, df: DataFrame, mode: str, label: str) -> DataFrame:
        writes = self.writes()
        existing_writes = [
            w for w in writes if label and mode != "replace" and w.label == label
        ]
        version = writes[-1].number + 1 if writes else 1
        return self._scan(
            existing_writes[:1] or [self._store(df, version, mode, label)]
        ).drop("write_no")

    def _store(
        self, df: DataFrame, version: int, mode: str, label: str
    ) -> CommittedWrite:
        if self._read_only:
            raise PermissionError(f"{self.path} was opened read-only")
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may only hold letters, digits, '_' and '-': {label!r}"
            )
        # The random suffix prevents a retry from colliding with a failed attempt's partial output.
        write_dir = f"write={version:09d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        self._typed(df).write.option(_MARK_SUCCESS, "true").parquet(
            f"{self.path}/{write_dir}"
        )
        return CommittedWrite(version, mode, label, write_dir)

    def _typed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = (
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self.schema
        )
        return df.selectExpr(*casts, *extra_exprs)

    def _current(self, writes: list[CommittedWrite], after: int | None) -> DataFrame:
        df, active_writes = self._versions(writes, after)
        upserts = [write for write in active_writes if write.mode == "upsert"]
        if upserts:
            upserted_keys_df = self._scan(upserts).selectExpr(
                *(f"{name} AS _new_{name}" for name in (*self.key, "write_no"))
            )
            key_condition = " AND ".join(f"{name} = _new_{name}" for name in self.key)
            is_superseded = F.expr(f"{key_condition} AND write_no < _new_write_no")
            df = df.join(upserted_keys_df, is_superseded, "left_anti")
        return df.drop("write_no")

    def _versions(
        self, writes: list[CommittedWrite], after: int | None
    ) -> tuple[DataFrame, list[CommittedWrite]]:
        active_writes = [
            w for w in writes[_last_replace_index(writes) :] if w.number > (after or 0)
        ]
        was_replaced = any(write.mode == "replace" for write in writes)
        if self._base is None or was_replaced or after is not None:
            return self._scan(active_writes), active_writes
        base_df = self._typed(self._base, "0 AS write_no")
        return (
            base_df.union(self._scan(active_writes)) if active_writes else base_df
        ), active_writes

    def _scan(self, writes: Sequence[CommittedWrite]) -> DataFrame:
        if not writes:
            return create_local_df(
                self.spark, [], schemas.build_schema(self.schema, write_no=schemas.INT)
            )
        reader = self.spark.read.schema(
            schemas.build_schema(self.schema, write=schemas.STRING)
        )
        df = reader.option("basePath", self.path).parquet(
            *(folders.escape_glob(f"{self.path}/{write.folder}") for write in writes)
        )
        write_no_expr = "CAST(substring_index(write, '.', 1) AS INT) AS write_no"
        return df.selectExpr(*self.schema.names, write_no_expr)


def _last_replace_index(writes: Sequence[CommittedWrite]) -> int:
    """Return the index of the last replace, which supersedes all earlier writes, or 0 if none."""
    return max(
        (index for index, write in enumerate(writes) if write.mode == "replace"),
        default=0,
    )
