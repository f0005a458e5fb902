from pathlib import Path
from types import SimpleNamespace

import pytest

from newsloom import schemas, session
from newsloom.sources.store import Store
from newsloom.sources.tables import Table, create_local_df
from tests.support import collect_tuples

SCHEMA = schemas.build_schema(name=schemas.STRING, value=schemas.INT)


@pytest.fixture
def pairs(spark):
    def build_df(**values):
        return create_local_df(
            spark, [{"name": k, "value": v} for k, v in values.items()], SCHEMA
        )

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table [1]"), SCHEMA, ["name"])


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("name", "string"), ("value", "int")]
    assert table.read().count() == 0


def test_latest_upsert_overrides_earlier_writes_and_base_rows(spark, tmp_path, pairs):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, ["name"], base=pairs(a=0, b=0)
    )
    table.append(pairs(c=1))
    table.upsert(pairs(a=2, c=2, d=2))
    table.upsert(pairs(d=3))
    assert collect_tuples(table.read()) == [("a", 2), ("b", 0), ("c", 2), ("d", 3)]
    assert collect_tuples(table.read(after=1)) == [("a", 2), ("c", 2), ("d", 3)]
    assert collect_tuples(table.history().filter("name = 'a'")) == [
        ("a", 0, 0),
        ("a", 2, 2),
    ]


def test_labeled_write_is_idempotent_after_compaction(table, pairs):
    table.append(pairs(a=1), "batch-1")
    table.compact()
    assert collect_tuples(table.append(pairs(other=2), "batch-1")) == [("a", 1)]
    assert collect_tuples(table.read()) == [("a", 1)]


def test_write_during_compaction_is_kept_exactly_once(table, pairs, monkeypatch):
    table.append(pairs(a=1))
    initial_writes = table.writes()
    table.append(pairs(b=2))
    with monkeypatch.context() as patch:
        patch.setattr(table, "writes", iter([initial_writes, table.writes()]).__next__)
        table.compact()
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_self_overwrite_preserves_reader_snapshot(table, pairs):
    table.append(pairs(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("name", "value + 1 AS value"))
    assert collect_tuples(table.read()) == [("a", 2)]
    assert collect_tuples(snapshot_df) == [("a", 1)]
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True]


def test_failed_write_leaves_table_unchanged(spark, table, pairs):
    table.append(pairs(a=1))
    failing_df = spark.range(8).selectExpr(
        "'b' AS name", "IF(id = 7, raise_error('no'), id) AS value"
    )
    with pytest.raises(Exception, match="no"):
        table.replace(failing_df, "retried")
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(pairs(b=2), "retried")
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_files_without_success_marker_are_ignored(table, pairs):
    writer = pairs(half=1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{table.path}/write=000000001.append..0")
    assert not table.exists()


def test_open_creates_base_tables_once_unless_read_only(spark, tmp_path):
    root = tmp_path / "store"
    read_only_store = Store.open(spark, str(root), read_only=True)
    assert (
        collect_tuples(read_only_store.inventory(), "present", "row_count")
        == [(False, 0)] * 5
    )
    with pytest.raises(PermissionError):
        read_only_store.bronze.create()
    assert not root.exists()

    Store.open(spark, str(root))
    files = set(root.rglob("*"))
    assert {path.name for path in root.iterdir()} == {"bronze", "enrichments", "runs"}
    Store.open(spark, str(root))
    assert set(root.rglob("*")) == files


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (session.new_scratch_path(spark, "job") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", session.get_shared_folder(spark))
    )


def test_cluster_session_never_falls_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        session.get_shared_folder(cluster_session)
