"""Tests that batch writes are atomic and idempotent, and leave existing files unchanged."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from salesloom.sources.scratch import get_shared_folder
from salesloom.sources.table import SchemaMismatchError, Table
from salesloom.sources.upkeep import vacuum
from salesloom.sources.warehouse import KeyedTable
from tests.support import collect_tuples

SCHEMA = {"key": "bigint", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda value_expr, *range_args: spark.range(*range_args).selectExpr(
        f"{value_expr} AS value", "id AS key"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


def test_append_is_idempotent_and_resolves_columns_by_name(table, rows):
    assert collect_tuples(table.read()) == []
    assert table.append(rows("'first'", 1), "monday")
    assert not table.append(rows("'again'", 1), "monday")
    assert table.append(rows("'second'", 1), "tuesday")
    assert collect_tuples(table.read()) == [(0, "first"), (0, "second")]
    assert collect_tuples(table.read_batches("tuesday", "never")) == [(0, "second")]


def test_partially_written_batch_is_not_committed(table, rows):
    with pytest.raises(PySparkException, match="disk full"):
        table.append(rows("IF(id < 99, 'x', raise_error('disk full'))", 100), "monday")
    assert not table.has("monday")
    assert table.read().count() == 0
    assert table.append(rows("'x'", 100), "monday")
    assert table.read().count() == 100


@pytest.mark.parametrize(
    "columns",
    [["id AS key"], ["id AS key", "id AS value"], ["id AS key", "'' AS value", "id"]],
)
def test_append_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr(*columns), "monday")


def test_append_rejects_history_with_mismatched_types(spark, tmp_path, rows):
    rows("1.5", 1).write.parquet(str(tmp_path / "history"))
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, history=str(tmp_path / "history")
    )
    with pytest.raises(SchemaMismatchError, match="value is decimal"):
        table.append(rows("'x'", 1), "monday")


def test_append_rejects_path_traversal_in_batch_name(table, rows):
    with pytest.raises(ValueError, match="batch name"):
        table.append(rows("'x'", 1), "../elsewhere")


def test_rewrite_replaces_rows_without_deleting_files(spark, tmp_path, rows):
    rows("'old'", 1).write.parquet(str(tmp_path / "history"))
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, history=str(tmp_path / "history")
    )
    table.append(rows("'new'", 1, 2), "monday")
    original_files = set(tmp_path.rglob("*.parquet"))

    table.rewrite(lambda df: df.selectExpr("key", "upper(value) AS value"))
    assert not table.append(rows("'new'", 1, 2), "monday")
    table.append(rows("'newer'", 2, 3), "tuesday")
    assert collect_tuples(table.read()) == [(0, "OLD"), (1, "NEW"), (2, "newer")]
    assert all(map(Path.exists, original_files))


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for start_key, name in enumerate("dcba"):
        assert table.upsert(rows(f"'{name}'", start_key, start_key + 2), name)
    assert not table.upsert(rows("'late'", 5), "d")
    assert [value for _, value, _ in collect_tuples(table.read())] == list("dcbaa")
    assert (
        collect_tuples(table.read().filter(f"revision = {table.revision()}"), "value")
        == [("a",)] * 2
    )


def test_upsert_succeeds_after_old_versions_are_vacuumed(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD_AFTER", 3)
    table = KeyedTable(spark, str(tmp_path / "whole"), SCHEMA, ["key"])
    for name in "abcd":
        table.upsert(rows(f"'{name}'", 1), name)
    assert vacuum(table.changes, dt.timedelta(0)).files
    reopened_table = KeyedTable(spark, str(tmp_path / "whole"), SCHEMA, ["key"])
    reopened_table.upsert(rows("'e'", 1), "e")
    assert collect_tuples(reopened_table.read(), "value") == [("e",)]


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_shared_folder_uses_configured_checkpoint_dir():
    session = mock_cluster_session("/shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared")
