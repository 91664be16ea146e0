"""Tests that compaction and vacuum preserve rows, even with concurrent writes or failures."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from salesloom import cli
from salesloom.queries.storage import sales_table_compaction
from salesloom.sources import files, upkeep
from salesloom.sources.commit_log import CommitConflictError
from salesloom.sources.table import DateRange, Table
from tests.support import (
    assert_same_rows,
    duckdb_from_folder,
    collect_records,
    make_sale,
    sql_rows,
    make_table_df,
    collect_tuples,
)

ZERO_RETENTION = dt.timedelta(0)
FEBRUARY = DateRange(dt.date(2021, 2, 3), dt.date(2021, 2, 28))

MONTHLY_SUMMARY_SQL = """
    SELECT channel, date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS row_count,
        count(DISTINCT system_date) AS batches, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
        batches AS files_before, 1 AS files_after
    FROM (SELECT 'direct' AS channel, * FROM sales_direct
          UNION ALL BY NAME SELECT 'distributor' AS channel, * FROM sales_distributor)
    GROUP BY channel, month_start"""


@pytest.fixture
def batch(spark):
    sales = [
        make_sale("2021-01-05"),
        *[make_sale("2021-02-05", None, customer_name=" tOKO\t")] * 2,
    ]
    return make_table_df(spark, "sales_direct", sales)


@pytest.fixture
def table(warehouse, batch) -> Table:
    """Return a sales table with three batches, each with one January and one February file."""
    sales_table = warehouse.table("sales_direct")
    batches_df = batch.withColumn("sku", explode(lit(["a", "b", "c"])))
    sales_table.append_batches(batches_df, col("sku"))
    return sales_table


def get_stored_file_sizes(table: Table) -> dict[str, int]:
    return {
        str(file): file.stat().st_size
        for file in Path(table.data_folder).rglob("part-*")
    }


def get_input_files(df) -> set[str]:
    return {file.removeprefix("file://") for file in df.inputFiles()}


def test_compaction_and_vacuum_leave_one_file_per_month(table, batch, either_size):
    expected_rows = collect_tuples(table.read())
    table.begin_append(batch, "never-finished")
    original_sizes = get_stored_file_sizes(table)
    assert upkeep.compact(table) == (6, 2)
    assert upkeep.vacuum(table, ZERO_RETENTION) == (8, sum(original_sizes.values()), [])

    assert collect_tuples(table.read()) == expected_rows and set(
        get_stored_file_sizes(table)
    ) == get_input_files(table.read())
    assert len(get_input_files(table.read(invoice_date=FEBRUARY))) == 1
    assert collect_tuples(table.read_batches("b"), "sku") == [("b",)] * 3
    assert not table.append(batch, "b")

    version = table.log.state().version
    assert upkeep.compact(table) == (0, 0) and upkeep.vacuum(table, ZERO_RETENTION) == (
        0,
        0,
        [],
    )
    assert table.log.state().version == version


def test_compaction_respects_target_size_and_skips_large_files(spark, warehouse):
    table = warehouse.table("sales_direct")

    def make_sales_df(row_count: int, day: str):
        seed_df = make_table_df(spark, "sales_direct", [make_sale(day)])
        exploded_df = seed_df.selectExpr("*", f"explode(sequence(1, {row_count})) AS n")
        overrides = {
            "city": expr("sha2(string(n), 512)"),
            "sku": expr("string(n % 20)"),
        }
        return exploded_df.withColumns(overrides).drop("n")

    table.append(make_sales_df(3000, "2021-01-05"), "large")
    table.append(make_sales_df(10, "2021-02-05"), "alone-in-its-month")
    skipped_files = get_input_files(table.read())
    table.append_batches(make_sales_df(6000, "2021-01-05"), col("sku"))
    result = upkeep.compact(table, 300_000)
    assert result.files_read == 20 and 3 <= result.files_written <= 5
    current_files = get_input_files(table.read())
    assert skipped_files < current_files and all(
        get_stored_file_sizes(table)[f] <= 300_000
        for f in current_files - skipped_files
    )
    assert upkeep.compact(table, 300_000) == (0, 0)


def test_compaction_is_atomic_and_preserves_concurrent_append(
    table, batch, monkeypatch
):
    snapshot_df = table.read()
    original_commit = table.log.commit

    def fail_commit(_):
        raise ConnectionError("made-up crash")

    def commit_after_concurrent_append(change):
        original_commit(table.begin_append(batch, "meanwhile"))
        return original_commit(change)

    monkeypatch.setattr(table.log, "commit", fail_commit)
    with pytest.raises(ConnectionError):
        upkeep.compact(table)
    assert get_input_files(table.read()) == get_input_files(snapshot_df)
    monkeypatch.setattr(table.log, "commit", commit_after_concurrent_append)
    upkeep.compact(table)
    assert Counter(collect_tuples(table.read())) == Counter(
        collect_tuples(snapshot_df) + collect_tuples(batch)
    )


def test_vacuum_preserves_recent_and_unrelated_files(table, batch):
    snapshot_df = table.read()
    pending_append = table.begin_append(batch, "slow")
    unrelated_file = Path(table.data_folder, "notes.txt")
    unrelated_file.write_text("kept")
    upkeep.compact(table)
    assert upkeep.vacuum(table, dt.timedelta(hours=1)) == (0, 0, [])
    assert table.log.commit(pending_append) and snapshot_df.count() == 9
    assert upkeep.vacuum(table, ZERO_RETENTION).files == 6
    assert unrelated_file.exists() and table.read().count() == 12


def test_commit_fails_when_write_exceeds_grace_period(table, batch):
    pending_append = table.begin_append(batch, "slow")
    assert upkeep.vacuum(table, ZERO_RETENTION).files == 2
    with pytest.raises(CommitConflictError, match="grace period"):
        table.log.commit(pending_append)
    assert table.append(batch, "slow") and table.read().count() == 12


def test_directories_of_other_processes_are_reported_but_not_deleted(
    warehouse, table, tmp_path, monkeypatch, capsys
):
    original_files = set(get_stored_file_sizes(table))
    monkeypatch.setattr(files, "_own_folders", set())
    path_args = ["--input", str(tmp_path), "--warehouse", warehouse.root]
    assert cli.main(["tidy", "--grace-hours", "0", *path_args]) == 0
    (unused_dir,) = capsys.readouterr().out.split()
    assert {
        file for file in get_stored_file_sizes(table) if file.startswith(unused_dir)
    } == original_files
    assert original_files.isdisjoint(get_input_files(table.read()))


def test_compaction_preserves_batches_in_unpartitioned_table(spark, warehouse):
    table = warehouse.table("missing_buyers")
    for name in "ab":
        table.append(make_table_df(spark, "missing_buyers", [dict(buyer=name)]), name)
    assert upkeep.compact(table) == (2, 1)
    assert collect_tuples(table.read_batches("b"), "buyer") == [("b",)]


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_full_table_compaction_preserves_rows(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = sql_rows(duckdb_from_folder(input_dir), MONTHLY_SUMMARY_SQL)
    assert_same_rows(
        collect_records(sales_table_compaction(spark, input_dir)), expected
    )
