"""Test stored tables, page files and SQL queries over named tables."""

import os
from unittest import mock

import pytest

from shelfwise.plans import collection, preparation
from shelfwise.session import resolve_output_dir, create_local_frame
from shelfwise.sources import tables
from shelfwise.sources.arrivals import Files
from shelfwise.sources.inputs import read_table
from shelfwise.sources.page_files import write_page_files
from shelfwise.sources.tables import StoredTable
from tests import slow_pages
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb,
    stop_during_write,
    table_rows,
)

SCHEMA = "id string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA, key=["id"])


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_frame(spark, rows, SCHEMA)


def test_create_is_noop_when_table_exists(table, frame):
    assert not table.exists()
    table.create()
    table.create(frame(("a", 1)))
    assert table.exists() and collect_sorted_rows(table.read()) == []
    assert table.read().dtypes == [("id", "string"), ("amount", "bigint")]


def test_append_keeps_duplicates_but_is_idempotent_per_tag(table, frame):
    for tag in None, None, "batch-1", "batch-1":
        table.append(frame(("a", 1)), tag)
    assert collect_sorted_rows(table.read()) == [("a", 1)] * 3


def test_upsert_replaces_all_rows_with_matching_key(table, frame):
    table.create(frame(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(frame(("a", 5), ("d", 6)))
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 3), ("c", 4), ("d", 6)]
    table.append(frame(("a", 7), ("b", 8)))
    table.upsert(frame(("b", 9), ("d", 10), ("d", 11)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("a", 7),
        ("b", 9),
        ("c", 4),
        ("d", 10),
        ("d", 11),
    ]


@pytest.mark.parametrize("n_upserts", [1, 2])
def test_large_upsert_in_small_files_is_not_broadcast(
    spark, table, frame, capsys, n_upserts
):
    table.create(frame(("0", -1), ("kept", -2), (None, -3)))
    for amount in range(n_upserts):
        table.upsert(
            spark.range(600_000).selectExpr("id DIV 20 AS id", f"{amount} AS amount")
        )
    table.read().explain()
    assert "Broadcast" not in capsys.readouterr().out
    counts_df = table.read().groupBy("amount").count()
    assert_same_rows(counts_df, [(-2, 1), (-3, 1), (n_upserts - 1, 600_000)])


def test_small_upsert_is_broadcast(table, frame, capsys):
    table.create(frame(("a", 1), ("b", 2)))
    table.upsert(frame(("a", 3)))
    table.read().explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_repeated_upserts_are_compacted_into_one_directory(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for amount in range(3):
        table.upsert(frame(("a", amount), (str(amount), amount)))
    assert collect_sorted_rows(table.read()) == [("0", 0), ("1", 1), ("2", 2), ("a", 2)]
    assert len(table.obsolete_folders()) == 3


@pytest.mark.parametrize(
    "methods", [["upsert"], ["append"], ["append", "upsert", "append"]]
)
def test_small_writes_do_not_rewrite_large_table(spark, table, frame, methods):
    table.create(
        spark.range(100_000).selectExpr("sha1(string(id)) AS id", "-1 AS amount")
    )
    table.append(frame(("a", 0)))
    base_dir, expected = table.folders()[0], [("a", 0)]
    for amount in range(1, 41):
        method, row = methods[amount % len(methods)], ("abcde"[amount % 5], amount)
        getattr(table, method)(frame(row))
        expected = [
            old_row
            for old_row in expected
            if method == "append" or old_row[0] != row[0]
        ] + [row]
        assert (
            table.folders()[0] == base_dir
            and len(table.folders()) <= tables.MAX_FOLDERS
        )
    assert_same_rows(table.read().filter("amount >= 0"), expected)


def test_interrupted_compaction_and_batch_replay_create_no_duplicates(
    table, frame, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    for batch_id in 0, 1:
        table.append(frame(("a", batch_id)), f"batch-{batch_id}")
    with stop_during_write(2):
        table.append(frame(("a", 2)), "batch-2")
    for batch_id in 2, 3, 3:
        table.append(frame(("a", batch_id)), f"batch-{batch_id}")
    assert collect_sorted_rows(table.read()) == [
        ("a", batch_id) for batch_id in range(4)
    ]
    assert [path[-7:] for path in table.folders()] == ["batch-3"]


def test_same_size_file_replacement_changes_version(spark, tmp_path):
    versions = []
    for content, mtime in ("old", 1), ("old", 1), ("new", 2):
        (tmp_path / "part.parquet").write_text(content)
        os.utime(tmp_path / "part.parquet", (mtime, mtime))
        versions.append(Files.under(spark, str(tmp_path)).version)
    assert versions[0] == versions[1] != versions[2]


@pytest.mark.parametrize("method", ["replace", "append", "upsert"])
def test_interrupted_write_is_not_visible_to_readers(table, frame, method):
    table.create(frame(("a", 1)))
    with stop_during_write(1):
        getattr(table, method)(frame(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(table.read().selectExpr("id", "amount + 10 AS amount"))
    assert collect_sorted_rows(table.read()) == [("a", 11)]


def test_rebuild_runs_only_for_new_tag(table, frame):
    table.rebuild("first", lambda: frame(("a", 1)))
    table.rebuild("first", lambda: pytest.fail("built twice"))
    table.rebuild("second", lambda: frame(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_default_output_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_output_dir(mock_spark)


def test_page_files_round_trip(spark, any_dir, tmp_path):
    pages_dir = str(tmp_path / "saved pages")
    n_files = write_page_files(read_table(spark, any_dir, "listing_pages"), pages_dir)
    expected = [
        (
            row["fetch_id"],
            row["html"],
            len(slow_pages.card_elements(slow_pages.parse(row["html"]))),
        )
        for row in table_rows(any_dir, "listing_pages")
        if row["html"]
    ]
    assert n_files == len(expected)
    assert_same_rows(collection.read_page_folder(spark, pages_dir), expected)


def test_write_page_files_does_not_overwrite(spark, awkward_dir, tmp_path):
    (tmp_path / "1.html").write_text("kept")
    with pytest.raises(FileExistsError):
        write_page_files(read_table(spark, awkward_dir, "listing_pages"), str(tmp_path))


@pytest.mark.parametrize("job", [preparation.sql_query, preparation.join_reviews])
def test_tables_can_be_queried_by_name(spark, awkward_dir, job):
    query = "SELECT pdt_id, count(*) FROM products JOIN review_detail USING (pdt_id) GROUP BY pdt_id"
    assert_same_rows(job(spark, awkward_dir, query), run_duckdb(awkward_dir, query))
