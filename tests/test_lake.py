"""Tests for lake tables: atomic commits, schema evolution, partitioning and merges."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import failing, create_df, rows_of
from tillvoice.plans.exchange import export_table, import_table
from tillvoice.sources import merge as merges
from tillvoice.sources.lake import SchemaMismatch, Table
from tillvoice.sources.merge import merging
from tillvoice.sources.scratch import SCRATCH_DIR_CONFIG_KEY, materialise, materialised


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key string, month int, amount int", values)


@pytest.fixture
def table(spark, lake):
    return Table(spark, lake.path("test.amounts"), partition_by=["month"])


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_staged_rows_are_hidden_until_commit_and_readers_keep_their_snapshot(
    table, rows
):
    snapshot_df = table.overwrite(rows(("a", 1, 1))).read()
    staged = table.current().stage(rows(("b", None, 2)))
    assert rows_of(table.read()) == [("a", 1, 1)]
    staged.commit()
    assert rows_of(table.read()) == [("b", None, 2)]
    assert rows_of(snapshot_df) == rows_of(table.version(1).read()) == [("a", 1, 1)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", 1, 1)))
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(failing(rows(("b", 2, 2))))
    assert rows_of(table.read()) == [("a", 1, 1)]


def test_second_concurrent_commit_fails(table, rows):
    first, second = (table.current().stage(rows((key, 1, 1))) for key in "ab")
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert rows_of(table.read()) == [("a", 1, 1)]


def test_table_can_be_overwritten_from_itself(table, rows):
    table.overwrite(rows(("a", 1, 1)))
    table.overwrite(table.read().withColumn("amount", F.col("amount") + 1))
    assert rows_of(table.read()) == [("a", 1, 2)]


def test_merge_schema_keeps_existing_columns_and_rejects_type_changes(
    spark, table, rows
):
    table.overwrite(rows(("a", 1, 1)))
    table.overwrite(
        create_df(spark, "channel string, month int, key string", [("web", 2, "b")]),
        merge_schema=True,
    )
    with pytest.raises(SchemaMismatch, match="amount: int to string"):
        table.overwrite(
            create_df(spark, "month int, amount string", [(3, "x")]), merge_schema=True
        )
    assert table.read().columns == ["key", "month", "amount", "channel"]
    assert rows_of(table.read()) == [("b", 2, None, "web")]


def test_replace_partitions_keeps_files_of_other_partitions(table, rows):
    files_before = table.overwrite(
        rows(("a", 1, 1), ("b", 2, 1), ("c", 3, 1), ("d", None, 1))
    ).files()
    files_after = table.replace_partitions(
        rows(("b", 2, 9), ("x", 1, 9)), F.col("month").isin(2, 3)
    ).files()
    assert rows_of(table.read()) == [("a", 1, 1), ("b", 2, 9), ("d", None, 1)]
    assert files_before & files_after == {
        file for file in files_before if "month=2" not in file and "month=3" not in file
    }


def test_merge_reports_changes_without_rewriting_files(table, rows):
    old_version = table.overwrite(rows(("a", 1, 1), (None, 1, 1), ("b", 2, 1)))
    batch_df = rows((None, 3, 5), ("c", 1, 5), ("b", 2, 1))
    with merging(table, batch_df, ["key"]) as merge:
        assert rows_of(merge.matched) == [("b", 2, 1), (None, 1, 1)]
        new_version = merge.replace_with(batch_df)
    assert rows_of(table.read()) == [
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 1, 5),
        (None, 3, 5),
    ]
    assert old_version.files() < new_version.files()
    assert list(map(rows_of, new_version.changes_since(old_version))) == [
        [("c", 1, 5), (None, 3, 5)],
        [(None, 1, 1)],
    ]

    with merging(table, batch_df, ["key"]) as merge:
        assert merge.replace_with(batch_df).number == new_version.number


def test_superseded_rows_do_not_reappear_after_merge_or_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(merges, "FOLD_ROWS", 9)
    monkeypatch.setattr(merges, "MAX_SUPERSEDED_FOLDERS", 2)
    rng = Random(1)
    expected = {}
    superseded_dir_counts = []
    for step in range(8):
        keys = rng.sample("abcdefgh", 2 if step else 8)
        batch = {key: (key, rng.choice([1, 2, 3, 4, None]), step) for key in keys}
        with merging(table, rows(*batch.values()), ["key"]) as merge:
            superseded_dir_counts.append(
                len(merge.upsert(rows(*batch.values()), {"step": step}).superseded)
            )
        expected |= batch
        assert (rows_of(table.read()), table.current().notes) == (
            sorted(expected.values()),
            {"step": step},
        )
    assert superseded_dir_counts == [0, 1, 2, 1, 2, 0, 1, 2]


def test_compaction_rewrites_only_small_files_and_preserves_rows_and_metadata(
    table, rows
):
    large_files = table.append(
        rows(*(("b", 1, amount) for amount in range(5000)))
    ).files()
    for amount in range(3):
        table.append(rows(("a", 1, amount)), {"reached": amount})
    rows_before = rows_of(table.read())

    compacted = table.compact(small_bytes=5000)
    assert large_files < compacted.files() and len(compacted.files()) == 2
    assert (rows_of(table.read()), compacted.notes) == (rows_before, {"reached": 2})


def test_compaction_drops_files_from_empty_appends(lake, rows):
    table = lake.table("test.quiet")
    for values in ([], [("a", 1, 1)], []):
        table.append(rows(*values))
    assert len(table.compact().paths) == 1
    assert rows_of(table.read()) == [("a", 1, 1)]


def test_export_import_round_trip(lake, rows, tmp_path):
    path = str(tmp_path / "copy")
    lake.table("test.original").overwrite(rows(("a", 1, None)))
    export_table(lake, "test.original", path, "orc")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_table(lake, "test.original", path, "orc")
    assert import_table(lake, "test.returned", path, "orc") == 1
    assert rows_of(lake.read("test.returned")) == [("a", 1, None)]


def test_intermediate_tables_are_written_to_scratch_dir(spark, rows):
    files = materialise(rows(("a", 1, 1)), "test").inputFiles()
    assert files and all(
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY) in file for file in files
    )


def test_temporary_table_cleanup_removes_only_its_own_files(spark, rows):
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONFIG_KEY))
    retained_df = materialise(rows(("a", 1, 1)), "test")
    paths_before = set(scratch_dir.iterdir())
    with materialised(retained_df, "test") as temp_df:
        assert rows_of(temp_df) == [("a", 1, 1)]
    assert set(scratch_dir.iterdir()) == paths_before
