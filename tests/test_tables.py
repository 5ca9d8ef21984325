"""Tests for partition overwrites, versioned tables, scratch directories and database tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkhouse import Days
from chalkhouse.session import build_session, session_setting, clone_session
from chalkhouse.tables import database as databases
from chalkhouse.tables import scratch, versioned
from chalkhouse.tables.database import DatabaseTable, session_database
from chalkhouse.tables.files import ManagedFolder
from chalkhouse.tables.snapshots import COPIES_SETTING, SnapshotTable
from chalkhouse.tables.versioned import VersionedTable
from tests.helpers import (
    collect_multiset,
    column,
    list_data_files,
    create_df,
    collect_tuples,
)

PARTITIONED_SCHEMA = "n int, dt string, dn string"
KEYED_SCHEMA = "key string, total bigint"


def test_replace_partitions_overwrites_only_input_partitions(spark, warehouse):
    initial_rows = [(1, "20190720", "a"), (2, "20190721", "a"), (3, "20190721", "b")]
    warehouse.replace_partitions(
        "wide/t", create_df(spark, PARTITIONED_SCHEMA, initial_rows * 20).repartition(6)
    )
    initial_files = list_data_files(warehouse.path("wide/t"))
    warehouse.replace_partitions(
        "wide/t", create_df(spark, PARTITIONED_SCHEMA, [(9, "20190721", "a")])
    )
    assert collect_multiset(warehouse.read("wide/t"), "n") == {
        (1,): 20,
        (9,): 1,
        (3,): 20,
    }
    assert len(initial_files) == 3
    assert len(initial_files & list_data_files(warehouse.path("wide/t"))) == 2


def test_replace_days_overwrites_entire_day(spark, warehouse):
    df = create_df(
        spark,
        PARTITIONED_SCHEMA,
        [(1, "20190720", "a"), (2, "20190721", "a"), (3, "20190721", "b")],
    )
    warehouse.replace_partitions("wide/t", df)
    warehouse.replace_days(
        "wide/t", df.filter("dn = 'a'").withColumn("n", -col("n")), Days.one("20190721")
    )
    assert sorted(collect_tuples(warehouse.read("wide/t"), "n")) == [(-2,), (1,)]
    assert len(warehouse.read("wide/t", Days.one("20190720")).inputFiles()) == 1
    assert warehouse.read("wide/t", Days.one("20000101")).isEmpty()


def test_replace_days_removes_stale_rows_in_range(spark, warehouse):
    df = create_df(
        spark,
        PARTITIONED_SCHEMA,
        [(day, f"2019072{day}", tenant) for day in range(4) for tenant in ("a", "b/c")],
    )
    warehouse.replace_partitions("wide/t", df)
    warehouse.replace_days(
        "wide/t", df.filter("n = 1 AND dn = 'a'"), Days("20190721", "20190722")
    )
    assert sorted(collect_tuples(warehouse.read("wide/t"), "n dn")) == [
        (0, "a"),
        (0, "b/c"),
        (1, "a"),
        (3, "a"),
        (3, "b/c"),
    ]


def test_replace_days_with_unbounded_range_overwrites_only_input_days(spark, warehouse):
    df = create_df(
        spark,
        PARTITIONED_SCHEMA,
        [(day, f"2019072{day}", tenant) for day in range(3) for tenant in "ab"],
    )
    warehouse.replace_partitions("wide/t", df)
    warehouse.replace_days(
        "wide/t",
        df.filter("n = 1 AND dn = 'a'"),
        Days(),
        lambda: ["20190721", "20190722"],
    )
    assert sorted(collect_tuples(warehouse.read("wide/t"), "n dn")) == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
    ]


def test_tenant_partition_values_round_trip_as_strings(spark, warehouse):
    tenants = (
        "007",
        "7",
        "1e3",
        "a/b=c",
        "%41",
        " ",
        "A",
        "a",
        "é/" * 150,
        "__HIVE_DEFAULT_PARTITION__",
        "~",
        "\0",
    )
    df = create_df(
        spark, PARTITIONED_SCHEMA, [(1, "20190721", name) for name in tenants]
    )
    warehouse.replace_partitions("wide/t", df)
    assert collect_multiset(warehouse.read("wide/t")) == collect_multiset(df)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("wide/missing")


def test_versioned_writes_are_idempotent(spark, tmp_path):
    for _ in range(2):
        table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
        table.accumulate(
            create_df(spark, KEYED_SCHEMA, [("a", 1), ("b", 2)]), 0, {"total": F.sum}
        )
        table.accumulate(
            create_df(spark, KEYED_SCHEMA, [("b", 5), ("c", 7)]), 2, {"total": F.sum}
        )
        assert dict(collect_tuples(table.read())) == {"a": 1, "b": 7, "c": 7}


def test_snapshot_retention_applies_across_runs(spark, tmp_path):
    with session_setting(spark, COPIES_SETTING, "2"):
        for i in range(10):
            table = SnapshotTable(spark, str(tmp_path), KEYED_SCHEMA)
            table.replace(
                table.read().union(create_df(spark, KEYED_SCHEMA, [("a", i)]))
            )
    assert sorted(collect_tuples(table.read())) == [("a", i) for i in range(10)]
    assert len(list(tmp_path.iterdir())) == 2


@pytest.mark.parametrize("kind", [VersionedTable, SnapshotTable])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), KEYED_SCHEMA)
    table.replace(create_df(spark, KEYED_SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr(
                "key", "bigint(raise_error('executor lost')) AS total"
            )
        )
    assert collect_tuples(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("total", col("total") + 1))
    assert collect_tuples(table.read()) == [("a", 2)]


@pytest.mark.parametrize("keys", [["key"], []], ids=["upserts", "appends"])
def test_small_parts_are_compacted(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(versioned, "MAX_PARTS", 8)
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, keys)
    rows = [(f"k{i % 5}", i) for i in range(14)]
    for version, row in enumerate(rows):
        (table.upsert if keys else table.append)(
            create_df(spark, KEYED_SCHEMA, [row]), version
        )
    reopened_table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, keys)
    assert sorted(collect_tuples(reopened_table.read())) == sorted(
        rows[-5:] if keys else rows
    )
    assert len(list(tmp_path.iterdir())) <= 8


def test_versions_from_previous_run_are_retained(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), KEYED_SCHEMA).replace(
        create_df(spark, KEYED_SCHEMA, [("a", 0)])
    )
    previous_files = list_data_files(tmp_path)
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA)
    for i in range(4):
        table.replace(create_df(spark, KEYED_SCHEMA, [("a", i)]))
    assert previous_files <= list_data_files(tmp_path)
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_materialize_writes_to_shared_scratch_directory(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    assert all(
        str(shared_dir) in file
        for file in scratch.materialize(spark.range(5)).inputFiles()
    )
    (shared_dir / "someone_elses").touch()
    scratch.clear_scratch()
    assert [
        entry.name
        for entry in shared_dir.iterdir()
        if entry.is_file() or list_data_files(entry)
    ] == ["someone_elses"]


def test_drop_materialized_deletes_only_tracked_tables(spark):
    materialized_df = scratch.materialize(spark.range(5))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    with pytest.raises(KeyError):
        scratch.drop_materialized(spark.read.parquet(str(files[0].parent)))
    assert all(file.exists() for file in files)
    scratch.drop_materialized(materialized_df)
    assert not any(file.exists() for file in files)


def test_cluster_requires_shared_scratch_directory():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=mock_sc), "rows")


def test_cluster_requires_database_url(spark, monkeypatch):
    monkeypatch.setattr(databases, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="all executors"), session_database(spark):
        pass
    with session_setting(
        spark, databases.DATABASE_URL_SETTING, "jdbc:made-up:db"
    ), session_database(spark) as database:
        assert database.url == "jdbc:made-up:db"


def test_database_upserts_match_keys_exactly_and_are_idempotent(spark):
    initial_df = create_df(
        spark, KEYED_SCHEMA, [("a", 1), ("a ", 2), ("A", 3), ("it's" * 20_000, 4)]
    )
    updates_df = create_df(spark, KEYED_SCHEMA, [("a", 10), ("new", None)])
    with session_database(spark) as database:
        DatabaseTable(database, "totals", KEYED_SCHEMA, ["key"]).upsert(initial_df)
        table = DatabaseTable(database, "totals", KEYED_SCHEMA, ["key"])
        duplicated_df = updates_df.union(updates_df)
        for batch_df in (updates_df, duplicated_df):
            table.upsert(batch_df)
            assert sorted(collect_tuples(table.read())) == sorted(
                (
                    dict(collect_tuples(initial_df)) | dict(collect_tuples(updates_df))
                ).items()
            )
        table.replace(updates_df)
        assert collect_multiset(table.read()) == collect_multiset(updates_df)


def test_database_execute_is_atomic(spark):
    with session_database(spark) as database:
        table = DatabaseTable(database, "totals", KEYED_SCHEMA, ["key"])
        table.upsert(create_df(spark, KEYED_SCHEMA, [("a", 1)]))
        with pytest.raises(Exception, match="does not exist"):
            database.execute("DELETE FROM totals", "DELETE FROM no_such_table")
        assert collect_tuples(table.read()) == [("a", 1)]


def test_wide_table_trailing_string_columns_are_filterable_without_statistics(
    spark, warehouse
):
    string_exprs = [f"nullif(string(id), '1') AS text_{i}" for i in range(40)]
    df = spark.range(3).selectExpr(
        *string_exprs, "id", "'20190721' AS dt", "'north' AS dn"
    )
    warehouse.replace_partitions("wide/texts", df)
    (file,) = list_data_files(warehouse.path("wide/texts"))
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).is_stats_set for i in (0, 39, 40)] == [
        True,
        False,
        True,
    ]
    for condition, expected_ids in {"= '2'": [2], "< '2'": [0], "IS NULL": [1]}.items():
        assert (
            column(warehouse.read("wide/texts").filter(f"text_39 {condition}"), "id")
            == expected_ids
        )


def test_cloned_session_inherits_updated_shared_directory(spark, tmp_path):
    config_key = scratch.SHARED_FOLDER_SETTING
    original_dir = spark.conf.get(config_key)
    try:
        cloned_session = clone_session(
            build_session("tests", settings={config_key: str(tmp_path)}), {}
        )
    finally:
        build_session("tests", settings={config_key: original_dir})
    assert cloned_session.conf.get(config_key) == str(tmp_path)
