"""Tests for the daily run and the CLI against a warehouse that persists between runs."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest

from chalkhouse import Days, Landing, Warehouse
from chalkhouse.cli import main
from chalkhouse.cross_check import get_sql
from chalkhouse.plans.daily import run
from chalkhouse.plans.daily.catalog import publish_catalog
from chalkhouse.plans.exams.detail import ANSWER_DETAIL
from chalkhouse.plans.loads.clean import load_feed
from chalkhouse.plans.members.pay_history import get_history_table
from chalkhouse.plans.sales.detail import SALE_DETAIL
from chalkhouse.sources.feeds import CART
from chalkhouse.sources.messages import QUIZ_TOPIC
from chalkhouse.sources.topics import FolderTopic
from chalkhouse.streaming.consumer import Consumer
from chalkhouse.streaming.intake import LEDGER
from chalkhouse.streaming.registrations import APP_TOTALS
from chalkhouse.tables.tenants import decode_tenant_names
from tests.helpers import (
    DAY,
    NEXT_DAY,
    assert_matches_sql,
    collect_multiset,
    column,
    list_data_files,
    make_record,
    run_duckdb_query,
    collect_tuples,
)

FIRST_DAYS = Days("20190716", "20190717")


@pytest.fixture(scope="module")
def landing(spark, sample_tables) -> Landing:
    return Landing(spark, sample_tables / "sf0.001")


@pytest.fixture(scope="module")
def resumed(spark, landing, tmp_path_factory) -> tuple[Warehouse, list[str]]:
    """Resume a run after a stage failure and return the warehouse and the stages executed on resume."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))

    def raise_connection_error(*_):
        raise ConnectionError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(run.MEMBER_STAGES, "member_wide", raise_connection_error)
        run.run_warehouse(landing, warehouse, FIRST_DAYS)
    return warehouse, run.run_warehouse(landing, warehouse, FIRST_DAYS)


def test_resumed_run_executes_only_pending_stages(landing, resumed):
    warehouse, stages = resumed
    assert stages == ["member_wide", "member_reports", "pay_history", "band_lists"]
    expected = [
        row
        for row in collect_tuples(
            run_duckdb_query(landing.folder, get_sql("run_figures"))
        )
        if row[0] in FIRST_DAYS
    ]
    assert sorted(collect_tuples(run.run_figures(warehouse))) == sorted(expected)


def test_answer_detail_files_are_sorted_by_chapter(resumed):
    files = list_data_files(resumed[0].path(ANSWER_DETAIL))
    chapter_ids_per_file = [
        pq.ParquetFile(file).read(["chapterid"])["chapterid"].to_pylist()
        for file in files
    ]
    assert any(len(set(ids)) > 1 for ids in chapter_ids_per_file)
    assert all(ids == sorted(ids) for ids in chapter_ids_per_file)


@pytest.fixture
def idle_stages(monkeypatch):
    for stages in (
        run.EXAM_STAGES,
        run.MEMBER_STAGES,
        run.SALE_STAGES,
        run.TEXT_STAGES,
    ):
        for name in stages:
            monkeypatch.setitem(stages, name, lambda *_: None)


def test_new_partitions_are_published_when_band_lists_stage_fails(
    spark, deliver, warehouse, idle_stages, monkeypatch, caplog
):
    def raise_memory_error(*_):
        raise MemoryError("made-up list above 2 GB")

    monkeypatch.setitem(
        run.SALE_STAGES,
        "load_sales",
        lambda landing, *_: load_feed(landing, warehouse, CART),
    )
    monkeypatch.setitem(run.TEXT_STAGES, "band_lists", raise_memory_error)
    for expected_count, day in enumerate((DAY, NEXT_DAY), 1):
        with pytest.raises(MemoryError):
            run.run_warehouse(deliver(cart_entries=[make_record(dt=day)]), warehouse)
        assert spark.table("dwd.cart").count() == expected_count
    assert "vanish" in caplog.text


def test_publish_catalog_refuses_to_overwrite_unrelated_table(
    spark, deliver, warehouse
):
    load_feed(deliver(cart_entries=[make_record()]), warehouse, CART)
    spark.sql("CREATE DATABASE taken_dwd")
    spark.range(3).write.saveAsTable("taken_dwd.cart")
    with pytest.raises(ValueError, match="already has a table"):
        publish_catalog(warehouse, "taken_")
    assert spark.table("taken_dwd.cart").count() == 3


def test_rerun_after_successful_run_executes_all_stages(
    landing, warehouse, idle_stages
):
    assert (
        run.run_warehouse(landing, warehouse)
        == run.run_warehouse(landing, warehouse)
        == list(run.STAGES)
    )


def test_all_tables_can_be_queried_by_name(spark, resumed, capsys):
    warehouse, _ = resumed
    main(["catalog", "--warehouse", warehouse.folder, "--prefix", "school_"])
    layers = [name.partition(".")[0] for name in capsys.readouterr().out.split()]
    assert [layers.count(f"school_{layer}") for layer in ("dwd", "dws", "ads")] == [
        26,
        10,
        14,
    ]
    assert collect_multiset(
        decode_tenant_names(spark.table("school_dws.sale_detail"))
    ) == collect_multiset(warehouse.read(SALE_DETAIL))
    assert collect_multiset(
        spark.table("school_dws.member_pay_history")
    ) == collect_multiset(get_history_table(warehouse).read())
    assert (
        spark.sql("SELECT * FROM school_dwd.answer WHERE dt = '20190717'").count() > 0
    )


def test_reprocessing_commands_overwrite_only_target_partition(landing, resumed):
    warehouse, _ = resumed
    expected_rows = collect_multiset(warehouse.read(SALE_DETAIL))
    other_day_files = list_data_files(f"{warehouse.path(SALE_DETAIL)}/dt=20190716")
    landing_args = ["--landing", landing.folder]
    commands = (
        ["stage", "sale_detail", *landing_args],
        ["sale-detail", "salted"],
        ["bucketed-sales", "--buckets", "3", *landing_args],
    )
    for command in commands:
        files_before = list_data_files(warehouse.path(SALE_DETAIL))
        main([*command, "--warehouse", warehouse.folder, "--days", "20190717"])
        assert (
            files_before & list_data_files(warehouse.path(SALE_DETAIL))
            == other_day_files
        )
        assert collect_multiset(warehouse.read(SALE_DETAIL)) == expected_rows


def test_history_rollback_and_rebuild_commands(resumed):
    warehouse, _ = resumed
    full_history = collect_multiset(get_history_table(warehouse).read())
    main(["roll-back-history", "20190717", "--warehouse", warehouse.folder])
    assert set(column(get_history_table(warehouse).read(), "start_time")) == {
        "2019-07-16"
    }
    main(["rebuild-history", "--warehouse", warehouse.folder])
    assert collect_multiset(get_history_table(warehouse).read()) == full_history


def test_rate_limited_stream_consumes_new_messages_and_resumes_without_limit(
    spark, tmp_path
):
    (tmp_path / "register.log").write_text("1\t1\tx\n" * 9 + "\n2\t3\tx\n")
    topic = str(tmp_path / "topic")
    folder = str(tmp_path / "job")
    for replay_count, rate_args in enumerate((["--rate"], ["--rate"], []), 1):
        main(["replay", str(tmp_path / "register.log"), "--topic", topic])
        main(
            [
                "stream",
                "register",
                "--topic",
                topic,
                "--folder",
                folder,
                "--until-caught-up",
                *rate_args,
            ]
        )
        totals = Consumer(FolderTopic(spark, "register", topic), folder).results(
            APP_TOTALS
        )
        assert dict(collect_tuples(totals.read())) == {
            "pc": 9 * replay_count,
            "other": replay_count,
        }


def test_query_command_writes_result_to_parquet(spark, landing, tmp_path):
    main(
        [
            "query",
            "cart_hot_courses_approx",
            "--landing",
            landing.folder,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), landing.folder, "hot_courses"
    )
