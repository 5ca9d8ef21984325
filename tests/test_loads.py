"""Tests for feed loading. The members, their PII and passwords, and the malformed lines are synthetic."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct

from chalkhouse import Days, Kind, Landing, TextLanding
from chalkhouse.plans.daily.catalog import publish_catalog
from chalkhouse.plans.loads.clean import summarize_load, load_feed, load_feeds
from chalkhouse.plans.members.wide import member_wide
from chalkhouse.session import session_setting
from chalkhouse.sources.feeds import AD, CART, MEMBER, MEMBER_FEEDS, MEMBER_PAY, POINT
from chalkhouse.sources.landing import read_numbered_lines
from chalkhouse.tables.files import Location
from chalkhouse.tables.warehouse import get_clean_table_name
from tests.helpers import (
    DAY,
    NEXT_DAY,
    TENANT,
    collect_multiset,
    column,
    list_data_files,
    make_record,
    make_json_line,
    get_query_plan,
    collect_tuples,
    write_landing,
)


def test_pii_is_masked_in_clean_layer(deliver, warehouse):
    sensitive_fields = {
        "fullname": "Madeup Person",
        "phone": "13800001111",
        "password": "made-up-secret",
    }
    load_feed(
        deliver(
            member_log=[
                make_json_line(uid=2**40, **sensitive_fields),
                make_json_line(uid="x", **sensitive_fields),
            ]
        ),
        warehouse,
        MEMBER,
    )
    masked_rows = collect_tuples(
        warehouse.records(MEMBER), "uid fullname phone password"
    )
    assert masked_rows == [(2**40, "Mxx", "138*****1111", "******")]
    clean_layer_path = Path(warehouse.path(get_clean_table_name(MEMBER))).parent
    stored_text = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in list_data_files(clean_layer_path)
        ]
    )
    assert "Mxx" in stored_text
    assert not any(value in stored_text for value in sensitive_fields.values())
    assert warehouse.rejects().count() == 1


def test_rejects_store_raw_line_and_first_failure_reason(deliver, warehouse):
    lines = [
        make_json_line(uid="x")[:-1],
        make_json_line(uid="x", dn=""),
        make_json_line(uid=1, dt="20190230"),
        make_json_line(uid="12.9", paymoney="junk"),
    ]
    load_feed(deliver(member_pay_log=lines), warehouse, MEMBER_PAY)
    assert sorted(collect_tuples(warehouse.rejects(), "line_id feed reason line")) == [
        (line_id, "member_pay", reason, lines[line_id])
        for line_id, reason in enumerate(["not_json", "bad_int", "bad_dt_dn"])
    ]
    assert collect_tuples(warehouse.records(MEMBER_PAY)) == [
        (3, 12, None, 0, 0, DAY, TENANT)
    ]


def test_rejected_structured_row_is_serialized_as_json(deliver, warehouse):
    carts = [
        make_record(orderid="a", dn=None),
        make_record(courseid="0101", sellmoney="1.00005"),
    ]
    load_feed(deliver(cart_entries=carts), warehouse, CART)
    expected_json = f'{{"orderid":"a","dt":"{DAY}"}}'
    assert collect_tuples(warehouse.rejects(), "line_id reason line") == [
        (None, "bad_dt_dn", expected_json)
    ]
    assert collect_tuples(warehouse.records(CART), "courseid sellmoney") == [
        (101, Decimal("1.0001"))
    ]


def test_load_is_idempotent(spark, sample_tables, warehouse):
    landing = Landing(spark, sample_tables / "sf0.001")
    summaries = []
    for _ in range(2):
        load_feeds(landing, warehouse, MEMBER_FEEDS)
        summaries.append(collect_multiset(summarize_load(warehouse, MEMBER_FEEDS)))
    assert summaries[0] == summaries[1]
    assert sum(row[-1] for row in summaries[1]) == sum(
        landing.raw(feed).count() for feed in MEMBER_FEEDS
    )


def test_corrected_delivery_clears_its_quarantined_rows(
    spark, tmp_path, deliver, warehouse
):
    other_landing = deliver(member_pay_log=["other junk"])
    load_feed(other_landing, warehouse, MEMBER_PAY)
    for text, expected_rejects in (
        ("junk", ["junk", "other junk"]),
        (make_json_line(uid=1), ["other junk"]),
    ):
        (tmp_path / "member_pay.log").write_text(text)
        load_feed(TextLanding(spark, tmp_path, Kind.CORRECTION), warehouse, MEMBER_PAY)
        assert sorted(column(warehouse.rejects(), "line")) == expected_rejects
    assert column(warehouse.rejects(), "delivery") == [other_landing.source]


def test_undated_feed_overwrites_only_delivered_tenants(deliver, warehouse):
    load_feed(
        deliver(
            catalog_log=[
                ("ad", make_json_line(adid=1)),
                ("ad", make_json_line(adid=2, dn="south")),
            ]
        ),
        warehouse,
        AD,
    )
    load_feed(
        deliver(catalog_log=[("ad", make_json_line(adid=3, dt="no day"))]),
        warehouse,
        AD,
    )
    assert sorted(collect_tuples(warehouse.records(AD), "adid dn")) == [
        (2, "south"),
        (3, TENANT),
    ]


def test_single_day_load_preserves_other_partitions(deliver, warehouse):
    load_feed(
        deliver(
            member_pay_log=[make_json_line(uid=1), make_json_line(uid=2, dt=NEXT_DAY)]
        ),
        warehouse,
        MEMBER_PAY,
    )
    correction = deliver(
        Kind.CORRECTION,
        member_pay_log=[make_json_line(uid=3), make_json_line(uid=4, dt=NEXT_DAY), ""],
    )
    load_feed(correction, warehouse, MEMBER_PAY, Days.one(NEXT_DAY))
    assert sorted(column(warehouse.records(MEMBER_PAY), "uid")) == [1, 4]
    assert sorted(column(warehouse.rejects(), "reason")) == ["not_json", "outside_days"]


@pytest.mark.parametrize(
    ("days", "reason"), [(Days(), "day_taken"), (Days.one(NEXT_DAY), "outside_days")]
)
@pytest.mark.parametrize("second_folder", ["first", "second"])
def test_late_record_is_rejected_without_overwriting_its_partition(
    spark, tmp_path, warehouse, days, reason, second_folder
):
    late_line = make_json_line(uid=500)
    deliveries = [
        ("first", [make_json_line(uid=uid) for uid in range(100)], Days()),
        (second_folder, [late_line, make_json_line(uid=1, dt=NEXT_DAY)], days),
    ]
    for folder, lines, load_days in deliveries:
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "member_pay.log").write_text("\n".join(lines))
        load_feed(
            TextLanding(spark, tmp_path / folder), warehouse, MEMBER_PAY, load_days
        )
    assert set(
        collect_tuples(summarize_load(warehouse, [MEMBER_PAY]), "status dt row_count")
    ) == {
        ("loaded", DAY, 100),
        ("loaded", NEXT_DAY, 1),
        (reason, None, 1),
    }
    assert column(warehouse.rejects(), "line") == [late_line]


def test_day_by_day_load_counts_each_line_once(deliver, warehouse):
    landing = deliver(
        member_pay_log=[make_json_line(uid=1), make_json_line(uid=2, dt=NEXT_DAY)]
    )
    for day, statuses in (
        (DAY, ["loaded", "outside_days"]),
        (NEXT_DAY, ["loaded", "loaded"]),
    ):
        load_feed(landing, warehouse, MEMBER_PAY, Days.one(day))
        assert (
            sorted(column(summarize_load(warehouse, [MEMBER_PAY]), "status"))
            == statuses
        )


def test_member_wide_matches_for_incremental_and_full_loads(deliver, warehouse):
    catalog = [
        ("vip_level", make_json_line(vip_id=level, operator=f"by {level}"))
        for level in (1, 2)
    ]
    first_batch, second_batch = (
        {
            "member_log": [*padding, make_json_line(uid=1, memberlevel=level)],
            "regtype_log": [*padding, make_json_line(uid=1, regsource=level)],
            "member_pay_log": [
                *padding,
                make_json_line(uid=1, vip_id=level, paymoney=level),
            ],
        }
        for level, padding in ((1, ["junk"] * 5), (2, []))
    )
    for tables in (first_batch, second_batch):
        load_feeds(
            deliver(Kind.INCREMENT, catalog_log=catalog, **tables),
            warehouse,
            MEMBER_FEEDS,
        )
    full_landing = deliver(
        catalog_log=catalog,
        **{table: first_batch[table] + second_batch[table] for table in first_batch},
    )
    wide_table = member_wide(warehouse).toArrow()
    assert collect_tuples(
        wide_table, "memberlevel regsource vip_operator paymoney"
    ) == [("1", "1", "by 1", 3)]
    assert collect_multiset(wide_table) == collect_multiset(member_wide(full_landing))


def test_incremental_loads_append_late_records_exactly_once(spark, deliver, warehouse):
    first_landing = deliver(
        member_pay_log=[make_json_line(uid=1), make_json_line(uid=2)]
    )
    second_landing = deliver(
        member_pay_log=[
            make_json_line(uid=3),
            make_json_line(uid=4, dt=NEXT_DAY),
            "junk",
        ]
    )
    for landing, day in (
        (first_landing, DAY),
        (second_landing, NEXT_DAY),
        (second_landing, NEXT_DAY),
    ):
        load_feed(
            Landing(spark, landing.folder, Kind.INCREMENT),
            warehouse,
            MEMBER_PAY,
            Days.one(day),
        )
    assert sorted(column(warehouse.records(MEMBER_PAY, Days.one(DAY)), "uid")) == [
        1,
        2,
        3,
    ]
    assert (
        warehouse.records(MEMBER_PAY).columns
        == first_landing.records(MEMBER_PAY).columns
    )
    assert warehouse.rejects().count() == 1
    assert [
        spark.table(name).count() for name in publish_catalog(warehouse, "increments_")
    ] == [4]
    with pytest.raises(ValueError, match="increments"):
        load_feed(second_landing, warehouse, MEMBER_PAY)
    write_landing(Path(second_landing.folder), member_pay_log=[make_json_line(uid=5)])
    with pytest.raises(ValueError, match="give each a new one"):
        load_feed(
            Landing(spark, second_landing.folder, Kind.INCREMENT), warehouse, MEMBER_PAY
        )


def test_load_recovers_from_interrupted_schema_write(spark, deliver, warehouse):
    Location(
        spark, f"{warehouse.path(get_clean_table_name(MEMBER_PAY))}/_schema.json"
    ).write_text("")
    load_feed(deliver(member_pay_log=[make_json_line(uid=1)]), warehouse, MEMBER_PAY)
    assert column(warehouse.records(MEMBER_PAY), "uid") == [1]


def test_empty_feed_creates_empty_table(deliver, warehouse):
    load_feed(deliver(), warehouse, MEMBER)
    assert warehouse.records(MEMBER).columns == ["line_id", *MEMBER.columns]
    assert summarize_load(warehouse, [MEMBER]).isEmpty()


def test_only_misspelled_sequence_key_is_read(deliver):
    landing = deliver(
        catalog_log=[
            ("point", make_json_line(sequence="a", score=3.35)),
            ("point", make_json_line(sequece="b")),
        ]
    )
    assert collect_tuples(landing.records(POINT), "sequece score") == [
        (None, Decimal("3.4")),
        ("b", None),
    ]
    assert "EqualTo(feed,point)" in get_query_plan(landing.records(POINT))


def test_text_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    expected_lines = []
    for name, count in (("a.log", 900), ("b c%.log", 3), ("d.log", 400)):
        file_lines = [f"{name} {i}" if i % 5 else "" for i in range(count)]
        (tmp_path / name).write_text("".join(f"{line}\n" for line in file_lines))
        expected_lines += file_lines
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"),
        session_setting(spark, "spark.sql.files.openCostInBytes", "1"),
    ):
        lines_df = read_numbered_lines(spark, str(tmp_path))
        assert column(lines_df.orderBy("line_id"), "line") == expected_lines
        assert lines_df.agg(count_distinct("line_id")).first()[0] == len(expected_lines)


@pytest.mark.parametrize(
    ("carts", "tenants", "is_shuffled"),
    [(25_000, 2, False), (100, 2, True), (400_000, 40, True)],
    ids=["full_files", "small_files", "many_files"],
)
def test_load_shuffles_only_to_avoid_small_or_excessive_files(
    spark, tmp_path, warehouse, write_plans, carts, tenants, is_shuffled
):
    landing = Landing(spark, tmp_path / "landing")
    select_exprs = (
        "string(id) AS orderid",
        f"IF(id < 50, string(id), '{DAY}') AS dt",
        f"string(id % {tenants}) AS dn",
    )
    spark.range(carts, numPartitions=1).selectExpr(*select_exprs).write.parquet(
        landing.feed_path(CART)
    )
    load_feed(landing, warehouse, CART)
    assert ("REBALANCE" in write_plans[warehouse.folder]) == is_shuffled
    assert len(list_data_files(warehouse.path(get_clean_table_name(CART)))) == tenants
    assert collect_multiset(warehouse.records(CART), "orderid dn") == {
        (str(n), str(n % tenants)): 1 for n in range(50, carts)
    }
    assert collect_multiset(warehouse.rejects(), "reason") == {("bad_dt_dn",): 50}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
