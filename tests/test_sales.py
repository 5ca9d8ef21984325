"""Tests for sale detail join strategies and price history."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from chalkhouse import Days, Kind
from chalkhouse.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.loads.clean import load_feeds
from chalkhouse.plans.sales import detail
from chalkhouse.plans.sales.price_history import build_price_periods
from chalkhouse.plans.sales.queries import sale_bucketed_append_job
from chalkhouse.session import session_setting
from chalkhouse.sources.feeds import CART, COURSE_PAY, SALE_COURSE, SALE_FEEDS
from tests.helpers import (
    DAY,
    NEXT_DAY,
    assert_matches_sql,
    collect_multiset,
    list_data_files,
    make_record,
    make_json_line,
    get_query_plan,
    collect_tuples,
)


@pytest.fixture
def shop(deliver):
    """Create sales data with skewed join keys, null order IDs and IDs reused across days and tenants."""
    return deliver(
        cart_entries=[
            *(
                make_record(courseid=101 if i % 2 else i, orderid=f"o{i}")
                for i in range(300)
            ),
            *[make_record(courseid=101, orderid="bulk")] * 200,
            *[make_record(courseid=None, orderid=None)] * 200,
            make_record(courseid=101, orderid="o1", dt=NEXT_DAY),
            make_record(courseid=101, orderid="o1", dn="south"),
        ],
        course_pay_log=[
            *(make_json_line(orderid="o1", paymoney=amount) for amount in range(200)),
            *(
                make_json_line(orderid=order_id)
                for order_id in ("bulk", "o2", "O3", "no cart", None)
            ),
        ],
        catalog_log=[
            ("sale_course", make_json_line(courseid=course_id, coursename=name))
            for course_id, name in zip([101, 101, 4, None], "abcd")
        ],
    )


def build_full_sale_detail(source, join_strategy):
    return union_by_name(
        *detail.sale_detail(source, join_courses=join_strategy).values()
    )


@pytest.mark.parametrize("join", [detail.adaptive, detail.salted, detail.measured])
def test_course_join_strategies_match_sql_without_broadcasts(shop, no_broadcasts, join):
    assert_matches_sql(build_full_sale_detail(shop, join), shop.folder, "sale_detail")


def test_adaptive_join_triggers_no_jobs_during_planning(spark, shop):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    build_full_sale_detail(shop, detail.adaptive)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_broadcasting_catalog_by_date_range_avoids_course_shuffle(
    spark, deliver, no_broadcasts
):
    days = [f"2019071{day}" for day in range(9)]
    landing = deliver(
        cart_entries=[make_record(courseid=1, dt=day) for day in days],
        catalog_log=[
            ("sale_course", make_json_line(courseid=1, coursename=day, dt=day))
            for day in days[1::2]
        ],
    )
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "700"):
        dfs_by_range = detail.sale_detail(landing, join_courses=detail.broadcast)
    assert list(dfs_by_range) == [Days(last="20190714"), Days(first="20190715")]
    assert "hashpartitioning(courseid" not in get_query_plan(
        union_by_name(*dfs_by_range.values())
    )
    assert_matches_sql(
        union_by_name(*dfs_by_range.values()), landing.folder, "sale_detail"
    )
    with pytest.raises(ValueError, match="use the salted join"):
        detail.sale_detail(landing, join_courses=detail.broadcast)


def test_broadcast_course_columns_are_not_shuffled(shop, warehouse, monkeypatch):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = get_query_plan(writer._df)
        original_write(writer, path, **options)

    load_feeds(shop, warehouse, SALE_FEEDS)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    detail.write_sale_detail(warehouse, join_courses=detail.measured)
    post_join_plan, join_node, _ = plans[warehouse.path(detail.SALE_DETAIL)].partition(
        "BroadcastHashJoin [courseid"
    )
    assert join_node and "Exchange" not in post_join_plan
    assert len(list_data_files(warehouse.path(detail.SALE_DETAIL))) == 3
    assert_matches_sql(warehouse.read(detail.SALE_DETAIL), shop.folder, "sale_detail")


def test_salted_join_does_not_broadcast_catalog(shop):
    plan = get_query_plan(build_full_sale_detail(shop, detail.salted))
    assert "SortMergeJoin [courseid" in plan
    assert "BroadcastHashJoin [courseid" not in plan


def test_buckets_are_sorted_and_contain_loaded_rows(spark, shop, warehouse):
    for _ in range(2):
        detail.load_order_tables(shop, warehouse)
        table = detail.get_order_table(warehouse, CART)
        assert collect_multiset(table.read().drop("delivery")) == collect_multiset(
            shop.records(CART)
        )
        spark.sql(f"DROP TABLE {table.catalog_name}")
    files = list_data_files(f"{warehouse.path(table.table)}/dt={DAY}/dn=north")
    assert len(files) == detail.ORDER_BUCKETS
    for file in files:
        order_ids = pq.ParquetFile(file).read()["orderid"].drop_null().to_pylist()
        assert order_ids == sorted(order_ids)


def test_bucketed_join_avoids_shuffle_with_skewed_or_null_order_ids(
    spark, shop, warehouse
):
    detail.load_order_tables(shop, warehouse)
    bucketed_warehouse = detail.with_bucketed_joins(warehouse)
    carts_df, payments_df = (
        detail.get_order_table(bucketed_warehouse, feed).read(Days.one(DAY))
        for feed in (CART, COURSE_PAY)
    )
    skewed_orders = detail.find_skewed_orders(
        carts_df, payments_df, detail.ORDER_BUCKETS
    )
    assert {(order.orderid, order.in_carts) for order in skewed_orders} == {
        ("bulk", True),
        ("o1", False),
    }
    course_lookup = Lookup(shop.records(SALE_COURSE), detail.COURSE_KEYS)
    plan = get_query_plan(
        detail.build_bucketed_sale_detail(
            carts_df, payments_df, course_lookup, skewed_orders
        )
    )
    assert "SortMergeJoin" in plan
    assert "hashpartitioning" not in plan
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    detail.write_bucketed_sale_detail(shop, warehouse)
    assert_matches_sql(warehouse.read(detail.SALE_DETAIL), shop.folder, "sale_detail")


def test_incremental_bucketed_loads_match_full_load(deliver, warehouse):
    first_batch = {
        "cart_entries": [make_record(orderid="a")],
        "course_pay_log": [make_json_line(orderid="b", paymoney=2)],
    }
    second_batch = {
        "cart_entries": [make_record(orderid="a"), make_record(orderid="b")],
        "course_pay_log": [make_json_line(orderid="a"), "junk"],
    }
    landings = [
        deliver(Kind.INCREMENT, **tables) for tables in (first_batch, second_batch)
    ]
    data_files = set()
    for landing in (*landings, landings[0]):
        detail.load_order_tables(landing, warehouse)
        assert data_files <= (data_files := list_data_files(warehouse.folder))
    detail.write_bucketed_sale_detail(landings[0], warehouse)
    full_landing = deliver(
        **{table: first_batch[table] + second_batch[table] for table in first_batch}
    )
    assert (
        assert_matches_sql(
            warehouse.read(detail.SALE_DETAIL), full_landing.folder, "sale_detail"
        )
        == 3
    )
    assert collect_tuples(warehouse.rejects("bucketed"), "feed line") == [
        ("course_pay", "junk")
    ]


def test_appended_orders_join_without_shuffle(spark, deliver):
    landing = deliver(
        deliveries=[
            (3, "course_pay", "f"),
            (5, "cart", "f"),
            (6, "cart", "f"),
            (8, "cart", "e"),
        ],
        delivery_lines=[
            (
                delivery_id,
                0,
                make_json_line(orderid="o", paymoney=1, sellmoney=delivery_id),
            )
            for delivery_id in (3, 5, 6, 8)
        ],
    )
    orders_df = sale_bucketed_append_job(spark, landing.folder)
    join_input_plans = (
        get_query_plan(orders_df).partition("FullOuter")[2].split("FileScan")[:2]
    )
    assert ["Exchange" in plan for plan in join_input_plans] == [False, False]
    assert collect_tuples(orders_df) == [("o", 2, 1, 13, 1, 3, 8, DAY, "north")]


def test_reverted_price_starts_new_period(deliver):
    prices = {"20190716": 10, "20190718": 10, "20190719": 8, "20190720": None, DAY: 10}
    landing = deliver(
        catalog_log=[
            ("sale_course", make_json_line(courseid=1, money=price, dt=day))
            for day, price in prices.items()
        ],
        cart_entries=[
            make_record(courseid=1, orderid=day, dt=day)
            for day in ("20190716", "20190717", "20190718", DAY)
        ],
        course_pay_log=[make_json_line(orderid=DAY)],
    )
    assert sorted(
        collect_tuples(
            build_price_periods(landing),
            "first_dt last_dt money listed_days carts paid_carts",
        )
    ) == [
        ("20190716", "20190718", 10, 2, 2, 0),
        ("20190719", "20190719", 8, 1, 0, 0),
        ("20190720", "20190720", None, 1, 0, 0),
        (DAY, DAY, 10, 1, 1, 1),
    ]
