"""Tests for the wide member table, member reports and payment history."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

from chalkhouse import Days
from chalkhouse.plans.members import pay_history
from chalkhouse.plans.members.reports import member_counts, top_payers
from chalkhouse.plans.members.wide import member_wide
from chalkhouse.tables.scratch import materialize
from tests.helpers import (
    DAY,
    NEXT_DAY,
    collect_multiset,
    make_json_line,
    collect_tuples,
)

VIP_LEVEL_ROWS = [
    (
        "vip_level",
        make_json_line(vip_id=1, vip_level="9", next_level="a", operator="first"),
    ),
    ("vip_level", make_json_line(vip_id=1, vip_level="repeated")),
    (
        "vip_level",
        make_json_line(vip_id=2, vip_level="10", next_level="b", operator="second"),
    ),
    ("vip_level", make_json_line(vip_id=1, vip_level="s", dn="south")),
]
PAY_DAYS = ["20190718", "20190719", "20190720", DAY]


@pytest.fixture
def school(deliver):
    return deliver(
        member_log=[
            make_json_line(uid=1, ad_id=5),
            make_json_line(uid=1, ad_id=6),
            *(make_json_line(uid=uid) for uid in (2, 3, 4)),
            make_json_line(uid=1, dt=NEXT_DAY),
        ],
        regtype_log=[
            make_json_line(uid=1, websiteid=7, regsource=4),
            make_json_line(uid=1, websiteid=8),
            make_json_line(uid=2, websiteid=99),
        ],
        member_pay_log=[
            make_json_line(uid=1, vip_id=1, paymoney=10),
            make_json_line(uid=1, vip_id=2, paymoney=5, dt=NEXT_DAY),
            make_json_line(uid=1, vip_id=1, paymoney=1000, dn="south"),
            make_json_line(uid=2, vip_id=77, paymoney=15),
        ],
        catalog_log=[
            *VIP_LEVEL_ROWS,
            ("ad", make_json_line(adid=5, adname="a_b")),
            ("website", make_json_line(siteid=7, sitename="seven")),
        ],
    )


@pytest.fixture
def payments(deliver):
    rng = Random(1)
    lines = [
        make_json_line(
            uid=rng.randrange(12),
            vip_id=rng.choice([1, 1, 2, 77]),
            paymoney=rng.choice([None, "-3.5", "0", "19.9999"]),
            dt=rng.choice(PAY_DAYS),
            dn=rng.choice(["north", "south"]),
        )
        for _ in range(90)
    ]
    return deliver(member_pay_log=lines, catalog_log=VIP_LEVEL_ROWS)


def test_member_wide_with_and_without_source_keys(school):
    columns = "uid adname regsourcename siteid paymoney vip_id vip_level vip_next_level vip_operator".split()
    assert sorted(collect_tuples(member_wide(school, Days.one(DAY), columns)))[:3] == [
        (1, "a_b", "WeChat", 7, 15, 1, "9", "b", "first"),
        (2, None, "other", None, 15, None, None, None, None),
        (3, None, None, None, None, None, None, None, None),
    ]
    assert sorted(
        collect_tuples(member_wide(school, Days.one(DAY), columns, source_keys=True))
    )[:3] == [
        (1, "a_b", "WeChat", 7, 15, 1, "9", "a", "first"),
        (2, None, "other", 99, 15, 77, None, None, None),
        (3, None, None, None, 0, None, None, None, None),
    ]


def test_reports_count_every_member_and_break_ties_by_uid(school):
    members_df = materialize(member_wide(school, Days.one(DAY)))
    assert collect_multiset(
        member_counts(members_df).groupBy("report").sum("num"), ["sum(num)"]
    ) == {(4,): 6}
    assert sorted(collect_tuples(top_payers(members_df), "rownum uid paymoney")) == [
        (1, 1, 15),
        (2, 2, 15),
        (3, 3, None),
    ]


def test_merge_closes_open_period_and_accumulates_payments(school, warehouse):
    history = pay_history.get_history_table(warehouse)
    pay_history.merge_history(school, history)
    assert sorted(
        collect_tuples(history.read(), "dn start_time end_time paymoney vip_level")
    ) == [
        ("north", "2019-07-21", "2019-07-22", 10, "9"),
        ("north", "2019-07-22", "9999-12-31", 15, "10"),
        ("south", "2019-07-21", "9999-12-31", 1000, "s"),
    ]


@pytest.mark.parametrize(
    "order", [[0, 1, 2, 3, 3], [3, 0, 2, 1, 0]], ids=["last_day_twice", "late_days"]
)
def test_merge_in_any_order_matches_full_rebuild(payments, warehouse, order):
    history, (daily_payments_df, _) = pay_history.get_history_table(
        warehouse
    ), pay_history.materialize_daily_payments(payments)
    for day_index in order:
        pay_history.merge_day(history, daily_payments_df, PAY_DAYS[day_index])
    assert collect_multiset(history.read()) == collect_multiset(
        pay_history.build_history(daily_payments_df)
    )


def test_rollback_matches_rebuild_from_earlier_payments(payments, warehouse):
    history = pay_history.get_history_table(warehouse)
    pay_history.rebuild_history(payments, history)
    full_history = collect_multiset(history.read())
    pay_history.roll_back_history(history, PAY_DAYS[2])
    assert collect_multiset(history.read()) == collect_multiset(
        pay_history.build_history(
            pay_history.aggregate_daily_payments(payments, Days(last=PAY_DAYS[1]))
        )
    )
    pay_history.merge_history(payments, history, Days(first=PAY_DAYS[2]))
    assert collect_multiset(history.read()) == full_history


@pytest.mark.parametrize(
    "days", [Days.one(DAY), Days(DAY, NEXT_DAY), Days(first=DAY)], ids=str
)
def test_merge_removes_day_with_retracted_payments(school, deliver, warehouse, days):
    history = pay_history.get_history_table(warehouse)
    pay_history.rebuild_history(school, history)
    corrected_landing = deliver(
        catalog_log=VIP_LEVEL_ROWS,
        member_pay_log=[make_json_line(uid=1, vip_id=2, paymoney=5, dt=NEXT_DAY)],
    )
    pay_history.merge_history(corrected_landing, history, days)
    assert collect_tuples(history.read(), "start_time paymoney") == [("2019-07-22", 5)]


def test_date_range_is_merged_in_single_write(payments, warehouse):
    history = pay_history.get_history_table(warehouse)
    for expected_writes, days in enumerate(
        (Days(first=PAY_DAYS[2]), Days(PAY_DAYS[0], PAY_DAYS[2])), 1
    ):
        pay_history.merge_history(payments, history, days)
        assert len(list(Path(history.path).iterdir())) == expected_writes
    assert collect_multiset(history.read()) == collect_multiset(
        pay_history.build_history(pay_history.aggregate_daily_payments(payments))
    )
