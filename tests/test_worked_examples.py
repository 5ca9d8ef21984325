"""Test reports and audits against hand-calculated results on small datasets."""

from __future__ import annotations

from chalkhouse.plans.exams.queries import exam_link_audit
from chalkhouse.plans.loads.profiles import profile_fields
from chalkhouse.plans.loads.queries import feed_key_profile
from chalkhouse.plans.members.queries import ad_member_outcomes, member_vip_level_moves
from chalkhouse.plans.sales.queries import (
    course_sales_conversion,
    order_payment_reconciliation,
    teacher_top_courses,
)
from chalkhouse.sources.feeds import POINT_QUESTION
from tests.helpers import (
    DAY,
    NEXT_DAY,
    TENANT,
    make_record,
    make_exam_catalog,
    make_json_line,
    collect_tuples,
)


def test_member_is_attributed_to_ad_from_first_profile(spark, deliver):
    landing = deliver(
        catalog_log=[("ad", make_json_line(adid=5, adname="five"))],
        member_log=[
            make_json_line(uid=1, ad_id=5),
            make_json_line(uid=1, ad_id=6),
            make_json_line(uid=2, ad_id=5),
            make_json_line(uid=3, ad_id=6),
        ],
        member_pay_log=[
            make_json_line(uid=1, paymoney=10),
            make_json_line(uid=1, paymoney=5),
            make_json_line(uid=404, paymoney=99),
        ],
        exam_answers=[
            make_record(userid=1),
            make_record(userid=1),
            make_record(userid=2),
            make_record(userid=3, dn="south"),
        ],
    )
    outcomes_df = ad_member_outcomes(spark, landing.folder)
    assert sorted(
        collect_tuples(
            outcomes_df,
            "ad_id adname members payers paymoney learners answers paying_learners",
        )
    ) == [
        (5, "five", 2, 1, 15, 2, 3, 1),
        (6, None, 1, 0, 0, 0, 0, 0),
    ]


def test_orders_are_reconciled_across_days(spark, deliver):
    landing = deliver(
        cart_entries=[
            make_record(orderid=order_id, sellmoney=10, discount=2)
            for order_id in ("a", "a", "b", "c", "d", None)
        ],
        course_pay_log=[
            make_json_line(orderid="a", paymoney=6, dt=NEXT_DAY),
            *(
                make_json_line(orderid=order_id, paymoney=amount)
                for order_id, amount in zip("abce", (10, 7, 9, 1))
            ),
        ],
    )
    orders_df = order_payment_reconciliation(spark, landing.folder)
    assert sorted(
        collect_tuples(
            orders_df, "orderid cart_rows pay_rows due paid status off_day_payments"
        )
    ) == [
        ("a", 2, 2, 16, 16, "settled", 1),
        ("b", 1, 1, 8, 7, "underpaid", 0),
        ("c", 1, 1, 8, 9, "overpaid", 0),
        ("d", 1, 0, 8, 0, "unpaid", 0),
        ("e", 0, 1, 0, 1, "no_cart", 1),
    ]


def test_conversion_counts_paid_cart_once_and_requires_same_day_payment(spark, deliver):
    landing = deliver(
        catalog_log=[
            ("sale_course", make_json_line(courseid=1, coursename=name))
            for name in ("first", "second")
        ],
        cart_entries=[
            make_record(courseid=1, orderid=order_id, sellmoney=price)
            for order_id, price in zip("abcd", (1, 2, 4, None))
        ],
        course_pay_log=[
            make_json_line(orderid="a"),
            make_json_line(orderid="a"),
            make_json_line(orderid="b", dt=NEXT_DAY),
        ],
    )
    assert collect_tuples(course_sales_conversion(spark, landing.folder)) == [
        (1, "first", 4, 1, 7, 1, 0.25, DAY, TENANT)
    ]


def test_teacher_top_courses_uses_dense_rank_for_ties(spark, deliver):
    prices = {1: 50, 2: 50, 3: 40, 4: 30, 5: 20, 6: 999}
    landing = deliver(
        catalog_log=[
            ("sale_course", make_json_line(courseid=course_id, teacherid=7))
            for course_id in prices
        ],
        cart_entries=[
            make_record(courseid=course_id, orderid=course_id, sellmoney=price)
            for course_id, price in prices.items()
        ],
        course_pay_log=[
            make_json_line(orderid=str(course_id)) for course_id in range(1, 6)
        ],
    )
    top_courses_df = teacher_top_courses(spark, landing.folder)
    assert sorted(collect_tuples(top_courses_df, "rk courseid paid_money")) == [
        (1, 1, 50),
        (1, 2, 50),
        (2, 3, 40),
        (3, 4, 30),
    ]


def test_exam_link_audit_counts_unmatched_rows_per_dimension(spark, deliver):
    landing = deliver(
        catalog_log=[
            *make_exam_catalog(),
            ("course", make_json_line()),
            ("paper", make_json_line()),
            ("paper", make_json_line()),
        ],
        exam_answers=[make_record(), make_record(majorid=9), make_record(questionid=9)],
    )
    metric_columns = "answers no_course no_chapter no_major no_paper no_question dropped multiplied detail_rows"
    assert collect_tuples(exam_link_audit(spark, landing.folder), metric_columns) == [
        (3, 0, 1, 1, 0, 1, 2, 1, 6)
    ]


def test_first_payment_is_not_counted_as_vip_level_transition(spark, deliver):
    landing = deliver(
        catalog_log=[
            ("vip_level", make_json_line(vip_id=vip_id, vip_level=name))
            for vip_id, name in enumerate("ab")
        ],
        member_pay_log=[
            *(make_json_line(uid=uid, vip_id=0, paymoney=100) for uid in (1, 2, 3)),
            *(
                make_json_line(uid=uid, vip_id=vip_id, paymoney=uid, dt=NEXT_DAY)
                for uid, vip_id in enumerate((0, 1, 1, 1), 1)
            ),
        ],
    )
    assert sorted(collect_tuples(member_vip_level_moves(spark, landing.folder))) == [
        ("a", "a", 1, 1, NEXT_DAY, TENANT),
        ("a", "b", 2, 5, NEXT_DAY, TENANT),
    ]


def test_key_profile_reports_misspelled_key(spark, deliver):
    landing = deliver(
        course_pay_log=[
            '{"createtime":null}',
            '{"createtime":"x"}',
            '{"createitme":"x"}',
            "{}",
            "[1]",
        ]
    )
    assert sorted(collect_tuples(feed_key_profile(spark, landing.folder))) == [
        ("course_pay", "createitme", 1, 0, 3),
        ("course_pay", "createtime", 2, 1, 2),
    ]


def test_field_profile_reports_string_min_max_and_numeric_sum(deliver):
    lines = [
        make_json_line(pointid=4, creator="b"),
        make_json_line(pointid=4, creator=""),
        make_json_line(pointid="2.9"),
    ]
    profile_df = profile_fields(
        deliver(catalog_log=[("point_question", line) for line in lines]),
        [POINT_QUESTION],
    )
    assert sorted(
        collect_tuples(
            profile_df.filter("field IN ('creator', 'pointid')").drop("feed")
        )
    ) == [
        ("creator", 2, 2, "", "b", None),
        ("pointid", 3, 2, None, None, 10),
    ]
