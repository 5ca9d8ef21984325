"""Tests for the business rules of the learning and traffic analyses, using minimal inputs."""

from __future__ import annotations
from chalkhouse.plans.learning.results import results_by_vip_level
from tests.helpers import DAY, NEXT_DAY, make_record, make_json_line, collect_tuples


def test_vip_level_takes_effect_on_payment_date(deliver):
    landing = deliver(
        catalog_log=[("vip_level", make_json_line(vip_id=1, vip_level="gold"))],
        member_pay_log=[
            make_json_line(uid=1, vip_id=1),
            make_json_line(uid=1, vip_id=404, dt=NEXT_DAY),
        ],
        exam_answers=[
            make_record(userid=1, dt=day)
            for day in ("20190720", DAY, NEXT_DAY, NEXT_DAY)
        ],
    )
    assert sorted(
        collect_tuples(
            results_by_vip_level(landing), "dt has_paid vip_level answers learners"
        )
    ) == [
        ("20190720", False, None, 1, 1),
        (DAY, True, "gold", 1, 1),
        (NEXT_DAY, True, "gold", 2, 1),
    ]
