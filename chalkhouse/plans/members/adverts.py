"""Advert attribution: payment and exam activity of the members acquired through each advert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from chalkhouse.functions.numbers import money_sum_or_zero
from chalkhouse.operators.unions import union_by_name
from chalkhouse.plans.members.wide import build_ad_lookup
from chalkhouse.sources.feeds import ANSWER, MEMBER, MEMBER_PAY
from chalkhouse.sources.records import RecordSource


def advert_outcomes(source: RecordSource) -> DataFrame:
    """Aggregate revenue and member, payer, learner and answer counts per advert and tenant.

    Profiles, payments and answers are unioned and aggregated per member in a single shuffle, which
    avoids join fan-out. Each member is attributed to the advert in their first profile.
    """
    activity = union_by_name(
        source.arrivals(MEMBER).select("uid", "dn", "arrival", "ad_id"),
        source.records(MEMBER_PAY).selectExpr(
            "uid", "dn", "paymoney", "true AS is_payment"
        ),
        source.records(ANSWER).selectExpr("userid AS uid", "dn", "true AS is_answer"),
    )
    members = activity.groupBy("uid", "dn").agg(
        min_by("ad_id", "arrival").alias("ad_id"),
        count("is_payment").alias("payments"),
        F.sum("paymoney").alias("paymoney"),
        count("is_answer").alias("answers"),
    )
    is_payer = col("payments") > 0
    is_learner = col("answers") > 0
    metrics = {
        "members": count("*"),
        "payers": count_if(is_payer),
        "paymoney": money_sum_or_zero("paymoney"),
        "learners": count_if(is_learner),
        "answers": F.sum("answers"),
        "paying_learners": count_if(is_payer & is_learner),
    }
    outcomes = (
        members.dropna(subset="ad_id")
        .groupBy("ad_id", "dn")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        build_ad_lookup(source)
        .attach_to(outcomes)
        .select("ad_id", "adname", *metrics, "dn")
    )
