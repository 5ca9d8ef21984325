"""Tests for the type casting rules against a plain Python reference implementation."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from chalkhouse import ALL_DAYS, Days
from chalkhouse.functions import fields
from chalkhouse.functions.labels import app_name, registration_source, score_band
from chalkhouse.functions.masking import mask_name, mask_phone
from chalkhouse.functions.numbers import format_percent, rounded_ratio
from chalkhouse.session import session_setting
from tests.helpers import column, create_df, collect_tuples
from tests.odd_school import AMOUNTS, EDGE_CASE_AMOUNTS

near_int64_limits = st.builds(
    "{}{}".format,
    st.sampled_from(["", "-"]),
    st.integers(2**63 - 10**17, 2**63 + 10**17),
)
numeric_strings = st.from_regex(r"-?0{0,25}[0-9]{1,21}(\.[0-9]{1,45})?", fullmatch=True)
field_texts = (
    st.none() | numeric_strings | near_int64_limits | st.text("-+.,e019 \n", max_size=5)
)


def is_numeric_string(text: str | None) -> bool:
    return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or ""))


def expected_id(text: str | None) -> int | None:
    return (
        int(Decimal(text))
        if is_numeric_string(text) and -(2**63) <= int(Decimal(text)) < 2**63
        else None
    )


def expected_decimal(text: str | None, scale: int) -> Decimal | None:
    if not is_numeric_string(text):
        return None
    value = Decimal(text).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=100)
    )
    return value if abs(value) < 10 ** (10 - scale) else None


def evaluate_expression(spark, data_type: str, values, expression) -> dict:
    return dict(
        collect_tuples(
            create_df(spark, f"x {data_type}", values).select(
                "x", expression(col("x")).alias("y")
            )
        )
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(field_texts, min_size=40, max_size=60))
@example(
    [
        *AMOUNTS,
        *EDGE_CASE_AMOUNTS,
        *(
            str(sign * 2**63 + offset)
            for sign in (1, -1)
            for offset in range(-120, 120)
        ),
    ]
)
def test_numeric_casts_match_reference_implementation(spark, texts):
    select_exprs = [
        fields.as_id("x"),
        fields.as_money("x"),
        fields.as_score("x"),
        fields.are_ints(["'7'", "x", "x"]),
    ]
    assert collect_tuples(
        create_df(spark, "x string", texts).selectExpr(*select_exprs).toDF(*"abcd")
    ) == [
        (
            expected_id(text),
            expected_decimal(text, 4),
            expected_decimal(text, 1),
            not text or expected_id(text) is not None,
        )
        for text in texts
    ]


def test_missing_ints_and_question_scores_default_to_zero(spark):
    df = create_df(spark, "x string", [None, "", "12.96", "-0.04"])
    typed_df = df.selectExpr(fields.as_int("x"), fields.as_score_or_zero("x"))
    assert collect_tuples(typed_df) == [(0, 0), (0, 0), (12, 13), (0, 0)]


def test_int_validation_rejects_embedded_commas(spark):
    df = create_df(
        spark, "a string, b string", [("1,2", None), (None, ","), ("1", "2")]
    )
    assert collect_tuples(df.selectExpr(fields.are_ints(["a", "b"]))) == [
        (False,),
        (False,),
        (True,),
    ]


def test_is_valid_day_accepts_only_calendar_dates(spark):
    def is_valid_date(text: str) -> bool:
        try:
            return bool(date(int(text[:4]), int(text[4:6]), int(text[6:])))
        except ValueError:
            return False

    date_strings = [f"{year:04}0229" for year in range(10_000)]
    date_strings += [
        f"{year}{month_day:04}"
        for year in ("0000", "2019")
        for month_day in range(1400)
    ]
    malformed = [None, "", "2019072", "20190721\n", "2019-7-1"]
    expected = {text: is_valid_date(text) for text in date_strings} | dict.fromkeys(
        malformed, False
    )
    assert (
        evaluate_expression(
            spark, "string", expected, lambda _: expr(fields.is_valid_day("x"))
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_timestamps_parse_as_utc_in_any_session_time_zone(spark, zone):
    out_of_range = ["2019-02-29 00:00:00", "2019-07-21 24:00:00", "2019-07-21 10:00:60"]
    unparseable = [*out_of_range, None, "2019-7-21 10:00:00", "2019-07-21"]
    expected = {
        "2019-03-31 02:30:00": datetime(2019, 3, 31, 2, 30, tzinfo=UTC)
    } | dict.fromkeys(unparseable)
    with session_setting(spark, "spark.sql.session.timeZone", zone):
        assert (
            evaluate_expression(
                spark, "string", expected, lambda _: expr(fields.as_time("x"))
            )
            == expected
        )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        # The names and phone numbers are synthetic.
        (mask_name, {"Ada": "Axx", "": "xx", " b": " xx", "😀y": "😀xx", None: None}),
        (
            mask_phone,
            {
                "13800001111": "138*****1111",
                "+8613800001111": "+86*****0001",
                "1380000111": None,
                None: None,
            },
        ),
        (
            registration_source,
            {
                "1": "PC",
                "2": "Mobile",
                "3": "App",
                "4": "WeChat",
                "01": "other",
                None: "other",
            },
        ),
        (app_name, {"1": "pc", "2": "APP", "3": "other", "4": None, " 1": None}),
    ],
)
def test_masking_and_label_functions(spark, expression, expected):
    assert evaluate_expression(spark, "string", expected, expression) == expected


def test_boundary_score_maps_to_lower_band(spark):
    bands = {
        "-0.1": None,
        "0": "0-20",
        "20": "0-20",
        "20.1": "20-40",
        "60": "40-60",
        "100": "80-100",
        "100.1": None,
    }
    expected = {Decimal(score): band for score, band in bands.items()} | {None: None}
    assert evaluate_expression(spark, "decimal(10,1)", expected, score_band) == expected


def test_rounded_ratio_avoids_double_rounding(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (1, 3),
        (5 * 10**11 - 1, 10**14),
        (5 * 10**11, 10**14),
        (1, 0),
        (100, 1),
        (None, 1),
    ]
    ratios_df = create_df(spark, "a bigint, b bigint", pairs).select(
        rounded_ratio(col("a"), col("b"), 4, 2).alias("r")
    )
    assert column(ratios_df, "r") == [
        *map(Decimal, ["0.13", "-0.13", "0.33", "0", "0.01"]),
        None,
        None,
        None,
    ]


def test_format_percent_rounds_half_to_even(spark):
    pairs = [(numerator, 200) for numerator in range(30)] + [
        (25, 2),
        (5 * 10**11 + 1, 10**14),
        (3, 0),
        (3, None),
    ]
    formatted_df = create_df(spark, "a bigint, b bigint", pairs).select(
        format_percent(col("a"), col("b")).alias("r")
    )
    expected = [
        f"{round(Fraction(100 * numerator, denominator)):,}%" if denominator else "0%"
        for numerator, denominator in pairs
    ]
    assert column(formatted_df, "r") == expected


def test_day_range_parsing():
    assert Days.parse("20190721") == Days.one("20190721")
    assert Days.parse("-") == ALL_DAYS
    assert [
        day in Days.parse("20190720-") for day in ("20190719", "20190720", "20300101")
    ] == [False, True, True]
    for text in ("2019-07-21", "20190230", "20190722-20190721", ""):
        with pytest.raises(ValueError):
            Days.parse(text)
