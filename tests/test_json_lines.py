"""Tests for strict, lossless JSON Lines parsing. The malformed lines are synthetic."""

from __future__ import annotations

import json
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from chalkhouse.functions.json_lines import with_json_entries, with_json_fields
from tests.helpers import column, create_df, get_query_plan, collect_tuples

edge_case_text = st.text('ab:,.{}[]"\\/015e-\n\t é😀\u2028\x85\x00', max_size=8)
json_numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,22})(\.[0-9]{1,22})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
nested_values = st.recursive(
    st.none() | st.floats(-9, 9) | edge_case_text,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("ab"), children),
    max_leaves=3,
)
serialized_values = (
    json_numbers
    | st.just("true")
    | st.builds(json.dumps, nested_values, ensure_ascii=st.booleans())
)
json_whitespace = st.sampled_from(["", " ", "\n\t"])
json_objects = st.tuples(
    st.lists(st.tuples(st.sampled_from("abA"), serialized_values), max_size=4),
    json_whitespace,
)


def read(spark, lines) -> list[tuple]:
    return collect_tuples(
        with_json_fields(create_df(spark, "line string", lines), "line", ["a", "b"]),
        "is_object a b",
    )


def expected_field_value(raw_json: str) -> str | None:
    return (
        json.loads(raw_json)
        if raw_json == "null" or raw_json.startswith('"')
        else raw_json
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(json_objects, min_size=20, max_size=40))
def test_preserves_raw_values_and_keeps_last_duplicate_key(spark, cases):
    def serialize_object(pairs: list[tuple[str, str]], whitespace: str) -> str:
        return (
            whitespace
            + "{"
            + ",".join(
                f'"{key}"{whitespace}:{whitespace}{value}{whitespace}'
                for key, value in pairs
            )
            + "}"
            + whitespace
        )

    expected = [
        (True, *(expected_field_value(dict(pairs).get(key, "null")) for key in "ab"))
        for pairs, _ in cases
    ]
    assert read(spark, [serialize_object(*case) for case in cases]) == expected


def test_short_decimals_round_trip(spark):
    fraction_expr = "regexp_replace(lpad(id % 100, 2, '0'), '(.)0', '$1')"
    numbers_df = spark.range(10**6).selectExpr(
        f"concat(id DIV 100, '.', {fraction_expr}) AS x"
    )
    lines_df = numbers_df.withColumn("line", concat(lit('{"a":'), "x", lit("}")))
    assert with_json_fields(lines_df, "line", ["a"]).filter("NOT a <=> x").count() == 0


def test_rejects_lines_that_are_not_a_single_json_object(spark):
    lines = [
        *[
            None,
            "",
            " ",
            "null",
            "1",
            '"a"',
            "[]",
            '[{"a":1}]',
            "{",
            '{"a":1',
            '{"a":"x',
            '{"a":}',
            '{"a" 1}',
        ],
        *[
            '{"a":1}x',
            '{"a":1}}',
            '{"a":1}]',
            '{"a":1},',
            '{"a":1}{"a":2}',
            '{"a":1},{"a":2}',
            '{"a":1}]}',
            'x{"a":1}',
        ],
        *['{"a":1,}', "{'a':1}", "{a:1}", '\ufeff{"a":1}', '{"a":1}\x0c'],
        *[
            '{"a":01}',
            '{"a":01.50}',
            '{"a":1.}',
            '{"a":+1}',
            '{"a":NaN}',
            '{"z":1.5.5}',
        ],
        *[
            '{"a":"\t"}',
            '{"z":"\t"}',
            '{"z":"\\x"}',
            '{"a":[1,]}',
            '{"a":[1}}',
            '{"a":[1]}x',
        ],
        *['{"a":1},{"~end":""}]}', '{"a":1},{"~end":""}]}}'],
    ]
    assert [
        line for line, (is_object, *_) in zip(lines, read(spark, lines)) if is_object
    ] == []


def test_long_lines_are_not_truncated(spark):
    long_text = 'a: 1.50, "b" \\ ' * 50_000
    json_array = json.dumps([{"n": i} for i in range(2000)])
    lines = [json.dumps({"a": long_text})[:-1] + ',"b":0.10}', f'{{"a":{json_array}}}']
    assert read(spark, lines) == [(True, long_text, "0.10"), (True, json_array, None)]


def test_large_nested_value_parses_within_time_limit(spark):
    # Copying the accumulated text at each bracket would copy about a terabyte for this line.
    json_array = json.dumps([{"n": [i]} for i in range(150_000)])
    start = time.monotonic()
    assert read(spark, [f'{{"other":{json_array},"a":[[]],"b":1}}']) == [
        (True, "[[]]", "1")
    ]
    assert time.monotonic() - start < 60


def test_filters_do_not_duplicate_json_parsing(spark):
    lines_df = spark.range(3).selectExpr("string(id) AS line")
    assert (
        get_query_plan(
            with_json_fields(lines_df, "line", ["a", "b"]).filter("is_object AND a > b")
        ).count("from_json(")
        <= 2
    )


def test_json_entries_deduplicate_top_level_keys(spark):
    lines_df = create_df(
        spark, "line string", ['{"a":1,"B":{"c":2},"a":null}', "{}", "[]"]
    )
    assert column(with_json_entries(lines_df, "line"), "entries") == [
        [{"key": "B", "value": '{"c":2}'}, {"key": "a", "value": None}],
        [],
        None,
    ]
