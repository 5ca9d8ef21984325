"""Reference implementations of the queries, written as DuckDB SQL over the raw tables.

Each ``sql`` folder in the library holds one statement per file. A statement may reference other files
by name, as well as ``<feed>_checked`` and ``<feed>_records`` for any feed. Jobs never run this SQL:
the tests use it to verify each query's result.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from chalkhouse.sources.feeds import (
    ALL_FEEDS,
    CART,
    CATALOG_LOG,
    COURSE_PAY,
    LINE_FEEDS,
    WAREHOUSE_FEEDS,
    Feed,
)
from chalkhouse.sources.messages import PAGE_FIELDS

# DuckDB's JSON reader accepts trailing commas and reformats numbers, so objects are matched with regexes.
_SPACE = r"[ \t\n\r]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_MAX_NESTING_DEPTH = 4
_NESTED = (
    rf'[\[{{](?:[^"\[\]{{}}]|{_STRING}|' * _MAX_NESTING_DEPTH
    + r")*[\]}]" * _MAX_NESTING_DEPTH
)
_PAIR = rf"{_SPACE}({_STRING}){_SPACE}:{_SPACE}({_STRING}|{_NUMBER}|true|false|null|{_NESTED}){_SPACE}"
_OBJECT = rf"{_SPACE}\{{(?:{_PAIR}(?:,{_PAIR})*|{_SPACE})\}}{_SPACE}"

_IF_NUMERIC = r"CASE WHEN regexp_full_match($, '-?[0-9]+(\.[0-9]+)?')"
_ID = f"{_IF_NUMERIC} THEN try_cast(split_part($, '.', 1) AS BIGINT) END"
_SCORE = f"{_IF_NUMERIC} THEN try_cast($ AS DECIMAL(10, 1)) END"
_CAST_TEMPLATES = {
    "text": "$",
    "id": _ID,
    "int": f"CASE WHEN coalesce($, '') = '' THEN 0 ELSE {_ID} END",
    "money": f"{_IF_NUMERIC} THEN try_cast($ AS DECIMAL(10, 4)) END",
    "score": _SCORE,
    "score_or_zero": f"CASE WHEN coalesce($, '') = '' THEN 0.0 ELSE {_SCORE} END",
    "time": "CASE WHEN $ >= '0001' AND strftime(try_cast($ AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = $"
    " THEN try_cast($ AS TIMESTAMP) END",
}
_IS_VALID_DAY = "regexp_full_match(dt, '[0-9]{8}') AND dt >= '0001' AND try_strptime(dt, '%Y%m%d') IS NOT NULL"


def _cast_column_sql(feed: Feed, name: str) -> str:
    return _CAST_TEMPLATES[feed.columns[name]].replace("$", f'"{name}"')


def _parse_json_lines_sql(table: str, line: str) -> str:
    """Return SQL that adds ``is_object`` and the ``keys`` and ``texts`` lists, both in reverse order."""
    return f"""SELECT *, coalesce(regexp_full_match({line}, '{_OBJECT}') AND json_valid({line}), false) AS is_object,
        [k ->> '$' FOR k IN list_reverse(regexp_extract_all(if(is_object, {line}, ''), '{_PAIR}', 1))] AS keys,
        [CASE WHEN v[1] = '"' THEN v ->> '$' ELSE nullif(v, 'null') END
            FOR v IN list_reverse(regexp_extract_all(if(is_object, {line}, ''), '{_PAIR}', 2))] AS texts
        FROM {table}"""


def _json_fields_sql(names: list[str]) -> str:
    return ", ".join(
        f"""texts[list_position(keys, '{name}')] AS "{name}\"""" for name in names
    )


def _build_feed_views(feed: Feed, delivered: bool = False) -> dict[str, str]:
    """Build a feed's views over its raw table, or over its lines in the delivery files if ``delivered``."""
    source = feed.raw_table
    line_id = ""
    reject_cases = []
    view = f"delivered_{feed.name}" if delivered else feed.name
    if delivered or feed in LINE_FEEDS:
        table, line_id = (
            ("first_delivery_lines", "delivery_id, ")
            if delivered
            else (source, "line_id, ")
        )
        feed_lines = (
            f"{table} WHERE feed = '{feed.name}'"
            if delivered or table == CATALOG_LOG
            else table
        )
        parsed_lines = _parse_json_lines_sql(feed_lines, "line")
        source = f"(SELECT {line_id}line, is_object, {_json_fields_sql(feed.fields)} FROM ({parsed_lines}))"
        reject_cases = ["WHEN NOT is_object THEN 'not_json'"]
    reject_cases += [
        f"WHEN ({_cast_column_sql(feed, name)}) IS NULL THEN 'bad_int'"
        for name in feed.int_fields
    ]
    conditions = {"dt": _IS_VALID_DAY, "dn": "dn <> ''"}
    reject_cases += [
        f"WHEN ({conditions[name]}) IS NOT TRUE THEN 'bad_dt_dn'"
        for name in feed.partitions
    ]
    columns = ", ".join(
        f'{_cast_column_sql(feed, name)} AS "{name}"' for name in feed.fields
    )
    return {
        f"{view}_checked": f"SELECT '{feed.name}' AS feed, *, CASE {' '.join(reject_cases)} END AS reason FROM {source}",
        f"{view}_records": f"SELECT {line_id}{columns} FROM {view}_checked WHERE reason IS NULL",
    }


@cache
def _load_statements() -> dict[str, str]:
    statements = {
        file.stem: file.read_text().strip()
        for file in Path(__file__).parent.rglob("*.sql")
    }
    for feed in ALL_FEEDS:
        statements |= _build_feed_views(feed)
    statements |= _build_feed_views(CART, delivered=True) | _build_feed_views(
        COURSE_PAY, delivered=True
    )
    statements["record_places"] = " UNION ALL BY NAME ".join(
        f"SELECT '{feed.name}' AS feed, {', '.join(feed.partitions)} FROM {feed.name}_records"
        for feed in WAREHOUSE_FEEDS
    )
    page_lines = _parse_json_lines_sql("page_topic", "payload")
    return statements | {
        "page_texts": f"SELECT *, {_json_fields_sql(list(PAGE_FIELDS))} FROM ({page_lines})",
        "warehouse_json_lines": _parse_json_lines_sql("warehouse_lines", "line"),
    }


def with_views(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as CTEs, so that it needs only the raw tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in dependencies.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if dependencies else statement
    )


def get_sql(name: str) -> str:
    """Return the SQL for the file or view ``name``, including its dependencies."""
    return with_views(_load_statements()[name])
