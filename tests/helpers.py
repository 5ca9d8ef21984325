"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkhouse.cross_check import get_sql
from chalkhouse.sources.feeds import ANSWER, CART, EXAM_CATALOG_FEEDS

DAY = "20190721"
NEXT_DAY = "20190722"
TENANT = "north"
BASE_TIMESTAMP = datetime(2019, 7, 21, 12, tzinfo=UTC)

_LINE_SCHEMA = pa.schema({"line_id": pa.int64(), "line": pa.string()})
_MESSAGE_SCHEMA = pa.schema(
    dict(
        msg_offset=pa.int64(),
        msg_partition=pa.int32(),
        arrived_at=pa.timestamp("us", "UTC"),
        payload=pa.string(),
    )
)
RAW_SCHEMAS = {
    **dict.fromkeys(
        [
            "member_log",
            "regtype_log",
            "member_pay_log",
            "course_pay_log",
            "course_learn_log",
        ],
        _LINE_SCHEMA,
    ),
    **dict.fromkeys(["register_topic", "page_topic", "quiz_topic"], _MESSAGE_SCHEMA),
    "catalog_log": _LINE_SCHEMA.append(pa.field("feed", pa.string())),
    "exam_answers": pa.schema(dict.fromkeys(ANSWER.fields, pa.string())),
    "cart_entries": pa.schema(dict.fromkeys(CART.fields, pa.string())),
    "deliveries": pa.schema(
        {"delivery_id": pa.int64(), "feed": pa.string(), "file_name": pa.string()}
    ),
    "delivery_lines": pa.schema(
        {"delivery_id": pa.int64(), "line_id": pa.int64(), "line": pa.string()}
    ),
    "ip_ranges": pa.schema(
        {"start_ip": pa.int64(), "end_ip": pa.int64(), "region_text": pa.string()}
    ),
}


def make_json_line(**fields) -> str:
    """Build a JSON line, with ``dt`` and ``dn`` defaulting to ``DAY`` and ``TENANT``."""
    return json.dumps(
        {"dt": DAY, "dn": TENANT, **fields}, ensure_ascii=False, separators=(",", ":")
    )


def make_record(**fields) -> dict:
    """Build a row for a columnar feed, with the same defaults as ``make_json_line``."""
    return {
        name: None if value is None else str(value)
        for name, value in {"dt": DAY, "dn": TENANT, **fields}.items()
    }


def make_exam_catalog(**fields) -> list[tuple[str, str]]:
    """Build one line per exam catalog feed. Missing ids default to 0, so all join keys match."""
    return [(feed.name, make_json_line(**fields)) for feed in EXAM_CATALOG_FEEDS]


def make_page_view(last_page=0, page=1, next_page=0, ip="10.0.0.1", **fields) -> str:
    return json.dumps(
        {
            "last_page_id": last_page,
            "page_id": page,
            "next_page_id": next_page,
            "ip": ip,
            **fields,
        }
    )


def make_tsv_line(*fields) -> str:
    return "\t".join(map(str, fields))


def _to_raw_row(table: str, index: int, row) -> dict:
    """Build a raw row from a dict, line, ``(feed, line)``, payload, ``(payload, seconds after BASE_TIMESTAMP)`` or tuple."""
    if isinstance(row, dict):
        return row
    if table == "catalog_log":
        return {"line_id": index, "feed": row[0], "line": row[1]}
    if table in ("ip_ranges", "deliveries", "delivery_lines"):
        return dict(zip(RAW_SCHEMAS[table].names, row))
    if table.endswith("_log"):
        return {"line_id": index, "line": row}
    payload, seconds = row if isinstance(row, tuple) else (row, 0)
    arrived_at = BASE_TIMESTAMP + timedelta(seconds=seconds)
    return {
        "msg_offset": index,
        "msg_partition": index % 3,
        "arrived_at": arrived_at,
        "payload": payload,
    }


def write_raw(path: Path, table: str, rows: Iterable, start_index: int = 0) -> None:
    raw_rows = [
        _to_raw_row(table, index, row) for index, row in enumerate(rows, start_index)
    ]
    pq.write_table(pa.Table.from_pylist(raw_rows, RAW_SCHEMAS[table]), path)


def write_landing(folder: Path, **tables) -> str:
    """Write all raw tables to ``folder``. Omitted tables are written empty."""
    assert tables.keys() <= RAW_SCHEMAS.keys()
    for table in RAW_SCHEMAS:
        write_raw(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or scalars for a single column, without requiring a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        dict(zip(spark_schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 10)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def collect_tuples(
    data: DataFrame | pa.Table, columns: Sequence[str] | str | None = None
) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    names = (
        columns.split() if isinstance(columns, str) else columns or table.column_names
    )
    return list(
        zip(
            *(
                [_normalize_value(value) for value in table[name].to_pylist()]
                for name in names
            )
        )
    )


def collect_multiset(
    data: DataFrame | pa.Table, columns: Sequence[str] | str | None = None
) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_tuples(data, columns))


def column(df: DataFrame, name: str) -> list:
    return [value for value, in collect_tuples(df, [name])]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))


def run_duckdb_query(folder: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a landing folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, folder: str | Path, name: str) -> int:
    """Assert that ``result`` matches the reference query ``name``, ignoring ``updatetime``, and return the row count."""
    expected = run_duckdb_query(folder, get_sql(name))
    result = result.drop("updatetime")
    assert result.columns == expected.column_names
    assert collect_multiset(result) == collect_multiset(expected)
    return expected.num_rows
