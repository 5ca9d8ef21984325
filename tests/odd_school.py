"""Generate a small synthetic school dataset with edge-case values in every feed.

IDs are drawn from a small range to produce a random mix of duplicate, matched and unmatched join
keys. The data is heavily skewed toward one ID and one order.
"""

from __future__ import annotations

import json
from itertools import product
from random import Random

from chalkhouse.sources.feeds import (
    ALL_FEEDS,
    ANSWER,
    CART,
    CATALOG_LOG,
    COURSE_PAY,
    EXAM_CATALOG_FEEDS,
    LINE_FEEDS,
    Feed,
)
from tests.helpers import make_page_view, make_tsv_line

DAYS = ["20190719", "20190720", "20190722"]
EDGE_CASE_TENANTS = [
    "North",
    "a/b=c %20:*?",
    "süd ",
    "null",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
]
TENANTS = ["north"] * 9 + ["007"] * 5 + EDGE_CASE_TENANTS
EDGE_CASE_DAYS = [
    None,
    "",
    "20190229",
    "20200229",
    "2019-07-20",
    "20190720 ",
    "00000101",
    "２0190720",
]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        "2.9",
        "-0.5",
        "01",
        "-1",
        "9223372036854775807",
        "-9223372036854775808.9",
    ],
    *["9223372036854775808", "1e2", " 1", "1\n", "+1", "1.", ".5", "1,2", "n/a", "٣"],
]
AMOUNTS = [
    "0",
    "20",
    "20.04",
    "20.05",
    "60",
    "60.05",
    "99.95",
    "100",
    "100.05",
    "-0.05",
    "0.00005",
    "999.95",
    "35.5",
]
EDGE_CASE_AMOUNTS = [
    "999999.99994",
    "999999.99995",
    "999999999.95",
    "0." + "0" * 50 + "1",
    "1,299.00",
    *EDGE_CASE_NUMBERS,
]
TEXTS = [
    *[None, "", " ", "a", "A", "a ", "a_b", "null", "1", "2", "9", "10"],
    *["ß", "😀x", "\uffee", 'q"\\\t\n:1.50,{', "13812345678"],
]
TIMESTAMPS = [
    "2019-07-21 12:00:03",
    "2019-03-31 02:30:00",
    "1500-01-01 00:00:00",
    "2019-02-29 00:00:00",
    "2019-07-21",
    None,
]
ROW_COUNTS = dict(
    answer=300,
    cart=600,
    course_pay=60,
    sale_course=40,
    member=120,
    regtype=30,
    member_pay=150,
    course_learn=200,
)


def _generate_field_value(rng: Random, name: str, field_type: str) -> str | None:
    is_edge_case = rng.random() < 0.03
    if name == "dt":
        return rng.choice(EDGE_CASE_DAYS if is_edge_case else DAYS)
    if name == "dn":
        return rng.choice([None, ""] if is_edge_case else TENANTS)
    if name == "orderid":
        return rng.choice(
            [
                "hot",
                "hot",
                None,
                "HOT",
                f"o{rng.randrange(20)}",
                f"o{rng.randrange(20)}",
            ]
        )
    if name in ("ps", "pe"):
        return str(rng.randrange(-2, 30) * rng.choice([1, 1, 20_000]))
    if field_type in ("int", "id"):
        return rng.choice(EDGE_CASE_NUMBERS if is_edge_case else "011123")
    if field_type == "time":
        return rng.choice(TIMESTAMPS)
    return rng.choice(
        TEXTS
        if field_type == "text"
        else EDGE_CASE_AMOUNTS if is_edge_case else AMOUNTS
    )


def _encode_json_value(rng: Random, value: str | None) -> str:
    if rng.random() < 0.01:
        return rng.choice(
            ["true", "1.50", "-0", "1E3", '[1, {"a": "]"}]', '{ "dn" : 0.10 }']
        )
    return (
        value
        if value in (*AMOUNTS, "1", "2", "2.9") and rng.random() < 0.5
        else json.dumps(value)
    )


def _maybe_corrupt_line(rng: Random, line: str) -> str:
    if rng.random() > 0.08:
        return line
    return rng.choice(
        [
            "",
            "null",
            f"[{line}]",
            line[:-1],
            f"{line}x",
            line * 2,
            f" {line}\r",
            f"{line[:-1]},}}",
        ]
    )


def _generate_raw_row(rng: Random, feed: Feed, **overrides: str) -> dict | tuple | str:
    fields = {
        name: _generate_field_value(rng, name, feed.columns[name])
        for name in feed.fields
    } | overrides
    if feed not in LINE_FEEDS:
        return fields
    return (
        (feed.name, _generate_json_line(rng, fields))
        if feed.raw_table == CATALOG_LOG
        else _generate_json_line(rng, fields)
    )


def _generate_json_line(rng: Random, fields: dict) -> str:
    pairs = [
        f'"{name}":{_encode_json_value(rng, value)}'
        for name, value in fields.items()
        if rng.random() > 0.01
    ]
    extra_pairs = rng.choice(
        [
            [],
            [],
            [],
            ['"dn":"overruled"'],
            ['"DN":null', '"createitme":"2019-07-21 12:00:00"'],
        ]
    )
    return _maybe_corrupt_line(
        rng, "{" + rng.choice([",", " , "]).join(extra_pairs + pairs) + "}"
    )


def _generate_deliveries(rng: Random) -> dict[str, list]:
    """Generate file deliveries and their lines.

    Covers a file name shared across feeds, a redelivery with different content, an empty file, and
    orphaned lines with no matching delivery.
    """
    files = {
        7: (CART, "z"),
        9: (COURSE_PAY, "z"),
        12: (CART, "a"),
        13: (CART, "z"),
        2**40: (COURSE_PAY, "Z"),
    }
    lines = [
        (
            delivery_id,
            3 * i,
            _generate_json_line(
                rng,
                {
                    name: _generate_field_value(rng, name, feed.columns[name])
                    for name in feed.fields
                },
            ),
        )
        for delivery_id, (feed, _) in (files | {99: (CART, "unlisted")}).items()
        for i in range(25)
    ]
    manifest = [
        (delivery_id, feed.name, file_name)
        for delivery_id, (feed, file_name) in files.items()
    ]
    return {
        "deliveries": [*manifest, (8, "cart", "empty"), (1, "Cart", "a")],
        "delivery_lines": lines,
    }


def _rows(rng: Random, feed: Feed) -> list:
    """Generate raw rows for a feed.

    Adds full exam catalog snapshots and matching answers, since purely random rows would rarely join.
    """
    rows = [_generate_raw_row(rng, feed) for _ in range(ROW_COUNTS.get(feed.name, 12))]
    if feed in EXAM_CATALOG_FEEDS:
        id_fields = [name for name in feed.int_fields if name != "parentid"]
        for day, tenant, id_value in product(DAYS, ["north", "007"], "0123"):
            rows.append(
                _generate_raw_row(
                    rng, feed, dt=day, dn=tenant, **dict.fromkeys(id_fields, id_value)
                )
            )
    if feed is ANSWER:
        rows += [
            _generate_raw_row(rng, feed, chapterid=id_value, questionid=id_value)
            for id_value in "011123" * 200
        ]
    return rows


def _generate_topic_messages(rng: Random) -> dict[str, list]:
    def generate_id():
        edge_case_ids = ["", "x", -1, 1.5, None, "9" * 18, "9" * 19]
        return rng.choice([0, 1, 1, 1, 2, 2, 3, 4, "01", "2", "3"] * 3 + edge_case_ids)

    def generate_tsv_message(*fields) -> str | None:
        line = make_tsv_line(*fields)
        return rng.choice(
            [line] * 12
            + [
                f"{line}\t\t",
                f"{line}\tmore",
                make_tsv_line(*fields[:-1], ""),
                "",
                None,
            ]
        )

    event_times = [
        "2019-07-21 11:50:00",
        "2019-07-21 11:50:30",
        "2019-07-21 12:00:06",
        "2031-01-01 00:00:00",
        "soon",
    ]
    ip_addresses = ["10.0.0.1"] * 4 + [
        "010.0.0.9",
        "10.0.0.200",
        "10.0.1.0",
        "10.9.0.0",
    ]
    ip_addresses += ["9.0.0.0", "10.0.0.256", "1.2.3", None]
    message_factories = {
        "register_topic": lambda: generate_tsv_message(
            7, rng.choice("1112234"), rng.choice(event_times)
        ),
        "quiz_topic": lambda: generate_tsv_message(
            generate_id(),
            rng.choice([1, 2]),
            generate_id(),
            *map(rng.choice, [TEXTS[1:14], "110x", TIMESTAMPS]),
        ),
        "page_topic": lambda: _maybe_corrupt_line(
            rng,
            make_page_view(
                generate_id(),
                generate_id(),
                generate_id(),
                rng.choice(ip_addresses),
                device_id=rng.choice(TEXTS),
            ),
        ),
    }
    offset_seconds = [0, 0.001, 5.999, 6, 30, 30.001, 61, 50_000, -400_000]
    return {
        table: [(factory(), rng.choice(offset_seconds)) for _ in range(400)]
        for table, factory in message_factories.items()
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every raw table, keyed by table name."""
    rng, base_ip = Random(seed), 10 << 24
    tables = _generate_topic_messages(rng)
    tables["ip_ranges"] = [
        (base_ip, 2**33, "Wide|0|Outer|x|y"),
        (base_ip + 1, base_ip + 255, "A|0|Inner|Town|Net"),
        (base_ip + 9, base_ip + 9, "A|0|0"),
        (base_ip + 200, base_ip + 100, "Backwards|0|Never|x|y"),
        (base_ip + 256, base_ip + 256, "|0||"),
    ]
    tables[CATALOG_LOG] = [("unknown_feed", '{"a":null}'), ("unknown_feed", "junk")]
    for feed in ALL_FEEDS:
        tables.setdefault(feed.raw_table, []).extend(_rows(rng, feed))
    return tables | _generate_deliveries(rng)
