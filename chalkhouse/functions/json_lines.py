"""Strict, lossless parsing of JSON Lines, where each line should hold one JSON object.

``from_json`` alone is not enough for raw feeds, for two reasons.

* It stops at the object's closing brace, so it accepts lines with trailing garbage. Here the line
  is wrapped in an envelope, and is valid only if the parser reaches the envelope's end marker.
  The marker contains the line's hash, so a line can't forge it.
* It converts fractional numbers through a double (``0.00005`` becomes ``5.0E-5``) and reformats nested
  values. Here such values are quoted first to preserve them verbatim. Most lines have none, or only
  short decimals that round-trip through a double, and are parsed as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_ENVELOPE = "~envelope"
_END_MARK = "~end"
_BROKEN = "~broken"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'columnNameOfCorruptRecord', '{_BROKEN}')"
)

_NESTED_START = r"[\[{]"
_SHORT_FRACTION = r"\d{1,4}\.\d[1-9]?[,}]"
_FRACTION_START = rf"-0|(?=-?\d++[.eE])(?!{_SHORT_FRACTION})"
_FRACTION = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
)
_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'


def _no_value_prefix_pattern(prefix: str) -> str:
    """Build a regex for lines where no colon is followed by ``prefix``. For speed, it only tests at colons."""
    return rf'^(?:(?>[^:]*):(?:"|(?!\s*+(?:{prefix}))))*+[^:]*\z'


def _quote_fractions(line: str) -> str:
    """Return SQL that rewrites ``{"a":1.50}`` as ``{"a":"1.50"}``, skipping string contents."""
    next_fraction_pattern = (
        rf'\G((?:(?>[^":]+)|{_STRING}|:(?!\s*+{_FRACTION}))*+:\s*+)({_FRACTION})'
    )
    return f"""regexp_replace({line}, r'{next_fraction_pattern}', '$1"$2"')"""


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _quote_nested_values(line: str) -> str:
    """Return SQL that rewrites ``{"a":[1, 2]}`` as ``{"a":"[1, 2]"}`` in linear time; null for a malformed line.

    Each token ends in one bracket. So if token i holds opening bracket j (both zero-based), the depth
    before it is j - (i - j), and likewise for closing brackets. This locates the boundaries of nested values
    without a running sum. The segments between boundaries alternate between outside and inside a value.
    """
    tokens = rf"""regexp_extract_all({line}, r'(?s)(?:{_STRING}|[^"\[\]{{}}]++)*+(?:[\[\]{{}}]|.*)', 0)"""
    bracket_indices = "filter(sequence(0, size(tokens) - 1), i -> right(tokens[i], 1) IN ('{}', '{}'))".format
    boundaries = f"""sort_array(concat(
        array(-1, size(tokens)),
        filter({bracket_indices("{", "[")}, (i, j) -> 2 * j - i = 1),
        filter({bracket_indices("}", "]")}, (i, j) -> i - 2 * j = 2)))"""
    segment = "array_join(transform(sequence(cuts[n - 1] + 1, cuts[n]), i -> get(tokens, i)), '')"
    quoted = """CASE
        WHEN n % 2 = 0 THEN regexp_extract(to_json(array(stretch)), '(?s)..(.*).', 1)
        WHEN n = size(cuts) - 1 THEN stretch
        ELSE left(stretch, length(stretch) - 1) || '"' || right(stretch, 1) END"""
    segments = f"transform(sequence(1, size(cuts) - 1), n -> {_let('stretch', segment, quoted)})"
    rewritten = _let(
        "tokens", tokens, _let("cuts", boundaries, f"array_join({segments}, '')")
    )
    is_well_formed = f"from_json({line}, '`{_BROKEN}` string', {_STRICT_JSON_OPTIONS}).`{_BROKEN}` IS NULL"
    return f"IF({is_well_formed}, {rewritten}, NULL)"


def _with_parsed_json(df: DataFrame, line: str, object_type: str) -> DataFrame:
    """Add a ``parsed`` column of type ``object_type``; null unless the line is exactly one JSON object."""
    flat = f"IF({line} RLIKE r'{_no_value_prefix_pattern(_NESTED_START)}', {line}, {_quote_nested_values(line)})"
    is_plain = f"{line} RLIKE r'{_no_value_prefix_pattern(f'{_NESTED_START}|{_FRACTION_START}')}'"
    lossless = f"IF({is_plain}, {line}, {_quote_fractions(flat)})"
    line_hash = f"string(xxhash64({line}))"
    envelope = f"""concat('{{"{_ENVELOPE}":[', {lossless}, ',{{"{_END_MARK}":"', {line_hash}, '"}}]}}')"""
    schema = f"`{_ENVELOPE}` array<{object_type}>, `{_BROKEN}` string"
    is_valid = (
        f"`{_BROKEN}` IS NULL AND array_size(`{_ENVELOPE}`) = 2"
        f" AND get(`{_ENVELOPE}`, 1)['{_END_MARK}'] = {line_hash}"
    )
    # Filters can't be pushed down through a generator, so ``inline`` ensures each line is parsed only once.
    parsed_df = df.selectExpr(
        "*", f"inline(array(from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})))"
    )
    return parsed_df.selectExpr(
        f"* EXCEPT (`{_ENVELOPE}`, `{_BROKEN}`)",
        f"IF({is_valid}, get(`{_ENVELOPE}`, 0), NULL) AS parsed",
    )


def with_json_fields(df: DataFrame, line: str, keys: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and one string column per key, null where the key is missing or JSON null."""
    fields = ", ".join(f"`{key}`: string" for key in (*keys, _END_MARK))
    return (
        _with_parsed_json(df, line, f"struct<{fields}>")
        .selectExpr("*", "parsed IS NOT NULL AS is_object")
        .selectExpr("* EXCEPT (parsed)", "inline(array(parsed))")
        .drop(_END_MARK)
    )


def with_json_entries(df: DataFrame, line: str) -> DataFrame:
    """Add ``entries``: each top-level ``key`` with its last ``value``; null unless the line is an object."""
    deduplicated_entries = """filter(map_entries(parsed), (entry, place) ->
        NOT array_contains(slice(map_keys(parsed), place + 2, size(parsed)), entry.key))"""
    keys_are_distinct = "size(array_distinct(map_keys(parsed))) = size(parsed)"
    return _with_parsed_json(df, line, "map<string, string>").selectExpr(
        "* EXCEPT (parsed)",
        f"IF({keys_are_distinct}, map_entries(parsed), {deduplicated_entries}) AS entries",
    )
