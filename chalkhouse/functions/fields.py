"""Expressions that validate raw feed fields and cast them to typed values.

The rules are SQL strings, so a feed with any number of columns is cast in one ``selectExpr`` call.
None of them can fail a task: a pattern is checked before each cast, and each cast is a ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"^[0-9]{1,18}\z"
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
DAY_PATTERN = rf"^(?!0000)(?:[0-9]{{4}}(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})0229)\z"


def _int_range_pattern(max_value: int) -> str:
    """Build a regex matching the integers from 0 to ``max_value``, with optional leading zeros."""
    digits = str(max_value)
    same_length_patterns = (
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return (
        f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(same_length_patterns)}|{digits})"
    )


def _truncate_to_bigint(text: str) -> str:
    return f"try_cast(substring_index({text}, '.', 1) AS bigint)"


def _cast_to_decimal(text: str, decimal_type: str) -> str:
    return f"IF({text} RLIKE r'{NUMERIC_PATTERN}', try_cast({text} AS {decimal_type}), NULL)"


def as_int(text: str) -> str:
    """Cast to bigint, truncating toward zero; 0 if null or empty. Intended for rows that pass ``are_ints``.

    Spark infers that the result is non-nullable, so it doesn't cast a join key again for a null check.
    """
    return f"coalesce(IF({text} <> '', {_truncate_to_bigint(text)}, NULL), 0L)"


def as_id(text: str) -> str:
    """Cast to bigint, truncating toward zero; null if non-numeric or outside the 64-bit range."""
    return f"IF({text} RLIKE r'{NUMERIC_PATTERN}', {_truncate_to_bigint(text)}, NULL)"


def as_whole_number(text: str) -> str:
    """Cast a string of 1 to 18 digits to bigint; null for anything else."""
    return (
        f"IF({text} RLIKE r'{WHOLE_NUMBER_PATTERN}', try_cast({text} AS bigint), NULL)"
    )


def as_money(text: str) -> str:
    """Cast to ``decimal(10,4)``, rounding half away from zero; null if non-numeric or on overflow."""
    return _cast_to_decimal(text, "decimal(10,4)")


def as_score(text: str) -> str:
    """Cast to ``decimal(10,1)``, rounding half away from zero; null if non-numeric or on overflow."""
    return _cast_to_decimal(text, "decimal(10,1)")


def as_score_or_zero(text: str) -> str:
    """Like ``as_score``, but 0.0 if null or empty."""
    return f"IF({text} <> '', {as_score(text)}, CAST(0 AS decimal(10,1)))"


def as_time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; null if invalid."""
    return f"IF({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast(concat({text}, 'Z') AS timestamp), NULL)"


FIELD_TYPES: dict[str, Callable[[str], str]] = {
    "text": str,
    "int": as_int,
    "id": as_id,
    "money": as_money,
    "score": as_score,
    "score_or_zero": as_score_or_zero,
    "time": as_time,
}


def are_ints(exprs: Sequence[str]) -> str:
    """Check with a single regex match that every value is null, empty or a number in the 64-bit range."""
    bigint_pattern = rf"(?:{_int_range_pattern(2**63 - 1)}|-{_int_range_pattern(2**63)})(?:\.[0-9]+)?"
    concat_args = ", ".join(f"{text}, ','" for text in exprs)
    return rf"concat_ws('', {concat_args}) RLIKE r'^(?:[0-9]{{0,18}}+,|{bigint_pattern},){{{len(exprs)}}}+\z'"


def to_iso_day(text: str) -> str:
    """Reformat ``yyyyMMdd`` as ``yyyy-MM-dd``."""
    return f"concat(substr({text}, 1, 4), '-', substr({text}, 5, 2), '-', substr({text}, 7, 2))"


def is_valid_day(text: str) -> str:
    """Check for a valid calendar date in ``yyyyMMdd`` format; false for null."""
    return f"({text} RLIKE r'{DAY_PATTERN}') <=> true"
