"""The date range that a job run covers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

DAY_AND_TENANT = ("dt", "dn")


def parse_day(day: str) -> date:
    """Parse a ``yyyyMMdd`` string into a date; raise ``ValueError`` for anything else."""
    if not (len(day) == 8 and day.isascii() and day.isdigit()):
        raise ValueError(f"a day is written yyyyMMdd, not {day!r}")
    return date.fromisoformat(day)


@dataclass(frozen=True)
class Days:
    """An inclusive range of ``yyyyMMdd`` days. A missing bound leaves that side unbounded."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self) -> None:
        bounds = [parse_day(day) for day in (self.first, self.last) if day is not None]
        if bounds != sorted(bounds):
            raise ValueError(
                f"the first day {self.first} lies after the last day {self.last}"
            )

    @classmethod
    def one(cls, day: str) -> Days:
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> Days:
        """Parse ``DAY`` or ``FIRST-LAST``, where either bound may be omitted."""
        first, dash, last = text.partition("-")
        return cls(first or None, last or None) if dash else cls.one(text)

    def cut_before(self, starts: Sequence[str]) -> list[Days]:
        """Split into consecutive subranges, starting a new one on each day in ``starts`` (sorted ascending)."""
        ends = [
            (parse_day(day) - timedelta(days=1)).isoformat().replace("-", "")
            for day in starts
        ]
        return [
            Days(first, last)
            for first, last in zip([self.first, *starts], [*ends, self.last])
        ]

    def __contains__(self, day: str) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def __str__(self) -> str:
        return f"{self.first or 'start'}-{self.last or 'end'}"

    @property
    def condition(self) -> Column:
        """A predicate that is true when ``dt`` is within the range."""
        return col("dt").between(self.first or "00000000", self.last or "99999999")

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``dt`` is within the range. A DataFrame without ``dt`` is returned unchanged."""
        if self == ALL_DAYS or "dt" not in df.columns:
            return df
        return df.filter(self.condition)


ALL_DAYS = Days()
