"""PII masking, applied before a member record is stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, substring, when

# Placeholders for the redacted characters.
NAME_MASK = "xx"
PHONE_MASK = "*****"
PASSWORD_MASK = "******"


def mask_name(name: Column) -> Column:
    """Keep the first character, if any, and append the mask. Nulls are preserved."""
    return concat(substring(name, 1, 1), lit(NAME_MASK))


def mask_phone(phone: Column) -> Column:
    """Keep characters 1-3 and 8-11 with the mask in between; null if shorter than 11 characters."""
    masked = concat(substring(phone, 1, 3), lit(PHONE_MASK), substring(phone, 8, 4))
    return when(length(phone) >= 11, masked)
