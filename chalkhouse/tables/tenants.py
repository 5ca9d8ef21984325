"""Encoding for tenant names that are unsafe to use as partition folder names.

An unsafe ``dn`` is stored as a hash, with the original name in ``full_dn``. For other tenants, ``full_dn`` is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_TENANT_COLUMN = "full_dn"

# Escaping can triple a name's length, and file systems allow 255 bytes. Spark reads Hive's default partition as null.
_NEEDS_ENCODING_SQL = "octet_length(dn) > 80 OR contains(dn, chr(0)) OR startswith(dn, '~') OR dn = '__HIVE_DEFAULT_PARTITION__'"


def tenant_partition_value() -> Column:
    """Return the partition value for ``dn``: the name itself, or its hash if the name is unsafe."""
    return F.expr(f"IF({_NEEDS_ENCODING_SQL}, '~' || sha2(dn, 256), dn)")


def encode_tenant_names(df: DataFrame) -> DataFrame:
    """Hash unsafe tenant names for storage, preserving the originals in ``full_dn``."""
    if "dn" not in df.columns:
        return df
    return df.withColumns(
        {
            "dn": tenant_partition_value(),
            FULL_TENANT_COLUMN: F.expr(f"IF({_NEEDS_ENCODING_SQL}, dn, NULL)"),
        }
    )


def decode_tenant_names(encoded_df: DataFrame) -> DataFrame:
    """Restore the original tenant names and drop ``full_dn``, reversing ``encode_tenant_names``."""
    if FULL_TENANT_COLUMN not in encoded_df.columns:
        return encoded_df
    exprs = (
        f"coalesce({FULL_TENANT_COLUMN}, dn) AS dn" if name == "dn" else f"`{name}`"
        for name in encoded_df.columns
    )
    return encoded_df.selectExpr(
        *(expr for expr in exprs if expr != f"`{FULL_TENANT_COLUMN}`")
    )
