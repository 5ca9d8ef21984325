"""The wide member table: profile, registration, advert, website, payments and VIP level denormalized into one row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from chalkhouse.days import ALL_DAYS, Days
from chalkhouse.functions.numbers import money_sum, coalesce_zero
from chalkhouse.operators.joins import Lookup, join_lookups
from chalkhouse.operators.ranking import first_row_per_key
from chalkhouse.session import run_in_parallel
from chalkhouse.sources.feeds import AD, MEMBER, MEMBER_PAY, REGTYPE, VIP_LEVEL, WEBSITE
from chalkhouse.sources.records import RecordSource
from chalkhouse.tables.warehouse import Warehouse

MEMBER_WIDE = "wide/member"

_ACCOUNT_COLUMNS = (
    "ad_id fullname iconurl lastlogin mailaddr memberlevel password".split()
)
_CONTACT_COLUMNS = "phone qq register regupdatetime unitname userip zipcode".split()
PROFILE_COLUMNS = [*_ACCOUNT_COLUMNS, *_CONTACT_COLUMNS]
REGISTRATION_COLUMNS = (
    "appkey appregurl bdp_uuid reg_createtime isranreg regsource regsourcename".split()
)

# Map the fields of the three lookup feeds to their wide table column names. The join key must come first.
AD_COLUMN_MAP = {"adid": "ad_id", "adname": "adname"}
SITE_COLUMN_MAP = {
    "siteid": "siteid",
    "sitename": "sitename",
    "siteurl": "siteurl",
    "delete": "site_delete",
    "createtime": "site_createtime",
    "creator": "site_creator",
}
VIP_LEVEL_COLUMN_MAP = {"vip_id": "vip_id", "vip_level": "vip_level"} | {
    field: f"vip_{field}"
    for field in "start_time end_time last_modify_time max_free min_free next_level operator".split()
}

WIDE_COLUMNS = (
    "uid",
    *_ACCOUNT_COLUMNS,
    "paymoney",
    *_CONTACT_COLUMNS,
    *REGISTRATION_COLUMNS,
    "adname",
    *SITE_COLUMN_MAP.values(),
    *VIP_LEVEL_COLUMN_MAP.values(),
    "dt",
    "dn",
)


def _build_deduplicated_lookup(
    records: DataFrame, column_map: Mapping[str, str], match_flag: str
) -> Lookup:
    """Build a lookup from the first record per key and tenant, with a ``match_flag`` column to mark join matches."""
    join_key, *value_columns = column_map.values()
    deduplicated = first_row_per_key(
        records.withColumnsRenamed(dict(column_map)), [join_key, "dn"], value_columns
    )
    return Lookup(deduplicated.withColumn(match_flag, lit(True)), [join_key, "dn"])


def build_ad_lookup(source: RecordSource) -> Lookup:
    return _build_deduplicated_lookup(source.arrivals(AD), AD_COLUMN_MAP, "ad_is_known")


def build_website_lookup(source: RecordSource) -> Lookup:
    return _build_deduplicated_lookup(
        source.arrivals(WEBSITE), SITE_COLUMN_MAP, "site_is_known"
    )


def build_vip_level_lookup(source: RecordSource) -> Lookup:
    return _build_deduplicated_lookup(
        source.arrivals(VIP_LEVEL), VIP_LEVEL_COLUMN_MAP, "level_is_known"
    )


def _aggregate_payments(payments: DataFrame, vip_levels: Lookup) -> DataFrame:
    """Return one row per payer. Pre-aggregate by VIP level so fewer rows carry the lookup's text columns."""
    level_totals = payments.groupBy("uid", "dn", "vip_id").agg(
        F.sum("paymoney").alias("paymoney"), F.min("arrival").alias("arrival")
    )
    max_columns = (
        "vip_level",
        "vip_end_time",
        "vip_last_modify_time",
        "vip_next_level",
    )
    first_payment_columns = (
        "vip_id",
        "level_is_known",
        "vip_max_free",
        "vip_min_free",
        "vip_operator",
    )
    return (
        vip_levels.attach_to(level_totals)
        .groupBy("uid", "dn")
        .agg(
            money_sum("paymoney").alias("paymoney"),
            F.min("vip_start_time").alias("vip_start_time"),
            *(F.max(name).alias(name) for name in max_columns),
            *(min_by(name, "arrival").alias(name) for name in first_payment_columns),
            min_by("vip_next_level", "arrival").alias("first_next_level"),
        )
    )


def _read_registrations_and_payments(
    source: RecordSource, days: Days
) -> list[DataFrame]:
    """Read both tables for all days. To reduce shuffle, filter to the members of ``days`` if they can be broadcast."""
    tables = [source.arrivals(REGTYPE), source.arrivals(MEMBER_PAY)]
    if days == ALL_DAYS:
        return tables
    members = Lookup(
        source.records(MEMBER, days).select("uid", "dn").distinct(), ["uid", "dn"]
    )
    return (
        [members.attach_to(table, "inner") for table in tables]
        if members.fits_broadcast
        else tables
    )


def member_wide(
    source: RecordSource,
    days: Days = ALL_DAYS,
    columns: Sequence[str] = WIDE_COLUMNS,
    source_keys: bool = False,
) -> DataFrame:
    """Build one row per member, tenant and day, using registrations and payments from all days.

    Duplicate keys resolve to their first record. Every input is reduced to one row per key before
    the join, which avoids fan-out and skew from high-volume shared accounts.

    Site and VIP ids with no lookup match are set to null. With ``source_keys``, they keep their source
    values, members without payments get an amount of 0, and the next level comes from the first payment.
    """
    ads, sites, vip_levels = run_in_parallel(
        source.spark,
        lambda: build_ad_lookup(source),
        lambda: build_website_lookup(source),
        lambda: build_vip_level_lookup(source),
    )
    profiles = first_row_per_key(
        source.arrivals(MEMBER, days),
        ["uid", "dn", "dt"],
        [name for name in PROFILE_COLUMNS if name in (*columns, "ad_id")],
    )
    all_registrations, all_payments = _read_registrations_and_payments(source, days)
    registrations = first_row_per_key(
        all_registrations.withColumnsRenamed(
            {"createtime": "reg_createtime", "websiteid": "siteid"}
        ),
        ["uid", "dn"],
        ["siteid", *(name for name in REGISTRATION_COLUMNS if name in columns)],
    )
    payments = _aggregate_payments(all_payments, vip_levels)
    members = profiles.join(registrations, ["uid", "dn"], "left").join(
        payments, ["uid", "dn"], "left"
    )
    if source_keys:
        overrides = {
            "paymoney": coalesce_zero("paymoney"),
            "vip_next_level": col("first_next_level"),
        }
    else:
        overrides = {
            "siteid": when(col("site_is_known"), col("siteid")),
            "vip_id": when(col("level_is_known"), col("vip_id")),
        }
    return join_lookups(members, [ads, sites]).withColumns(overrides).select(*columns)


def write_member_wide(warehouse: Warehouse, days: Days = ALL_DAYS) -> None:
    """Build and write the wide member table for ``days`` from the six loaded member tables."""
    warehouse.replace_days(
        MEMBER_WIDE,
        member_wide(warehouse, days),
        days,
        lambda: warehouse.days_of(MEMBER),
    )
