"""The data warehouse and live metrics of an online school, as PySpark jobs."""

from chalkhouse.days import ALL_DAYS, Days
from chalkhouse.session import build_session
from chalkhouse.sources.deliveries import Kind
from chalkhouse.sources.landing import Landing, TextLanding
from chalkhouse.tables.warehouse import Warehouse

__all__ = [
    "ALL_DAYS",
    "Days",
    "Kind",
    "Landing",
    "TextLanding",
    "Warehouse",
    "build_session",
]
