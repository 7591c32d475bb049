"""Billing on Spark: invoicing, master-data maintenance, data quality and sales reports."""

from billwright.functions.money import Tariff
from billwright.session import build_session
from billwright.sources.store import Store
from billwright.sources.tables import Tables

__all__ = ["Store", "Tables", "Tariff", "build_session"]
__version__ = "0.2.0"
