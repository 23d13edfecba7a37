"""Maintain and analyse daily market history on Spark, with one row per asset and UTC day."""

from daymark.session import build_session
from daymark.sources.tables import Table
from daymark.sources.warehouse import Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
