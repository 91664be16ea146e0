"""Two-channel sales analytics on Spark: from uploaded spreadsheets to chart documents."""

from salesloom.session import build_session
from salesloom.settings import Settings
from salesloom.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "build_session"]
