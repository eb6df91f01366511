"""Order cleaning and sales analytics on Apache Spark."""

from orderloom.config import CleaningRules
from orderloom.operators.cleaning import Cleaning, DataQualityError, clean_orders
from orderloom.plans.report import build_report, write_report
from orderloom.schema import MissingColumnsError
from orderloom.sources.report_store import (
    Report,
    ReportNotFoundError,
    UnknownSectionError,
)
from orderloom.sources.tables import read_orders

__all__ = [
    "Cleaning",
    "CleaningRules",
    "DataQualityError",
    "MissingColumnsError",
    "Report",
    "ReportNotFoundError",
    "UnknownSectionError",
    "build_report",
    "clean_orders",
    "read_orders",
    "write_report",
]
