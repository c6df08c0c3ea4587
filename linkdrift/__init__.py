"""Freshness analytics for a wiki's link graph, on Spark."""

from linkdrift.plans.exporting import export_dump
from linkdrift.plans.importing import import_dump
from linkdrift.plans.policy import Policy
from linkdrift.plans.refresh import backfill, postprocess, refresh, rollback
from linkdrift.serving.lookup import outdated_page
from linkdrift.serving.sql import SqlService
from linkdrift.session import build_session
from linkdrift.sources.tables import TableFolder
from linkdrift.sources.warehouse import Warehouse

__all__ = [
    "Policy",
    "SqlService",
    "TableFolder",
    "Warehouse",
    "backfill",
    "build_session",
    "export_dump",
    "import_dump",
    "outdated_page",
    "postprocess",
    "refresh",
    "rollback",
]
