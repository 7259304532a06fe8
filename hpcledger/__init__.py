"""Compute, storage and batch-job accounting for computing centres, on Apache Spark."""

from hpcledger.errors import LeaseLost, StoreBusy, UnknownQuarter
from hpcledger.loaders.dimensions import declare_project, declare_quarter, declare_user
from hpcledger.loaders.dumps import DumpLoader
from hpcledger.loaders.legacy import import_legacy
from hpcledger.loaders.readings import load_readings
from hpcledger.loaders.withdrawal import withdraw_dumps
from hpcledger.operators.identity import Directory
from hpcledger.runtime import build_session
from hpcledger.settings import Site
from hpcledger.store.dashboard import DashboardDatabase
from hpcledger.store.parquet import Store

__all__ = [
    "DashboardDatabase",
    "Directory",
    "DumpLoader",
    "LeaseLost",
    "Site",
    "Store",
    "StoreBusy",
    "UnknownQuarter",
    "build_session",
    "declare_project",
    "declare_quarter",
    "declare_user",
    "import_legacy",
    "load_readings",
    "withdraw_dumps",
]
