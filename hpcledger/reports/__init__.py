"""Reports that transform merged fact tables into long-format tables.

Each report covers all projects and quarters in its input. To report on just one, filter the input
first, as :class:`hpcledger.ledger.Ledger` does.
"""

from hpcledger.reports import jobs, quality, quota, usage

__all__ = ["jobs", "quality", "quota", "usage"]
