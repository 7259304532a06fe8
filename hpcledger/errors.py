"""Exceptions for requests that can't be fulfilled. Invalid data is quarantined and never raises."""

from collections.abc import Collection


class UnknownQuarter(LookupError):
    """A report was requested for a quarter that no load has registered."""


class StoreBusy(TimeoutError):
    """Timed out waiting for a lease held by another process. Safe to retry."""


class LeaseLost(RuntimeError):
    """This process stalled until its lease expired and another process acquired it. Safe to retry."""


def require_choice(label: str, value: str, choices: Collection[str]) -> str:
    """Return ``value`` if it is one of ``choices``, and raise ``ValueError`` otherwise."""
    if value not in choices:
        raise ValueError(f"Unknown {label} {value!r}; choose from {', '.join(choices)}")
    return value
