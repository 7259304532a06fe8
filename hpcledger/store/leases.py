"""File-based leases for mutual exclusion between processes that share only a directory.

A process writes a *claim*, an empty lock file with a unique name, and then lists all claims on the same resource. If
no other claim is active, it holds the lease; otherwise it deletes its claim and retries. The later of two contenders
always sees the earlier one, so no atomic operation is required, only list-after-write consistency.

The holder renews its claim with a heartbeat. A claim that has expired, according to the file system's clock, gets a
revocation marker and is ignored. A holder that was only stalled detects the marker before it commits anything.
"""

import os
import random
import socket
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hpcledger.errors import LeaseLost, StoreBusy
from hpcledger.runtime import MarkerFile, exists, get_modification_times

REVOKED_SUFFIX = ".revoked"
MAX_BACKOFF_SECONDS = 2


class Claim:
    """A lock file for ``resource`` that expires ``ttl_seconds`` after its last renewal."""

    def __init__(
        self, spark: SparkSession, folder: str, resource: str, ttl_seconds: float
    ) -> None:
        self.spark = spark
        self.subject = resource
        self.term = ttl_seconds
        self.name = f"{resource}@{socket.gethostname()}-{os.getpid()}-{uuid.uuid4().hex[:12]}@{ttl_seconds:g}"
        self._file = MarkerFile(spark, f"{folder}/{self.name}")
        self._renewed_at = time.time()
        self._ended = threading.Event()
        self._writing = threading.Lock()

    def keep_alive(self) -> None:
        """Start a heartbeat thread that renews the claim until it is released."""

        def run_heartbeat() -> None:
            while not self._ended.wait(self.term / 4):
                self.renew()

        threading.Thread(
            target=run_heartbeat, name=f"lease on {self.subject}", daemon=True
        ).start()

    def renew(self) -> None:
        """Touch the lock file to reset its TTL, unless the claim has been released."""
        with self._writing:
            if not self._ended.is_set():
                self._file.touch()
                self._renewed_at = time.time()

    def confirm(self) -> None:
        """Raise :class:`LeaseLost` if the claim was revoked. Renews first if due, so a late contender sees it as active."""
        if time.time() - self._renewed_at > self.term / 2:
            self.renew()
        if exists(self.spark, self._file.url + REVOKED_SUFFIX):
            raise LeaseLost(
                f"Another program took over {self.subject} while this one was stalled; run this one again"
            )

    def release(self) -> None:
        """Stop the heartbeat and delete the lock file."""
        with self._writing:
            self._ended.set()
            self._file.remove()


class LeaseManager:
    """Manages the leases under ``folder``. Each lease is held by one thread of one process at a time.

    A dead holder's lease expires after ``ttl_seconds``. Waiting for an active holder times out after
    ``timeout_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttl_seconds: float,
        timeout_seconds: float,
    ) -> None:
        if ttl_seconds <= 0:
            raise ValueError("A lease must last for some time")
        self.spark = spark
        self.folder = folder
        self.term = ttl_seconds
        self.patience = timeout_seconds
        self._turns: dict[str, threading.RLock] = {}
        self._held: dict[str, Claim] = {}

    @contextmanager
    def hold(self, resource: str) -> Iterator[None]:
        """Hold a reentrant lease on ``resource`` for a ``with`` block. Raises :class:`StoreBusy` on timeout."""
        with self._turns.setdefault(resource, threading.RLock()):
            if resource in self._held:
                yield
                return
            self._held[resource] = self._acquire(resource)
            try:
                self._held[resource].keep_alive()
                yield
            finally:
                self._held.pop(resource).release()

    def confirm(self) -> None:
        """Raise :class:`LeaseLost` if any lease held by this manager has been revoked."""
        for claim in list(self._held.values()):
            claim.confirm()

    def _claim(self, resource: str) -> Claim:
        return Claim(self.spark, self.folder, resource, self.term)

    def _acquire(self, resource: str) -> Claim:
        deadline = time.monotonic() + self.patience
        backoff_seconds = 0.1
        while True:
            claim = self._claim(resource)
            if not (competing_claims := self._live_rivals(claim)):
                return claim
            claim.release()
            if time.monotonic() >= deadline:
                raise StoreBusy(
                    f"Program {competing_claims[0].split('@')[1]} is working on {resource}; run this one again later"
                )
            time.sleep(random.uniform(0, backoff_seconds))
            backoff_seconds = min(backoff_seconds * 2, MAX_BACKOFF_SECONDS)

    def _live_rivals(self, own_claim: Claim) -> list[str]:
        """Return the names of the other active claims. Expired claims are revoked and then checked again."""
        mtimes = get_modification_times(
            self.spark, f"{self.folder}/{own_claim.subject}@*"
        )
        now = mtimes.pop(own_claim.name)
        claim_ages = {
            name: now - mtime
            for name, mtime in mtimes.items()
            if not name.endswith(REVOKED_SUFFIX)
        }
        active = [
            name
            for name, age in claim_ages.items()
            if age <= float(name.rpartition("@")[2])
        ]
        expired = [
            name
            for name in claim_ages
            if name not in active and name + REVOKED_SUFFIX not in mtimes
        ]
        for name in expired:
            MarkerFile(self.spark, f"{self.folder}/{name}{REVOKED_SUFFIX}")
        return self._live_rivals(own_claim) if expired else active
