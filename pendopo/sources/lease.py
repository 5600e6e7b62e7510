"""A lease-based lock that enforces a single writer across processes via the shared file system."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from pendopo.sources.filesystem import Location

logger = logging.getLogger(__name__)

LEASE_TIMEOUT = timedelta(minutes=5)
_RENEWALS_PER_TIMEOUT = 10


class LeaseHeldError(RuntimeError):
    """Raised when another run holds the lease."""


class LeaseLostError(RuntimeError):
    """Raised when this run's lease has expired, so another run may have written concurrently."""


class Lease:
    """A handle for checking and renewing an acquired lease."""

    def __init__(
        self, lease_file: Location, successor_file: Location, timeout: timedelta
    ) -> None:
        self._own = lease_file
        self._successor = successor_file
        self._timeout = timeout.total_seconds()
        self._valid_until = time.monotonic() + self._timeout

    def check(self) -> None:
        """Raise `LeaseLostError` if the lease has expired or been taken over."""
        if time.monotonic() > self._valid_until or self._successor.exists():
            raise LeaseLostError(f"the lease {self._own.path} has lapsed")

    def renew_until(self, released: threading.Event) -> None:
        """Renew the lease until released, retrying failures. An expired lease is never renewed."""
        while not released.wait(self._timeout / _RENEWALS_PER_TIMEOUT):
            if (started_at := time.monotonic()) > self._valid_until:
                return
            try:
                self._own.touch()
            except (OSError, Py4JError) as error:
                logger.warning("can't renew %s: %s", self._own.path, error)
            else:
                self._valid_until = started_at + self._timeout


@contextmanager
def lease(
    spark: SparkSession, folder: str, timeout: timedelta = LEASE_TIMEOUT
) -> Iterator[Lease]:
    """Acquire and hold the lease on `folder`, or raise `LeaseHeldError`.

    A heartbeat thread renews a numbered lease file. A file left by a killed run expires after
    `timeout`, and the run that creates the next number takes over. If the lease is lost during the
    block, `LeaseLostError` is raised on exit; callers can also call `check` before each write.
    """
    leases = Location(spark, folder)
    latest_id = max((int(name) for name in leases.names() if name.isdigit()), default=0)
    is_held = (
        latest_id
        and time.time() - (leases / str(latest_id)).modified_at()
        < timeout.total_seconds()
    )
    lease_file = leases / str(latest_id + 1)
    new_lease = Lease(lease_file, leases / str(latest_id + 2), timeout)
    if is_held or not lease_file.create_new():
        raise LeaseHeldError(f"another run holds the lease in {folder}")

    released = threading.Event()
    heartbeat_thread = threading.Thread(
        target=new_lease.renew_until, args=[released], daemon=True
    )
    heartbeat_thread.start()
    try:
        yield new_lease
        new_lease.check()
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.remove()
