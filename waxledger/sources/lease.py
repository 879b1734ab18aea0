"""File-based lease that gives one writer exclusive access to a folder.

A writer creates a lease file, checks for competing leases, and renews its own while it runs.
A killed writer's lease simply expires, so no writer ever has to delete another's file.
"""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from waxledger.sources import files

RENEWAL_SECONDS = 10
EXPIRY_SECONDS = 120


class FolderBusyError(RuntimeError):
    """Raised when another active writer holds the folder's lease."""


@contextmanager
def sole_writer(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold the folder's lease for the duration of the block.

    If another writer holds it, wait until it is released or expires. Raise ``FolderBusyError``
    as soon as that writer renews it instead.
    """
    file_system, lease_path = files.locate(
        spark, f"{folder}/_writers/{uuid.uuid4().hex}"
    )
    stop_event, initial_mtimes = threading.Event(), {}

    def write_lease() -> None:
        file_system.create(lease_path, True).close()

    def get_competing_leases() -> dict[str, int]:
        """Return the mtimes of other unexpired leases. Age is measured using only the file system's clock."""
        leases = file_system.listStatus(lease_path.getParent())
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in leases
        }
        now = mtimes.pop(lease_path.getName())
        return {
            name: mtime
            for name, mtime in mtimes.items()
            if now - mtime < 1000 * EXPIRY_SECONDS
        }

    def run_heartbeat() -> None:
        while not stop_event.wait(RENEWAL_SECONDS):
            write_lease()

    try:
        write_lease()
        while competing_leases := get_competing_leases():
            file_system.delete(lease_path, False)
            if any(
                initial_mtimes.setdefault(name, mtime) != mtime
                for name, mtime in competing_leases.items()
            ):
                raise FolderBusyError(f"another job is writing to {folder}")
            time.sleep(random.uniform(0, RENEWAL_SECONDS / 4))
            # Use a new file name so that other waiting writers do not mistake the retry for a renewal.
            _, lease_path = files.locate(spark, f"{folder}/_writers/{uuid.uuid4().hex}")
            write_lease()
        with ThreadPoolExecutor(1) as pool:
            heartbeat = pool.submit(run_heartbeat)
            try:
                yield
            finally:
                stop_event.set()
            heartbeat.result()
    finally:
        file_system.delete(lease_path, False)
