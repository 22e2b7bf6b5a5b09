"""A file-based lock that prevents concurrent builds from modifying the same tables."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from optledger.storage.files import ConcurrentWriteError, Folder, OwnEntry

log = logging.getLogger(__name__)

DEFAULT_LOCK_TIMEOUT = timedelta(hours=1)
_MAX_RENEWAL_INTERVAL = timedelta(minutes=1)


@contextmanager
def exclusive(
    spark: SparkSession, path: str, timeout: timedelta = DEFAULT_LOCK_TIMEOUT
) -> Iterator[None]:
    """Acquire the exclusive lock in the directory `path`, or raise `ConcurrentWriteError`.

    Each run writes its own lock file before checking for others, so at least one of two concurrent
    runs detects the conflict, even on stores without an atomic create. A heartbeat renews the file while
    the lock is held. A file not renewed within `timeout` is assumed to be from a killed run and is ignored.
    """
    folder = Folder(spark, path)
    holder = spark.sparkContext.applicationId
    lock_file = folder.reserve("claim")
    released = Event()
    lock_file.write(holder)
    renewal_interval = min(timeout / 4 or _MAX_RENEWAL_INTERVAL, _MAX_RENEWAL_INTERVAL)
    heartbeat_thread = Thread(
        target=_renew_lock,
        args=(lock_file, holder, renewal_interval, released),
        daemon=True,
    )
    heartbeat_thread.start()
    try:
        expiry_cutoff = time.time() - timeout.total_seconds()
        for name, renewed_at in folder.modified_times("claim-*").items():
            if name != lock_file.name and renewed_at > expiry_cutoff:
                raise ConcurrentWriteError(f"another run holds {folder / name}")
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lock_file.remove()


def _renew_lock(
    claim: OwnEntry, holder: str, pause: timedelta, released: Event
) -> None:
    while not released.wait(pause.total_seconds()):
        try:
            claim.write(holder)
        except Py4JError:
            log.warning("could not renew %s; trying again", claim.path, exc_info=True)
