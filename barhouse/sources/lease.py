"""A file-based lease that allows only one run to write at a time.

A run acquires the lease by creating the file with the next sequence number, then renews it with a background
heartbeat. If the run is killed, its lease expires within minutes and the scheduler's retry can acquire it.
"""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JError

from barhouse.functions.dates import utc_now
from barhouse.sources.files import Folder
from barhouse.sources.stored_table import ConcurrentWriteError

LEASE_TTL = timedelta(minutes=2)
RENEWALS_PER_TTL = 4


class RunStopped(Exception):
    """Aborts a run as if it were killed: cleanup is skipped and the lease is left to expire."""


class Lease:
    """A lease stored in a folder. It expires unless renewed within its TTL, ``term``."""

    def __init__(self, folder: Folder, term: timedelta = LEASE_TTL) -> None:
        self._folder, self._term = folder, term
        self._number: int | None = None
        self._thread: int | None = None

    @contextmanager
    def held(
        self, force: bool = False, wait: timedelta = timedelta(0)
    ) -> Iterator[None]:
        """Hold the lease for the block, or raise ``ConcurrentWriteError`` if it is unavailable after ``wait``.

        Pass ``force`` to take over from a holder known to be dead. Reentrant within the same thread.
        """
        if self._thread == threading.get_ident():
            yield
            return
        lease_id = self._acquire(force, wait)
        self._number, self._thread, stop_event = (
            lease_id,
            threading.get_ident(),
            threading.Event(),
        )
        heartbeat_thread = threading.Thread(
            target=self._renew, args=(lease_id, stop_event), daemon=True
        )
        heartbeat_thread.start()
        is_killed = False
        try:
            yield
        except RunStopped:
            is_killed = True
            raise
        finally:
            stop_event.set()
            heartbeat_thread.join()
            self._number = self._thread = None
            if not is_killed:
                self._folder.write_json(_lease_file_name(lease_id, "released"), {})

    def verify(self) -> None:
        """Raise if another run has taken over the lease, for example because this run stalled."""
        if self._number is not None and self._folder.modified_at(
            _lease_file_name(self._number + 1, "taken")
        ):
            raise ConcurrentWriteError("another run has taken over the lease")

    def _acquire(self, force: bool, wait: timedelta) -> int:
        deadline = utc_now() + wait
        while True:
            names = self._folder.names()
            last_id = int(names[-1].partition(".")[0]) if names else 0
            is_free = (
                force
                or not last_id
                or _lease_file_name(last_id, "released") in names
                or self._has_lapsed(last_id)
            )
            if is_free and self._folder.create_json(
                _lease_file_name(last_id + 1, "taken"),
                {"term": self._term.total_seconds()},
            ):
                return last_id + 1
            if utc_now() >= deadline:
                raise ConcurrentWriteError("another run is writing")
            time.sleep(min(self._term.total_seconds() / RENEWALS_PER_TTL, 1))

    def _has_lapsed(self, lease_id: int) -> bool:
        ttl = timedelta(
            seconds=self._folder.read_json(_lease_file_name(lease_id, "taken"))["term"]
        )
        heartbeat_times = (
            self._folder.modified_at(_lease_file_name(lease_id, event))
            for event in ("taken", "renewed")
        )
        return utc_now() - max(filter(None, heartbeat_times)) > ttl

    def _renew(self, lease_id: int, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._term.total_seconds() / RENEWALS_PER_TTL):
            try:
                self._folder.write_json(_lease_file_name(lease_id, "renewed"), {})
            except Py4JError:
                logging.getLogger(__name__).warning(
                    "could not renew the lease", exc_info=True
                )


def _lease_file_name(lease_id: int, event: str) -> str:
    return f"{lease_id:012d}.{event}"
