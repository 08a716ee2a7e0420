"""Lease-based locking that prevents concurrent runs in the same output folder."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from tieout.errors import ConcurrentRunError
from tieout.sources.files import SharedPath

log = logging.getLogger(__name__)


class _Lease:
    """A lease stored as numbered files, each holding an expiry time and a holder id. The latest file is authoritative.

    Acquiring, renewing and releasing each create the next file, so a killed run blocks others only until
    its lease expires.
    """

    def __init__(self, folder: SharedPath):
        self._files = folder / "_leases"
        self._holder = uuid4().hex
        self._turn = threading.RLock()
        self._number, self._text = self._last()
        self.failure: Exception | None = None
        if self._is_running():
            raise ConcurrentRunError(f"another run is working in {folder}")

    def _last(self) -> tuple[int, str]:
        file_names = self._files.names()
        return (
            (int(file_names[-1]), (self._files / file_names[-1]).read_text())
            if file_names
            else (0, "0")
        )

    def _is_running(self) -> bool:
        return float(self._text.split()[0]) > time.time()

    def hold_for(self, seconds: float) -> None:
        with self._turn:
            content = f"{time.time() + seconds} {self._holder}"
            try:
                (self._files / f"{self._number + 1:010d}").create(content)
            except FileExistsError as exc:
                raise ConcurrentRunError(
                    f"another run has taken over {self._files}"
                ) from exc
            self._number, self._text = self._number + 1, content

    def confirm(self) -> None:
        """Raise unless the latest stored lease belongs to this run and has not expired."""
        with self._turn:
            if (
                self.failure
                or self._last() != (self._number, self._text)
                or not self._is_running()
            ):
                raise ConcurrentRunError(
                    f"this run has lost its lease in {self._files}"
                ) from self.failure


@contextmanager
def exclusive_use(
    folder: SharedPath, lease_seconds: float = 300
) -> Iterator[Callable[[], None]]:
    """Hold a lease on ``folder``, or raise :class:`ConcurrentRunError` if another run holds one.

    Yields a function to call before each commit. It raises the same error if the lease has been lost because a
    renewal failed, the lease expired, or another run took it over.
    """
    lease = _Lease(folder)
    stop_event = threading.Event()

    def send_heartbeats() -> None:
        try:
            while not stop_event.wait(lease_seconds / 3):
                lease.hold_for(lease_seconds)
        except Exception as exc:
            lease.failure = exc

    lease.hold_for(lease_seconds)
    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        yield lease.confirm
    finally:
        stop_event.set()
        heartbeat_thread.join()
        try:
            lease.hold_for(0)
        except Exception:
            log.warning(
                "the lease on %s was not released and is left to run out",
                folder,
                exc_info=True,
            )
