"""Lease-based distributed locks for runs that share only a directory.

A run writes a unique lock file (ticket) per subject and lists the directory. If there is no
conflict it holds the lock; otherwise it deletes its files and retries. The later of two writers
always sees the other, so this needs consistent listings but no atomic create, and suits object
stores. A heartbeat renews the lock files; those of a killed run are ignored once the lease expires.
"""

import hashlib
import random
import threading
import time
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager, suppress

from py4j.protocol import Py4JError

from bronzeyard.core.folders import Folder

LEASE_SECONDS = 120.0
ACQUIRE_TIMEOUT_SECONDS = 12 * 3600.0
_GLOBAL_SCOPE = "all"
_FIRST_PAUSE, _LONGEST_PAUSE = 0.05, 1.0


@contextmanager
def hold_lock(
    folder: Folder,
    subjects: str | Collection[str] | None = None,
    lease_seconds: float = LEASE_SECONDS,
    patience_seconds: float = ACQUIRE_TIMEOUT_SECONDS,
) -> Iterator[None]:
    """Hold an exclusive lock on the given subjects, or a global lock if none are given.

    Acquiring multiple subjects is all-or-nothing, which prevents deadlocks.
    """
    lock_names = {subjects} if isinstance(subjects, str) else set(subjects or ())
    scopes = [hashlib.sha256(name.encode()).hexdigest() for name in lock_names] or [
        _GLOBAL_SCOPE
    ]
    deadline = time.monotonic() + patience_seconds
    backoff = _FIRST_PAUSE
    while True:
        with ExitStack() as stack:
            tickets = [
                stack.enter_context(folder.temporary_child(f"{s}-")).name
                for s in scopes
            ]
            for ticket in tickets:
                folder.write_note(ticket)
            if not _has_conflicting_lock(folder, tickets, lease_seconds):
                with _auto_renew_leases(folder, tickets, lease_seconds):
                    yield
                return
        if time.monotonic() >= deadline:
            raise TimeoutError(f"another run still holds the lock in {folder.path}")
        time.sleep(random.uniform(0, backoff))
        backoff = min(2 * backoff, _LONGEST_PAUSE * len(scopes))


def _has_conflicting_lock(
    folder: Folder, own_tickets: list[str], lease_seconds: float
) -> bool:
    tickets = folder.children()
    # Measure age relative to this run's lock files, so only the file system's clock matters.
    expiry_cutoff = min(tickets.pop(name) for name in own_tickets) - lease_seconds
    scopes = {name.partition("-")[0] for name in own_tickets}
    locked = {
        name.partition("-")[0]
        for name, mtime in tickets.items()
        if mtime >= expiry_cutoff
    }
    return bool(
        locked if _GLOBAL_SCOPE in scopes else locked & {*scopes, _GLOBAL_SCOPE}
    )


@contextmanager
def _auto_renew_leases(
    folder: Folder, tickets: list[str], lease_seconds: float
) -> Iterator[None]:
    """Renew leases in the background, retrying failed writes. Raise on exit if they expired."""
    released, renewed_at = threading.Event(), time.monotonic()

    def is_lease_valid() -> bool:
        return time.monotonic() - renewed_at < lease_seconds

    def renew() -> None:
        nonlocal renewed_at
        while not released.wait(lease_seconds / 8) and is_lease_valid():
            with suppress(OSError, Py4JError):
                attempted_at = time.monotonic()
                for ticket in tickets:
                    folder.write_note(ticket)
                if is_lease_valid():
                    renewed_at = attempted_at

    heartbeat = threading.Thread(target=renew, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        released.set()
        heartbeat.join()
    if not is_lease_valid():
        raise TimeoutError(
            f"the lease in {folder.path} ran out, so another run may have intruded"
        )
