"""Scheduling policy for rescanning boards and refreshing ads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

# Sentinel timestamp for a board that was never scanned or a queued ad that was never claimed.
NEVER_CHECKED = datetime(1970, 1, 1)

# Category id for IT jobs on nested-feed boards.
IT_CATEGORY = 10

# Number of ads a fetch worker claims from one board at a time.
CLAIM_BATCH_SIZE = 20


@dataclass(frozen=True)
class SchedulingPolicy:
    """Intervals that determine when scans and fetches are due.

    Attributes:
        claim_duration: How long a claim reserves an ad for one worker.
        refresh_after: How long a stored ad may go unchecked before it is due for a refresh.
        expiry_grace: How long after expiry an ad is still refreshed, in case it is extended.
        rescan_after: Default interval between listing scans for a new board.
        scan_timeout: Default timeout for a new board, after which a scan is considered crashed.
    """

    claim_duration: timedelta = timedelta(hours=2)
    refresh_after: timedelta = timedelta(days=5)
    expiry_grace: timedelta = timedelta(hours=24)
    rescan_after: timedelta = timedelta(days=3)
    scan_timeout: timedelta = timedelta(hours=2)

    def retry_stamp(self, now: datetime) -> datetime:
        """Return the ``last_checked`` that makes a stored ad due again when its claim expires."""
        return now - self.refresh_after + self.claim_duration


DEFAULT_POLICY = SchedulingPolicy()
