"""Metadata that identifies a single data load."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from uuid import uuid4


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Load:
    """A micro-batch or a run of a batch job.

    Each sink commits a given `id` only once, which makes retries idempotent. `batch_id` is written
    to the error table, and `time` (UTC) populates the columns that default to the load time.
    """

    id: str = field(default_factory=lambda: uuid4().hex)
    batch_id: int = 0
    time: datetime = field(default_factory=_utc_now)

    @property
    def time_sql(self) -> str:
        """The load time as a SQL literal that is independent of the session time zone."""
        return f"TIMESTAMP_NTZ '{self.time.isoformat(sep=' ')}'"
