"""Audit metadata for a job run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """The job id and timestamp recorded on every row a run writes. Defaults to a new id and the current UTC time."""

    job_id: str = field(default_factory=lambda: f"job-{uuid.uuid4().hex[:12]}")
    time: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )

    @property
    def timestamp(self) -> Column:
        """The run time as a literal column, cast from a string to avoid time zone conversion."""
        return F.lit(self.time.isoformat()).cast("timestamp_ntz")
