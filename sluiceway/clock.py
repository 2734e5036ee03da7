"""The single logical timestamp that a run uses for its filters, output timestamps and paths."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunTime:
    """The logical time of a run, in UTC with second precision.

    Jobs never read the wall clock, so a run that crosses midnight keeps the same run date and
    past runs are reproducible.
    """

    at: datetime

    def __post_init__(self) -> None:
        utc = self.at.astimezone(UTC) if self.at.tzinfo else self.at
        object.__setattr__(self, "at", utc.replace(tzinfo=None, microsecond=0))

    @classmethod
    def parse(cls, text: str) -> RunTime:
        """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
        return cls(datetime.fromisoformat(text))

    @classmethod
    def now(cls) -> RunTime:
        return cls(datetime.now(UTC))

    @property
    def day(self) -> date:
        return self.at.date()

    @property
    def month_start(self) -> date:
        return self.day.replace(day=1)

    @property
    def month_end(self) -> date:
        return self.day.replace(day=calendar.monthrange(self.at.year, self.at.month)[1])

    @property
    def stamp(self) -> Column:
        """The run time as a literal, cast from a string to avoid time zone conversion."""
        return F.lit(self.at.isoformat(" ")).cast("timestamp_ntz")

    def plus_months(self, months: int) -> RunTime:
        """Return the run time shifted by ``months``, clamping the day to the end of the month."""
        year, month = divmod(self.at.year * 12 + self.at.month - 1 + months, 12)
        day = min(self.at.day, calendar.monthrange(year, month + 1)[1])
        return RunTime(self.at.replace(year=year, month=month + 1, day=day))


# Fixed default that keeps jobs deterministic when no run time is given. Scheduled runs pass
# RunTime.now(), as the CLI does.
DEFAULT_RUN_TIME = RunTime.parse("2024-02-15 18:00:00")
