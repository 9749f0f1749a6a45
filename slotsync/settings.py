"""The run timestamp and date ranges that control what a sync fetches, deletes and publishes."""

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from slotsync.functions.calendar import WEEK_START_DAY
from slotsync.functions.sql import literal


@dataclass(frozen=True)
class Period:
    """An inclusive range of timezone-naive timestamps."""

    start: datetime
    end: datetime

    def holds(self, timestamp_expr: str) -> str:
        """Return a SQL predicate testing if a timestamp is in the period; null for null input."""
        return (
            f"({timestamp_expr} BETWEEN {literal(self.start)} AND {literal(self.end)})"
        )


@dataclass(frozen=True)
class SyncSettings:
    """All settings that affect a sync's result. ``clock`` is the library's only time source.

    Attributes:
        clock: Timezone-naive timestamp of the run.
        months_back: Number of months the sync window extends into the past.
        months_forward: Number of months the sync window extends into the future.
        slice_days: Number of days between the slice dates requested from the source.
        look_back_days: Only changes modified within this many days go to the warehouse. ``None``
            loads every change, including old deletions that would otherwise be filtered out.
        allow_empty_extract: Publish even when the extract is empty, which deletes every
            appointment in the window.
        time_formats: Timezone-naive Spark datetime patterns, such as ``d/M/yyyy H:mm``. They are
            tried in order on extract and mirror timestamps that the default formats cannot parse.
        week_start_day: The first day of the business week, where Monday is 0.
    """

    clock: datetime
    months_back: int = 1
    months_forward: int = 2
    slice_days: int = 8
    look_back_days: int | None = 10
    allow_empty_extract: bool = False
    time_formats: Sequence[str] = ()
    week_start_day: int = WEEK_START_DAY

    def __post_init__(self) -> None:
        if not isinstance(self.clock, datetime) or self.clock.tzinfo is not None:
            raise ValueError(
                f"clock must be a datetime without a zone, not {self.clock!r}"
            )
        minimums = {"months_back": 0, "months_forward": 0, "slice_days": 1}
        if self.look_back_days is not None:
            minimums["look_back_days"] = 0
        for name, minimum in minimums.items():
            value = getattr(self, name)
            if not isinstance(value, int) or value < minimum:
                raise ValueError(
                    f"{name} must be a whole number from {minimum}, not {value!r}"
                )
        if self.week_start_day not in range(7):
            raise ValueError(
                f"week_start_day must be from 0 to 6, not {self.week_start_day!r}"
            )
        if isinstance(self.time_formats, str):
            raise ValueError(
                f"time_formats must be a list of patterns, not {self.time_formats!r}"
            )

    @property
    def window(self) -> Period:
        """The range of start times that the extract covers. Both bounds are at midnight."""
        return Period(
            _add_months(self._midnight, -self.months_back),
            _add_months(self._midnight, self.months_forward),
        )

    @property
    def recency(self) -> Period | None:
        """The warehouse lookback period, ending at the first midnight at or after ``clock``."""
        if self.look_back_days is None:
            return None
        end = (
            self.clock
            if self.clock == self._midnight
            else self._midnight + timedelta(days=1)
        )
        return Period(self._midnight - timedelta(days=self.look_back_days), end)

    @property
    def slice_dates(self) -> list[date]:
        """The dates to request. The window's end is included only if it is on a slice boundary."""
        start_date = self.window.start.date()
        end_date = self.window.end.date()
        offsets = range(0, (end_date - start_date).days + 1, self.slice_days)
        return [start_date + timedelta(days=offset) for offset in offsets]

    def is_recent(self, timestamp_expr: str = "last_modified_date") -> str:
        """Return a non-nullable SQL predicate testing if a change is in the lookback period."""
        return (
            f"coalesce({self.recency.holds(timestamp_expr)}, false)"
            if self.recency
            else "true"
        )

    @property
    def _midnight(self) -> datetime:
        return datetime.combine(self.clock.date(), time())


def _add_months(timestamp: datetime, months: int) -> datetime:
    year, month_index = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    last_day = monthrange(year, month_index + 1)[1]
    return timestamp.replace(
        year=year, month=month_index + 1, day=min(timestamp.day, last_day)
    )


# Default settings for the built-in jobs, describing the runs that fetched the ``appt_extract``
# and ``api_responses`` tables.
EXTRACT_RUN_SETTINGS = SyncSettings(datetime(2024, 12, 16, 6))
RESPONSES_RUN_SETTINGS = SyncSettings(datetime(2024, 12, 16, 12))
