"""SQL expressions for the clinics' business calendar and for durations."""

# Business weeks run from Friday to Thursday. Weekdays are numbered from Monday = 0.
WEEK_START_DAY = 4


def week_start(timestamp: str, week_start_day: int = WEEK_START_DAY) -> str:
    """Return the first day of the business week containing the date or timestamp."""
    day = f"cast({timestamp} AS date)"
    return f"date_sub({day}, pmod(weekday({day}) - {week_start_day}, 7))"


def week_label(timestamp: str, week_start_day: int = WEEK_START_DAY) -> str:
    """The business week as ``12/27-01/02/25``, with the year of its last day."""
    start_date = week_start(timestamp, week_start_day)
    end_date = f"date_add({start_date}, 6)"
    return f"concat(date_format({start_date}, 'MM/dd'), '-', date_format({end_date}, 'MM/dd/yy'))"


def month_label(timestamp: str) -> str:
    """Format the month as ``MM/yy``, such as ``12/24``."""
    return f"date_format(cast({timestamp} AS date), 'MM/yy')"


def seconds_between(start: str, end: str) -> str:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return f"cast(cast({end} - {start} AS decimal(20, 6)) AS double)"


def epoch_microseconds(timestamp: str) -> str:
    """Convert a wall-clock timestamp to integer epoch microseconds for exact arithmetic."""
    seconds = f"cast({timestamp} - TIMESTAMP_NTZ'1970-01-01' AS decimal(20, 6))"
    return f"cast({seconds} * 1000000 AS bigint)"


def floor_to_minutes(timestamp: str, minutes: int) -> str:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    offset_minutes = (
        f"(hour({timestamp}) * 60 + minute({timestamp})) DIV {minutes} * {minutes}"
    )
    return f"(cast(cast({timestamp} AS date) AS timestamp_ntz) + INTERVAL '1' MINUTE * ({offset_minutes}))"


def completed_hours(start: str, end: str, done: str) -> str:
    """Return the duration in hours (minimum 0) times ``done``, or null if a timestamp is null."""
    hours = f"if({end} < {start}, 0D, {seconds_between(start, end)} / 3600)"
    return f"({hours} * coalesce({done}, 0))"
