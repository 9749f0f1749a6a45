"""SQL expressions to parse IDs, timestamps and numbers from text cells and format them as text.

Unparseable cells return null instead of raising an error.
"""

from collections.abc import Sequence
from datetime import date

from slotsync.functions.sql import literal
from slotsync.functions.text import PADDING, UP_TO_PADDING, blank_to_null, trimmed

# Date format used by the sheet. Timestamps append HH:mm:ss.
SHEET_DATE_FORMAT = "MM/dd/yyyy"

_YEAR = r"((?!0000)\d{4})"
_ISO_CLOCK = r"[ T](\d\d:\d\d)(?:(:\d\d)(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?"
_ISO_TIME = rf"{_YEAR}-(\d\d)-(\d\d)(?:{_ISO_CLOCK})?"
_SHEET_CLOCK = r" (\d\d?:\d\d(?::\d\d)?)| ((?:0?[1-9]|1[0-2]):\d\d:\d\d) [AP]M"
_SHEET_TIME = rf"(\d\d?)/(\d\d?)/{_YEAR}(?:{_SHEET_CLOCK})?"
_TIME_OR_INVALID = rf"(?s)\A(?:{PADDING}(?:{_ISO_TIME}|{_SHEET_TIME}){PADDING}|.*+)\z"
# Year, month, day and time from whichever format matched; the other format's groups are empty.
_TIME_REPLACEMENT = "$1$8-$2$6-$3$7 $4$5$9$10"
_CANONICAL_TIME = rf"\A\d\d/\d\d/{_YEAR}(?: \d\d:\d\d:\d\d)?\z"

_ID = rf"\A{PADDING}(-?\d++(?=(?:\.0++)?{PADDING}\z)|{UP_TO_PADDING})"
_NUMBER = rf"\A{PADDING}([+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?){PADDING}\z"


def plain_id(text: str) -> str:
    """Trim an ID and strip the ``.0`` suffix that spreadsheets add, preserving leading zeros."""
    return blank_to_null(f"regexp_extract({text}, r'{_ID}', 1)")


def format_numeric_id(number: str) -> str:
    """Format a numeric ID as a string, e.g. ``1.0E7`` becomes ``10000000``."""
    integer_expr = f"try_cast({number} AS decimal(38, 0))"
    return f"if({number} = {integer_expr}, cast({integer_expr} AS string), cast({number} AS string))"


def patient_number(normalized_id: str) -> str:
    """Strip leading zeros from a normalized ID, or return null if it is not all digits."""
    return blank_to_null(
        rf"regexp_extract({normalized_id}, r'\A(?>0*(?=\d))(\d++)\z', 1)"
    )


def read_time(text: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse ISO or month-first text as a ``timestamp_ntz`` with second precision.

    Fractional seconds and time zone offsets are ignored. ``extra_formats`` are fallback Spark
    datetime patterns for text that matches neither format.
    """
    # Fast path: ``format_cell`` output is fixed-width, so it is much cheaper to parse by position.
    iso_text = f"""if(
        octet_length({text}) IN (10, 19) AND {text} RLIKE r'{_CANONICAL_TIME}',
        concat(substr({text}, 7, 4), '-', replace(left({text}, 5), '/', '-'), substr({text}, 11)),
        regexp_replace({text}, r'{_TIME_OR_INVALID}', '{_TIME_REPLACEMENT}'))"""
    am_pm_offset = f"""CASE
        WHEN contains({text}, ' PM') AND NOT contains({text}, ' 12:') THEN INTERVAL '12' HOUR
        WHEN contains({text}, ' AM') AND contains({text}, ' 12:') THEN INTERVAL '-12' HOUR
        ELSE INTERVAL '0' HOUR END"""
    default_expr = f"try_cast({iso_text} AS timestamp_ntz) + {am_pm_offset}"
    fallback_exprs = (_parse_timestamp(text, pattern) for pattern in extra_formats)
    return f"coalesce({', '.join([default_expr, *fallback_exprs])})"


def _parse_timestamp(text: str, pattern: str) -> str:
    # Parse as UTC because the session time zone would shift timestamps that fall in a DST gap.
    utc_timestamp = (
        f"try_to_timestamp(concat({trimmed(text)}, ' Z'), {literal(f'{pattern} X')})"
    )
    return f"timestampadd(SECOND, unix_seconds({utc_timestamp}), TIMESTAMP_NTZ'1970-01-01')"


def may_be_in_date_range(text: str, start_date: date, end_date: date) -> str:
    """Build a cheap prefilter that accepts all ISO or month-first dates in the inclusive range.

    Only the year and month digits are checked, so false positives are possible. Ranges spanning
    more than 12 calendar months accept every row.
    """
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    if not 0 < len(months) <= 12:
        return "true"
    month_conditions = (
        f"contains({text}, '{year:04}-{month + 1:02}') OR (contains({text}, '/{year:04}')"
        f" AND endswith(substring_index({text}, '/', 1), '{month + 1}'))"
        for year, month in (divmod(month_index, 12) for month_index in months)
    )
    return f"({' OR '.join(month_conditions)})"


def read_date(text: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse a date from any format supported by ``read_time``."""
    return f"cast({read_time(text, extra_formats)} AS date)"


def read_number(text: str) -> str:
    """Parse a double with optional sign, fraction and exponent, rejecting ``NaN`` and ``10d``."""
    numeric_text = blank_to_null(f"regexp_extract({text}, r'{_NUMBER}', 1)")
    return f"try_cast({numeric_text} AS double)"


def read_integer(text: str) -> str:
    """Parse a number and truncate it toward zero, returning null on 32-bit overflow."""
    return f"try_cast({read_number(text)} AS int)"


def format_sheet_date(date_expr: str) -> str:
    """Format a date using the sheet's date format."""
    return f"date_format(cast({date_expr} AS date), '{SHEET_DATE_FORMAT}')"


def time_text(timestamp_expr: str) -> str:
    """Format a timestamp for the sheet, dropping fractional seconds.

    The time part bypasses ``date_format``, which would shift timestamps that fall in a DST gap
    in the session time zone.
    """
    time_part = f"left(substring_index(cast({timestamp_expr} AS string), ' ', -1), 8)"
    return f"concat({format_sheet_date(timestamp_expr)}, ' ', {time_part})"


def format_cell(value: str, data_type: str) -> str:
    """Format a value of the given type as a sheet cell. Null becomes the empty string."""
    if data_type.startswith("timestamp"):
        text = time_text(value)
    elif data_type == "date":
        text = format_sheet_date(value)
    else:
        text = f"cast({value} AS string)"
    return f"coalesce({text}, '')"
