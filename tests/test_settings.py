"""Tests for sync windows, date slices and look-back periods."""

from datetime import date, timezone

import pytest

from slotsync.settings import Period, SyncSettings
from tests.rows import at


def test_window_runs_from_midnight_to_midnight():
    settings = SyncSettings(at("2024-12-16 06:00"))
    assert settings.window == Period(at("2024-11-16"), at("2025-02-16"))


def test_window_is_clamped_to_month_ends():
    assert SyncSettings(at("2023-12-31 23:59")).window == Period(
        at("2023-11-30"), at("2024-02-29")
    )


def test_slice_dates_include_window_end_only_when_aligned_with_step():
    assert SyncSettings(at("2024-12-16")).slice_dates[-1] == date(2025, 2, 12)
    assert SyncSettings(at("2024-12-16"), slice_days=4).slice_dates[-1] == date(
        2025, 2, 16
    )
    assert SyncSettings(at("2024-12-16"), 0, 0).slice_dates == [date(2024, 12, 16)]


@pytest.mark.parametrize(
    ("clock", "end"),
    [("2024-12-16 00:00:00", "2024-12-16"), ("2024-12-16 00:00:01", "2024-12-17")],
)
def test_recency_period_end_rounds_up_to_midnight(clock, end):
    assert SyncSettings(at(clock)).recency == Period(at("2024-12-06"), at(end))


@pytest.mark.parametrize(
    "fault",
    [
        {"clock": "2024-12-16"},
        {"clock": at("2024-12-16").replace(tzinfo=timezone.utc)},
        {"months_back": -1},
        {"months_forward": 1.5},
        {"slice_days": 0},
        {"look_back_days": -1},
        {"week_start_day": 7},
        {"time_formats": "d/M/yyyy"},
    ],
)
def test_rejects_invalid_settings(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        SyncSettings(**{"clock": at("2024-12-16"), **fault})
