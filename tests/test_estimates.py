"""Tests that each approximate aggregate is within its stated error bound of the exact result."""

from math import ceil, floor

import pytest

from slotsync.duckdb_sql import expand_rule_macros
from slotsync.estimates import jobs
from tests.comparison import connect


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir, sql):
    with connect(data_dir) as conn:
        return conn.sql(expand_rule_macros(sql)).fetchall()


def test_distinct_patients(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT
            ['location_month', 'location', 'month', 'total']
                [1 + grouping(location_name, month_date)],
            location_name, month_date, count(*), count(DISTINCT patient_id)
        FROM appt_target WHERE patient_id <> '' GROUP BY CUBE (location_name, month_date)""",
    )
    actual = jobs.approx_distinct_patients(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row[3:] for row in actual} == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.03, abs=1)) for row in expected
    }


def test_lead_time_quantiles(spark, data_dir):
    lead_times_by_service = dict(
        query_duckdb(
            data_dir,
            """SELECT service, list_sort(list(epoch(start_date - created_date) / 3600))
            FROM appt_target
            WHERE confirmation_status IS DISTINCT FROM 'Deleted' AND start_date >= created_date
            GROUP BY service""",
        )
    )
    actual = jobs.approx_lead_time_quantiles(spark, data_dir).collect()
    assert {row.service: row.appointments for row in actual} == {
        s: len(hours) for s, hours in lead_times_by_service.items()
    }
    for service, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = floor((quantile - 0.002) * count)
            max_rank = ceil((quantile + 0.002) * count)
            hours = lead_times_by_service[service]
            assert (
                hours[max(min_rank, 1) - 1] - 1e-9
                <= estimate
                <= hours[min(max_rank, count) - 1] + 1e-9
            )
