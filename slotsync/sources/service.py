"""Fetch date slices directly from the scheduling service inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from slotsync.settings import SyncSettings
from slotsync.sources.responses import FetchResult, assemble_fetch
from slotsync.workspace import Workspace

FetchSlice = Callable[[date], Iterable[str]]
"""A callable that requests one slice and yields each page's XML body, raising on failure.

It is serialized to the executors, so it should open its connection when called.
"""

DEFAULT_PARALLEL_REQUESTS = 10

_PAGE_SCHEMA = "response_id bigint, request_id bigint, slice_date date, body string"


def fetch_pages(
    workspace: Workspace,
    fetch_slice: FetchSlice,
    slice_dates: Sequence[date],
    parallel_requests: int = DEFAULT_PARALLEL_REQUESTS,
) -> DataFrame:
    """Fetch and save all pages of each slice, with IDs ordered by slice, then page.

    At most ``parallel_requests`` tasks run, each with one request in flight, so the load on the
    service is independent of cluster size. A value of 1 fetches sequentially. Spark retries failed
    tasks and fails the call once retries are exhausted. The pages are materialized, so downstream
    actions never call the service again.
    """
    if parallel_requests < 1:
        raise ValueError(
            f"parallel_requests must be at least 1, not {parallel_requests}"
        )
    dates = list(slice_dates)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_index in batch["id"].to_pylist():
                for page_id, body in enumerate(
                    fetch_slice(dates[slice_index]), start=slice_index << 32
                ):
                    yield pa.record_batch(
                        {
                            "response_id": [page_id],
                            "request_id": [page_id],
                            "slice_date": [dates[slice_index]],
                            "body": pa.array([body], pa.string()),
                        }
                    )

    num_partitions = max(1, min(parallel_requests, len(dates)))
    slice_indices = workspace.spark.range(len(dates), numPartitions=num_partitions)
    return workspace.save(slice_indices.mapInArrow(fetch_partition, _PAGE_SCHEMA)).rows


def fetch_window(
    workspace: Workspace,
    fetch_slice: FetchSlice,
    settings: SyncSettings,
    parallel_requests: int = DEFAULT_PARALLEL_REQUESTS,
) -> FetchResult:
    """Fetch a run's full window. ``parallel_requests`` does not limit parsing parallelism.

    Raises:
        IncompleteFetchError: A slice returned no pages, or a page is invalid.
    """
    pages = fetch_pages(workspace, fetch_slice, settings.slice_dates, parallel_requests)
    fetch_result = assemble_fetch(pages, settings.slice_dates, workspace)
    fetch_result.require_complete()
    return fetch_result
