"""Helpers for running Spark jobs concurrently and waiting on background streaming queries."""

import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.streaming import StreamingQuery

_MAX_WORKERS = 6


def run_selected(request: pytest.FixtureRequest, job: Callable) -> dict[str, Future]:
    """Run `job` for the `name` parameter of each selected test that uses the calling fixture.

    Query planning dominates the runtime of small jobs, so a thread pool is much faster. Exceptions
    are captured in their futures and fail only the test that requests that result.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return {name: pool.submit(job, name) for name in names}


def wait_until(
    condition: Callable[[], bool], queries: list[StreamingQuery], timeout_s: float = 180
) -> None:
    """Poll until `condition` is true. Always stop `queries`, even on timeout or failure."""
    deadline = time.monotonic() + timeout_s
    try:
        while not condition():
            assert time.monotonic() < deadline
            for query in queries:
                assert query.isActive, query.exception()
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
