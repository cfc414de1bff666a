"""Fault injection helpers that crash a job immediately before or after it commits a write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from gustline.sources.files import Folder

_CRASH_MESSAGE = "stopped by the test"


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Inject a crash before a commit to the `table` folder and assert that the block raises it."""
    original_promote = Folder.promote

    def promote_or_crash(folder: Folder, staged_name: str, name: str) -> None:
        if folder.path.endswith(table):
            raise RuntimeError(_CRASH_MESSAGE)
        original_promote(folder, staged_name, name)

    with patch.object(Folder, "promote", promote_or_crash), pytest.raises(
        Exception, match=_CRASH_MESSAGE
    ):
        yield


@contextmanager
def stopping_after_each_write(applies: Callable[[str], bool]) -> Iterator[None]:
    """Inject a crash after each commit to a folder whose path matches the `applies` predicate."""
    original_promote = Folder.promote

    def promote_and_crash(folder: Folder, staged_name: str, name: str) -> None:
        original_promote(folder, staged_name, name)
        if applies(folder.path):
            raise RuntimeError(_CRASH_MESSAGE)

    with patch.object(Folder, "promote", promote_and_crash):
        yield


def restart_until_done(job: Callable[[], object], max_attempts: int = 12) -> None:
    """Retry `job` after each injected crash, failing the test after `max_attempts` attempts."""
    for _ in range(max_attempts):
        try:
            job()
            return
        except Exception as error:
            if _CRASH_MESSAGE not in str(error):
                raise
    pytest.fail("The job writes again after every restart.")
