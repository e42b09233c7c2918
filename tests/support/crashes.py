"""Fault injection for simulating a job failure at a chosen point."""

from contextlib import contextmanager

import pytest

from mailsieve.sources.folders import Folder

INJECTED_FAILURE_MESSAGE = "stopped on purpose by the test"


@contextmanager
def crash_before_commit(path_part: str):
    """Inject and expect a failure between writing and committing a folder whose path contains `path_part`."""
    original_drafted = Folder.drafted

    @contextmanager
    def fail_before_commit(folder: Folder):
        with original_drafted(folder) as staging_dir:
            yield staging_dir
            if f"/{path_part}/" in f"{folder.path}/":
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "drafted", fail_before_commit)
        yield
