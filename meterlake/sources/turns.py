"""Detect concurrent writes to the same year of silver's monthly trips.

A lock would outlive a killed job and block the next run. Instead, each year has a fencing token
that a job renews before and after writing. An unexpected token indicates a concurrent writer. If
the job has not written yet, it simply aborts. Otherwise the state of its months is unknown, so it
marks them as unavailable to readers and leaves them for the next run to reprocess.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from meterlake.sources import layers
from meterlake.sources.cleansed_files import CleansedFileManifest
from meterlake.sources.files import StorageFolder
from meterlake.sources.layers import MONTHLY, Period

_FENCING_TOKEN_DIR = "_cleansed/turns"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has written to the same year. The job is safe to retry."""


class FencingToken:
    """Optimistic concurrency check. Create it before reading the state used to plan the writes."""

    def __init__(self, silver: StorageFolder):
        self._silver = silver
        self._expected = self._tokens()

    @contextmanager
    def writing(self, months: Collection[Period]) -> Iterator[None]:
        keys = {f"{_FENCING_TOKEN_DIR}/{month.year}" for month in months}
        if self._has_changed(keys):
            raise ConcurrentWriteError(
                f"Another job wrote to {self._silver.path} first; run this one again."
            )
        self._renew(keys)
        try:
            yield
        finally:
            has_conflict = self._has_changed(keys)
            self._renew(keys)
            if has_conflict:
                for month in months:
                    self._silver.mark(
                        layers.get_marker_key(MONTHLY, *month), b"overtaken"
                    )
                CleansedFileManifest(self._silver).forget(months)
                raise ConcurrentWriteError(
                    f"Two jobs wrote to {self._silver.path} at once; cleanse it again."
                )

    def _tokens(self) -> dict[str, str]:
        return {
            key: self._silver.read_mark(key)
            for key in self._silver.matching(f"{_FENCING_TOKEN_DIR}/*")
        }

    def _has_changed(self, keys: Collection[str]) -> bool:
        current_tokens = self._tokens()
        return any(current_tokens.get(key) != self._expected.get(key) for key in keys)

    def _renew(self, keys: Collection[str]) -> None:
        for key in keys:
            self._expected[key] = uuid.uuid4().hex
            self._silver.mark(key, self._expected[key].encode())
