"""An append-only commit log that stores a table's state as small, immutable files."""

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from flightlens.errors import FlightlensError
from flightlens.storage.files import exists, move, read_json, write_json


@dataclass(frozen=True)
class CommitLog:
    """A directory of sequentially numbered JSON commits, the latest of which is the current state.

    Each commit is fully written to a temporary file and then renamed, so a crash leaves the previous state intact.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def state(self) -> dict[str, Any]:
        """Return the latest committed state, or an empty dict if there are no commits."""
        count = self._count()
        return read_json(self.spark, self._path(count)) if count else {}

    def commit(self, state: dict[str, Any]) -> None:
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}.json"
        write_json(self.spark, temp_path, state)
        move(self.spark, temp_path, self._path(self._count() + 1))

    def _count(self) -> int:
        """Count commits by exponential search. Versions are contiguous, so no directory listing is needed."""
        count, step = 0, 1
        while step:
            found = exists(self.spark, self._path(count + step))
            count, step = (count + step, 2 * step) if found else (count, step // 2)
        return count

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08}.json"


def pin_settings(spark: SparkSession, folder: str, **settings: Any) -> None:
    """Record an incremental output's settings on the first run, and raise if a later run uses different ones."""
    log = CommitLog(spark, f"{folder}/settings")
    if not (pinned := log.state()):
        log.commit(settings)
    elif pinned != settings:
        raise FlightlensError(
            f"{folder} was started with {pinned}; use another folder for {settings}"
        )
