"""Append-only versioned directories that isolate readers from failed writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hitscope.sources import files

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedFolder:
    """Directory of numbered versions, each visible only once it is fully written and committed.

    Assumes a single writer at a time. Versions are never deleted, so a reader can finish on the one it started with.
    """

    spark: SparkSession
    path: str

    def history(self) -> Iterator[tuple[int, str]]:
        """Yield the number and path of each committed version, newest first, deduplicated by version number."""
        previous_prefix = None
        for name in reversed(files.list_dir(self.spark, self.path)):
            prefix = name.partition("-")[0]
            if (
                prefix.isdecimal()
                and prefix != previous_prefix
                and files.exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}")
            ):
                previous_prefix = prefix
                yield int(prefix), f"{self.path}/{name}"

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for _, path in self.history():
            return path
        raise FileNotFoundError(f"Nothing has been committed to {self.path}.")

    def is_empty(self) -> bool:
        """Return True if no version has been committed yet."""
        return next(self.history(), None) is None

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield an output path and commit it as ``version`` (default: the next number) if the block succeeds."""
        if version is None:
            version = next(
                (latest_version + 1 for latest_version, _ in self.history()), 0
            )
        path = files.make_unique_path(self.path, f"{version:012d}")
        yield path
        files.write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")
