"""A durable commit log for tracking progress on any Hadoop-compatible file system."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from reelwright.sources.folders import get_path_and_filesystem

LogEntry = tuple[str, ...]


class CommitLog:
    """A set of completed steps, each recorded atomically as an empty marker file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder, self._files = get_path_and_filesystem(spark, folder)

    def record(self, *fields: object) -> None:
        """Add an entry. This operation is idempotent."""
        self._files.create(self._path(fields), True).close()

    def entries(self, *fields: object) -> list[LogEntry]:
        """Return entries matching ``fields`` in lexicographic order; ``None`` is a wildcard."""
        return [_parse_entry(status) for status in self._matching(fields)]

    def last(self, *fields: object) -> LogEntry | None:
        """Return the last of ``entries(*fields)``, or ``None`` if nothing matches."""
        matches = self._matching(fields)
        return _parse_entry(matches[-1]) if len(matches) else None

    def _matching(self, fields: tuple):
        return self._files.globStatus(self._path(fields)) or []

    def _path(self, fields: tuple):
        name = ",".join(
            "*" if field is None else quote(str(field), safe="") for field in fields
        )
        return self._folder.suffix(f"/{name}")


def _parse_entry(status) -> LogEntry:
    return tuple(unquote(field) for field in status.getPath().getName().split(","))
