"""Intermediate tables, stored in the cluster's shared directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.folders import get_path_and_filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Maps each shared directory to this run's randomly named scratch subdirectory.
_own_folders: dict[str, str] = {}
# Directories tracked by the innermost active ``ScratchTables`` context.
_tracked_folders: ContextVar[list[str]] = ContextVar("listed_folders")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch directory."""
    shared_dir = shared_folder(spark)
    run_dir = _own_folders.setdefault(
        shared_dir, f"{shared_dir}/reelwright-{uuid.uuid4().hex}"
    )
    folder = f"{run_dir}/{uuid.uuid4().hex}"
    _tracked_folders.get([]).append(folder)
    return folder


def clean_up_scratch(spark: SparkSession) -> None:
    """Delete this run's intermediate tables. Call only when no result depends on them."""
    while _own_folders:
        path, fs = get_path_and_filesystem(spark, _own_folders.popitem()[1])
        fs.delete(path, True)


class ScratchTables:
    """Context manager that tracks the intermediate tables created by the current thread.

    Lets a long-running job delete them as soon as its output is saved rather than at the end.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        self._outer = _tracked_folders.set(self._folders)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _tracked_folders.reset(self._outer)

    def discard(self) -> None:
        """Delete the tracked tables, invalidating any DataFrames that read from them."""
        while self._folders:
            path, fs = get_path_and_filesystem(self._spark, self._folders.pop())
            fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    This truncates the lineage and keeps generated ids stable. It also gives Spark accurate size
    statistics, so the data is broadcast only when it is small.
    """
    spark = rows.sparkSession
    return _write_and_read(rows, new_scratch_path(spark), spark)


@contextmanager
def temporary_table(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the table on exit, so micro-batches do not leak files.

    The table is read with the ``reader`` session because a stream's session may have stale caches.
    """
    with ScratchTables(reader) as scratch:
        folder = new_scratch_path(reader)
    try:
        yield _write_and_read(rows, folder, reader)
    finally:
        scratch.discard()


def compute_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return a completed result from ``folder``, calling ``compute`` to write one if none exists.

    Each attempt writes to its own subdirectory and is complete once it has a ``_SUCCESS`` marker,
    so partial output from an interrupted attempt is never read or overwritten.
    """
    marker_glob, fs = get_path_and_filesystem(spark, f"{folder}/*/_SUCCESS")
    if success_markers := fs.globStatus(marker_glob):
        return spark.read.parquet(success_markers[0].getPath().getParent().toString())
    attempt_dir = f"{folder}/{uuid.uuid4().hex}"
    compute().write.option(_SUCCESS_MARKER, True).parquet(attempt_dir)
    return spark.read.parquet(attempt_dir)


def _write_and_read(rows: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    rows.write.option(_SUCCESS_MARKER, False).parquet(folder)
    return reader.read.schema(rows.schema).parquet(folder)
