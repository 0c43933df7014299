"""Tests for early cleanup of intermediate tables and reuse of completed ones."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelwright.sources.workspace import ScratchTables, compute_once, materialize


def exists(files: list[str]) -> bool:
    return any(Path(urlparse(uri).path).exists() for uri in files)


def test_discard_removes_only_tables_in_its_own_scope(spark):
    def materialize_table() -> list[str]:
        return materialize(spark.range(3)).inputFiles()

    files_before = materialize_table()
    with ScratchTables(spark) as tables:
        with ScratchTables(spark):
            nested_files = materialize_table()
        scoped_files = materialize_table()
    files_after = materialize_table()
    assert exists(scoped_files)
    tables.discard()
    assert [
        exists(files)
        for files in (files_before, nested_files, scoped_files, files_after)
    ] == [True, True, False, True]


def test_compute_once_reuses_only_completed_tables(spark, tmp_path):
    folder = str(tmp_path / "step")
    failing_df = spark.range(9).where(
        F.assert_true(F.col("id") < 8, "stopped on purpose").isNull()
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        compute_once(spark, folder, lambda: failing_df)
    assert compute_once(spark, folder, lambda: spark.range(3)).count() == 3
    assert compute_once(spark, folder, lambda: failing_df).count() == 3
