"""Test that all source types return the same rows and intermediate data goes to shared storage."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from reelwright.sources import workspace
from reelwright.sources.inputs import CatalogTables, DocumentStore, Files, read_table
from tests.support import assert_same_rows, collect_rows, make_source

REVIEWS = [
    ("71", 1, '行\r\n"👍" ', 5, datetime(2018, 12, 1, 2, 3, 4, 567891)),
    ("x", *[None] * 4),
]


def test_json_lines_round_trip_preserves_values(spark, tmp_path):
    file_source = Files(spark, str(tmp_path), "json")
    file_source.write(
        "short_reviews", make_source(spark, short_reviews=REVIEWS)["short_reviews"]
    )
    connector = DocumentStore(spark, "json", {"path": f"{tmp_path}/short_reviews.json"})
    for source in (file_source, connector):
        assert_same_rows(
            collect_rows(read_table(spark, source, "short_reviews")), REVIEWS
        )


def test_catalog_tables(spark, warehouse):
    warehouse.replace(
        "stop_words", make_source(spark, stop_words=[("a",)])["stop_words"]
    )
    source = CatalogTables(spark, warehouse.database)
    assert collect_rows(read_table(spark, source, "stop_words")) == [("a",)]


def test_cleanup_removes_only_current_run_scratch_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "_own_folders", {})
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    (tmp_path / "reelwright-other").mkdir()
    assert all(
        str(tmp_path) in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )
    workspace.clean_up_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["reelwright-other"]


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(workspace.new_scratch_path(spark)).is_relative_to(checkpoint_dir)


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        workspace.shared_folder(spark)
