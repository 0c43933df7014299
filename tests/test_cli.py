"""Tests for the command-line interface."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from reelwright import cli
from reelwright.jobs import BATCH_JOBS, STREAMING_JOBS
from reelwright.plans.catalog.sql import SERIES_TOTALS
from reelwright.sources.inputs import read_table
from reelwright.streaming.sql import PORTAL_STATE
from tests.support import assert_matches_sql

PATH_ARGS = ["--source", "in", "--warehouse", "out"]


@pytest.fixture
def run(spark, warehouse):
    def run_cli(*args):
        warehouse_args = [
            "--warehouse",
            warehouse.folder,
            "--warehouse-name",
            warehouse.database,
        ]
        cli.run(spark, cli.parse_arguments([*map(str, args), *warehouse_args]))

    return run_cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(job.__name__ in help_tokens for job in (*BATCH_JOBS, *STREAMING_JOBS))


def test_documentation_lists_every_job():
    docs_text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert all(
        f"`{job.__name__}`" in docs_text for job in (*BATCH_JOBS, *STREAMING_JOBS)
    )


def test_reports_missing_database_argument(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["export_table", *PATH_ARGS, "--table", "item_tags"])
    assert "needs --database" in capsys.readouterr().err


def test_streaming_job_processes_landing_zone_files(run, awkward, warehouse, tmp_path):
    (tmp_path / "catalog_portal").mkdir()
    shutil.copy(f"{awkward}/catalog_portal.parquet", tmp_path / "catalog_portal")
    run("start_portal_state", "--inbox", tmp_path)
    assert_matches_sql(warehouse.read("portal_state"), PORTAL_STATE, awkward)
