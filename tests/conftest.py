"""Shared fixtures: a local Spark session and the test input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from reelwright.session import build_session
from reelwright.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    get_data_folder,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.log.level": "ERROR",
        # Neither UTC nor the site's time zone, to verify that no result depends on this setting.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler and large pages.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
        ),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
    }
    with build_session("tests", settings) as session:
        yield session


@pytest.fixture(scope="session", autouse=True)
def every_plan_is_checked():
    """Check plan scalability on every write and collect, including materialized intermediates."""

    def with_plan_check(action):
        def wrapper(target, *args, **kwargs):
            assert_scalable(
                target._df if isinstance(target, DataFrameWriter) else target
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: (
            "insertInto",
            "jdbc",
            "orc",
            "parquet",
            "save",
            "saveAsTable",
            "text",
        ),
        DataFrame: ("collect", "toArrow"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, with_plan_check(getattr(cls, name)))
        yield


@pytest.fixture(scope="session")
def sample():
    """Return the folder containing the sample tables."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return a folder of small tables with many nulls, duplicates, hot keys and malformed text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Parametrize a test over the sample and edge-case data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def check_job(request, spark, sample, awkward):
    """Compare a ``job`` with its reference SQL in the test module's ``EXPECTED``, on both datasets.

    Tiny jobs spend most of their time waiting, so a module's selected jobs run concurrently up front.
    """

    def assert_job_matches_sql(job) -> None:
        for folder in (sample, awkward):
            assert_matches_sql(job(spark, folder), request.module.EXPECTED[job], folder)

    tests = [test for test in request.session.items if test.module is request.module]
    jobs = [
        test.callspec.params["job"]
        for test in tests
        if "check_job" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {job: pool.submit(assert_job_matches_sql, job) for job in jobs}
    return lambda job: futures[job].result()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
