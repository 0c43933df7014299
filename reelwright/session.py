"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many small queries; these settings reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None, hive: bool = False
) -> SparkSession:
    """Get or create a session with the recommended ``SETTINGS`` and any ``overrides``.

    If ``hive`` is true, use the Hive metastore as a persistent catalog shared with other tools.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**SETTINGS, **(overrides or {})}.items()))
    )
    builder = SparkSession.builder.config(conf=conf)
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()
