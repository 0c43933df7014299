"""Directory helpers for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_path_and_filesystem(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    path, fs = get_path_and_filesystem(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()
