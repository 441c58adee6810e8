"""Native file concatenation on file systems such as HDFS, so that no data passes through Spark."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def can_concatenate(spark: SparkSession, location: str) -> bool:
    """Return whether the file system supports native concatenation, or False if Hadoop cannot open it."""
    try:
        filesystem, path = hadoop_path(spark, location)
        return filesystem.hasPathCapability(path, _CONCAT_CAPABILITY)
    except Py4JJavaError:
        return False


def concatenate(spark: SparkSession, parts: Sequence[str], location: str) -> None:
    """Concatenate ``parts`` in order into a new file. They must be in the target's folder and may be deleted."""
    filesystem, target_path = hadoop_path(spark, location)
    part_paths = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(parts)
    )
    for index, part in enumerate(parts):
        part_paths[index] = hadoop_path(spark, part)[1]
    # Some file systems append to the target and others overwrite it. An empty target gives the same result on both.
    filesystem.create(target_path).close()
    filesystem.concat(target_path, part_paths)


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
