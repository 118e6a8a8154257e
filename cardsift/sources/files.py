"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the fully qualified path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Avoid a slow JVM call per entry by fetching all paths as one string: "{hdfs:/a/x,hdfs:/a/y}".
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(re.findall(r"/([^/]+)(?:,[\w+.-]+:(?=/)|}\Z)", text))


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list all files, including hidden ones, as sorted paths relative to ``folder``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)

    def walk(parent, prefix: str) -> Iterator[str]:
        for entry in file_system.listStatus(parent):
            path = entry.getPath()
            relative_path = prefix + path.getName()
            yield from (
                walk(path, f"{relative_path}/")
                if entry.isDirectory()
                else [relative_path]
            )

    return sorted(walk(hadoop_path, ""))


def size_on_disk(df: DataFrame) -> int:
    """Return the size in bytes of the files ``df`` reads, based on query plan statistics, or 0 if it reads none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        int(str(leaf.stats().sizeInBytes()))
        for leaf in sources
        if leaf.nodeName() == "LogicalRelation"
    )


def fits_size_threshold(df: DataFrame, config_key: str, times: int = 1) -> bool:
    """Return whether the files ``df`` reads total at most the size set by ``config_key`` multiplied by ``times``."""
    spark = df.sparkSession
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(config_key).strip().lower()
    ).groups()
    return size_on_disk(df) <= times * int(number) * 1024 ** [
        "",
        "k",
        "m",
        "g",
        "t",
        "p",
    ].index(unit)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit; fails if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by ``create_temp_folder``. No-op for any other path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
