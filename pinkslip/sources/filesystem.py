"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system that Spark supports."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_file_names(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the names of the files under ``folder`` that match ``glob``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{glob}")
    return [
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.create(hadoop_path).close()
