"""File system utilities that use the same Hadoop file systems and credentials as Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    spark_context = spark.sparkContext
    hadoop_path = getattr(spark_context._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark_context._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder's contents in bytes."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is missing, and return its fully qualified URI."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, matching how Spark reports file paths."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Only use this on folders created by the current run."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    file_system.delete(hadoop_path, True)
