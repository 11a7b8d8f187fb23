"""Folders of any file system that Spark can write to."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    folder, system = _opened(spark, path)
    return system.exists(folder)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what ``path`` holds; none where there is no such folder."""
    folder, system = _opened(spark, path)
    return [entry.getPath().getName() for entry in system.listStatus(folder)] if system.exists(folder) else []


def delete(spark: SparkSession, path: str) -> None:
    folder, system = _opened(spark, path)
    system.delete(folder, True)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder that Spark names, for tasks that read and write parts of files."""
    scheme, _, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    elif scheme == "dbfs":
        path = f"/dbfs/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace(":", "://", 1))
