"""Binary files in the folders that driver and executors share, opened from inside tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from eventide.session import run_folder


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, as a full URI: without a scheme, tasks would take a path for one on their own disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(run_folder(spark, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as file:/a, hdfs://host/a or s3://bucket/a."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, partition: int, suffix: str) -> tuple[str, NativeFile]:
    """A new file for one attempt of a task; a retried task writes another one."""
    path = f"{folder}/part-{partition:05d}-{uuid.uuid4().hex}{suffix}"
    system, local = resolve(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local, compression=None)


def open_file(path: str) -> NativeFile:
    """The file at `path`, for reads at any position."""
    system, local = resolve(path)
    return system.open_input_file(local)
