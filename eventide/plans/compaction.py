"""Merging the small files that late arrivals leave in the bronze day folders.

Merged files are first written in full beside the table, with the list of the files that they stand for.
Only then are those moved out of the day folders and the merged ones moved in.  A run that fails before has
changed nothing.  One that fails during the moves is finished by the next run, before it looks for more.
"""

from __future__ import annotations

import heapq
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schemas import BRONZE

TARGET_BYTES = 128 * 1024 * 1024
_RUN = "_compaction-"  # names that start with _ are never read as data
_DAY = "day_folder"
_LIST = T.StructType(
    [T.StructField(_DAY, T.StringType()), T.StructField("file", T.StringType()), T.StructField("merged", T.IntegerType())]
)


def files_to_merge(sizes: dict[str, int], target: int) -> list[list[str]]:
    """Groups of files to merge so that no two of the remaining ones are together smaller than ``target``."""
    heap = [(size, [name]) for name, size in sorted(sizes.items())]
    heapq.heapify(heap)
    while len(heap) > 1:
        size, names = heapq.heappop(heap)
        if size + heap[0][0] >= target:
            heapq.heappush(heap, (size, names))
            break
        heapq.heapreplace(heap, (size + heap[0][0], names + heap[0][1]))
    return [names for _, names in heap if len(names) > 1]


class _Folders:
    """Listing and moving files on the table's own file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.system = self.path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def entries(self, folder: str) -> dict[str, int]:
        found = self.system.listStatus(self.path(folder)) if self.exists(folder) else []
        return {f.getPath().getName(): f.getLen() for f in found}

    def exists(self, path: str) -> bool:
        return self.system.exists(self.path(path))

    def move(self, source: str, folder: str, name: str) -> None:
        self.system.mkdirs(self.path(folder))
        if not self.system.rename(self.path(source), self.path(f"{folder}/{name}")):
            raise RuntimeError(f"could not move {source} into {folder}")


def _swap(spark: SparkSession, folders: _Folders, root: str, run: str) -> None:
    """Put the merged files of a run in place of those they stand for; what has been moved already stays so."""
    listed: dict[str, list] = {}
    for row in spark.read.schema(_LIST).parquet(f"{root}/{run}/list").collect():  # one row for each small file
        listed.setdefault(row[_DAY], []).append(row)
    for day, rows in sorted(listed.items()):
        for row in rows:
            if folders.exists(f"{root}/{_DAY}={day}/{row['file']}"):
                folders.move(f"{root}/{_DAY}={day}/{row['file']}", f"{root}/{run}/replaced/{_DAY}={day}", row["file"])
        for merged in sorted({row["merged"] for row in rows}):
            staged = f"{root}/{run}/merged/{_DAY}={day}/merged={merged}"
            for name in folders.entries(staged):
                if name.startswith("part-"):
                    folders.move(f"{staged}/{name}", f"{root}/{_DAY}={day}", f"{merged}-{name}")
    folders.system.create(folders.path(f"{root}/{run}/finished")).close()


def compact_folders(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES, schema: T.StructType = BRONZE) -> DataFrame:
    """Merge small files of a table partitioned by ``day_folder``; return the files replaced, by day.

    Afterwards no folder holds two files that together are smaller than ``target_bytes``, and a second run
    changes nothing.  All files of all folders are merged by one Spark job, in which each new file, smaller
    than the target, is one task's.  The replaced files stay in a ``_compaction-`` folder under ``root``,
    which readers skip, until whoever looks after the lake removes it.  Run one compaction of a table at a time,
    and let no other job write to it meanwhile.
    """
    root = root.rstrip("/")
    folders = _Folders(spark, root)
    for run in folders.entries(root):
        if run.startswith(_RUN) and folders.exists(f"{root}/{run}/list/_SUCCESS") and not folders.exists(f"{root}/{run}/finished"):
            _swap(spark, folders, root, run)
    replaced = spark.createDataFrame([], _LIST)
    while plan := _plan(folders, root, target_bytes):  # merged files can turn out smaller than their parts
        run = f"{_RUN}{uuid.uuid4().hex}"
        listed = spark.createDataFrame(plan, _LIST)
        paths = [f"{root}/{_DAY}={day}/{file}" for day, file, _ in plan]
        rows = spark.read.schema(schema).option("basePath", root).parquet(*paths).withColumn("file", F.col("_metadata.file_name"))
        merged = rows.join(listed, [_DAY, "file"]).drop("file").repartition(_DAY, "merged")
        merged.write.option("maxRecordsPerFile", 0).partitionBy(_DAY, "merged").parquet(f"{root}/{run}/merged")
        listed.coalesce(1).write.parquet(f"{root}/{run}/list")  # written last: with it, what is staged is complete
        _swap(spark, folders, root, run)
        replaced = replaced.union(listed)
    return replaced.select(_DAY, "file")


def _plan(folders: _Folders, root: str, target: int) -> list[tuple[str, str, int]]:
    """Every file to merge, with its day and the number of the file it goes into."""
    plan = []
    for name in sorted(folders.entries(root)):
        if name.startswith(f"{_DAY}="):
            sizes = {f: size for f, size in folders.entries(f"{root}/{name}").items() if not f.startswith(("_", "."))}
            for merged, files in enumerate(files_to_merge(sizes, target)):
                plan += [(name.removeprefix(f"{_DAY}="), file, merged) for file in files]
    return plan
