"""Folders of any file system that Spark reads, through Hadoop's own interface."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from basketry.runtime import scratch_path


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    where, files = _located(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    where, files = _located(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


class ScratchTable:
    """``rows`` written to a new scratch folder, and :meth:`remove`, which deletes that folder and no other."""

    def __init__(self, rows: DataFrame, name: str):
        self._spark = rows.sparkSession
        self._path = scratch_path(self._spark, name)
        rows.write.parquet(self._path)
        self.rows = self._spark.read.parquet(self._path)

    def remove(self) -> None:
        where, files = _located(self._spark, self._path)
        files.delete(where, True)


def complete_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Folders ``<prefix><number>`` under ``path`` whose write was finished, by number.

    Spark marks a finished write with a ``_SUCCESS`` file.
    """
    where, files = _located(spark, path)
    if not files.exists(where):
        return {}
    found = {}
    for status in files.listStatus(where):
        name = status.getPath().getName()
        number = name.removeprefix(prefix)
        if name.startswith(prefix) and number.isdigit() and files.exists(_located(spark, f"{path}/{name}/_SUCCESS")[0]):
            found[int(number)] = f"{path}/{name}"
    return found


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is at its path, and not for any other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _move(spark: SparkSession, source: str, target: str) -> bool:
    where, files = _located(spark, source)
    return files.rename(where, _located(spark, target)[0])


def _beside(path: str) -> tuple[str, str]:
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, then put it in the place of ``path``.

    What was there stays until the new folder is complete, and remains beside
    it under a name that begins with ``_replaced-``; remove those as your
    retention rules say. Between moving the old folder away and the new one in,
    an empty file tells :func:`current_folder` which folder is complete, so a
    run that stops there loses nothing.
    """
    parent, name = _beside(path)
    run = uuid.uuid4().hex[:12]
    staged, replaced = f"{parent}/_staged-{name}-{run}", f"{parent}/_replaced-{name}-{run}"
    write(staged)
    record, files = _located(spark, f"{parent}/_commit-{name}-{time.time_ns()}-{run}")
    held = exists(spark, path)
    if held:
        files.createNewFile(record)
        if not _move(spark, path, replaced):
            raise OSError(f"can't move {path} aside")
    if not _move(spark, staged, path):
        if held:
            _move(spark, replaced, path)
        raise OSError(f"can't put {staged} in the place of {path}")
    if held:
        files.delete(record, False)


def current_folder(spark: SparkSession, path: str) -> str:
    """Where the last complete result of ``path`` is, also while or after a run stopped halfway through replacing it."""
    parent, name = _beside(path)
    where, files = _located(spark, parent)
    if exists(spark, path) or not files.exists(where):
        return path
    names = [status.getPath().getName() for status in files.listStatus(where)]
    commits = [m for m in (re.fullmatch(rf"_commit-{re.escape(name)}-(\d+)-([0-9a-f]+)", n) for n in names) if m]
    for commit in sorted(commits, key=lambda m: int(m[1]), reverse=True):
        for folder in (f"_staged-{name}-{commit[2]}", f"_replaced-{name}-{commit[2]}"):
            if folder in names:
                return f"{parent}/{folder}"
    return path
