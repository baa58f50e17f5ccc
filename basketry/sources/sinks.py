"""Publishing sinks.

Results are written by the executors as Parquet (or CSV), never collected to
the driver. A published result has a live copy, replaced on every run, and a
dated copy per run named ``<name>_YYYY-MM-DD-HH-MM-SS``. The dated copy is
written first, and the live one is replaced only by a complete new folder, so a
failed run leaves the last live result as it was. :func:`read_published` finds
it even if a run stopped in the middle of the replacement.
"""

from __future__ import annotations

import datetime as dt

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from basketry.sources.files import current_folder, is_missing, replace_folder
from basketry.sources.readers import CSV


def publish(df: DataFrame, path: str) -> None:
    """Replace the result at ``path``."""
    replace_folder(df.sparkSession, path, df.write.parquet)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The live result at ``path``."""
    return spark.read.parquet(current_folder(spark, path))


def dated_name(name: str, run_ts: dt.datetime) -> str:
    return f"{name}_{run_ts.strftime('%Y-%m-%d-%H-%M-%S')}"


class Published(NamedTuple):
    """Where a publish wrote: the live result and this run's dated copy."""

    live: str
    dated: str


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if is_missing(error):
            return False
        raise


def publish_with_backup(
    df: DataFrame,
    name: str,
    root: str,
    backup_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> Published:
    """Write a dated copy of ``df``, then replace the live result from it.

    The result is computed once: the live copy is rewritten from the dated
    files, so both copies hold the same rows. A run never overwrites an
    earlier run's dated copy; when two runs fall in the same second, the later
    one takes the next free second. The dated copy is never replaced
    afterwards, so readers of it are not disturbed by later runs.
    """
    spark: SparkSession = df.sparkSession
    run_ts = (run_ts or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
    backup_root = (backup_root or root).rstrip("/")
    dated = f"{backup_root}/{dated_name(name, run_ts)}"
    while _exists(spark, dated):
        run_ts += dt.timedelta(seconds=1)
        dated = f"{backup_root}/{dated_name(name, run_ts)}"
    df.write.mode("overwrite").parquet(dated)
    live = f"{root.rstrip('/')}/{name}"
    publish(spark.read.parquet(dated), live)
    return Published(live, dated)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header; fails if ``path`` exists.

    ``single_file`` funnels the rows through one task and is meant only for
    small reports; large outputs are written in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (or replace) a Parquet table, optionally partitioned."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    replace_folder(df.sparkSession, path, writer.parquet)
