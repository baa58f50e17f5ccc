"""Readers for the shop's tables.

Every table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files); orders and their lines may be stored in buckets instead
(:mod:`.buckets`). Reads always use the declared schema, so Catalyst sees exact types and
pushes filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources import buckets, schemas
from basketry.sources.files import exists, is_folder

# Standard CSV doubles the quotes inside a quoted field; a backslash is an ordinary character.
CSV = {"header": True, "escape": '"'}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop tables with its declared schema."""
    if name in buckets.KEYS and not exists(spark, table_path(data_dir, name)):
        stored = buckets.read_buckets(spark, data_dir, name)
        if stored is not None:
            return stored
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV with a header line; without a schema every column is text."""
    reader = spark.read.options(**CSV)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_format(spark: SparkSession, path: str, fmt: str = "csv", **options) -> DataFrame:
    """Read any format Spark knows (json, orc, csv, parquet, text ...)."""
    if fmt == "csv":
        options = CSV | options
    return spark.read.format(fmt).options(**options).load(path)


def read_sessions(
    spark: SparkSession, data_dir: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Web sessions with ``session_date`` in ``[start, end]``.

    The bound is a plain comparison on the date column: it becomes a partition
    filter when the sessions are stored partitioned by date, and a pushed
    row-group filter otherwise, so only the shards of the range are read.
    """
    sessions = read_table(spark, data_dir, "web_sessions")
    return sessions.where(
        (F.col("session_date") >= F.lit(_as_date(start)))
        & (F.col("session_date") <= F.lit(_as_date(end)))
    )


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def stream_source(spark: SparkSession, path: str) -> str:
    """A path for Structured Streaming's file source that names exactly ``path``.

    The file source lists a folder, with its partition columns, but rejects a
    single file given as is. The file's name written as a glob (its last
    character as a one-letter class) matches that one file.
    """
    path = path.rstrip("/")
    if is_folder(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def sql_view(spark: SparkSession, sql: str, name: str | None = None, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered under the given names.

    Each keyword argument is registered as a temporary view first; the
    result is registered as ``name`` (replacing an older view) when given.
    """
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    out = spark.sql(sql)
    if name:
        out.createOrReplaceTempView(name)
    return out


def read_text_extract(spark: SparkSession, path: str, columns: list[str], fmt: str = "csv", multi_line: bool = False) -> DataFrame:
    """Read an all-text extract, taking the named columns by header name.

    CSV is read with its header and no type inference, so every value stays
    text exactly as delivered; other formats are cast to text. An unquoted
    empty field is NULL and a quoted empty field ("") is the empty string:
    the NULL marker is set to a character that never occurs, because Spark's
    default marker (the empty string) would turn both into NULL. Columns are
    matched by name, so their order in the file does not matter, and a
    missing column fails the read. Fields with line breaks need
    ``multi_line``, which reads each file in one task.
    """
    if fmt == "csv":
        reader = spark.read.options(**CSV).option("multiLine", multi_line).option("inferSchema", False).option("nullValue", "\u0000")
        raw = reader.csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"extract at {path} lacks columns {missing}")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in columns])
