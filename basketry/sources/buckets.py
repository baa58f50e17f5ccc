"""Orders and their lines stored in buckets of their common key, so that joins on it move no rows.

Spark knows about buckets only from its catalog. The number of buckets is part
of the folder's name, ``<table>.buckets=<n>``, so every session can declare the
table by itself, without a shared metastore and without guessing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import schemas
from basketry.sources.files import complete_folders, exists

KEYS = {"shop_orders": "order_id", "order_lines": "order_id"}


def _declared(folder: str, name: str) -> str:
    return f"basketry_{name}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def store_in_buckets(df: DataFrame, data_dir: str, name: str, buckets: int) -> None:
    """Write the table ``name`` in buckets to the folder of tables ``data_dir``; fails if it is there already.

    Each bucket is one sorted file, so choose their number such that a file
    fits a task. Tables that are joined need the same number.
    """
    folder = f"{data_dir.rstrip('/')}/{name}.buckets={buckets}"
    if exists(df.sparkSession, folder):
        raise FileExistsError(folder)
    key = KEYS[name]
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.option("path", folder).saveAsTable(_declared(folder, name))


def read_buckets(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table ``name`` if ``data_dir`` holds it in buckets, declared in the session's catalog; else None."""
    found = complete_folders(spark, data_dir.rstrip("/"), f"{name}.buckets=")
    if not found:
        return None
    if len(found) > 1:
        raise ValueError(f"{data_dir} holds {name} in buckets more than once: {sorted(found.values())}")
    [(buckets, folder)] = found.items()
    key, table = KEYS[name], _declared(folder, name)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLES[name])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return spark.table(table)
