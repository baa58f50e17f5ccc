"""Session-level helpers: shared folders, scratch paths and settings for large runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.basketry.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder. Only a local-mode
    session without the setting gets a private temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="basketry-ckpt-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/basketry/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where named jobs publish: ``spark.basketry.output.dir`` or a folder under the checkpoint root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/basketry-published"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later plans start from the written files instead of recomputing ``df``, so
    a lost executor costs a re-read, not a rerun of the upstream joins. Parquet
    keeps the copy compressed and lets each reader take only its columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Session settings for large runs. Adaptive execution re-plans from measured
# shuffle sizes: it coalesces small partitions, splits skewed ones in joins
# (the guest account's e-mail, the crawler visitor) and turns joins whose
# measured side is small into broadcasts. Runtime bloom filters let a
# selective join side (50 days of orders) filter the large side (all order
# lines) before its shuffle.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Sides up to this size, as measured in bytes, are broadcast.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "2000",
}


def apply_scale_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply :data:`SCALE_CONF` (and overrides) to a session's SQL settings."""
    for key, value in {**SCALE_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
