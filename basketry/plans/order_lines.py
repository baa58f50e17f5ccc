"""Order-line maintenance jobs: quarantine of unscorable lines and the keyed line table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from basketry.sources.files import is_missing
from basketry.operators import orders
from basketry.runtime import output_root, scratch_path
from basketry.sources import schemas, sinks
from basketry.sources.readers import read_table

MONTH = "booking_month"
KEYED_SCHEMA = StructType([*schemas.ORDER_LINES.fields, StructField(MONTH, DateType())])


def order_line_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Job: write order lines that cannot be scored, with their reason, to a quarantine table."""
    rejects = orders.order_line_rejects(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "products"),
    )
    path = quarantine_path or f"{output_root(spark)}/order_line_rejects"
    sinks.write_table(rejects, path)
    return spark.read.parquet(path)


def read_keyed_lines(spark: SparkSession, target_path: str, months: list[dt.date | None] | None = None) -> DataFrame | None:
    """The keyed order-line table, or only its ``months``; None when it does not exist yet."""
    try:
        table = spark.read.schema(KEYED_SCHEMA).parquet(target_path)
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    if months is not None:
        asked = F.col(MONTH).isin([m for m in months if m is not None])
        table = table.where(asked | F.col(MONTH).isNull() if None in months else asked)
    return table.select(*orders.ORDER_LINE_COLUMNS)


def upsert_order_lines(spark: SparkSession, delivered: DataFrame, target_path: str) -> None:
    """Merge delivered lines into the table keyed by (order_id, line_no).

    Only keys not yet present are appended, so delivering the same rows again,
    in any batches or order, or rerunning after a stop, leaves the table as it
    was. The table is stored by booking month. Copies of a line share theirs, so
    only the months of the delivery are searched, however old the table is.
    """
    month = orders.booking_month(F.col("txn_time")).alias(MONTH)
    # As many rows as the calendar has months, whatever the delivery holds.
    months = [r[0] for r in delivered.select(month).distinct().collect()]
    fresh = orders.new_order_lines(delivered, read_keyed_lines(spark, target_path, months))
    fresh.select("*", month).hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(target_path)


def order_lines_upsert(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Deliver every order line into the keyed table and return the table."""
    target = target_path or scratch_path(spark, "order_lines_keyed")
    upsert_order_lines(spark, read_table(spark, data_dir, "order_lines"), target)
    return read_keyed_lines(spark, target)
