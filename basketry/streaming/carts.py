"""Products left in carts, kept current from streamed sessions.

Sessions may arrive late by any time, and must count in full. So nothing is
held in memory until a timer fires: each micro-batch adds its cart and order
events to a table stored by day, and the days whose carts they can change are
decided again from that table. A late order or removal takes a cart back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.visits import abandoned_carts, cart_events
from basketry.runtime import scratch_path
from basketry.sources.files import exists
from basketry.sources.readers import stream_source, table_path
from basketry.streaming.sessions import run_to_end, session_stream

CARTS = "visitor_id string, product_id string, carted_at timestamp, day date"


def take_in(batch: DataFrame, events: str, carts: str) -> None:
    """Add a batch of sessions to the table of ``events`` and decide the ``carts`` of the days it touches again."""
    spark, found = batch.sparkSession, cart_events(batch)
    found.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(events)
    # Days are as many as the calendar has, whatever the number of sessions.
    days = {r.day for r in found.select("day").distinct().collect()}
    if not days:
        return
    one = dt.timedelta(1)
    touched = sorted(days | {d - one for d in days})
    read = sorted(set(touched) | {d + one for d in touched})
    stored = spark.read.schema(found.schema).parquet(events).where(F.col("day").isin(read))
    left = abandoned_carts(stored).where(F.col("day").isin(touched))
    # A row without a visitor makes sure that a day is replaced even if no cart is left.
    marks = spark.createDataFrame([(None, None, None, d) for d in touched], CARTS)
    renewed = left.unionByName(marks).hint("rebalance", "day")
    renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(carts)


def streaming_abandoned_carts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Take in all sessions that have arrived and return the carts that visitors left without ordering.

    A later run with the same ``work_dir`` goes on where the last one stopped.
    A batch that is taken in twice after a stop adds only rows that are there.
    """
    work = work_dir or scratch_path(spark, "abandoned_carts")
    stream = session_stream(spark, stream_source(spark, table_path(data_dir, "web_sessions")), since=None)
    writer = stream.writeStream.foreachBatch(lambda batch, _: take_in(batch, f"{work}/events", f"{work}/carts"))
    run_to_end(writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    if not exists(spark, f"{work}/carts"):  # no cart was ever filled
        return spark.createDataFrame([], CARTS).drop("day")
    return spark.read.schema(CARTS).parquet(f"{work}/carts").where(F.col("visitor_id").isNotNull()).drop("day")
