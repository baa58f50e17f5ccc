"""The shop's daily funnel from visit to click, cart and order, kept current from streamed sessions.

Each micro-batch appends what it saw of its sessions to a table stored by day,
then counts the days it touched again, reading only their folders, and replaces
those days in the table of daily counts. A session's stages are combined over
all its rows when counted, so rows that are delivered or replayed twice, or
late, change nothing but what they add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.clicks import CLICK_ACTION
from basketry.runtime import scratch_path
from basketry.sources.files import exists
from basketry.sources.readers import stream_source, table_path
from basketry.streaming.sessions import run_to_end, session_stream

SESSION = ["session_date", "visitor_id", "visit_number", "visit_start"]
STAGES = ["clicked", "carted", "ordered"]
CART_ACTION = "Add to Cart"


def session_stages(sessions: DataFrame) -> DataFrame:
    """One row per session with the stages it reached, over all rows of the session."""
    actions = F.coalesce("hits.event.action", F.array().cast("array<string>"))
    orders = F.coalesce("hits.transaction.id", F.array().cast("array<string>"))
    reached = sessions.select(
        *SESSION,
        F.exists(actions, lambda a: a.eqNullSafe(CLICK_ACTION)).alias("clicked"),
        F.exists(actions, lambda a: a.eqNullSafe(CART_ACTION)).alias("carted"),
        F.exists(orders, lambda t: t.isNotNull()).alias("ordered"),
    )
    return combine(reached)


def combine(reached: DataFrame) -> DataFrame:
    return reached.groupBy(*SESSION).agg(*[F.max(s).alias(s) for s in STAGES])


def daily_counts(reached: DataFrame) -> DataFrame:
    """Sessions of each day, and how many of them reached each stage."""
    return combine(reached).groupBy("session_date").agg(
        F.count("*").alias("sessions"), *[F.count_if(F.col(s)).alias(s) for s in STAGES]
    )


def take_in(batch: DataFrame, seen: str, counts: str) -> None:
    """Add a batch of sessions to the table ``seen`` and renew the ``counts`` of its days."""
    spark = batch.sparkSession
    # The days of a batch are as many as the calendar has, whatever the number of sessions.
    days = [r.session_date for r in batch.select("session_date").distinct().collect()]
    if not days:
        return
    reached = session_stages(batch)
    reached.hint("rebalance", "session_date").write.mode("append").partitionBy("session_date").parquet(seen)
    stored = spark.read.schema(reached.schema).parquet(seen).where(F.col("session_date").isin(days))
    renewed = daily_counts(stored).coalesce(1)  # one row a day
    renewed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("session_date").parquet(counts)


def streaming_daily_funnel(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Take in all sessions that have arrived and return the maintained daily counts.

    A later run with the same ``work_dir`` goes on where the last one stopped.
    """
    work = work_dir or scratch_path(spark, "daily_funnel")
    stream = session_stream(spark, stream_source(spark, table_path(data_dir, "web_sessions")), since=None)
    writer = stream.writeStream.foreachBatch(lambda batch, _: take_in(batch, f"{work}/sessions", f"{work}/days"))
    run_to_end(writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    columns = "session_date date, sessions bigint, clicked bigint, carted bigint, ordered bigint"
    if not exists(spark, f"{work}/days"):  # no session has arrived yet
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{work}/days").select("session_date", "sessions", *STAGES)
