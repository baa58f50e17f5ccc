"""Jobs over web visits: the funnel of every product, trending products, and clicks that are likely to end in an order."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import likelihood, visits
from basketry.runtime import output_root, scratch_path
from basketry.sources import sinks
from basketry.sources.files import current_folder, exists, replace_folder
from basketry.sources.readers import read_table

LEARN_BEFORE = "2018-06-01"
SUMMARY = "visitor_id string, product_id string, day date"


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many visits went from click to cart to order, in that order."""
    return visits.product_funnel(read_table(spark, data_dir, "web_sessions"), read_table(spark, data_dir, "order_lines"))


def _kept_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Days that have a summary; as many as the calendar has."""
    if not exists(spark, path):
        return []
    return sorted(r.day for r in spark.read.schema(SUMMARY).parquet(path).select("day").distinct().collect())


def trending_products(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, publish_root: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Job: for every day, the twenty products that gained most visitors against the week before, published as ``trending``.

    A summary of each day and its list are kept in ``state_dir``. A later run
    with the same folder reads only the sessions of newer days, and the
    summaries of the two weeks that their lists depend on.
    """
    state = state_dir or scratch_path(spark, "trending")
    summaries, lists = f"{state}/days", f"{state}/lists"
    kept, sessions = _kept_days(spark, summaries), read_table(spark, data_dir, "web_sessions")
    if kept:
        sessions = sessions.where(F.col("session_date") > F.lit(kept[-1]))
    new = sessions.select(F.col("session_date").alias("day")).distinct()
    # The row without a product marks a day as kept even if nothing was clicked.
    marks = new.select(F.lit(None).cast("string").alias("visitor_id"), F.lit(None).cast("string").alias("product_id"), "day")
    added = visits.daily_visitors(sessions).select("visitor_id", "product_id", "day").unionByName(marks)
    added.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(summaries)
    days = _kept_days(spark, summaries)
    first = days[0] + dt.timedelta(2 * visits.TREND_DAYS - 1) if days else None
    due = [(d,) for d in days[len(kept) :] if d >= first]
    table = "day date, rank int, product_id string, visitors bigint, visitors_before bigint"
    if due:
        since = due[0][0] - dt.timedelta(2 * visits.TREND_DAYS - 1)
        daily = spark.read.schema(SUMMARY).parquet(summaries).where((F.col("day") >= F.lit(since)) & F.col("product_id").isNotNull())
        visits.trending(daily, spark.createDataFrame(due, "day date")).coalesce(1).write.mode("append").parquet(lists)
    every = spark.read.schema(table).parquet(lists) if exists(spark, lists) else spark.createDataFrame([], table)
    return spark.read.parquet(sinks.publish_with_backup(every, "trending", publish_root or output_root(spark), run_ts=run_ts).dated)


def purchase_likelihood(
    spark: SparkSession,
    data_dir: str,
    learn_before: str = LEARN_BEFORE,
    model_dir: str | None = None,
    publish_root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Job: how likely each product clicked since ``learn_before`` is bought in its visit, published as ``likelihood``.

    The model learns from the visits before that date and is kept in
    ``model_dir``. A later run with the same folder and date scores new visits
    with it and reads neither earlier visits nor order lines.
    """
    sessions, split = read_table(spark, data_dir, "web_sessions"), F.lit(dt.date.fromisoformat(learn_before))
    kept = f"{model_dir or scratch_path(spark, 'likelihood')}/before-{learn_before}"
    if not exists(spark, current_folder(spark, kept)):
        earlier = sessions.where(F.col("session_date") < split)
        bought = likelihood.bought_products(earlier, read_table(spark, data_dir, "order_lines"))
        model = likelihood.fit(likelihood.clicked_products(earlier), bought)
        replace_folder(spark, kept, model.write().save)
    model = LogisticRegressionModel.load(current_folder(spark, kept))
    scored = likelihood.score(likelihood.clicked_products(sessions.where(F.col("session_date") >= split)), model)
    return spark.read.parquet(sinks.publish_with_backup(scored, "likelihood", publish_root or output_root(spark), run_ts=run_ts).dated)
