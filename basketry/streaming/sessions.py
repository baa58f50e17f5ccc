"""Streaming jobs over web sessions and order lines.

Sessions (and order lines) are read with Structured Streaming's file source
and each micro-batch is folded into a table with ``foreachBatch``. Click
counts and transaction pairs go to a :class:`BatchTable`: each batch writes
its contribution to its own folder with overwrite, so a batch replayed after a
failure (same id, same input, by the checkpointed offsets) replaces its own
output instead of adding to it, and periodic snapshots keep reads short. No
unbounded aggregation state is held in the stream itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions import rules
from basketry.operators import clicks as ck
from basketry.plans.order_lines import read_keyed_lines, upsert_order_lines
from basketry.runtime import output_root, scratch_path
from basketry.sources import schemas, sinks
from basketry.sources.readers import read_table, stream_source, table_path
from basketry.streaming.batch_table import BatchTable

SINCE = "2018-01-01"
AS_OF = "2018-07-01"
# Files per micro-batch: bounds a batch's size when a backlog is taken in at once.
MAX_FILES_PER_TRIGGER = 1000


def session_stream(
    spark: SparkSession, path: str, since: str | None = SINCE, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Web sessions from ``since`` on (None: all), as a stream of the files under ``path``."""
    reader = spark.readStream.schema(schemas.WEB_SESSIONS).option("maxFilesPerTrigger", max_files_per_trigger)
    sessions = reader.parquet(path)
    return sessions if since is None else sessions.where(F.col("session_date") >= F.lit(rules.to_date_literal(since)))


SNAPSHOT_EVERY = 50


def click_table(spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_EVERY) -> BatchTable:
    """Click counts per (visitor, product), summed over batches."""
    return BatchTable(spark, path, ["visitor_id", "product_id"], "clicks", snapshot_every)


def transaction_table(spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_EVERY) -> BatchTable:
    """The set of (visitor, transaction id) pairs seen so far."""
    return BatchTable(spark, path, ["visitor_id", "transaction_id"], None, snapshot_every)


def _batch_writer(table: BatchTable, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(build(batch), batch_id)

    return write


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_visitor_clicks(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Fold each batch's click counts into the click-count table."""
    counts = click_table(stream.sparkSession, table, snapshot_every)
    writer = stream.writeStream.foreachBatch(_batch_writer(counts, ck.visitor_product_clicks)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_visitor_clicks(spark: SparkSession, table: str) -> DataFrame:
    """Click counts per (visitor, product) over all batches taken in so far."""
    return click_table(spark, table).read()


def start_visitor_transactions(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    pairs = transaction_table(stream.sparkSession, table, snapshot_every)
    writer = stream.writeStream.foreachBatch(_batch_writer(pairs, ck.visitor_transactions)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_visitor_transactions(spark: SparkSession, table: str) -> DataFrame:
    return transaction_table(spark, table).read()


def streaming_visitor_clicks(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Take in all sessions as a stream and return the maintained click counts."""
    work = work_dir or scratch_path(spark, "visitor_clicks_stream")
    stream = session_stream(spark, stream_source(spark, table_path(data_dir, "web_sessions")))
    run_to_end(start_visitor_clicks(stream, f"{work}/counts", f"{work}/checkpoint"))
    return current_visitor_clicks(spark, f"{work}/counts")


def streaming_visitor_transactions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Take in all sessions as a stream and return the maintained (visitor, transaction) set."""
    work = work_dir or scratch_path(spark, "visitor_tx_stream")
    stream = session_stream(spark, stream_source(spark, table_path(data_dir, "web_sessions")))
    run_to_end(start_visitor_transactions(stream, f"{work}/pairs", f"{work}/checkpoint"))
    return current_visitor_transactions(spark, f"{work}/pairs")


def streaming_order_lines_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Take in order lines as a stream into the keyed order-line table."""
    work = work_dir or scratch_path(spark, "order_lines_stream")
    target = f"{work}/order_lines"
    stream = (
        spark.readStream.schema(schemas.ORDER_LINES)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(stream_source(spark, table_path(data_dir, "order_lines")))
    )

    def ingest(batch: DataFrame, batch_id: int) -> None:
        upsert_order_lines(spark, batch, target)

    query = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    run_to_end(query)
    return read_keyed_lines(spark, target)


def publish_click_recommendations(
    spark: SparkSession, clicks_table: str, tx_table: str, data_dir: str, publish_root: str, since: str = SINCE, as_of: str = AS_OF
) -> str:
    """Score the maintained click counts against re-read orders and publish the pages."""
    from basketry.plans.clicks import build_click_scores

    user_orders = ck.user_order_products(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"), since)
    scores = build_click_scores(
        current_visitor_clicks(spark, clicks_table), current_visitor_transactions(spark, tx_table), user_orders, as_of
    )
    return sinks.publish_with_backup(ck.click_rank_pages(scores), "clicks_streaming", publish_root).dated


def streaming_click_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publish_root: str | None = None,
    publish_every: int = 0,
) -> DataFrame:
    """Keep click suggestions current from streamed sessions and re-read orders.

    Each batch adds its click counts and transaction pairs to the maintained
    tables. At the end of the run, and every ``publish_every`` batches if that is
    set, the suggestions are rescored against freshly read orders and republished.
    """
    work = work_dir or scratch_path(spark, "click_recs_stream")
    root = publish_root or output_root(spark)
    clicks_table, tx_table = f"{work}/counts", f"{work}/pairs"
    stream = session_stream(spark, stream_source(spark, table_path(data_dir, "web_sessions")))
    counts, pairs = click_table(spark, clicks_table), transaction_table(spark, tx_table)
    state = {"live": None, "last": None, "published": None}

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts.write_batch(ck.visitor_product_clicks(batch), batch_id)
            pairs.write_batch(ck.visitor_transactions(batch), batch_id)
        finally:
            batch.unpersist()
        state["last"] = batch_id
        if publish_every and batch_id % publish_every == 0:
            state["live"], state["published"] = publish_click_recommendations(spark, clicks_table, tx_table, data_dir, root), batch_id

    query = stream.writeStream.foreachBatch(fold).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    run_to_end(query)
    if state["live"] is None or state["published"] != state["last"]:
        state["live"] = publish_click_recommendations(spark, clicks_table, tx_table, data_dir, root)
    return spark.read.parquet(state["live"])
