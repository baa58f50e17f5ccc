"""Streaming jobs: batching, restart after a stop and replay of an unfinished batch."""

import datetime as dt
import os
import re
import shutil

import pyarrow.parquet as pq

from basketry.operators import clicks as ck
from basketry.plans.order_lines import read_keyed_lines
from basketry.sources import schemas
from basketry.streaming import sessions as st
from tests.conftest import data_dir


def split_table(name: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def batch_clicks(spark):
    sessions = spark.read.schema(schemas.WEB_SESSIONS).parquet(os.path.join(data_dir("sf0.001"), "web_sessions.parquet"))
    return ck.visitor_product_clicks(sessions.where("session_date >= DATE'2018-01-01'"))


def test_click_counts_survive_restart_and_replay(spark, scratch):
    src = os.path.join(scratch, "src")
    parts = split_table("web_sessions", os.path.join(scratch, "staging"), 3)
    os.makedirs(src)
    for p in parts[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    table, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    st.run_to_end(st.start_visitor_clicks(st.session_stream(spark, src, max_files_per_trigger=1), table, ckpt, snapshot_every=2))
    os.link(parts[2], os.path.join(src, os.path.basename(parts[2])))
    st.run_to_end(st.start_visitor_clicks(st.session_stream(spark, src, max_files_per_trigger=1), table, ckpt, snapshot_every=2))
    expected = sorted(tuple(r) for r in batch_clicks(spark).collect())
    assert sorted(tuple(r) for r in st.current_visitor_clicks(spark, table).collect()) == expected
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    st.run_to_end(st.start_visitor_clicks(st.session_stream(spark, src, max_files_per_trigger=1), table, ckpt, snapshot_every=2))
    assert sorted(tuple(r) for r in st.current_visitor_clicks(spark, table).collect()) == expected


def test_order_line_ingest_drops_redelivered_copies(spark, scratch):
    src = os.path.join(scratch, "lines")
    parts = split_table("order_lines", os.path.join(scratch, "staging"), 2)
    os.makedirs(src)
    for i, p in enumerate(parts + parts):
        os.link(p, os.path.join(src, f"delivery-{i}.parquet"))
    target, ckpt = os.path.join(scratch, "keyed"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(schemas.ORDER_LINES).option("maxFilesPerTrigger", 1).parquet(src)

    from basketry.plans.order_lines import upsert_order_lines

    q = stream.writeStream.foreachBatch(lambda b, i: upsert_order_lines(spark, b, target)).option(
        "checkpointLocation", ckpt).trigger(availableNow=True).start()
    st.run_to_end(q)
    got = read_keyed_lines(spark, target)
    expected = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_lines.parquet")).distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.groupBy("order_id", "line_no").count().where("count > 1").count() == 0


def test_batch_table_snapshots_and_replays(spark, scratch):
    from basketry.streaming.batch_table import BatchTable

    table = BatchTable(spark, os.path.join(scratch, "t"), ["k"], "n", snapshot_every=2)
    expected = {}
    for batch_id in range(6):
        rows = [(f"k{(batch_id + j) % 4}", 1) for j in range(batch_id + 1)]
        for k, n in rows:
            expected[k] = expected.get(k, 0) + n
        df = spark.createDataFrame(rows, "k string, n bigint")
        table.write_batch(df, batch_id)
        if batch_id == 4:
            table.write_batch(df, batch_id)
    assert table.latest_snapshot() == 4
    assert {r.k: r.n for r in table.read().collect()} == expected
    pairs = BatchTable(spark, os.path.join(scratch, "p"), ["a", "b"], None, snapshot_every=1)
    for batch_id in range(3):
        pairs.write_batch(spark.createDataFrame([("x", "1"), ("y", str(batch_id))], "a string, b string"), batch_id)
    assert sorted(tuple(r) for r in pairs.read().collect()) == [("x", "1"), ("y", "0"), ("y", "1"), ("y", "2")]


def test_sessions_stored_by_date_stream_like_one_file(spark, scratch):
    sessions = spark.read.schema(schemas.WEB_SESSIONS).parquet(os.path.join(data_dir("sf0.001"), "web_sessions.parquet"))
    by_date = sessions.where("session_date >= DATE'2018-06-01'")
    by_date.repartition("session_date").write.partitionBy("session_date").parquet(os.path.join(scratch, "web_sessions.parquet"))
    got = st.streaming_visitor_clicks(spark, scratch)
    expected = ck.visitor_product_clicks(by_date)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_funnel_counts_late_days_and_repeated_deliveries_once(spark, scratch):
    from basketry.streaming.funnel import streaming_daily_funnel

    sessions = spark.read.schema(schemas.WEB_SESSIONS).parquet(os.path.join(data_dir("sf0.001"), "web_sessions.parquet"))
    days = sessions.where("session_date BETWEEN DATE'2018-03-01' AND DATE'2018-03-06'")
    work, source = os.path.join(scratch, "work"), os.path.join(scratch, "web_sessions.parquet")

    def deliver(rows):
        rows.coalesce(1).write.mode("append").partitionBy("session_date").parquet(source)
        return sorted(map(tuple, streaming_daily_funnel(spark, scratch, work).collect()))

    deliver(days.where("session_date > DATE'2018-03-03' AND visit_number > 1"))
    everything = deliver(days.where("session_date <= DATE'2018-03-03' OR visit_number <= 1"))
    assert sum(r[1] for r in everything) == days.select("session_date", "visitor_id", "visit_number", "visit_start").distinct().count()
    assert deliver(days.where("visit_number = 1")) == everything
    once = streaming_daily_funnel(spark, scratch, os.path.join(scratch, "other"))
    assert sorted(map(tuple, once.collect())) == everything


def test_batch_table_needs_no_folders_older_than_its_snapshot(spark, scratch):
    from basketry.streaming.batch_table import BatchTable

    table = BatchTable(spark, os.path.join(scratch, "t"), ["k"], "n", snapshot_every=2)
    for batch_id in range(5):
        table.write_batch(spark.createDataFrame([("a", 1)], "k string, n bigint"), batch_id)
    for batch_id in range(4):
        shutil.rmtree(os.path.join(scratch, "t", "deltas", f"batch={batch_id}"))
    os.makedirs(os.path.join(scratch, "t", "snapshots", "upto=6"))  # as an unfinished write leaves it
    assert [tuple(r) for r in table.read().collect()] == [("a", 5)]


def test_a_delivery_searches_only_its_own_months(spark, scratch):
    from basketry.plans.order_lines import order_lines_upsert, upsert_order_lines

    target = os.path.join(scratch, "keyed")
    table = order_lines_upsert(spark, data_dir("sf0.001"), target)
    before = table.count()
    again = spark.read.schema(schemas.ORDER_LINES).parquet(os.path.join(data_dir("sf0.001"), "order_lines.parquet"))
    upsert_order_lines(spark, again, target)
    assert read_keyed_lines(spark, target).count() == before
    month = read_keyed_lines(spark, target, [dt.date(2018, 3, 1), None])
    assert {os.path.basename(os.path.dirname(f)) for f in month.inputFiles()} >= {"booking_month=2018-03-01"}
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*booking_month", plan)
    assert month.count() == again.distinct().where("txn_time IS NULL OR date_trunc('month', txn_time) = '2018-03-01'").count()


def test_carts_are_taken_back_by_late_orders(spark, scratch):
    from basketry.streaming.carts import streaming_abandoned_carts

    # Made-up visits for the test.
    def visit(visitor, *hits):
        rows = [(i, dt.datetime(2018, 5, d, h), (tx,) if tx else None, (action, None), [(p,)] if p else None) for i, (d, h, action, p, tx) in enumerate(hits)]
        return dt.date(2018, 5, hits[0][0]), visitor, 1, dt.datetime(2018, 5, hits[0][0]), rows

    source, work = os.path.join(scratch, "web_sessions.parquet"), os.path.join(scratch, "work")

    def deliver(*visits):
        spark.createDataFrame(list(visits), schemas.WEB_SESSIONS).coalesce(1).write.mode("append").parquet(source)
        return {(r.visitor_id, r.product_id, r.carted_at.day) for r in streaming_abandoned_carts(spark, scratch, work).collect()}

    add, remove = "Add to Cart", "Remove from Cart"
    first = visit("a", (1, 23, add, "p", None), (2, 1, add, "q", None)), visit("b", (3, 5, add, "p", None))
    assert deliver(*first) == {("a", "p", 1), ("a", "q", 2), ("b", "p", 3)}
    assert deliver(visit("b", (4, 5, None, None, "77")), visit("b", (9, 1, add, "p", None))) == {("a", "p", 1), ("a", "q", 2), ("b", "p", 9)}
    assert deliver(visit("a", (2, 2, remove, "q", None)), *first) == {("a", "p", 1), ("b", "p", 9)}
    assert deliver(visit("a", (2, 0, None, None, "78"))) == {("b", "p", 9)}


def test_trends_of_new_days_follow_from_kept_summaries(spark, scratch):
    from basketry.plans.visits import trending_products

    sessions = spark.read.schema(schemas.WEB_SESSIONS).parquet(os.path.join(data_dir("sf0.001"), "web_sessions.parquet"))
    sessions = sessions.where("session_date < DATE'2018-02-01'").cache()
    for part, condition in (("old", "session_date <= DATE'2018-01-20'"), ("new", "session_date > DATE'2018-01-12'"), ("all", "true")):
        sessions.where(condition).write.parquet(os.path.join(scratch, part, "web_sessions.parquet"))

    def lists(part, state):
        return sorted(map(tuple, trending_products(spark, os.path.join(scratch, part), os.path.join(scratch, state), scratch).collect()))

    whole, before = lists("all", "once"), lists("old", "kept")
    assert before == [r for r in whole if r[0] <= dt.date(2018, 1, 20)] and len(whole) > len(before) > 0
    assert lists("new", "kept") == whole  # sessions of kept days are gone or there, and aren't read
    assert lists("new", "kept") == whole
