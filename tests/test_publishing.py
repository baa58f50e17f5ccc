"""Publishing with dated copies, CSV output and the readers."""

import csv
import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketry.operators import clicks
from basketry.plans import bestsellers
from basketry.sources import buckets, files, readers, sinks
from basketry.streaming import funnel
from tests.compare import normalise
from tests.conftest import data_dir
from tests.test_plans import executed_plan


def test_publish_keeps_dated_copies_and_replaces_the_live_result(spark, scratch):
    v1 = spark.createDataFrame([(1, "v1")], "k int, v string")
    v2 = spark.createDataFrame([(1, "v2")], "k int, v string")
    first = sinks.publish_with_backup(v1, "x", scratch, run_ts=dt.datetime(2018, 6, 1))
    live, dated = sinks.publish_with_backup(v2, "x", scratch, run_ts=dt.datetime(2018, 6, 2))
    assert [r.v for r in spark.read.parquet(live).collect()] == ["v2"]
    assert dated.endswith("x_2018-06-02-00-00-00") and first.dated.endswith("x_2018-06-01-00-00-00")
    assert [r.v for r in spark.read.parquet(f"{scratch}/x_2018-06-01-00-00-00").collect()] == ["v1"]
    assert [r.v for r in spark.read.parquet(f"{scratch}/x_2018-06-02-00-00-00").collect()] == ["v2"]


def test_csv_round_trip_and_no_overwrite(spark, scratch):
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "id string, n string")
    path = os.path.join(scratch, "out.csv")
    sinks.write_csv(df, path, single_file=True)
    back = readers.scan_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == [("a", "1"), ("b", "2")]
    assert sorted(tuple(r) for r in readers.scan_format(spark, path, "csv").collect()) == [("a", "1"), ("b", "2")]
    with pytest.raises(AnalysisException):
        sinks.write_csv(df, path)


def test_stream_source_names_exactly_one_file(spark, scratch):
    df = spark.createDataFrame([(1,)], "k int")
    df.coalesce(1).write.parquet(os.path.join(scratch, "t.parquet"))
    folder = os.path.join(scratch, "t.parquet")
    [file] = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert readers.stream_source(spark, os.path.join(folder, file)).endswith(".parque[t]")
    assert readers.stream_source(spark, folder) == folder


def test_a_failed_publish_leaves_the_last_result(spark, scratch):
    path = os.path.join(scratch, "live")
    sinks.publish(spark.createDataFrame([(1,)], "k int"), path)
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("k")), path)
    assert [r.k for r in spark.read.parquet(path).collect()] == [1]
    sinks.publish(spark.createDataFrame([(2,)], "k int"), path)
    assert [r.k for r in spark.read.parquet(path).collect()] == [2]


def test_standard_csv_comes_back_unchanged(spark, scratch):
    rows = [("a", '12" pan, large', "back\\slash"), ("b", "line\nbreak", 'say ""so""')]
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([("id", "name", "note"), *rows])
    back = readers.read_text_extract(spark, path, ["id", "name", "note"], multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == rows
    copy = os.path.join(scratch, "copy.csv")
    sinks.write_csv(back.filter("id = 'a'"), copy)
    assert [tuple(r) for r in readers.scan_csv(spark, copy).collect()] == rows[:1]


def test_sql_view_registers_inputs_and_result(spark):
    orders = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    out = readers.sql_view(spark, "SELECT v FROM shop_orders_view WHERE id > 1", "later_orders", shop_orders_view=orders)
    assert [r.v for r in out.collect()] == ["b"]
    assert [r.v for r in spark.table("later_orders").collect()] == ["b"]


def test_runs_in_the_same_second_keep_their_own_dated_copies(spark, scratch):
    ts = dt.datetime(2018, 6, 1, 12, 0, 0)
    a = sinks.publish_with_backup(spark.createDataFrame([(1,)], "k int"), "y", scratch, run_ts=ts)
    held = spark.read.parquet(a.dated)
    b = sinks.publish_with_backup(spark.createDataFrame([(2,)], "k int"), "y", scratch, run_ts=ts)
    assert a.dated != b.dated and b.dated.endswith("y_2018-06-01-12-00-01")
    assert [r.k for r in held.collect()] == [1]
    assert [r.k for r in spark.read.parquet(b.live).collect()] == [2]


@pytest.mark.parametrize("moves", [0, 1])
def test_a_run_that_stops_while_replacing_leaves_a_readable_result(spark, scratch, monkeypatch, moves):
    path, done, move = os.path.join(scratch, "live"), [], files._move
    sinks.publish(spark.createDataFrame([(1,)], "k int"), path)

    def stop_after(*args):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(args)
        return move(*args)

    monkeypatch.setattr(files, "_move", stop_after)
    with pytest.raises(KeyboardInterrupt):
        sinks.publish(spark.createDataFrame([(2,)], "k int"), path)
    monkeypatch.undo()
    assert os.path.exists(path) == (moves == 0)
    assert [r.k for r in sinks.read_published(spark, path).collect()] == [1 + moves]
    sinks.publish(spark.createDataFrame([(3,)], "k int"), path)
    assert [r.k for r in sinks.read_published(spark, path).collect()] == [3]


def test_joins_of_bucketed_orders_move_no_rows(spark, scratch):
    source = data_dir("sf0.01")
    for name in ("departments", "product_groups", "products", "shop_users"):
        readers.read_table(spark, source, name).write.parquet(f"{scratch}/{name}.parquet")
    for name in buckets.KEYS:
        buckets.store_in_buckets(readers.read_table(spark, source, name), scratch, name, 4)
        with pytest.raises(FileExistsError):
            buckets.store_in_buckets(readers.read_table(spark, source, name), scratch, name, 4)

    def bought(folder):
        return clicks.user_order_products(*(readers.read_table(spark, folder, n) for n in ("shop_orders", "order_lines")), "2018-01-01")

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(bought(scratch))
        assert "SortMergeJoin" in plan and "Exchange" not in plan and "Exchange" in executed_plan(bought(source))
        assert normalise(bought(scratch).collect()) == normalise(bought(source).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert normalise(bestsellers.enrich_order_lines(spark, scratch).collect()) == normalise(bestsellers.enrich_order_lines(spark, source).collect())


def test_the_funnel_of_no_sessions_is_empty(spark, scratch):
    readers.read_table(spark, data_dir("sf0.001"), "web_sessions").limit(0).write.parquet(f"{scratch}/web_sessions.parquet")
    assert funnel.streaming_daily_funnel(spark, scratch, f"{scratch}/work").count() == 0
