"""Physical-plan checks: what each job asks Spark to do, not only what it returns."""

import contextlib
import io
import os

import pytest
from basketry.plans import bestsellers, clicks, histories
from basketry.sources import readers
from tests.conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

TOP_K = {
    "top_products_per_category": bestsellers.top_products_per_category,
    "top_categories_by_gender_age": bestsellers.top_categories_by_gender_age,
    "frequent_online": histories.frequent_online,
    "frequent_instore_by_card": histories.frequent_instore_by_card,
}


def executed_plan(df) -> str:
    """The physical plan that adaptive execution settled on, after running the job once."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(TOP_K))
def test_top_k_is_limited_before_the_shuffle(spark, name):
    plan = executed_plan(TOP_K[name](spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_top_click_pages_are_limited_before_the_shuffle(spark):
    from basketry.operators import clicks as ck

    plan = executed_plan(ck.click_rank_pages(clicks.click_scores(spark, data_dir("sf0.01"))))
    assert "WindowGroupLimit" in plan


def test_session_dates_prune_date_partitions(spark, scratch):
    sessions = spark.read.parquet(os.path.join(data_dir("sf0.01"), "web_sessions.parquet"))
    sessions.write.partitionBy("session_date").parquet(os.path.join(scratch, "web_sessions.parquet"))
    df = readers.read_sessions(spark, scratch, "2018-03-01", "2018-03-31")
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(session_date" in plan
    assert df.count() == sessions.where("session_date between '2018-03-01' and '2018-03-31'").count()
    assert {r[0].month for r in df.select("session_date").distinct().collect()} == {3}
