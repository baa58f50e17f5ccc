"""Jobs with learned or approximate results: their exact parts and their laws."""

import pytest

from basketry.plans import bestsellers, histories
from basketry.plans import reference_sql as ref
from tests.compare import duckdb_rows, normalise
from tests.conftest import data_dir

@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_user_profiles_exact_columns_match_reference_sql(spark, sf, scratch):
    spark.conf.set("spark.basketry.output.dir", scratch)
    try:
        profiles = histories.user_profiles(spark, data_dir(sf))
        got = normalise(profiles.select("user_id", "frequency_on", "frequency_off").distinct().collect())
    finally:
        spark.conf.unset("spark.basketry.output.dir")
    _, expected = duckdb_rows(ref.USER_PROFILES_EXACT_COLUMNS, data_dir(sf))
    assert got == normalise(expected)
    assert profiles.where("recommend IS NOT NULL").count() > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cohort_recommendations_cover_each_user_once(spark, sf):
    recs = histories.cohort_recommendations(spark, data_dir(sf))
    cohorts = histories.user_cohorts(spark, data_dir(sf))
    assert recs.count() == cohorts.count()
    assert normalise(recs.select("user_id").collect()) == normalise(cohorts.select("user_id").collect())
    for r in recs.collect():
        ids = r.recommend[1:-1].split(",")
        assert 1 <= len(ids) <= 10 and len(set(ids)) == len(ids)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_counts_are_exact_at_small_sizes(spark, sf):
    approx = normalise(histories.approx_user_variety(spark, data_dir(sf)).collect())
    exact = normalise((r.user_id, float(r.products)) for r in histories.user_variety(spark, data_dir(sf)).collect())
    assert approx == exact
    breadth = bestsellers.category_breadth(spark, data_dir(sf)).where("level = 'all'")
    exact_breadth = normalise((r.category, float(r.breadth)) for r in breadth.collect())
    assert normalise(bestsellers.approx_category_breadth(spark, data_dir(sf)).collect()) == exact_breadth


def test_factors_are_finite_and_rank_sized(spark):
    import math

    rows = histories.implicit_als_factors(spark, data_dir("sf0.01")).collect()
    assert {r.kind for r in rows} == {"user", "item"}
    assert all(len(r.factors) == 100 and all(math.isfinite(x) for x in r.factors) for r in rows)
