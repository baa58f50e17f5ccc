"""Households against a plain union of accounts in Python."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators.graph import connected_components
from basketry.plans.households import household_changes, households
from basketry.sources.readers import read_table
from tests.conftest import data_dir


def least_in_reach(links):
    group = {}

    def find(x):
        group.setdefault(x, x)
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        group[max(a, b)] = min(a, b)
    return {x: find(x) for x in group}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_households_join_accounts_over_any_number_of_links(spark, sf):
    first, links = {}, []
    for r in read_table(spark, data_dir(sf), "shop_users").collect():
        email = (r.email or "").strip(" ").lower()
        if r.user_id is not None:
            links += [(r.user_id, r.user_id)] + ([(r.user_id, first.setdefault(("mail", email), r.user_id))] if email else [])
    for r in read_table(spark, data_dir(sf), "loyalty_cards").collect():
        if r.user_id is not None:
            links += [(r.user_id, first.setdefault(("card", r.card_no), r.user_id))]
    expected = least_in_reach(links)
    members = Counter(expected.values())
    got = sorted(map(tuple, households(spark, data_dir(sf)).collect()))
    assert got == sorted((u, h, members[h]) for u, h in expected.items())


def test_long_chains_and_stars_are_one_component(spark):
    links = [(i, i + 1) for i in range(100, 300)] + [(1000, i) for i in range(1001, 1400)] + [(7, 7), (None, 3), (1399, 50)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == least_in_reach([(a, b) for a, b in links if a is not None and a != b])


def changes_by_month(accounts, cards):
    """Households of every month found anew, and what is different from the month before; ``accounts`` are (user, address, created)."""
    rows, before = set(), {}
    for month in sorted({created.date().replace(day=1) for _, _, created in accounts}):
        there = {user for user, _, created in accounts if created.date().replace(day=1) <= month}
        first, links = {}, []
        for user, address, _ in accounts:
            address = (address or "").strip(" ").lower()
            if user in there:
                links += [(user, user)] + ([(user, first.setdefault(("mail", address), user))] if address else [])
        links += [(user, first.setdefault(("card", card), user)) for user, card in cards if user in there and card is not None]
        now = least_in_reach(links)
        rows |= {(month, user, household, before.get(user)) for user, household in now.items() if before.get(user) != household}
        before = now
    return rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_household_changes_equal_households_found_anew_each_month(spark, sf, scratch):
    accounts = [(r.user_id, r.email, r.created_time) for r in read_table(spark, data_dir(sf), "shop_users").collect() if r.user_id is not None]
    cards = [(r.user_id, r.card_no) for r in read_table(spark, data_dir(sf), "loyalty_cards").collect()]
    got = [tuple(r) for r in household_changes(spark, data_dir(sf)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == changes_by_month(accounts, cards)


def test_household_map_taken_further_equals_one_made_at_once(spark, scratch):
    for through in ("2018-04-30", "2018-05-31", "2018-05-01", None):
        kept = household_changes(spark, data_dir("odd"), scratch, through)
    assert sorted(map(str, kept.collect())) == sorted(map(str, household_changes(spark, data_dir("odd")).collect()))


def test_late_accounts_join_the_first_open_month(spark, scratch):
    def deliver(users):
        rows = [(user, address, dt.datetime(2020, month, 15)) for user, address, month in users]
        folder = f"{scratch}/delivery-{len(users)}"
        table = spark.createDataFrame(rows, "user_id long, email string, created_time timestamp")
        table.withColumns({"gender_code": F.lit(1), "birthdate": F.lit(None).cast("date")}).write.parquet(f"{folder}/shop_users.parquet")
        spark.createDataFrame([(9, "c"), (7, "c"), (99, "c"), (99, "d"), (5, "d")], "user_id long, card_no string").write.parquet(f"{folder}/loyalty_cards.parquet")
        return {(r.month.month, r.user_id, r.household_id, r.previous_id) for r in household_changes(spark, folder, f"{scratch}/map").collect()}

    # Made-up accounts: 3 joins two households that were apart, and 1 is delivered after its month was reported.
    users = [(9, "a@x", 1), (7, None, 2), (5, "b@x", 2)]
    first = {(1, 9, 9, None), (2, 7, 7, None), (2, 9, 7, 9), (2, 5, 5, None)}
    assert deliver(users) == first
    assert deliver([*users, (1, "B@x ", 1)]) == first
    later = {(3, 1, 1, None), (3, 5, 1, 5), (4, 3, 3, None), (4, 9, 3, 7), (4, 7, 3, 7)}
    assert deliver([*users, (1, "B@x ", 1), (3, "a@x", 4)]) == first | later
