"""Households: online accounts that share e-mail addresses or loyalty cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.graph import connected_components, merges
from basketry.runtime import cut_lineage, scratch_path
from basketry.sources.files import complete_folders
from basketry.sources.readers import read_table

CHANGES = "month date, user_id bigint, household_id bigint, previous_id bigint"


def _links(rows: DataFrame, shared: Column) -> DataFrame:
    """Link every account to the least one with the same ``shared`` value, so that common values add one link a row."""
    keyed = rows.select("user_id", shared.alias("shared")).where("user_id IS NOT NULL AND shared <> ''")
    least = keyed.groupBy("shared").agg(F.min("user_id").alias("b"))
    return keyed.join(least, "shared").select(F.col("user_id").alias("a"), "b")


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account with its household (the least account in reach) and the household's size.

    Accounts are linked by the same address, whatever its case and outer spaces, or the same card.
    """
    users = read_table(spark, data_dir, "shop_users").select("user_id", "email")
    cards = read_table(spark, data_dir, "loyalty_cards").select("user_id", "card_no")
    links = _links(users, F.lower(F.trim("email"))).union(_links(cards, F.col("card_no")))
    accounts = users.select("user_id").union(cards.select("user_id")).where("user_id IS NOT NULL").distinct()
    grouped = cut_lineage(
        accounts.join(connected_components(links).withColumnRenamed("id", "user_id"), "user_id", "left").select(
            "user_id", F.coalesce("component", "user_id").alias("household_id")
        ),
        "households",
    )
    return grouped.join(grouped.groupBy("household_id").agg(F.count("*").alias("members")), "household_id").select("user_id", "household_id", "members")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _new_links(accounts: DataFrame, values: DataFrame) -> DataFrame:
    """Link each new account to one that held the same value before it, from the ``step`` in which the later one of both is there.

    ``accounts`` hold all ``user_id`` with their ``step``, NULL for those already
    in the map. Every value gives one link for each new account at most.
    """
    held = accounts.join(values.where("shared <> ''").distinct(), "user_id")
    first = held.groupBy("shared").agg(F.min(F.struct("step", "user_id")).alias("first"), F.max("step").alias("last")).where("last IS NOT NULL")
    linked = held.where("step IS NOT NULL").join(first, "shared")
    return linked.select(F.col("user_id").alias("a"), F.col("first.user_id").alias("b"), "step")


def _follow(start: DataFrame, absorbed: DataFrame) -> DataFrame:
    """Every later household of the accounts in ``start`` (``user_id``, ``household_id``), one row for each change."""
    onward = absorbed.select(F.col("id").alias("previous_id"), "step", F.col("component").alias("household_id"))
    found, at = None, start.select("user_id", F.col("household_id").alias("previous_id"))
    while True:
        moved = cut_lineage(at.join(onward, "previous_id").select("user_id", "step", "household_id", "previous_id"), "moved")
        found = moved if found is None else found.unionByName(moved)
        if moved.isEmpty():
            return found
        at = moved.select("user_id", F.col("household_id").alias("previous_id"))


def household_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None, through: str | None = None) -> DataFrame:
    """Job: for every month, the accounts whose household is new or another one than at the end of the month before.

    Accounts belong to a month's households from the month (UTC) they were
    created in. The changes are kept in ``state_dir`` and are the household map
    as well: an account's least ``household_id`` is its present one. A later run
    with the same folder takes in the accounts that the map doesn't have yet, up
    to the month of the date ``through`` (default: all), by their own links alone. An
    account delivered late counts from the first month that wasn't reported yet.
    Cards of unknown accounts link nothing.
    """
    state = state_dir or scratch_path(spark, "household-map")
    kept = complete_folders(spark, state, "month-")
    known = spark.read.schema(CHANGES).parquet(*kept.values()) if kept else spark.createDataFrame([], CHANGES)
    current = known.groupBy("user_id").agg(F.min("household_id").alias("household_id"))

    users = read_table(spark, data_dir, "shop_users").where("user_id IS NOT NULL")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("created_time") / 86400).cast("int"))
    created = users.groupBy("user_id").agg(F.min(_month_number(utc_day)).alias("month"))
    if through:
        created = created.where(F.col("month") <= _month_number(F.lit(through).cast("date")))
    earliest, end = created.agg(F.min("month"), F.max("month")).first()
    start = max(kept) + 1 if kept else earliest
    if end is None or end < start:
        return known
    new = created.join(current, "user_id", "left_anti")
    new = cut_lineage(new.select("user_id", F.greatest(F.col("month") - start, F.lit(0)).alias("step")), "new-accounts")

    everyone = new.unionByName(current.select("user_id", F.lit(None).cast("int").alias("step")))
    cards = read_table(spark, data_dir, "loyalty_cards").select("user_id", F.concat(F.lit("card "), "card_no").alias("shared"))
    address = F.lower(F.trim("email"))
    mails = users.select("user_id", F.when(address != "", F.concat(F.lit("mail "), address)).alias("shared"))
    links = _new_links(everyone, mails.unionByName(cards))
    before = current.select(F.col("user_id").alias("b"), "household_id")
    links = links.join(before, "b", "left").select("a", F.coalesce("household_id", "b").alias("b"), "step").where("a <> b")
    absorbed = cut_lineage(merges(cut_lineage(links, "new-links")), "absorbed")

    joined = absorbed.select(F.col("id").alias("user_id"), "step", "component")
    first = new.join(joined, ["user_id", "step"], "left").select("user_id", "step", F.coalesce("component", "user_id").alias("household_id"))
    first = cut_lineage(first, "first-households")
    later = _follow(first.select("user_id", "household_id").unionByName(current), absorbed)
    changes = first.withColumn("previous_id", F.lit(None).cast("bigint")).unionByName(later)
    number = F.col("step") + start
    month = F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
    changes.select(month.alias("month"), "user_id", "household_id", "previous_id").write.parquet(f"{state}/month-{end}")
    return spark.read.schema(CHANGES).parquet(*kept.values(), f"{state}/month-{end}")
