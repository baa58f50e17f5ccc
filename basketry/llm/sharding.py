"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of a few thousand virtual slots, which never
change. Only the small map from slots to shards is edited when data grows or
shards are added, so a rebalance moves whole slots and leaves the rest alone.

NULL and empty texts count as no bytes. Rows that agree in id and text share a
slot. An empty table gives an empty result. Columns of the input other than
``doc_id`` and ``text`` are ignored by the map and kept by :func:`add_shards`,
apart from one named ``shard``, which is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage, scratch_path
from basketry.sources.files import complete_folders

SLOTS = 4096
ROW_BYTES = 8  # what a record takes besides its text
TOLERANCE = 0.01

_LOADS = "array<struct<load:bigint,shard:int>>"
_PLACED = "array<struct<slot:int,shard:int>>"


def text_crc32() -> Column:
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def record_bytes() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def virtual_slot(slots: int = SLOTS) -> Column:
    """The record's slot; the text takes part so that records without an id spread too."""
    return F.pmod(F.xxhash64("doc_id", text_crc32()), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use, from records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def assign_slots(totals: DataFrame, shards: int, current: DataFrame | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """Map every slot to a shard so that shards hold nearly equal bytes.

    Slots of the ``current`` map (``virtual_slot``, ``shard``) stay where they
    are as long as their shard is within ``tolerance`` of a fair share. All
    others go, largest first, to the shard with the fewest bytes. The table of
    slots has at most as many rows as there are slots, whatever the data.
    """
    fair = totals.agg((F.sum("bytes") / shards * (1 + tolerance)).alias("fair"))
    if current is None:
        placed = totals.withColumn("shard", F.lit(None).cast("int"))
    else:
        held = totals.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
        largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        stays = (F.sum("bytes").over(largest_first) <= F.col("fair")) & (F.col("shard") < shards)
        placed = held.join(F.broadcast(fair), how="cross").withColumn("shard", F.when(stays, F.col("shard"))).drop("fair")
    kept = F.filter("slots", lambda s: s["shard"].isNotNull())
    moved = F.filter("slots", lambda s: s["shard"].isNull())
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda n: F.struct(
            F.aggregate(F.filter("kept", lambda s: s["shard"] == n), F.lit(0).cast("long"), lambda a, s: a - s["order"]).alias("load"),
            n.alias("shard"),
        ),
    )

    def place(state: Column, slot: Column) -> Column:
        lightest = state["loads"][0]
        heavier = F.struct((lightest["load"] - slot["order"]).alias("load"), lightest["shard"].alias("shard"))
        return F.struct(
            F.array_sort(F.concat(F.slice(state["loads"], 2, shards), F.array(heavier))).cast(_LOADS).alias("loads"),
            F.array_append(state["placed"], F.struct(slot["slot"].alias("slot"), lightest["shard"].alias("shard"))).cast(_PLACED).alias("placed"),
        )

    start = F.struct(F.array_sort(loads).cast(_LOADS).alias("loads"), F.array().cast(_PLACED).alias("placed"))
    slot = F.struct((-F.col("bytes")).alias("order"), F.col("virtual_slot").alias("slot"), "shard")
    return (
        placed.agg(F.array_sort(F.collect_list(slot)).alias("slots"))
        .select(kept.alias("kept"), moved.alias("moved"))
        .select("kept", F.aggregate("moved", start, place)["placed"].alias("placed"))
        .select(F.explode(F.concat("placed", F.transform("kept", lambda s: F.struct(s["slot"].alias("slot"), s["shard"].alias("shard"))))).alias("s"))
        .select(F.col("s.slot").alias("virtual_slot"), F.col("s.shard").alias("shard"))
    )


def edit_map(totals: DataFrame, shards: int, folder: str) -> DataFrame:
    """Adapt the newest map in ``folder`` to the slots' present bytes and the number of shards, and store it as the next version.

    Earlier versions stay as they are. Slots that hold nothing at present keep
    their shard, and without an earlier version all slots are placed anew.
    """
    spark = totals.sparkSession
    versions = complete_folders(spark, folder, "version=")
    current = spark.read.parquet(versions[max(versions)]) if versions else None
    if current is not None:
        unused = current.join(totals, "virtual_slot", "left_anti").select("virtual_slot", F.lit(0).alias("bytes"), F.lit(0).alias("rows"))
        totals = totals.unionByName(unused)
    path = f"{folder}/version={max(versions, default=0) + 1}"
    assign_slots(totals, shards, current).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def _map_folder(docs: DataFrame, slots: int, map_folder: str | None) -> str:
    """Maps of different numbers of slots have nothing in common, so each has its own folder."""
    return f"{map_folder or scratch_path(docs.sparkSession, 'shard-map')}/{slots}-slots"


def add_shards(docs: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """``docs`` with the ``shard`` of every row; rows of all shards hold nearly equal bytes.

    With a ``map_folder``, the map kept there is edited, so that most rows stay
    in the shard they had in the last run.
    """
    totals = slot_totals(docs.select(virtual_slot(slots).alias("virtual_slot"), record_bytes().alias("size")))
    slot_map = edit_map(cut_lineage(totals, "slots"), shards, _map_folder(docs, slots, map_folder))
    keyed = docs.drop("shard").select(F.struct("*").alias("row"), virtual_slot(slots).alias("virtual_slot"))
    # At most ``slots`` rows of two integers, so the broadcast is bounded.
    return keyed.join(F.broadcast(slot_map), "virtual_slot").select("row.*", "shard")


def shard_positions(docs: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Shard of every record and its position there, counted from 0 without gaps.

    Positions are numbered within each virtual slot and shifted by the rows of
    the shard's earlier slots, so no task has to hold a whole shard.
    """
    records = cut_lineage(
        docs.select("doc_id", record_bytes().alias("size"), text_crc32().alias("text_crc32"), virtual_slot(slots).alias("virtual_slot")),
        "records",
    )
    totals = cut_lineage(slot_totals(records), "slots")
    slot_map = edit_map(totals, shards, _map_folder(docs, slots, map_folder))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.join(F.broadcast(offsets), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(within) - 1).alias("slot"), "virtual_slot"
    )
