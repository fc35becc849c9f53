"""Byte-balanced shards through fixed virtual slots and a versioned slot map.

Every row hashes to one of some thousands of slots for good. Only the small table that
says which shard holds which slot ever changes: a new version lists the slots that moved,
so adding a shard or evening out sizes moves few rows and any earlier layout can be
looked up. Slot tables have ``slots`` rows whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
ROW_OVERHEAD = 16


def slot_of(slots: int = SLOTS) -> Column:
    """The slot of a row, from its ``doc_id``; rows without one spread by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.col("text_crc32")))
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def sized(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, stored size, text checksum and slot of every row; other columns are dropped.

    A null text counts as empty. Rows with equal ids share a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("vslot", slot_of(slots)))


def slot_usage(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot that holds any."""
    return rows.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a slot map: the slots dealt out in turn."""
    return spark.range(slots).select(F.lit(1).alias("version"), F.col("id").cast("int").alias("vslot"),
                                     F.pmod("id", F.lit(shards)).cast("int").alias("shard"))


def map_at(slot_map: DataFrame, version: int | None = None) -> DataFrame:
    """Shard of every slot as of ``version``, by default the newest."""
    known = slot_map if version is None else slot_map.where(F.col("version") <= version)
    return known.groupBy("vslot").agg(F.max_by("shard", "version").alias("shard"))


def rebalance(slot_map: DataFrame, usage: DataFrame, shards: int) -> DataFrame:
    """``slot_map`` with one more version that evens out the bytes of ``shards`` shards.

    Each shard keeps its largest slots up to the mean size. The slots beyond it, and those
    of shards that no longer exist, are laid end to end along the free room of the
    others: a slot moves to the shard in whose room its middle falls. No shard then misses
    the mean by more than about one of its smallest slots.
    """
    every = Window.partitionBy()
    slots = (map_at(slot_map).join(usage, "vslot", "left").fillna(0, ["bytes"])
             .withColumn("mean", F.sum("bytes").over(every) / shards))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "vslot"))
    slots = slots.withColumn("stays", (F.col("shard") < shards) & ((filled <= F.col("mean")) | (F.col("bytes") == 0)))
    spare = slots.where(~F.col("stays"))
    line = Window.orderBy(F.desc("bytes"), "vslot")
    moving = spare.select("vslot", "bytes", (F.sum("bytes").over(line) - F.col("bytes") / 2).alias("at"))
    room = (slots.select("mean").limit(1).select("mean", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
            .join(slots.where("stays").groupBy("shard").agg(F.sum("bytes").alias("used")), "shard", "left")
            .select("shard", (F.col("mean") - F.coalesce("used", F.lit(0))).alias("free")))
    begins = room.select("shard", "free", (F.sum("free").over(Window.orderBy("shard")) - F.col("free")).alias("at"))
    marks = (begins.select("at", F.col("free").alias("rank"), "shard", F.lit(None).cast("int").alias("vslot"))
             .unionByName(moving.select("at", F.lit(float("inf")).alias("rank"),
                                        F.lit(None).cast("int").alias("shard"), "vslot")))
    along = Window.orderBy("at", "rank", "shard", "vslot").rowsBetween(Window.unboundedPreceding, 0)
    moved = (marks.withColumn("shard", F.last("shard", ignorenulls=True).over(along))
             .where(F.col("vslot").isNotNull()))
    version = slot_map.agg((F.max("version") + 1).alias("version"))
    return slot_map.unionByName(moved.join(F.broadcast(version)).select("version", "vslot", "shard"))


def assign(rows: DataFrame, slot_map: DataFrame, usage: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place in its shard from 0.

    Places follow from the row counts of the slots before and an order within the slot,
    so no task ever sorts a whole shard. The slot table is broadcast; it has a fixed size.
    """
    before = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("vslot")) - F.col("n_rows")
    table = map_at(slot_map).join(usage, "vslot").select("vslot", "shard", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("within", within).join(F.broadcast(table), "vslot")
            .withColumn("slot", (F.col("before") + F.col("within") - 1).cast("long"))
            .drop("within", "before"))
