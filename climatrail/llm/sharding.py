"""Shards of near-equal size through a fixed set of virtual slots.

Every record is hashed into one of ``SLOTS`` slots, for good.  A stored map says
which shard holds each slot.  When shards fill unevenly, or their number
changes, a new version of the map moves some slots and leaves the others where
they are, so only the records of moved slots are copied.

The map is planned from the bytes in each slot.  These sums are all that the driver
sees: as many numbers as there are slots, whatever the size of the corpus.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatrail.session import materialize

SLOTS = 8192
# A shard may exceed the mean by this share before slots are moved off it.
SLACK = 0.02
# Bytes that a record takes beside its text.
RECORD_BYTES = 8


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """Slot of a record: by its key, or by its text if the key is null."""
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text)), F.lit(slots)).cast("int")


def bytes_per_slot(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Sizes of all slots of ``records`` (columns slot, size)."""
    found = {r.slot: r.bytes for r in records.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}
    return [found.get(s, 0) for s in range(slots)]


def edited(shard_of: list[int | None], sizes: list[int], shards: int, slack: float = SLACK) -> list[int]:
    """The map with few slots moved, so that no shard exceeds the mean by more than ``slack`` where slots allow it.

    Slots without a shard (None, or one that is no longer there) are placed; the
    largest come first, each into the emptiest shard.  An empty map is thus planned from nothing.
    """
    held: list[list[int]] = [[] for _ in range(shards)]
    moving = []
    for slot, shard in enumerate(shard_of):
        (held[shard] if shard is not None and shard < shards else moving).append(slot)
    mean = sum(sizes) / shards
    for own in held:
        total = sum(sizes[s] for s in own)
        for slot in sorted(own, key=lambda s: -sizes[s]):
            # The largest slots go first, where that brings the shard closer to the mean.
            if total > mean * (1 + slack) and total - sizes[slot] / 2 >= mean:
                total -= sizes[slot]
                moving.append(slot)
    gone = set(moving)
    emptiest = [(sum(sizes[s] for s in own if s not in gone), sum(s not in gone for s in own), i) for i, own in enumerate(held)]
    heapify(emptiest)
    made = list(shard_of)
    for slot in sorted(moving, key=lambda s: (-sizes[s], s)):
        total, n, shard = heappop(emptiest)
        made[slot] = shard
        heappush(emptiest, (total + sizes[slot], n + 1, shard))
    return made


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Write a new version of the map; versions are never changed, so readers of an older one go on undisturbed."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]]:
    """(version, shard of each slot) of the given or the latest version."""
    stored = spark.read.parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return version, [r.shard for r in stored.filter(F.col("version") == version).orderBy("slot").collect()]


def rebalance(spark: SparkSession, path: str, records: DataFrame, shards: int, slack: float = SLACK) -> tuple[int, list[int]]:
    """Store and return the next version of the map at ``path`` for what the slots hold now, or the latest if it still fits."""
    version, shard_of = load_map(spark, path)
    made = edited(shard_of, bytes_per_slot(records, len(shard_of)), shards, slack)
    if made != shard_of:
        version += 1
        store_map(spark, path, version, made)
    return version, made


def sized(docs: DataFrame, text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``slot`` of each document; a null text has no bytes."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(content) + F.lit(RECORD_BYTES).cast("long")).alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"), slot_of(F.col("doc_id"), content, slots).alias("slot"))


def placed(records: DataFrame, shard_of: list[int]) -> DataFrame:
    """``records`` (materialized, with a slot) and their ``shard`` and ``place`` in it, counted from 0 without gaps.

    Places follow the stored order of the records.  They are counted within each
    stored part of the table and shifted by what earlier parts hold, so no task sees a whole shard.
    """
    slot_map = records.sparkSession.createDataFrame(list(enumerate(shard_of)), "slot int, shard int")
    own = Window.partitionBy("_part", "shard")
    dealt = (records.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
             .join(F.broadcast(slot_map), "slot"))
    before = (dealt.groupBy("_part", "shard").agg(F.count("*").alias("n"))
              .withColumn("_before", F.sum("n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("n")).drop("n"))
    return (dealt.withColumn("_own", F.row_number().over(own.orderBy("_at")) - 1).join(before, ["_part", "shard"])
            .withColumn("place", (F.col("_before") + F.col("_own")).cast("long"))
            .drop("_part", "_at", "_own", "_before"))


def shard_documents(docs: DataFrame, path: str, shards: int, text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Deal documents out to ``shards`` shards of near-equal bytes and store the map at ``path``, a new folder.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``, ``slot``, ``shard`` and
    ``place``.  Rows with equal ids share a slot; rows without an id go by their text.  An empty table has a map too.
    """
    records = materialize(sized(docs, text, slots))
    store_map(docs.sparkSession, path, 1, edited([None] * slots, bytes_per_slot(records, slots), shards))
    return placed(records, load_map(docs.sparkSession, path)[1])
