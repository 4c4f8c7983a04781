"""Documents of several sources interleaved to target weights.

Each source's documents, in a fixed pseudo-random order, are cut into blocks of
equal length.  Time runs in slots of one block.  As in Pfair scheduling, the
j-th block of a source with weight w may not start before slot (j - 1) / w and
must be done by slot j / w, and each slot goes to the released block with the
earliest deadline.  So at any time every source is less than one block away
from its target share, however many sources there are and however long it runs.

The schedule is worked out on the driver, which holds a few numbers for each
source and each block, not for each document.  A source that has run out leaves
its slots empty, so the shares of the others among each other stay.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climatrail.llm.texts import row_key

BLOCK_CHARS = 100_000
# Rows whose lengths one task adds up.
BUCKET_ROWS = 50_000


def schedule(targets: list[float], blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all blocks, source after source, and the share of each source.

    Targets are scaled to whole numbers, so that releases and deadlines are
    exact and every block finds a slot between its own.
    """
    least = min(targets, default=1.0)
    weights = [round(t / least * (1 << 40)) for t in targets]
    total = sum(weights)
    first = np.cumsum([0, *blocks])
    slots = np.zeros(first[-1], np.int64)
    waiting = [(0, i, 0) for i in range(len(weights))]
    heapify(waiting)
    released: list[tuple[int, int, int]] = []
    slot = 0
    for _ in range(len(slots)):
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, j = heappop(waiting)
            heappush(released, (-(-(j + 1) * total // weights[i]), i, j))
        _, i, j = heappop(released)
        slots[first[i] + j] = slot
        slot += 1
        if j + 1 < blocks[i]:
            heappush(waiting, ((j + 1) * total // weights[i], i, j + 1))
    return slots, np.array([w / total for w in weights])


def mixing_order(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS,
                 source: str = "source", text: str = "text") -> DataFrame:
    """Place of every document in the mixture.

    Returns ``doc_id``, ``row_hash`` (tells rows with equal ids apart),
    ``source``, ``share`` (the target of its source), ``block`` (of its source), ``slot`` and ``start`` (characters of its
    source before it).  Sorting by slot and start gives the mixture.

    ``weights`` maps sources to targets; others share what the smallest target
    is.  Weights must be above 0.  Without weights a source's target follows the square root of its size.
    A null source is the source ''.  Null and empty texts have length 0 and keep
    their place; a text longer than a block uses up the next blocks of its source.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    rows = docs.select("doc_id", row_key(docs).alias("row_hash"),
                       F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.length(F.col(f"`{text}`")), F.lit(0)).cast("long").alias("chars"))
    sizes = rows.groupBy("source").agg(F.sum("chars").alias("chars")).toArrow().sort_by("source")
    names, chars = sizes["source"].to_pylist(), sizes["chars"].to_pylist()
    if weights:
        others = min(weights.values())
        targets = [float(weights.get(n, others)) for n in names]
    else:
        targets = [(c + 1) ** 0.5 for c in chars]
    blocks = [c // block_chars + 1 for c in chars]
    slots, shares = schedule(targets, blocks)
    of = np.repeat(np.arange(len(names)), blocks)
    turns = docs.sparkSession.createDataFrame(pa.table({
        "_source": pa.array(names, pa.string()).take(pa.array(of)), "share": pa.array(shares[of], pa.float64()),
        "_block": pa.array(np.arange(len(of)) - np.repeat(np.cumsum([0, *blocks])[:-1], blocks), pa.int64()),
        "slot": pa.array(slots)}))
    bucketed = (
        rows.join(F.broadcast(rows.agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets"))))
        .withColumn("bucket", F.pmod("row_hash", F.greatest("buckets", F.lit(1))))
    )
    own = Window.partitionBy("source", "bucket").orderBy("row_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("source", "bucket").agg(F.sum("chars").alias("chars"))
               .select("source", "bucket", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("offset")))
    placed = (
        bucketed.withColumn("within", F.coalesce(F.sum("chars").over(own), F.lit(0)))
        .join(offsets, ["source", "bucket"])
        .select("doc_id", "row_hash", "source", (F.col("offset") + F.col("within")).alias("start"))
        .withColumn("block", F.floor(F.col("start") / block_chars))
    )
    return (
        placed.join(turns, (F.col("source") == F.col("_source")) & (F.col("block") == F.col("_block")))
        .select("doc_id", "row_hash", "source", "share", "block", "slot", "start")
    )


def free_name(name: str, taken: set[str]) -> str:
    while name in taken:
        name = f"mixture_{name}"
    return name


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, **options) -> DataFrame:
    """All documents in the order of the mixture, with ``slot`` and ``start`` added; files follow that order.

    Where ``docs`` has a column of such a name already, it stays and the added one begins with ``mixture_``.
    """
    order = mixing_order(docs, weights, **options).select(
        F.col("doc_id").alias("_id"), "row_hash", "slot", "start")
    # Repeated rows have places of their own, one after another; the join pairs each copy with one of them.
    copy = Window.partitionBy("_id", "row_hash")
    order = order.withColumn("copy", F.row_number().over(copy.orderBy("slot", "start")))
    keyed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"),
                        F.col("doc_id").alias("_i"), row_key(docs).alias("key"))
    keyed = keyed.withColumn("_copy", F.row_number().over(Window.partitionBy("_i", "key").orderBy("key")))
    taken = {c.lower() for c in docs.columns}
    slot, start = (free_name(c, taken) for c in ("slot", "start"))
    return (
        keyed.join(order, (F.col("key") == F.col("row_hash")) & F.col("_i").eqNullSafe(F.col("_id"))
                   & (F.col("copy") == F.col("_copy")))
        .select("doc.*", F.col("slot").alias(slot), F.col("start").alias(start))
        .repartitionByRange(slot, start).sortWithinPartitions(slot, start)
    )
