"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles.  Two texts are linked if their
fingerprints differ in at most ``distance`` bits.

The bits are cut into ``distance + 2`` blocks.  Close fingerprints differ in at
most ``distance`` of them, so they agree in two blocks at least: fingerprints
are joined on every pair of blocks, then the bits are compared.  Equal
fingerprints are one class from the start.  Only links that connect a bucket's
fingerprints are kept, not all its pairs, and a bucket of many fingerprints is
compared in pairs of bounded chunks by separate tasks.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.llm.components import components
from climatrail.llm.texts import map_texts, row_key, signed
from climatrail.session import materialize

# Fingerprints that one task compares with each other at once.
CHUNK = 4096


def shingle_hashes(words: list[bytes], shingle_words: int = 3) -> list[int]:
    """Hash of every run of ``shingle_words`` words; fewer words make one run."""
    if len(words) < shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    runs = zip(*(words[i:] for i in range(shingle_words)))
    return list(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)))


def fingerprint(text: bytes, shingle_words: int = 3, hashes: list[int] | None = None) -> int:
    """SimHash of a text's lower-cased word shingles; 0 for a text without words.

    ``hashes``: those of the shingles, where the caller has them already.
    """
    if hashes is None:
        hashes = shingle_hashes(text.lower().split(), shingle_words)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return sum(1 << i for i in np.flatnonzero(2 * votes > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``fingerprint`` (as a signed long) in place of the text; all other columns stay."""
    def rows(texts):
        return {"fingerprint": [signed(fingerprint(t, shingle_words)) for t in texts]}

    return map_texts(docs, rows, "fingerprint long", text)


def block_masks(distance: int) -> list[int]:
    """Bit masks of every pair of the ``distance + 2`` blocks."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links from the first fingerprint of each connected group to its others."""
    links, left = [], prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= distance
            if near.any():
                found, left = left[near], left[~near]
                frontier.extend(found)
                links.extend((int(root), int(x)) for x in found)
    return links


def close_links(prints: DataFrame, distance: int, chunk: int = CHUNK) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``distance`` bits of each other."""
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(block_masks(distance))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("blocks", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    # In a bucket of c chunks, a fingerprint of chunk i takes part in the pairs (i, 0) to (i, c - 1).
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    paired = (
        keyed.join(shared, ["blocks", "bits"])
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .groupBy("blocks", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )

    def link(batches):
        for batch in batches:
            found = [x for p in batch.column("prints") if len(p) > 1
                     for x in spanning_links(p.values.to_numpy().view(np.uint64), distance)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return paired.select("prints").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, text: str = "text") -> DataFrame:
    """Each document's fingerprint and group.

    Returns ``doc_id``, ``row_hash`` (tells rows with equal ids apart),
    ``fingerprint`` and ``component_id``: the smallest doc_id that links reach,
    the document's own included.  It is null only if none of the group has an
    id.  Texts without words share the fingerprint 0; repeated rows each get a row.
    """
    keyed = docs.select("doc_id", row_key(docs).alias("row_hash"), F.col(f"`{text}`").alias("text"))
    prints = materialize(fingerprints(keyed, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = components(close_links(classes, distance)).withColumnRenamed("node", "fingerprint")
    joined = classes.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "row_hash", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3, text: str = "text") -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or smallest row hash on a tie.

    Documents without an id stay only where no document of their group has one.  Same columns as ``docs``.
    """
    found = near_duplicates(docs, shingle_words, distance, text)
    # A group without any id is known by its fingerprint.
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
    kept = (found.groupBy(group.alias("group"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("row"))
            .select(F.col("row.doc_id").alias("_id"), F.col("row.row_hash").alias("_hash")))
    keyed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), row_key(docs).alias("key"))
    return (keyed.join(kept, (F.col("key") == F.col("_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("_id")))
            .dropDuplicates(["key", "_id"]).select("doc.*"))
