"""Removal of every passage of at least ``LENGTH`` bytes that also stands earlier in the corpus.

Suffixes of all texts are sorted a bucket at a time, and those that agree with an
earlier one over LENGTH bytes mark a passage to remove.  To bound what a task
holds, long ties are settled by ranks of a sample of places, worked out before:

1. The sample: every passage of LENGTH bytes holds an anchor, the least hash among its
   GRAM-byte strings (all of them on a tie), so equal passages have equal
   anchors at equal distances.  Anchors that occur once are dropped.
2. The texts around the others are dealt out by anchor.  Each part sorts them twice: by
   what follows from the anchor on, and backwards by what stands before it.
3. All suffixes at one distance before their anchors make a bucket.  Two of them tie
   over LENGTH bytes if both ranks tie at the depths that the distance leaves, so a
   bucket is sorted by two numbers for each suffix, however long the ties are.
4. Marked stretches are joined for each document and cut from its text.

Only anchors, the surroundings of repeated ones and compressed texts are
shuffled, in packed form.  Surroundings that repeat within one task are settled
there, so even a passage in every document sends one copy per task.  A run of
one character, or of any short pattern, sends its first two anchors only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.llm.texts import map_texts, row_key, slices, texts_of
from climatrail.session import work_dir

LENGTH, GRAM = 100, 50
# Anchors of one passage lie within so many places.
REACH = LENGTH - GRAM
# Texts are searched in stretches of this size.
STRETCH = 1 << 20
# Bytes of text for each part that anchors are dealt out to.
PART_BYTES = 48 << 20
# Surroundings are larger than anchors and are dealt out to so many times more parts.
FINER = 8
# Neighbouring strings compared at a time.
COMPARED = 50_000
FACTOR = 0x9E3779B97F4A7C15


class Hasher:
    """Hashes of all strings of one length in an array of bytes, by differences of running sums modulo 2**64."""

    def __init__(self, size: int):
        odd = np.uint64(FACTOR)
        self.values = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
        self.up = np.multiply.accumulate(np.full(size, odd))
        self.down = np.multiply.accumulate(np.full(size, np.uint64(pow(FACTOR, -1, 1 << 64))))

    def __call__(self, text: np.ndarray, length: int) -> np.ndarray:
        """Works along the last axis."""
        n = text.shape[-1]
        sums = np.zeros((*text.shape[:-1], n + 1), np.uint64)
        np.cumsum(self.values[text] * self.up[:n], axis=-1, out=sums[..., 1:])
        h = (sums[..., length:] - sums[..., :-length]) * self.down[: n - length + 1]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))


def sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` (or greatest) of every ``width`` neighbours, by windows of doubled size."""
    size = 1
    while 2 * size <= width:
        values = least(values[:-size], values[size:])
        size *= 2
    return least(values[: len(values) - width + size], values[width - size :]) if size < width else values


def outside_runs(text: np.ndarray, at: np.ndarray, h: np.ndarray, around: Hasher) -> np.ndarray:
    """Which anchors to keep: of neighbours at one distance with equal surroundings, the first two."""
    step = np.diff(at)
    same = (h[at][1:] == h[at][:-1]) & (step <= REACH + 1)
    keep = np.ones(len(at), bool)
    if np.any(same[1:] & same[:-1]):
        whole = (at >= REACH) & (at + LENGTH <= len(text))
        pieces = np.zeros(len(at), np.uint64)
        if whole.any():
            pieces[whole] = around(text, LENGTH + REACH)[at[whole] - REACH]
        same &= whole[1:] & whole[:-1] & (pieces[1:] == pieces[:-1])
        keep[2:] = ~(same[1:] & same[:-1] & (step[1:] == step[:-1]))
    return keep


def run_end(text: bytes, end: int, period: int) -> int:
    """How far the text before ``end`` goes on repeating itself at this period."""
    while end < len(text):
        more = np.frombuffer(text, np.uint8, min(STRETCH, len(text) - end), end)
        differs = np.flatnonzero(more != np.frombuffer(text, np.uint8, len(more), end - period))
        if len(differs):
            return end + int(differs[0])
        end += len(more)
    return end


def anchors(text: bytes, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages in a text, less those inside runs."""
    places, hashes = [], []
    for start in range(0, len(text) - LENGTH + 1, STRETCH - LENGTH + 1):
        part = np.frombuffer(text, np.uint8, min(STRETCH, len(text) - start), start)
        h = hasher(part, GRAM)
        # An anchor is the least of some passage that holds it, so it equals the greatest of those leasts.
        least = sliding(h, REACH + 1, np.minimum)
        edge = np.zeros(REACH, np.uint64)
        at = np.flatnonzero(h == sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum))
        at = at[outside_runs(part, at, h, hasher)]
        places.append(at + start)
        hashes.append(h[at])
    return (np.concatenate(places), np.concatenate(hashes)) if places else (np.zeros(0, int), np.zeros(0, np.uint64))


def sorted_texts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte strings, and how many bytes each shares with the one before it."""
    n, width = rows.shape
    words = np.zeros((n, -(-width // 8) * 8), np.uint8)
    words[:, :width] = rows
    order = np.lexsort(words.view(">u8").T[::-1])
    shared = np.zeros(n, np.int16)
    for at in range(1, n, COMPARED):
        now, before = rows[order[at : at + COMPARED]], rows[order[at - 1 : at + COMPARED - 1][: n - at]]
        differ = now != before
        shared[at : at + COMPARED] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, shared


def ranks(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each string by its first ``depth`` bytes; equal ones tie."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(shared < depth)
    return out


def repeated_starts(pieces: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last distance from the piece's start at which a passage equals one of an earlier piece.

    ``pieces`` come in order of their places, each with its anchor at REACH;
    ``before`` and ``after`` tell how many bytes are text on either side of the
    anchor's start.  Pieces without such a passage get LENGTH and -1.
    """
    first, last = np.full(len(pieces), LENGTH), np.full(len(pieces), -1)
    onwards, backwards = sorted_texts(pieces[:, REACH:]), sorted_texts(pieces[:, REACH - 1 :: -1])
    for start in range(REACH + 1):
        held = np.flatnonzero((before >= REACH - start) & (after >= LENGTH - REACH + start))
        key = (ranks(*onwards, LENGTH - REACH + start) * (len(pieces) + 1) + ranks(*backwards, REACH - start))[held]
        order = np.argsort(key, kind="stable")
        again = held[order[1:][key[order[1:]] == key[order[:-1]]]]
        first[again] = np.minimum(first[again], start)
        last[again] = start
    return first, last


def _squeeze(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(x).tobytes())


def _open(x: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(x), kind)


def _dealt(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of anchors by part, and where each part begins in it."""
    part = ((hashes >> np.uint64(24)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _by_part(batches, columns: int):
    """Packed rows of each part that landed in this task."""
    held: dict[int, list[tuple]] = {}
    for b in batches:
        for p, *row in zip(*(b.column(i).to_pylist() for i in range(columns))):
            held.setdefault(p, []).append(row)
    while held:
        yield held.popitem()[1]


def repeated_anchors(docs: DataFrame, parts: int) -> DataFrame:
    """(row_hash, places) of anchors that occur at least twice.

    They leave the parts one by one: lists for each document and part would grow in number with the parts.
    """
    def pack(batches):
        hasher = Hasher(STRETCH)
        for b in batches:
            for part in slices(b):
                found = [anchors(t, hasher) for t in texts_of(part)]
                places, hashes = (np.concatenate([f[i] for f in found]) for i in (0, 1))
                doc = np.repeat(part.column("row_hash").to_numpy(), [len(f[0]) for f in found])
                order, ends = _dealt(hashes, parts)
                rows = [(p, hashes[o].tobytes(), _squeeze(places[o]), _squeeze(doc[o]))
                        for p, (a, z) in enumerate(zip(ends, ends[1:])) if a < z for o in (order[a:z],)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*rows) if rows else [()] * 4, (pa.int64(), *[pa.binary()] * 3))], ["part", "hashes", "places", "docs"])

    def repeated(batches):
        for rows in _by_part(batches, 4):
            hashes = np.concatenate([np.frombuffer(r[0], np.uint64) for r in rows])
            places, docs = (np.concatenate([_open(r[i], np.int64) for r in rows]) for i in (1, 2))
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            kept = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            yield pa.RecordBatch.from_arrays([pa.array(docs[kept]), pa.array(places[kept])], ["row_hash", "place"])

    packed = docs.select("row_hash", "text").mapInArrow(pack, "part long, hashes binary, places binary, docs binary")
    return (packed.repartitionById(parts, F.col("part").cast("int")).mapInArrow(repeated, "row_hash long, place long")
            .groupBy("row_hash").agg(F.collect_list("place").alias("places")))


def packed_texts(docs: DataFrame) -> DataFrame:
    """Compressed texts, which halve what a join by document shuffles."""
    def rows(texts):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return {"packed": [squeeze(t) for t in texts]}

    return map_texts(docs, rows, "packed binary")


def repeated_stretches(docs: DataFrame, parts: int) -> DataFrame:
    """(row_hash, start, end) of bytes in passages that stand earlier; stretches may overlap.

    Earlier is a smaller doc_id, ids before nulls, then a smaller row hash, then a smaller start.
    """
    around = LENGTH + REACH

    def surroundings(batches):
        hasher = Hasher(GRAM)
        for b in batches:
            for part in slices(b, "packed"):
                ids, rows = part.column("doc_id").to_pylist(), part.column("row_hash").to_pylist()
                order = sorted(range(len(rows)), key=lambda i: (ids[i] is None, ids[i] or 0, rows[i]))
                seen, settled, held = {}, [], []
                for i in order:
                    text = zstandard.ZstdDecompressor().decompress(part.column("packed")[i].as_py())
                    near: dict[bytes, int] = {}
                    for a in sorted(set(part.column("places")[i].as_py())):
                        lo, hi = max(0, a - REACH), min(len(text), a + LENGTH)
                        piece = text[lo:hi]
                        own = (rows[i], lo)
                        period = a - near.get(piece, -LENGTH)
                        near[piece] = a
                        if period <= REACH + 1 and a - lo == REACH:
                            hi = run_end(text, hi, period)
                        # Documents and places come in order, so another place found here is an earlier one.
                        if seen.setdefault((a - lo, piece), own) != own:
                            settled.append((rows[i], lo, hi))
                        else:
                            held.append((a - lo, piece, i, lo))
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(len(settled), pa.int64()), *[pa.array([s[j] for s in settled], pa.int64()) for j in range(3)],
                    *[pa.nulls(len(settled), pa.binary())] * 4], names)
                if not held:
                    continue
                grams = np.frombuffer(b"".join(p[a : a + GRAM] for a, p, _, _ in held), np.uint8).reshape(-1, GRAM)
                hashes = hasher(grams, GRAM)[:, 0]
                pieces = np.frombuffer(b"".join((b"\0" * (REACH - a) + p).ljust(around, b"\0") for a, p, _, _ in held),
                                       np.uint8).reshape(-1, around)
                size = np.array([(a, len(p) - a) for a, p, _, _ in held], np.uint8)
                # Documents as (is null, id, row hash), their order across tasks, then the anchor's place.
                doc = np.array([(ids[i] is None, ids[i] or 0, rows[i], lo + a) for a, _, i, lo in held], np.int64)
                o, ends = _dealt(hashes, FINER * parts)
                made = [(p, _squeeze(pieces[s]), _squeeze(size[s]), _squeeze(doc[s]))
                        for p, (x, z) in enumerate(zip(ends, ends[1:])) if x < z for s in (o[x:z],)]
                p, *packed = zip(*made)
                yield pa.RecordBatch.from_arrays([pa.array(p, pa.int64()), *[pa.nulls(len(p), pa.int64())] * 3,
                                                  *[pa.array(x, pa.binary()) for x in packed], pa.nulls(len(p), pa.binary())], names)

    names = ["part", "row_hash", "start", "end", "pieces", "sizes", "docs", "_"]

    def mark(batches):
        def packed_only():
            for b in batches:
                yield b.filter(b.column("part").is_valid()).select(["part", "pieces", "sizes", "docs"])

        for rows in _by_part(packed_only(), 4):
            pieces = np.concatenate([_open(r[0], np.uint8) for r in rows]).reshape(-1, around)
            size = np.concatenate([_open(r[1], np.uint8) for r in rows]).reshape(-1, 2)
            doc = np.concatenate([_open(r[2], np.int64) for r in rows]).reshape(-1, 4)
            order = np.lexsort(doc.T[::-1])
            first, last = repeated_starts(pieces[order], *size[order].T.astype(np.int64))
            found = np.flatnonzero(last >= 0)
            # Passages of one piece overlap, so they make one stretch.
            own = doc[order[found]]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(own[:, 2])), pa.array(own[:, 3] - REACH + first[found]),
                                              pa.array(own[:, 3] - REACH + last[found] + LENGTH)], ["row_hash", "start", "end"])

    kinds = "part long, row_hash long, start long, end long, pieces binary, sizes binary, docs binary, _ binary"
    found = packed_texts(docs.select("doc_id", "row_hash", "text")).join(repeated_anchors(docs, parts), "row_hash")
    path = work_dir(docs.sparkSession, "repeats")
    found.select("doc_id", "row_hash", "packed", "places").mapInArrow(surroundings, kinds).write.parquet(path)
    made = docs.sparkSession.read.parquet(path)
    return (made.filter("part IS NOT NULL").select("part", "pieces", "sizes", "docs").repartitionById(FINER * parts, F.col("part").cast("int"))
            .mapInArrow(mark, "row_hash long, start long, end long")
            .unionByName(made.filter("part IS NULL").select("row_hash", "start", "end")))


def cut(text: bytes, stretches: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the stretches, and how many separate runs they make."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(stretches):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """What is left of each document.

    Returns ``doc_id``, ``row_hash``, ``n_bytes``, ``n_removed``, ``n_spans``
    (separate runs cut out), ``kept`` (binary, null where nothing was cut) and ``kept_sha256``.  Null and
    short texts lose nothing.  Rows that agree in every column are one document, so they don't remove each other.
    """
    docs = docs.select("doc_id", row_key(docs).alias("row_hash"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    found = (repeated_stretches(docs, max(1, -(-size // PART_BYTES))).groupBy("row_hash")
             .agg(F.collect_set(F.struct("start", "end")).alias("stretches")))

    def remove(batches):
        for b in batches:
            rows = []
            for packed, stretches in zip(b.column("packed").to_pylist(), b.column("stretches").to_pylist()):
                whole = zstandard.ZstdDecompressor().decompress(packed)
                left, runs = cut(whole, [(s["start"], s["end"]) for s in stretches])
                rows.append((len(whole) - len(left), runs, left, hashlib.sha256(left).hexdigest()))
            made = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([b.column("row_hash"), *[pa.array(x, t) for x, t in zip(
                made, (pa.int64(), pa.int64(), pa.binary(), pa.string()))]], ["row_hash", "n_removed", "n_spans", "kept", "sha"])

    changed = (packed_texts(docs.select("row_hash", "text")).join(found, "row_hash").select("row_hash", "packed", "stretches")
               .mapInArrow(remove, "row_hash long, n_removed long, n_spans long, kept binary, sha string")
               .dropDuplicates(["row_hash"]))
    whole = docs.select("doc_id", "row_hash", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("whole"))
    return whole.join(changed, "row_hash", "left").select(
        "doc_id", "row_hash", "n_bytes", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")],
        "kept", F.coalesce("sha", "whole").alias("kept_sha256"))
