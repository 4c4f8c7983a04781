"""Word sequences that stand together more often than their parts would suggest, for each language.

A phrase is scored by its weakest cut: how often it occurs, squared, against how
often its two parts do.  Phrases grow word by word.  No phrase occurs more
often than its prefix, so the prefix's count bounds the score of all that may
grow from it.  Growth is best first: pairs are taken in the order of their bounds, down to a
threshold, and only words that follow those are counted.  If fewer phrases than
asked for survive above a language's threshold, its next pairs are taken, until its list, ties included, is settled.

Tasks count phrases on their own texts and send one row per phrase.  Which phrases
are worth counting reaches them as bitmaps of fixed size: a wrong bit costs a
needless count, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climatrail.llm.texts import slices, texts_of
from climatrail.session import materialize, work_dir

MIN_COUNT, TOP = 10, 2000
# A phrase is dropped if a longer one that holds it has at least this percentage of its count.
COVERED_PERCENT = 50
# A-Z to a-z; what ends a piece to a full stop; tabs to spaces.
CUT = bytes(46 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
STRETCH = 4 << 20
# Words that a task gathers before it counts, and distinct ones that it remembers.
GATHERED, REMEMBERED = 2_000_000, 1_000_000
# Phrases tested, and sent on, at a time.
TESTED, SENT = 200_000, 50_000
BITS = 25
WORDS = ("w1", "w2", "w3")


class Vocabulary(dict):
    """Numbers of words; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})
        self.gathered: list[np.ndarray] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def read(self, text: bytes) -> int:
        """Number the words of a text, long ones a stretch at a time."""
        text, start, before = text.translate(CUT), 0, len(self.gathered)
        while start < len(text):
            end = text.find(b" ", start + STRETCH)
            end = len(text) if end < 0 else end
            words = text[start:end].replace(b".", b" . ").split()
            self.gathered.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
            start = end
        self.gathered.append(np.zeros(1, np.int32))
        return sum(map(len, self.gathered[before:]))

    def counts(self, size: int, wanted) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
        """Phrases of ``size`` words that are wanted, and how often they stand in what was gathered."""
        words = pa.array(self, pa.binary()).cast(pa.string())
        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in self] if wanted else [], np.uint64)
        ids = np.concatenate(self.gathered)
        for start in range(0, len(ids), GATHERED):
            # A part holds fewer than 2**21 different words, so three of them make one key.
            known, part = np.unique(ids[start : start + GATHERED + size - 1], return_inverse=True)
            last, keys = len(part) - size + 1, []
            for at in range(0, last, TESTED):
                own = [part[at + k : min(at + TESTED, last) + k] for k in range(size)]
                keep = np.logical_and.reduce([known[x] > 0 for x in own])
                if wanted:
                    keep &= wanted([hashes[known[x]] for x in own])
                keys.append(reduce(lambda key, x: key << 21 | x, own)[keep])
            key = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
            first = np.flatnonzero(np.diff(key, prepend=-1))
            key, n = key[first], np.diff(first, append=len(key))
            for at in range(0, len(key), SENT):
                some = key[at : at + SENT]
                yield [words.take(pa.array(known[some >> 21 * k & (1 << 21) - 1])) for k in reversed(range(size))], n[at : at + SENT]


def phrase_counts(docs: DataFrame, size: int, wanted=None) -> DataFrame:
    """``lang``, the words and their count ``n`` for phrases within pieces of ``docs`` (lang, text).

    ``wanted`` gets the hashes of each phrase's words and says which to count.
    """
    names = ["lang", *WORDS[:size], "n"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Vocabulary] = {}
        waiting = 0

        def settle():
            for lang, vocabulary in held.items():
                for words, n in vocabulary.counts(size, wanted):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *words, pa.array(n, pa.int64())], names)
            held.clear()

        for batch in batches:
            for part in slices(batch):
                for lang, text in zip(part.column("lang").to_pylist(), texts_of(part)):
                    waiting += held.setdefault(lang, Vocabulary()).read(text)
                if waiting > GATHERED or sum(map(len, held.values())) > REMEMBERED:
                    yield from settle()
                    waiting = 0
        yield from settle()

    counted = docs.mapInArrow(work, f"lang string, {', '.join(f'{w} string' for w in WORDS[:size])}, n long")
    return counted.groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


def place(*hashes):
    """Bit of a word or of a pair of words, from their hashes: Spark columns or arrays."""
    if isinstance(hashes[0], Column):
        shifted = [F.shiftrightunsigned(h, 7 + 14 * k) for k, h in enumerate(hashes)]
        bit = shifted[0] if len(shifted) == 1 else shifted[0].bitwiseXOR(shifted[1])
        return bit.bitwiseAND(F.lit((1 << BITS) - 1))
    bit = np.bitwise_xor.reduce([h >> np.uint64(7 + 14 * k) for k, h in enumerate(hashes)])
    return (bit & np.uint64((1 << BITS) - 1)).astype(np.int64)


def bitmap(rows: DataFrame, *words: str):
    """Broadcast test for membership: true for every row, and for few others."""
    at = place(*[F.xxhash64(w) for w in words]) + 1
    pages = (rows.groupBy(F.bitmap_bucket_number(at).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
             .collect())
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for r in pages:
        bits[(r.page - 1) * 4096 : r.page * 4096] = np.frombuffer(r.bits, np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(bits)

    def holds(*hashes: np.ndarray) -> np.ndarray:
        bit = place(*hashes)
        return (sent.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)

    return holds


def score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left right)), exactly: the products may exceed 64 bits."""
    return F.expr(f"(1000000 * CAST({a} AS DECIMAL(20)) * {a}) div (CAST({left} AS DECIMAL(20)) * {right})")


def bound(a: str, part: str) -> Column:
    """No phrase that holds one of count ``a`` scores more against a part of count ``part``."""
    return F.expr(f"(1000000 * CAST({a} AS DECIMAL(20))) div {part}")


def scored_pairs(words: DataFrame, pairs: DataFrame) -> DataFrame:
    of = lambda w, f: words.select("lang", F.col("w1").alias(w), F.col("n").alias(f))
    return pairs.join(of("w1", "f1"), ["lang", "w1"]).join(of("w2", "f2"), ["lang", "w2"]).withColumn("score", score("n", "f1", "f2"))


def thresholds(pairs: DataFrame, goal: int) -> DataFrame:
    """(lang, threshold): the score that ``goal`` pairs of the language reach, or 0 if it has fewer pairs."""
    reached = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return (pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs")).withColumn("reached", reached)
            .groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= goal, F.col("score"))), F.lit(0)).alias("threshold")))


def survivors(docs: DataFrame, pairs: DataFrame, least: DataFrame, min_count: int, covered_percent: int) -> DataFrame:
    """All phrases of two or three words that score at least their language's threshold and that no longer one covers."""
    known = pairs.join(F.broadcast(least), "lang")
    held = known.filter("score >= threshold")
    grows = bitmap(known.filter(bound("n", "f1") >= F.col("threshold")), "w1", "w2")
    ends = bitmap(known.filter(bound("n", "f2") >= F.col("threshold")), "w1", "w2")
    in_held = bitmap(held, "w1", "w2")

    def wanted(h):
        # What may score enough itself, and what may cover a pair that does.
        return grows(h[0], h[1]) & ends(h[1], h[2]) | in_held(h[0], h[1]) | in_held(h[1], h[2])

    triples = materialize(phrase_counts(docs.join(F.broadcast(least.select("lang")), "lang"), 3, wanted).filter(F.col("n") >= min_count))
    side = lambda a, b, n, f, word: pairs.select("lang", F.col("w1").alias(a), F.col("w2").alias(b), F.col("n").alias(n), F.col(word).alias(f))
    cut = lambda left, right: F.struct(score("n", left, right).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))
    grown = (triples.join(side("w1", "w2", "n12", "f1", "f1"), ["lang", "w1", "w2"])
             .join(side("w2", "w3", "n23", "f3", "f2"), ["lang", "w2", "w3"])
             .withColumn("first", cut("f1", "n23")).withColumn("second", cut("n12", "f3"))
             .withColumn("cut", F.when(F.col("first.score") <= F.col("second.score"), F.col("first")).otherwise(F.col("second")))
             .join(F.broadcast(least), "lang").filter("cut.score >= threshold")
             .select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    inside = lambda a, b: triples.select("lang", F.col(a).alias("w1"), F.col(b).alias("w2"), "n")
    covers = (inside("w1", "w2").unionByName(inside("w2", "w3")).groupBy("lang", "w1", "w2").agg(F.max("n").alias("longer")))
    free = (held.join(covers, ["lang", "w1", "w2"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * covered_percent))
            .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("f1").alias("l"),
                    F.col("f2").alias("r"), "score"))
    return free.unionByName(grown)


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT,
                 lang: str = "lang", text: str = "text", first_goal: int | None = None) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by score, count and spelling.

    Returns ``lang`` (``und`` where null), ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of the parts at its
    weakest cut), ``n`` (all words of the language) and ``score``.  Null texts have no words; repeated rows each
    count.  ``first_goal`` is how many pairs of a language are taken at first.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    counted = phrase_counts(texts, 1)
    counted.groupBy("lang", F.when(F.col("n") >= min_count, F.col("w1")).alias("w1")).agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    stored = spark.read.parquet(f"{path}/words")
    words = stored.filter("w1 IS NOT NULL")
    common = bitmap(words, "w1")
    pairs = phrase_counts(texts, 2, lambda h: common(h[0]) & common(h[1])).filter(F.col("n") >= min_count)
    scored_pairs(words, pairs).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    goal, waiting, settled = first_goal or 2 * top, pairs, []
    while True:
        least = materialize(thresholds(waiting, goal))
        found = materialize(survivors(texts, pairs, least, min_count, covered_percent))
        short = materialize(least.join(found.groupBy("lang").agg(F.count("*").alias("n")), "lang", "left")
                            .filter((F.col("threshold") > 0) & (F.coalesce("n", F.lit(0)) < top)).select("lang"))
        settled.append(found.join(F.broadcast(short), "lang", "left_anti"))
        if short.isEmpty():
            break
        goal, waiting = 8 * goal, pairs.join(F.broadcast(short), "lang", "left_semi")
    all_found = settled[0]
    for more in settled[1:]:
        all_found = all_found.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = stored.groupBy("lang").agg(F.sum("n").alias("n"))
    return (all_found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(F.broadcast(total), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
