"""Katz back-off word-pair model, learned from documents and applied to documents.

The probability of a word after another is its Good-Turing discounted share of
what followed that word in training.  The mass that discounting frees goes to
the words never seen there, in proportion to their own probabilities, with a
weight that makes each context sum to exactly one.  A single word is treated
the same way, with all unknown words as one.

Words travel as 64-bit hashes.  Three tables hold the model, each in the shared
working folder:

* word counts, one row for each training word;
* pair statistics: tokens of all documents are dealt out by context, packed and
  compressed, so that every pair's count and every token that uses it meet in
  one task.  The most frequent contexts are dealt out by pair instead;
* the contexts that some token backs off from, with what their weight is made of.

A token first tries its pair; if that was never seen, it takes the context's
back-off weight times the word's own probability.  The counts of the most
frequent words, at most FREQUENT of them, go to every task; other words are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatrail.llm.texts import row_key, slices, texts_of
from climatrail.session import work_dir

END, START = (np.uint64(xxhash.xxh64_intdigest(x)) for x in (b"\n", b"\n\n"))
# Counts up to this one get their own discount; larger ones lose LARGE_LOSS, so every context frees some mass.
K = 5
LARGE_LOSS = 0.05
FREQUENT = 1 << 20
# Contexts dealt out by pair.
SPLIT_CONTEXTS = 1000
# Tokens that a task counts at once.
PART_TOKENS = 1_500_000


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by END, and the number of tokens of each."""
    words, lengths = [], []
    for t in texts:
        own = t.lower().split()
        words += own
        words.append(b"\n")
        lengths.append(len(own) + 1)
    coded = pa.array(words, pa.binary()).dictionary_encode()
    known = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()], np.array(lengths)


def discounts(n: list[int]) -> list[float]:
    """Good-Turing factors for counts 1 to K from the numbers of types seen 1 to K + 1 times.

    Where those are too few to give falling factors between 0 and 1, a count r keeps (r - 0.5) / r.
    """
    plain = [(r - 0.5) / r for r in range(1, K + 1)]
    if min(n) <= 0:
        return plain
    cut = (K + 1) * n[K] / n[0]
    if cut >= 1:
        return plain
    made = [((r + 1) * n[r] / (r * n[r - 1]) - cut) / (1 - cut) for r in range(1, K + 1)]
    return made if all(0 < d < 1 for d in made) else plain


@dataclass(frozen=True)
class WordModel:
    """Totals of the training tokens and the discounts of single words."""

    total: int
    types: int
    factors: tuple[float, ...]
    unknown: float

    @classmethod
    def of(cls, words: DataFrame) -> WordModel:
        r = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *[F.count_if(F.col("n") == i) for i in range(1, K + 2)]).first()
        d = discounts(list(r[2:]))
        freed = sum((1 - x) * i * r[1 + i] for i, x in enumerate(d, 1))
        # Without a word seen up to K times, unknown words get half a count.
        total = r[0] + (0 if freed else 0.5)
        return cls(r[0], r[1], tuple(x * r[0] / total if r[0] else 1.0 for x in (*d, 1.0)), (freed or 0.5) / total)

    def probability(self, n: np.ndarray) -> np.ndarray:
        f = np.array([0.0, *self.factors])[np.minimum(n, K + 1)]
        return np.where(n > 0, f * n / max(1, self.total), self.unknown)

    def column(self, n: Column) -> Column:
        f = F.element_at(F.array(*[F.lit(x) for x in self.factors]), F.least(n, F.lit(K + 1)).cast("int"))
        return F.when(n > 0, f * n / max(1, self.total)).otherwise(self.unknown)


def lookup(table: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> np.ndarray:
    """Counts of words in a table sorted by hash; 0 for those it lacks."""
    keys, counts = table
    if not len(keys):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[at] == words, counts[at], 0)


def word_counts(docs: DataFrame) -> DataFrame:
    def count(batches):
        for b in batches:
            b = b.filter(b.column("train"))
            for part in slices(b):
                words, n = np.unique(tokens(texts_of(part))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("train", "text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The words above the lowest count that at most ``most`` words exceed, sorted by hash."""
    sizes = sorted(words.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().collect(), reverse=True)
    least, held = 100_000, 0
    for r in sizes:
        if held + r["count"] > most:
            break
        held, least = held + r["count"], r.n
    table = words.filter(F.col("n") >= least).toArrow() if held else None
    if table is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def base_measures(docs: DataFrame, words: DataFrame, model: WordModel, frequent) -> DataFrame:
    """Tokens of each document, those known from training, and its score by add-one single words."""
    floor = math.log10(model.total + model.types + 1)

    def measure(batches):
        for b in batches:
            for part in slices(b):
                found, lengths = tokens(texts_of(part))
                n = lookup(frequent.value, found)
                starts = np.cumsum(lengths) - lengths
                rare = [x[n[s : s + k] == 0].view(np.int64) for s, k in zip(starts, lengths) for x in (found[s : s + k],)]
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c) for c in ("row", "doc_id", "row_hash", "train")), pa.array(lengths),
                    pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.where(n > 0, np.log10(n + 1), 0.0), starts)),
                    pa.array(rare, pa.list_(pa.int64()))], ["row", "doc_id", "row_hash", "train", "n_tokens", "n", "x", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("row", "doc_id", "row_hash", "train", "text").mapInArrow(
        measure, f"row long, doc_id {kind}, row_hash long, train boolean, n_tokens long, n long, x double, rare array<long>")
    keys = ["row", "doc_id", "row_hash", "train", "n_tokens", "n", "x"]
    return (
        measured.select(*keys, F.explode_outer("rare").alias("word"))
        .join(words.withColumnRenamed("n", "count"), "word", "left")
        .groupBy(*keys).agg(F.count("count").alias("more"), F.coalesce(F.sum(F.log10(F.col("count") + 1)), F.lit(0.0)).alias("y"))
        .select("doc_id", "row_hash", "train", "n_tokens", (F.col("n") + F.col("more")).alias("n_known"),
                (F.col("x") + F.col("y") - F.col("n_tokens") * floor).alias("base_score"))
    )


def packed_pairs(docs: DataFrame, parts: int, split: np.ndarray) -> DataFrame:
    """(context, word, document) of every token, dealt out to ``parts`` and packed."""
    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for b in batches:
            for piece in slices(b):
                words, lengths = tokens(texts_of(piece))
                context = np.concatenate([[START], words[:-1]])
                context[np.cumsum(lengths)[:-1]] = START
                doc = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
                mixed = np.where(np.isin(context, split), context * np.uint64(31) + words, context)
                part = ((mixed >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((words, context, part))
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                rows, train = piece.column("row_hash").to_numpy(), piece.column("train").to_numpy(zero_copy_only=False)
                made = []
                for p, (a, z) in enumerate(zip(ends, ends[1:])):
                    if a < z:
                        # Only the documents that the part has tokens of, by their place among those.
                        own, place = np.unique(doc[order[a:z]], return_inverse=True)
                        made.append((p, squeeze(context[order[a:z]].tobytes()), squeeze(words[order[a:z]].tobytes()),
                                     squeeze(place.astype(np.uint32).tobytes()), rows[own].tobytes() + train[own].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made)], ["part", "context", "word", "doc", "rows"])

    return docs.select("row_hash", "train", "text").mapInArrow(
        pack, "part long, context binary, word binary, doc binary, rows binary").repartition(parts, "part")


PAIR_ROWS = "kind string, a long, b long, row long, x double, " + ", ".join(f"n{r} long" for r in range(1, K + 2))


def _rows(kind: str, size: int, a=None, b=None, row=None, x=None, n=None) -> pa.RecordBatch:
    whole = lambda v: pa.nulls(size, pa.int64()) if v is None else pa.array(np.ascontiguousarray(v).view(np.int64))
    counts = np.zeros((K + 1, size), np.int64) if n is None else n
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * size, pa.string()), whole(a), whole(b), whole(row), pa.array(np.zeros(size) if x is None else np.asarray(x, np.float64)),
         *(pa.array(c) for c in counts)], [c.split()[0] for c in PAIR_ROWS.split(", ")])


def pair_statistics(packed: list[tuple], model: WordModel, frequent, contexts) -> list[pa.RecordBatch]:
    """What one part's tokens contribute.

    ``types``: pairs seen 1 to K + 1 times.  ``doc``: for each document, the summed
    logarithms of its seen pairs' shares and how many of them have each
    discount.  ``context``: for contexts that are backed off from, the seen mass
    to come.  ``rare``: their pairs whose word isn't frequent.  ``unseen``: tokens that back off.
    """
    open_ = zstandard.ZstdDecompressor().decompress
    read = lambda i, kind: [np.frombuffer(open_(p[i]), kind) for p in packed]
    h, w, docs = np.concatenate(read(0, np.uint64)), np.concatenate(read(1, np.uint64)), read(2, np.uint32)
    tables = [p[3] for p in packed]
    sizes = [len(t) // 9 for t in tables]
    offsets = np.cumsum([0, *sizes])
    doc = np.concatenate([d.astype(np.int64) + o for d, o in zip(docs, offsets)])
    row = np.concatenate([np.frombuffer(t[: 8 * n], np.int64) for t, n in zip(tables, sizes)])
    train = np.concatenate([np.frombuffer(t[8 * n :], bool) for t, n in zip(tables, sizes)])
    order = np.lexsort((w, h))
    h, w, doc = h[order], w[order], doc[order]
    new_h = np.concatenate([[True], h[1:] != h[:-1]])
    first = np.flatnonzero(new_h | np.concatenate([[True], w[1:] != w[:-1]]))
    seen = np.add.reduceat(train[doc].astype(np.int64), first)  # training count of each pair
    pair = np.repeat(np.arange(len(first)), np.diff([*first, len(h)]))
    h_first = np.flatnonzero(new_h[first])
    of_h = np.cumsum(new_h[first]) - 1
    whole = lookup(contexts.value, h[first][h_first])
    split = whole > 0
    total = np.where(split, whole, np.add.reduceat(seen, h_first))

    level = np.minimum(seen, K + 1)
    kept = np.where(seen > K, seen - LARGE_LOSS, seen)
    share = np.log10(np.maximum(kept, 1e-300) / np.maximum(total[of_h], 1))
    known = seen[pair] > 0
    present, local = np.unique(doc[known], return_inverse=True)
    by_level = np.bincount(local * (K + 1) + level[pair][known] - 1, minlength=len(present) * (K + 1)).reshape(-1, K + 1).T
    out = [_rows("types", 1, n=np.array([[np.sum(seen == r)] for r in range(1, K + 2)])),
           _rows("doc", len(present), row=row[present], x=np.bincount(local, share[pair][known], len(present)), n=by_level)]

    back = np.zeros(len(h_first), bool)
    back[of_h[pair[~known]]] = True
    # Another part may back off from a context that is dealt out by pair.
    needed = (back | split) & (total > 0)
    mine = np.flatnonzero(needed[of_h] & (seen > 0))
    n = lookup(frequent.value, w[first][mine])
    place = of_h[mine]
    sums = lambda v: np.bincount(place, v, len(h_first))
    counts = [sums(level[mine] == r).astype(np.int64)[needed] for r in range(1, K + 1)]
    # Large counts' mass in x, in counts; frequent followers' own probabilities in a row of their own kind.
    large = sums(np.where(seen[mine] > K, kept[mine], 0.0))[needed]
    out.append(_rows("context", int(needed.sum()), a=h[first][h_first][needed], b=total[needed], x=large,
                     n=np.array([*counts, np.zeros(int(needed.sum()), np.int64)])))
    out.append(_rows("followers", int(needed.sum()), a=h[first][h_first][needed],
                     x=sums(np.where(n > 0, model.probability(n), 0.0))[needed]))
    rare = mine[n == 0]
    out.append(_rows("rare", len(rare), a=h[first][rare], b=w[first][rare]))
    out.append(_rows("unseen", int((~known).sum()), a=h[~known], b=w[~known], row=row[doc[~known]]))
    return out


def language_scores(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Score each document by a model learned from the rows where ``train`` holds.

    Returns ``doc_id``, ``train``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one single words) and ``score`` (Katz), both log10
    probabilities of the whole text with its end.  A null or empty text is its
    end alone.  Repeated rows are learned from and scored each time.  Without
    training rows every word is unknown and has probability one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", row_key(docs).alias("row_hash"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    path = work_dir(spark, "language-model")
    word_counts(docs).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    model = WordModel.of(words)
    table = frequent_words(words, FREQUENT)
    frequent = spark.sparkContext.broadcast(table)
    base_measures(docs, words, model, frequent).write.parquet(f"{path}/documents")
    base = spark.read.parquet(f"{path}/documents")

    n_tokens, n_train = base.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count_if("train")).first()
    # END is never a context; START precedes every document.
    top = np.argsort(-table[1])[:SPLIT_CONTEXTS]
    split = sorted({int(w): int(n) for w, n in zip(table[0][top], table[1][top]) if w != END}.items() | {(int(START), n_train)})
    contexts = np.array([w for w, _ in split], np.uint64), np.array([n for _, n in split], np.int64)
    shared = spark.sparkContext.broadcast(contexts)

    def summarise(batches):
        held: dict[int, list[tuple]] = {}
        for b in batches:
            for p, *packed in zip(*(b.column(i).to_pylist() for i in range(5))):
                held.setdefault(p, []).append(packed)
        while held:
            yield from pair_statistics(held.popitem()[1], model, frequent, shared)

    packed_pairs(docs, max(1, -(-n_tokens // PART_TOKENS)), contexts[0]).mapInArrow(summarise, PAIR_ROWS).write.partitionBy(
        "kind").parquet(f"{path}/pairs")
    pairs = spark.read.schema(PAIR_ROWS).parquet(f"{path}/pairs")
    of = lambda kind: pairs.filter(F.col("kind") == kind)
    types = of("types").agg(*[F.coalesce(F.sum(f"n{r}"), F.lit(0)) for r in range(1, K + 2)]).first()
    d = discounts(list(types))

    probability = model.column(F.coalesce("n", F.lit(0)))
    followers = (of("rare").select("a", F.col("b").alias("word")).join(words, "word").select("a", probability.alias("x"))
                 .unionByName(of("followers").select("a", "x")).groupBy("a").agg(F.sum("x").alias("followers")))
    mass = F.sum("x") + sum(F.sum(f"n{r}") * r * d[r - 1] for r in range(1, K + 1))
    weights = (of("context").groupBy("a").agg((1 - mass / F.max("b")).alias("freed")).join(followers, "a")
               .select("a", F.log10(F.greatest("freed", F.lit(1e-12)) / F.greatest(1 - F.col("followers"), F.lit(1e-12))).alias("weight")))
    unseen = (of("unseen").select("a", "row", F.col("b").alias("word")).join(weights, "a", "left").join(words, "word", "left")
              .select("row", (F.coalesce("weight", F.lit(0.0)) + F.log10(probability)).alias("x")))
    seen = of("doc").select("row", (F.col("x") + sum(F.col(f"n{r}") * math.log10(d[r - 1]) for r in range(1, K + 1))).alias("x"))
    scores = seen.unionByName(unseen).groupBy(F.col("row").alias("row_hash")).agg(F.sum("x").alias("x"))
    # Equal rows share a hash, so their sums hold all of them.
    copies = base.groupBy("row_hash").agg(F.count("*").alias("copies"))
    return (base.join(scores.join(copies, "row_hash").select("row_hash", (F.col("x") / F.col("copies")).alias("score")), "row_hash")
            .select("doc_id", "train", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"))
