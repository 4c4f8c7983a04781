"""Which tokens of two tokenizers stand for the same text.

Both tokenizers read every document.  Where tokens of both end at the same byte
and both go on with a token that begins with a space, the document is cut into
windows.  A window is known by its two tuples of ids; since most words come again,
its alignment is mostly looked up instead of worked out.

Within a window, places where both tokenizers end a token cut the ids into
groups, and tokens whose bytes overlap are linked.  A link is trusted by the number of
documents that hold it, counted over the whole corpus.

The table of id pairs is bounded by the vocabularies, not by the corpus.  It is still
sent to the tasks in slices of bounded size, as many as it takes.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.llm.texts import slices, texts_of
from climatrail.session import work_dir

# How byte-level vocabularies split text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Both tokenizers begin a new token at a single space, so long texts are encoded in stretches that end before one.
CUT = re.compile(r"(?<=\S) (?=\S)")
STRETCH = 1 << 20
# Ids of a pair share a number: those of the second tokenizer take the lower bits.
ID_BITS = 20
# Alignments of windows that a task remembers.
REMEMBERED = 1 << 18
# Id pairs that are sent to the tasks at a time.
SLICE_PAIRS = 2_000_000


def byte_vocabulary(file: bytes) -> list[bytes]:
    """Bytes of every mergeable token of a byte-level BPE file, by id.

    Such files write bytes that don't print as later characters.  Ids must follow the order of the merges.
    """
    model = json.loads(file)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    by_id = {i: t for t, i in model["vocab"].items()}
    merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    if [by_id[256 + i] for i in range(len(merged))] != merged:
        raise ValueError("the ids of this vocabulary do not follow its merges")
    return [bytes(byte_of[c] for c in by_id[i]) for i in range(256 + len(merged))]


class Side:
    """One tokenizer: its ids for texts that each follow a space, and the bytes of each id."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.marked = np.array([t.startswith(b" ") for t in tokens])


def byte_side(file: bytes) -> Side:
    tokens = byte_vocabulary(file)
    encoder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    return Side(lambda texts: [encoder.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) for t in texts], tokens)


def piece_side(file: bytes) -> Side:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=file)
    tokens = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
              for i in range(pieces.get_piece_size()) for p in (pieces.id_to_piece(i),)]
    return Side(lambda texts: [np.array(ids, np.int64) for ids in pieces.encode(texts, num_threads=1)], tokens)


def stretches(text: str, most: int = STRETCH) -> list[str]:
    """Parts of a text that single spaces join; each is longer than ``most`` characters, but for the last."""
    parts, start = [], 0
    while cut := CUT.search(text, start + most):
        parts.append(text[start : cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def align(windows: list[tuple[bytes, bytes]], left: Side, right: Side) -> list[tuple[bytes, bytes]]:
    """Groups of each window as text, and its links as packed numbers.

    A window is given by the packed ids of both sides.  All of them are laid end to end, so each step is one pass over arrays.
    """
    a, b = (np.frombuffer(b"".join([w[k] for w in windows]), np.uint32).astype(np.int64) for k in (0, 1))
    starts_a, starts_b = (np.cumsum([0] + [len(w[k]) // 4 for w in windows]) for k in (0, 1))
    ends_a, ends_b = np.cumsum(left.lengths[a]), np.cumsum(right.lengths[b])
    # Between two neighbouring ends of any token lies one link; a group ends where both sides do.
    ends = np.union1d(ends_a, ends_b)
    links = a[np.searchsorted(ends_a, ends)] << ID_BITS | b[np.searchsorted(ends_b, ends)]
    first = [0, *(8 * np.searchsorted(ends, ends_a[starts_a[1:] - 1], "right")).tolist()]
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    # The ids as written, each with what follows it: "," within a side, "|" between the sides, ";" after a group.
    written = np.concatenate([a + np.where(shared[group_a] == ends_a, 1 << ID_BITS, 0),
                              b + np.where(shared[group_b] == ends_b, 2 << ID_BITS, 0)])
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    kinds, at = np.unique(written[order], return_inverse=True)
    names = [b"%d%c" % (x & ((1 << ID_BITS) - 1), b",|;"[x >> ID_BITS]) for x in kinds.tolist()]
    text, edges, links = [names[i] for i in at.tolist()], (starts_a + starts_b).tolist(), links.tobytes()
    return [(b"".join(text[i:j])[:-1], links[k:m]) for i, j, k, m in zip(edges, edges[1:], first, first[1:])]


def equal_windows(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that stand for all others, and for each window the place of its own among them.

    Windows are sorted by a hash of their ids, then compared id by id with the one that stands for them.
    """
    mixed = np.zeros(len(cuts_a) - 1, np.uint64)
    for ids, cuts, odd in ((a, cuts_a, 0x9E3779B97F4A7C15), (b, cuts_b, 0xC2B2AE3D27D4EB4F)):
        place = (np.arange(len(ids)) - np.repeat(cuts[:-1], np.diff(cuts))).astype(np.uint64)
        x = (ids.astype(np.uint64) + np.uint64(1) + (place << np.uint64(ID_BITS))) * np.uint64(odd)
        x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = mixed * np.uint64(odd) + np.add.reduceat(x ^ x >> np.uint64(32), cuts[:-1])
    _, one, which = np.unique(mixed, return_index=True, return_inverse=True)
    for ids, cuts in ((a, cuts_a), (b, cuts_b)):
        sizes, first = np.diff(cuts), cuts[:-1][one][which]
        if (sizes != sizes[one][which]).any() or (ids != ids[np.arange(len(ids)) + np.repeat(first - cuts[:-1], sizes)]).any():
            # Different windows share a hash: each stands for itself.
            return np.arange(len(mixed)), np.arange(len(mixed))
    return one, which


class Document:
    """What is known of one document so far."""

    def __init__(self):
        self.same, self.n_a, self.n_b, self.n_groups, self.n_links = True, 0, 0, 0, 0
        self.digest, self.links = hashlib.sha256(), []

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Linked id pairs and how often each is linked."""
        if len(self.links) == 1:
            return self.links[0]
        numbers, times = (np.concatenate([x[k] for x in self.links]) for k in (0, 1))
        found, at = np.unique(numbers, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, at, times)
        return found, total


class Aligner:
    def __init__(self, a: Side, b: Side):
        self.a, self.b, self.known = a, b, {}

    def documents(self, texts: list[bytes]) -> list[Document | None]:
        """None stands for a text without tokens: an empty one, or one that a tokenizer does not render byte by byte."""
        made = [Document() if t else None for t in texts]
        parts = [(i, p) for i, t in enumerate(texts) if t for p in stretches(t.decode())]
        at, size = 0, 0
        for k, (_, p) in enumerate(parts, 1):
            size += len(p)
            if k == len(parts) or size >= 4 * STRETCH:
                self._read(parts[at:k], made)
                at, size = k, 0
        return [d if d and d.same else None for d in made]

    def _read(self, parts: list[tuple[int, str]], made: list[Document]) -> None:
        strings = [p for _, p in parts]
        read = []
        for (i, p), a, b in zip(parts, self.a.encode(strings), self.b.encode(strings)):
            whole = b" " + p.encode()
            if all(b"".join(map(side.tokens.__getitem__, ids.tolist())) == whole for side, ids in ((self.a, a), (self.b, b))):
                read.append((i, a, b))
            else:
                made[i].same = False
        if not read:
            return
        # One run of ids: every part begins with a space, so parts are cut from each other like words.
        a, b = (np.concatenate([r[k] for r in read]) for k in (1, 2))
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        next_a, next_b = (np.flatnonzero(side.marked[ids][1:]) for side, ids in ((self.a, a), (self.b, b)))
        _, in_a, in_b = np.intersect1d(ends_a[next_a], ends_b[next_b], assume_unique=True, return_indices=True)
        cuts_a, cuts_b = (np.concatenate([[0], n[k] + 1, [len(ids)]]) for n, k, ids in ((next_a, in_a, a), (next_b, in_b, b)))
        groups, links = self._windows(a, b, cuts_a, cuts_b)

        starts_a, starts_b = (np.cumsum([0] + [len(r[k]) for r in read]) for k in (1, 2))
        first = np.searchsorted(cuts_a, starts_a).tolist()
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        n_groups = np.diff(np.searchsorted(ends, np.concatenate([[0], ends_a])[starts_a], "right"))
        # Each link but a group's first begins one more token.
        n_links = np.diff(starts_a) + np.diff(starts_b) - n_groups
        held = np.repeat(np.arange(len(read)), n_links) << (2 * ID_BITS) | np.frombuffer(b"".join(links), np.int64)
        held, times = np.unique(held, return_counts=True)
        edges = np.searchsorted(held, np.arange(len(read) + 1) << (2 * ID_BITS)).tolist()
        numbers = held & ((1 << 2 * ID_BITS) - 1)
        for k, (i, own_a, own_b) in enumerate(read):
            d = made[i]
            if d.n_a:
                d.digest.update(b";")
            d.digest.update(b";".join(groups[first[k] : first[k + 1]]))
            d.n_a, d.n_b = d.n_a + len(own_a), d.n_b + len(own_b)
            d.n_groups, d.n_links = d.n_groups + int(n_groups[k]), d.n_links + int(n_links[k])
            d.links.append((numbers[edges[k] : edges[k + 1]], times[edges[k] : edges[k + 1]]))

    def _windows(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Groups and links of all windows; of equal windows only one is looked up."""
        one, which = equal_windows(a, b, cuts_a, cuts_b)
        raw_a, raw_b = a.astype(np.uint32).tobytes(), b.astype(np.uint32).tobytes()
        edges = (4 * x for x in (cuts_a[one], cuts_a[one + 1], cuts_b[one], cuts_b[one + 1]))
        keys = [(raw_a[i:i2], raw_b[j:j2]) for i, i2, j, j2 in zip(*(x.tolist() for x in edges))]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list({k for k in keys if k not in self.known}):
            self.known.update(zip(new, align(new, self.a, self.b)))
        groups, links = zip(*map(self.known.__getitem__, keys))
        which = which.tolist()
        return list(map(groups.__getitem__, which)), list(map(links.__getitem__, which))


def squeeze(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(x.tobytes())


def unpack(x: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.int64)


def aligned(docs: DataFrame, byte_file: bytes, piece_file: bytes, text: str = "text") -> DataFrame:
    """One row for each document with its measures and packed links, and rows of (pair, n_docs) from each task."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_side(byte_file), piece_side(piece_file))
        for batch in batches:
            for part in slices(batch):
                found = aligner.documents(texts_of(part))
                pairs = [d.pairs() if d else None for d in found]
                of = lambda name: pa.array([getattr(d, name) if d else 0 for d in found], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), *map(of, counts), pa.array([d.digest.hexdigest() if d else "" for d in found]),
                    pa.array([squeeze(np.diff(p[0], prepend=0)) if p else None for p in pairs], pa.binary()),
                    pa.array([squeeze(p[1]) if p else None for p in pairs], pa.binary()),
                    *[pa.nulls(len(found), pa.int64())] * 2], names)
                held, n = np.unique(np.concatenate([np.zeros(0, np.int64), *[p[0] for p in pairs if p]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(len(held), part.column("doc_id").type), *[pa.nulls(len(held), pa.int64())] * 4, pa.nulls(len(held), pa.string()),
                    *[pa.nulls(len(held), pa.binary())] * 2, pa.array(held), pa.array(n)], names)

    counts = ["n_a", "n_b", "n_groups", "n_links"]
    names = ["doc_id", *counts, "groups_sha256", "pairs", "times", "pair", "n_docs"]
    source = docs.select("doc_id", F.col(f"`{text}`").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(work, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                   "pairs binary, times binary, pair long, n_docs long")


def rated(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``documents`` with ``n_best`` and ``count_sum`` over the links that ``table`` holds.

    Its columns are the pairs in order, the documents of each, and the most documents of any pair of the same first id.
    """
    sent = documents.sparkSession.sparkContext.broadcast(table)
    names = [c for c in documents.columns if c not in ("pairs", "times")]

    def work(batches):
        known, n_docs, most = sent.value
        for batch in batches:
            best, total = [], []
            for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                if pairs is None or not len(known):
                    best.append(0), total.append(0)
                    continue
                pairs, times = np.cumsum(unpack(pairs)), unpack(times)
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                times = np.where(known[at] == pairs, times, 0)
                best.append(int(times[n_docs[at] == most[at]].sum()))
                total.append(int((times * n_docs[at]).sum()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(best, pa.int64()), pa.array(total, pa.int64())],
                                             [*names, "n_best", "count_sum"])

    kept = documents.drop("pairs", "times").schema
    return documents.mapInArrow(work, kept.add("n_best", "long").add("count_sum", "long"))


def align_tokenizers(docs: DataFrame, byte_file: bytes, piece_file: bytes, text: str = "text",
                     slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """How the ids of a byte-level BPE file and of a sentence-piece model align on each document.

    The arguments are the files' contents.  Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that no other link of the same first id exceeds in documents), ``count_sum`` (documents of each
    link, added up) and ``groups_sha256``.  Null and empty texts, and those that a tokenizer changes, have
    zeros and an empty digest.  Each row is a document of its own, also where rows repeat.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "alignment")
    aligned(docs, byte_file, piece_file, text).write.parquet(path)
    made = spark.read.parquet(path)
    pairs = made.filter("pair IS NOT NULL").groupBy("pair").agg(F.sum("n_docs").alias("n_docs")).withColumn(
        "a", F.shiftright("pair", ID_BITS))
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    pairs.join(most, "a").write.parquet(f"{path}-pairs")
    pairs = spark.read.parquet(f"{path}-pairs")
    parts = max(1, -(-pairs.count() // slice_pairs))

    documents = made.filter("pair IS NULL").drop("pair", "n_docs")
    if parts > 1:
        documents = documents.withColumn("_row", F.monotonically_increasing_id())
    found = None
    for k in range(parts):
        own = pairs.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == k).select("pair", "n_docs", "most").toArrow()
        table = np.array([c.to_numpy() for c in own.columns], np.int64).reshape(3, -1)
        rows = rated(documents, table[:, np.argsort(table[0])])
        found = rows if found is None else found.unionByName(rows)
    if parts > 1:
        same = [c for c in found.columns if c not in ("_row", "n_best", "count_sum")]
        found = found.groupBy("_row").agg(*[F.first(c).alias(c) for c in same], F.sum("n_best").alias("n_best"),
                                          F.sum("count_sum").alias("count_sum"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
