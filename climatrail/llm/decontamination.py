"""Training documents that contain benchmark items.

The test items form an inverted index with BM25 weights; every passage of
every training document queries it.  An item's weights are divided by its
score against itself, so one threshold fits long and short items.

A passage is as long as the item asks for: up to four times its words.  So what
is found for an item does not depend on how long the other items are.

Items are stored in blocks, and a term's postings name the highest weight it
has in each block.  As in block-max WAND, the highest weights of a passage's
terms are added up block by block; only blocks that could reach the threshold in
that passage have their items scored.  A bounded number of passages is tested at once, in arrays.
Whatever passes is verified: the passage must hold enough of the word pairs of
the item's question, and of its answer.

Short items share most of their words with common phrases, so they count only
where all their words follow each other.  In scripts written without spaces
every character is a word.

The index is built for a bounded number of items at a time and sent to every
task; a larger benchmark is searched in several passes over the documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.llm.texts import alnum_words, map_texts, row_key

# Share of an item's own score that a passage must reach.
THRESHOLD = 0.5
# Share of the word pairs of the question, and of the answer, that the passage must hold.
OVERLAP = 0.5
# Items of one index, and of one of its blocks.
SHARD_ITEMS = 5000
BLOCK_ITEMS = 8
# Passages times items that are scored at once.
CELLS = 1 << 21
# Share of the threshold that the terms whose postings are never read may reach.
SKIPPED = 0.4
# Items of fewer words must stand in the text word for word; a character of a script without spaces is half a word.
LEAST_WORDS = 8
K1, B = 1.2, 0.75
SENTENCE_END = re.compile(rb"[.?!\n]+\s+|(?:\xE3\x80\x82|\xEF\xBC[\x81\x9F])(?!\Z)")
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("[\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FA\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
                      "\uF900-\uFAFF\uFF66-\uFF9F\U00020000-\U0003FFFF]")
# Their punctuation, and the wide forms of ASCII punctuation.
WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u303F\u30FB\uFF01-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65]")
# First bytes of all these characters.
MAYBE_UNSPACED = re.compile(rb"[\xE0\xE1\xE3-\xE9\xEF\xF0]")


def item_words(text: bytes) -> list[bytes]:
    """Lower-case words; characters of scripts without spaces are words of their own."""
    if MAYBE_UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text.decode())).encode()
    return alnum_words(text)


def is_short(words: list[bytes]) -> bool:
    unspaced = sum(len(w) > 2 and UNSPACED.fullmatch(w.decode()) is not None for w in words)
    return len(words) - unspaced / 2 < LEAST_WORDS


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; without one of two words or more, the last third of its words."""
    *question, answer = SENTENCE_END.split(text.strip())
    q, a = item_words(b" ".join(question)), item_words(answer)
    if len(q) < 2 or len(a) < 2:
        words = q + a
        cut = len(words) - max(2, len(words) // 3)
        q, a = words[:cut], words[cut:]
    return q, a


def pairs(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:]))


class Postings:
    """Posting lists of terms over items, or over blocks of items with the highest weight in each."""

    def __init__(self, terms: np.ndarray, owners: np.ndarray, weights: np.ndarray, n_terms: int, n_owners: int):
        key, at = np.unique(terms * n_owners + owners, return_inverse=True)
        self.weight = np.zeros(len(key))
        np.maximum.at(self.weight, at, weights)
        self.owner, self.n_owners = key % n_owners, n_owners
        self.first = np.searchsorted(key // n_owners, np.arange(n_terms + 1))

    def sums(self, stretch: np.ndarray, terms: np.ndarray, stretches: int, wanted: np.ndarray | None = None) -> np.ndarray:
        """Summed weights of each owner in each passage; a passage is a stretch of text and the next one.

        ``wanted`` names the blocks of owners to read in each stretch; without it, all are read.
        """
        counts = self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[terms] - ends + counts, counts)
        stretch = np.repeat(stretch, counts)
        if wanted is not None:
            read = wanted[stretch, self.owner[at] // BLOCK_ITEMS]
            stretch, at = stretch[read], at[read]
        place = stretch * self.n_owners + self.owner[at]
        found = np.bincount(place, self.weight[at], stretches * self.n_owners).reshape(stretches, self.n_owners)
        found[:-1] += found[1:]
        return found


def stride_of(n_words: int) -> int:
    """Distance between the passages that are searched for an item: its words, rounded up to a power of two."""
    return 1 << (n_words - 1).bit_length()


class EqualPassages:
    """Items that are searched in passages of one length.

    Passages are two strides long and start at every stride, so any of the items lies whole in one of them.
    """

    def __init__(self, stride: int, items: list[int], weights: list[dict[bytes, float]], rest: np.ndarray, term: dict[bytes, int]):
        self.stride, self.items, self.rest, self.n_terms = stride, items, rest[items], len(term)
        entries = [(term[t], k, w) for k, i in enumerate(items) for t, w in weights[i].items() if t in term]
        terms, owners, found = (np.array(x) for x in zip(*entries)) if entries else (np.zeros(0, int),) * 3
        starts = np.arange(0, len(items), BLOCK_ITEMS)
        self.by_item = Postings(terms, owners, found, len(term), len(items))
        self.by_block = Postings(terms, owners // BLOCK_ITEMS, found, len(term), len(starts))
        self.block_rest = np.maximum.reduceat(self.rest, starts)

    def candidates(self, places: np.ndarray, terms: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """(start, item) of all passages in which an item could reach ``least``, from the places of indexed terms."""
        # A term counts once in each stretch.
        stretch, terms = np.divmod(np.unique(places // self.stride * self.n_terms + terms), self.n_terms)
        at_once = max(1, CELLS // len(self.items))
        end = int(stretch[-1]) + 1
        # The first indexed term may stand in the second half of a passage.
        for first in range(max(0, int(stretch[0]) - 1), end, at_once):
            # The last passage reaches into the stretch after it.
            n = min(at_once, end - first)
            a, z = np.searchsorted(stretch, (first, first + n + 1))
            here, own = stretch[a:z] - first, terms[a:z]
            hopeful = self.by_block.sums(here, own, n + 1) + self.block_rest >= least
            hopeful[n] = False
            if not hopeful.any():
                continue
            read = hopeful.copy()
            read[1:] |= hopeful[:-1]
            scores = self.by_item.sums(here, own, n + 1, read) + self.rest
            for passage, k in np.argwhere((scores >= least) & np.repeat(hopeful, BLOCK_ITEMS, axis=1)[:, : len(self.items)]).tolist():
                yield (first + passage) * self.stride, self.items[k]


class ShortItems:
    """Items found only where all their words follow each other, each looked up by its rarest word."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        frequency = Counter(w for _, own in items for w in set(own))
        self.by_word: dict[bytes, list[tuple[int, int, int, list[bytes]]]] = {}
        for k, (i, own) in enumerate(items):
            at = min(range(len(own)), key=lambda n: (frequency[own[n]], -len(own[n])))
            self.by_word.setdefault(own[at], []).append((k, i, at, own))

    def search(self, words: list[bytes]) -> list[dict]:
        """Items in a text, each with its first place."""
        found: dict[int, dict] = {}
        for place in [n for n, w in enumerate(words) if w in self.by_word] if self.by_word else []:
            for k, i, at, own in self.by_word[words[place]]:
                start = place - at
                if k not in found and start >= 0 and words[start : start + len(own)] == own:
                    found[k] = {"item_id": i, "start": start, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0}
        return list(found.values())


class ItemIndex:
    """Inverted index of test items with block maxima.

    The terms that most items share can't bring any item near the threshold by
    themselves.  Their posting lists are never read: what they could add at most
    is known for each item beforehand.
    """

    def __init__(self, items: list[tuple[int, bytes]], frequency: Counter, n_items: int, mean_words: float,
                 threshold: float):
        self.ids = [i for i, _ in items]
        self.threshold = threshold
        words = [item_words(t) for _, t in items]
        self.parts = [tuple(map(pairs, question_and_answer(t))) for _, t in items]
        self.weights = []
        for own in words:
            norm = K1 * (1 - B + B * len(own) / mean_words)
            w = {t: math.log(1 + (n_items - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                 for t, n in Counter(own).items()}
            total = sum(w.values())
            self.weights.append({t: x / total for t, x in w.items()})
        holders: dict[bytes, list[int]] = {}
        for k, own in enumerate(self.weights):
            for t in own:
                holders.setdefault(t, []).append(k)
        self.rest = np.zeros(len(items))
        ordered = sorted(holders, key=lambda t: (-len(holders[t]), t))
        skipped = 0
        for t in ordered:
            for k in holders[t]:
                self.rest[k] += self.weights[k][t]
            if self.rest.max() > threshold * SKIPPED:
                for k in holders[t]:
                    self.rest[k] -= self.weights[k][t]
                break
            skipped += 1
        self.term = {t: i for i, t in enumerate(ordered[skipped:])}
        by_stride: dict[int, list[int]] = {}
        for k, own in enumerate(words):
            by_stride.setdefault(stride_of(len(own)), []).append(k)
        self.groups = [EqualPassages(n, own, self.weights, self.rest, self.term) for n, own in sorted(by_stride.items())]

    def search(self, words: list[bytes], overlap: float) -> list[dict]:
        """Verified items in a text, each with its best passage."""
        terms = np.fromiter(map(self.term.get, words, repeat(-1)), np.int64, len(words))
        places = np.flatnonzero(terms >= 0)
        if not len(places):
            return []
        # Sums of the same weights in another order may differ in their last bits.
        least = self.threshold - 1e-9
        found: dict[int, dict] = {}
        for group in self.groups:
            for start, k in group.candidates(places, terms[places], least):
                own = words[start : start + 2 * group.stride]
                held = set(own)
                score = sum(w for t, w in self.weights[k].items() if t in held)
                if score < least or k in found and found[k]["score"] >= score:
                    continue
                here = pairs(own)
                q, a = (len(p & here) / len(p) for p in self.parts[k])
                if q >= overlap and a >= overlap:
                    found[k] = {"item_id": self.ids[k], "start": start, "score": score,
                                "question_overlap": q, "answer_overlap": a}
        return list(found.values())


def item_indexes(items: DataFrame, threshold: float, shard_items: int = SHARD_ITEMS):
    """Indexes of at most ``shard_items`` items each, one at a time: one of long items, or None, and one of short ones.

    Term statistics are those of all long items.  Texts without words are left out; repeated rows count once.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text")).filter("text IS NOT NULL").distinct()
    shards = -(-items.count() // shard_items)
    frequency: Counter = Counter()
    n = length = 0
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, shards)))
    for k in range(shards):
        for r in items.filter(shard == k).toLocalIterator():
            words = item_words(r.text.encode())
            if not is_short(words):
                frequency.update(set(words))
                length += len(words)
                n += 1
    for k in range(shards):
        own = sorted(((r.item_id, r.text.encode()) for r in items.filter(shard == k).collect()),
                     key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        long, short = [], []
        for i, text in own:
            words = item_words(text)
            if not is_short(words):
                long.append((i, text))
            elif words:
                short.append((i, words))
        if long or short:
            yield ItemIndex(long, frequency, n, length / n, threshold) if long else None, ShortItems(short)


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP,
                 text: str = "text", shard_items: int = SHARD_ITEMS) -> DataFrame:
    """One row for each document and test item it contains.

    Returns ``doc_id``, ``row_hash`` (tells rows with equal ids apart),
    ``item_id``, ``start`` (word at which the best passage begins), ``score``,
    ``question_overlap`` and ``answer_overlap``.  Null and empty texts contain
    nothing; repeated rows give repeated results; no items, no rows.
    """
    keyed = docs.select("doc_id", row_key(docs).alias("row_hash"), F.col(f"`{text}`").alias("text"))
    kind = ("array<struct<item_id: long, start: long, score: double, question_overlap: double, "
            "answer_overlap: double>>")
    found = None
    for index, short in item_indexes(items, threshold, shard_items):
        def rows(texts, index=index, short=short):
            return {"hits": [short.search(w) + (index.search(w, overlap) if index else []) for w in map(item_words, texts)]}

        part = map_texts(keyed, rows, f"hits {kind}").select("doc_id", "row_hash", F.inline("hits"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = keyed.limit(0).select("doc_id", "row_hash", F.inline(F.array().cast(kind)))
    return found


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no test item; same columns as ``docs``."""
    found = contaminated(docs, items, text=text).select(
        F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash")).distinct()
    keyed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), row_key(docs).alias("key"))
    return keyed.join(found, (F.col("key") == F.col("_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("_id")),
                      "left_anti").select("doc.*")
