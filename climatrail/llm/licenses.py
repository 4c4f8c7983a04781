"""License notices in documents, found by an exact set-similarity join.

Every notice is a set of words.  A block is a stretch of twice as many words
as the notice has, beginning at each multiple of the notice's length, so any
copy of the notice lies within one block.  A block matches if it holds at
least the notice's share of its words.

The join orders the notices' words from rare to frequent, as counted over all
documents.  A block that matches must hold one of the notice's first
``n - needed + 1`` words (prefix filter), enough notice words at all (length
filter) and enough of them from the first shared one on (positional filter);
only then are the sets compared.  The filters never drop a match.

The notices are a fixed, small table and go to every task; documents are read
twice and nothing but the words' counts is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.llm.texts import alnum_words, map_texts, texts_of


@dataclass(frozen=True)
class Notice:
    """``exact`` notices also need their words to stand consecutively somewhere in the block."""

    label: str
    text: str
    share: float = 1.0
    exact: bool = False


# Opening words of common license texts and the short forms that name them.
NOTICES = (
    Notice("mit", "MIT License", exact=True),
    Notice("apache", "Apache License", exact=True),
    Notice("gpl", "General Public License", exact=True),
    Notice("cc-by-nc", "licensed under CC BY-NC"),
    Notice("cc-by-sa", "licensed under CC BY-SA"),
    Notice("creative-commons", "Creative Commons Attribution"),
    Notice("mozilla", "Mozilla Public License"),
    Notice("bsd", "BSD License"),
    Notice("all-rights-reserved", "all rights reserved"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                  "software and associated documentation files", 0.8),
    Notice("apache", "you may not use this file except in compliance with the License. "
                     "You may obtain a copy of the License at", 0.8),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
                  "of the GNU General Public License as published by the Free Software Foundation", 0.8),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met", 0.8),
)


def word_frequencies(docs: DataFrame, words: Iterable[bytes], text: str = "text") -> dict[bytes, int]:
    """Number of documents that hold each of a few given words."""
    wanted = frozenset(words)

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for t in texts_of(batch, text):
                seen.update(wanted.intersection(alnum_words(t)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}


class NoticeIndex:
    """Prefix index over the notices' rarest words."""

    def __init__(self, notices: Sequence[Notice], frequency: dict[bytes, int]):
        words = {w for n in notices for w in alnum_words(n.text.encode())}
        self.rank = {w: i for i, w in enumerate(sorted(words, key=lambda w: (frequency.get(w, 0), w)))}
        self.notices = []
        self.prefix: dict[bytes, list[int]] = {}
        for k, notice in enumerate(notices):
            sequence = alnum_words(notice.text.encode())
            ordered = sorted(set(sequence), key=self.rank.get)
            needed = max(1, math.ceil(notice.share * len(ordered) - 1e-9))
            self.notices.append((notice, sequence, {self.rank[w]: i for i, w in enumerate(ordered)}, needed))
            for w in ordered[: len(ordered) - needed + 1]:
                self.prefix.setdefault(w, []).append(k)
        self.keys = frozenset(self.prefix)

    def blocks(self, words: list[bytes]) -> list[dict]:
        """Matching blocks of a text; an exact notice gives one entry for each place it stands at."""
        present = self.keys.intersection(words)
        if not present:
            return []
        candidates = set()
        for at, w in enumerate(words):
            if w in present:
                for k in self.prefix[w]:
                    block = at // len(self.notices[k][1])
                    candidates.update(((k, block), (k, max(0, block - 1))))
        found = {}
        for k, block in sorted(candidates):
            notice, sequence, order, needed = self.notices[k]
            size = len(sequence)
            start = block * size
            held = words[start : start + 2 * size]
            ranks = sorted({self.rank[w] for w in held if w in self.rank})
            if len(ranks) < needed:
                continue
            first = next(((order[r], j) for j, r in enumerate(ranks) if r in order), None)
            if first is None or 1 + min(len(order) - first[0] - 1, len(ranks) - first[1] - 1) < needed:
                continue
            shared = sum(r in order for r in ranks)
            if shared < needed:
                continue
            if not notice.exact:
                found[k, start] = (start, start + len(held), shared / len(order))
                continue
            for s in range(start, start + len(held) - size + 1):
                if words[s : s + size] == sequence:
                    found[k, s] = (s, s + size, 1.0)
        return [{"label": self.notices[k][0].label, "exact": self.notices[k][0].exact, "start": s, "end": e,
                 "share": share} for (k, _), (s, e, share) in sorted(found.items())]


def license_blocks(docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text") -> DataFrame:
    """Every block of every text that matches a notice.

    Returns ``doc_id``, ``n_words`` and ``blocks``: an array of (label, exact, start, end, share), positions in words, end
    exclusive.  Null and empty texts have no words and an empty array;
    repeated rows each get their own result.
    """
    index = NoticeIndex(notices, word_frequencies(
        docs, {w for n in notices for w in alnum_words(n.text.encode())}, text))

    def rows(texts):
        words = [alnum_words(t) for t in texts]
        return {"n_words": [len(w) for w in words], "blocks": [index.blocks(w) for w in words]}

    return map_texts(docs.select("doc_id", F.col(f"`{text}`").alias("text")), rows, "n_words long, blocks array<struct<label: string, exact: boolean, "
                                 "start: long, end: long, share: double>>")
