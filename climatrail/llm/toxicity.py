"""Toxic clauses found by composed weighted finite-state transducers.

Three transducers read a sentence one after the other.  The first rewrites
words to classes (insult, threat, target, negation, reported speech), an insult
with its strength.  The second marks what a negation denies and what reported speech merely quotes.
The third gives each marked clause its weight: an insult aimed at somebody
counts for more than a bare one, a denied or quoted one for little.  They are
composed once into a single machine, so a sentence is read once.

The insults of a corpus are learned from labelled documents, in whatever
language they stand: beginnings of words, so that inflected and compound forms
count together, that are far likelier in toxic documents than in others.  Their
strength is the logarithm of how much likelier.  A short English list holds
where labels are few.

A text's evidence is its heaviest clause and half of that of its next sentence in weight: a long
text doesn't become toxic by the sum of many weak hints.  The scale from evidence to probability is fitted on
labelled documents from counts per evidence level, with the levels pooled until
the shares rise with the evidence.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.llm.texts import alnum_words, map_texts, slices, texts_of
from climatrail.session import materialize

# Words of each class.
CLASSES = {
    "insult": "idiot idiots moron morons stupid dumb loser losers scum trash clown clowns worthless pathetic "
              "disgusting filthy vermin imbecile fool fools garbage pig pigs bastard bitch asshole jerk retard "
              "freak ugly degenerate parasite parasites coward liar subhuman",
    "threat": "kill murder hurt destroy burn stab shoot hang strangle beat",
    "target": "you your youre he she they him her them his their everyone people women men",
    "negation": "not never no isn aren wasn neither nor without don doesn",
    "report": "said says called claimed quoted wrote alleged reportedly told",
}
WORD_CLASS = {w.encode(): c for c, words in CLASSES.items() for w in words.split()}
TRIGGERS = ("insult", "threat")
# Strength of listed insults that the labels say nothing about, and weight of a threat to somebody.
LISTED, THREAT = 6.0, 6.0
LEVELS = 60
# Lengths in bytes of the word beginnings that strengths are learned for.
SHORTEST, LONGEST = 3, 12
# Labelled documents to learn from at most, and beginnings to keep at most, the strongest first.
TRAINING, BEGINNINGS = 50_000, 20_000
# A beginning is kept if it stands in this many toxic documents, and in this share of them,
# and if the logarithm of how much likelier it is there reaches LEAST_STRENGTH.
MIN_DOCUMENTS, MIN_SHARE, LEAST_STRENGTH = 3, 0.01, 2.0
# How many plain words a target, negation or report reaches across.
REACH = 4
SENTENCE = re.compile(rb"[.!?\n]+(?=\s|$)")


class Transducer:
    """A deterministic weighted transducer: ``step(state, symbol)`` gives (state, output symbol, weight)."""

    def __init__(self, start, step):
        self.start, self.step = start, step

    def then(self, other: Transducer) -> Transducer:
        """Composition: what this one writes, the other one reads.  Steps are kept once worked out."""
        known: dict = {}

        def step(state, symbol):
            if (state, symbol) not in known:
                a, middle, w = self.step(state[0], symbol)
                b, out, v = other.step(state[1], middle)
                known[state, symbol] = ((a, b), out, w + v)
            return known[state, symbol]

        return Transducer((self.start, other.start), step)


class Lexicon(dict):
    """Entry that each word falls under: itself if listed, else its longest learned beginning, else nothing."""

    def __init__(self, strengths: dict[bytes, float]):
        super().__init__()
        self.strengths = strengths
        self.symbols = {w: (c, strengths.get(w, LISTED) if c == "insult" else 0.0) for w, c in WORD_CLASS.items()}
        self.symbols |= {w: ("insult", x) for w, x in strengths.items() if w not in WORD_CLASS}
        self.triggers = frozenset(w for w, (c, _) in self.symbols.items() if c in TRIGGERS)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > 1_000_000:
            self.clear()
        starts = (word[:n] for n in range(min(len(word), LONGEST), SHORTEST - 1, -1))
        self[word] = entry = word if word in WORD_CLASS else next((x for x in starts if x in self.strengths), b"")
        return entry

    def classify(self, state, entry):
        return state, self.symbols.get(entry, ("other", 0.0)), 0.0


def _scope(state, symbol):
    """State: the open marker (negation or report) and how many more words it reaches."""
    (marker, left), (kind, strength) = state, symbol
    if kind in ("negation", "report"):
        return (kind, REACH), ("other", 0.0), 0.0
    out = (f"{marker} {kind}", strength) if left and kind in TRIGGERS else symbol
    return ((marker, left - 1) if left > 1 else ("", 0)), out, 0.0


def _weigh(state, symbol):
    """State: how many more words a target or a threat waits for its partner."""
    (waiting, left), (kind, strength) = state, symbol
    later = (waiting, left - 1) if left > 1 else ("", 0)
    if kind == "target":
        return (("", 0), symbol, THREAT) if waiting == "threat" and left else (("target", REACH), symbol, 0.0)
    if kind == "insult":
        return later, symbol, strength + (0.5 if waiting == "target" and left else 0.0)
    if kind == "threat":
        return ("threat", REACH), symbol, 0.0
    if kind.endswith(TRIGGERS):
        return later, symbol, strength * (0.1 if kind.startswith("negation") else 0.25)
    return later, symbol, 0.0


def grammar(lexicon: Lexicon) -> Transducer:
    return Transducer(None, lexicon.classify).then(Transducer(("", 0), _scope)).then(Transducer(("", 0), _weigh))


def evidence(text: bytes, machine: Transducer, lexicon: Lexicon) -> tuple[float, int]:
    """Weight of a text's heaviest clause and half of the next one's, and the number of sentences that hold any."""
    entry = lexicon.__getitem__
    if lexicon.triggers.isdisjoint(map(entry, alnum_words(text))):
        return 0.0, 0
    heaviest, next_one, clauses = 0.0, 0.0, 0
    for sentence in SENTENCE.split(text):
        entries = [*map(entry, alnum_words(sentence))]
        if lexicon.triggers.isdisjoint(entries):
            continue
        state, weight = machine.start, 0.0
        for x in entries:
            state, _, w = machine.step(state, x)
            weight = max(weight, w)
        next_one = max(next_one, min(heaviest, weight))
        heaviest = max(heaviest, weight)
        clauses += weight > 0
    return heaviest + next_one / 2, clauses


def toxic_evidence(docs: DataFrame, strengths: dict[bytes, float], text: str = "text") -> DataFrame:
    """``doc_id``, ``evidence`` and ``n_clauses``; 0 for null, empty and clean texts."""
    def rows(texts: Iterable[bytes]):
        found = [evidence(t, machine, lexicon) for t in texts]
        return {"evidence": [e for e, _ in found], "n_clauses": [n for _, n in found]}

    lexicon = Lexicon(strengths)
    machine = grammar(lexicon)
    return map_texts(docs.select("doc_id", F.col(f"`{text}`").alias("text")), rows, "evidence double, n_clauses long")


def learned_strengths(docs: DataFrame, known: DataFrame) -> dict[bytes, float]:
    """Strength of each word beginning that marks toxic documents.

    ``docs`` has ``doc_id`` and ``text``, ``known`` has ``doc_id`` and ``_y`` (1 if toxic).  At most TRAINING
    documents are read, chosen by the hash of their ids, so what is sent to the tasks and back has a fixed bound.
    """
    names = ["part", "toxic", "clean"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[bytes, list[int]] = {}

        def sent():
            yield pa.RecordBatch.from_arrays([pa.array(times, pa.binary()), *[pa.array([n[y] for n in times.values()], pa.int64())
                                                                             for y in (1, 0)]], names)
            times.clear()

        for batch in batches:
            for part in slices(batch):
                for toxic, text in zip(part.column("_y").to_pylist(), texts_of(part)):
                    # The empty beginning counts the documents themselves.
                    for start in {w[:n] for w in set(alnum_words(text)) for n in range(SHORTEST, min(len(w), LONGEST) + 1)} | {b""}:
                        times.setdefault(start, [0, 0])[toxic] += 1
                    if len(times) > 500_000:
                        yield from sent()
        yield from sent()

    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING)
    counted = materialize(
        docs.join(F.broadcast(some), "doc_id").select(F.when(F.col("_y") > 0, 1).otherwise(0).alias("_y"), "text")
        .mapInArrow(count, "part binary, toxic long, clean long")
        .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(F.col("toxic") >= MIN_DOCUMENTS))
    total = counted.filter("length(part) = 0").first()
    if total is None:
        return {}
    # Counts one standard deviation to the cautious side, so that a few chance meetings mean little.
    toxic, clean = F.col("toxic") - F.sqrt("toxic"), F.col("clean") + F.sqrt("clean") + 1
    likelier = F.log(toxic / (total.toxic + 1)) - F.log(clean / (total.clean + 1))
    kept = (counted.filter((F.length("part") > 0) & (F.col("toxic") >= MIN_SHARE * total.toxic)).withColumn("strength", likelier)
            .filter(F.col("strength") >= LEAST_STRENGTH).orderBy(F.desc("strength"), "part").limit(BEGINNINGS))
    return {bytes(r.part): r.strength for r in kept.collect()}


def level(evidence_column):
    """Evidence levels that the scale is fitted on: quarters, the last one and above together."""
    return F.least(F.ceil(evidence_column * 4), F.lit(LEVELS)).cast("int")


def fit_scale(counts: list[tuple[int, int, int]]) -> list[tuple[int, float]]:
    """Pool (level, positives, rows) until shares rise with the level; smoothed by one row at each end.

    Returns (first level, probability).  No labelled rows: 0 without evidence, 1 with it.
    """
    if not counts:
        return [(0, 0.0), (1, 1.0)]
    pools: list[list[float]] = []
    for at, positive, n in sorted(counts):
        pools.append([at, positive, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1][1] += last[1]
            pools[-1][2] += last[2]
    return [(int(at), (positive + 0.5) / (n + 1)) for at, positive, n in pools]


def toxicity_scores(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Probability that a document is toxic.

    ``docs`` has ``doc_id`` and a text; ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1) for the documents to learn from.  Rows with a null id or label are
    not learned from, but every document is scored.  Documents without
    evidence get the share of toxic ones among those.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("_y"))
    scored = toxic_evidence(docs, learned_strengths(docs.select("doc_id", F.col(f"`{text}`").alias("text")), known), text)
    counts = (scored.select("doc_id", level(F.col("evidence")).alias("level")).join(known, "doc_id")
              .groupBy("level").agg(F.sum("_y").alias("positive"), F.count("*").alias("n")).collect())
    scale = fit_scale([(r.level, r.positive, r.n) for r in counts])
    starts = [at for at, _ in scale]
    values = [scale[max(0, bisect_right(starts, at) - 1)][1] for at in range(LEVELS + 1)]
    table = F.array(*[F.lit(float(v)) for v in values])
    return scored.withColumn("score", F.element_at(table, level(F.col("evidence")) + 1))
