"""Document quality from the lines that a host repeats across its documents.

Headers, menus and notices stand on many documents of one host.  Every line
is normalised and hashed, and the documents of the host that hold it are
counted.  Lines above the limit are removed; a document left with too small a
share of its words is rejected, as is one that fails the rules on its own text.

Copies of one document also share lines, but those are content, and removing
copies is the work of near-duplicate removal.  So near-duplicates, by the same
SimHash groups, count as one document, however many there are.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.llm.components import components
from climatrail.llm.simhash import close_links, fingerprint, shingle_hashes
from climatrail.llm.texts import map_texts, row_key, signed
from climatrail.session import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A host's line is removed if it stands on more documents than this, near-duplicates counted once.
MAX_DOCUMENTS = 10
# Bits in which the fingerprints of near-duplicates may differ.
DISTANCE = 3
# A document is rejected if less than this share of its words is left.
MIN_SHARE_LEFT = 0.3


def line_hash(words: list[bytes]) -> int:
    """Hash of a line: ASCII letters lower-cased, runs of white space as one space."""
    return signed(xxhash.xxh64_intdigest(b" ".join(words).lower(), seed=42))


def repeated_words(text: bytes, hashes: list[int]) -> int:
    """Words that lie in a three-word window found at least twice in the text.

    ``hashes`` are those of the lower-cased windows.  Equal windows have equal
    hashes, so only windows that share one are compared word by word.
    """
    if len(set(hashes)) == len(hashes):
        return 0
    words, times = text.split(), Counter(hashes)
    shared = [i for i, h in enumerate(hashes) if times[h] > 1]
    found = Counter(tuple(words[i : i + 3]) for i in shared)
    covered = bytearray(len(words))
    for i in shared:
        if found[tuple(words[i : i + 3])] > 1:
            covered[i : i + 3] = b"\x01\x01\x01"
    return sum(covered)


def measures(text: bytes) -> dict:
    words, per_line, seen, duplicates = [], {}, set(), 0
    # Lower-cased words serve all measures: neither their number nor their length depends on case.
    for line, lowered in zip(text.split(b"\n"), text.lower().split(b"\n")):
        own = lowered.split()
        if own:
            duplicates += line in seen
            seen.add(line)
            words += own
            h = line_hash(own)
            per_line[h] = per_line.get(h, 0) + len(own)
    joined = b"".join(words)
    hashes = shingle_hashes(words)
    return {
        "n_words": len(words), "word_chars": len(joined.decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": duplicates, "n_repeat_words": repeated_words(text, hashes),
        "lines": [{"hash": h, "words": n} for h, n in per_line.items()],
        "fingerprint": signed(fingerprint(text, hashes=hashes)),
    }


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of each text, its distinct lines with their words, and its fingerprint."""
    def rows(texts):
        made = [measures(t) for t in texts]
        return {k: [m[k] for m in made] for k in
                ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines", "fingerprint")}

    return map_texts(docs, rows, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, lines array<struct<hash: long, words: long>>, "
                                 "fingerprint long", text)


def repeated_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS, distance: int = DISTANCE) -> DataFrame:
    """(host, hash) of lines on more than ``max_documents`` documents of a host, near-duplicates counted once."""
    lines = measured.select("host", F.explode("lines.hash").alias("hash"), "fingerprint").distinct()
    # Only lines on enough different fingerprints can be on enough groups of them.
    often = lines.groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") > max_documents)
    held = materialize(lines.join(often.drop("n"), ["host", "hash"]))
    groups = components(close_links(held.select("fingerprint").distinct(), distance))
    return (
        held.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("host", "hash", F.coalesce("component", "fingerprint").alias("group")).distinct()
        .groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") > max_documents)
        .select("host", "hash")
    )


def line_quality(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Measures and verdict of each document.

    Returns ``doc_id``, ``row_hash`` (tells rows with equal ids apart), the
    measures, ``base_failed``, ``removed`` (hashes of the removed lines),
    ``words_left`` and ``kept``.  Documents without a host count as one host.
    Null and empty texts have no words, so they fail.  Repeated rows each get
    a row, with equal results.
    """
    keyed = docs.select("doc_id", row_key(docs).alias("row_hash"),
                        F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"),
                        F.col(f"`{text}`").alias("text"))
    measured = materialize(text_measures(keyed).withColumn("row", F.monotonically_increasing_id()))
    found = (
        measured.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
        .join(repeated_lines(measured), ["host", "hash"])
        .groupBy("row").agg(F.sum("words").alias("words_removed"), F.collect_list("hash").alias("removed"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("words_removed", F.lit(0))
    return (
        measured.drop("lines", "fingerprint").join(found, "row", "left")
        .withColumn("words_left", left)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= MIN_SHARE_LEFT * F.col("n_words")))
        .withColumn("removed", F.coalesce("removed", F.array().cast("array<long>")))
        .drop("row", "words_removed", "host")
    )


def without_lines(text: bytes, removed: frozenset[int]) -> bytes:
    """The text less the lines whose hashes are given."""
    return b"\n".join(x for x in text.split(b"\n") if not (w := x.split()) or line_hash(w) not in removed)


def clean_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Documents that pass, with repeated lines taken out of their texts; same columns as ``docs``."""
    verdict = (line_quality(docs, host, text).filter("kept")
               .select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), F.col("removed").alias("_removed"))
               .dropDuplicates(["_id", "_hash"]))
    keyed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), row_key(docs).alias("key"))
    kept = keyed.join(verdict, (F.col("key") == F.col("_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("_id")))

    @F.pandas_udf("string")
    def remove(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return texts.combine(removed, lambda t, r: t if t is None else without_lines(t.encode(), frozenset(r.tolist())).decode())

    # Texts that lose nothing stay out of Python.
    changed = remove(F.when(F.size("_removed") > 0, F.col(f"doc.`{text}`")), F.col("_removed"))
    return kept.select(*[(F.coalesce(changed, F.col(f"doc.`{c}`")) if c == text else F.col(f"doc.`{c}`")).alias(c)
                         for c in docs.columns])
