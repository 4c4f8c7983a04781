"""Alignment of two tokenizers against a plain search over all pairs of tokens."""

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from climatrail.llm import queries
from climatrail.llm.alignment import align_tokenizers, byte_vocabulary, stretches

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTES, PIECES = (FOLDER / "byte_bpe_50k.json").read_bytes(), (FOLDER / "piece_bpe_32k.model").read_bytes()


def expected(rows):
    """``rows``: (id, text)."""
    first = Tokenizer.from_str(BYTES.decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    vocabulary = byte_vocabulary(BYTES)
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, documents = [], Counter()
    for i, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        sides = [[vocabulary[x] for x in a], [piece(x) for x in b]]
        if not text or any(b"".join(s) != whole for s in sides):
            found.append((i, [], [], [], []))
            continue
        ranges = []
        for side in sides:
            at = [0]
            for token in side:
                at.append(at[-1] + len(token))
            ranges.append(list(zip(at, at[1:])))
        both = {e for _, e in ranges[0]} & {e for _, e in ranges[1]}
        group = lambda ids, spans: [[x for x, (s, e) in zip(ids, spans) if lo <= s and e <= hi] for lo, hi in zip([0, *sorted(both)], sorted(both))]
        links = [(x, y) for x, (s, e) in zip(a, ranges[0]) for y, (t, u) in zip(b, ranges[1]) if s < u and t < e]
        documents.update(set(links))
        found.append((i, a, b, list(zip(group(a, ranges[0]), group(b, ranges[1]))), links))
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    text_of = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return sorted(((i, len(a), len(b), len(g), len(k), sum(documents[x] == most[x[0]] for x in k), sum(documents[x] for x in k),
                    hashlib.sha256(text_of(g).encode()).hexdigest() if a else "") for i, a, b, g, k in found), key=str)


# Made-up texts: other scripts, runs of spaces, marks of the tokenizers themselves, characters without a token.
ODD = [None, "", " ", "a", "Hello world, the unbelievable antidisestablishmentarianism.", "  two  spaces \n\n and\ttabs ", "<|endoftext|> <s>",
       "naïve café 東京都 \U0001f600\U0001f469‍\U0001f680 end", "a▁b", "x" * 700, "don't we'll 12345 67.89%", " hard　space", "\x00\x01 nul",
       "Hello world, the unbelievable antidisestablishmentarianism."]


@pytest.mark.parametrize("slice_pairs", [2_000_000, 40])
def test_odd_texts(spark, slice_pairs):
    rows = [(None if i == 4 else i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(i, t, {"a": 1}, 0) for i, t in rows], "doc_id long, text string, pairs map<string, long>, pair long").repartition(3)
    found = align_tokenizers(docs, BYTES, PIECES, slice_pairs=slice_pairs)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


def test_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if len(r.text or "") < 1200]
    short = {i for i, _ in rows}
    found = {r.doc_id: r for r in queries.tokenizer_alignment(spark, folder).collect()}
    # Counts over documents depend on all of them; the rest is each document's own.
    own = lambda r: (*r[:5], r[7])
    assert {own(r) for i, r in found.items() if i in short} == {own(r) for r in expected(rows)}


def test_long_texts_are_encoded_in_stretches():
    text = " ".join(t for t in ODD if t) * 3
    parts = stretches(text, 50)
    assert len(parts) > 5 and " ".join(parts) == text
    whole = Tokenizer.from_str(BYTES.decode())
    whole.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    assert whole.encode(" " + text, add_special_tokens=False).ids == [x for p in parts for x in whole.encode(" " + p, add_special_tokens=False).ids]
    assert second.encode(text) == [x for p in parts for x in second.encode(p)]
