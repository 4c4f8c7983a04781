"""Lines that a host repeats, on pages made up for the test."""

import random

from climatrail.llm import line_quality as module
from climatrail.llm.line_quality import line_quality, measures
from climatrail.llm.simhash import fingerprint, shingle_hashes


def test_lines_on_many_documents_go_and_those_of_copies_stay(spark):
    pick = random.Random(7)
    line = lambda n: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))
    header, menu, footer, notice = line(30), line(30), line(30), line(5)
    rows = [(i, "shared", "\n".join([header, menu, line(20), footer])) for i in range(40)]
    # Twenty different pages and a hundred copies of one more, some with a word changed, share a notice.
    rows += [(100 + i, "copied", "\n".join([notice, line(100)])) for i in range(20)]
    copied = [line(100) for _ in range(4)]
    rows += [(200 + i, "copied", "\n".join([notice, *copied[:3], copied[3] + (f" {line(1)}" if i % 5 == 0 else "")]))
             for i in range(100)]
    found = {r.doc_id: r for r in line_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(len(found[i].removed) == 3 and found[i].words_left == 20 and not found[i].kept for i in range(40))
    assert all(len(found[i].removed) == 1 and found[i].kept for i in found if i >= 100)


def test_repeated_words_count_by_case_and_short_texts_have_none():
    found = {t: (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) for t in (
        b"", b" \n\n ", b"one", b"one two", b"one two three", b"a b c A B C a b c", b"a b c\na b c\nA b c", b"x x x x",
        "\u00e9t\u00e9 a b\n\u00e9t\u00e9 a b".encode()) for m in [measures(t)]}
    assert list(found.values()) == [(0, 0, 0, 0), (0, 0, 0, 0), (1, 3, 0, 0), (2, 6, 0, 0), (3, 11, 0, 0), (9, 9, 6, 0),
                                    (9, 9, 6, 1), (4, 4, 4, 0), (6, 10, 6, 1)]


def test_shingles_are_hashed_once_for_all_measures(monkeypatch):
    made = []
    monkeypatch.setattr(module, "shingle_hashes", lambda words: made.append(shingle_hashes(words)) or made[-1])
    monkeypatch.setattr("climatrail.llm.simhash.shingle_hashes", lambda *_: made.append("again"))
    found = measures(b"The same words, the same words\nand The Same words,")["fingerprint"]
    monkeypatch.undo()
    assert len(made) == 1 and found % 2**64 == fingerprint(b"the same words, the same words and the same words,")
