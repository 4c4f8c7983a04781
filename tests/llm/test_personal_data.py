"""Redaction and checksums on small made-up texts."""

from climatrail.llm.personal_data import personal_data, redact


def test_redaction_keeps_what_checks_reject(spark):
    # Made-up addresses and numbers: the first card number passes Luhn, the second does not.
    texts = ["Mail a.b@c.org, call +1 (415) 555-0132 now", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "IBAN GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32", "", None, "1.2.3.4 and 1.2.3.400",
             "token = " + "0a" * 20 + " commit " + "0b" * 20, "é@é a@b.c_d@e.f"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in redact(docs).orderBy("doc_id").collect()] == [
        "Mail [EMAIL], call [PHONE] now", "card [CARD], not 4111 1111 1111 1112",
        "IBAN [IBAN] or GB83 WEST 1234 5698 7654 32", "", None, "[IP] and 1.2.3.400",
        "token = [SECRET] commit " + "0b" * 20, "é@é [EMAIL][EMAIL]"]


def test_long_lists_of_addresses(spark):
    # Made-up addresses, more than one block of the running total.
    docs = spark.createDataFrame([(1, "x@y.zz " * 1000)], "doc_id long, text string")
    found = personal_data(docs).first().email
    assert [(s.start, s.end) for s in found] == [(7 * i, 7 * i + 6) for i in range(1000)]
