"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything runs as Spark SQL functions.  A pattern's matches and the pieces
between them give each span's place without searching the text again; every
pattern starts only where a run of its characters starts, so long runs cost
no more than short ones.

Spans of the kinds in ``ALWAYS`` count whenever their check holds.  Of the other
kinds, only spans whose score reaches ``LEAST_SCORE`` count: words nearby raise
or lower it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Luhn checksum over the digits of a text."""
    reverse = F.reverse(digits(value))

    def add(total, i):
        d = F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add) % 10 == 0


def mod97(value: Column) -> Column:
    """Bank account checksum: letters count as 10 to 35, the first four characters go last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest, i):
        c = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(c >= 65, rest * 100 + c - 55).otherwise(rest * 10 + c - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits(value)).between(least, most)


def _small_parts(value: Column) -> Column:
    short = F.transform(F.split(value, "[.]"), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return F.forall(short, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


@dataclass(frozen=True)
class Kind:
    """``needs``: characters without which a text can't match, as a cheap test before the pattern."""

    name: str
    pattern: str
    needs: str
    check: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _small_parts, 0.6, "address|host|server|login"),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){15,}+", "", lambda v: _digit_count(16, 19)(v) & luhn(v),
         0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _digit_count(8, 15), 0.7, "call|phone|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "",
         mod97, 0.9, "iban|bank|account|transfer"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-f]{32,}+(?![A-Za-z0-9])", "", lambda v: F.lit(True),
         0.3, "token|secret|password|passwd|key|credential"),
)
ALWAYS = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.6
# Context: so many characters before the span; these words there speak against it.
REACH = 40
AGAINST = "version|isbn|example|order no|checksum|commit"


def running_total(lengths: Column, block: int = 256) -> Column:
    """Sum of the elements before each one, in blocks so that long arrays stay cheap."""
    def before(values, value_of):
        return F.aggregate(values, F.struct(F.lit(0).cast("long").alias("sum"),
                                            F.array().cast("array<long>").alias("starts")),
                           lambda s, x: F.struct((s["sum"] + value_of(x)).alias("sum"),
                                                 F.array_append(s["starts"], s["sum"]).alias("starts")))

    at = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))
    blocks = F.transform(at, lambda b: before(F.slice(lengths, b * block + 1, F.lit(block)), lambda x: x))
    offsets = before(blocks, lambda b: b["sum"])["starts"]
    return F.flatten(F.zip_with(blocks, offsets, lambda b, o: F.transform(b["starts"], lambda s: s + o)))


def _matches(text: Column, kind: Kind) -> Column:
    has = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike("[0-9]")
    return F.when(has, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(F.right(before, F.lit(REACH)))
    return F.round(F.lit(kind.score) + F.when(near.rlike(kind.context), 0.4).otherwise(0.0)
                   - F.when(near.rlike(AGAINST), 0.3).otherwise(0.0), 2)


def _counts(kind: Kind, value: Column, before: Column) -> Column:
    sure = kind.check(value)
    return sure if kind.name in ALWAYS else sure & (_score(kind, before) >= LEAST_SCORE)


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Confirmed spans of each text.

    Returns ``doc_id`` and one array for each kind, named after it: (start, end,
    score), in code points, end exclusive, leftmost first.  Spans of one kind
    never overlap; those of different kinds may.  Null and empty texts have
    empty arrays; repeated rows each get a row.
    """
    df = docs.select("doc_id", F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    df = df.select("*", *[_matches(F.col("text"), k).alias(f"{k.name}_found") for k in KINDS])
    empty = F.array().cast("array<string>")
    df = df.select("doc_id", *[f"{k.name}_found" for k in KINDS],
                   *[F.when(F.size(f"{k.name}_found") > 0, F.split("text", k.pattern, -1)).otherwise(empty)
                     .alias(f"{k.name}_between") for k in KINDS])

    def spans(kind: Kind) -> Column:
        found, between = F.col(f"{kind.name}_found"), F.slice(f"{kind.name}_between", F.lit(1), F.size(f"{kind.name}_found"))
        starts = running_total(F.zip_with(between, found, lambda b, v: F.length(b) + F.length(v)))
        placed = F.transform(F.arrays_zip(between.alias("before"), found.alias("value"), starts.alias("at")), lambda x: F.struct(
            (x["at"] + F.length(x["before"])).alias("start"),
            (x["at"] + F.length(x["before"]) + F.length(x["value"])).alias("end"),
            _score(kind, x["before"]).alias("score"), _counts(kind, x["value"], x["before"]).alias("sure")))
        kept = F.transform(F.filter(placed, lambda x: x["sure"]), lambda x: F.struct(x["start"], x["end"], x["score"]))
        return F.when(F.size(found) > 0, kept).otherwise(
            F.array().cast("array<struct<start: long, end: long, score: double>>")).alias(kind.name)

    return df.select("doc_id", *[spans(k) for k in KINDS])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every confirmed span replaced by its kind in brackets; null texts stay null."""
    def joined(kind: Kind) -> Column:
        return F.array_join(F.zip_with("between", "found", lambda b, v: F.concat(
            b, F.when(v.isNull(), "").when(_counts(kind, v, b), f"[{kind.name.upper()}]").otherwise(v))), "")

    df = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), F.col(f"`{text}`").alias("text"))
    for kind in KINDS:
        df = df.select("doc", "text", _matches(F.col("text"), kind).alias("found"))
        df = df.select("*", F.when(F.size("found") > 0, F.split("text", kind.pattern, -1)).alias("between"))
        df = df.select("doc", F.when(F.size("found") > 0, joined(kind)).otherwise(F.col("text")).alias("text"))
    return df.select(*[(F.col("text") if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
