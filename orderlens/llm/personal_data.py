"""Find and mask personal data: patterns propose, checksums and context decide.

Each kind has a pattern that proposes spans and a check that confirms them:
octets up to 255, Luhn's sum for payment cards, mod 97 for bank accounts, digit
counts for phones. A confirmed span starts from its kind's score, and words near
it that speak of the kind raise the score; spans below `MIN_SCORE` are dropped.

Positions count code points, the end is exclusive. NULL counts as an empty text.
Repeated rows are judged alike. Spans of different kinds may overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import let

MIN_SCORE = 0.8
CONTEXT_CHARS = 40
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Letters and digits of a bank account number, by the countries that use that many.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# The country says where a number ends, whatever words or digits follow it.
ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+(?![A-Za-z0-9])" for n, codes in ACCOUNT_LENGTHS.items())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(value: Column) -> Column:
    """True when the digits of a text pass Luhn's check."""
    each = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97(value: Column) -> Column:
    """True when an account number's letters and digits leave 1 modulo 97."""
    plain = F.regexp_replace(value, "[^A-Z0-9]+", "")
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    chars = F.filter(F.split(turned, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0), lambda r, c: F.when(c.rlike("[0-9]"), (r * 10 + c.try_cast("int")) % 97)
                       .otherwise((r * 100 + F.ascii(c) - 55) % 97)) == 1


@dataclass(frozen=True)
class Kind:
    """`hint` is a cheap test that every text with such a span passes."""

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    check: Callable[[Column], Column]
    score: float
    context: str


def _true(value: Column) -> Column:
    return value.isNotNull()


# A pattern starts where its first run of characters starts, or where the last
# match ended: no later start can succeed where that one fails, and long runs
# are then read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: t.contains("@"), _true, 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda t: t.rlike(r"[0-9]\.[0-9]"),
         lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.8, "address|host|server"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", lambda t: t.rlike("[0-9][ -]?[0-9]"),
         luhn, 0.9, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: t.contains("+"),
         lambda v: F.length(_digits(v)).between(9, 15), 0.8, "phone|call|tel|mobile"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{ACCOUNT})",
         lambda t: t.rlike("[A-Z]{2}[0-9]{2}"), mod97, 0.9, "iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda t: t.rlike("[0-9]-[0-9]{2}-[0-9]"),
         _true, 0.6, "ssn|social|security|identity"),
)
SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def _running_sum(values: Column) -> Column:
    """Inclusive prefix sums by doubling steps."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(steps, values, lambda acc, s: F.zip_with(
        acc, F.slice(F.concat(F.array_repeat(F.lit(0).cast("long"), F.pow(F.lit(2), s).cast("int")), acc), 1, F.size(acc)),
        lambda a, b: a + b))


def _accepted(kind: Kind, value: Column, near: Column) -> Column:
    """The span's score where it is confirmed and high enough, else NULL."""
    score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), 0.2).otherwise(0.0)
    return F.when(kind.check(value) & (score >= MIN_SCORE), F.least(score, F.lit(1.0)))


def _proposals(text: Column, kind: Kind, body: Callable[[Column, Column], Column]) -> Column:
    """`body` over (gaps, matches): text before, between and after the matches,
    and per match its value and score."""
    def scored(gaps: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        around = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), F.slice(gaps, 2, F.size(gaps)), lambda a, b: F.concat(
            F.right(a, F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(b, F.lit(CONTEXT_CHARS))))
        return F.zip_with(values, around, lambda v, near: F.struct(v.alias("value"), _accepted(kind, v, near).alias("score")))

    return let(F.split(text, kind.pattern), lambda gaps: let(scored(gaps), lambda found: body(gaps, found)))


def _spans_of(text: Column, kind: Kind) -> Column:
    def placed(gaps: Column, found: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: (F.length(g) + F.length(m["value"])).cast("long"))
        spans = F.zip_with(_running_sum(lengths), found, lambda end, m: F.struct(
            F.lit(kind.name).alias("kind"), (end - F.length(m["value"])).alias("start"), end.alias("end"), m["score"].alias("score")))
        return F.filter(spans, lambda s: s["score"].isNotNull())

    empty = F.array().cast(SPANS)
    return F.when(kind.hint(text), _proposals(text, kind, placed).cast(SPANS)).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """All spans of a text, by kind as listed, then by start."""
    return let(F.coalesce(text, F.lit("")), lambda t: F.concat(*[_spans_of(t, kind) for kind in KINDS]))


def masked(text: Column) -> Column:
    """The text with every accepted span replaced by its kind in brackets."""
    def without(t: Column, kind: Kind) -> Column:
        def rebuilt(gaps: Column, found: Column) -> Column:
            parts = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.concat(
                g, F.when(m["score"].isNotNull(), f"[{kind.name.upper()}]").otherwise(m["value"])))
            return F.concat(F.array_join(parts, ""), F.element_at(gaps, -1))

        return F.when(kind.hint(t), _proposals(t, kind, rebuilt)).otherwise(t)

    def step(t: Column, left: tuple[Kind, ...]) -> Column:
        return t if not left else let(without(t, left[0]), lambda u: step(u, left[1:]))

    return F.when(text.isNotNull(), let(text, lambda t: step(t, KINDS)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, score) of every document."""
    return docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked; n_chars, if there, follows."""
    out = docs.withColumn("text", masked(F.col("text")))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
