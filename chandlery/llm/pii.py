"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.sources import read_table

KINDS = ("email", "ip", "card", "phone", "iban")  # the order in which spans that start together are listed
BASE_KINDS = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}(?=([0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
_WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_DIGITS = re.compile("[^0-9]+")

# Length of a bank account number by its country code.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

# Score of a confirmed span, and words before it that raise or lower the score.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.95}
HINTS = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank"),
}
DOUBTS = {
    "email": ("example", "noreply"), "ip": ("version", "release", "section"), "card": ("order", "isbn", "serial", "id"),
    "phone": ("fax", "sum", "result"), "iban": ("serial", "part"),
}
SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right counts twice."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """The checksum of bank account numbers: letters as numbers, first four signs last, rest 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each found from its at sign: linear in the text's length."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers from left to right, each as long as its country has them.

    Upper-case words and numbers may follow after a space, so every word end is tried; where the country's
    length is not known, the longest that passes the checksum counts.
    """
    free = 0
    for m in _IBAN.finditer(text):
        if m.start() < free:
            continue
        for end in reversed([e.start() for e in _WORD_END.finditer(text, m.start(), m.end(1))]):
            number = text[m.start():end].replace(" ", "")
            if len(number) == IBAN_LENGTHS.get(m[0], max(15, len(number))) and mod97(number):
                yield m.start(), end
                free = end
                break


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """All spans whose digits pass the check of their kind."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
                yield "phone", m.start(), m.end()
    yield from (("iban", *span) for span in ibans(text))


def score(text: str, kind: str, start: int, reach: int = 40) -> float:
    """The kind's score, a tenth up for a hint and two tenths down for a doubt just before the span."""
    nearby = set(re.findall("[a-z]+", text[max(0, start - reach):start].lower()))
    return round(min(1.0, SCORES[kind] + 0.1 * (not nearby.isdisjoint(HINTS[kind]))
                     - 0.2 * (not nearby.isdisjoint(DOUBTS[kind]))), 2)


def find_spans(text: str | None) -> list[Span]:
    """Personal data in ``text`` by start and kind; offsets are code points, end exclusive."""
    text = text or ""
    found = sorted(confirmed(text), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [Span(kind, start, end, score(text, kind, start)) for kind, start, end in found]


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``, the list of spans with kind, place and score, to every row.

    Null and empty texts have none; repeated rows get equal lists; a column named ``pii`` is replaced.
    The score ranks spans for review and drops none.
    """
    held = documents.select(*[c for c in documents.columns if c != "pii"])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([[s._asdict() for s in find_spans(x.as_py())] for x in batch.column(text)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, "pii"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return held.mapInArrow(search, f"{schema}, pii {SPANS}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"), F.array_max(F.col("pii.score")).alias("top_score"))
