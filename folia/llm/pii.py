"""Personal data in texts: patterns propose spans, checksums confirm them, and
nearby words adjust the score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone
numbers are reported wherever their pattern and check hold; context only changes
their score. IBANs need a valid mod-97 remainder. Phone numbers without a country
code are reported only where context lifts them to ``LOCAL_SCORE``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write to)\b"),
    "ip": re.compile(r"(?i)\b(ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(iban|bank|account|transfer)\b"),
    "local_phone": re.compile(r"(?i)\b(phone|tel|call|mobile|fax)\b"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LOCAL_SCORE = 0.5

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits does, so the look-behind changes nothing but the speed.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])")


def luhn(digits: str) -> bool:
    """True if the last digit is the Luhn check digit of the others."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """True if the account number's check digits are right."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # One look at each "@" finds what a scan for the whole pattern finds, in linear time.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", a, b) for a, b in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (g.lstrip("0") or "0" for g in m.groups())):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if 15 <= len(plain := m[0].replace(" ", "")) <= 34 and mod97(plain):
            yield "iban", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` in code points, by start and then by kind."""
    found = []
    for kind, start, end in _proposals(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near)))
        if kind != "local_phone" or score >= LOCAL_SCORE:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row; a null or empty text has no spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)] for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(spans, kind)],
                                                 names=["id", "spans"])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "id long, spans array<struct<kind:string,start:int,end:int,score:double>>")
