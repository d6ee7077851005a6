"""Personal data found by expanding anchors.

An Aho-Corasick automaton walks each text once and finds the anchors: at-signs, plus
signs, digits, address schemes and identifier cues.  Around an anchor a small parser for
its kind finds where the value begins and ends and validates it, so most text is
never looked at by a pattern.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_BEFORE = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LOGIN_URL = re.compile(r"[^\s/@:]+(:[^\s/@]*)?@[^\s/?#]+")
ACCOUNT = re.compile(r"[\s:#=]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}|[0-9](?:[\x20-]?[0-9]){5,17})(?![A-Za-z0-9])")

KINDS = ("email", "ip", "card", "phone", "login", "account")
CUES = ("iban", "account number", "account no", "social security", "ssn", "passport", "kontonummer", "numéro de compte", "número de cuenta")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, anchors in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("login", SCHEMES)):
        for anchor in anchors:
            found.add_word(anchor, kind)
    for cue in CUES:
        for shown in {cue, cue.upper(), cue.title(), cue.capitalize()}:
            found.add_word(shown, "account")
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _iban(value: str) -> bool:
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_personal_data(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text by kind, then start; ends are exclusive.

    Within a kind, matches are the leftmost ones that do not overlap.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys(KINDS, 0)  # where the next match of a kind may begin
    numbers_from = 0
    for last, kind in automaton.iter(text):
        if kind == "0":
            if last < numbers_from:
                continue
            numbers_from = DIGITS.match(text, last).end()
            if last >= past["ip"] and (m := IP.match(text, last)):
                past["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                    spans["ip"].append(m.span())
            if last >= past["card"] and (m := CARD.match(text, last)):
                past["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    spans["card"].append(m.span())
        elif kind == "@":
            start = last
            while start > past["email"] and not EMAIL_BEFORE.match(text, start - 1):
                start -= 1
            if start < last and (m := EMAIL.match(text, start)):
                past["email"] = m.end()
                spans["email"].append(m.span())
        elif kind == "+":
            if last >= past["phone"] and (m := PHONE.match(text, last)):
                past["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif kind == "login":
            if m := LOGIN_URL.match(text, last + 1):
                spans["login"].append(m.span())
        elif last >= past["account"] and (m := ACCOUNT.match(text, last + 1)):
            past["account"] = m.end()
            value = m[1].replace(" ", "").replace("-", "")
            if value.isdigit() or _iban(value):
                spans["account"].append(m.span(1))
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with the personal data in its whole ``text``.

    Returns doc_id, the number of e-mail addresses, IP addresses, card numbers (13 to 19
    digits with a valid check digit) and phone numbers, a SHA-256 of those spans, and all
    spans as "kind:start:end", which add addresses that carry a login ("login") and
    account or identity numbers after a cue ("account").  Positions count characters.
    NULL and empty texts have no spans; repeated rows are each answered.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            counts, digests, shown = [], [], []
            for text in batch.column("text"):
                spans = find_personal_data(text.as_py() or "", automaton)
                counts.append([sum(s[0] == kind for s in spans) for kind in KINDS[:4]])
                texts = [f"{kind}:{a}:{b}" for kind, a, b in spans]
                base = ",".join(x for x, s in zip(texts, spans, strict=True) if s[0] in KINDS[:4])
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                shown.append(",".join(texts))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(digests, pa.string()), pa.array(shown, pa.string())],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
