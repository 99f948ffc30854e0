"""Personal data in texts: one automaton finds anchors, local parsers settle the boundaries.

An Aho-Corasick automaton passes over a text once and reports at-signs,
digits, plus signs, URL schemes and words that announce an identifier. At each
anchor a small parser expands left or right, checks the candidate and gives a
span. Spans of one kind never overlap; a candidate that fails its check is
passed over as a whole.

| kind | anchor | what counts |
| --- | --- | --- |
| email | ``@`` | a name, ``@`` and a domain with a dot |
| ip | digit | four numbers up to 255 joined by dots |
| card | digit | 14 to 19 digits, single blanks or hyphens between them, with a right Luhn sum |
| phone | ``+`` | 10 to 15 digits with blanks, dots, hyphens or brackets |
| login | ``://`` | the user part of a URL such as ``https://user:word@host`` |
| account | ``iban``, ``account``, ``acct`` | an IBAN with a right check number, or 6 to 17 digits after the word |
| identity | ``ssn``, ``passport``, ``tax id`` | the number that follows |

The words count in any mix of capital and small letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from girder.llm.batches import with_computed

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("login", "account", "identity")
KINDS = BASE_KINDS + ADDED_KINDS
ANCHORS = {"@": "at", "+": "plus", "://": "scheme", **{str(d): "digit" for d in range(10)}}
CUES = {"iban": "account", "account": "account", "acct": "account", "ssn": "identity", "passport": "identity", "tax id": "identity"}

EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:?#]+(?::[^\s/@?#]*)?(?=@[A-Za-z0-9])")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
AFTER_CUE = re.compile(r"\x20?(?:no\.?|number|nr\.?|#)?\x20?[:=#]?\x20?", re.I)
ACCOUNT_NUMBER = re.compile(r"[0-9](?:-?[0-9]){5,16}(?![0-9])")
IDENTITY_NUMBER = re.compile(r"[A-Z]{0,2}[0-9](?:[\x20-]?[0-9]){5,11}(?![0-9])")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, kind in ANCHORS.items():
        found.add_word(text, (kind, len(text)))
    for cue, kind in CUES.items():
        found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _ip_parts_fit(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def find_personal_data(text: str) -> list[Span]:
    """(kind, start, end) of every finding, by start and then in the order of ``KINDS``; the end is exclusive."""
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, pattern: re.Pattern, at: int, fits: Callable[[str], bool]) -> None:
        if at >= done[kind] and (m := pattern.match(text, at)):
            done[kind] = m.end()
            if fits(m[0]):
                spans.append((kind, at, m.end()))

    # Bytes lower-case A to Z only, which keeps all positions.
    for last, (anchor, length) in _automaton().iter(text.encode().lower().decode()):
        at = last - length + 1
        if anchor == "digit":
            if at == 0 or not "0" <= text[at - 1] <= "9":
                take("ip", IP, at, _ip_parts_fit)
            take("card", CARD, at, lambda found: 14 <= len(d := digits_of(found)) <= 19 and luhn(d))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in EMAIL_NAME:
                start -= 1
            if start < at and (m := EMAIL_DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans.append(("email", start, m.end()))
        elif anchor == "plus":
            take("phone", PHONE, at, lambda found: 10 <= len(digits_of(found)) <= 15)
        elif anchor == "scheme":
            take("login", LOGIN, last + 1, bool)
        else:
            start = AFTER_CUE.match(text, last + 1).end()
            if anchor == "identity":
                take("identity", IDENTITY_NUMBER, start, bool)
            elif (m := IBAN.match(text, start)) and (whole := next((m[0][:n] for n in range(len(m[0]), 14, -1) if m[0][n - 1] != " " and is_iban(m[0][:n])), None)):
                spans.append(("account", start, start + len(whole)))
                done["account"] = start + len(whole)
            else:
                take("account", ACCOUNT_NUMBER, start, bool)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``, the spans of each whole text in code points; none for a null or empty text."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t.as_py() or "")] for t in texts]
        return {"found": pa.array(found, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))}

    return with_computed(docs, "text", compute, "found array<struct<kind: string, start: long, end: long>>")


def mask(text: str) -> str:
    """The text with each finding replaced by its kind in square brackets; overlapping findings share one mark."""
    parts, at = [], 0
    for kind, start, end in find_personal_data(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; a null text stays null."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array([mask(t.as_py()) if t.is_valid else None for t in texts], pa.string())}

    return with_computed(docs, "text", compute, "text string").select(docs.columns)
