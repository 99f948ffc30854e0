"""Rules for secrets, and the three-letter sequences that a match of each rule must contain."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

#: Most strings that one part of a pattern may stand for before it counts as open.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    #: What has to be long enough: a group of the pattern (0: the match) and its fewest characters.
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
ADDED_RULES = (
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + ADDED_RULES


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _strings(parsed) -> tuple[list[str], bool]:
    """The strings, in small letters, that a match of a parsed part begins with, and whether that is all of it."""
    found = [""]
    for op, value in parsed:
        name, closed = str(op), True
        if name == "LITERAL":
            more = [chr(value).lower()]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            more = [chr(v).lower() for _, v in value]
        elif name == "SUBPATTERN":
            more, closed = _strings(value[3])
        elif name == "BRANCH":
            branches = [_strings(b) for b in value[1]]
            more, closed = [s for b, _ in branches for s in b], all(c for _, c in branches)
        elif name == "MAX_REPEAT" and value[1] == 1:
            once, closed = _strings(value[2])
            more = once if value[0] else ["", *once]
        else:
            return found, False
        if len(found) * len(set(more)) > MOST_STRINGS:
            return found, False
        found = [a + b for a, b in product(found, sorted(set(more)))]
        if not closed:
            return found, False
    return found, True


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Any of these sets must occur as a whole in a text, in small letters, for the pattern to match; none: no such need.

    Each stretch of the pattern that stands for a few known strings gives one
    such list; the one with the longest strings is taken.
    """
    parsed = list(re._parser.parse(pattern))
    best: list[frozenset[str]] = []
    for start in range(len(parsed)):
        options = {trigrams(s) for s in _strings(parsed[start:])[0]}
        if all(options) and options and min(map(len, options)) > min(map(len, best), default=0):
            best = sorted(options, key=sorted)
    # A set that contains another one of the list asks for more than is needed.
    return [o for o in best if not any(other < o for other in best)]
