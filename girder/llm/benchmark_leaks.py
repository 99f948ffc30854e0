"""Benchmark items that occur in documents, spelling changes included.

An item may differ from its copy by a number of character edits in proportion
to its length. Cut into one piece more than that, at least one piece occurs
unchanged. An Aho-Corasick automaton of all pieces finds these places, and
Myers' bit-parallel edit distance checks the whole item around them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters of an item per edit that its copy may have.
CHARS_PER_EDIT = 20
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese have no blanks between words, so a word may end at any character.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def cuts_word(text: str, at: int) -> bool:
    """Whether the characters before and at this position belong to one word."""
    return 0 < at < len(text) and all(unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in text[at - 1 : at + 1])


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than the edits it may have, with their positions."""
    n = len(item) // CHARS_PER_EDIT + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def infix_distance(item: str, text: str, cut: Sequence[bool] = ()) -> int:
    """Fewest edits that turn the item into some part of the text (Myers' algorithm; each bit is a row).

    ``cut`` has one entry per position of the text, its end included. A part
    that starts or ends at a position marked there costs one more edit for it.
    """
    cut = cut or [False] * (len(text) + 1)
    rows: dict[str, int] = {}
    for i, c in enumerate(item):
        rows[c] = rows.get(c, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item) + cut[0]
    least = distance + cut[0]
    for at, c in enumerate(text):
        # Above the first row stands what it costs to start here.
        dearer, cheaper = cut[at + 1] > cut[at], cut[at + 1] < cut[at]
        equal = rows.get(c, 0)
        level = equal | down
        equal |= cheaper
        across = ((equal & up) + up ^ up) | equal
        right_up, right_down = down | ~(across | up) & every, up & across
        distance += bool(right_up & last) - bool(right_down & last)
        least = min(least, distance + cut[at + 1])
        right_up, right_down = (right_up << 1 | dearer) & every, (right_down << 1 | cheaper) & every
        up, down = right_down | ~(level | right_up) & every, right_up & level
    return least


class ItemFinder:
    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(items):
            for at, piece in pieces(item):
                places.setdefault(piece, []).append((n, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int]]:
        """Item id and fewest edits of each item that the normalised text contains."""
        best: dict[int, int] = {}
        checked: dict[int, int] = {}
        for last, (length, where) in self.automaton.iter(text):
            for n, at in where:
                item = self.items[n][1]
                edits, start = len(item) // CHARS_PER_EDIT, last - length + 1 - at
                # Pieces of one copy point at nearly the same start: one check serves them.
                if best.get(n) == 0 or abs(start - checked.get(n, -len(item))) == 0:
                    continue
                checked[n] = start
                end = start + len(item)
                if start >= 0 and text.startswith(item, start) and not cuts_word(text, start) and not cuts_word(text, end):
                    distance = 0
                elif edits:
                    low, high = max(0, start - edits), min(len(text), end + edits)
                    distance = infix_distance(item, text[low:high], [cuts_word(text, i) for i in range(low, high + 1)])
                else:
                    continue
                if distance <= min(edits, best.get(n, edits)):
                    best[n] = distance
        return [(self.items[n][0], distance) for n, distance in best.items()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        item = normalised(row.text)
        if item:
            block.append((row.item_id, item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(doc_id, item_id, distance): each item that a document contains, and the edits between them.

    ``key`` names another column of ``docs`` to stand in the place of doc_id.

    Case and the kind and amount of white space don't count. An item may have
    one edit per 20 characters, and each end that stands inside a word counts as
    one. So an item of under 20 characters has to occur unchanged and as whole
    words. Blank items, and null texts on either side, match nothing. A repeated
    document or item repeats its rows.
    The benchmark is searched for in blocks of bounded size, each in one pass
    over the documents.
    """

    def search(block: list[tuple[int | None, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block)
            for b in batches:
                found = [(row, item, d) for row, t in enumerate(b["text"]) for item, d in finder.find(normalised(t.as_py()))]
                rows, items, distances = zip(*found) if found else ([], [], [])
                yield pa.record_batch({key: b[key].take(pa.array(rows, pa.int64())), "item_id": pa.array(items, pa.int64()), "distance": pa.array(distances, pa.int32())})

        return docs.where("text IS NOT NULL").select(key, "text").mapInArrow(run, matches)

    matches = T.StructType([docs.schema[key], *T.StructType.fromDDL("item_id long, distance int")])
    found = [search(block) for block in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], matches)
