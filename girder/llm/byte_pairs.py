"""Byte-level byte-pair encoding of whole texts, and decoding.

A piece of text starts as single bytes. The adjacent pair whose joined bytes
have the lowest rank is merged again and again, leftmost first among equals.
A queue with one bucket per rank finds that pair: the buckets hold positions
of a linked list, a two-level bitmap tells which buckets are in use, and
finding its lowest set bit gives the next rank. Entries that a neighbouring
merge has outdated are skipped. The work grows with the length of a piece
nearly in proportion, so that very long pieces are no problem.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from girder.llm.batches import with_computed

#: How a text is split before encoding: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BITS = 256
#: Pieces and token ids that a worker remembers before it starts afresh.
REMEMBERED = 1 << 18
REMEMBERED_IDS = 1 << 23
#: Texts that are split before their new pieces are encoded.
TEXTS_AT_ONCE = 1 << 10
#: From so many new pieces on, those of up to so many bytes are merged side by side.
MANY, SHORT = 1 << 14, 64
#: Most pieces that are merged side by side, which bounds the memory for their positions.
TOGETHER = 1 << 16
#: Stands for a border between pieces, or for a byte that became part of the token before it.
NO_TOKEN = (1 << 20) - 1


class RankQueue:
    """Positions in buckets, one per rank; ``pop`` gives the lowest rank and its positions."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        # Bit r % WORD_BITS of words[r // WORD_BITS] is set while rank r has a bucket; used has a bit per word.
        self.used, self.words = 0, {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.restore(rank, [position])
        else:
            bucket.append(position)

    def restore(self, rank: int, positions: list[int]) -> None:
        """Add several positions to a rank."""
        self.buckets[rank] = self.buckets.get(rank, []) + positions
        word = rank // WORD_BITS
        self.words[word] = self.words.get(word, 0) | 1 << rank % WORD_BITS
        self.used |= 1 << word

    def pop(self) -> tuple[int, list[int]]:
        word = (self.used & -self.used).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        self.words[word] = bits = bits & bits - 1
        if not bits:
            self.used &= self.used - 1
        return rank, self.buckets.pop(rank)


def encode_piece(text: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one non-empty piece of any length."""
    rank_of, n = ranks.get, len(text)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pair_rank = [rank_of(text[i : i + 2]) for i in range(n - 1)] + [None]
    queue = RankQueue()
    for i, rank in enumerate(pair_rank):
        if rank is not None:
            queue.push(rank, i)
    while queue.used:
        lowest, bucket = queue.pop()
        bucket.sort()
        for at, i in enumerate(bucket):
            if pair_rank[i] != lowest:
                continue
            gone = after[i]
            after[i] = right = after[gone]
            before[right] = i
            pair_rank[gone] = pair_rank[i] = None
            pairs = [(i, text[i : after[right]])] if right < n else []
            if i:
                pairs.append((before[i], text[before[i] : right]))
            sooner = False
            for left, joined in pairs:
                pair_rank[left] = rank = rank_of(joined)
                if rank is not None:
                    queue.push(rank, left)
                    sooner |= rank < lowest
            if sooner:
                # A new pair goes before the rest of this bucket.
                queue.restore(lowest, bucket[at + 1 :])
                break
    ids, i = [], 0
    while i < n:
        ids.append(ranks[text[i : after[i]]])
        i = after[i]
    return ids


class Merges:
    """Ranks of pairs of token ids, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        get = ranks.get
        halves = ((get(t[:cut]), get(t[cut:]), rank) for t, rank in ranks.items() for cut in range(1, len(t)))
        found = np.array([(a << 20 | b, rank) for a, b, rank in halves if a is not None and b is not None] + [(1 << 62, -1)])
        self.pairs, self.ranks = found[np.argsort(found[:, 0])].T.copy()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        pair = left << 20 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)


def encode_pieces(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """All ids of many short pieces, and the number of ids of each.

    The pieces share one queue. Each step merges the leftmost pair of the lowest
    rank in every piece that has one.
    """
    tokens = merges.bytes[np.frombuffer(b"".join((b" ", b" ".join(pieces), b" ")), np.uint8)]
    borders = np.concatenate(([0], np.cumsum([len(p) + 1 for p in pieces])))
    tokens[borders] = NO_TOKEN
    owner = np.cumsum(np.bincount(borders, minlength=len(tokens))) - 1
    after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
    pair_rank = np.append(merges.rank(tokens[:-1], tokens[1:]), -1)
    queue = RankQueue()

    def push(positions: np.ndarray, ranks: np.ndarray) -> None:
        valid = ranks >= 0
        for rank, i in zip(ranks[valid].tolist(), positions[valid].tolist()):
            queue.push(rank, i)

    order = np.argsort(pair_rank, kind="stable")[np.count_nonzero(pair_rank < 0) :]
    for same in np.split(order, np.flatnonzero(np.diff(pair_rank[order])) + 1) if len(order) else []:
        queue.restore(int(pair_rank[same[0]]), same.tolist())
    while queue.used:
        lowest, bucket = queue.pop()
        at = np.array(bucket)
        at = np.sort(at[pair_rank[at] == lowest])
        if not len(at):
            continue
        piece = owner[at]
        leftmost = np.append(True, piece[1:] != piece[:-1])
        i = at[leftmost]
        if len(i) < len(at):
            queue.restore(lowest, at[~leftmost].tolist())
        gone = after[i]
        right = after[gone]
        after[i], before[right] = right, i
        tokens[i], tokens[gone], pair_rank[gone] = lowest, NO_TOKEN, -1
        left = np.concatenate((before[i], i))
        pair_rank[left] = ranks = merges.rank(tokens[left], tokens[after[left]])
        push(left, ranks)
    stays = tokens != NO_TOKEN
    return tokens[stays], np.bincount(owner[stays], minlength=len(pieces))


class Encoder:
    """Encodes texts and remembers the ids of their pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merges = ranks, Merges(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.forget()

    def forget(self) -> None:
        #: A number per piece; a new piece gets the next one.
        self.number = defaultdict(count().__next__)
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Encode the pieces that have a number but no ids yet."""
        new = [p.encode() for p in islice(self.number, len(self.sizes), None)]
        sizes, found, many = np.ones(len(new), np.int64), [self.ranks.get(p) for p in new], len(new) >= MANY
        short = [i for i, p in enumerate(new) if many and found[i] is None and len(p) <= SHORT]
        together = [np.zeros(0, np.int32)]
        for at in range(0, len(short), TOGETHER):
            some = short[at : at + TOGETHER]
            ids, sizes[some] = encode_pieces([new[i] for i in some], self.merges)
            together.append(ids.astype(np.int32))
        together = np.concatenate(together)
        alone = []
        for i, p in enumerate(new):
            if found[i] is None and not (many and len(p) <= SHORT):
                ids = encode_piece(p, self.ranks)
                sizes[i] = len(ids)
                alone += ids
            elif found[i] is not None:
                alone.append(found[i])
        is_short = np.zeros(len(new), bool)
        is_short[short] = True
        starts = np.zeros(len(new), np.int64)
        for group, base in ((is_short, len(self.ids)), (~is_short, len(self.ids) + len(together))):
            starts[group] = base + np.cumsum(sizes[group]) - sizes[group]
        self.ids = np.concatenate((self.ids, together, np.array(alone, np.int32)))
        self.starts, self.sizes = np.concatenate((self.starts, starts)), np.concatenate((self.sizes, sizes))

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.number) >= REMEMBERED or len(self.ids) >= REMEMBERED_IDS:
            self.forget()
        number = self.number.__getitem__
        numbers = [np.array(array("i", map(number, self.split(t)))) for t in texts]
        self.learn()
        return [self._ids(n) for n in numbers]

    def _ids(self, pieces: np.ndarray) -> np.ndarray:
        sizes = self.sizes[pieces]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[pieces] - ends + sizes, sizes)]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    return Encoder(load_ranks(path))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> list[bytes]:
    ranks = load_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text; none for a null or empty text."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        encoder = load_encoder(rank_file)
        ids = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            ids += encoder.encode(t.as_py() or "" for t in texts[at : at + TEXTS_AT_ONCE])
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
        return {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))}

    return with_computed(docs, "text", compute, "token_ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each row's ``token_ids`` stand for."""

    def compute(ids: pa.Array) -> dict[str, pa.Array]:
        token = load_vocabulary(rank_file).__getitem__
        return {"decoded": pa.array([b"".join(map(token, i.values.to_numpy().tolist())) if i.is_valid else b"" for i in ids], pa.binary())}

    return with_computed(encoded, "token_ids", compute, "decoded binary")
