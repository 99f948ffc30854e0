"""Phrases, spelling variants and quality scores against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from girder.llm import phrases, quality, spelling

SCHEMA = "doc_id long, text string, lang string, n long, word string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of two languages, some of them null, empty, blank or without blanks."""
    rng = random.Random(4)
    found = [(None, "xa"), ("", "xa"), (" \t.\n,", None), ("Ab" * 3000, "xa"), ("no Language: here " * 40, None)]
    for i in range(300):
        words = rng.choices(["aé", "B", "cc", "d", "New", "York"], [5, 4, 3, 2, 1, 1], k=rng.randint(0, 60))
        words = [w for word in words for w in ([word, "York,"] if word == "New" else [word + rng.choice(["", "", "", ".", "\n", "\t"])])]
        found.append((" ".join(words), rng.choice(["xa", "xb"])))
    return found


def brute_force_phrases(texts, least, covered):
    counts = defaultdict(Counter)
    for text, lang in texts:
        small = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            w = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3, 4):
                counts[lang or "und"].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    for lang, f in counts.items():
        n, rows = sum(c for p, c in f.items() if len(p) == 1), []
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p, a in chosen.items():
            if any(len(q) > len(p) and inside(p, q) and 100 * b >= covered * a for q, b in chosen.items()):
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows), 1):
            yield (lang, rank, p.decode(), -a, left, right, n, -score)


@pytest.mark.parametrize("shard_words", [1 << 21, 500])
def test_phrases_match_plain_counts(spark, texts, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(3)
    got = phrases.collocations(docs, best=None)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_phrases(texts, 30, 80))
    best = phrases.collocations(docs, best=5).collect()
    assert sorted(map(tuple, best)) == sorted(r for r in brute_force_phrases(texts, 30, 80) if r[1] <= 5)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_phrase_index_finds_every_place():
    rng = np.random.default_rng(2)
    ids = np.append(0, rng.integers(0, 4, 400)).astype(np.int32)
    index = phrases.PhraseIndex(ids, 4)
    found, text = index.words(), ids.tolist() + ids.tolist()[:3]
    for length, left in ((2, False), (3, True), (4, False)):
        found = index.extend(found, left, lambda part: np.ones(len(part), bool))
        plain = Counter(tuple(text[i : i + length]) for i in range(len(ids)))
        assert {tuple(p): n for p, n in zip(found[0].tolist(), found[3].tolist())} == {p: n for p, n in plain.items() if 0 not in p}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("own,others", [(4096, 32768), (7, 11)])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, own, others):
    monkeypatch.setattr(spelling, "OWN", own)
    monkeypatch.setattr(spelling, "OTHERS", others)
    rng = random.Random(8)
    # Made-up words of few letters, so that many are near each other.
    counts = Counter(rng.choices(["".join(rng.choices("abcé÷ÿ", k=rng.randint(4, 7))) for _ in range(500)] + ["z" * 5000], k=6000))
    occurrences = spark.createDataFrame([(w,) for w in counts.elements()] + [(None,), ("",)], "word string")
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    got = {r.word: tuple(r) for r in spelling.spelling_variants(occurrences).collect()}
    assert got == {w: (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert spelling.spelling_variants(occurrences.limit(0)).collect() == []


def test_chains_of_forms_lead_to_their_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r.root for r in spelling.last_forms(forms).collect()} == {"w11"}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "L'Été ÀB-c3d ÷"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["l", "Été", "Àb", "c", "d", "÷"]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 90)))
    # Made-up texts: prose, and the same words with signs or repeated.
    spoiled = lambda t: rng.choice([t.replace(" ", " ## "), " ".join(w for w in t.split()[:9] for _ in range(9)), t.upper() + "!!!"])
    rows = [(i, prose() if i % 3 else spoiled(prose()), int(i % 3 > 0), "x") for i in range(900)]
    docs = quality.with_statistics(spark.createDataFrame([*rows, (900, None, None, "x"), (901, "", 1, "x")], "doc_id long, text string, quality int, score string"))
    model = quality.learn_quality(docs.where("doc_id < 600"))
    found = quality.with_quality(docs.where("doc_id >= 600"), model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in found if r.doc_id < 900) >= 290
    assert quality.learn_quality(docs.limit(0)) is None
    assert [r.score for r in quality.with_quality(docs.limit(1), None).collect()] == [0.5]


def test_isotonic_values_are_the_nearest_rising_ones():
    assert quality.isotonic(np.array([0.0, 3, 1, 2, 5]), np.array([1.0, 1, 3, 1, 1])).tolist() == [0, 1.5, 1.5, 2, 5]


def test_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, quality.STATISTICS))
    model = quality.QualityModel(np.zeros(quality.STATISTICS), np.ones(quality.STATISTICS), None, None, None)
    z = model.features(x)[:, :-1]
    exact = np.exp(-((x[:, None] - x[None]) ** 2).sum(axis=2) / quality.STATISTICS)
    assert np.abs(z @ z.T - exact).mean() < 0.07


def test_bit_counts_add_up_over_packed_parts():
    rng = np.random.default_rng(6)
    parts = [(rng.integers(0, 300, 500) * 223_697, rng.integers(1, 4, 500)) for _ in range(5)]
    total, expected = phrases.BitCounts(30), Counter()
    for bits, n in [*parts, (np.zeros(0, int), np.zeros(0, int))]:
        part = phrases.BitCounts(30)
        part.add(bits, n)
        for b in part.packed():
            total.add_packed(b)
        for bit, k in zip(bits.tolist(), n.tolist()):
            expected[bit] += k
    found = sorted(bit for b in total.frequent() for bit in b["bit"].to_pylist())
    assert found == sorted(bit for bit, n in expected.items() if n >= 30) != []
