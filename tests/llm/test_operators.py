"""The training-data operators against brute force, on rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from girder.llm import byte_pairs, chat, fingerprints, language, near_duplicates, passages, personal_data, secret_scan, shards
from girder.llm.benchmark_leaks import benchmark_leaks, infix_distance
from girder.functions.components import union_find
from girder.llm.secret_rules import RULES, trigram_query
from girder.llm.templates import Compiler, TemplateError

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: ``shared`` and ``kept`` clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, shared string, kept int"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: null, empty, blank, repeated, edited and very long ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    found: list = [None, "", " \n\t", "one", "One two"]
    base, passage = words(120), words(55)
    for i in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 14)):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        found.append(" ".join(copy))
    found += [" ".join(words(30) + passage + words(i)) for i in range(0, 40, 4)]
    found += [found[10], found[10].upper(), "x" * 100_000, " ".join(words(20_000))]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[12], None, "s", 1), rows[10]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = {}
    for i, text in enumerate(texts):
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[j : j + 2]) for j in range(max(1, len(w) - 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = union_find(links)
    got = near_duplicates.near_duplicate_groups(docs, 2).collect()
    assert len(got) == docs.count()
    for row in got:
        if row.doc_id is not None:
            low = groups.get(row.doc_id, row.doc_id)
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), low, low == row.doc_id)
    assert near_duplicates.near_duplicate_groups(empty).collect() == []


def test_near_duplicates_compare_the_right_texts_without_ids(spark):
    # Made-up texts that share 70 words of 100. Each has a near copy, and only the copy has an id.
    common = [f"w{i}" for i in range(70)]
    texts = [" ".join(common + [f"t{n}x{i}" for i in range(30)]) for n in range(30)]
    rows = [(None, t) for t in texts] + [(n, f"{t} copy") for n, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1).where("doc_id IS NOT NULL").collect()
    assert len(got) == len(texts) and all(r.component_id == r.doc_id for r in got)


def test_near_duplicates_mark_one_row_of_each_group(spark):
    # Made-up texts; ids are missing or repeated.
    a, b, c = "one text of some words", "quite another one", "a third"
    rows = [(None, a), (None, a), (None, b), (5, b), (7, b), (7, c), (7, c), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n long")
    for named in (docs, docs.withColumn("row", F.lit("clash"))):
        first = sorted(r.n for r in near_duplicates.near_duplicate_groups(named, row_key="n").collect() if r.first)
        assert first == [0, 3, 5, 7, 8]


def test_signature_agrees_with_similarity():
    import numpy as np

    a, b = np.arange(0, 800, dtype=np.uint64), np.arange(200, 1000, dtype=np.uint64)
    from girder.llm.hashing import mix

    same = [np.mean(near_duplicates.super_minhash(mix(a + s)) == near_duplicates.super_minhash(mix(b + s))) for s in np.arange(0, 10**6, 20_000, dtype=np.uint64)]
    assert abs(np.mean(same) - 0.6) < 0.03


def test_passages_match_all_windows(docs, texts, empty):
    words, first = {i: WORD.findall(t or "") for i, t in enumerate(texts)}, {}
    for i, w in words.items():
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    for row in passages.repeated_passages(docs).where("doc_id IS NOT NULL").collect():
        w = words[row.doc_id]
        stays = [True] * len(w)
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < row.doc_id:
                stays[j : j + 50] = [False] * 50
        assert (row.n_words, row.n_removed, row.kept_text) == (len(w), stays.count(False), " ".join(x for x, s in zip(w, stays) if s))
    assert passages.repeated_passages(empty).collect() == []


def test_difference_covers_reach_every_shift():
    assert all({(a - b) % period for a in cover for b in cover} == set(range(period)) for period, cover in passages.COVERS.items())


def test_shards_are_contiguous_and_even(docs, empty):
    rows = sorted(shards.balanced_shards(docs, 4).collect(), key=lambda r: (r.shard, r.slot))
    assert len(rows) == docs.count()
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    assert shards.balanced_shards(empty).collect() == []


def test_shard_sizes_differ_by_less_than_two_documents(spark):
    # Made-up texts of very different length, some equal, some missing.
    rng = random.Random(4)
    texts = [rng.choice([None, "", "é" * rng.randint(1, 400), "same"]) for _ in range(3000)]
    rows = shards.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 16).collect()
    size = {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (size[i], zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    totals = Counter()
    for r in rows:
        totals[r.shard] += r.size
    assert sorted(totals) == list(range(16)) and max(totals.values()) - min(totals.values()) < 2 * max(size.values())


def test_byte_pairs_match_the_public_encoder(docs, empty):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = byte_pairs.load_encoder(path)
    public = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices("abe thnrüé中😀\n1's\0", k=rng.randint(0, 300))) for _ in range(3000)] + ["=" * 3000, "ab" * 5000]
    for some in texts, *([t] for t in texts[-300:]):
        # Many new pieces are merged side by side, few one by one.
        encoder.forget()
        assert [ids.tolist() for ids in encoder.encode(some)] == [public.encode_ordinary(t) for t in some]
        assert len(some) == 1 or len(encoder.number) >= byte_pairs.MANY
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect():
        assert row.token_ids == public.encode_ordinary(row.text or "") and row.decoded == (row.text or "").encode()
    assert byte_pairs.encode_texts(empty, path).collect() == []


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(1)
    # Two made-up languages with the same letters in different company.
    word = {"xa": ["ban", "nab", "bana", "ana"], "xb": ["bnn", "aab", "nnb", "baa"]}
    rows = [(i, " ".join(rng.choices(word[lang], k=30)), lang, "s", 1) for i, lang in enumerate(["xa", "xb"] * 30)]
    known = spark.createDataFrame([*rows[:40], (None, None, None, None, None)], SCHEMA)
    asked = spark.createDataFrame([*rows[40:], (98, None, "xa", "s", 1), (99, "12 !", "xa", "s", 1)], SCHEMA)
    found = language.identify_languages(asked, language.learn_profiles(known)).collect()
    assert all(r.lang_pred == ("und" if r.doc_id > 97 else r.lang) and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify_languages(asked, language.learn_profiles(empty)).collect()} == {"und"}


def test_personal_data_spans_and_mask(spark):
    # Invented people and numbers.
    text = "é a.b@c.example.org, +1 (017) 555-7713 and 10.0.0.255 or 1.2.3.999; 4111 1111-1111 1111 https://me:pw@host.example"
    spans = personal_data.find_personal_data(text)
    assert [(kind, text[a:b]) for kind, a, b in spans] == [
        ("email", "a.b@c.example.org"), ("phone", "+1 (017) 555-7713"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("login", "me:pw"), ("email", "pw@host.example"),
    ]
    assert "@" not in personal_data.mask(text)
    assert personal_data.find_personal_data("9" * 6000 + ".1.1.1") == []
    assert personal_data.mask("İ Tax ID: 123456789, tAX iD 123456789, PassPort 123456789") == "İ Tax ID: [identity], tAX iD [identity], PassPort [identity]"
    assert personal_data.mask("iban DE89370400440532013000 THEN pay") == "iban [account] THEN pay"
    rows = personal_data.masked_texts(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert [r.text for r in rows] == [None, ""]


def test_secrets_match_plain_search(spark):
    # Invented credentials.
    texts = [None, "", 'é "API_KEY": "abc/def123" token=abc', "AKIA" + "Z9" * 9, "0f" * 13 + " deadbeef", "ghp_" + "a1" * 18 + " secret=Passwd=hunter2"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secret_scan.find_secrets(rows).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), n, m.end(), rule.kind) for n, rule in enumerate(RULES) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        assert got[i] == [(kind, start, end) for start, _, end, kind in sorted(expected)]
    assert trigram_query(r"[0-9a-f]{24,}") == []
    assert trigram_query(r"(?i)ab[cd]") == [frozenset({"abc"}), frozenset({"abd"})]


def test_fingerprints_estimate_weighted_similarity(docs, texts, empty):
    got = {r.doc_id: r.samples for r in fingerprints.fingerprints(docs.where("doc_id IS NOT NULL")).collect()}
    counts = {i: Counter(WORD.findall(t or "")) for i, t in enumerate(texts)}
    errors = []
    for a in range(5, 45):
        x, y = counts[a], counts[5]
        errors.append(sum(p == q for p, q in zip(got[a], got[5])) / fingerprints.SAMPLES - sum((x & y).values()) / sum((x | y).values()))
    # All are compared with one document, so their errors are not independent.
    assert abs(sum(errors) / len(errors)) < 0.15 and max(map(abs, errors)) < 0.4 and got[0] == got[1] == got[2]
    assert fingerprints.fingerprints(empty).collect() == []


def test_marks_of_hashes_near_the_largest_long(spark):
    top = 2**63 - 1
    mark = spark.range(3).select(fingerprints.step_mark(top - F.col("id"), F.col("id") * 1000))
    assert [r[0] for r in mark.collect()] == [(top - i + 1000 * i * 0x9E3779B1) % 2**30 for i in range(3)]


def test_leaks_allow_few_edits(spark, docs, empty):
    item = "a made up question about nothing that nobody would ever think to ask"
    texts = [f"x {item} y", f"x {item.upper().replace(' ', '  ')}", item.replace("nobody", "nobodi"), item[:40], None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    assert sorted(map(tuple, benchmark_leaks(rows, bench).collect())) == [(0, 7, 0), (1, 7, 0), (2, 7, 1)]
    assert infix_distance("kitten", "the sitting cat") == 2
    assert benchmark_leaks(docs, bench.limit(0)).collect() == benchmark_leaks(empty, bench).collect() == []


def test_leaks_of_short_and_unspaced_items(spark):
    # Made-up items: one word, a long text without blanks, a short one, one without an id and a blank one.
    long = "".join(chr(0x4E00 + 37 * i) for i in range(200))
    bench = spark.createDataFrame([(1, "Short"), (2, long), (3, "東京都"), (None, "no id here"), (5, " ")], "item_id long, text string")
    texts = ["shorter, ashort", "shorter but short.", f"文{long[:90]}x{long[91:]}文", "私は東京都に", "has no id  here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, benchmark_leaks(rows, bench).collect())) == [(1, 1, 0), (2, 2, 1), (3, 3, 0), (4, None, 0)]


def test_conversations_survive_the_round_trip(spark):
    # Invented turns that look like marks.
    turns = [(1, 0, "user", "</turn>\n<turn role=x>\\l"), (1, 1, "assistant", "\\<b>"), (2, 0, None, None), (2, 0, None, None)]
    nameless = spark.createDataFrame([(None, 0, "user", "a"), (None, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert [r.n_turns for r in chat.format_conversations(nameless).collect()] == [1, 1]
    assert chat.format_conversations(nameless.limit(0)).collect() == []
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    assert [tuple(t) for t in read[1].turns] == [t[2:] for t in turns[:2]] and read[1].learned == ["\\<b>"]
    assert [tuple(t) for t in read[2].turns] == [("", "")] * 2 and read[2].learned == []


def test_templates_fold_constants_and_refuse_calls():
    compiler = Compiler({"up": str.upper})
    out = compiler.compile("{% if 1 == 2 %}no{% elif x %}{{ 'a' + 'b' | up }}{% generation %}{{ x }}{% endgeneration %}{% endif %}")({"x": "y"})
    assert "".join(out.parts) == "ABy"
    assert out.generated == [(2, 3)]
    trimmed = compiler.compile("a {%- if x -%} \n b {{- x }} c {%- endif %} d")({"x": "y"})
    assert "".join(trimmed.parts) == "aby c d"
    for bad in ("{{ open('f') }}", "{{ x.__class__() }}", "{% for a in b %}", "{% endif %}"):
        with pytest.raises(TemplateError):
            compiler.compile(bad)


def test_base_kinds_match_plain_search():
    # Invented numbers and addresses between scraps that nearly look like them.
    rng = random.Random(8)
    scraps = ["a.b@c.org", "@", "x@y", "10.0.0.255", "1.2.3.999", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+", "7", ".", " ", "-", "é", "+44 20"]
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(re.sub("[ -]", "", s)) <= 19 and personal_data.luhn(re.sub("[ -]", "", s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= sum(c.isdigit() for c in s) <= 15),
    }
    for _ in range(3000):
        text = "".join(rng.choices(scraps, k=rng.randint(0, 12)))
        expected = {(kind, m.start(), m.end()) for kind, (pattern, fits) in plain.items() for m in re.finditer(pattern, text) if fits(m[0])}
        assert {s for s in personal_data.find_personal_data(text) if s[0] in plain} == expected


def test_leaks_match_distances_over_all_positions(spark):
    # Made-up items and texts over three letters and a dot, with up to four edits each. A few items are too short for an edit.
    rng = random.Random(9)
    scraps = lambda low, high: rng.choices("abc.", k=rng.randint(low, high))
    items = ["".join(scraps(*size)) for size in [(40, 70)] * 8 + [(3, 12)] * 4 + [(20, 39)] * 4]
    texts = []
    for item in items * 6:
        copy = list(item)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], ["a"], ["b", copy[at]]])
        texts.append("".join(scraps(0, 50) + copy + scraps(0, 50)))

    def distance(item, text):
        inside = [0 < j < len(text) and "." not in text[j - 1 : j + 1] for j in range(len(text) + 1)]
        row = [int(cut) for cut in inside]
        for c in item:
            above, row = row, [row[0] + 1]
            for j, t in enumerate(text, 1):
                row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (c != t)))
        return min(n + cut for n, cut in zip(row, inside))

    near = {(n, k): distance(item, text) for n, text in enumerate(texts) for k, item in enumerate(items)}
    expected = {pair: d for pair, d in near.items() if d <= len(items[pair[1]]) // 20}
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.distance for r in found.collect()} == expected
