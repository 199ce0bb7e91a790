"""Comparison of sources equals the same sums over Python dictionaries."""

import re
from collections import Counter, defaultdict

import numpy as np

from weft.llm import divergence

SCHEMA = "lang string, source string, text string, term int, value string"


def plain(rows, min_docs, most):
    rows = [[x or "" for x in row[:3]] for row in rows]
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in {row[0] for row in rows}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = {s for g, s, _ in rows if g == lang}

        def p(names):
            own = {t: sum(counts[lang, s][t] for s in names) for t in kept}
            return {t: 1 + 10**9 * (own[t] + 1) // (sum(own.values()) + len(kept)) for t in kept}

        whole, each = p(sources), {s: p([s]) for s in sources}
        far = lambda a, b: (a - b) * (a - b) // b
        for s in sources:
            pairs = [(-sum(far(each[s][t], each[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            terms = [(-far(each[s][t], whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and each[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_sources_equal_plain_sums(spark):
    random = np.random.default_rng(9)
    words = ["red", "Red", "é", "ünter", "überlang" * 3, "überlang" * 3 + "x", "überlang" * 3 + "xy", "a1b", "it's", "ﬁ", "\U0001f600", "x" * 16, "x" * 8]
    words += ["".join(random.choice(list("abcé"), random.integers(1, 20))) for _ in range(60)]
    pick = lambda: (str(random.choice(["en", "de", ""])), str(random.choice(["s1", "s2", "é", "z", ""])),
                    " ".join(random.choice(words, random.integers(0, 40))))
    rows = [(*pick(), 1, "v") for _ in range(150)]
    rows += [(None, "s1", "red red", 1, "v"), ("en", None, "blue", 1, "v"), ("en", "s1", None, 1, "v"), rows[0], rows[0],
             ("fr", "alone", "rare", 1, "v"), ("fr", "other", "", 1, "v"), ("en", "long", "word " * 20_000 + "y" * 50_000, 1, "v")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = divergence.compare_sources(docs, most_terms=20)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    want = plain(rows, 3, 20)
    assert len(found) == len(want) and set(found) == want
    assert divergence.compare_sources(docs.where("false")).count() == 0


def test_pointers_sort_as_bytes():
    words = [b"a", b"ab", b"a" * 8, b"a" * 9, b"a" * 16, b"a" * 17, b"b", b"a", b"a" * 17, b"a" * 16 + b"b", b"\xc3\xa9", b"ab"]
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    order, term = divergence.sort_pointers(data, ends - [len(w) for w in words], ends)
    assert [words[i] for i in order] == sorted(words)
    assert term.tolist() == [sorted(set(words)).index(words[i]) for i in order]


def test_shares_are_exact():
    for count, total in ((0, 1), (9 * 10**12, 10**13 + 7), (5, 7), (123456789, 987654321)):
        assert divergence.shares(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total
