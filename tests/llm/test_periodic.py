"""Periodic runs equal those found by laying each text over itself at every lag."""

import re

import numpy as np

from weft.llm import periodic


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            length = end - start + lag
            if end > start and length >= max(12, 2 * lag):
                found.setdefault((start, length), lag)
            start = end + 1
    return sorted([(start, length, lag) for (start, length), lag in found.items()], key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_plain_search(spark):
    random = np.random.default_rng(8)
    texts = [None, "", " \t\n ", "one", "a " * 12, "a " * 11, "no break space " * 9, "x y " * 4000]
    for _ in range(400):  # few different words, so that runs meet, overlap and hold shorter ones
        words = random.choice(["a", "b", "Cc", "é"][:random.integers(1, 5)], random.integers(1, 150)).tolist()
        at, period = random.integers(0, len(words)), random.integers(1, 45)
        for i in range(at + period, len(words) if random.random() < 0.6 else 0):
            words[i] = words[i - period]
        texts.append(str(random.choice([" ", "\n", " \r\t"])).join(words))
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "b " * 30, "x", 0), (3, "c " * 30, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    found = periodic.find_periodic_runs(docs)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=repr)
    want = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want.append((i, plain_runs(words), plain_collapse(words, plain_runs(words))))
    assert got == sorted(want, key=repr)
    assert sum(len(r[1]) for r in want) > 200
    assert periodic.find_periodic_runs(docs.where("false")).count() == 0


def test_description_names_the_longest_run(spark):
    text = "a b " * 8 + "end " + "c d e f " * 4  # two runs of 16 words
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = sorted(periodic.describe_runs(periodic.find_periodic_runs(rows)).collect())
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 16, 2, 8000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
