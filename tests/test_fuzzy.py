import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from weft.functions.matching import best_sums
from weft.operators import index


def _terms(spark, terms):
    return spark.createDataFrame([(1, i, t) for i, t in enumerate(terms)],
                                 "query_id long, ordinal int, query_term string")


CASES = [
    (["cat"], 2, 0.8, [("d1", 0.401373)]),
    (["cat"], 2, 0.1, [("d3", 0.502060), ("d1", 0.401373)]),
    (["cat"], 0, 0.1, [("d1", 0.401373)]),
    (["cat", "cat"], 2, 0.8, [("d1", 0.802747)]),
    (["cat", "dog"], 2, 0.8, [("d1", 0.443020), ("d2", 0.062469), ("d4", 0.031235)]),
    (["cat", "dog"], 2, 0.1, [("d3", 0.904120), ("d1", 0.443020), ("d2", 0.263499), ("d4", 0.031235)]),
    (["cta"], 2, 0.8, []),
    (["cta"], 2, 0.1, [("d3", 0.402060), ("d1", 0.201373)]),
]


def _naive_pairs(q, t, k):
    from weft_test_levenshtein import levenshtein

    return {(a, b, d) for a, b in itertools.product(q, t) if (d := levenshtein(a, b)) <= k}


words = st.text(alphabet="abcé", min_size=0, max_size=6)


@st.composite
def _near_vocabularies(draw):
    """Two vocabularies of long words built from shared base words, each copy changed by up to
    three random edits, so many pairs lie within two edits."""
    alphabet = "abø"
    base = draw(st.lists(st.text(alphabet=alphabet, min_size=9, max_size=24), min_size=1, max_size=4))

    def variants():
        out = set()
        for w in base:
            for _ in range(draw(st.integers(min_value=1, max_value=4))):
                chars = list(w)
                for _ in range(draw(st.integers(min_value=0, max_value=3))):
                    pos = draw(st.integers(min_value=0, max_value=max(len(chars) - 1, 0)))
                    op = draw(st.sampled_from(["ins", "del", "sub"]))
                    if op == "ins":
                        chars.insert(pos, draw(st.sampled_from(alphabet)))
                    elif chars and op == "del":
                        chars.pop(pos)
                    elif chars:
                        chars[pos] = draw(st.sampled_from(alphabet))
                out.add("".join(chars))
        return sorted(out)

    return variants(), variants()


def test_best_sums_of_a_block_equal_adding_up_every_gain():
    random = np.random.default_rng(5)
    gains = {(int(w), f"d{d:03}"): float(random.integers(1, 4)) for w, d in random.integers(0, (9, 300), (1500, 2))}
    postings = pa.table({"word": pa.array([w for w, _ in gains], pa.int64()), "document_url": [d for _, d in gains],
                         "gain": list(gains.values())})
    queries = {"a": [0, 1, 1], "b": [2, 77], "c": [77], "d": list(range(9))}
    table = pa.table({"qkey": list(queries), "words": pa.array(list(queries.values()), pa.list_(pa.int64()))})
    got = [tuple(r.values()) for r in best_sums(table, postings, 10).to_pylist()]
    for key, words in queries.items():
        sums = {}
        for word in words:
            for (w, doc), gain in gains.items():
                if w == word:
                    sums[doc] = sums.get(doc, 0) + gain
        best = sorted(sums.items(), key=lambda s: (-s[1], s[0]))[:10]
        assert [(doc, score) for k, doc, score in got if k == key] == best
