"""Whole-document packing: every id in its place, and as few sequences as a search over all packings finds."""

import os
from collections import Counter
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from weft.llm import best_fit

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The fewest sequences for sorted lengths, by trying every set that holds the first piece."""
    if not lengths:
        return 0
    best = len(lengths)
    for chosen in range(1 << len(lengths) - 1):
        held = [lengths[i + 1] for i in range(len(lengths) - 1) if chosen >> i & 1]
        if lengths[0] + sum(held) <= capacity:
            rest = list((Counter(lengths) - Counter([lengths[0], *held])).elements())
            best = min(best, 1 + fewest(tuple(sorted(rest, reverse=True)), capacity))
    return best


def test_settled_sequences_belong_to_a_best_packing():
    random = np.random.default_rng(5)
    for _ in range(300):
        capacity = int(random.integers(6, 20))
        lengths = random.integers(1, capacity + 1, random.integers(1, 9)).tolist()
        left = Counter(lengths)
        settled = best_fit.settle(left, capacity)
        count = sum(n for n, _ in settled)
        assert count + fewest(tuple(sorted(left.elements(), reverse=True)), capacity) == fewest(
            tuple(sorted(lengths, reverse=True)), capacity), (capacity, lengths)


def test_plan_holds_every_piece_once():
    random = np.random.default_rng(6)
    for top in (30, 300, 1024):
        counts = Counter(random.integers(1, top + 1, 5000).tolist())
        found, packed = best_fit.plan(counts, 1024), Counter()
        for sequences, held in found:
            assert sequences > 0 and sum(length * copies for length, copies in held) <= 1024
            for length, copies in held:
                packed[length] += sequences * copies
        assert packed == counts
        least = -(-sum(length * n for length, n in counts.items()) // 1024)
        assert sum(n for n, _ in found) <= least * 1.01 + 1
    assert best_fit.plan({}, 1024) == []


def test_documents_are_packed_whole(spark):
    random = np.random.default_rng(7)
    texts = [" ".join(random.choice(["red", "Blue,", "é", "grün", "water\n"], n)) for n in [0, 1, 5, 31, 32, 33, 64, 200, *range(20)]]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (90, None)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, offset string, length int").repartition(3)
    got = best_fit.pack_whole(docs, PATH, end_id=2, capacity=32).collect()
    encode = Tokenizer.from_file(PATH).encode
    want = Counter()
    for i, text in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 32 or 32
        cuts = [0, *range(first, len(ids) + 1, 32)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
            want[i, piece, start, np.array(ids[start:end], "<u4").tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got) == want
    sequences = {}
    for r in got:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [at for at, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 32
    assert best_fit.pack_whole(docs.where("false"), PATH, end_id=2).count() == 0
