"""Operators on documents, compared with plain Python over small rows made up for these tests."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm import (decontaminate, multiset_hash, packing, passages, quality, simhash, token_store, toxicity)
from weft.llm.components import connected_components
from weft.llm.labelled import is_held_out
from weft.llm.tokenizing import PieceTokenizer
from weft.session import run_dir

RANDOM = np.random.default_rng(7)
VOCABULARY = ["".join(RANDOM.choice(list("abcdeéïßñ"), RANDOM.integers(2, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY, n))


SHARED = prose(60)
LONG = prose(30_000)
ROWS = [(1, prose(120)), (2, f"{prose(80)} {SHARED} {prose(10)}"), (3, f"{SHARED}.\n{prose(90)}"), (4, None), (5, ""),
        (6, "  two  spaces\n\n here "), (7, LONG), (8, LONG + " end"), (9, "one"), (10, "one"), (None, "no id"), (11, "…")]


@pytest.fixture(scope="module")
def docs(spark):
    # the extra columns have names that operators use themselves
    return spark.createDataFrame([(i, t, 0.5, "x", 1) for i, t in ROWS],
                                 "doc_id long, text string, score double, fingerprint string, place int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    plain = Tokenizer.from_file(tokenizer(name))
    texts = [t for _, t in ROWS if t != LONG] + ["a \x01 b", "  x", "x  ", "it's\tx <|endoftext|> y z", "a<|startoftext|>b c", "e ́ ΑΣ Σ"]
    for text, ids in zip(texts, PieceTokenizer(tokenizer(name)).encode(texts)):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_stored_tokens_read_back(spark, docs, empty):
    folder = run_dir(spark, "test_tokens")
    index = token_store.with_starts(token_store.write_tokens(docs, folder, tokenizer("word_bpe_49k.json"), 1))
    got = sorted((r.start, r.doc_id, bytes(r.ids)) for r in token_store.read_tokens(index, folder).collect())
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0]))
    at, expected = 0, []
    for (i, _), ids in zip(ordered, PieceTokenizer(tokenizer("word_bpe_49k.json")).encode([t for _, t in ordered])):
        data = np.append(ids, 1).astype("<u4").tobytes()
        expected.append((at, i, data))
        at += len(data) // 4
    assert got == expected
    folder = run_dir(spark, "test_tokens")
    assert token_store.write_tokens(empty, folder, tokenizer("word_bpe_49k.json"), 1).count() == 0


def test_packing_keeps_every_id_once(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack(docs, path, end_id=0, capacity=64, piece=16).collect()
    whole = {i: np.append(ids, 0).astype("<u4").tobytes()
             for (i, _), ids in zip(ROWS, PieceTokenizer(path).encode([t for _, t in ROWS]))}
    joined, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        joined[r.doc_id] = joined.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    assert joined == whole
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert packing.pack(empty, path, 0).count() == 0


def test_differencing_fills_windows_evenly():
    sizes = RANDOM.integers(1, 257, 400).tolist()
    found = packing.spread(sizes, 1024)
    assert sorted(i for w in found for i in w) == list(range(400))
    assert max(sum(sizes[i] for i in w) for w in found) <= 1024
    assert len(found) <= -(-sum(sizes) // 1024) + 1


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, simhash.fingerprint(t)) for i, t in ROWS]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    assert got == {(i, least[g]) for (i, _), g in zip(prints, group)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(least)
    assert simhash.drop_near_duplicates(empty).count() == simhash.near_duplicates(empty).count() == 0


def test_close_fingerprints_share_a_key():
    for bits in range(4):
        for _ in range(100):
            a = RANDOM.integers(0, 1 << 63, 1).astype(np.uint64)
            b = a ^ np.uint64(sum(1 << int(i) for i in RANDOM.choice(64, bits, replace=False)))
            assert set(simhash.golay_keys(a)[1]) & set(simhash.golay_keys(b)[1])


def test_components_of_a_chain(spark):
    chain = spark.range(1, 60).selectExpr("id as a", "id - 1 as b").unionAll(spark.sql("select 100L, 101L"))
    got = {r.node: r.root for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(1, 60)}, 101: 100}


def test_repeated_passages(docs, empty):
    found = passages.find_repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(3, 2), (8, 7)}
    row = found.where("doc_id = 3").first()
    assert dict(ROWS)[3][row.start:row.end] == dict(ROWS)[2][row.first_start:row.first_end] == SHARED
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()}
    assert SHARED in left[2] and SHARED not in left[3] and len(left) == len(ROWS) - (8 not in left)
    assert passages.find_repeated_passages(empty).count() == passages.remove_repeated_passages(empty).count() == 0


def test_benchmark_passages_in_blocks(spark, docs, empty, monkeypatch):
    words = SHARED.split()
    items = spark.createDataFrame([(1, "".join(c.upper() if c.isascii() else c for c in " ".join(words[5:20]))), (2, "One"), (2, "One"), (3, None), (4, ""),
                                   (None, " ".join(words[40:50])), (5, prose(20))], "item_id long, text string")
    for size in (1 << 20, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = {r.doc_id: r for r in decontaminate.find_benchmark_passages(docs, items).collect()}
        assert got[9].n_hit == got[10].n_hit == 1 and got[9]["items"] == [2]
        assert got[4].n_words == got[5].n_hit == got[1].n_hit == 0
        text = dict(ROWS)[3]
        assert got[3].n_hit == 25 and got[3]["items"] == [1]
        assert [text[p.start:p.end] for p in got[3].passages][-1] == " ".join(words[40:50])
    assert decontaminate.drop_contaminated(docs, items).columns == docs.columns
    assert decontaminate.find_benchmark_passages(empty, items).count() == 0


def test_fingerprints_of_edited_texts(docs, empty):
    got = {r.doc_id: r for r in multiset_hash.compare_edited(docs).collect()}
    assert len(got) == len(ROWS) and got[9].fingerprint == got[10].fingerprint and got[9].near_next == 1
    assert got[7].near_next > 0.95 and 0.3 < got[1].near_edited < 0.8 and got[1].near_next < 0.4
    assert got[4].n_chars == 0 and got[4].fingerprint == got[5].fingerprint
    assert multiset_hash.compare_edited(empty).count() == 0


def test_paragraph_order_does_not_matter(spark):
    rows = spark.createDataFrame([(1, "a b\nc d e"), (2, "c d e\na b"), (3, "c d e a b")], "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in multiset_hash.compare_edited(rows).collect()}
    assert prints[1] == prints[2] != prints[3]


def test_classifiers_on_held_out_documents(spark):
    # made up for the test: poor texts hold runs of signs, toxic ones an insult
    rows = [(i, prose(40).replace(" ", " ### " if i % 4 == 1 else " ") + (" you scumbag" if i % 3 == 0 else " .")) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 3 == 0)) for i in range(900)] + [(901, None, None)],
                                   "doc_id long, quality int, toxic int")
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    good = {r.doc_id: r.score for r in quality.with_scores(docs, quality.fit(docs, labels)).collect()}
    bad = {r.doc_id: r.score for r in toxicity.with_scores(docs, toxicity.fit(docs, labels)).collect()}
    assert len(good) == len(bad) == 902 and good[900] == good[901] and bad[900] == bad[901]
    assert np.mean([(good[i] >= 0.5) == (i % 4 != 1) for i in held]) > 0.95
    assert np.mean([(bad[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.95
    assert quality.drop_low_quality(docs.where("false"), quality.fit(docs, labels), 0.3).count() == 0
    # nothing is learned from labels of held-out documents
    other = labels.withColumn("quality", F.when(is_held_out(), 0).otherwise(F.col("quality"))).withColumn(
        "toxic", F.when(is_held_out(), 1).otherwise(F.col("toxic")))
    assert good == {r.doc_id: r.score for r in quality.with_scores(docs, quality.fit(docs, other)).collect()}
    assert bad == {r.doc_id: r.score for r in toxicity.with_scores(docs, toxicity.fit(docs, other)).collect()}


def test_lexicon_equals_edit_distance():
    terms = [("scumbag", True), ("fool", True), ("vequ", False)]
    lexicon = toxicity.Lexicon(terms)
    for word, answer in [("scumbag", 2), ("scumbg", 1), ("scumbagg", 1), ("xscumbag", 1), ("scvmbag", 1), ("scmubag", 0),
                         ("fool", 2), ("fol", 0), ("vequance", 2), ("veq", 0), ("", 0), ("scumba", 1), ("cumbag", 1)]:
        assert lexicon.look_up(word) == answer, word
    reader = toxicity.Reader(lexicon)
    assert reader.measure('he said "you scumbag" today')[2] > 0 == reader.measure("you scumbag")[2]


def test_exact_repeats_behind_a_document_that_only_resembles_them(spark):
    rows = []
    for n in range(40):
        words = prose(50).split()
        changed = [*words[:24], "another", "name", *words[26:]]
        rows += [(3 * n + i, f"{prose(60)} {' '.join(w)} {prose(60)}") for i, w in enumerate([changed, words, words])]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} >= {3 * n + 2 for n in range(40)}


def test_passage_twice_in_a_document_of_another_partition(spark):
    twice = f"{prose(70)} {SHARED} {prose(70)} {SHARED} {prose(70)}"
    rows = spark.createDataFrame([(1, f"{prose(70)} {SHARED} {prose(70)}"), (2, twice)], "doc_id long, text string")
    apart = rows.where("doc_id = 1").unionAll(rows.where("doc_id = 2"))
    found = passages.find_repeated_passages(apart).collect()
    assert [twice[r.start:r.end] for r in found] == [SHARED, SHARED]
    assert SHARED not in passages.remove_repeated_passages(apart).where("doc_id = 2").first().text


def test_rows_with_one_id_or_none_are_cut_apart(spark):
    other = prose(130)
    rows = [(1, f"{prose(70)} {SHARED}"), (2, f"{SHARED} {prose(70)}"), (2, other), (None, f"{prose(80)} {SHARED}"), (None, prose(90))]
    left = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r.text.split()) for r in left) == [70, 80, 90, 130, 130]
    assert other in [r.text for r in left]


def test_a_word_removed_or_inserted_leaves_texts_alike(spark):
    words = prose(400).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[1:])), (3, " ".join([*words[:100], "inserted", *words[100:]]))]
    got = multiset_hash.compare_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert min(r.near_next for r in got) > 0.95


def test_misspelled_forms_of_a_stem():
    # made up for the test: toxic texts hold an insult in one of three forms
    texts = [f"{prose(10)} you {('idiot', 'idiots', 'idiotic')[i % 3]}" if i % 2 else prose(10) for i in range(300)]
    terms = toxicity.learn_terms(texts, [i % 2 for i in range(300)])
    lexicon = toxicity.Lexicon(terms)
    assert [lexicon.look_up(w) for w in ("idiot", "idiotically", "idi0t", "idots", "idiiotic", "idle")] == [2, 2, 1, 1, 1, 0]
