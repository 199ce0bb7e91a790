"""The best matches of many queries within one block of texts, found by array operations.

A block's postings are ``word, positions`` and the columns that name a text; a query is its list of
words, rarest first. Where only the best of each query are asked for, no others leave the block; where all
are, each text leaves it with the queries that it matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weft.functions.ranking import rank_matches

#: Texts looked at together, and matches ranked together.
_CANDIDATES, _RANKED = 1 << 20, 1 << 15


def number_texts(rows: pa.Table, id_cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's text, in ascending order of ``id_cols``, and one row of each text."""
    number = np.zeros(len(rows), np.int64)
    for name in id_cols:
        column = pc.dictionary_encode(rows[name].combine_chunks())
        order = pc.sort_indices(column.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        number = np.unique(number * max(len(order), 1) + place[column.indices.to_numpy()], return_inverse=True)[1]
    return number, np.unique(number, return_index=True)[1]


def spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``counts[i]`` consecutive numbers from ``first[i]`` for each i, and the i of each number."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner], owner


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``most``, or of one item if that is larger."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right"))
        yield slice(start, max(end, start + 1))
        start = max(end, start + 1)


def best_rows(query: np.ndarray, text: np.ndarray, score: np.ndarray, limit: int) -> np.ndarray:
    """Rows of the ``limit`` highest scores of each query; of equal ones the lowest text."""
    order = np.lexsort((text, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < limit]


def find_matches(queries: pa.Table, postings: pa.Table, text: np.ndarray, texts: int,
                 ranked: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The row in ``queries`` (``qkey, words``), the text and the score of each match, by slices of queries.

    A text matches a query if it holds all its words. ``text`` is the number of each posting's text,
    below ``texts``. Without ``ranked`` scores are left out.
    """
    vocabulary, word = np.unique(postings["word"].to_numpy(), return_inverse=True)
    code = word * texts + text
    row = np.argsort(code)
    code = code[row]
    starts = np.searchsorted(code, np.arange(len(vocabulary) + 1) * texts)
    positions = postings["positions"].combine_chunks()

    lists = queries["words"].combine_chunks()
    words = lists.flatten().to_numpy()
    known = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
    length = lists.value_lengths().to_numpy()
    first = np.cumsum(length) - length
    held = np.logical_and.reduceat(vocabulary[known] == words, first) if len(words) and len(vocabulary) else np.zeros(len(length), bool)
    query = np.flatnonzero(held)  # those whose words all occur in the block
    rarest = known[first[query]]
    for part in slices(starts[rarest + 1] - starts[rarest], _CANDIDATES):
        begin, end = starts[rarest[part]], starts[rarest[part] + 1]
        at, owner = spread(begin, end - begin)
        q, candidate = query[part][owner], text[row[at]]
        hits = np.full((len(q), length[query[part]].max(initial=1)), -1)
        hits[:, 0] = row[at]
        for i in range(1, hits.shape[1]):
            more = np.flatnonzero(length[q] > i)
            wanted = known[first[q[more]] + i] * texts + candidate[more]
            place = np.minimum(np.searchsorted(code, wanted), len(code) - 1)
            hits[more, i] = row[place]
            keep = np.ones(len(q), bool)
            keep[more] = code[place] == wanted
            q, candidate, hits = q[keep], candidate[keep], hits[keep]
        score = np.empty(len(q) if ranked else 0)
        for lo in range(0, len(score), _RANKED):
            some = hits[lo:lo + _RANKED]
            ends = np.append(0, np.cumsum(length[q[lo:lo + _RANKED]])).astype(np.int32)
            score[lo:lo + _RANKED] = rank_matches(pa.ListArray.from_arrays(ends, positions.take(pa.array(some[some >= 0]))))
        yield q, candidate, score


def best_matches(queries: pa.Table, postings: pa.Table, id_cols: Sequence[str], limit: int) -> pa.Table:
    """``qkey, id_cols..., score``: for each of ``queries`` (``qkey, words``) the ``limit`` best texts of
    the block that hold all its words; ties by ``id_cols`` ascending."""
    text, row_of_text = number_texts(postings, id_cols)
    found = []
    for q, candidate, score in find_matches(queries, postings, text, len(row_of_text)):
        best = best_rows(q, candidate, score, limit)
        found.append((q[best], candidate[best], score[best]))
    q, candidate, score = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3))
    texts = postings.select(list(id_cols)).take(pa.array(row_of_text[candidate]))
    return pa.table([queries["qkey"].take(pa.array(q)), *texts.columns, pa.array(score, pa.float64())],
                    ["qkey", *id_cols, "score"])


def best_sums(queries: pa.Table, postings: pa.Table, limit: int, name: str = "document_url") -> pa.Table:
    """``qkey, name, total_score``: for each query the ``limit`` documents of the block with the
    greatest sums of ``gain`` over its ``words``; ties by document.

    ``postings`` are ``word, gain`` and the column ``name`` of the document, all gains above 0.
    """
    text, row_of_text = number_texts(postings, [name])
    vocabulary, word = np.unique(postings["word"].to_numpy(), return_inverse=True)
    row = np.argsort(word, kind="stable")
    starts = np.searchsorted(word[row], np.arange(len(vocabulary) + 1))
    text, gain, texts = text[row], postings["gain"].to_numpy()[row], len(row_of_text)

    lists = queries["words"].combine_chunks()
    words, query = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    known = np.searchsorted(vocabulary, words)
    held = np.append(vocabulary, -1)[known] == words
    known, (asked, query) = known[held], np.unique(query[held], return_inverse=True)
    first, counts = starts[known], starts[known + 1] - starts[known]
    found = []
    for part in slices(np.maximum(np.bincount(query, counts, len(asked)), texts), 4 * _CANDIDATES):
        lo, hi = np.searchsorted(query, [part.start, part.stop])
        at, owner = spread(first[lo:hi], counts[lo:hi])
        number = min(part.stop, len(asked)) - part.start
        total = np.bincount((query[lo:hi][owner] - part.start) * texts + text[at], gain[at], number * texts).reshape(number, texts)
        least = np.partition(total, max(texts - limit, 0), axis=1)[:, max(texts - limit, 0)]
        q, candidate = np.nonzero((total > 0) & (total >= least[:, None]))
        best = best_rows(q, candidate, total[q, candidate], limit)
        found.append((asked[q[best] + part.start], candidate[best], total[q, candidate][best]))
    q, candidate, score = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3))
    return pa.table([queries["qkey"].take(pa.array(q)), postings[name].take(pa.array(row_of_text[candidate])),
                     pa.array(score, pa.float64())], ["qkey", name, "total_score"])


def number_words(queries: pa.Table, rows: pa.Table, word: str) -> tuple[pa.Table, pa.Table]:
    """Queries as ``qkey, words`` and ``rows`` with ``word``, words being numbers within the block.

    ``qkey`` becomes the number of the query, whose words were the blank-separated ones of its key. They
    come rarest first; those that the block lacks are -1.
    """
    encoded = pc.dictionary_encode(rows[word].combine_chunks())
    number = encoded.indices.to_numpy().astype(np.int64)
    lists = pc.split_pattern(queries["qkey"].combine_chunks(), " ")
    known = pc.fill_null(pc.index_in(lists.flatten(), encoded.dictionary), -1).to_numpy().astype(np.int64)
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    often = np.append(np.bincount(number, minlength=len(encoded.dictionary)), 0)[known]
    known = known[np.lexsort((often, np.repeat(np.arange(len(lists)), np.diff(ends))))]
    asked = pa.table({"qkey": np.arange(len(lists)), "words": pa.ListArray.from_arrays(ends.astype(np.int32), known)})
    return asked, rows.drop_columns([word]).append_column("word", pa.array(number))


def best_of_block(queries: pa.Table, rows: pa.Table, word: str, find: Callable[[pa.Table, pa.Table], pa.Table]) -> pa.Table:
    """``qkey, texts, scores``: one row for each query with the texts that ``find`` returns for it."""
    query, text, score = find(*number_words(queries, rows, word)).columns
    query = query.to_numpy()
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    ends = pa.array(np.append(starts, len(query)).astype(np.int32))
    return pa.table([queries["qkey"].take(pa.array(query[starts])), pa.ListArray.from_arrays(ends, text.combine_chunks()),
                     pa.ListArray.from_arrays(ends, score.combine_chunks())], ["qkey", "texts", "scores"])


def every_match(queries: pa.Table, postings: pa.Table, id_cols: Sequence[str], ranked: bool) -> Iterator[pa.RecordBatch]:
    """``id_cols..., found``: texts of the block with the ``query_id`` of the queries they match, and with ``ranked`` the ``score``.

    ``queries`` are ``query_id, qkey``; those with the same key are answered once. ``postings`` are
    ``lexeme, positions`` and ``id_cols``. A text comes once for each slice of queries.
    """
    coded = pc.dictionary_encode(queries["qkey"].combine_chunks())
    key = coded.indices.to_numpy()
    order = np.argsort(key)
    ids, ends = queries["query_id"].combine_chunks().take(pa.array(order)), np.searchsorted(key[order], np.arange(len(coded.dictionary) + 1))
    asked, postings = number_words(pa.table({"qkey": coded.dictionary}), postings, "lexeme")
    text, row_of_text = number_texts(postings, id_cols)
    names = postings.select(list(id_cols)).take(pa.array(row_of_text))
    for q, candidate, score in find_matches(asked, postings, text, len(row_of_text), ranked):
        order = np.argsort(candidate)
        times = (ends[q + 1] - ends[q])[order]
        for part in slices(times, _CANDIDATES):
            some, width = order[part], times[part]
            at, owner = spread(ends[q[some]], width)
            first = np.flatnonzero(np.diff(candidate[some], prepend=-1))
            found = ids.take(pa.array(at))
            if ranked:
                found = pa.StructArray.from_arrays([found, pa.array(score[some][owner])], ["query_id", "score"])
            bounds = np.append((np.cumsum(width) - width)[first], len(at)).astype(np.int32)
            texts = names.take(pa.array(candidate[some][first]))
            yield from texts.append_column("found", pa.ListArray.from_arrays(bounds, found)).combine_chunks().to_batches()
