"""Token ids of whole texts by the tokenizers library, encoding each distinct word once.

Web text repeats its words, and byte-pair encoding never joins text across a space between two
visible characters. Texts are cut there, each distinct piece is encoded once, and a text's ids are
those of its pieces in a row: the same ids as encoding the whole text, at a fraction of the work.
A piece such as ``word,`` is itself a plain word and a tail, and only few tails are distinct. Plain
words need no search for word boundaries, which takes much of the library's time.

Known words and their ids lie in flat arrays, which take a tenth of the memory of a dictionary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from tokenizers import Tokenizer, pre_tokenizers

#: Distinct words that one Python worker keeps; those met first, which the frequent ones are among.
KEPT_WORDS = 400_000
#: Characters of text cut into pieces at a time.
SLICE_CHARS = 2_000_000
#: Rows of a column turned into strings at a time.
SLICE_ROWS = 1_000

_SPACES = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Letters that stay one word, whatever ASCII character follows.
_LETTERS = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(192, 256)) if chr(c).isalpha()]
_PLAIN = rf"""^(?P<line>\n?)(?P<word> ?[{''.join(_LETTERS)}]+)(?P<tail>[.,;:!?"')$*\-]*)$"""


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _gather(ids: np.ndarray, sizes: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The ids of the picked entries in a row, where entries of the given sizes lie one after another in ``ids``."""
    starts, sizes = _starts(sizes)[picked], sizes[picked]
    return ids[np.repeat(starts - _starts(sizes), sizes) + np.arange(sizes.sum())]


class PieceTokenizer:
    """Encodes texts with the tokenizer in ``path`` as its ``encode(text, add_special_tokens=False)`` does.

    Holds for byte-level tokenizers that start a new word at a space between two visible characters
    and where letters end, or that drop white space. Texts that name one of the tokenizer's special
    tokens are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # the same merges, for words that are already cut out and written as the merges spell them
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        one_case = ids("A") == ids("a")
        space = spell(" ")[0][0] if ids(" a") != ids("a") else ""
        self.spelling = str.maketrans({" ": space} | {c: spell(c.lower() if one_case else c)[0][0] for c in _LETTERS})
        self.bar = ids("|")[0]
        self.known = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and their number for plain words, with the space before them if they have one: many in one text, a bar after each."""
        for start in range(0, len(words), 20_000):
            part = words[start:start + 20_000]
            text = "".join([f"{word}\n|\n" for word in part]).translate(self.spelling)
            ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            bars = ids == self.bar
            sizes = np.diff(np.flatnonzero(bars), prepend=-1) - 1
            if len(sizes) != len(part):
                raise ValueError("this tokenizer joins letters with other characters")
            yield ids[~bars], sizes

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and how many each has."""
        line, word, tail = pa.compute.extract_regex(pieces, _PLAIN).flatten()
        plain = word.is_valid()
        parts = [line.fill_null(""), pa.compute.coalesce(word, pieces), tail.fill_null("")]
        parts = pa.concat_arrays([p.cast(pa.large_string()) for p in parts]).dictionary_encode()
        distinct, number = parts.dictionary, parts.indices.to_numpy()
        is_word = np.zeros(len(distinct), bool)
        is_word[number[len(pieces):2 * len(pieces)]] = plain.to_numpy(zero_copy_only=False)

        place = pa.compute.index_in(distinct, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        words, others = np.flatnonzero((place < 0) & is_word), np.flatnonzero((place < 0) & ~is_word)
        new = np.append(words, others)
        place[new] = len(self.known) + np.arange(len(new))
        found = [*self._word_ids(distinct.take(pa.array(words)).to_pylist())]
        found += [(ids, np.array([len(ids)])) for ids in self._ids(distinct.take(pa.array(others)).to_pylist())]
        ids, sizes = (np.concatenate([held, *more]) for held, more in
                      zip((self.ids, self.sizes), zip(*found) if found else ((), ())))
        room = KEPT_WORDS - len(self.known)
        if len(new) and room > 0:
            self.known = pa.concat_arrays([self.known, distinct.take(pa.array(new[:room]))])
            self.sizes = sizes[:len(self.known)].copy()
            self.ids = ids[:self.sizes.sum()].copy()
        picked = place[number].reshape(3, -1).T
        return _gather(ids, sizes, picked.ravel()), sizes[picked].sum(axis=1)

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Like ``encode``, without holding a whole column as Python strings."""
        for start in range(0, len(texts), SLICE_ROWS):
            yield from self.encode(texts.slice(start, SLICE_ROWS).to_pylist())

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Unsigned 32-bit ids of each text in turn; none for an empty or null one."""
        first = chars = 0
        for i, text in enumerate(texts):
            chars += len(text or "")
            if chars > SLICE_CHARS or i + 1 == len(texts):
                yield from self._encode_slice(texts[first:i + 1])
                first, chars = i + 1, 0

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text that needs care: one that names special tokens, or has white space in a row."""
        return [text] if any(token in text for token in self.special) else _SINGLE_SPACE.split(text)

    def _encode_slice(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        texts = [t or "" for t in texts]
        plain = not any(_SPACES.search(t) or any(token in t for token in self.special) for t in texts)
        if plain:
            cut = pa.compute.split_pattern(pa.array([t.replace("\n", " \n") for t in texts], pa.large_string()), " ")
        else:
            cut = pa.array([self._cut(t) for t in texts], pa.large_list(pa.large_string()))
        pieces = cut.flatten().dictionary_encode()
        distinct, number = pieces.dictionary, pieces.indices.to_numpy().astype(np.int64)
        ends = np.append(0, np.cumsum(cut.value_lengths().to_numpy()))
        # a text's first piece has no space before it
        firsts = distinct.take(pa.array(number[ends[:-1]]))
        number[ends[:-1]] = len(distinct) + np.arange(len(texts))
        spaced = pa.compute.binary_join_element_wise(pa.scalar("", pa.large_string()), distinct, pa.scalar(" ", pa.large_string()))
        after = pa.compute.if_else(pa.compute.starts_with(distinct, "\n"), distinct, spaced)
        ids, sizes = self._piece_ids(pa.concat_arrays([after, firsts]))
        places = np.append(0, np.cumsum(sizes[number]))[ends]
        ids = _gather(ids, sizes, number)
        for start, end in zip(places[:-1], places[1:]):
            yield ids[start:end]


@cache
def load_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer in ``path``, read once by each Python worker."""
    return PieceTokenizer(path)
