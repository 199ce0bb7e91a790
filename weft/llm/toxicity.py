"""Toxic documents by a lexicon whose terms are found in spite of misspelling, weighed in context.

The lexicon is learned: terms are word beginnings that occur in toxic documents and hardly ever
in others. Where one spelling makes up nearly all uses, the term is that whole word; else it is a
stem that takes any ending, and its frequent forms are terms as well. The terms form a trie. Reading a word, a Levenshtein automaton walks
all branches of the trie that stay within one edit; its states are built when first met and then
cost one lookup a letter. Each hit is weighed by the words around it: inside quotation marks it
is more likely reported than meant, and near other hits more likely abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import map_arrow
from weft.llm.labelled import training_sample

#: Labelled documents of each class that lexicon and weights are learned from, at most.
SAMPLE_PER_CLASS = 3000
#: Whole words of so many letters or more may be misspelled by one edit.
FUZZY_LETTERS = 5
#: Words on either side of a hit that count as its context.
CONTEXT_WORDS = 12
#: Distinct words whose answers a Python worker keeps.
KEPT_WORDS = 400_000

_WORD = re.compile(r"\w+")
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»"}
_LONGEST_STEM = 12


def learn_terms(texts: list[str], labels: list[int]) -> list[tuple[str, bool]]:
    """``(term, whole)``: beginnings of words that mark label 1, and whether they are whole words."""
    sets = [set(_WORD.findall(t.lower())) for t in texts]
    toxic = sum(labels)
    in_toxic, whole = Counter(), Counter()
    for words, label in zip(sets, labels):
        if label:
            whole.update(words)
            in_toxic.update({w[:n] for w in words for n in range(3, min(len(w), _LONGEST_STEM) + 1)})
    in_toxic = {p: n for p, n in in_toxic.items() if n >= 3}
    by_word = Counter(w for words, label in zip(sets, labels) if not label for w in words)
    in_clean: Counter = Counter()
    for word, n in by_word.items():
        for end in range(3, min(len(word), _LONGEST_STEM) + 1):
            if word[:end] not in in_toxic:
                break
            in_clean[word[:end]] += n
    clean = len(labels) - toxic
    if not toxic or not clean:
        return []
    # a beginning must be rarer among clean documents than chance explains, given how many are tried
    needed = 2 * math.log(len(in_toxic) + 1) + 4

    def marks(prefix: str) -> bool:
        a, b = in_toxic[prefix], in_clean[prefix]
        if b * toxic * 20 > a * clean:
            return False
        share = (a + b) / (toxic + clean)
        return 2 * (a * math.log(a / toxic / share) + (b * math.log(b / clean / share) if b else 0)) >= needed

    longer = defaultdict(list)
    for prefix in in_toxic:
        longer[prefix[:-1]].append(prefix)
    terms, todo = [], [p for p in in_toxic if len(p) == 3]
    while todo:
        prefix = todo.pop()
        if not marks(prefix):
            todo += longer[prefix]
            continue
        while True:  # as long as nearly all uses go on alike
            common = max(longer[prefix], key=in_toxic.get, default=None)
            if common is None or in_toxic[common] < 0.8 * in_toxic[prefix]:
                break
            prefix = common
        terms.append((prefix, whole[prefix] >= 0.8 * in_toxic[prefix]))
        if not terms[-1][1]:  # only whole words are found misspelled
            terms += [(w, True) for w, n in whole.items() if n >= 3 and w.startswith(prefix)]
    return sorted(terms)


class Lexicon:
    """The trie of terms and the automaton that reads words along it."""

    def __init__(self, terms: list[tuple[str, bool]], harmless: frozenset[str] = frozenset()):
        self.harmless = harmless
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # sum of 1: a stem ends here, 2: a word, 4: one that may be misspelled
        for term, whole in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][letter]
            self.ends[node] |= (6 if len(term) >= FUZZY_LETTERS else 2) if whole else 1
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.start = self._number(self._with_skips({(0, 0)}))

    def _with_skips(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Places in the trie with their edits, and those reached by leaving a letter of a term out."""
        out = dict()
        for node, edits in places:
            out[node] = min(edits, out.get(node, 2))
            if not edits:
                for child in self.children[node].values():
                    out[child] = min(1, out.get(child, 2))
        return frozenset(out.items())

    def _number(self, state: frozenset[tuple[int, int]]) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        number = self.moves[state][letter] = self._number(self._with_skips(reached)) if reached else -1
        return number

    def look_up(self, word: str) -> int:
        """0: no term, 1: a misspelled one, 2: a term as it stands. ``word`` is in lower case."""
        state = self.start
        for letter in word:
            state = self.moves[state].get(letter) if letter in self.moves[state] else self._move(state, letter)
            if state < 0:
                return 0
            if any(not edits and self.ends[node] & 1 for node, edits in self.states[state]):
                return 2
        found = max((2 if not edits else 1 if self.ends[node] & 4 else 0
                     for node, edits in self.states[state] if self.ends[node] & 2), default=0)
        return 0 if found == 1 and word in self.harmless else found


class Reader(dict):
    """Answers of a lexicon by word, kept for words met again."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        answer = self[word] = self.lexicon.look_up(word)
        return answer

    def measure(self, text: str | None) -> list[float]:
        """What the score is made of: hits as they stand, misspelled, quoted, and the most in one context."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        if len(self) > KEPT_WORDS:
            self.clear()
        hits = [i for i, answer in enumerate(map(self.__getitem__, words)) if answer]
        if not hits:
            return [0.0, 0.0, 0.0, 0.0]
        quoted = _quoted_words(text, hits)
        meant = [i for i in hits if i not in quoted]
        near = max((sum(abs(i - j) <= CONTEXT_WORDS for j in meant[max(0, k - 25):k + 25]) for k, i in enumerate(meant)),
                   default=0)
        exact = sum(self[words[i]] == 2 for i in meant)
        return [math.log1p(exact), math.log1p(len(meant) - exact), math.log1p(len(quoted)), math.log1p(near)]


def _quoted_words(text: str, hits: list[int]) -> set[int]:
    """Those of the words numbered ``hits`` that stand in quotation marks opened and closed in one line."""
    wanted, out = set(hits), set()
    inside: list[tuple[int, int]] = []
    for line in re.finditer(r"[^\n]+", text):
        opened, close = -1, ""
        for mark in re.finditer('["“”„«»]', line[0]):
            if opened >= 0 and mark[0] == close:
                inside.append((line.start() + opened, line.start() + mark.start()))
                opened = -1
            elif opened < 0 and mark[0] in _QUOTES:
                opened, close = mark.start(), _QUOTES[mark[0]]
    if inside:
        span = 0
        for number, word in enumerate(_WORD.finditer(text)):
            while span < len(inside) and inside[span][1] < word.start():
                span += 1
            if span == len(inside):
                break
            if number in wanted and inside[span][0] < word.start():
                out.add(number)
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the last the bias, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        penalty = ridge * np.eye(len(w))
        w -= np.linalg.solve(x.T * (p * (1 - p) + 1e-9) @ x + penalty, x.T @ (p - y) + ridge * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic",
        per_class: int = SAMPLE_PER_CLASS) -> tuple[Lexicon, np.ndarray]:
    """Learn lexicon and weights from ``labels`` (``doc_id`` and ``label``) outside the test fold.

    A misspelling counts only if the word is unknown among the sample's clean documents. Quoted
    hits weigh at most a quarter of meant ones, as labels with quotations may be missing.
    """
    sample = training_sample(docs, labels, label, per_class)
    texts, truth = sample.column("text").to_pylist(), sample.column("label").to_pylist()
    terms = learn_terms(texts, truth)
    plain = Lexicon(terms)
    known = {w for t, y in zip(texts, truth) if not y for w in _WORD.findall(t.lower())}
    lexicon = Lexicon(terms, frozenset(w for w in known if plain.look_up(w) == 1))
    reader = Reader(lexicon)
    weights = _fit_logistic(np.array([reader.measure(t) for t in texts]).reshape(-1, 4), np.array(truth, float))
    weights[:2] = np.maximum(weights[:2], 0)
    weights[1] = max(weights[1], 0.7 * weights[0])
    weights[2] = min(weights[2], weights[0] / 4)
    return lexicon, weights


def with_scores(docs: DataFrame, model: tuple[Lexicon, np.ndarray], text: str = "text",
                name: str = "score") -> DataFrame:
    """``docs`` with a double column ``name`` from 0 to 1, higher for toxic texts, replacing one of that name.

    Empty and null texts get the score of a text without hits.
    """
    docs = docs.drop(name)
    place = docs.columns.index(text)
    lexicon, weights = model

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(lexicon)
        for batch in batches:
            found = np.array([reader.measure(t) for t in batch.column(place).to_pylist()]).reshape(-1, 4)
            scores = 1 / (1 + np.exp(-(found @ weights[:-1] + weights[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    return map_arrow(docs, work, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))
