"""Main text of web pages: a recurrent network labels every block as article or surroundings.

A page is read as the sequence of its text blocks. Each block is a vector: its open elements and
their class names (the tag path), its words, both hashed, and a few measures such as its length
and share of link text. An LSTM reads the sequence forwards, another backwards, so each block is
judged by the whole page around it. Both run in numpy, many pages at a time.

Labels to learn from come from pages that say what is what: text inside ``article`` or ``main``
is the article, unless an element or class name on the way marks it as something else. So that
the network does not depend on one site's names, training pages are varied: containers are
renamed to other customary names, and marked blocks are put in the middle of articles.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import find_words, hash_words, map_arrow

#: Pages the network learns from, at most.
TRAINING_PAGES = 400
#: Pages labelled together.
PAGES_AT_ONCE = 256

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 256, 32, 16

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre
    search section select summary table tbody td tfoot th thead tr ul""".split())
# Elements without text of the page.
SILENT = frozenset("head script style noscript template iframe object svg math textarea title".split())
# Elements that can stand in a head; any other ends it.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements in which a tag that ends in a slash is closed at once.
FOREIGN = frozenset(("svg", "math"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose start ends an open one of the same kind.
REPEATED = frozenset("li dt dd tr td th option p".split())
# Names that mark what surrounds an article, as element names or as words of class names and ids.
SURROUNDINGS = """nav header footer aside form button menu sidebar ad ads advert advertisement banner sponsored promo
    notice cookie consent popup modal breadcrumb breadcrumbs pagination comment comments reply discussion related share
    social newsletter subscribe login widget toolbar""".split()
ARTICLES = ["article", "main", "div .content", "div .post", "div .entry", "section .story"]

_NAMES = re.compile(r"[a-z]+")
_KINDS = np.array([0 if c <= 32 else 1 for c in range(256)], np.uint8)

Block = tuple[tuple[str, ...], str, float]  # distinct names on the tag path, text, share of its letters in links


class _Page(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []  # tag, and the distinct names down to it
        self.count: Counter[str] = Counter()
        self.silent = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0
        self.path: tuple[str, ...] = ()

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.path, text, min(1.0, self.linked / len(text))))
            self.text, self.linked = [], 0

    def close_element(self, tag: str) -> None:
        for i in range(len(self.open) - 1 if self.count[tag] else -1, -1, -1):
            if self.open[i][0] == tag:
                for closed, _ in self.open[i:]:
                    self.count[closed] -= 1
                    self.silent -= closed in SILENT
                del self.open[i:]
                return
            if tag in REPEATED and self.open[i][0] in ("ul", "ol", "dl", "table", "article", "section", "div"):
                return

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in HEAD and self.in_head():
            self.close_element("head")
        if tag in BLOCKS:
            self.end_block()
            self.close_element("p")
            if tag in REPEATED:
                self.close_element(tag)
        elif tag == "br":
            self.text.append("\n")
        if tag not in VOID:
            names = {n for key, value in attrs if key in ("class", "id", "role") and value for n in _NAMES.findall(value.lower())}
            name, path = " ".join([tag, *(f".{n}" for n in sorted(names))]), self.open[-1][1] if self.open else ()
            self.open.append((tag, path if name in path else (*path, name)))
            self.count[tag] += 1
            self.silent += tag in SILENT

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if any(self.count[t] for t in FOREIGN):
            self.close_element(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        self.close_element(tag)

    def handle_data(self, data):
        if self.in_head() and data.strip():
            self.close_element("head")
        if self.silent:
            return
        if not self.text:
            self.path = self.open[-1][1] if self.open else ()
        self.text.append(data)
        if self.count["a"]:
            self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order; white space in a block is one space, references are decoded."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


@lru_cache(100_000)
def _path_buckets(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple({zlib.crc32(name.encode()) % PATH_BUCKETS for element in path for name in element.split()})


def vectors(pages: list[list[Block]]) -> np.ndarray:
    """One row for each block of all pages."""
    blocks = [b for page in pages for b in page]
    x = np.zeros((len(blocks), PATH_BUCKETS + WORD_BUCKETS + 5), np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        x[i, list(_path_buckets(path))] = 1
        x[i, -5:] = linked, min(len(text), 1000) / 1000, len(text) > 60, text[-1] in ".!?", 1
    texts = [b[1].encode() for b in blocks]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends = find_words(data, offsets, _KINDS)
    place = (np.searchsorted(offsets, starts, "right") - 1) * WORD_BUCKETS
    counts = np.bincount(place + (hash_words(data, starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int64),
                         minlength=len(blocks) * WORD_BUCKETS).reshape(len(blocks), WORD_BUCKETS)
    x[:, PATH_BUCKETS:PATH_BUCKETS + WORD_BUCKETS] = counts / np.maximum(1, np.linalg.norm(counts, axis=1, keepdims=True))
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(lengths: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row of each page's block at each step, and whether there is one."""
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    step = np.arange(lengths.max(initial=0))
    there = step < lengths[:, None]
    place = lengths[:, None] - 1 - step if backwards else step[None, :]
    return np.where(there, first[:, None] + place, 0), there


class Labeller:
    """The two LSTMs and the output layer; parameters are ``p[name]``."""

    def __init__(self, seed: int = 0):
        size, random = PATH_BUCKETS + WORD_BUCKETS + 5, np.random.default_rng(seed)
        self.trained = False
        self.p = {"out": random.normal(0, 0.1, 2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("forwards", "backwards"):
            self.p[f"{way} in"] = random.normal(0, 0.1, (size, 4 * HIDDEN))
            self.p[f"{way} again"] = random.normal(0, 0.1, (HIDDEN, 4 * HIDDEN))

    def _read(self, way: str, x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of all blocks, and what each step leaves for training."""
        rows, there = _steps(lengths, way == "backwards")
        again, fed = self.p[f"{way} again"], x @ self.p[f"{way} in"]
        out, trace = np.zeros((len(x), HIDDEN)), []
        h = c = np.zeros((len(lengths), HIDDEN))
        for t in range(rows.shape[1]):
            live = there[:, t]
            z = fed[rows[live, t]] + h[live] @ again
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            keep, take, show = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before_h, before_c = h[live], c[live]
            h, c = h.copy(), c.copy()
            c[live] = keep * before_c + take * new
            shown = np.tanh(c[live])
            h[live] = show * shown
            out[rows[live, t]] = h[live]
            trace.append((live, rows[live, t], keep, take, show, new, before_h, before_c, shown))
        return out, trace

    def probabilities(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each block, how likely it belongs to the article."""
        states = [self._read(way, x, lengths)[0] for way in ("forwards", "backwards")]
        return _sigmoid(np.hstack(states) @ self.p["out"] + self.p["bias"])

    def gradients(self, x: np.ndarray, lengths: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by backpropagation through time."""
        read = {way: self._read(way, x, lengths) for way in ("forwards", "backwards")}
        states = np.hstack([out for out, _ in read.values()])
        error = (_sigmoid(states @ self.p["out"] + self.p["bias"]) - y) / len(y)
        found = {"out": states.T @ error, "bias": np.array([error.sum()])}
        for number, (way, (_, trace)) in enumerate(read.items()):
            back = np.outer(error, self.p["out"][number * HIDDEN:(number + 1) * HIDDEN])
            again, to_fed = self.p[f"{way} again"], np.zeros((len(x), 4 * HIDDEN))
            to_again = np.zeros_like(again)
            dh = dc = np.zeros((len(lengths), HIDDEN))
            for live, rows, keep, take, show, new, before_h, before_c, shown in reversed(trace):
                h = dh[live] + back[rows]
                c = dc[live] + h * show * (1 - shown ** 2)
                z = np.hstack([c * before_c * keep * (1 - keep), c * new * take * (1 - take),
                               h * shown * show * (1 - show), c * take * (1 - new ** 2)])
                to_fed[rows] = z
                to_again += before_h.T @ z
                dh, dc = dh.copy(), dc.copy()
                dh[live], dc[live] = z @ again.T, c * keep
            found[f"{way} in"], found[f"{way} again"] = x.T @ to_fed, to_again
        return found


def marked_label(path: tuple[str, ...]) -> int | None:
    """1 in an article, 0 in something marked as another part, None where the page does not say."""
    names = {n.lstrip(".") for element in path for n in element.split()}
    if names & set(SURROUNDINGS):
        return 0
    return 1 if names & {"article", "main"} else None


def _varied(page: list[Block], others: list[str], random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A training page with other customary names, and marked blocks put between those of the article."""
    article = ARTICLES[random.integers(len(ARTICLES))]
    mark = lambda: (SURROUNDINGS[n] if (n := random.integers(len(SURROUNDINGS))) < 6 else f"{random.choice(['div', 'section', 'ul', 'p'])} .{SURROUNDINGS[n]}")
    names = {name: mark() if random.random() < 0.5 else name for path, _, _ in page for name in path
             if marked_label((name,)) == 0}
    heading = f"h{random.integers(1, 5)}"
    blocks, labels = [], []
    for path, text, linked in page:
        label = marked_label(path)
        if label and others and random.random() < 0.15:
            inside = tuple(article if n == "article" else n for n in path[:-1] if n != "p") + (mark(), "p")
            for _ in range(random.integers(1, 4)):
                blocks.append((inside, others[random.integers(len(others))], float(random.random() < 0.3)))
                labels.append(0)
        blocks.append((tuple(article if n == "article" else heading if n == "h1" else names.get(n, n) for n in path),
                       text, linked))
        labels.append(label or 0)
    return blocks, labels


def train(pages: list[list[Block]], rounds: int = 12, seed: int = 0) -> Labeller:
    """A labeller fitted to those pages that mark their article; repeated runs give the same one."""
    random, model = np.random.default_rng(seed), Labeller(seed)
    marked = [p for p in pages if any(marked_label(path) for path, _, _ in p)]
    others = [text for page in marked for path, text, _ in page if len(text) < 2000]
    mean = {k: np.zeros_like(v) for k, v in model.p.items()}
    square = {k: np.zeros_like(v) for k, v in model.p.items()}
    step = 0
    for _ in range(rounds if marked else 0):
        order = random.permutation(len(marked))
        for start in range(0, len(order), 16):
            varied = [_varied(marked[i], others, random) for i in order[start:start + 16]]
            y = np.array([label for _, labels in varied for label in labels], float)
            found = model.gradients(vectors([blocks for blocks, _ in varied]), np.array([len(b) for b, _ in varied]), y)
            step += 1
            for k, g in found.items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model.p[k] -= 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    model.trained = bool(marked)
    return model


def fit(pages: DataFrame, at_most: int = TRAINING_PAGES) -> Labeller:
    """Learn from pages that mark their article, picked in the order of a hash of their id.

    Where no page does, the labeller stays untrained, and ``extract`` keeps all blocks but those
    marked as surroundings.
    """
    pages = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s/>]"))
    picked = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(at_most)
    rows = pages.select("page_id", "html").join(F.broadcast(picked.distinct()), "page_id")
    return train([page_blocks(r.html) for r in sorted(rows.collect(), key=lambda r: (r.page_id, r.html or ""))[:at_most]])


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text``: the article's blocks in page order, one a line, for every row of ``pages``.

    A null or empty ``html``, and a page without an article, give an empty text. Null and repeated
    ids are kept as they are. Other columns are ignored.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                found = [page_blocks(h) for h in batch.column(2).to_pylist()]
                lengths = np.array([len(p) for p in found])
                if not model.trained:
                    kept = np.array([marked_label(path) != 0 for page in found for path, _, _ in page], bool)
                else:
                    kept = model.probabilities(vectors(found), lengths) >= 0.5 if lengths.sum() else np.zeros(0, bool)
                texts, at = [], 0
                for page in found:
                    texts.append("\n".join(text for (_, text, _), keep in zip(page, kept[at:at + len(page)]) if keep))
                    at += len(page)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return map_arrow(pages.select(F.col("page_id").cast("long"), "url", "html"), work, "page_id long, url string, text string")
