"""What a browser finds in a stored page: its text nodes, the links of its anchors and its images.

Python's ``html.parser`` splits the page into tags and text; ``PageTree`` puts them together by the
tree-construction rules of the HTML standard that decide where text lands: implied end tags, raw
text, formatting that continues in the next block, misnested formatting, and content that a table
cannot hold, which moves before it. Not covered: frames, tags that a ``select`` ignores, and
templates as documents of their own.

Everything after the parse (trimming, joining, resolving links) is left to Spark columns; see
``weft.operators.extract``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

# Elements whose text does not show.
HIDDEN = frozenset("script style noscript code pre".split())
# Element groups of the HTML standard.
VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDS_PARAGRAPH = HEADINGS | frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header "
    "hgroup hr li dd dt listing main menu nav ol p plaintext pre search section summary table ul xmp".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_ENDS = frozenset("applet caption html table td th marquee object template".split())
SPECIAL = ENDS_PARAGRAPH | SCOPE_ENDS | frozenset(
    "area base basefont bgsound body br button col colgroup embed frame frameset head iframe img input keygen link meta "
    "noembed noframes noscript param script select source style tbody textarea tfoot thead title tr track wbr".split())
HEAD_CONTENT = frozenset("base basefont bgsound link meta title style script noscript template noframes".split())
TABLE_LEVELS = frozenset("table tbody tfoot thead tr".split())
IN_TABLE = frozenset("caption colgroup col tbody tfoot thead tr td th style script template".split())
# Formatting does not continue into or out of these.
CLOSED_OFF = frozenset("applet marquee object td th caption template".split())
# What a new cell, row or group of rows ends.
TABLE_ENDS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "tbody": ("tbody", "thead", "tfoot"),
              "thead": ("tbody", "thead", "tfoot"), "tfoot": ("tbody", "thead", "tfoot")}

_ATTRIBUTE = re.compile(
    r"""(?P<name>=?[^\s/>=]+)(?:\s*=\s*(?:"(?P<double>[^"]*)"|'(?P<single>[^']*)'|(?P<bare>[^\s>"'][^\s>]*)))?""")
_NAMED_REFERENCE = re.compile("&([A-Za-z][A-Za-z0-9]*)([;=]?)")


def attribute_text(value: str) -> str:
    """An attribute's value with references decoded; ``&copy=1`` and ``&copy2`` stay, as they are parts of links."""
    def guard(found: re.Match) -> str:
        name, end = found.groups()
        is_reference = name + ";" in html5 if end == ";" else name in html5 and not end
        return found[0] if is_reference else "&amp;" + found[0][1:]

    return unescape(_NAMED_REFERENCE.sub(guard, value))


def read_attributes(start_tag: str) -> dict[str, str]:
    """Names, in lower case, and values of a start tag's attributes; the first of a name counts."""
    out: dict[str, str] = {}
    for found in _ATTRIBUTE.finditer(start_tag, re.match("<[^\\s/>]*", start_tag).end()):
        value = found["double"] or found["single"] or found["bare"] or ""
        out.setdefault(found["name"].lower(), attribute_text(value))
    return out


class Element:
    __slots__ = ("tag", "attributes", "parent", "children")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.parent: Element | None = None
        self.children: list[Element | list[str]] = []  # a text node is a list of its pieces

    def add(self, child: Element | list[str], before: Element | None = None) -> None:
        if isinstance(child, Element):
            if child.parent:
                child.parent.children.remove(child)
            child.parent = self
        place = self.children.index(before) if before else len(self.children)
        if isinstance(child, list) and place and isinstance(self.children[place - 1], list):
            self.children[place - 1].extend(child)
        else:
            self.children.insert(place, child)


class PageTree(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "noscript", "xmp", "iframe", "noembed", "noframes", "title", "textarea")

    def __init__(self, page: str):
        super().__init__()
        self.root = Element("html")
        self.open = [Element("head")]
        self.root.add(self.open[0])
        self.formatting: list[Element | None] = []  # formatting that continues; None closes off what is before it
        self.feed(page)
        self.close()

    # -- open elements
    def _enter_body(self) -> None:
        if self.open[0].tag == "head":
            self.open = [Element("body")]
            self.root.add(self.open[0])

    def _place(self, node: Element | list[str], parent: Element | None = None) -> None:
        """Add a node to the current element, or before the table if that cannot hold it."""
        parent = parent or self.open[-1]
        fits = isinstance(node, Element) and node.tag in IN_TABLE or isinstance(node, list) and not "".join(node).strip()
        if parent.tag in TABLE_LEVELS and not fits:
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table:
                table.parent.add(node, before=table)
                return
        parent.add(node)

    def _start(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(tag, attributes)
        self._place(element)
        if tag not in VOID:
            self.open.append(element)
        if tag in CLOSED_OFF:
            self.formatting.append(None)
        return element

    def _end_from(self, place: int) -> None:
        """Close the open elements from a place on; the first, head or body, stays open."""
        place = max(place, 1)
        for element in self.open[place:]:
            if element.tag in CLOSED_OFF and None in self.formatting:
                while self.formatting.pop():
                    pass
        del self.open[place:]

    def _end(self, tags, barriers: frozenset[str] = SCOPE_ENDS) -> bool:
        """Close the nearest open element of these tags, unless a barrier lies before it."""
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                self._end_from(place)
                return True
            if self.open[place].tag in barriers:
                break
        return False

    def _end_paragraph(self) -> bool:
        return self._end(("p",), SCOPE_ENDS | {"button"})

    # -- formatting elements
    def _continue_formatting(self) -> None:
        """Open again the formatting that the end of a block has closed."""
        place = len(self.formatting)
        while place and self.formatting[place - 1] and self.formatting[place - 1] not in self.open:
            place -= 1
        for i in range(place, len(self.formatting)):
            self.formatting[i] = self._start(self.formatting[i].tag, self.formatting[i].attributes)

    def _start_formatting(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a" and (link := self._continuing("a")):
            self._end_formatting("a")
            if link in self.formatting:
                self.formatting.remove(link)
            if link in self.open:
                self.open.remove(link)
        self._continue_formatting()
        alike = []
        for element in reversed(self.formatting):
            if element is None:
                break
            if element.tag == tag and element.attributes == attributes:
                alike.append(element)
        if len(alike) == 3:  # more of a kind do not continue
            self.formatting.remove(alike[-1])
        self.formatting.append(self._start(tag, attributes))

    def _continuing(self, tag: str) -> Element | None:
        for element in reversed(self.formatting):
            if element is None or element.tag == tag:
                return element
        return None

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element; blocks opened inside it move out and keep its formatting inside them."""
        for _ in range(8):  # the standard's limit
            element = self._continuing(tag)
            if element is None:
                self._end((tag,), SPECIAL)
                return
            if element not in self.open:
                self.formatting.remove(element)
                return
            at = self.open.index(element)
            if any(e.tag in SCOPE_ENDS for e in self.open[at + 1:]):
                return
            block_at = next((i for i in range(at + 1, len(self.open)) if self.open[i].tag in SPECIAL), None)
            if block_at is None:
                self._end_from(at)
                self.formatting.remove(element)
                return
            self._move_block_out(element, at, block_at)

    def _move_block_out(self, element: Element, at: int, block_at: int) -> None:
        block, parent = self.open[block_at], self.open[at - 1]
        moved, follows = block, element
        for depth, between in enumerate(reversed(self.open[at + 1:block_at]), 1):
            if between in self.formatting and depth > 3:
                self.formatting.remove(between)
            if between not in self.formatting:
                self.open.remove(between)
                continue
            copy = Element(between.tag, between.attributes)
            self.formatting[self.formatting.index(between)] = copy
            self.open[self.open.index(between)] = copy
            if moved is block:
                follows = copy
            copy.add(moved)
            moved = copy
        if moved.parent:
            moved.parent.children.remove(moved)
            moved.parent = None
        self._place(moved, parent)
        inner = Element(element.tag, element.attributes)
        inner.children, block.children = block.children, []
        for child in inner.children:
            if isinstance(child, Element):
                child.parent = inner
        block.add(inner)
        self.formatting.insert(self.formatting.index(follows) + 1, inner)
        self.formatting.remove(element)
        self.open.remove(element)
        self.open.insert(self.open.index(block) + 1, inner)

    # -- what the parser meets
    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head"):
            return
        if tag == "body" or self.open[0].tag == "head" and len(self.open) == 1 and tag not in HEAD_CONTENT:
            self._enter_body()
        if tag == "body":
            return
        attributes = read_attributes(self.get_starttag_text()) if attrs else {}
        if tag in ("li", "dd", "dt"):
            self._end(("li",) if tag == "li" else ("dd", "dt"), SPECIAL - {"address", "div", "p"})
        elif tag in TABLE_ENDS:
            self._end(TABLE_ENDS[tag], frozenset(["table"]))
            while self.open[-1].tag not in TABLE_LEVELS and any(e.tag == "table" for e in self.open):
                self._end_from(len(self.open) - 1)
        elif tag == "option" and self.open[-1].tag == "option":
            self._end_from(len(self.open) - 1)
        if tag in ENDS_PARAGRAPH:
            self._end_paragraph()
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self._end_from(len(self.open) - 1)
        if tag in FORMATTING:
            self._start_formatting(tag, attributes)
            return
        if tag not in SPECIAL or tag in ("img", "br", "embed", "area", "wbr", "input", "button", "select"):
            self._continue_formatting()
        self._start(tag, attributes)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)
        elif self.open[-1].tag == tag and any(e.tag in ("svg", "math") for e in self.open):
            self._end_from(len(self.open) - 1)

    def handle_endtag(self, tag):
        if tag in ("html", "head", "body"):
            return
        if tag in FORMATTING:
            self._end_formatting(tag)
        elif tag == "br" or tag == "p" and not self._end_paragraph():
            self._enter_body()
            self._place(Element(tag))
        elif tag in HEADINGS:
            self._end(HEADINGS)
        elif tag == "li":
            self._end(("li",), SCOPE_ENDS | {"ol", "ul"})
        elif tag in TABLE_LEVELS or tag in ("td", "th", "caption"):
            self._end((tag,), frozenset(["table"]))
        elif tag in SPECIAL:
            self._end((tag,))
        elif tag != "p":
            self._end((tag,), SPECIAL)

    def handle_data(self, data):
        raw = self.open[-1].tag in self.CDATA_CONTENT_ELEMENTS
        if self.open[-1].tag in ("title", "textarea"):
            data = unescape(data)
        if not raw and data.strip():
            if len(self.open) == 1:
                self._enter_body()
            self._continue_formatting()
        self._place([data])

    def handle_comment(self, data):
        self._place(Element("#comment"))

    handle_pi = unknown_decl = handle_comment


def walk(top: Element) -> Iterator[Element | str]:
    """Elements and visible texts under an element, itself included, in the order of the page."""
    todo: list[tuple[Element | list[str], bool]] = [(top, False)]
    while todo:
        node, hidden = todo.pop()
        if isinstance(node, Element):
            yield node
            hidden = hidden or node.tag in HIDDEN
            todo += [(child, hidden) for child in reversed(node.children)]
        elif not hidden:
            yield "".join(node)


def read_page(page: str | None) -> dict[str, list]:
    """``texts``, ``hrefs``, ``images`` (``src, alt, around``) and ``surroundings`` of a page, all as written.

    ``around`` numbers the image's parent in ``surroundings``, which holds the texts of each parent once.
    """
    found: dict[str, list] = {"texts": [], "hrefs": [], "images": [], "surroundings": []}
    if not page:
        return found
    parents: dict[Element, int] = {}
    for node in walk(PageTree(page).root):
        if isinstance(node, str):
            found["texts"].append(node)
        elif node.tag == "a" and "href" in node.attributes:
            found["hrefs"].append(node.attributes["href"])
        elif node.tag == "img":
            around = parents.setdefault(node.parent, len(parents))
            found["images"].append({"src": node.attributes.get("src", ""), "alt": node.attributes.get("alt", ""),
                                    "around": around})
    found["surroundings"] = [[t for t in walk(parent) if isinstance(t, str)] for parent in parents]
    return found
