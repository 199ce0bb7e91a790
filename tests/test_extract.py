from weft.functions.html import read_page
from weft.operators import extract


def entries_of(spark, pages):
    """``(text, links, images)`` of each ``(url, html)``, from one job."""
    rows = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "fetch_id long, url string, html string")
    found = extract.page_entries(rows).orderBy("fetch_id").collect()
    return [(r.text, r.outLinks, [i.asDict() for i in r.imageLinks]) for r in found]


def resolve(spark, page_url, hrefs):
    """The link that each href gives on a page, or None."""
    found = entries_of(spark, [(page_url, f'<a href="{href}">x</a>') for href in hrefs])
    return [links[0] if links else None for _, links, _ in found]

PAGE = """<html><head><title>Pets</title><style>p{}</style></head><body><!-- note -->
<script>var t="</p>";</script><p>Cats &amp; do<b>gs</b></p><pre>skip <a href="/raw">me</a></pre>
<div><img src="c.png" alt=" A cat ">Sleeping <i>kitten</i></div>
<div><img src="/d.png">Running dogs</div>
<div><img src="data:image/png;base64,AA"><img alt="none"></div></body></html>"""


def test_worked_page(spark):
    [(text, links, images)] = entries_of(spark, [("https://a.test/d/p", PAGE)])
    assert text == "Pets Cats & do gs Sleeping kitten Running dogs "
    assert links == ["https://a.test/raw"]
    assert images == [
        {"document_url": "a.test", "alt_text": "A cat", "image_url": "https://a.test/d/c.png", "nearby_text": "Sleeping kitten"},
        {"document_url": "a.test", "alt_text": "", "image_url": "https://a.test/d.png", "nearby_text": "Running dogs"},
    ]


LINKS = [
    ("", None), ("#", None), ("mailto:x@a.test", None), ("javascript:f()", None),
    ("#s", "https://a.test/d/p#s"), ("../up", "https://a.test/up"), ("//b.test/x", "https://b.test/x"),
    ("/für", "https://a.test/f%C3%BCr"), ("https://b.test/x/../y", "https://b.test/y"),
    ("/bad%zz", None), ("/tag/two words", "https://a.test/tag/two%20words"),
    ("HTTP://X.TEST/A", "http://X.TEST/A"), ("?q=1", "https://a.test/d/p?q=1"), ("x/./y/../z", "https://a.test/d/x/z"),
    ("https://a.test:port/", None), ("/ok%41", "https://a.test/ok%41"),
]


def test_link_resolution(spark):
    assert resolve(spark, "https://a.test/d/p", [href for href, _ in LINKS]) == [link for _, link in LINKS]


# Examples of RFC 3986, section 5.4, seen from http://a/b/c/d;p?q
REFERENCES = {
    "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s",
    "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", ".": "http://a/b/c/",
    "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x",
}


def test_reference_resolution(spark):
    assert dict(zip(REFERENCES, resolve(spark, "http://a/b/c/d;p?q", REFERENCES))) == REFERENCES


# Pages with misnested tags, and their texts as browsers build the tree.
MISNESTED = [
    ("<code>x<p>y</code>z</p>w", "z w "),
    ("<a href='/x'>one<div>two</a>three</div>", "one two three "),
    ("do<?x?>gs", "do gs "),
    ("do<!x>gs", "do gs "),
    ("<table>out<tr><td>cell</td></tr></table>", "out cell "),
    ("<table><tr><td>cell</td></tr>out</table>", "out cell "),
    ("<table><tr><td><code>a</td><td>b</td></tr></table>", "b "),
    ("a</p>b", "a b "),
    ("<p><b>one<p>two</b>three", "one two three "),
    ("<b><p>one</b>two</p>", "one two "),
    ("<code><b><p>x</code>y</b>z", "y z "),
    ("<title>a &amp; b</title><p>c", "a & b c "),
]


def test_misnested_markup(spark):
    found = entries_of(spark, [("https://a.test/", page) for page, _ in MISNESTED])
    assert [text for text, _, _ in found] == [text for _, text in MISNESTED]


def test_anchor_continues_in_the_next_paragraph(spark):
    [(_, links, _)] = entries_of(spark, [("https://a.test/", "<p><a href='/x'>one<p>two</p>")])
    assert links == ["https://a.test/x"] * 2


def test_references_in_attributes():
    page = "<a href='?a=1&copy=2&copy3&amp;b&lt'>x</a><A HREF=/y/ >y</A><a title=\"href='n'\" href = z>z</a>"
    assert read_page(page)["hrefs"] == ["?a=1&copy=2&copy3&b<", "/y/", "z"]


def test_broken_markup(spark):
    page = ("<HTML><BODY><P>one<p>two <B>bold<p>three</B> &copy 2026<!-- <a href='/hidden'>x</a> -->"
            "<ul><li>a<li>b</ul><A HREF=' /up '>up</A><code>f()</code><noscript>ns</noscript>"
            "<a href='?id=1&amp=2'>q</a></BODY>")
    [(text, links, images)] = entries_of(spark, [("https://a.test/x/", page)])
    assert text == "one two bold three © 2026 a b up q "
    assert links == ["https://a.test/up", "https://a.test/x/?id=1&amp=2"]
    assert images == []


def test_image_parent_text_and_host_port(spark):
    page = '<p>before <img src="/i.png" alt="x"> after</p><pre><img src="/j.png"></pre>'
    [(_, _, images)] = entries_of(spark, [("http://h.test:8080/a", page)])
    assert [(i["document_url"], i["nearby_text"], i["image_url"]) for i in images] == [
        ("h.test:8080", "before after", "http://h.test:8080/i.png"),
        ("h.test:8080", "", "http://h.test:8080/j.png"),
    ]


def test_empty_and_null_html(spark):
    pages = spark.createDataFrame([(1, "https://a.test/", None), (2, "https://a.test/", "")],
                                  "fetch_id long, url string, html string")
    rows = extract.page_entries(pages).orderBy("fetch_id").collect()
    assert [(r.text, r.outLinks, r.imageLinks) for r in rows] == [("", [], []), ("", [], [])]


def test_latest_version_prefers_time_then_id(spark):
    fetches = spark.createDataFrame(
        [("u", 1, "2026-03-01 00:00:00", 200, "a"), ("u", 2, "2026-03-02 00:00:00", 500, None),
         ("v", 3, "2026-03-01 00:00:00", 200, "b"), ("v", 4, "2026-03-01 00:00:00", 404, "c")],
        "url string, fetch_id long, fetched_at string, status int, html string",
    ).selectExpr("url", "fetch_id", "cast(fetched_at as timestamp_ntz) fetched_at", "status", "html")
    got = {r.url: r.fetch_id for r in extract.latest_versions(fetches).collect()}
    assert got == {"u": 2, "v": 4}


def test_entries_round_trip(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from weft.sources import entries as entry_io
    from weft.sources import tables as t

    entries = extract.page_entries(t.fetch_log(spark, sf001).select("fetch_id", "url", "html")).drop("fetch_id")
    entry_io.append_entries(entries, scratch + "/e")
    back = entry_io.read_entries(spark, scratch + "/e")
    assert back.count() == entries.count() > 0
    assert back.exceptAll(entries).count() == 0
    assert back.where(F.col("text").rlike("[^\\x00-\\x7f]")).count() > 0


def test_text_and_links_match_a_regex_reading(spark, sf001):
    """On well-formed raw-text elements, visible text equals splitting on tags outside script,
    style, comments, pre, code and noscript; anchors equal a regex scan outside comments and
    raw-text elements."""
    import html as html_lib
    import re

    import duckdb
    from pyspark.sql import functions as F

    from weft.functions.html import attribute_text
    from weft.functions.urls import resolve_links, url_parts

    skip = re.compile(r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|"
                      r"<pre\b.*?</pre\s*>|<code\b.*?</code\s*>|<noscript\b.*?</noscript\s*>|<[^>]*>")
    drop = re.compile(r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<noscript\b.*?</noscript\s*>")
    anchor = re.compile(r"""(?is)<a\s[^>]*?\bhref\s*=\s*("([^"]*)"|'([^']*)'|([^\s>]+))""")
    rows = duckdb.connect().execute(
        f"select url, html from '{sf001}/fetch_log.parquet' where html is not null").fetchall()
    assert rows
    wanted, got = [], []
    for (url, page), (text, links, _) in zip(rows, entries_of(spark, rows)):
        pieces = (html_lib.unescape(p).strip() for p in skip.split(page))
        assert text == "".join(p + " " for p in pieces if p), url
        want = []
        for m in anchor.finditer(drop.sub(" ", page)):
            value = next(g for g in m.groups()[1:] if g is not None)
            value = attribute_text(value).strip()
            if value not in ("", "#"):
                want.append((url, value))
        wanted.append(want)
        got.append(links)
    hrefs = spark.createDataFrame([(i, n, u, h) for i, want in enumerate(wanted) for n, (u, h) in enumerate(want)],
                                  "page int, n int, url string, href string")
    resolved = hrefs.select("page", "n", "href", url_parts(F.col("url")).alias("base")).select(
        "page", "n", resolve_links(F.array("href"), F.col("base"))[0].alias("link")).where("link is not null")
    by_page = [[] for _ in got]
    for r in resolved.orderBy("page", "n").collect():
        by_page[r.page].append(r.link)
    assert got == by_page


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

_href = st.lists(st.sampled_from(["a", "b", "ü", " ", "%41", "%zz", ".", "..", "/", "//", "?", "#", "&", "=",
                                  "x.test", "https:", "HTTP://Y.TEST", ":", "~"]), max_size=10).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_href, min_size=60, max_size=100))
def test_resolved_links_are_fixed_points(spark, hrefs):
    links = [link for link in resolve(spark, "https://a.test/d/p?q=1#f", hrefs) if link]
    assert all(link.startswith(("http:", "https:")) for link in links)
    as_written = [link.replace("&", "&amp;") for link in links]
    assert resolve(spark, "https://a.test/d/p?q=1#f", as_written) == links
    assert resolve(spark, "http://other.test/x/y", as_written) == links
