"""Operators on web pages, over small pages made up for these tests."""

import gzip
import time

import numpy as np
import pyarrow.fs as pafs

from weft.llm import main_text, warc
from weft.llm.files import file_system
from weft.session import run_dir

PAGES = [(1, "http://a.test/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.test/3\r\nX: y", None), (4, "u", ""),
         (5, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"), (None, "u", "<p>é</p>"), (6, "u", "x" * 300_000)]


def test_archives_read_back(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    folder = run_dir(spark, "test_archives")
    index = warc.write_archives(pages, folder, "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), warc.payload_digest(data))
        if got[page_id].record_type == "response":
            assert bytes(got[page_id].payload) == data
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 4: 3}
    only = warc.read_archives(index.where("page_id = 5"), folder).collect()
    assert [r.page_id for r in only] == [5]
    system, path = file_system(folder)
    files = [f for f in system.get_file_info(pafs.FileSelector(path)) if f.path.endswith(".warc.gz")]
    text = b"".join(gzip.decompress(system.open_input_file(f.path).read()) for f in files)
    assert text.count(b"WARC-Record-ID") == len(PAGES)
    small = warc.write_archives(pages, run_dir(spark, "test_archives"), "2026-01-01T00:00:00Z", min_revisit_bytes=1)
    assert small.where("record_type = 'revisit'").count() == 1
    assert warc.write_archives(pages.where("false"), run_dir(spark, "test_archives"), "x").count() == 0


def _page(n: int) -> str:
    body = "".join(f"<p>Paragraph {i} of page {n} has a few words&amp; ends here.\n" for i in range(3 + n % 5))
    return (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a><li>News</ul></nav>"
            f"<div class='ad'>Buy {n} now.</div><article><h1>Title {n}</h1>{body}</article><footer>(c) {n}</footer></body>")


def test_main_text_of_unseen_pages(spark):
    rows = [(i, "u", _page(i)) for i in range(120)] + [(200, "u", None), (201, "u", ""), (None, "u", "<nav>x</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    model = main_text.fit(pages.where("page_id < 80"))
    got = {r.page_id: r.text for r in main_text.extract(pages, model).collect()}
    for n in range(80, 120):
        lines = [f"Title {n}"] + [f"Paragraph {i} of page {n} has a few words& ends here." for i in range(3 + n % 5)]
        assert got[n] == "\n".join(lines)
    assert got[200] == got[201] == got[None] == ""
    assert main_text.extract(pages.where("false"), model).count() == 0


def test_blocks_behind_unusual_markup():
    texts = lambda html: [text for _, text, _ in main_text.page_blocks(html)]
    assert texts("<article><svg/><p>One</p><math><mi/></math><p>Two</p></article>") == ["One", "Two"]
    assert texts("<svg><path/><text>drawn</text></svg><div/>Three") == ["Three"]
    assert texts("<head><title>T</title><body>Four") == ["Four"]


def test_time_does_not_grow_with_nesting():
    start = time.process_time()
    blocks = main_text.page_blocks("<div class=a><b>x" * 20_000)
    main_text.vectors([blocks])
    assert len(blocks) == 20_000 and time.process_time() - start < 10


def test_pages_that_mark_no_article(spark):
    pages = spark.createDataFrame([(1, "u", "<nav>Menu</nav><div><p>Text one.<p>Text two.</div><div class=ad>Buy</div>")],
                                  "page_id long, url string, html string")
    model = main_text.fit(pages)
    assert [r.text for r in main_text.extract(pages, model).collect()] == ["Text one.\nText two."]


def test_gradients_equal_differences():
    pages = [main_text.page_blocks(_page(n)) for n in (1, 4)]
    x, lengths = main_text.vectors(pages).astype(float), np.array([len(p) for p in pages])
    y, model = np.arange(len(x)) % 2.0, main_text.Labeller()
    loss = lambda: -np.mean(np.log(np.where(y > 0, p := model.probabilities(x, lengths), 1 - p)))
    for name, slope in model.gradients(x, lengths, y).items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        model.p[name][at] += 1e-5
        up = loss()
        model.p[name][at] -= 2e-5
        down = loss()
        model.p[name][at] += 1e-5
        assert abs((up - down) / 2e-5 - slope[at]) < 1e-6


def test_head_without_an_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style>"
    for start in ("<body>", "", "</head><body>", "<noscript><link rel=x></noscript>\n<body>"):
        assert [text for _, text, _ in main_text.page_blocks(f"{head}{start}<p>One<p>Two")] == ["One", "Two"]
    assert [text for _, text, _ in main_text.page_blocks(f"{head}One<p>Two")] == ["One", "Two"]
