"""Archives and main text of web pages, on pages made up for the tests."""

import gzip
import heapq
import random
import urllib.parse
from pathlib import Path

import numpy as np
import pytest

from chandlery.llm import html_text, warc

PAGES = [(3, "http://www.b.example/x", "same"), (1, "https://a.example/y?q=1", "same"), (2, None, None), (4, "http://a.example/", ""),
         (5, "http://a.example/", "\r\n\r\nWARC/1.1\r\n\r\n é"), (5, "http://a.example/", "other")]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    warc.write_archives(pages, folder)
    rows = warc.merge_index(warc.read_archives(spark, folder)).collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted((r.url_key, r.page_id) for r in rows)
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows if r.page_id < 5) == [
        (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "revisit", 2)]
    for r in rows:
        archive = gzip.decompress(Path(urllib.parse.urlparse(r.archive).path).read_bytes())
        assert archive[r.offset:].startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())
        assert r.payload_bytes in {len((h or "").encode()) for i, _, h in PAGES if i == r.page_id}
    assert {r.url_key for r in rows} == {"example,b)/x", "example,a)/y?q=1", "example,a)/", ")"}


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_sorted_runs(runs):
    r = random.Random(runs)
    data = [sorted((r.randint(0, 9), k) for k in range(r.randint(0, 20))) for _ in range(runs)]
    assert list(warc.merge_runs(data)) == list(heapq.merge(*data))


def page(k: int) -> tuple[str, str]:
    words = [f"word{k}{j}" for j in range(5 + k % 40)]
    title, body = f"Title &amp; {k}", " ".join(words)
    html = (f'<body><nav><a href="/">home</a> <a href="/b">more</a></nav><article><h1>{title}</h1><p>{body}<p>End\n {k}</article>'
            f'<div class="comments"><p>{body} no</p></div><footer>&copy; {k}</footer><script>"</p>"</script></body>')
    return html, f"Title & {k}\n{body}\nEnd {k}"


def test_main_text_of_unseen_pages(spark):
    schema = "html string, text string"
    model = html_text.train(spark.createDataFrame([page(k) for k in range(150)], schema), trees=3, depth=3)
    unseen = [page(k) for k in range(500, 530)]
    rows = html_text.extract_text(spark.createDataFrame(unseen + [(None, "x"), ("", "x")], schema), model).collect()
    assert {(r.html, r.text) for r in rows} == {*unseen, (None, ""), ("", "")}


def test_all_siblings_count_as_alike():
    elements, _ = html_text.parse("<p>a</p>" * 60 + "<div>b</div>" * 2)
    alike = html_text.features(elements)[:, html_text.FEATURES.index("alike")]
    assert alike.tolist() == [0] + [60] * 60 + [2] * 2


def test_nothing_is_kept_inside_a_rejected_element():
    elements, _ = html_text.parse("<div><p>a</p></div><div>b</div>")
    assert html_text.decode(elements, np.array([0, -9, 3, 2])).tolist() == [True, False, False, True]
    assert html_text.decode(elements, np.array([0, -1, 3, 2])).tolist() == [True, True, True, True]


@pytest.mark.parametrize("inside, shown", [
    ('<svg-icon name="x"></svg-icon>', []), ("<svg/>", []), ('<svg class="a>b" />', []), ("<svg><path d='M1'/><text>no</text></svg>", []),
    ("<select-box>in</select-box>", ["in"]), ("<title-bar>in</title-bar>", ["in"]), ("<SELECT ><option>no</select>", []),
])
def test_text_after_embedded_elements_is_kept(inside, shown):
    _, blocks = html_text.parse(f"<article><p>one</p>{inside}<p>two</p></article>")
    assert [text for _, text in blocks] == ["one", *shown, "two"]
