"""Main text of web pages; all pages are made up for the test."""

from __future__ import annotations

import pytest

from classbins.execution import materialize
from classbins.llm import main_text
from classbins.llm.main_text import extract_main_text


def test_articles_without_template(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy</div>"
        "<article><h1>Head {0} &amp; more</h1><p><b>First\n  {0}<br><p>Second {0}</p><p>All rights reserved</p><div id='comments'><p>me too</p></div></article>"
        "<footer>&copy; x</footer>"
    )
    rows = [(i, f"https://a.example.com/{i}", page.format(i).replace("<p>All", "<h2>All").replace("reserved</p>", "reserved</h2>")) for i in range(6)]
    rows += [(10, None, page.format(10)), (11, "https://b.example.com/", None), (12, "x", ""), (13, "x", "plain &lt;text")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head 3 & more\nFirst 3\nSecond 3"
    assert got[10] == "Head 10 & more\nFirst 10\nSecond 10\nAll rights reserved"
    assert (got[11], got[12], got[13], len(got)) == ("", "", "plain <text", 10)


def _texts(spark, pages):
    rows = [(i, f"https://{host}.example.com/{i}", f"<body><div>{html}</div></body>") for i, (host, html) in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_closing_notice_below_a_long_page(spark):
    sizes = [2, 3, 600, 2, 4, 3]
    pages = ["".join(f"<h3>Head {i} {n}</h3><p>Text {i} {n}</p>" for n in range(size)) + "<h4>All rights reserved</h4>" for i, size in enumerate(sizes)]
    got = _texts(spark, [("a", page) for page in pages])
    assert [text.count("\n") + 1 for text in got] == [2 * size for size in sizes]
    assert "reserved" not in "".join(got)


def test_constant_items_side_by_side_are_template(spark):
    page = "<ul><li>Home</li><li>About</li><li>Contact</li></ul><p>First {0}</p><p>Second {0}</p><p>Write to us</p><p>Call us</p>"
    assert _texts(spark, [("a", page.format(i)) for i in range(6)]) == [f"First {i}\nSecond {i}" for i in range(6)]


def test_common_headings_stay(spark):
    """One page in twenty lacks the heading, which many samples of a host's pages do not show."""
    pages = [(f"h{host}", f"<h2>Site {host}</h2>{'<h3>Summary</h3>' if i else ''}<p>Text {host} {i}</p>") for host in range(30) for i in range(20)]
    assert _texts(spark, pages) == [("Summary\n" if i else "") + f"Text {host} {i}" for host in range(30) for i in range(20)]


@pytest.mark.parametrize("sent", [True, False])
def test_pages_are_shuffled_only_if_the_templates_are_large(spark, monkeypatch, sent):
    plans = []

    def planned(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return materialize(rows)

    monkeypatch.setattr(main_text, "materialize", planned)
    if not sent:
        monkeypatch.setattr(main_text, "SENT_BYTES", 0)
    assert _texts(spark, [("a", f"<p>Text {i}</p><p>All rights reserved</p>") for i in range(6)]) == [f"Text {i}" for i in range(6)]
    if sent:
        assert "Exchange hashpartitioning" not in plans[-1]
