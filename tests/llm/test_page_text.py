"""Main text of pages made up for the tests, marked up well, badly and not at all."""

from __future__ import annotations

import pytest

from matchlens.llm import html_text

LONG = "This paragraph tells at some length what happened, so that nobody takes it for an entry of a menu."
PAGES = {
    "article": (
        f"<html><head><title>T</title><style>p{{}}</style><script>x='</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        f"<div class='ad'>Buy!</div><article><header><h1>A&amp;B</h1></header><p>{LONG}<p>So.<div class=comments><p>First!</div>"
        f"<p>2 &lt; 3,<br>a<b>b</b>\n c&nbsp;d<!-- no --></article><aside>See also</aside><footer>&copy; 2020</footer>",
        f"A&B {LONG} So. 2 < 3, ab c d"),
    "no article": (f"<div>Home</div><div>Contact</div><h2>News</h2><p>{LONG}</p><p>The end.</p><div>Imprint</div>",
                   f"News {LONG} The end."),
    "two parts": (f"<p>{LONG}</p><form><p>{LONG}</p></form><p>{LONG}</p>", f"{LONG} {LONG}"),
    "links only around": ("<ul>" + "<li><a href=x>A long entry of a menu that leads somewhere else</a>" * 9 + f"</ul><p>{LONG}", LONG),
    "advert left open": (f"<div><div class='ad-slot'>Buy!</div></div><main class='with-sidebar'>{LONG}</main>", LONG),
    "form around the page": (f"<form><main><p>{LONG}</p><select><option>1</select></main></form>", LONG),
    "short": ("<p>One note", "One note"),
    "cut off": ("<article>a < b <p title='never", "a < b"),
    "script only": ("<script>1", ""), "empty": ("", ""), "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert html_text.main_text(page or "") == text


@pytest.mark.parametrize("part", ["<", "<a ", "<div>", "<!--", "<p class=\"x", "</x ", "&", "<script>"])
def test_long_broken_pages_take_linear_time(part):
    assert len(html_text.main_text(part * 300_000)) <= 300_000 * len(part)


def test_pages_of_a_table(spark):
    rows = [(i, page, "x") for i, (page, _) in enumerate(PAGES.values())]
    table = spark.createDataFrame([*rows, rows[0]], "page_id int, html string, text string")
    got = [tuple(r) for r in html_text.extract(table).orderBy("page_id").collect()]
    assert got == sorted([(i, text) for i, (_, text) in enumerate(PAGES.values())] + [(0, PAGES["article"][1])])
    assert not html_text.extract(table.limit(0)).count()
