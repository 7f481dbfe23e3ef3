"""The text of made-up pages, whose templates have menus, notices and comments around it."""

import pytest
from pyspark.sql import functions as F

from mercata.llm.main_text import main_text

WORDS = "amber birch cedar delta ember fjord grove heron inlet juniper".split()


def _page(i: int) -> tuple[str, str]:
    """A made-up page without an article element, and the text that it should give."""
    own = [f"{WORDS[i]} &amp;  notes\n{i}", f"First <b>{WORDS[-i - 1]}</b> part<br>goes on", f"Second part {i * 7}"]
    blocks = "".join(f"<p>{line}" for line in own[1:])
    html = (f"<html><head><title>{own[0]}</title><style>p {{}}</style></head><body><div id=top-menu><a href=/>Home {i}</a></div>"
            f"<div class='cookie-notice'>We use {i} cookies</div><div class=box><a href=/x{i}>More {i}</a> <a href=/y>Others</a></div>"
            f"<div class=text><h1>{own[0]}</h1>{blocks}<p class=end>Made by our editors</div><div class=sidebar>Weather {i}</div>"
            f"<script>document.write('<p>no text {i}</p>')</script><!-- <p>nor this --><section id=comments><p>Nice {i}!</section>"
            f"<form>Your name {i}<input></form><footer>&copy; {i}</footer>")
    return html, f"{WORDS[i]} & notes {i}\nFirst {WORDS[-i - 1]} part goes on\nSecond part {i * 7}"


def test_template_is_left_out(spark):
    pages = [(i, f"http://news.example.com/{i}", *_page(i)) for i in range(10)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, expected string").repartition(4)
    assert main_text(table).where("text <> expected or text is null").collect() == []


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("no markup", "no markup"), ("<p>a<p>b</i></div>&lt;c&gt;", "a\nb<c>"), ("<article>a<nav>b</nav>c</article>d", "a\nc"),
    ("<article><header><h1>a</h1></header><p>b</article>", "a\nb"), ("<div>" * 3000 + "deep" + "</div>" * 3000 + "after", "deep\nafter"),
    ("<script>if (a < b) '</p>'</script>x &copy; y&nbsp; z", "x © y z"), ("<p>" + "long " * 400_000, ("long " * 400_000).strip()),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", "a\nb\nc"), ("<!-- open", ""), ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
])
def test_odd_pages(spark, html, text):
    rows = [(1, None, html), (1, None, html)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumns({n: F.lit("x") for n in ("host", "wrapper", "part", "text")})
    assert [r.text for r in main_text(table).collect()] == [text] * 2
    assert main_text(table.where("false")).count() == 0


def test_copies_are_no_template(spark):
    copied = "<nav>{0}</nav><article><h1>Same</h1><p>All of it the same</article>"
    table = spark.createDataFrame([(i, "http://a.example.com/", copied.format(i)) for i in range(9)], "page_id bigint, url string, html string")
    assert {r.text for r in main_text(table).collect()} == {"Same\nAll of it the same"}
