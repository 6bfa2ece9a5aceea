"""Main text of made-up pages, with known articles."""

from __future__ import annotations

import pytest

from eventpulse.llm import main_text as T


def page(title, body):
    return f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>{body}</body></html>"


MARKED = [
    ("<nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>A &amp; B</h1><p>One\n two<b> three<br>four<p>Five"
     "<script>x('<p>no</p>')</script></article><aside>Side</aside><footer>&copy; me</footer>", "A & B\nOne two three four\nFive"),
    ("<header><h1>Site</h1></header><main><header><h1>Title</h1></header><div class='text'>Loose <i>words</i>"
     "<ul><li>a<li>b</ul>after</div><section id='comments'><p>Nice!</p></section></main>", "Title\nLoose words\na\nb\nafter"),
    ("<div class='top-menu'>Menu</div><div class='no-sidebar'><h2>Head</h2><table><tr><td>1<td>2</table></div>"
     "<div class='cookie-notice'>We use</div><form>Send</form>", "Head\n1\n2"),
    ("<p>open <a href='x'>link</a></p><ul><li><a>more</a></li></ul>", "open link"),
    ("", ""),
    ("no markup &lt; here &am", "no markup < here &am"),
]


@pytest.mark.parametrize("body, text", MARKED)
def test_parts_around_the_article_are_left_out(body, text):
    assert T.content(page("t", body) if body else body) == text


def test_matching_keeps_the_order_and_the_largest_part():
    a = ["", [["div", [["p", []], ["ul", []]]], ["div", [["h1", []]]]]]
    b = ["", [["div", [["h1", []]]], ["p", []]]]
    assert T.matched(a, b)[0] == 3
    both, origin = T.merged(a, b)
    assert len(origin) == T._size(both) == 7


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    def plain(n, body):
        return page(f"Title {n}", f"<div><b>Our site</b></div><div><h2>News {n}</h2><p>{body}</p><p>Second {n}.</p></div>"
                                  "<div><p>Call us</p><h3>Terms apply</h3></div>")

    rows = [(n, f"http://One.example/{n}", plain(n, f"Text {n}")) for n in range(40)]
    rows += [(100 + n, "https://copies.example/", plain(7, "Same")) for n in range(5)]  # copies of one page
    rows += [(200, None, plain(1, "x")), (201, "http://one.example/", None), (202, "http://one.example/", ""), (None, "bad", "<p>y")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    got = {r["page_id"]: r["text"] for r in T.extract(df).collect()}
    assert len(got) == len(rows)
    for n in range(40):
        assert got[n] == f"News {n}\nText {n}\nSecond {n}."
    whole = "Our site\nNews 7\nSame\nSecond 7.\nCall us\nTerms apply"
    assert {got[100 + n] for n in range(5)} == {whole}
    assert got[200].startswith("Our site") and (got[201], got[202], got[None]) == ("", "", "y")
    assert T.extract(df.limit(0)).count() == 0


def test_deep_and_long_pages():
    deep = "<div>" * 5000 + "down" + "</div>" * 5000
    long = "<p>word</p>" * 20000
    assert T.content(deep) == "down"
    assert T.content(long) == "\n".join(["word"] * 20000)
    page = T.Page(deep)
    tree, texts, _ = T.folded(page)
    assert "down" in texts
