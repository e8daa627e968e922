"""URL rules and main texts of pages. All pages and hosts are made up for the test."""

from html.parser import HTMLParser

import pytest

from ledgerlens.llm.html_text import with_main_text
from ledgerlens.llm.url_rules import Rule, judge

RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))
URLS = {
    "https://Example.NET/en/x?q=1": ("example.net", "/en/x", "example.net/en/", "allow"),
    "http://a.example.net/EN/": ("a.example.net", "/EN/", "net/", "block"),
    "http://net": ("net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.com/de/?a#b": ("example.com", "/de/", "example.com/de/", "block"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://w.org/fr/a#b": ("w.org", "/fr/a", "org/fr/", "allow"),
    "http://w.org#/fr/": ("w.org", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_the_longest_fitting_rule_decides(spark):
    pages = spark.createDataFrame([(u, "x") for u in URLS], "url string, rule string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge(pages, RULES).collect()}
    assert got == URLS
    assert judge(pages.limit(0), RULES).collect() == []


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<article><h1>A &amp; B</h1><p>First  part of a long story that <b>goes</b>
on for several words more.</p><p>Second part &#233; of the same story, which ends here.</p></article>
<div class="comments"><div><p>I liked reading this</p></div></div>
<footer>All rights reserved</footer></body></html>"""


def test_main_text_is_the_article(spark):
    rows = [(1, PAGE, ""), (2, None, ""), (3, "", ""), (4, "<nav class='menu'><a href='/'>x</a></nav>", ""), (5, "<p>open <b", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in with_main_text(pages).collect()}
    assert got[1] == (
        "A & B\n\nFirst part of a long story that goes on for several words more.\n\n"
        "Second part é of the same story, which ends here."
    )
    assert (got[2], got[3], got[4]) == ("", "", "")
    assert with_main_text(pages.limit(0)).collect() == []


STORY = [f"Paragraph {k} of a made-up story that goes on for a good many words." for k in range(8)]


@pytest.mark.parametrize("tag", ["noscript", "object", "select", "template", "svg"])
def test_hidden_elements_that_are_not_closed(spark, tag):
    after = "".join(f"<p>{p}</p>" for p in STORY)
    pages = [
        f"<body><article><h1>Title</h1><{tag}>{after}</article><footer>Imprint</footer></body>",
        f"<body><article><h1>Title</h1><div><{tag}>gone</div>{after}<{tag}><div>gone</div></{tag}></article></body>",
    ]
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r["text"] for r in with_main_text(rows).collect()] == ["\n\n".join(["Title", *STORY])] * 2


def test_notices_inside_the_article(spark):
    parts = [f"<p>{p}</p>" for p in STORY]
    parts.insert(3, "<div class='notice'>We use cookies</div>")
    rows = spark.createDataFrame([(f"<body><article>{''.join(parts)}</article></body>",)], "html string")
    assert with_main_text(rows).first()["text"] == "\n\n".join(STORY)


class Article(HTMLParser):
    """The text of a page's article element, blocks told apart by their tags."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.text = 0, []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.inside += tag == "article"
        self.text += ["\0"] if self.inside and tag in {"p", "h1", "h2", "h3", "li", "ul", "div", "blockquote", "article"} else []

    def handle_endtag(self, tag):
        self.handle_starttag("p", [])
        self.inside -= tag == "article"

    def handle_data(self, data):
        self.text += [data] if self.inside else []


def test_pages_of_the_table_give_their_article(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").where("html like '%<article%'")
    rows = with_main_text(pages).collect()
    assert rows
    for r in rows:
        assert "".join(r["text"].split()) == "".join("".join(Article(r["html"]).text).replace("\0", "").split())
