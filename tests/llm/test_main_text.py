"""Main text of made-up pages in several layouts."""

import time

import pytest

from tunestar.llm.main_text import extract_main_text, main_text

ONE = "The river that runs by the old mill is slow in summer, and it was on its banks that they had the first fair of the year."
TWO = "In the winter of that year the mill was sold to a man who had come from the coast with his family and two carts."
AD = "This is the best offer of the year for all of you: get the new phone with a plan that has it all and pay for it later."
SAID = "I have been there with my family and it was not as good as it is in this story, but the mill is nice to look at."
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "About us"))
ARTICLE = f"The mill {ONE} Sold. {TWO}"

PAGES = {
    "elements": f"""<!DOCTYPE html><html><head><title>The mill - News</title><style>p{{}}</style></head><body>
        <header><h1>Daily News</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><h2>The mill</h2><p>{ONE}</p><p>Sold.</p><aside><p>{AD}</p></aside><p>{TWO}</p>
        <section class="comments"><article class="comment"><p>{SAID}</p></article></section></article></main>
        <form><label>Mail</label> <input name=a><button>Go</button></form><footer>&copy; {AD}</footer></body></html>""",
    "names": f"""<body class="has-sidebar"><div id="header"><p>Daily News</p></div><div id="mainMenu"><ul>{LINKS}</ul></div>
        <div class="cookie-notice"><p>{AD}</p></div><div class="post"><div class="post-header"><h1>The mill</h1></div>
        <div class="post-content"><p>{ONE}<p>Sold.<p class="ad">{AD}<p>{TWO}</div></div>
        <div class="sidebar"><h3>More</h3><p>{AD}</p></div><div id="comments"><p>{SAID}</p></div><div class="footer">End</div>""",
    "words": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>The mill</h1>{ONE}<br><br>Sold.<br><br>{TWO}</td>
        <td><a href="/a">All news of the day</a><br><a href="/b">All news of the year</a></td></tr></table>""",
    "menu around the article": f"""<div class="menu page-menu"><ul>{LINKS}</ul><article><h1>The mill</h1><p>{ONE}</p><p>Sold.</p>
        <p>{TWO}</p></article></div><p>{AD[:60]}</p>""",
    "broken": f"""<nav>{LINKS}<div class=ad>{AD}</nav><article><h1>The mill<p><b>{ONE}<br><p>Sold.</i></div></span><p>{TWO}</article>
        <footer>{AD}<script>var t="</p>";</footer>""",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_without_the_rest_of_the_page(name):
    assert main_text(PAGES[name]) == ARTICLE


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), (" \n", ""), ("<p></p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>a<b>b</b>c</p><p> d\n\t e&nbsp;f </p>", "abc d e f"), ("<p>x &lt;b&gt; &#233;&eacute; &am 1 < 2</p>", "x <b> éé &am 1 < 2"),
    ("<article><p>Short.</p></article><div>Other</div>", "Short."), (f"<nav>{LINKS}</nav><div>{AD}</div", AD),
    ("<article><p>See</p><p><a href='x'>the report</a></p></article>", "See the report"),
    ("<!-- <p>no</p> --><p title='a > b' class=x>yes</p><!-- open", "yes"), ("<p hidden>no</p><p>yes</p>", "yes"),
])
def test_small_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<div>", "</div>", "<a ", "<p>a", '<a x="', "<!--", "<script>", "&amp", "</x", "<a>b", "<nav>", "x ", "<li><b>"])
def test_time_grows_with_the_length_of_a_page(part):
    begin = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - begin < 10


def test_one_row_for_each_page(spark):
    rows = [(1, "u", PAGES["words"], "t", 5), (1, "u", PAGES["words"], "t", 5), (None, None, None, "t", 5), (2**60 + 1, "v", "<p>é</p>", "t", 5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, n_chars int")
    found = sorted(map(tuple, extract_main_text(pages).collect()), key=repr)
    assert found == sorted([(1, "u", ARTICLE, len(ARTICLE))] * 2 + [(None, None, "", 0), (2**60 + 1, "v", "é", 1)], key=repr)
    assert extract_main_text(pages.where("false")).count() == 0
