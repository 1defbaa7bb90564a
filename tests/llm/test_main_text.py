"""Main text of pages that the test builds."""

import itertools
import time

from pyspark.sql import functions as F

from sightings.llm import main_text

# Invented pages.
NEWS = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a> The Paper</header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">We use cookies, see the policy for more about them.</div><!-- <p>no</p> -->
<article><header><h1>A  &amp; B</h1></header><p>First <b>bold</b>
text with a <a href="z">link</a> in it.<br>Same block.</p><script>var x = "<p>never</p>";</script><p>Short.</p>
<form><label>Your mail</label><button>Send</button></form><p>caf&eacute; &lt;tag&gt; ends it</p>
<section id="comments"><p>I liked this very much, thank you for writing it.</p></section></article>
<aside><p>Other stories that you may want to read today.</p></aside><footer>&copy; The Paper</footer></body></html>"""
PLAIN = (
    "<body><a href=a>Home</a><div><a href=b>News</a></div><p>" + "long sentence of words " * 20 + "</p><p>" + "more words " * 20
)


def test_article_without_the_rest(spark):
    rows = spark.createDataFrame([(1, NEWS), (2, None), (3, ""), (4, PLAIN), (5, "<p"), (6, "<div>" * 3000)], "i int, html string")
    found = {r.i: r.t for r in rows.select("i", main_text.extract(spark, F.col("html")).alias("t")).collect()}
    assert found[1].split("\n") == ["A & B", "First bold text with a link in it. Same block.", "Short.", "café <tag> ends it"]
    assert found[4].split("\n") == [("long sentence of words " * 20).strip(), ("more words " * 20).strip()]
    assert [found[i] for i in (2, 3, 6)] == ["", "", ""]


def unmarked(page):
    return [b.text for b in main_text.blocks(page) if not b.aside]


def test_marked_paragraph_ends_where_browsers_end_it():
    assert unmarked('<article><p>A</p><p class="ad">B</p><p>C</p></article>') == ["A", "C"]
    assert unmarked('<article><p id="related">B<p>C<p class=share>D<h2>E</h2></article>') == ["C", "E"]
    assert unmarked('<article><p class="ad">B<button>x</p>y</button>z</p>C</article>') == ["C"]
    assert unmarked('<ul><li class="ad">B<ul><li>b</ul><li>C</ul><table><tr><td class="ad">B<td>D<tr><td>E</table>') == ["C", "D", "E"]


def test_marks_outweigh_length_and_neighbours():
    long = "long sentence of words " * 12
    page = (
        f"<article><h1>Short title</h1><p><a href=a>Some One</a></p><p>{long}</p><h2>See also</h2><ul><li><a href=b>That</a></ul>"
        f"<p>{long}</p><div class=share><a href=c>Share this</a></div><p>{long}</p><p>The end.</p></article>"
        f"<footer><a href=d>Imprint</a></footer>"
    )
    long = long.strip()
    expected = ["Short title", "Some One", long, "See also", "That", long, long, "The end."]
    assert main_text.main_text(page).split("\n") == expected
    neighbours = [(0, 0.0), (2, 0.0), (2, 1.0), (40, 0.0), (150, 0.5)]
    for own, before, after in itertools.product([(1, 1.0), (4, 0.0), (5, 1.0), (40, 0.0), (150, 0.5)], neighbours, neighbours):
        for aside, article in ((True, False), (True, True), (False, True)):
            row = [*own, aside, article, *before, *after]
            assert main_text.classify(main_text.trained(), row) == (not aside), row


def test_wrappers_of_the_whole_text_are_not_aside():
    comments = '<div id="comments"><article class="comment"><p>I agree.</p></article></div>'
    article = f"<article><h1>A</h1><p>{'word ' * 30}</p><form><label>Mail</label></form></article>"
    expected = ["A", ("word " * 30).strip()]
    for begin, end in (
        ('<form id="aspnetForm">', "</form>"),
        ('<div class="content has-sidebar">', "</div>"),
        ('<main><div class="content has-sidebar">', "</div></main>"),
        ('<form><div class="with-nav">', "</div></form>"),
        ("", ""),
    ):
        for inside in (f"{article}{comments}", article.replace("article", "main")):
            page = f'<body><p>Skip</p>{begin}<nav>Menu</nav>{inside}<div class="sidebar">Other</div>{end}{comments}</body>'
            assert [x for x in unmarked(page) if x != "Skip"] == expected, page
    plain = f"<form><nav>Menu</nav><div class='has-sidebar'><h1>A</h1><p>{'word ' * 30}</p></div><div class=share>Share</div></form>"
    assert unmarked(plain) == expected
    assert unmarked(f"<aside>{article}</aside>") == []


def test_unclosed_tags_take_one_pass():
    # Made up: pages that open a tag or a quote again and again and never close one.
    for piece in ("<a ", '<a b="', "<a b='x\" ", "<!x ", "</", "<a =", "<a = "):
        page = "<p>Before it all</p>" + piece * (1_000_000 // len(piece))
        began = time.perf_counter()
        assert main_text.blocks(page)[0].text == "Before it all"
        assert time.perf_counter() - began < 5


def test_a_stray_quote_hides_nothing():
    assert [b.text for b in main_text.blocks("""<p title=5">One</p><p title='a>b'>Two</p><p it's>Three</p>""")] == ["One", "Two", "Three"]
