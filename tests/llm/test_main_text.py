"""Main text of made-up pages, and of stored pages against their marked article."""

import html
import re
import time

from pyspark.sql import functions as F

from hitlog.llm.main_text import PageWeights, extract_pages, main_text
from hitlog.sources.tables import read_table

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="</p><article>";</script></head>
<body class="home"><header><a href="/">Home of all</a></header><nav><ul><li><a href="/x">Menu entry</a></li></ul></nav>
<div class="cookie-notice">We use cookies for many things here.</div>
<article class="post"><header><h1>Title &amp;amp; more</h1></header><p>First <b>bo</b>ld  paragraph<br>goes&nbsp;on, 1 < 2.
<div class="ad">Buy this now, it is very good.</div><p>Second &eacute; <a href="a>b">link</a>.</p><ul><li>Point</ul>
<form>Your mail <input> <button>Go</button></form><p>End.</p></article>
<section id="comments"><p>Nice text, I liked to read it a lot, thank you so much!</p></section>
<aside>Other things to read on this site</aside><footer>&copy; Site</footer>"""
TEXT = "Title &amp; more\nFirst bold paragraph goes on, 1 < 2.\nSecond é link.\nPoint\nEnd."


def test_article_without_furniture():
    assert main_text(PAGE, PageWeights()) == TEXT
    plain = PAGE.replace("<article", "<div").replace("</article", "</div")
    assert main_text(plain, PageWeights()) == TEXT


def test_parts_named_with_both_kinds_of_words():
    """A made-up page whose names mix words for the article and for what surrounds it."""
    page = (
        '<body class="single-post has-sidebar"><div class="main-nav"><p>Menu of the site</p></div>'
        '<div id="main-content" class="has-sidebar"><p>All of the text.</p><div class="post-footer">Share it</div></div>'
        '<div class="post-comments"><p>A long comment of a reader about the text</p></div></body>'
    )
    assert main_text(page, PageWeights()) == "All of the text."


def test_article_outweighs_names_of_the_layout():
    """Made-up pages whose article lies in parts named after what is beside it."""
    text, menu = "<p>All of the text.</p>", "<nav>Menu of the site</nav>"
    comments = '<div class="comments-area"><article class="comment-body"><p>A long comment of a reader about it</p></article></div>'
    for page in (
        f'<main class="has-sidebar">{text}</main>',
        f'<main class="sidebar-right">{text}</main>',
        f'<div class="page with-nav">{menu}<article>{text}</article></div>',
        f'<div class="page with-nav">{menu}{text}</div>',
        f'<div class="layout-sidebar">{menu}<div><article>{text}</article></div></div>',
        f'<main><div class="layout-sidebar"><article>{text}</article></div></main>',
    ):
        assert main_text(f"<body>{page}{comments}</body>", PageWeights()) == "All of the text.", page
    assert main_text(f'<body><div class="sidebar"><article>{text}</article></div></body>', PageWeights()) == ""


def test_adverts_and_form_controls_inside_the_article():
    """Made-up blocks that are no text, also without end tags, leave the text around them whole."""
    for block in (
        '<p class="advert">Buy this now</p>',
        '<p class="advert">Buy this now',
        '<figure class="ad"><p>Buy</p><figcaption>now</figcaption></figure>',
        '<ul><li class="sponsored">Buy this</ul>',
        "<fieldset><legend>Your</legend> choice</fieldset>",
        "<label>Mail <input></label>",
    ):
        page = f"<body><article><p>First of all.</p>{block}<p>Then the <button>Copy</button>end.</p></article></body>"
        assert main_text(page, PageWeights()) == "First of all.\nThen the end.", block


def test_article_outweighs_a_form_around_the_page():
    for page in (
        "<form id=all><nav>Menu</nav><main><p>All of the text.</p></main><footer>Site</footer></form>",
        "<form><div><article><p>All of the text.</p></article></div></form>",
        '<nav>Menu</nav><article class="search-result"><p>All of the text.</p></article>',
    ):
        assert main_text(f"<body>{page}</body>", PageWeights()) == "All of the text.", page


def test_time_grows_with_the_length_of_broken_pages():
    """Made-up pages of 1 MB that never close what they open."""
    for piece in ("<div ", "<div>", '<a b="', "<a b='<a c=\"", "<!x ", "<script ", "</ul ", "<p class=ad>"):
        begun = time.process_time()
        main_text("<p>Text.</p>" + piece * (100_000 // len(piece)), PageWeights())
        small = time.process_time() - begun
        main_text("<p>Text.</p>" + piece * (1_000_000 // len(piece)), PageWeights())
        assert time.process_time() - begun - small < 25 * small + 1, piece
    page = "<div>" * 50_000 + "</ul>" * 50_000
    begun = time.process_time()
    main_text(page, PageWeights())
    assert time.process_time() - begun < 10


def test_stored_pages_equal_their_article(spark, tables_dir):
    pages = read_table(spark, f"{tables_dir}/sf0.01", "pages").where("html is not null")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    for row in pages.collect():
        inner = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"<br>", " ", re.sub(r"</?b>", "", inner)))
        lines = [" ".join(html.unescape(b).split()) for b in blocks]
        assert got[row.page_id] == "\n".join(x for x in lines if x)


def test_weights_are_learned_from_marked_pages(spark):
    """A made-up site keeps its slogans in a part whose name says nothing."""
    marked = "<div class=zz>Slogan of the site</div><article><p>Text of page {}.</p></article><div class=zz>Slogan again</div>"
    rows = [(i, "u", marked.format(i)) for i in range(40)] + [(99, "u", "<div class=zz>Slogan of the site</div><p>Bare text.</p>")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Text of page 3." and got[99] == "Bare text."


def test_line_breaks_between_tags_are_no_words(spark):
    """A made-up site whose marked pages have line breaks and blanks between all tags."""
    marked = "<body>\n<nav>Menu</nav>\n&nbsp;\n<div class=zz>Slogan of the site</div>\n<article>\n<p>Text of page {}.</p>\n</article>\n<div class=zz>Slogan again</div>\n</body>"
    bare = "<body>\n<nav>Menu</nav>\n<div class=zz>Slogan of the site</div>\n<p>Bare text.</p>\n</body>"
    rows = [(i, "u", marked.format(i)) for i in range(40)] + [(99, "u", bare)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Text of page 3." and got[99] == "Bare text."


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (2, "u", ""), (None, "u", "<nav>menu</nav>"), (4, "u", "<p>" + "word " * 200_000), (5, "u", "<<<a <b"), (6, "u", "<div " * 3000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = [(r.page_id, r.text) for r in extract_pages(df).collect()]
    assert len(got) == 7 and [t for i, t in got if i in (1, 2, None)] == [""] * 4
    assert len(dict(got)[4]) == 999_999
    assert extract_pages(df.where("false")).count() == 0
