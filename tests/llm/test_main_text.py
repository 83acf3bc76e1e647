"""Main text of pages, with and without an article element."""

from __future__ import annotations

import os

from simgraph.llm.main_text import extract_main_text, main_text

LONG = "A sentence that is long enough to be part of a text that somebody reads."


def test_article_without_what_stands_beside_it():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">{LONG}</div>
    <article><h1>Fish &amp; chips</h1><!-- <p>old</p> --><p>So   <b>good</b>ness<br>next</p><p>Ok.<div class="ad">{LONG}</div>
    <form>{LONG}</form><p><a href="x">Linked</a> 3 &lt; 4<section id="comments"><p>{LONG}</p></section><p>End&period;</article>
    <aside>{LONG}</aside><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page) == "Fish & chips So goodness next Ok. Linked 3 < 4 End."


def test_surge_and_dive_without_article_element():
    menu = "".join(f"<div><a href='/{i}'>Menu {i}</a></div>" for i in range(12))
    page = f"<body>{menu}<div><h2>Title</h2><p>{LONG}<p>Short.<p>{LONG}</div>{menu}<div>Imprint</div></body>"
    assert main_text(page) == f"Title {LONG} Short. {LONG}"


def test_text_on_both_sides_of_short_lines():
    menu = "".join(f"<div><a href='/{i}'>Menu {i}</a></div>" for i in range(12))
    items = "".join(f"<li>Item {i}</li>" for i in range(20))
    links = "".join(f"<p><a href='/{i}'>Link {i}</a></p>" for i in range(9))
    for between, kept in (
        ("<div class='ad'>" + "<p>Buy</p>" * 9 + "</div>", ""),
        (f"<ul>{items}</ul>", " ".join(f"Item {i}" for i in range(20)) + " "),
        (links, " ".join(f"Link {i}" for i in range(9)) + " "),
    ):
        for start, end in (("<p>", "</p>"), ("<section><h2>", "</h2></section>"), ("<div>", "</div>")):
            text = f"{start}{LONG}{end}"
            page = f"<body>{menu}<div>{text * 3}{between}{text}</div>{menu}<div>Imprint</div></body>"
            assert main_text(page) == f"{LONG} {LONG} {LONG} {kept}{LONG}"


def test_marked_elements_that_wrap_the_main_text():
    for name in ("site no-sidebar", "with-sidebar", "comments-open", "page_has-sidebar", "social", "widget"):
        assert main_text(f"<body><div class='{name}'><div class='ad'>Buy</div><article><p>{LONG}</article></div>") == LONG
        assert main_text(f"<body><div id='{name}'><div class='ad'>Buy</div><p>{LONG}<p>{LONG}</div><div>Imprint</div>").startswith(f"{LONG} {LONG}")
    comments = f"<div id='comments'><article>{LONG}</article><article>{LONG}</article></div>"
    assert main_text(f"<article><p>Short.</article>{comments}") == "Short."
    assert main_text(f"<div class='widget'><article><p>{LONG}</article>{comments}</div>") == LONG


def test_short_and_marked_paragraphs_stay():
    menu = "".join(f"<div><a href='/{i}'>Menu {i}</a></div>" for i in range(12))
    words = [f"Word {i}." for i in range(30)]
    for page in ("<body>{}</body>", f"<body>{menu}<div>{{}}</div>{menu}<div>Imprint</div></body>"):
        assert main_text(page.format("".join(f"<p>{w}</p>" for w in words))) == " ".join(words)
    marked = f"<h2 class='related-work'>Earlier work</h2><p class='share-price'>{LONG}</p><p class='ad'>{LONG}</p><div class='share-buttons'>Share</div>"
    assert main_text(f"<article><p>{LONG}</p>{marked}</article>") == f"{LONG} Earlier work {LONG}"


def test_articles_outside_the_main_element():
    assert main_text(f"<main><article><p>{LONG}</article></main><article><p>Read on: {LONG}</article>") == LONG
    assert main_text(f"<article><p>{LONG}</article><main></main>") == LONG


def test_broken_markup():
    assert main_text("<article><p>one<p>two &am") == "one two &am"
    assert main_text("<article><p>one</p><script>x = 1; <p>two") == "one"
    assert main_text("plain &eacute;") == "plain é"
    assert [main_text(x) for x in (None, "", "<nav>x</nav>", "<", "<!--")] == ["", "", "", "<", ""]
    assert main_text("<article>" + "<p>word " * 50_000) == " ".join(["word"] * 50_000)


def test_rows(spark, data_dir):
    rows = [(1, "<p>x", "t"), (1, "<p>x", "t"), (None, None, "t")]
    got = extract_main_text(spark.createDataFrame(rows, "id long, html string, text string")).collect()
    assert sorted((r.id or 0, r.text) for r in got) == [(0, ""), (1, "x"), (1, "x")]
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet")).withColumnRenamed("page_id", "id")
    texts = extract_main_text(pages).join(pages, "id").collect()
    assert len(texts) == pages.count() and all(r.text and "©" not in r.text and "<" not in r.text for r in texts)
