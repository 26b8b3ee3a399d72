"""Main text of made-up pages: what a site's style tree may and may not remove."""

import random
import time

from rewatch.llm import main_text


def texts(spark, pages):
    rows = [(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_copies_of_a_page_keep_their_text(spark):
    article = "<article><h1>Soup</h1><p>Cook it slowly and stir it well.</p><ul><li>two leeks</li></ul></article>"
    blocks = "".join(f"<div>Part {word} of the story.</div>" for word in ("one", "two", "three"))
    others = [f"<article><p>Story number {i}.</p><ul><li>item {i}</li></ul></article>" for i in range(3)]
    got = texts(spark, [article] * 30 + [blocks] * 30 + others)
    assert got[:30] == ["Soup\nCook it slowly and stir it well.\ntwo leeks"] * 30
    assert got[30:60] == ["Part one of the story.\nPart two of the story.\nPart three of the story."] * 30
    assert got[60:] == [f"Story number {i}.\nitem {i}" for i in range(3)]


def test_what_repeats_on_different_pages_goes(spark):
    page = "<div class='top'>All stories</div><div class='text'>This is what story {0} has to tell, from {0} on.</div>"
    got = texts(spark, [page.format(i) for i in range(8)])
    assert got == [f"This is what story {i} has to tell, from {i} on." for i in range(8)]


def test_class_names_that_only_mention_a_menu(spark):
    pages = [
        '<main class="has-sidebar"><p>One story.</p></main>',
        '<div class="content with-sidebar"><p>One story.</p></div>',
        '<article class="search-result"><p>One story.</p></article>',
        '<div class="search-result"><p>One story.</p></div><div class="site-footer">Imprint</div><ul class="comment-list"><li>Nice!</li></ul>',
    ]
    assert texts(spark, pages) == ["One story."] * 4


def test_menus_without_telling_names_go(spark):
    """Pages put together from known blocks, with no article element and no name that says
    what a part is: only the comparison of pages can tell."""
    words = random.Random(5)
    some = lambda n: " ".join(words.choice(["leek", "pear", "rice", "salt", "thyme", "bean", "corn"]) for _ in range(n))
    stories = [[some(words.randint(5, 30)) for _ in range(words.randint(2, 6))] for _ in range(40)]
    head = "<div id=x1><ul><li><a href=/>Start</a><li><a href=/a>All stories</a></ul></div>"
    foot = "<section class=x3><p>Written by the kitchen &copy; 2020</p></section>"
    body = lambda blocks: "<div class=x2>" + "".join(f"<p>{b}</p>\n" for b in blocks) + "</div>"
    assert texts(spark, [head + body(s) + foot for s in stories]) == ["\n".join(s) for s in stories]


def test_tags_that_are_never_closed():
    start = time.monotonic()
    for tag in ("font", "div", "section class=a"):
        page = main_text.Page(f"<{tag}>word " * 30_000)
        assert len(list(page.judged("site.example"))) == (0 if tag == "font" else 30_000)
        assert page.text(set()).split() == ["word"] * 30_000
    assert time.monotonic() - start < 20


def test_odd_pages(spark):
    assert texts(spark, [None, "", "plain &amp; simple", "<p>", "<nav>Menu</nav>", "</div></p>text<"]) == ["", "", "plain & simple", "", "", "text<"]
    empty = spark.createDataFrame([], "page_id long, url string, html string, text long, host string, path string")
    assert main_text.main_text(empty).collect() == []
