"""Main text of hand-made pages."""

import pytest

from wayfarer.llm import extraction

TREE = extraction.train()


def words(n: int) -> str:
    return " ".join(["word"] * n)


@pytest.mark.parametrize("lengths", [(300, 20), (300, 9, 27, 13), (4, 300, 20, 6, 25), (5, 27, 26, 15, 60, 8), (9, 8, 11, 7, 7), (40,)])
def test_articles_without_marker_elements_are_whole(lengths):
    article = [words(n) for n in lengths]
    for wrapper in ("body", "div"):
        page = f"<nav><a href=/>Home</a></nav><{wrapper}>" + "".join(f"<p>{x}</p>" for x in article) + f"</{wrapper}>"
        page += "<div><a href=/a>More about words from other pages</a></div><div>Printed today</div><div>Contact</div>"
        assert extraction.main_text(page, TREE).split("\n")[: len(article)] == article
        assert "More about" not in extraction.main_text(page, TREE)


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main class="content"><p>{}</p></main><div class="sidebar">Other</div></div>',
    '<div class="site has-sidebar"><div><p>{}</p></div></div>',
    '<article class="post category-social"><p>{}</p></article>',
    '<div class="page-banner"><article><p>{}</p></article></div>',
    '<form id="search"><main><p>{}</p></main></form>',
    '<div class="entry"><div class="entry-header"><h1>{}</h1></div><div class="entry-tags">Other</div></div>',
])
def test_wrappers_named_after_furniture_keep_their_article(page):
    assert extraction.main_text(page.format(words(30)), TREE) == words(30)


@pytest.mark.parametrize("page", [
    '<section id="comments"><article class="comment-body"><p>{}</p></article></section>',
    '<div class="related-posts"><article><p>{}</p></article></div>',
    '<div class="site-footer-wrap"><p>{}</p></div>',
    '<aside><article><p>{}</p></article></aside>',
])
def test_articles_of_companions_stay_out(page):
    assert extraction.main_text(page.format(words(30)), TREE) == ""


@pytest.mark.parametrize("page", [
    "<html><head><title>Title</title><meta charset=utf-8><style>p {{}}</style><body><p>{}</p></body></html>",
    "<head><title>Title</title><p>{}</p>",
    '<svg class="icon" viewBox="0 0 1 1"/><p>{}</p><svg><text>Drawn</text></svg>',
    "<math/><p>{}</p>",
    "<button><p>{}</p><button>Send</button>",
    "<svg><path d='M0 0'/><title>Icon</title></svg><p>{}</p><script>let x = 1",
])
def test_unseen_elements_without_end_tag_leave_the_page_whole(page):
    assert extraction.main_text(page.format(words(30)), TREE) == words(30)


@pytest.mark.parametrize("teaser", [
    "<div><a href=/x><h3>Other {0}</h3><p>Teaser {1}</p></a></div>",
    "<li><a href=/x><div>Other {0}</div><p>Teaser {1}</p></a>",
    "<div><h3><a href=/x>Other {0}</a></h3><p>Teaser {1}</p></div>",
])
def test_teasers_of_other_pages_stay_out(teaser):
    article = [words(n) for n in (60, 9, 30)]
    teasers = "".join(teaser.format(words(6), words(n)) for n in (9, 14, 20))
    page = "<div>" + "".join(f"<p>{x}</p>" for x in article) + f"</div>{teasers}<div><a href=/more>More stories</a></div>"
    assert extraction.main_text(page, TREE).split("\n") == article


def test_links_end_with_what_holds_them():
    page = "<div><p><a href=/x>One<p>Two</p><li><a href=/x>Three<li>Four</div><div><a href=/x>Five</div><p>Six</p>"
    assert [b.linked for b in extraction.text_blocks(page)] == [1, 0, 1, 0, 1, 0]


def test_neighbours_are_features():
    blocks = extraction.text_blocks("<p><a href=/x>One two</a></p><p>Three</p><article><p>Four <a>five</a></p></article>")
    assert extraction.features(blocks).tolist() == [[2, 1, 0, 0, 1, 0, 0], [1, 0, 2, 1, 2, 0.5, 0], [2, 0.5, 1, 0, 0, 0, 1]]


def test_frames_keep_every_page(spark):
    """Pages made up for the test: null, empty, repeated, very long, and a column named like a result."""
    long = f"<article><p>{words(200_000)}</p></article>"
    rows = [(1, "a", None, "x"), (2, None, "", "x"), (3, "c", "<main>Text &amp; more</main>", "x"),
            (3, "c", "<main>Text &amp; more</main>", "x"), (4, "d", long, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(tuple(r) for r in extraction.extract(pages).fillna("").collect())
    assert got == [(1, "a", "", 0), (2, "", "", 0), (3, "c", "Text & more", 11), (3, "c", "Text & more", 11), (4, "d", words(200_000), 999_999)]
    assert extraction.extract(pages.limit(0)).count() == 0
