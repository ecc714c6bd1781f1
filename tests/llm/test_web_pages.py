"""Main text of ordinary, sloppy web pages; all pages are made up.  Generated ones are compared with a reader of their parsed tree."""

import random
import re
from html.parser import HTMLParser

from tests.llm.test_judging import STORIES, texts_of


def _article(k, *more):
    return f"<body><nav>Home</nav><article><h1>Day {k}</h1><p>{STORIES[k]}</p>{''.join(more)}</article></body>"


def test_comments_and_adverts_inside_articles_go(spark):
    foreign = [
        '<div class="comments"><p>{}</p></div>', '<section id="comments"><h2>2 replies</h2><p>{}</p></section>', '<div class="ad">{}</div>',
        '<div class="related-posts"><a>{}</a></div>', '<div id="disqus_thread">{}</div>', '<aside>{}</aside>',
    ]
    for html in foreign:
        pages = [_article(k, html.format(f"Reader {k} says {STORIES[-k - 1]}"), f"<p>End {k}</p>") for k in range(len(STORIES))]
        assert texts_of(spark, pages) == [f"Day {k} {STORIES[k]} End {k}" for k in range(len(STORIES))]
    pages = [_article(k).replace("<p>", '<div class="body has-comments"><p>').replace("</p>", "</p></div>") for k in range(len(STORIES))]
    assert texts_of(spark, pages) == [f"Day {k} {STORIES[k]}" for k in range(len(STORIES))]


def test_headings_that_articles_share_stay(spark):
    pages = [
        _article(k, f"<h2>Ingredients</h2><ul><li>{k} eggs</li></ul><h2>Method</h2><p>Stir {k} times.</p><h2>Share</h2><p>Tell your friends</p>")
        for k in range(len(STORIES))
    ]
    assert texts_of(spark, pages) == [f"Day {k} {STORIES[k]} Ingredients {k} eggs Method Stir {k} times." for k in range(len(STORIES))]


def test_sloppy_attributes_are_no_text(spark):
    pages = ['<article><p class="a"">One', "<article><p title=it's>Two", '<article><p title="a > b">Three', '<article><p title = \'"\' class="x>Four</p>', "<article><p a=1 b>Five & 3 < 4"]
    assert texts_of(spark, pages) == ["One", "Two", "Three", "Four", "Five & 3 < 4"]


def test_site_headers_go_from_hosts_with_few_pages(spark):
    site = "<header><a>Brand</a> <span>All the news</span></header>"
    assert texts_of(spark, [f"<body>{site}<div><h1>Title</h1><p>Words of the page.</p></div>"]) == ["Title Words of the page."]
    assert texts_of(spark, ["<body><header class=entry-header><h1>Title</h1></header><p>Words of the page.</p>"]) == ["Title Words of the page."]


class Tree(HTMLParser):
    """Text blocks below the article element, without what stands in foreign elements."""

    def __init__(self, html):
        super().__init__()
        self.around, self.blocks, self.run = [], [], ""
        self.feed(html)
        self.close()

    def _end_block(self):
        if text := re.sub(r"[\x20\x09-\x0D]+", " ", self.run).strip(" "):
            self.blocks.append(text)
        self.run = ""

    def handle_starttag(self, tag, attributes):
        if tag not in ("b", "em"):
            self._end_block()
            self.around.append((tag, dict(attributes).get("class", "")))

    def handle_endtag(self, tag):
        if tag not in ("b", "em"):
            self._end_block()
            self.around.pop()

    def handle_data(self, data):
        names = [name for _, name in self.around]
        if any(tag == "article" for tag, _ in self.around) and not {"comments", "ad", "related"} & {*names} and self.around[-1][0] != "script":
            self.run += data


def _random_page(draw, depth=0):
    """Nested elements with random names and words; some hold foreign text."""
    if depth > 3 or draw.random() < 0.3:
        words = " ".join(draw.choice(["one", "tw<b>o</b>", "&lt;three&gt;", "caf&eacute;", "\n four", "5&nbsp;km", "<em>six</em>"]) + str(draw.randrange(10**6)) for _ in range(draw.randrange(1, 9)))
        return f"<p>{words}</p>"
    name = draw.choice(["", "", "", ' class="text"', " class='comments'", " class=ad", ' class="related"'])
    inner = "".join(_random_page(draw, depth + 1) for _ in range(draw.randrange(1, 5)))
    return draw.choice([f"<div{name}>{inner}</div>", f"<section{name}>{inner}</section>", f"{inner}<script>var a = '<p>no</p>';</script>"])


def test_generated_pages_match_their_parsed_tree(spark):
    draw = random.Random(4)
    pages = [f"<html><body><div>Menu</div><article>{''.join(_random_page(draw) for _ in range(4))}</article><p>Imprint</p></body></html>" for _ in range(60)]
    assert texts_of(spark, pages) == [" ".join(Tree(page).blocks) for page in pages]
