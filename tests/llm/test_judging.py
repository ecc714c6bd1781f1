"""Languages, URLs, page texts, shards and neighbours on small made-up rows."""

import datetime as dt
import zlib

import numpy as np

from sensorflow.llm import html_extraction, language_id, multi_index, sharding, url_filter
from tests.llm.rows import TEXTS, documents


def test_languages_are_learned_and_held_out(spark):
    words = {"en": "the and of that with this from", "de": "der und nicht mit für das über", "fr": "le est dans avec pour une être"}
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.choice(words[lang].split(), 8)), lang, dt.date(2026, 1, 1)) for k in range(150) for lang in [list(words)[k % 3]]]
    odd = [(900, None, "en", None), (901, "", None, None), (902, "12 !?", "de", None), (None, "the and", None, None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, found date")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(got[k].lang_pred == lang and 0.5 < got[k].score <= 1 for k, _, lang, _ in rows)
    assert all(got[k].held_out == (zlib.crc32(str(k).encode()) % 3 == 1) for k, *_ in rows)
    assert [(got[k].lang_pred, got[k].score) for k in (900, 901, 902)] == [("und", 0.0)] * 3
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 1
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_rules_and_templates_judge_urls(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://shop.EXAMPLE.com/en/1?q#f": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/fr/7": ("b.net", "/fr/7", "net/fr/", "block"),
        "http://b.net/en/7": ("b.net", "/en/7", None, "allow"),
        "http://com?x": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(cases)], "page_id long, url string, template string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_a_blocked_host_with_most_examples_blocks_no_other_host(spark):
    urls = [f"http://example.com/en/{k}" for k in range(90)] + [f"http://clean{k % 3}.org/en/{k}" for k in range(9)] + ["http://example.com.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert got == {k: "block" if k < 90 else "allow" for k in range(100)}


def test_templates_spread_labels_to_like_paths(spark):
    # Pages below /shop/ are blocked wherever they are labelled; /news/ pages are allowed.
    rows = [("h", f"/{kind}/{k}", None if k % 5 == 0 else verdict) for kind, verdict in (("shop", "block"), ("news", "allow")) for k in range(100)]
    pages = spark.createDataFrame(rows, "host string, path string, verdict string")
    found = url_filter.path_templates(pages.withColumn("shape", url_filter.path_shape(pages["path"]))).collect()
    assert {tuple(r.shape): r.rejected / r.examples for r in found} == {("shop", "*"): 1.0, ("news", "*"): 0.0}


def test_a_url_without_a_rule_is_blocked_by_its_template(spark):
    # Rare sections and numbered ones share a wildcard on this host, and all its labelled pages are blocked.
    urls = [f"http://b.net/{section}/page" for section in ["es"] * 20 + ["fr"] * 20] + [f"http://b.net/{k}/page" for k in range(3000)] + ["http://c.net/5/page"]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    found = {row["page_id"]: (row["rule"], row["verdict"]) for row in judged.collect()}
    assert found[100] == (None, "block") and found[len(urls) - 1] == (None, "allow") and len(found) == len(urls)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><article>no</article>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li>Menu<li>More</ul></nav><div class="ad">Buy</div>
{0}<aside>Side</aside><form>Mail <input></form><footer>&copy; us</footer>"""
BODY = "<h1>Fish &amp; chips</h1><p>One  <b>bo</b>ld\n word.<p>Two<br>lines &lt;b&gt; {0}</p><div class='comments'><p>First!</p></div>"


def test_main_text_of_pages(spark):
    marked = [PAGE.format(f"<article>{BODY.format(k)}</article>") for k in range(4)]
    plain = [PAGE.format(f"<div id=x><div class=story>{BODY.format(k)}</div></div>") for k in range(4)]
    odd = [None, "", "just text", "a < b", "<p>open <!-- never closed"]
    rows = [(k, f"http://host{k // 4}.org/{k}", html, 1) for k, html in enumerate(marked + plain)] + [(50 + k, None, html, 1) for k, html in enumerate(odd)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, slot int")
    got = {r.page_id: r for r in html_extraction.extract_main_text(pages).collect()}
    for k in range(8):
        assert got[k].text == f"Fish & chips One bold word. Two lines <b> {k % 4}" and got[k].n_chars == len(got[k].text)
    assert [got[50 + k].text for k in range(5)] == ["", "", "just text", "a < b", "open"]
    assert html_extraction.extract_main_text(pages.limit(0)).count() == 0


def texts_of(spark, pages):
    rows = [(k, f"http://host.org/{k}", html) for k, html in enumerate(pages)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


# Stories whose words differ from page to page, made up for the tests.
STORIES = [" ".join(f"{word}{k}" for word in "rain fell on the hills and the river rose over its banks by noon".split()) for k in range(6)]
ABOUT = "<div class=about>We have written about the weather of the valley since the spring of 1970.</div>"


def test_articles_with_ids_and_classes_of_their_own_are_found(spark):
    for start in ('<article id="post-{0}" class="post-{0} post">', '<article id="{1}">', '<div id="{1}">', '<article class="tag-{1}">'):
        pages = [f"<body>{ABOUT}{start.format(k, 'abcdef'[k])}<p>{story}</p>" for k, story in enumerate(STORIES)]
        assert all(story in text for story, text in zip(STORIES, texts_of(spark, pages)))


def test_headline_and_lead_beside_the_body_are_kept(spark):
    pages = [f"<body><div class=post><h1>Day {k}</h1><div class=entry><p>{story * 9}</p></div><div>End {k}</div></div>" for k, story in enumerate(STORIES)]
    assert texts_of(spark, pages) == [f"Day {k} {story * 9} End {k}" for k, story in enumerate(STORIES)]


def test_text_that_the_template_prints_goes(spark):
    for post in ("<article>{}</article>", "<div class=post>{}</div>"):
        parts = [f"<h1>Day {k}</h1><div class=x1>Read our new book.</div><p>{story * 3}</p><p>Written in the valley.</p>" for k, story in enumerate(STORIES)]
        assert texts_of(spark, [f"<body>{ABOUT}{post.format(part)}" for part in parts]) == [f"Day {k} {story * 3}" for k, story in enumerate(STORIES)]
    # A story that was fetched several times is content, however often it stands on the host.
    again = [f"<body><article><p>{story}</p></article>" for story in [STORIES[0]] * 4 + STORIES[1:3]]
    assert texts_of(spark, again) == [STORIES[0]] * 4 + STORIES[1:3]


def test_names_alone_drop_nothing_from_an_article(spark):
    parts = [
        f"<div><header class=entry-header><h1>Day {k}</h1></header></div><div class=article-header>By {k}</div><div class=notice>Road {k} is closed.</div>"
        f"<div class=share>Share this page</div><p>{story}</p>"
        for k, story in enumerate(STORIES)
    ]
    expected = [f"Day {k} By {k} Road {k} is closed. {story}" for k, story in enumerate(STORIES)]
    assert texts_of(spark, [f"<body><header>The Valley</header><article>{part}</article>" for part in parts]) == expected
    plain = [f"<body><header>The Valley</header><div class=post><div class=post-header><h1>Day {k}</h1></div><p>{story}</p></div>" for k, story in enumerate(STORIES)]
    assert texts_of(spark, plain) == [f"Day {k} {story}" for k, story in enumerate(STORIES)]


def test_shards_are_stable_and_gapless(spark):
    docs = documents(spark, TEXTS * 30)
    rows = sharding.assign_shards(docs.repartition(5), 7).collect()
    assert len(rows) == len(TEXTS) * 30 + 1
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 7) for r in rows)
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 8).collect()}
    assert grown == {r.doc_id: r.grown_shard for r in rows}
    sizes = {r.doc_id: (r.size, r.text_crc32) for r in rows}
    assert all(sizes[k] == (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in enumerate(TEXTS))
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def _jump(key, shards):
    shard, ahead = -1, 0
    while ahead < shards:
        shard, key = ahead, (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_its_plain_definition():
    keys = np.random.default_rng(0).integers(0, 2**63, 500)
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [_jump(int(key), shards) for key in keys]


def test_jump_hash_is_even():
    counts = np.bincount(sharding.jump_hash(np.arange(100_000), 10), minlength=10)
    assert counts.min() > 9_500 and counts.max() < 10_500


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    vectors = [(centres[k % 20] + 0.3 * rng.normal(size=16)).tolist() for k in range(1500)] + [[1.0] * 16] * 300
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3, []]
    table = spark.createDataFrame([(k, v, "c") for k, v in enumerate(vectors + odd)] + [(None, [1.0] * 16, "c")], "vec_id long, embedding array<double>, first string")
    rows = multi_index.nearest_vectors(table, 100).collect()
    exact = np.array(vectors)
    norms = np.sqrt((exact**2).sum(axis=1))
    hits = 0
    for query in range(0, 1800, 100):
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        cosine = (exact * exact[query]).sum(axis=1) / (norms * norms[query])
        assert [rank for rank, *_ in own] == [1, 2, 3, 4, 5] and all(abs(cosine[v] - s) < 1e-12 for _, v, s in own)
        cosine[query] = -2
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(1800), -cosine))[:5].tolist()))
    assert hits >= 0.9 * 18 * 5
    assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == 1600] == [1500, 1501, 1502, 1503, 1504]
    few = multi_index.nearest_vectors(table.where("vec_id < 3"), 2).collect()
    assert sorted((r.query_id, r.rank) for r in few) == [(0, 1), (0, 2), (2, 1), (2, 2)]
    assert multi_index.nearest_vectors(table.limit(0), 2).count() == 0
