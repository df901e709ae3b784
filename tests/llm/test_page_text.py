import itertools
import random
import re
import time

from lakeshore.llm import page_text


def test_articles_are_kept_and_the_rest_is_dropped():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Caf&eacute; &amp; bar</h1>
    <p>First   <b>para<br>graph<p>Second<script>var t="</p>";</script> one.</p><div class="ad">Buy now</div>
    <ul><li>a<li>b</ul><section id="comments"><p>Nice post!</p></section></article>
    <aside>More</aside><div class="cookie-notice">We use cookies</div><form>Mail <input></form><footer>&copy; 2020"""
    assert page_text.main_text(page) == "Café & bar\n\nFirst para graph\n\nSecond one.\n\na\n\nb"


def test_pages_without_an_article_element():
    long = "This paragraph tells the story in many words. " * 4
    page = f"<div><a href=x>Home</a></div><div><p>{long}</p><p>Short.</p><p>{long}</p></div><div><a href=y>Next page</a></div>"
    assert page_text.main_text(page) == f"{long.strip()}\n\nShort.\n\n{long.strip()}"


def test_names_of_wrappers_do_not_hide_the_article():
    for start in ('<body class="post no-sidebar">', '<div class="has-sidebar">', '<div id="banner-layout">', '<form class="widget"><div role="navigation">'):
        for tag in ("article", "main", 'div class="entry"', 'article class="post tag-newsletter"'):
            page = f"""{start}<nav>Home</nav><{tag}><h1>Title</h1><p>The text of the article.</p><div class="comments"><article>Nice!</article></div>
            </{tag.split()[0]}><div class="sidebar"><article>Teaser</article></div>"""
            assert page_text.main_text(page) == "Title\n\nThe text of the article.", (start, tag)
    two = '<div class="widget"><article>First article</article></div><div class="widget">Search</div><div class="widget"><article>Second</article></div>'
    assert page_text.main_text(two) == "First article\n\nSecond"


def test_short_text_without_links_is_kept():
    long = "This paragraph tells the story in many words. " * 4
    parts = [long.strip(), "A heading", long.strip(), "One item", "Two", long.strip(), "Yes.", "No.", "Why?", "Because.", "I see."]
    body = "<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}</li><li>{}</li></ul><p>{}</p>".format(*parts) + "".join(f"<p>{x}</p>" for x in parts[6:])
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul>"
    assert page_text.main_text(f"{menu}<div>{body}</div>{menu}") == "\n\n".join(parts)
    assert page_text.main_text("<nav>Home</nav><div>Hello world</div><footer>2020</footer>") == "Hello world"


def test_odd_pages():
    for page in (None, "", "  ", "<", "<!-- x", "<script>x", "<p></p>", "<nav>a</nav>", "</p></div>"):
        assert page_text.main_text(page) in ("", "<")
    assert len(page_text.main_text("<article>" + "<p>x y" * 20000)) == 20000 * 5 - 2


def test_cuts_are_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 7)
        drop, keep = [[rng.randint(0, 9) for _ in range(n)] for _ in range(2)]
        edges = [(a, b, rng.randint(0, 6)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(side):
            return sum(k if s else d for s, d, k in zip(side, drop, keep)) + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(page_text.content_side(drop, keep, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_every_page_gives_its_article(spark, tables):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    rows = page_text.main_page_texts(spark, tables).collect()
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    for r in rows:
        article = re.search("<article>(.*)</article>", pages[r["page_id"]], re.S)[1]
        letters = re.sub(r"<[^>]*>|&\w+;|[\s&<>\"']", "", article)
        assert re.sub(r"[\s&<>\"']", "", r["text"]) == letters or "&#" in article


def test_links_count_at_any_depth():
    text = "Words of the article that go on for quite some while here."
    menu = "<div>" + "".join(f"<div><a href={k}>{'<b><i><u><em><span>'}Go to page {k} of the site{'</span></em></u></i></b>'}</a></div>" for k in range(9)) + "</div>"
    assert page_text.main_text(f"{menu}<div><p>{text}</p><p>{text}</p></div>") == f"{text}\n\n{text}"


def test_only_whole_names_mark_boilerplate():
    names = ['class="related-work"', 'class="ad-hoc-analysis"', 'id="banner-history"', 'class="social-history x"']
    body = "".join(f"<div {n}><p>Part {k}</p></div>" for k, n in enumerate(names))
    gone = "".join(f'<div class="{n}">gone</div>' for n in ("related-posts", "ad-slot-2", "cookie_notice", "post-comments", "x sidebar-left", "share"))
    assert page_text.main_text(f"<article>{body}{gone}<p>Let <math><mi>x</mi></math> be</p></article>") == "Part 0\n\nPart 1\n\nPart 2\n\nPart 3\n\nLet x be"


def test_time_grows_with_the_page():
    page = "".join(f"<div><p>Text number {k} without a link</p></div><div><a href=x>Link {k}</a></div>" for k in range(30_000))
    begin = time.process_time()
    assert page_text.main_text(page).count("\n\n") >= 29_999
    assert time.process_time() - begin < 60  # minutes if every path were searched from the start
