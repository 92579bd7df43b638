"""The pages are made up for the tests."""

import random

from pyspark.sql import functions as F

from crashlake.llm import page_text
from crashlake.llm.page_text import align, extract_text, main_text, read_page


def page(i, body=""):
    return (
        f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><header>Site</header><nav><a>menu {i}</a></nav>"
        f"<div class='tagline'>Always the same words</div><div><h1>Title {i}</h1><p>First &amp;  text {i}<br>more <b>bold"
        f"<p>Second&nbsp;text {i}</p>{body}<p>Sign off, your editors</p></div>"
        f"<div id='comments-list'><p>Nice {i}</p></div><script>var p='</p>';</script><footer>&copy; {i}</footer></body>"
    )


def expected(i):
    return f"Title {i}\n\nFirst & text {i} more bold\n\nSecond text {i}"


def test_template_and_named_parts_are_left_out(spark):
    rows = [(i, f"https://a.example/{i}?q=1", page(i)) for i in range(12)]
    rows += [(20, "https://b.example", page(20)), (21, None, page(21)), (22, "https://a.example/x", None)]
    rows += [(23, "HTTPS://A.example:80/", ""), (24, "https://a.example/3", page(3)), (25, "no url", "<p>a<p>b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in extract_text(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == expected(i) for i in range(12))
    alone = lambda i: f"Always the same words\n\n{expected(i)}\n\nSign off, your editors"
    assert got[20].text == alone(20) and got[21].text == alone(21)
    assert got[22].text == got[23].text == "" and got[22].n_chars == 0
    assert got[24].text == expected(3) and got[24].n_chars == len(expected(3))
    assert got[25].text == "a\n\nb"
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_come_before_the_rest_of_a_page():
    html = "<div>chat</div><article class='post ad-free'><header><h1>H</h1></header>One <i>two</i>.<ul><li>x<li>y</ul></article>"
    assert main_text(html.replace(" ad-free", ""), None) == "H\n\nOne two.\n\nx\n\ny"


def test_matching_keeps_the_order_of_nodes(monkeypatch):
    a, b = read_page("<p>a</p><p>b</p><p>c</p>"), read_page("<p>b</p><p>c</p>")
    for pairs in (40_000, 1):
        monkeypatch.setattr(page_text, "MAX_PAIRS", pairs)
        score, equal = align(a, b)
        assert {path[0] for path in equal} <= {0, 1, 2} and score > 0
    monkeypatch.setattr(page_text, "MAX_PAIRS", 40_000)
    assert {path[0] for path in align(a, b)[1]} == {1, 2}


def test_long_lists_are_aligned_like_short_ones(monkeypatch):
    draw = random.Random(3)
    text = lambda: draw.choice("abcdefgh")
    kinds = [
        lambda: f"<p>{text()}</p>", lambda: f"{text()}<br>", lambda: f"<ul><li>{text()}</li><li>{text()}</li></ul>",
        lambda: f"<div>{text()}<p>{text()}</p></div>", lambda: "<ol>" + "".join(f"<li>{text()}</li>" for _ in range(9)) + "</ol>",
    ]
    for _ in range(60):
        a, b = (read_page("".join(draw.choice(kinds)() for _ in range(draw.randint(1, 30)))) for _ in range(2))
        monkeypatch.setattr(page_text, "MAX_PAIRS", 40_000)
        short = align(a, b)
        for pairs in (0, 20):
            monkeypatch.setattr(page_text, "MAX_PAIRS", pairs)
            assert align(a, b) == short


def test_a_template_is_found_on_pages_of_any_length():
    def listing(i, n):
        return f"<div><p>By the editors</p><b>Page {i}</b></div>" + "".join(f"<p>item {i} {k}</p>" for k in range(n))

    for n in (5, 300):
        assert "By the editors" not in main_text(listing(0, n), [listing(i, n) for i in (1, 2, 3)])


def test_copies_of_a_page_do_not_make_it_a_template():
    near = [page(1, f"<p>edit {k}</p>") for k in range(4)]
    assert main_text(page(1), near).startswith("Always the same words\n\nTitle 1")


def test_deep_and_long_pages():
    deep = "<div>" * 5000 + "core" + "</div>" * 5000
    assert main_text(deep, [deep + " "]) == "core"
    long = "".join(f"<p>text {i}</p>" for i in range(20_000))
    assert main_text(long, [long.replace("text 5<", "other<")] * 2).count("\n\n") == 19_999


def test_only_names_of_the_element_itself_leave_it_out():
    text = "<p>Main text</p>"
    for name in ("content no-sidebar", "has-sidebar", "comments-open", "search-results-story", "with-nav", "ad-free"):
        assert main_text(f"<div class='{name}'>{text}</div>", None) == "Main text", name
    for name in ("sidebar", "x site-footer", "comments__list", "ad-300x250", "post-comments", "cookie-banner"):
        assert main_text(f"{text}<div class='{name}'><p>other</p></div>", None) == "Main text", name
    assert main_text(f"<div id='sidebar-left'><main>{text}<span class='ad'>buy</span></main></div>", None) == "Main text"
    assert main_text(f"<header><h1>Site</h1><p>Tagline</p></header>{text}", None) == "Main text"
    comments = "<div class='comments'><article><p>first!</p></article></div>"
    assert main_text(f"<div>{text}</div>{comments}", None) == "Main text"
    assert main_text(f"<article>{text}{comments}</article>", None) == "Main text"
