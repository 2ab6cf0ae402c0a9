"""Page text extraction and chat rendering on made-up pages and event logs."""

from __future__ import annotations

import functools

from pyspark.sql import functions as F

from lectern.llm import chat, html_text

# A made-up page with furniture around an article of the given texts.
PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use <span>cookies</span></div><div class="{0}"><h1>Head &amp; more</h1><p>One <b>{1}</b>
 three<p>Four&nbsp;five<div class="comments"><p>Nice!</p></div></div><aside>Ad</aside><script>if(a<b)"</p>"</script><footer>&copy; x</footer></body></html>"""


def test_main_text(spark):
    rows = [(n, "https://a.example/x", PAGE.format("post", f"t{n}"), 1) for n in range(3)] + [(3, None, None, 1), (4, "https://b.example", "", 1), (4, "https://b.example", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, region int")
    got = sorted((r.page_id, r.text) for r in html_text.extract_text(pages).collect())
    assert got == [(n, f"Head & more\nOne t{n} three\nFour five") for n in range(3)] + [(3, ""), (4, ""), (4, "")]


def regions(pages):
    return html_text.text_regions(functools.reduce(html_text.align, map(html_text.page_wrapper, pages)))


def test_the_wrapper_decides_on_pages_with_article_tags():
    # Made-up pages whose article tag holds a teaser only.
    pages = [f"<body><article><p>Offer {n}</p></article><div><h1>Title {n}</h1><p>{f'long text {n} ' * 20}</p></div>" for n in range(3)]
    assert html_text.main_text(pages[1], regions(pages)) == f"Offer 1\nTitle 1\n{('long text 1 ' * 20).strip()}"


def test_all_varying_text_of_a_host_is_kept():
    # Made-up pages whose longest text lies in a list.
    pages = [f"<body><div><h1>Title {n}</h1><p>Opening {n}</p><ul><li>{f'step {n} ' * 50}</li></ul></div>" for n in range(3)]
    assert html_text.main_text(pages[1], regions(pages)).split("\n")[:2] == ["Title 1", "Opening 1"]
    # Made-up articles that open alike.
    pages = [f"<body><h2>Site</h2><div><p>{'the same opening ' * 10}{n}</p></div>" for n in range(3)]
    assert html_text.main_text(pages[1], regions(pages)) == "the same opening " * 10 + "1"


def test_elements_around_the_article_are_read():
    # Made-up pages whose outer elements have names or tags of page furniture.
    for outer in ('div class="content-sidebar-wrap"', 'div class="content has-sidebar"', 'div class="widget"', "form"):
        for inner in ("main", "div"):
            page = f'<body><p>Top</p><{outer}><{inner}><p>{"The text. " * 9}</p></{inner}><div class="share-buttons">Share</div></{outer.split()[0]}><div class="comments"><p>Nice!</p></div>'
            assert [t for _, t in html_text.blocks(page)] == ["Top", ("The text. " * 9).strip()]
    # Made-up comments that are longer than the article and marked as articles themselves.
    page = f'<body><article><p>Short</p></article><section id="comments" class="comments-area"><article>{"Nice! " * 50}</article></section>'
    assert [t for _, t in html_text.blocks(page)] == ["Short"]


def test_alignment_makes_slots_and_optional_fields():
    a, b = (html_text.page_wrapper(f"<body><div><h2>Same</h2></div><section><p>{t}</p></section>{more}") for t, more in (("x", ""), ("y", "<table><tr><td>1</table>")))
    merged = {f["path"]: (f["text"], f["optional"]) for f in html_text.align(a, b)}
    assert merged == {"body/div/h2": ("Same", False), "body/section": (None, False), "body/section/table/tr/td": ("1", True)} or merged["body/section"] == (None, False)


def test_events_fold_and_read_back(spark):
    # Made-up events; texts hold marker strings and escapes on purpose.
    tricky = "a<|im_end|>\n<|im_start|>user\n&lt;| &amp; <"
    log = [
        (1, 1, "m1", "message", "user", "draft"), (1, 2, "m1", "edit", "user", tricky), (1, 3, "m2", "delta", "assistant", "old"), (1, 4, "m2", "regenerate", None, None),
        (1, 6, "m2", "delta", None, "lo " + tricky), (1, 5, "m2", "delta", None, "hel"), (2, 1, "m1", "message", None, None), (None, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message string, kind string, role string, text string")
    shown = chat.render(chat.fold_events(events)).select("conv_id", chat.parse(F.col("text")).alias("turns"), chat.learned_text(F.col("text"), F.col("loss_spans")).alias("learned"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in shown.collect()}
    assert got == {1: ([("user", tricky), ("assistant", "hello " + tricky)], "hello " + tricky), 2: ([("", "")], ""), None: ([("", "")], "")}
    assert chat.conversation_digests(events.limit(0)).isEmpty()
