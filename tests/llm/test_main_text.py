"""Articles of made-up web pages, whose text is known."""

import itertools
import random

from rentlens.llm import main_text
from rentlens.llm.main_text import article, extract_articles, match, outline, parse, read_outline, write_outline


def text_of(page):
    return article(*parse(page), {}, set())


def test_elements_that_name_their_purpose_are_left_out():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies</div>
    <div class="ad">Buy <b>now</b></div><article><header><h1>A &amp; B</h1></header><p>One<br>two &#233;  <i>th</i>ree<p>Four<!-- <p>hidden --><ul><li>x<li>y</ul>
    <div class="advert">Buy</div><form><p>Name <input></form>tail</article><aside>Side</aside>
    <div class="comments"><article class="comment"><p>First!</p></article></div><footer>&copy; us</footer>"""
    assert text_of(page) == "A & B\nOne two é three\nFour\nx\ny\ntail"


def test_odd_pages():
    assert text_of("") == ""
    assert text_of("no markup &lt;b&gt;") == "no markup <b>"
    assert text_of("<p title='a>b'>x</p><p title=\"open>y</p>") == "x\ny"
    assert text_of("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert text_of("<article><p>cut off in a tag <a hre") == "cut off in a tag <a hre"
    assert text_of("<script>never ends <p>x") == ""
    assert text_of('<div class="page with-sidebar"><p>Text of the page</p><div class="sidebar">Side</div></div>') == "Text of the page"


def largest_match(a, b):
    """Simple tree matching by trying all alignments."""
    if a[0] != b[0]:
        return 0
    left, right = a[1], b[1]
    return 1 + max(sum(largest_match(left[i], right[j]) for i, j in zip(rows, columns, strict=True))
                   for n in range(min(len(left), len(right)) + 1)
                   for rows in itertools.combinations(range(len(left)), n) for columns in itertools.combinations(range(len(right)), n))


def test_tree_matching():
    rng = random.Random(1)
    tree = lambda depth: (rng.choice("ab"), tuple(tree(depth - 1) for _ in range(rng.randrange(4))) if depth else ())
    for _ in range(200):
        a, b = tree(2), tree(2)
        size, aligned = match(a, b)
        assert size == largest_match(a, b) == (len(main_text.nodes_of_wrapper(aligned)) if size else 0)
        assert read_outline(write_outline(a)) == a
    merged, _ = outline(parse("<ul><li>a<li>b<li><p>c</ul>")[0])
    assert write_outline(merged) == "<ul<li<#<>p<#<>>>>>"


def test_pages_of_a_host_show_its_template(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) + str(rng.randrange(1000)) for _ in range(n))
    rows, want = [], {}
    for i in range(12):  # nothing here names its purpose
        body = [words(20) for _ in range(rng.randrange(1, 5))]
        menu = "".join(f"<span><a href='/{k}'>{words(1)}</a> | </span>" for k in range(4))
        page = f"<div class=x1>{menu}</div><div class=x2>Welcome to our site, reader</div><div class=x3>" + "".join(f"<p>{b}</p>" for b in body) + "</div><div class=x4>All rights reserved</div>"
        rows.append((i, f"https://User@Shop.example:80/{i}", page, "extra"))
        want[i] = "\n".join(body)
    copy = "<p>Same text</p><p>on every page</p>"
    rows += [(20 + i, f"http://copies.example/{i}", copy, None) for i in range(5)] + [(30, None, "<p>x</p>", None), (31, "http://e.example", None, None), (31, "http://e.example", None, None)]
    want |= {20 + i: "Same text\non every page" for i in range(5)} | {30: "x", 31: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = extract_articles(pages.repartition(4)).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == want
    assert all(r.n_chars == len(r.text) and r.url == dict((x[0], x[1]) for x in rows)[r.page_id] for r in found)
    assert extract_articles(pages.limit(0)).count() == 0
