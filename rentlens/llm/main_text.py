"""The article of a web page, told from the page's frame by comparing pages of its host.

Pages of one host mostly come from one template.  Its wrapper is the most frequent
outline of the host's pages: the tree of their elements, in which siblings of one kind
stand as one.  Simple tree matching aligns every page with the wrapper.  A text that
stands at the same node of most pages belongs to the template, and so does a node that
holds nothing but links; what varies is content.

Elements that name their own purpose (navigation, forms, adverts, comments, ...) are
left out on every page, so that hosts with few pages work too.  If a page marks its
article, nothing else of it counts.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.shared import store, text_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|template|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

# Elements that begin and end a block of text.
BLOCKS = set("""
address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section select
summary table tbody td tfoot th thead tr ul button caption head
""".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# An element that begins ends an open one of these, up to the element named.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
# Elements that are never part of an article.
FRAME = set("nav footer aside form select button dialog menu search fieldset head".split())
# Words in an element's class, id or role that say the same.
PURPOSES = set("""
ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar
sidebar aside complementary widget related recommended
footer contentinfo copyright masthead
notice notices cookie cookies consent gdpr banner alert popup modal overlay
newsletter subscribe subscription signup login search form
share sharing social
comment comments commentlist disqus respond reply replies discussion
""".split())
COMMENTS = set("comment comments commentlist disqus respond reply replies discussion".split())

MIN_PAGES, MIN_SHARE = 3, 0.8
# Elements nested deeper than this stand beside each other, as in browsers.
MAX_DEPTH = 150


class Element:
    __slots__ = ("tag", "label", "parent", "depth", "children", "words", "holds_article", "size", "frame")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.label, self.parent, self.children = tag, tag, parent, []
        self.depth = parent.depth + 1 if parent else 0
        self.words, self.holds_article, self.size, self.frame = set(), False, 0, tag in FRAME
        if attributes:
            names = []
            for name, value in ATTRIBUTE.findall(attributes):
                value = value.strip("\"'")
                if name.lower() == "hidden":
                    self.frame = True
                else:
                    names += re.sub(r"\d{3,}|[<>]", "", value).split()
                    self.words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
            # Long numbers in names tell pages apart, not kinds of elements.
            self.label = " ".join([tag, *names])

    def above(self) -> Iterator[Element]:
        node = self
        while node:
            yield node
            node = node.parent


class Block:
    """A text without markup, with the number of its characters that are links."""

    __slots__ = ("text", "linked", "parent")
    label = "#"

    def __init__(self, text: str, linked: int, parent: Element):
        self.text, self.linked, self.parent = text, linked, parent


def parse(page: str) -> tuple[Element, list[Block]]:
    """The tree of a page's block elements, and its texts in order."""
    root = node = Element("", None)
    blocks, pieces, linked, in_link = [], [], 0, False

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(entities.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, min(linked, len(text)), node))
                node.children.append(blocks[-1])
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) * in_link

    def close(tags: set[str], within: set[str]) -> None:
        nonlocal node
        for open_element in node.above():
            if open_element.tag in tags:
                node = open_element.parent
                return
            if open_element.tag in within:
                return

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            flush()
            in_link = in_link and not token["end"]
            if token["end"]:
                close({tag}, {"td", "th", "table", "article"} - {tag} if tag in ("p", "li", "div") else set())
                continue
            if tag not in ("button", "option"):
                close({"p"}, {"button", "td", "th", "li", "div"})
            if tag in CLOSES:
                close(*CLOSES[tag])
            if node.depth == MAX_DEPTH:
                node = node.parent
            element = Element(tag, node, token["rest"])
            node.children.append(element)
            if tag in ("article", "main") and not any(e.words & COMMENTS for e in element.above()):
                for outer in element.above():
                    outer.holds_article = True
            if tag not in EMPTY:
                node = element
    add(page[at:])
    flush()
    for block in blocks:
        for element in block.parent.above():
            element.size += len(block.text)
    return root, blocks


def outline(root: Element) -> tuple[tuple, dict[Block, tuple[int, ...]]]:
    """The tree as (label, subtrees), where siblings with one label stand as one, and
    for each text the way to its node: its place among the subtrees at each level."""
    ways = {}

    def merge(label: str, nodes: list, way: tuple[int, ...]) -> tuple:
        if label == "#":
            ways.update((block, way) for block in nodes)
            return (label, ())
        kinds = {}
        for node in nodes:
            for child in node.children:
                kinds.setdefault(child.label, []).append(child)
        return (label, tuple(merge(kind, own, (*way, i)) for i, (kind, own) in enumerate(kinds.items())))

    return merge(root.label, [root], ()), ways


def match(a: tuple, b: tuple) -> tuple[int, list]:
    """Simple tree matching: the size of the largest alignment of two trees that keeps
    levels and order, and which subtrees it aligns: (place in a, place in b, the same below)."""
    if a[0] != b[0]:
        return 0, []
    left, right = a[1], b[1]
    pairs = {(i, j): match(x, y) for i, x in enumerate(left) for j, y in enumerate(right) if x[0] == y[0]}
    size = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left)):
        for j in range(len(right)):
            own = pairs[i, j][0] if (i, j) in pairs else 0
            size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + own)
    aligned, i, j = [], len(left), len(right)
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            aligned.append((i, j, pairs[i, j][1]))
    return size[-1][-1] + 1, aligned


def nodes_of_wrapper(aligned: list, own: tuple[int, ...] = (), other: tuple[int, ...] = ()) -> dict[tuple[int, ...], str]:
    """Ways in a page's outline and the wrapper's nodes that they lead to."""
    found = {own: "/".join(map(str, other))}
    for i, j, below in aligned:
        found |= nodes_of_wrapper(below, (*own, i), (*other, j))
    return found


class Aligner:
    """Aligns pages with wrappers; outlines that return are matched once."""

    def __init__(self):
        self.known = {}

    def nodes(self, root: Element, wrapper: str | None) -> dict[Block, str]:
        """The wrapper's node of each text that has one."""
        tree, ways = outline(root)
        if wrapper is None:
            return {}
        key = hash((tree, wrapper)), len(wrapper)
        if key not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            self.known[key] = nodes_of_wrapper(match(tree, read_outline(wrapper))[1])
        found = self.known[key]
        return {block: found[way] for block, way in ways.items() if way in found}


def write_outline(tree: tuple) -> str:
    return tree[0] + "<" + "".join(map(write_outline, tree[1])) + ">"


def read_outline(text: str) -> tuple:
    stack = [("", [])]
    for label, mark in re.findall("([^<>]*)([<>])", text):
        if mark == "<":
            stack.append((label, []))
        else:
            label, below = stack.pop()
            stack[-1][1].append((label, tuple(below)))
    return stack[0][1][0]


def mark(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) >> 1


def in_frame(element: Element, page_size: int) -> bool:
    """Whether the element says that it is no part of an article.  Names are not taken
    at their word where an element holds an article or most of the page."""
    if element.frame:
        return not (element.tag == "form" and element.holds_article)
    if element.tag == "header":
        return not any(e.tag in ("article", "main") for e in element.above())
    if element.tag in ("html", "body", "main") or element.holds_article:
        return False
    return bool(element.words & COMMENTS) or (bool(element.words & PURPOSES) and element.size * 2 <= page_size)


def article(root: Element, blocks: list[Block], nodes: dict[Block, str], template: set[int]) -> str:
    """The texts of a page that are neither frame nor template, one on each line."""
    levels = {}  # 0 in the frame, 1 on the page, 2 in its main part, 3 in an article

    def level(element: Element) -> int:
        if element not in levels:
            above = level(element.parent) if element.parent else 1
            marked = {"article": 3, "main": 2}.get(element.tag, 2 if "main" in element.words else 1)
            levels[element] = 0 if not above or in_frame(element, root.size) else max(above, marked)
        return levels[element]

    best = max((level(b.parent) for b in blocks), default=0)
    out = []
    for block in blocks if best else ():
        node = nodes.get(block, "")
        of_template = mark(node, block.text) in template
        links = best < 3 and (block.linked == len(block.text) or mark(node) in template)
        if levels[block.parent] == best and not of_template and not links:
            out.append(block.text)
    return "\n".join(out)


def host_of(url: Column) -> Column:
    """The host in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def most_frequent_outlines(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from (host, html)."""
    def count(batches):
        for batch in text_slices(batches, "html"):
            seen = defaultdict(int)
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[host, write_outline(outline(parse(page)[0])[0])] += 1
            yield pa.record_batch([pa.array([h for h, _ in seen], pa.string()), pa.array([o for _, o in seen], pa.string()),
                                   pa.array(list(seen.values()), pa.int64())], ["host", "wrapper", "n"])

    return (pages.where("host is not null").mapInArrow(count, "host string, wrapper string, n long").groupBy("host", "wrapper").agg(F.sum("n").alias("n"))
            .groupBy("host").agg(F.max(F.struct("n", "wrapper")).alias("most")).select("host", "most.wrapper"))


def template_texts(pages: DataFrame) -> DataFrame:
    """(host, template) from (host, html, wrapper): marks of the texts that most pages
    have at one node, and of the nodes that hold links."""
    columns = ["host", "node", "text", "pages", "low", "high", "size", "linked"]

    def count(batches):
        aligner = Aligner()
        for batch in text_slices(batches, "html"):
            seen = defaultdict(lambda: [0, 1 << 63, -1, 0, 0])
            for host, page, wrapper in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                root, blocks = parse(page)
                own = defaultdict(lambda: [0, 0])
                for block, node in aligner.nodes(root, wrapper).items():
                    for key in ((mark(node), None), (mark(node), mark(node, block.text))):
                        own[key][0] += len(block.text)
                        own[key][1] += block.linked
                # Copies of one page tell nothing about the template: a page is known by its longest text.
                known_by = mark(max((b.text for b in blocks), key=len, default=""))
                for (node, text), (size, linked) in own.items():
                    total = seen[host, node, text]
                    total[:] = total[0] + 1, min(total[1], known_by), max(total[2], known_by), total[3] + size, total[4] + linked
            rows = [(*key, *values) for key, values in seen.items()]
            yield pa.record_batch([pa.array(c, pa.string() if i == 0 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))]
                                  if rows else [pa.array([], pa.string() if c == "host" else pa.int64()) for c in columns], columns)

    seen = store(pages.where("wrapper is not null").select("host", "html", "wrapper")
                 .mapInArrow(count, "host string, " + ", ".join(f"{c} long" for c in columns[1:]))
                 .groupBy("host", "node", "text").agg(F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"),
                                                      F.sum("size").alias("size"), F.sum("linked").alias("linked"))
                 .where((F.col("pages") >= MIN_PAGES) & (F.col("low") < F.col("high"))), "node-texts")
    nodes = seen.where("text is null")
    totals = nodes.select("host", "node", F.col("pages").alias("all_pages"))
    constant = seen.where("text is not null").join(totals, ["host", "node"]).where(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    links = nodes.where(F.col("linked") * 2 > F.col("size"))
    return (constant.select("host", F.col("text").alias("mark")).union(links.select("host", "node"))
            .groupBy("host").agg(F.collect_list("mark").alias("template")))


def extract_articles(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """For every row: ``key``, ``url``, ``text`` and its number of characters, ``n_chars``.

    A text has one line for each block, without markup and with single spaces.  It is
    empty for null and empty pages and where all text belongs to the frame.  Pages
    without a host in their ``url``, or on a host with fewer than three different pages,
    are judged by their own elements alone.  Repeated rows stay; other columns are not read.

    Wrappers and templates are joined to the pages by host.  Spark broadcasts them while
    they are small, and otherwise splits the pages of large hosts over several tasks.
    """
    own = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"), host_of(F.col(url)).alias("host"))
    wrappers = store(most_frequent_outlines(own.select("host", "html")), "wrappers")
    templates = template_texts(own.join(wrappers, "host"))
    known = store(wrappers.join(templates, "host"), "templates")

    def extract(batches):
        aligner = Aligner()
        for batch in text_slices(batches, "html"):
            texts = []
            for page, wrapper, template in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                root, blocks = parse(page)
                texts.append(article(root, blocks, aligner.nodes(root, wrapper), set(template or ())))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                  [key, url, "text", "n_chars"])

    key_type = pages.schema[key].dataType.simpleString()
    return (own.join(known, "host", "left").select("id", "url", "html", "wrapper", "template")
            .mapInArrow(extract, f"`{key}` {key_type}, `{url}` string, text string, n_chars long"))
