"""Extracting the main text of web pages by a minimum cut.

A page is read into blocks of text. Each block has a cost for being called
boilerplate and one for being called content, judged from the elements around
it, its links and its length. Being short only counts against a block of links. Neighbouring blocks, and more so those in the same
element, cost something to be told apart. The cheapest labelling of all blocks
is a minimum cut between content and boilerplate, found by maximum flow.

NULL, empty and text-free pages have the empty text.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import add_columns
from lakeshore.session import prepare
from lakeshore.tables import read_table

UNSEEN = {"script", "style", "template", "noscript", "svg", "iframe", "object", "head", "title", "select", "textarea", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre",
    "section", "summary", "table", "tr", "ul",
}
SPACES = {"br", "td", "th", "option"}
# A new element of these kinds ends an open one of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Neighbours of these belong together by the element around them.
PARTS = {"p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6"}
SURROUNDINGS = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
CONTENT = {"article", "main"}
# An element is boilerplate if one of its names is made of these words, at least one from the first list.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted related replies share sharing sidebar social sponsored subscribe toolbar widget".split()
)
PLACE_WORDS = set(
    "area article articles bar blog block body bottom box button buttons container content desktop entry fixed form global header icons inner item "
    "items left link links list main mobile outer page panel post posts primary right secondary section signup site slot sticky stories story text "
    "title top unit widgets wrap wrapper".split()
)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)(?:$|[\s_-])")
# Names such as "has-sidebar" tell what a page has elsewhere, not what the element is.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S+")
UNENDED_COMMENT = re.compile(r"<!--[^<>]*>?")

# Costs of a label that goes against the surroundings, and of a change of label.
CERTAIN, LIKELY, NEXT, SAME_ELEMENT = 40, 12, 1, 4
# Text that nothing speaks against is worth more than its two neighbours in other elements.
UNMARKED = 2 * NEXT + 1


def names_boilerplate(names: str) -> bool:
    """Whether one of an element's names stands for boilerplate as a whole: "related-posts" does, "related-work" doesn't."""
    for name in names.split():
        words = {w for w in re.split("[_-]+", name) if w and not w.isdigit()}
        if words & BOILERPLATE_WORDS and words <= BOILERPLATE_WORDS | PLACE_WORDS:
            return True
    return False


class PageBlocks(HTMLParser):
    """Reads a page into blocks, (text, text in links, innermost element, element for its neighbours), and elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether its text is unseen, number
        self.blocks: list[tuple[str, int, int, int]] = []
        self.elements: list[tuple[int, str, str, str]] = [(0, "", "", "")]  # parent, tag, names, what the names say
        self.parts: list[str] = []
        self.linked = 0
        self.within = {"a": 0, "p": 0}  # open elements of these kinds

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            holder = next((o for o in reversed(self.open) if o[0] in BLOCKS and o[0] not in PARTS), ("", False, 0))
            self.blocks.append((text, self.linked, self.open[-1][2] if self.open else 0, holder[2]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SPACES:
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            if self.within["p"]:
                self.leave("p")
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self.close_from(len(self.open) - 1)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        unseen = tag in UNSEEN or any(k == "hidden" for k, _ in attrs) or bool(self.open and self.open[-1][1])
        says = ""
        if names and tag not in ("html", "body"):
            own = LAYOUT_NAMES.sub(" ", names)
            says = "boilerplate" if names_boilerplate(own) else "content" if CONTENT_NAMES.search(own) else ""
        self.elements.append((self.open[-1][2] if self.open else 0, tag, names, says))
        self.open.append((tag, unseen, len(self.elements) - 1))
        if tag in self.within:
            self.within[tag] += 1

    def close_from(self, k: int) -> None:
        for tag, _, _ in self.open[k:]:
            if tag in self.within:
                self.within[tag] -= 1
        del self.open[k:]

    def leave(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.close_from(k)
                return
            if tag not in BLOCKS and self.open[k][0] in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in SPACES:
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.within["a"]:
            self.linked += len(data)


def surroundings(elements: list[tuple[int, str, str, str]], lifted: set[int]) -> list[str]:
    """What each element's text counts as by the elements around it; forms and boilerplate names in ``lifted`` say nothing."""
    around = [""]
    for k, (parent, tag, _, says) in enumerate(elements[1:], 1):
        above = around[parent]
        if k in lifted:
            says = ""
        if (tag in SURROUNDINGS and not (tag == "form" and k in lifted)) or says == "boilerplate" or (tag == "header" and above != "content"):
            around.append("boilerplate")
        elif above != "boilerplate" and (tag in CONTENT or says == "content"):
            around.append("content")
        else:
            around.append(above)
    return around


def judged_blocks(reader: PageBlocks) -> list[tuple[str, int, str, int]]:
    """Blocks as (text, text in links, surroundings, element).

    A wrapper may be named after a sidebar or banner and still hold the page's
    article, which is the content element with the most text. The names of what
    holds it are ignored, also where they recur around further articles.
    """
    elements = reader.elements
    around = surroundings(elements, set())
    size, holds = [0] * len(elements), [tag in CONTENT or says == "content" for _, tag, _, says in elements]
    for text, linked, own, _ in reader.blocks:
        size[own] += max(len(text) - linked, 0)
    kept = sum(n for n, a in zip(size, around) if a != "boilerplate")
    own_content = [k for k, held in enumerate(holds) if held]
    for k in range(len(elements) - 1, 0, -1):
        size[elements[k][0]] += size[k]
        holds[elements[k][0]] |= holds[k]
    article = max(own_content, key=size.__getitem__, default=0)
    if around[article] == "boilerplate" and size[article] > kept:
        names, at = set(), article
        while at:
            if elements[at][3] == "boilerplate" or elements[at][1] == "form":
                names.add(elements[at][1:3])
            at = elements[at][0]
        around = surroundings(elements, {k for k, e in enumerate(elements) if holds[k] and e[1:3] in names})
    return [(text, linked, around[own], holder) for text, linked, own, holder in reader.blocks]


def costs(block: tuple[str, int, str, int]) -> tuple[int, int]:
    """What it costs to drop a block, and to keep it."""
    text, linked, around, _ = block
    drop, keep = {"content": (CERTAIN, 0), "boilerplate": (0, CERTAIN)}.get(around, (0, 0))
    words = text.count(" ") + 1
    if not around:
        drop += min(UNMARKED + words // 4, LIKELY)
    if 2 * linked > len(text):
        keep += LIKELY
        if not around:
            keep += max(LIKELY // 2 - words // 4, 0)
    return drop, keep


def content_side(drop: list[int], keep: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the content in a minimum cut; ``edges`` are (node, node, cost).

    Each node sends what it can along shortest paths. What a node reaches when it
    can send no more has no way to the other side, and later flows can't open one, so
    those nodes are never searched again. They are the content.
    """
    flows: list[dict[int, int]] = [{} for _ in drop]
    for a, b, cost in edges:
        flows[a][b] = flows[a].get(b, 0) + cost
        flows[b][a] = flows[b].get(a, 0) + cost
    supply, room = [max(d - b, 0) for d, b in zip(drop, keep)], [max(b - d, 0) for d, b in zip(drop, keep)]
    content = [False] * len(drop)
    for start in range(len(drop)):
        while supply[start] and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                at = queue.popleft()
                if room[at]:
                    end = at
                for to, left in flows[at].items():
                    if left > 0 and to not in came and not content[to]:
                        came[to] = at
                        queue.append(to)
            if end is None:
                for k in came:
                    content[k] = True
                break
            path, at = [], end
            while at != start:
                path.append((came[at], at))
                at = came[at]
            sent = min([supply[start], room[end], *[flows[a][b] for a, b in path]])
            supply[start] -= sent
            room[end] -= sent
            for a, b in path:
                flows[a][b] -= sent
                flows[b][a] += sent
    return content


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by an empty line."""
    reader = PageBlocks()
    reader.feed(html or "")
    if reader.rawdata.startswith("<!--"):  # a comment without an end, which would be read as text
        rest, reader.rawdata = UNENDED_COMMENT.sub("", reader.rawdata), ""
        reader.feed(rest)
    reader.close()
    reader.end_block()
    blocks = judged_blocks(reader)
    # Blocks in a row with the same surroundings and costs on the same side are one node.
    groups: list[list[int]] = []
    drop, keep, edges = [], [], []
    previous = None
    for k, block in enumerate(blocks):
        d, b = costs(block)
        kind = (block[2], block[3], d > b)
        if kind == previous:
            groups[-1].append(k)
            drop[-1] += d
            keep[-1] += b
        else:
            if groups:
                same = block[3] == blocks[k - 1][3]
                edges.append((len(groups) - 1, len(groups), SAME_ELEMENT if same else NEXT))
            groups.append([k])
            drop.append(d)
            keep.append(b)
        previous = kind
    chosen = content_side(drop, keep, edges)
    return "\n\n".join(blocks[k][0] for group, own in zip(groups, chosen) if own for k in group)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page."""
    return add_columns(pages, html, "text string", lambda part: [pa.array([main_text(x) for x in part[html].to_pylist()], pa.string())])


def main_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    prepare(spark)
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
