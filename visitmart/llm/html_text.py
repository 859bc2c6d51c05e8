"""Main text of web pages, with containers agreed on per host.

Pages of one host share a template. Every page proposes the container that
holds most of its own clean text; the proposals, as paths of tags and classes,
are counted per host, and each page is then read from the host's winning path.
A page on which the winning path is missing, or holds less than half as much
text as its own proposal, is of another kind and is read from its own proposal.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:"[^"]*"|'[^']*'|[^>"'])*+)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

CONTAINERS = frozenset(
    "body main article section div table tbody tr td ul ol dl aside nav header footer form center".split()
)
"""Elements that can hold an article, or a part of the page to leave out."""
INLINE = frozenset("a abbr b bdi bdo big cite code data em font i ins kbd mark q s samp small span strong sub sup time u var wbr".split())
"""Elements that do not end a block of text."""
SKIPPED_TAGS = frozenset("nav aside footer form head button select dialog menu".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs"
    " sidebar footer cookie cookies consent notice notification alert popup modal comment comments disqus respond"
    " share sharing social related newsletter subscribe login search pagination contentinfo complementary".split()
)
"""Words of class names, ids and roles that mark parts around the article."""
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
"""Those of parts that are often longer than the article."""
ELSEWHERE = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_][a-z0-9_-]+")
"""Class names that tell of parts elsewhere on the page, as ``has-sidebar``."""
HEAD_TAGS = frozenset("html head title meta link base style script noscript template".split())
"""Elements that do not end the head of a page; its end tag may be left out."""
LISTS = frozenset("ul ol dl".split())
"""Containers that are a part of an article and never all of it."""
PROSE = dict.fromkeys("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split(), 1)
CELLS = dict.fromkeys("li dt dd td th caption".split(), 1)
LOOSE = 40
"""Characters from which on text counts as prose: any in paragraphs and
headings, any outside links in lists and tables, and a line of it elsewhere."""
UNBLOCKED = frozenset("br img hr input".split())
"""Elements without text that leave the kind of block as it is."""
NEVER_NAMED = frozenset("html body main article".split())
"""Elements that are no such part, whatever they are called."""


@dataclass
class Container:
    path: str
    tag: str
    parent: int
    skipped: bool
    first: int
    last: int = -1
    chars: int = 0
    children: list[int] = field(default_factory=list)
    names: frozenset[str] = frozenset()
    articles: frozenset[str] | None = None
    prose: int = 0


def name_words(attrs: str) -> set[str]:
    """Words of the class names, id and role among a tag's attributes."""
    return {w for names in NAMES.findall(attrs) for w in re.split(r"[^a-z]+", names.lower())}


def count_chars(nodes: list[Container], pieces: list[tuple[str, int]]) -> None:
    """Set the length of the text in each container that is not skipped."""
    for text, node in pieces:
        if not nodes[node].skipped:
            nodes[node].chars += len(text) if text != " " else 0
    for node in reversed(nodes[1:]):
        if not node.skipped:
            nodes[node.parent].chars += node.chars


def skip_named_parts(nodes: list[Container]) -> None:
    """Skip containers named as a part around the article, with all inside.

    Such a name can also stand on a container of the article itself. So a
    container stays if it holds a ``main`` or ``article`` element that is not
    named as the same part (as single comments are), or most of the page's
    text: over half of it, or nearly all where comments or a page with an
    article elsewhere make long other parts likely.
    """
    for node in reversed(nodes[1:]):
        if node.skipped or not node.chars:
            continue
        if node.tag in ("main", "article"):
            node.articles = frozenset(n.removesuffix("s") for n in node.names) if node.tag == "article" else frozenset()
        if node.articles is not None:
            above = nodes[node.parent]
            above.articles = node.articles if above.articles is None else above.articles & node.articles
    total = nodes[0].chars
    for node in nodes[1:]:
        if nodes[node.parent].skipped:
            node.skipped = True
        elif node.names and not node.skipped and node.tag not in NEVER_NAMED:
            most = 0.5 if nodes[0].articles is None and not node.names <= COMMENT_NAMES else 0.9
            same = node.articles is None or not node.articles.isdisjoint(n.removesuffix("s") for n in node.names)
            node.skipped = same and node.chars <= most * total
    for node in nodes:
        node.chars = 0


def parse(source: str) -> tuple[list[Container], list[tuple[str, int]]]:
    """Containers of a page, and its pieces of text with their container."""
    nodes = [Container("", "", -1, False, 0)]
    pieces: list[tuple[str, int]] = []
    at, here, head = 0, 0, False
    missing, linked, block = LOOSE, False, ""

    def read(text: str) -> None:
        """Add a piece of text, and count its block once it has enough text for prose."""
        nonlocal missing
        pieces.append((text, here))
        if missing > 0 and (not linked or block in PROSE):
            missing -= len(text.replace("&nbsp;", " ").strip(" \t\r\n\f|/>-\u00a0\u00b7\u2022\u00bb"))
            nodes[here].prose += missing <= 0

    def close(node: int, until: int) -> int:
        while node != until:
            nodes[node].last = len(pieces)
            node = nodes[node].parent
        return node

    def enclosing(tag: str) -> int:
        """The innermost open element of this name, or 0."""
        node = here
        while node and nodes[node].tag != tag:
            node = nodes[node].parent
        return node

    for found in MARKUP.finditer(source):
        if found.start() > at:
            head = head and source[at : found.start()].isspace()
            if not head:
                read(source[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "head":
            head = not found["end"]
            continue
        if head and (tag or found["raw"]):
            head = (tag or found["raw"].lower()) in HEAD_TAGS
        if tag == "a":
            linked = not found["end"] and "href" in found["attrs"].lower()
        if tag and tag not in INLINE:
            pieces.append((" ", here))
            if tag not in UNBLOCKED:
                block = "" if found["end"] else tag
                missing = PROSE.get(block) or CELLS.get(block) or LOOSE
        known = tag in CONTAINERS or tag in SKIPPED_TAGS
        if found["end"] and known:
            match = enclosing(tag)
            if match:
                here = close(here, nodes[match].parent)
        elif known and not found["attrs"].endswith("/"):
            words = name_words(found["attrs"])
            inside = nodes[here].path
            header = tag == "header" and not enclosing("article")
            skipped = nodes[here].skipped or header or tag in SKIPPED_TAGS
            classes = CLASS.search(found["attrs"])
            names = sorted(re.sub(r"\d+", "0", classes[1].strip("\"'").lower()).split()) if classes else []
            nodes.append(Container("/".join([inside, ".".join([tag, *names])]), tag, here, skipped, len(pieces)))
            if not words.isdisjoint(SKIPPED_NAMES):
                nodes[-1].names = SKIPPED_NAMES & name_words(ELSEWHERE.sub("", found["attrs"].lower()))
            nodes[here].children.append(len(nodes) - 1)
            here = len(nodes) - 1
    if at < len(source) and not (head and source[at:].isspace()):
        read(source[at:])
    close(here, -1)
    count_chars(nodes, pieces)
    if any(node.names for node in nodes):
        skip_named_parts(nodes)
        count_chars(nodes, pieces)
    for node in reversed(nodes[1:]):
        if not node.skipped:
            nodes[node.parent].prose += node.prose
    return nodes, pieces


def best_container(nodes: list[Container], share: float = 0.7) -> int:
    """The outermost ``article`` or ``main`` element with most of the page's
    clean text. Without one, the innermost container with most of it that
    leaves no paragraph, heading or other prose outside."""
    least = share * nodes[0].chars
    for i, node in enumerate(nodes):
        if node.tag in ("article", "main") and not node.skipped and node.chars > least:
            return i
    here = 0
    while True:
        held = [c for c in nodes[here].children if not nodes[c].skipped and nodes[c].chars > least]
        if not held or nodes[held[0]].tag in LISTS or nodes[held[0]].prose < nodes[here].prose:
            return here
        here = held[0]


def text_at(source: str, path: str | None) -> str:
    """Clean text of all containers at ``path`` if they hold at least half as
    much as the page's best one, and else of that one."""
    nodes, pieces = parse(source)
    best = best_container(nodes)
    chosen = [i for i, n in enumerate(nodes) if n.path == path and not n.skipped and n.chars]
    if 2 * sum(nodes[i].chars for i in chosen) < nodes[best].chars or not chosen:
        chosen = [best]
    parts, done = [], 0
    for node in chosen:
        for text, owner in pieces[max(done, nodes[node].first) : nodes[node].last]:
            if not nodes[owner].skipped:
                parts.append(text)
        parts.append(" ")
        done = max(done, nodes[node].last)
    return " ".join(html.unescape("".join(parts)).split())


@F.arrow_udf(T.StructType([T.StructField("path", T.StringType()), T.StructField("chars", T.LongType())]))
def proposal(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Path and text length of each page's best container."""
    for batch in pages:
        found = []
        for source in batch:
            nodes, _ = parse(source.as_py() or "")
            best = nodes[best_container(nodes)]
            found.append({"path": best.path, "chars": best.chars})
        yield pa.array(found, pa.struct([("path", pa.string()), ("chars", pa.int64())]))


@F.arrow_udf(T.StringType())
def main_text(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([text_at(s.as_py() or "", p.as_py()) for s, p in zip(pages, paths)], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    White space is collapsed, character references are decoded, and blocks are
    joined by one space. A NULL, empty or textless page has an empty text.
    Pages without a readable URL vote together. Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    votes = rows.select("host", proposal("html").alias("best")).where("best.chars > 0")
    counted = votes.groupBy("host", "best.path").agg(F.count("*").alias("pages"), F.sum("best.chars").alias("chars"))
    winners = counted.groupBy("host").agg(F.max(F.struct("pages", "chars", "path")).alias("won"))
    texts = rows.join(winners, "host", "left").select("page_id", "url", main_text("html", "won.path").alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
