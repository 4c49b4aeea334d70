"""Main text of web pages, by comparing each page with its nearest neighbours.

Pages of one site share menus, banners and footers.  Sorting pages by host and
URL path puts pages of one section next to each other; the text lines that a
page has in common with a neighbour, in the same order (longest common
subsequence), belong to the site rather than to the article and are deleted.
Markup settles what a comparison cannot see: scripts, forms, adverts or reader
comments that differ from page to page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import read_table

#: Elements that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol
    optgroup option p pre section select summary table tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is never part of an article.
DROPPED = frozenset("""nav footer aside form script style noscript template button select textarea svg
    iframe object canvas menu dialog title head""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first kind ends when one of the second starts, but not across the third.
IMPLIED_ENDS = [
    (frozenset(["p"]), BLOCKS - {"button", "caption", "legend", "option", "optgroup", "title", "td", "th", "tr",
                                 "tbody", "thead", "tfoot"}, frozenset("button td th caption object".split())),
    (frozenset(["li"]), frozenset(["li"]), frozenset("ul ol menu".split())),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd"]), frozenset(["dl"])),
    (frozenset(["td", "th"]), frozenset("td th tr tbody thead tfoot".split()), frozenset(["table"])),
    (frozenset(["tr"]), frozenset("tr tbody thead tfoot".split()), frozenset(["table"])),
    (frozenset(["option"]), frozenset("option optgroup".split()), frozenset(["select"])),
]
#: Words in class, id or role that mark reader comments and teasers of other articles.
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies|respond)(?:$|[\s_-])", re.I)
#: Words in class, id or role that mark the site's own parts; "has-sidebar" only tells of one.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|"
    r"nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")
REACH = 2  # neighbours compared on each side


class _Lines(HTMLParser):
    """Collects text blocks as (text, inside an article, inside dropped markup)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # drop: 0 no, 1 by its name, 2 for sure
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.dropped = self.articles = 0

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append((text, self.articles > 0, self.dropped > 0))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS or tag in DROPPED:
            self.flush()
        for ended, starting, borders in IMPLIED_ENDS:
            if tag in starting:
                for name, _ in reversed(self.open):
                    if name in ended:
                        self.close_element(name)
                        break
                    if name in borders:
                        break
        if tag in VOID:
            return
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        drop = 0
        if tag in DROPPED or (tag == "header" and not self.articles):
            drop = 2
        elif tag not in ("html", "body", "article", "main") and marks:
            drop = 2 if READERS.search(marks) else int(FURNITURE.search(marks) is not None)
        if tag in ("article", "main") and not self.articles:  # what holds the article is no furniture
            self.dropped -= sum(d == 1 for _, d in self.open)
            self.open = [(name, d if d == 2 else 0) for name, d in self.open]
        self.open.append((tag, drop))
        self.dropped += drop > 0
        self.articles += tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.flush()
        self.close_element(tag)

    def close_element(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                for name, drop in self.open[at:]:
                    self.dropped -= drop > 0
                    self.articles -= name in ("article", "main")
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool, bool]]:
    """Text blocks of a page in order, from any markup, however broken."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines


def common_lines(ours: list[str], theirs: list[str]) -> set[int]:
    """Positions in ``ours`` of a longest common subsequence with ``theirs``."""
    places = defaultdict(list)
    for j, line in enumerate(theirs):
        places[line].append(j)
    ends: list[int] = []
    nodes: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(ours):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            node = (i, nodes[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                nodes.append(node)
            else:
                ends[k], nodes[k] = j, node
    found, node = set(), nodes[-1] if nodes else None
    while node:
        found.add(node[0])
        node = node[1]
    return found


def article_text(lines: list[tuple[str, bool, bool]], neighbours: list[list[tuple[str, bool, bool]]]) -> str:
    """What is left of a page without the lines it shares with its neighbours.

    Lines that the page itself marks as its article stay even when shared:
    articles quote each other.  A neighbour with the same article under
    another address proves nothing and is passed over.  What the page shares
    with its least similar neighbour is the site's; a copy is a neighbour that
    also holds three quarters of the rest.  The least similar one is itself a
    copy if it holds both three quarters of the text and its longest line.
    """
    texts = [x[0] for x in lines]
    body = {i for i, x in enumerate(lines) if not x[2]}
    if any(lines[i][1] for i in body):
        body = {i for i in body if lines[i][1]}

    def size(some: set[int]) -> int:
        return sum(len(texts[i]) for i in some)

    held = sorted((common_lines(texts, [x[0] for x in other]) & body for other in neighbours), key=size)
    if not held or not body:
        return "\n\n".join(texts[i] for i in sorted(body))
    longest = max(body, key=lambda i: len(texts[i]))
    if longest in held[0] and 4 * size(held[0]) >= 3 * size(body):
        held = []
    rest = body - held[0] if held else body
    shared = {i for k, same in enumerate(held) if not k or 4 * size(same & rest) < 3 * size(rest)
              for i in same if not lines[i][1]}
    return "\n\n".join(texts[i] for i in sorted(body - shared))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main ``text`` for each row of ``pages``.

    Pages are spread over tasks by ranges of (host, path), so a site with a
    third of all pages fills many tasks.  A page is compared with the two pages
    before and the two after it in its range.  Null html gives an empty
    text; null addresses form a site of their own; repeated rows are
    recognized as one article and keep their text.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:\w+:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:(?:\w+:)?//[^/?#]*)?([^?#]*)", 1)
    placed = pages.select("page_id", "url", "html", host.alias("_host"), path.alias("_path"))
    kinds = dict(pages.dtypes)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near: deque = deque(maxlen=2 * REACH + 1)

        def text_at(k: int) -> tuple:
            page_id, url, site, lines = near[k]
            return page_id, url, article_text(lines, [
                x[3] for j, x in enumerate(near) if 0 < abs(j - k) <= REACH and x[2] == site])

        ahead = 0  # pages read but not yet returned
        for batch in batches:
            done = []
            for page_id, url, html, site, _ in batch.itertuples(index=False, name=None):
                near.append((page_id, url, site, page_lines(html)))
                ahead += 1
                if ahead > REACH:
                    done.append(text_at(len(near) - ahead))
                    ahead -= 1
            yield pd.DataFrame(done, columns=["page_id", "url", "text"])
        last = [text_at(k) for k in range(len(near) - ahead, len(near))]
        yield pd.DataFrame(last, columns=["page_id", "url", "text"])

    ordered = (placed.repartitionByRange("_host", "_path", "page_id")
               .sortWithinPartitions("_host", "_path", "page_id"))
    return ordered.mapInPandas(rows, f"page_id {kinds['page_id']}, url string, text string")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
