"""Main text of web pages, by a style tree for each site.

The element trees of a host's pages are merged by style: an element's style is
the path of tags and classes that leads to it. A branch whose content differs
from page to page carries the articles; one that repeats a few contents is
furniture. This content importance is the entropy of the branch's contents over
the host's pages, drawn towards that over all hosts while a host has few pages.
The presentation counts as well, but less: tags and names such as ``article`` or
``widget`` say what a branch is, unless its contents clearly repeat or vary.
Branches of low importance are removed. Elements that HTML itself sets apart from
the text, such as ``nav`` and ``footer``, and those named as comments, sidebars,
adverts and the like go whatever they hold: comments differ on every page.
"""

from __future__ import annotations

import re
import zlib
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenpulse.llm.joins import broadcast_if_few
from tokenpulse.llm.url_rules import url_host
from tokenpulse.session import checkpoint_root

# Elements whose content is never shown as text.
HIDDEN_TAGS = {"script", "style", "noscript", "template", "head", "title"}
# Elements that may stand in a head; any other one ends it.
HEAD_TAGS = {"base", "link", "meta", "script", "style", "noscript", "template", "head", "title"}
# Elements that stand around the main text.
FURNITURE_TAGS = set("nav header footer aside form iframe object svg canvas button select textarea dialog menu".split()) | HIDDEN_TAGS
# Those of them that may also hold the text: a form around the page, an article's header.
MIXED_TAGS = {"form", "header"}
# Words in classes, ids and roles of elements that are never main text.
OUTSIDE_NAMES = set("ad ads advert advertisement comment comments consent cookie cookies disqus footer menu nav navbar navigation notice sidebar "
                    "sponsor sponsored".split())
# Those of elements that mostly stand around it; their contents can outvote the name.
FURNITURE_NAMES = OUTSIDE_NAMES | set("banner breadcrumb breadcrumbs header login newsletter popup promo related share sharing signup social "
                                      "subscribe toolbar widget".split())
# Names that tell a layout and not what an element is, such as "has-sidebar".
LAYOUT_NAME = re.compile(r"\b(no|has|with|without)[-_][a-z_-]+")
ARTICLE_TAGS = {"article", "main"}
BLOCK_TAGS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
                 "ol p pre section summary table tbody td tfoot th thead tr ul".split()) | FURNITURE_TAGS
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of these ends an open element of the same kind.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

# Branches below this importance are removed.
LEAST_IMPORTANCE = 0.5
# Weight of what the presentation says, against a weight of 1 for the contents.
PRESENTATION = 0.8
# A host's own statistics weigh as much as those of all hosts at this number of pages,
# and those of all hosts as much as no evidence either way.
TRUSTED_PAGES = 10
BROADCAST_HOSTS = 50_000


class _Page(HTMLParser):
    """Text blocks of a page as ``(style, role, text)``, without those in furniture tags.

    ``role`` is what the presentation says: 1 inside an article, 0 inside
    what is named like furniture and outside the article of a page that marks one, else None. An article counts even inside
    an element that is named like furniture, as themes name their wrappers so,
    unless the page has another article in fewer such elements: that one is a
    comment or a teaser. What is named as lying outside the text is left out,
    but where a page marks no article and all its text is inside such
    elements, they are wrappers and count as ordinary furniture.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, style, role and the number of furniture elements around.
        # The role is -1 in furniture tags, and -2 in elements named as outside the text.
        self.open: list[tuple[str, str, int | None, int]] = [("", "", None, 0)]
        found: list[tuple[str, int | None, int, str]] = []
        self.found = found
        self.parts: list[str] = []
        self.feed(html or "")
        self.close()
        self._end_block()
        least = min((depth for _, role, depth, _ in found if role == 1), default=None)
        self.blocks: list[tuple[str, int | None, str]] = []
        wrapped = all(role in (-1, -2) for _, role, _, _ in found)
        for path, role, depth, text in found:
            if role is None and least == 0 or role == -2 and wrapped:
                role = 0
            if role not in (-1, -2) and not (role == 1 and depth > least):
                self.blocks.append((f"{path}:{'' if role is None else role}", role, text))

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((*self.open[-1][1:], text))
        self.parts = []

    def _end_head(self) -> None:
        self._end_block()
        del self.open[[tag for tag, *_ in self.open].index("head"):]

    def handle_starttag(self, tag, attrs):
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS or tag == "body" and any(t == "head" for t, *_ in self.open):
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in BLOCK_TAGS:
            return
        self._end_block()
        if tag in SELF_ENDING and self.open[-1][0] == tag:
            self.open.pop()
        if tag in VOID_TAGS:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        _, path, role, depth = self.open[-1]
        # Names of the whole page tell its layout, such as "no-sidebar".
        words = set() if tag in ("html", "body") else set(re.split(r"[^a-z]+", LAYOUT_NAME.sub("", names)))
        named = not words.isdisjoint(FURNITURE_NAMES)
        if role == -1 or tag in FURNITURE_TAGS - MIXED_TAGS:
            role = -1
        elif tag in ARTICLE_TAGS and role != 1:
            role, depth = 1, depth + named
        elif tag in MIXED_TAGS or named:
            role, depth = -2 if role == -2 or not words.isdisjoint(OUTSIDE_NAMES) else 0, depth + 1
        style = tag + "." + re.sub(r"[\d\s]+", " ", names).strip() if names else tag
        self.open.append((tag, f"{path}/{style}", role, depth))

    def handle_endtag(self, tag):
        if tag not in BLOCK_TAGS or tag in VOID_TAGS:
            return
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not any(tag in HIDDEN_TAGS for tag, *_ in self.open):
            self.parts.append(data)


def _digest(texts: list[str]) -> int:
    return zlib.crc32("\n".join(texts).encode("utf-8", "replace"))


def _branch_rows(batches):
    """(host, html) to (host, style, role, content, story): one row per page and branch.

    ``story`` tells pages apart by their articles, or where none is marked, by all but furniture.
    """
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            contents: dict[tuple[str, int | None], list[str]] = {}
            blocks = _Page(html).blocks
            for style, role, text in blocks:
                contents.setdefault((style, role), []).append(text)
            story = _digest([text for _, role, text in blocks if role == 1] or [text for _, role, text in blocks if role is None]
                            or [text for _, _, text in blocks])
            rows += [(host, style, role, _digest(texts), story)
                     for (style, role), texts in contents.items()]
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                         ["host", "style", "role", "content", "story"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``(host, styles)``: the branches that hold furniture on a host.

    ``pages`` has ``host`` and ``html``. Contents are counted per host, style
    and content first, so a host of any size is only a few rows when its
    entropy is summed. Copies of a page count once, so that an article that was
    fetched often does not look like furniture.
    """
    counts = pages.select("host", "html").mapInArrow(_branch_rows, "host string, style string, role int, content long, story long") \
        .distinct().groupBy("host", "style", "role", "content").count()

    def entropy(rows: DataFrame, *keys: str) -> DataFrame:
        # Entropy of the contents in units of its largest value: 1 if all pages differ, 0 if all agree.
        return rows.groupBy(*keys).agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.log("count")).alias("s")) \
            .select(*keys, "n", F.when(F.col("n") > 1, 1 - F.col("s") / (F.col("n") * F.log("n"))).otherwise(1.0).alias("entropy"))

    counts = counts.checkpoint()
    own = entropy(counts, "host", "style", "role")
    everywhere = entropy(counts.groupBy("style", "content").agg(F.sum("count").alias("count")), "style")
    # One page alone is no evidence, so n pages count as n - 1.
    common = ((F.col("n") - 1) * F.col("entropy") + TRUSTED_PAGES * 0.5) / (F.col("n") - 1 + TRUSTED_PAGES)
    judged = own.join(everywhere.select("style", common.alias("common")), "style") \
        .withColumn("content", ((F.col("n") - 1) * F.col("entropy") + TRUSTED_PAGES * F.col("common")) / (F.col("n") - 1 + TRUSTED_PAGES)) \
        .withColumn("importance", F.coalesce((F.col("content") + PRESENTATION * F.col("role")) / (1 + PRESENTATION), "content"))
    return judged.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("style").alias("styles"))


def _main_text(html: str | None, unimportant) -> str:
    """The page's blocks without those in unimportant branches."""
    dropped = set(unimportant) if unimportant is not None else ()
    return "\n\n".join(text for style, _, text in _Page(html).blocks if style not in dropped)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every page.

    White space inside a block becomes one space, and blocks are joined in page
    order by an empty line. Every page loses scripts, menus, footers and the
    like, elements named as comments, sidebars, adverts or notices, and the
    branches that its site's style tree finds unimportant: what repeats from
    page to page, and what has another furniture name or surrounds a marked
    article, unless it clearly varies.

    Null and empty pages give an empty text; broken HTML is read as far as it
    goes; pages with a null URL share the host "". Extra columns are ignored.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).cast("string").alias("html"), url_host(F.col(url_col)).alias("host"))
    furniture = unimportant_branches(rows)

    @F.pandas_udf("string")
    def main_text(html, styles):
        import pandas as pd

        return pd.Series([_main_text(h, s) for h, s in zip(html, styles)], dtype="object")

    return rows.join(broadcast_if_few(furniture, BROADCAST_HOSTS), "host", "left") \
        .select(id_col, url_col, main_text("html", "styles").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
