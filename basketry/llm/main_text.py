"""Main text of web pages by line-block distribution.

Markup is stripped block by block, each block being a line. Menus, adverts,
forms and the like are left out. Where a page marks its article, the text inside
it is the main text. On other pages text lengths are summed over sliding windows
of a few lines: from where the sums first surge to where they last do everything
is kept, and so are the lines before and after, such as headings and short last
paragraphs, up to the next menu, header, footer or sidebar.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines whose lengths are summed, and the sum that makes a surge on pages without a marked article.
WINDOW_LINES = 3
SURGE_LENGTH = 80

#: Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "object", "svg", "math", "canvas", "audio", "video"}
#: Elements that hold menus, headers, footers, sidebars and forms.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "datalist"}
#: Elements that run on within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "meter", "nobr", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Element names and such words that mark where an article ends; adverts and forms may also lie within one.
BORDERS = {
    "aside", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "disqus", "footer", "header",
    "masthead", "menu", "nav", "navbar", "navigation", "pagination", "related", "replies", "respond", "sidebar", "toolbar",
}
#: Words in a class, id or role that mark menus, notices, adverts, reader comments and the like.
FRAME_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies", "respond", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

#: Words that go with the former in names such as "site-header" or "share-buttons".
FILLERS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "inner", "js", "left", "links", "list", "main",
    "page", "posts", "primary", "right", "secondary", "section", "site", "slot", "thread", "top", "unit", "wrap", "wrapper",
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


def _marked(attributes: str, whole: bool) -> set[str]:
    """Frame words in the names that an element has; with ``whole`` only of names that say nothing else."""
    names = " ".join(_NAMES.findall(attributes)).lower()
    words = [set(_WORD.findall(name)) for name in (names.split() if whole else [names])]
    return FRAME_WORDS & set().union(*(w for w in words if not whole or w <= FRAME_WORDS | FILLERS))


def _frame(name: str, attributes: str, whole: bool = False) -> int:
    """0 for an element with text of the page, 1 for one that is left out, 2 if the article also ends there."""
    if name in FRAME or name in SILENT:
        return 1 + (name in BORDERS)
    if not attributes or name in ("html", "body", "article", "main"):
        return 0
    words = _marked(attributes, whole)
    return 2 if words & BORDERS else int(bool(words or _HIDDEN.search(attributes)))


def lines_of(page: str, whole: bool = False) -> tuple[list[tuple[str, int, bool, bool]], int]:
    """Text, length without link texts, whether in an article, and whether a menu, of each line of a page.

    Menus and the like that are left out have a line without text. The number
    is that of characters of articles that were left out for one word in the
    name of an element, which with ``whole`` stay.
    """
    lines: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, int]] = []
    opened: dict[str, int] = {}
    frames = at = anchors = lost = 0
    doubtful = False

    def end_line() -> None:
        nonlocal anchors
        text = " ".join(html.unescape("".join(parts)).split())
        links = sum(len(" ".join(html.unescape(t).split())) for t in linked)
        length = max(0, len(text) - links)
        if text:
            # Spaces between links are no text either.
            menu = length < max(anchors, 1) and (anchors > 1 or bool(opened.get("li")))
            lines.append((text, 0 if menu else length, bool(opened.get("article") or opened.get("main")), menu))
        parts.clear()
        linked.clear()
        anchors = 0

    def close(name: str) -> int:
        ended = 0
        while opened.get(name):
            last, frame = stack.pop()
            opened[last] -= 1
            ended += frame
            if last == name:
                break
        return ended

    while True:
        tag = _MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if frames:
            lost += len(text.strip()) if doubtful and (opened.get("article") or opened.get("main")) else 0
        else:
            parts.append(text)
            if opened.get("a"):
                linked.append(text)
        if not tag:
            break
        at = tag.end()
        slash, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name not in INLINE and not frames:
            end_line()
        elif name == "br":
            parts.append(" ")
        if slash:
            frames -= close(name)
        elif name in SILENT:
            ending = re.compile(rf"</{re.escape(name)}\s*>|\Z", re.IGNORECASE).search(page, at)
            at = ending.end()
        elif name not in VOID and not attributes.endswith("/"):
            if name not in INLINE and name not in ("html", "body"):
                frames -= close("p")
            frame = _frame(name, attributes, whole)
            if frame and not frames:
                doubtful = not whole and not _frame(name, attributes, True)
            anchors += name == "a" and not frames
            if frame == 2 and not frames:
                lines.append(("", 0, False, True))
            stack.append((name, frame))
            opened[name] = opened.get(name, 0) + 1
            frames += frame
    end_line()
    return lines, lost


def main_text(page: str | None) -> str:
    """Main text of an HTML page: its lines joined by an empty line; empty for null.

    A class such as "has-sidebar" may also belong to an element around the
    article. Where such names would take out more of it than they leave, only
    those count that name nothing but a menu, sidebar or the like.
    """
    lines, lost = lines_of(page or "")
    article = [text for text, _, inside, _ in lines if inside and text]
    if lost > sum(map(len, article)):
        lines, _ = lines_of(page, whole=True)
        article = [text for text, _, inside, _ in lines if inside and text]
    if article:
        return "\n\n".join(article)
    borders = [-1, *(i for i, line in enumerate(lines) if line[3]), len(lines)]
    surge = max(1, min(SURGE_LENGTH, max((length for _, length, _, _ in lines), default=0)))
    # Windows don't reach over a border, so a stretch between two of them belongs to the text as a whole or not.
    high = [
        (first + 1, end)
        for first, end in zip(borders, borders[1:])
        if any(sum(line[1] for line in lines[i : min(i + WINDOW_LINES, end)]) >= surge for i in range(first + 1, end))
    ]
    return "\n\n".join(text for text, *_ in lines[high[0][0] : high[-1][1]] if text) if high else ""


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Null and empty pages, and pages without text, get an empty text.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    found = pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def main_texts_from_store(spark: SparkSession, store: str) -> DataFrame:
    """Main text of the stored pages."""
    return main_texts(spark.read.parquet(f"{store}/pages.parquet"))
