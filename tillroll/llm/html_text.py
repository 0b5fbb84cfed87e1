"""Main text of web pages by the line-block distribution of their text.

Markup is stripped into lines, one per block element. Text in elements that
never hold the article (menus, site headers, footers, sidebars, forms, adverts,
notices, reader comments) counts as length 0. Over the remaining lengths,
sums of a sliding window show where text first surges and where it last dives
to nothing; all other lines between those two points are the main text. Where
text is fullest inside the marks of an article, only marked lines have a length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag, and elements that start a new line.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody tfoot thead "
             "tr ul".split())
#: Elements whose text is never shown as part of a page's prose.
SILENT_ELEMENTS = set("button head iframe noscript object script select style svg template textarea title".split())
#: Elements, and whole names in class, id or role, that mark what is not part of an article.
ASIDE_ELEMENTS = set("aside dialog footer form menu nav".split())
ASIDE_NAMES = set("ad ads ad-banner ad-container ad-slot advert advertisement advertising adsbygoogle alert banner "
                  "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies cookie-banner cookie-consent "
                  "cookie-notice copyright dialog footer gdpr login main-menu main-navigation menu modal nav navbar "
                  "navigation newsletter newsletter-signup notice notices page-footer pagination popup promo promoted "
                  "promotion related related-articles related-posts search search-form share share-buttons sharing "
                  "sidebar signup site-footer site-navigation social social-links social-share sponsor sponsored "
                  "subscribe toolbar widget widget-area".split())
COMMENT_NAMES = set("comment comments comment-list comments-area comments-section disqus disqus_thread replies".split())
#: Parts of longer names that mark comments and adverts (user-comments, newsletter-box), unless the name tells
#: of a page's state or layout (comments-open, has-ads), as wrappers' names do.
COMMENT_PARTS = {"comment", "comments"}
ADVERT_PARTS = set("ad ads advert adverts advertisement newsletter promo sponsored".split())
STATE_PARTS = set("closed count disabled enabled free has no off on open template with without".split())
HEADER_NAMES = {"header", "masthead", "page-header", "site-header", "topbar"}
ARTICLE_ELEMENTS = {"article", "main"}
#: Start tags that end an open element of these kinds.
_IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"},
                "body": {"head"}}

#: How a line at the end of a page without marks gives itself away.
_RIGHTS = re.compile(r"©|\(c\) |copyright\b|.{0,80}\ball rights reserved", re.IGNORECASE)
#: Lines in a window, and the characters in one that are a surge of text, however long other paragraphs are.
WINDOW, SURGE = 3, 80


@dataclass
class _Part:
    """The page (the first part) or an element that looks like an aside, with what lies in it."""

    within: int = 0
    #: "silent", "comments", "menu" (or another element that is never a wrapper) or "named".
    kind: str = "named"
    size: int = 0
    holds: set[str] = field(default_factory=set)


def _tells(names: set[str], whole: set[str], parts: set[str]) -> bool:
    """Whether one of an element's names is in ``whole`` or has a part in ``parts``."""
    if names & whole:
        return True
    split = [set(re.split("[-_]+", name)) for name in names]
    return any(own & parts and not own & STATE_PARTS for own in split)


class _Lines(HTMLParser):
    """Collects the lines of a page as (text, innermost part, whether in an article)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.parts = [_Part()]
        self.text: list[str] = []
        #: Place of the first main heading among the lines.
        self.headline: int | None = None
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, *self.open[-1][1:]))
        self.text = []

    def _close(self, names: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``names``, unless one of ``within`` is inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in names:
                if any(self.open[i][1:] != self.open[at - 1][1:] for i in range(at, len(self.open))):
                    self._end_line()
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            self._close({"p"}, BLOCKS - {"p"})
            if tag in _IMPLIED_END:
                self._close(_IMPLIED_END[tag], {"ul", "ol", "dl", "table", "select"})
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in VOID:
            return
        _, part, article = self.open[-1]
        names = {name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()}
        comments = _tells(names, COMMENT_NAMES, COMMENT_PARTS)
        named = comments or _tells(names, ASIDE_NAMES, ADVERT_PARTS)
        if tag == "h1" and self.headline is None:
            self.headline = len(self.lines)
        if tag == "main" or tag == "article" and not named:
            article = True
            self.parts[part].holds.add(tag)
        elif tag in SILENT_ELEMENTS or tag not in ("html", "body") and (
                tag in ASIDE_ELEMENTS or named
                or not article and (tag == "header" or names & HEADER_NAMES) or any(key == "hidden" for key, _ in attrs)):
            if tag not in BLOCKS:
                self._end_line()
            kind = ("silent" if tag in SILENT_ELEMENTS else "comments" if comments
                    else "menu" if tag in ("aside", "footer", "menu", "nav") else "named")
            self.parts.append(_Part(part, kind))
            part = len(self.parts) - 1
        self.open.append((tag, part, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._close({tag}, set() if tag in BLOCKS else {"article", "main", "body"})

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def _asides(self) -> list[bool]:
        """Whether each part is an aside: not if it holds the page's article or most of its text.

        Comments and menus are often longer than the article, so their size shows nothing.
        """
        parts = self.parts
        for text, part, _ in self.lines:
            parts[part].size += len(text)
        outside, marked = parts[0].size, bool(parts[0].holds)
        for part in reversed(parts[1:]):
            if part.kind != "silent":
                parts[part.within].holds |= part.holds
                parts[part.within].size += part.size if part.kind != "comments" else 0
        asides = [False]
        for part in parts[1:]:
            if part.kind == "named":
                wraps = 2 * part.size > parts[0].size or "article" in part.holds and part.size > outside
            else:
                wraps = "article" in part.holds and not outside
            wraps = "main" in part.holds or wraps and not marked
            asides.append(asides[part.within] or part.kind == "silent" or not wraps)
        return asides

    def of(self, html: str) -> list[tuple[str, bool, bool]]:
        """The lines of a page as (text, whether outside any aside, whether in an article)."""
        self.feed(html)
        self.close()
        self._end_line()
        asides = self._asides()
        return [(text, not asides[part], article) for text, part, article in self.lines]


def window_sums(lengths: list[int]) -> list[int]:
    """Characters in the window around each line."""
    return [sum(lengths[max(at - WINDOW // 2, 0):at + WINDOW // 2 + 1]) for at in range(len(lengths))]


def main_span(lengths: list[int], surge: int) -> range:
    """Lines from the start of the first stretch with a surge to the end of the last one.

    A stretch ends where a window holds nothing. If no window holds ``surge``
    characters, the fullest ones are the surges.
    """
    windows = window_sums(lengths)
    least = min(surge, max(windows, default=0))
    if not least:
        return range(0)
    surges = [at for at, window in enumerate(windows) if window >= least]
    start, end = surges[0], surges[-1]
    while start and windows[start - 1]:
        start -= 1
    while end + 1 < len(windows) and windows[end + 1]:
        end += 1
    filled = [at for at in range(start, end + 1) if lengths[at]]
    return range(filled[0], filled[-1] + 1)


def main_text(html: str) -> str:
    """The article of one page: blocks in page order, joined by blank lines; '' if there is none.

    Marked articles give the ends only if they hold the fullest window and at
    least half of the text; else they are teasers or quotes beside the article,
    and all text counts. Between the ends only asides are left out. The text
    starts no later than at its headline. Without marks it starts there if only
    short lines come before, such as the site's name, and doesn't end with a
    copyright line.
    """
    page = _Lines()
    lines = page.of(html)
    marked = [len(text) if outside and article else 0 for text, outside, article in lines]
    others = [len(text) if outside and not article else 0 for text, outside, article in lines]
    whole = sum(marked) < sum(others) or max(window_sums(marked), default=0) < max(window_sums(others), default=0)
    lengths = [a + b for a, b in zip(marked, others)] if whole else marked
    kept = main_span(lengths, SURGE)
    start, end, head = kept.start, kept.stop, page.headline
    if kept and head is not None and head < end and lengths[head] and (head < start or whole and max(lengths[start:head], default=0) < SURGE):
        start = head
    while whole and end > start and (not lengths[end - 1] or _RIGHTS.match(lines[end - 1][0])):
        end -= 1
    return "\n\n".join(lines[at][0] for at in range(start, end) if lines[at][1])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (code points).

    A NULL or empty page, or one without an article, gives an empty text.
    Repeated pages are extracted each on their own; other columns are ignored.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in html.to_pylist()], pa.string())

    found = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
