"""Take the main text out of web pages by the distribution of text over their lines.

A page's block elements are its lines. Text in menus, page headers and footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments does not
count, going by element names, roles and class names. The lengths of what is left are summed
over windows of lines: the text starts at the surge, the first line from which a window
holds enough, and ends at the dive, the last line up to which one does. Short lines
beside them, such as a headline, belong to the text as far as no uncounted text stands between.
All counted lines from its start to its end are kept.

Where a page marks its article, text outside does not count either, and each line of
the article counts in full, so surge and dive are its first and last line.

A null, empty or wholly uncounted page has an empty text. Unclosed elements end with
what contains them. A page with little text is measured by its own fullest window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from amity.llm.saved import in_short_batches

#: Lines in a window, and characters that it holds at the surge and the dive.
WINDOW_LINES = 3
WINDOW_CHARACTERS = 80

#: Elements that start a new line.
LINE_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre section summary table tbody td tfoot th"
    " thead title tr ul".split()
)
#: Elements without an end tag.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of the main text.
SKIPPED_ELEMENTS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
#: Roles that say the same of any element.
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
#: Words in class names and ids that do, unless other words stand beside them.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo"
    " promotion related replies reply share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar"
    " widget widgets".split()
)

#: Words that only say where or of what kind such an element is.
PLACING_NAMES = frozenset(
    "area bar block bottom box button buttons container form inner left link links list main outer page panel post posts"
    " right section site text top wrap wrapper".split()
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_skipped_name(name: str) -> bool:
    """Whether a class name or id as a whole names what is skipped: ``share-buttons`` does, ``market-share`` doesn't."""
    words = {word.lower() for word in _NAME_WORDS.findall(name)}
    return not words.isdisjoint(SKIPPED_NAMES) and words <= SKIPPED_NAMES | PLACING_NAMES


class PageLines(HTMLParser):
    """Collects the lines of a page that count: their text, whether they are in its article, and whether
    uncounted text stands before them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self._after_skipped = False
        self._text: list[str] = []
        self._open: list[tuple[str, bool, bool]] = []  # element, skipped, in an article

    def _inside(self) -> tuple[bool, bool]:
        return self._open[-1][1:] if self._open else (False, False)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._inside()[1], self._after_skipped))
            self._after_skipped = False
        self._text = []

    def _close(self, element: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == element:
                del self._open[at:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINE_ELEMENTS:
            self._end_line()
            # A paragraph or list item that was not closed ends here.
            if self._open and any(element == "p" for element, *_ in self._open[-4:]):
                self._close("p")
            if self._open and self._open[-1][0] == tag == "li":
                self._open.pop()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID_ELEMENTS:
            return
        skipped, article = self._inside()
        article = article or tag in ("article", "main")
        self._open.append((tag, skipped or self._skips(tag, dict(attrs), article), article))

    def _skips(self, tag: str, attributes: dict[str, str | None], article: bool) -> bool:
        if tag in SKIPPED_ELEMENTS or tag == "header" and not article or "hidden" in attributes:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        return (attributes.get("role") or "").lower() in SKIPPED_ROLES or any(map(is_skipped_name, names.split()))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in LINE_ELEMENTS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._inside()[0]:
            self._text.append(data)
        elif data.strip():
            self._after_skipped = True

    def close(self) -> None:
        super().close()
        self._end_line()


def between_surge_and_dive(lengths: list[int]) -> tuple[int, int]:
    """The first line of the text and the one after its last, given the lengths of all lines."""
    ahead = [sum(lengths[i : i + WINDOW_LINES]) for i in range(len(lengths))]
    behind = [sum(lengths[max(0, i - WINDOW_LINES + 1) : i + 1]) for i in range(len(lengths))]
    enough = min(WINDOW_CHARACTERS, max(ahead, default=0))
    surge = next((i for i, n in enumerate(ahead) if n >= enough), 0)
    dive = next((i for i in range(len(lengths) - 1, -1, -1) if behind[i] >= enough), -1)
    return surge, dive + 1


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks, with an empty line between two."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    if any(article for _, article, _ in page.lines):
        # The page says itself what belongs to the article, so each of those lines counts in full.
        lines = [text for text, article, _ in page.lines if article]
        surge, dive = between_surge_and_dive([max(len(text), WINDOW_CHARACTERS) for text in lines])
    else:
        # Uncounted text is an empty line.
        lines = [line for text, _, after_skipped in page.lines for line in ([""] * after_skipped + [text])]
        surge, dive = between_surge_and_dive([len(text) for text in lines])
        while surge < dive and not lines[surge]:
            surge += 1
        while surge < dive and not lines[dive - 1]:
            dive -= 1
        while surge and lines[surge - 1]:
            surge -= 1
        while dive < len(lines) and lines[dive]:
            dive += 1
    return "\n\n".join(filter(None, lines[surge:dive]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                texts = pa.array([main_text(html.as_py()) for html in some.column(2)], pa.string())
                yield pa.record_batch([some.column(0), some.column(1), texts], names=["page_id", "url", "text"])

    return in_short_batches(pages.select("page_id", "url", "html")).mapInArrow(extract, "page_id long, url string, text string")
