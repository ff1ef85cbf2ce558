"""The main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block; elements that never hold main text leave
empty lines in their place. The lengths of text outside links are summed over every few
neighbouring lines. How high these sums surge shows which articles of a page are its main
text and which only announce others; where they dive below what is usual on the page,
a menu interrupts the text. On pages without an article or main element, the text goes from
the first surge to the last dive of a stretch that isn't mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.rows import packed, unpacked

#: Lines summed together; so many empty lines in a row divide two stretches.
WINDOW = 3
#: An article belongs to the main text if its densest lines hold this share of what the densest
#: lines of the page hold.
SURGE = 0.2
#: Lines are a menu if the share of text outside links dives below this part of the article's.
DIVE = 0.5
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SENTENCE_ENDS = tuple(".!?…。！？؟।")

BLOCKS = frozenset(
    "address article blockquote body center dd details dialog div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr html li main ol p pre section summary table tbody tfoot thead tr ul header".split())
DROPPED = frozenset(
    "aside button datalist footer iframe menu nav noscript object script select style svg template textarea title".split())
MAIN = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TABLE = frozenset(["table", "template"])
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
#: End tags inside these do not end an element around them.
CELLS = TABLE | frozenset(["caption", "object", "td", "th"])
_SECTIONS = frozenset(["tbody", "tfoot", "thead"])
_LISTS = CELLS | frozenset(["dl", "menu", "ol", "ul"])
_ENDS_P = (frozenset(["p"]), CELLS | {"button"})
#: For a start tag, the open elements that it ends, and those that shield what is around them.
IMPLIED_ENDS = {tag: [_ENDS_P] for tag in (
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre section summary table ul".split())} | {
    "li": [(frozenset(["li"]), _LISTS), _ENDS_P],
    **{tag: [(frozenset(["dd", "dt"]), _LISTS), _ENDS_P] for tag in ("dd", "dt")},
    **{tag: [(frozenset(["td", "th", "caption"]), TABLE)] for tag in ("td", "th")},
    "tr": [(frozenset(["tr", "td", "th", "caption"]), TABLE)],
    **{tag: [(_SECTIONS | {"tr", "td", "th", "caption"}, TABLE)] for tag in _SECTIONS}}
#: Class names and ids, and roles, that mark an element as no main text. An element that is
#: or holds a main element stays whatever its classes are.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar ad-banner cookie-banner cookie-consent related-posts share-buttons site-footer "
    "site-header site-nav social-share".split())
#: Readers' comments go even if they are articles.
COMMENT_NAME = re.compile(r"((reader|user)-)?comments?(-(area|body|box|content|entry|form|item|list|section|text|thread|wrapper))?")
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


Line = tuple[str, int, int]


def _sums(lengths: list[int]) -> list[int]:
    """Sum of every few neighbouring lengths, from the first one alone to an empty last window."""
    return [sum(lengths[max(i - WINDOW + 1, 0):i + 1]) for i in range(len(lengths) + WINDOW)]


class _Lines(HTMLParser):
    """Collects (text, number of the main element around it or 0, characters of links) for
    every block of a page.

    Links in headings and sentences are text like any other.

    Whether a form or an element dropped for its class holds a main element shows only later,
    so its lines are kept with its number until the end.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.main = self.dropped = self.links = self.headings = self.link_chars = 0
        self.open: list[tuple[str, str]] = []      # each element's tag, and "main", "dropped", "named", "link" or ""
        self.named: list[int] = []                 # open elements with a dropped class, by number
        self.n_named = self.n_main = 0
        self.forms: set[int] = set()
        self.holds_main: set[int] = set()

    def _line(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            linked = 0 if text.endswith(SENTENCE_ENDS) else self.link_chars
            self.found.append((text, self.n_main if self.main else 0, linked, tuple(self.named)))
        self.link_chars = 0

    def _gap(self) -> None:
        self._line()
        self.found.extend([("", 0, 0, tuple(self.named))] * WINDOW)

    def _wrappers(self) -> list[int]:
        """Forms that wrap the page: sentences are denser in them than outside all forms."""
        lengths: dict[int, list[int]] = {0: []}
        for text, _, _, named in self.found:
            if self.forms.issuperset(named):
                lengths.setdefault(named[0] if named else 0, []).append(len(text) if text.endswith(SENTENCE_ENDS) else 0)
        peaks = {form: max(_sums(of)) for form, of in lengths.items()}
        return [form for form, peak in peaks.items() if peak > peaks[0]]

    def lines(self) -> list[Line]:
        """All lines, with a gap in place of what is dropped."""
        self._line()
        if not self.n_main:
            self.holds_main.update(self._wrappers())
        out: list[Line] = []
        for text, main, linked, named in self.found:
            if not self.holds_main.issuperset(named):
                out.extend([("", 0, 0)] * WINDOW)
            elif text or not named:
                out.append((text, main, linked))
        return out

    def _is_dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED or (tag == "header" and not self.main):
            return True
        if tag in VOID or tag in ("html", "body", "main"):
            return False
        has = {k: (v or "").lower() for k, v in attrs}
        if any(map(COMMENT_NAME.fullmatch, f"{has.get('class', '')} {has.get('id', '')}".split())):
            return True
        return ("hidden" in has or has.get("role") in DROPPED_ROLES
                or "display:none" in has.get("style", "").replace(" ", ""))

    def _is_named(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in VOID or tag in MAIN or tag in ("html", "body"):
            return False
        if tag == "form":
            return True
        return any(k in ("class", "id") and v and not DROPPED_NAMES.isdisjoint(v.lower().split()) for k, v in attrs)

    def _close(self, at: int) -> None:
        """Ends the open element at this place and all within it."""
        while len(self.open) > at:
            self._closed(*self.open.pop())

    def _closed(self, tag: str, kind: str) -> None:
        if kind == "dropped":
            self.dropped -= 1
        elif kind == "named":
            self._line()
            self.named.pop()
        elif kind == "main":
            self._gap()
            self.main -= 1
        elif kind == "link":
            self.links -= 1
        elif tag in BLOCKS:
            self._line()
        self.headings -= tag in HEADINGS

    def _close_implied(self, tag: str) -> None:
        """Ends what HTML ends before this start tag."""
        for ended, within in IMPLIED_ENDS.get(tag, ()):
            first = None
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in within:
                    break
                if self.open[at][0] in ended:
                    first = at
            if first is not None:
                self._close(first)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        kind = ""
        if self.dropped:
            pass
        elif self._is_dropped(tag, attrs):
            self._gap()
            self.dropped, kind = 1, "dropped"
        elif tag in MAIN:
            self._line()
            if self.named:
                self.holds_main.update(self.named)
                self.named.clear()
                self.open = [(t, "" if k == "named" else k) for t, k in self.open]
            self._gap()
            self.n_main += not self.main
            self.main, kind = self.main + 1, "main"
        elif self._is_named(tag, attrs):
            self._line()
            self.n_named += 1
            self.named.append(self.n_named)
            if tag == "form":
                self.forms.add(self.n_named)
            self.found.append(("", 0, 0, tuple(self.named)))
            kind = "named"
        elif tag in BLOCKS:
            self._line()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        elif tag == "a" and any(k == "href" for k, _ in attrs):
            self.links, kind = self.links + 1, "link"
        self.headings += tag in HEADINGS
        if tag not in VOID and tag not in ("html", "body"):
            self.open.append((tag, kind))

    # Browsers ignore the slash of <div/>.
    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self.dropped:
            self._line()
        inline = tag not in BLOCKS and tag not in DROPPED and tag not in MAIN and tag not in TABLE_PARTS
        within = TABLE if tag in TABLE_PARTS else CELLS
        blocks = False
        for at in range(len(self.open) - 1, -1, -1):
            name, kind = self.open[at]
            if name == tag:
                if blocks and inline:                      # the blocks in it go on
                    self._closed(*self.open.pop(at))
                else:
                    self._close(at)
                return
            # A stray end tag does not end the main element around it.
            if name in within or kind == "main":
                return
            blocks = blocks or name in BLOCKS

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            if self.links and not self.headings:
                self.link_chars += len(data.strip())


def _stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """First and last line of text between each surge and dive."""
    found, begin = [], None
    for i, total in enumerate(_sums(lengths)):
        if total and begin is None:
            begin = i
        elif not total and begin is not None:
            found.append((begin, i - WINDOW))
            begin = None
    return found


def _is_menu(lines: list[Line]) -> bool:
    """Whether most of the text is links."""
    return 2 * sum(linked for _, _, linked in lines) > sum(len(text) for text, _, _ in lines)


def _without_menus(lines: list[Line]) -> list[Line]:
    """The lines of an article but for those where text outside links dives."""
    lengths, plain = [len(text) for text, _, _ in lines], [len(text) - linked for text, _, linked in lines]
    limit = DIVE * sum(plain) / max(sum(lengths), 1)
    linked = [p < limit * n for p, n in zip(plain, lengths)]
    menu: set[int] = set()
    for last, (p, n) in enumerate(zip(_sums(plain)[:len(lines)], _sums(lengths))):
        first = last - WINDOW + 1
        # A menu begins and ends with a link; what stands before or after it is text.
        if first >= 0 and p < limit * n and linked[first] and linked[last]:
            menu.update(range(first, last + 1))
    return [line for i, line in enumerate(lines) if i not in menu]


def _articles(lines: list[Line]) -> list[Line]:
    """The lines of those main elements in which the text surges."""
    inside: dict[int, list[Line]] = {}
    for line in lines:
        if line[0] and line[1]:
            inside.setdefault(line[1], []).append(line)
    peaks = {main: max(_sums([len(text) - linked for text, _, linked in of])) for main, of in inside.items()}
    least = SURGE * max(peaks.values())
    return [line for main, of in inside.items() if peaks[main] >= least for line in _without_menus(of)]


def main_text(html: str) -> str:
    """Main text of one page: blocks in page order, one to a line."""
    parser = _Lines()
    parser.feed(_CUT_TAG.sub("", html))
    parser.close()
    lines = parser.lines()
    if any(main for _, main, _ in lines):
        kept = _articles(lines)
    elif stretches := _stretches([len(text) for text, _, _ in lines]):
        # A page of nothing but links is kept as it is.
        proper = [(a, b) for a, b in stretches if not _is_menu(lines[a:b + 1])] or stretches
        kept = lines[proper[0][0]:proper[-1][1] + 1]
    else:
        kept = []
    return "\n".join(text for text, _, _ in kept if text)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("text").cast(pa.string()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``into``, without ``html``.

    Character references are decoded and white space inside a block becomes one space. A
    page that is null, empty or without main text gives an empty text; a page that breaks
    off is read as far as it goes.
    """
    rows = packed(pages, html).select("row", "text")
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(_extracted, f"row {kind}, main_text string").withColumnRenamed("main_text", into)
    return unpacked(out, pages.drop(html), html, [into])
