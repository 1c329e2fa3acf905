"""Main text of web pages by the distribution of text over their lines.

A page is stripped of its markup and cut into lines at the borders of its blocks.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
comments leave blank lines.  Lengths of text are summed over a window that slides
along the lines: where the sum surges the main text begins, where it dives to
nothing it ends, and the lines in between are kept.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame

from matchlens.llm.corpus import map_texts

WINDOW = 5  # lines summed at a time
SURGE = 80  # characters outside links in a window of main text
SHORT = 30  # a line this long is no menu entry or imprint

# Comments, tags with their attributes, and other declarations; what is left open ends with the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
        for name in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}
_BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav noscript object ol option p pre "
    "search section select summary svg math table tbody td template tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_EMPTY = frozenset(("br", "hr"))
_STRIPPED = frozenset(
    "aside button dialog footer form header math menu nav noscript object search select svg template".split())
# Open elements that a new one ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"td", "th", "tr"}, "option": {"option"}}

# Words in an element's class or id, and its roles, that mark what isn't main text.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related respond share sharing "
    "sidebar signup social sponsored subscribe".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
_SAYS_OTHERWISE = ("has", "is", "no", "with", "without")  # as in `with-sidebar`, the class of a page's main part
_SENTENCE_ENDS = tuple(".!?…:;\"”»)")


def _is_marked(attributes: str) -> bool:
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        if name.lower() == "role":
            if value.strip() in _ROLES:
                return True
            continue
        for part in value.split():
            words = re.split(r"[^a-z0-9]+", part)
            if words[0] not in _SAYS_OTHERWISE and not _MARKS.isdisjoint(words):
                return True
    return False


# Elements that hold the main part of a page, the closer one having the greater number.
_MAIN = {"main": 1, "article": 2}
BLANK = ("", 0, False, 0)


class _Lines:
    """The lines of a page: text, characters outside links, whether it is a heading, what holds it (see _MAIN)."""

    def __init__(self) -> None:
        self.rows: list[tuple[str, int, bool, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end(self, heading: bool, holder: int) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.rows.append((text, max(0, len(text) - self.linked), heading, holder))
            self.parts, self.linked = [], 0

    def blank(self) -> None:
        self.rows.extend([BLANK] * WINDOW)


def lines(page: str) -> list[tuple[str, int, bool, int]]:
    """Cut a page into lines; everything stripped outside its main part leaves a window of blank lines."""
    out = _Lines()
    # Open blocks: name, the element that strips this one or None, the kind of main part that holds it.
    stack: list[tuple[str, str | None, int]] = [("", None, 0)]
    opened: dict[str, int] = {}
    in_link, at, size = False, 0, len(page)

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    while at < size:
        tag = _MARKUP.search(page, at)
        start = tag.start() if tag else size
        if start > at and stack[-1][1] is None:
            text = page[at:start]
            text = html.unescape(text) if "&" in text else text
            out.parts.append(text)
            if in_link:
                out.linked += len(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if name in _RAW and not tag[1]:
            end = _RAW[name].search(page, at)
            at = end.start() if end else size
        if name not in _BLOCKS:
            continue
        above = stack[-1]
        out.end(above[0] in _HEADINGS, above[2])
        if tag[1]:
            in_link = False
            if opened.get(name):
                while stack[-1][0] != name:
                    close()
                close()
            continue
        if name in _EMPTY or (name in ("svg", "math") and tag[3].endswith("/")):
            continue
        while stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(name, ()):
            close()
        _, stripper, holder = stack[-1]
        if name in _MAIN and stripper == "form":
            stripper = None  # a form around the whole page
        if stripper is None and name not in ("html", "body", "main"):
            # A header inside an article holds its title.
            if (name in _STRIPPED and not (holder and name == "header")) or _is_marked(tag[3]):
                stripper = name
                if not holder:
                    out.blank()
        stack.append((name, stripper, max(holder, _MAIN.get(name, 0) if stripper is None else 0)))
        opened[name] = opened.get(name, 0) + 1
    out.end(stack[-1][0] in _HEADINGS, stack[-1][2])
    return out.rows


def main_text(page: str) -> str:
    """The text between each surge and the dive after it, lines joined by a space.

    In a page that marks its article or main part, only lines in there count, and any
    text is a surge.  Elsewhere text in links doesn't count, and short lines at
    either end that are no headings or sentences, such as menu entries, are left out.
    """
    rows = lines(page)
    marked = max((row[3] for row in rows), default=0)
    if marked:
        rows = [row if row[3] == marked else BLANK for row in rows]
    lengths = [len(row[0]) if marked else row[1] for row in rows] + [0] * WINDOW
    sums, total = [], sum(lengths[:WINDOW])
    for i in range(len(rows)):
        sums.append(total)
        total += lengths[i + WINDOW] - lengths[i]
    least = 1 if marked else min(SURGE, max(sums, default=0))
    kept, i = [], 0
    while least and i < len(rows):
        if sums[i] < least:
            i += 1
            continue
        surge = i
        while i < len(rows) and sums[i] > 0:
            i += 1
        between = [row for row in rows[surge:i] if row[0]]
        if not marked:
            is_text = [row[2] or row[1] >= SHORT or row[0].endswith(_SENTENCE_ENDS) for row in between]
            if True in is_text:
                between = between[is_text.index(True):len(is_text) - is_text[::-1].index(True)]
        kept.extend(row[0] for row in between)
    return " ".join(kept)


def extract(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per page: id and `text`, the main text of the whole page.

    Character references are decoded and white space within a line becomes one
    space.  A null or empty page, or one without text, gives an empty text.
    Repeated rows give repeated results.
    """
    def setup():
        return lambda ids, pages: {id_column: ids, "text": [main_text(page) for page in pages]}

    kind = pages.schema[id_column].dataType.simpleString()
    return map_texts(pages, f"`{id_column}` {kind}, text string", setup, id_column, html_column)
