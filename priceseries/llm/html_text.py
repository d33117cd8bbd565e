"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one per block element. The text lengths of the
lines are summed over sliding windows; where the sums surge the main text
starts, where they dive to nothing it ends, and the lines between are kept.
Text in links does not count, so lists of links make dives.

Tags without text between them leave no line, and neither do adverts, notices,
forms and sidebars, which may stand in the middle of a text. Menus, page headers,
footers and reader comments end a text: they leave a window of empty lines, and
so do the borders of ``<article>`` and ``<main>``. Where such an element holds a
surge, the rest of its text is kept too, and a heading stays with the text it heads.

Defined cases: a null or empty page and a page without text give an empty
string; unclosed tags end with their parent; repeated rows are treated alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_LINES = 3
SURGE_CHARS = 80

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|noscript|textarea|title|iframe|svg|math|select|button|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">]++)*+|[^>]*)>
    |<[!?][^>]*>""",
    re.S | re.I | re.X,
)
_UNCLOSED = re.compile(r"</?[a-z]", re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without a closing tag, or whose closing tag is often left out.
UNNESTED = frozenset(
    "area base br col embed hr img input link meta param source track wbr p li dt dd tr td th thead tbody tfoot option html body head".split()
)
# Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold no main text. Some interrupt a text, others end it; a header inside an article holds its title.
INSETS = frozenset("aside form dialog".split())
BORDERS = frozenset("nav footer menu header".split())
# Words that mark the same as class, id or role names.
INSET_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice
    disclaimer breadcrumb breadcrumbs sidebar share sharing social related recommended newsletter subscribe signup popup modal
    complementary""".split()
)
BORDER_NAMES = frozenset(
    "menu nav navbar navigation header masthead footer copyright contentinfo comment comments commentlist respond replies disqus".split()
)
CHROME_NAMES = INSET_NAMES | BORDER_NAMES
# Words that such names may have besides; any other word names a subject, as in "related-work".
PLACE_NAMES = frozenset(
    """area articles bar block bottom box button buttons container content form global icons inner left legal link links list
    main alert outer page panel posts primary privacy reader readers right secondary section site slot thread top unit user users
    widget wrap wrapper""".split()
)
# With these words a header holds the title of the text, not that of the site.
TITLE_PLACES = frozenset("articles content page posts section".split())
# Ids in an article name parts of its text, as "menu" in one on restaurants, but for these.
ARTICLE_IDS = frozenset("ad ads advert adverts sidebar newsletter comments commentlist respond disqus".split())
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\d_A-Z]+")


class Line(NamedTuple):
    text: str
    length: int  # characters outside links
    section: int
    heading: bool = False


def _chrome(tag: str, attributes: str, in_article: bool) -> frozenset[str] | None:
    """``INSETS`` or ``BORDERS`` for an element that holds no main text."""
    if tag in INSETS:
        return INSETS
    if tag in BORDERS and not (tag == "header" and in_article):
        return BORDERS
    if tag in HEADINGS or tag in VOID or tag in ("header", "main", "body", "html") or (tag == "article" and "comment" not in attributes.lower()):
        return None
    for kind, *values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            words = {word.lower() for word in _WORDS.findall(name)}
            marks = words & CHROME_NAMES
            if not marks or not words <= CHROME_NAMES | PLACE_NAMES:
                continue
            if marks == {"header"} and (in_article or words & TITLE_PLACES):
                continue
            if in_article and kind.lower() == "id" and not marks & ARTICLE_IDS:
                continue
            return BORDERS if marks & BORDER_NAMES else INSETS
    return None


def page_lines(html: str) -> tuple[list[Line], list[tuple[str, int]]]:
    """Lines of a page, and its sections: their element and the section around
    them; the first is the page itself. Articles within an article belong to it.
    What ends a text leaves a window of empty lines."""
    lines: list[Line] = []
    sections = [("", 0)]
    section = 0
    parts: list[str] = []
    linked = 0
    in_link = False
    open_tags: list[tuple[str, bool, int]] = []  # name, whether text in it is chrome, and its section
    open_names: Counter[str] = Counter()
    hidden = False
    if _UNCLOSED.search(html, html.rfind(">") + 1):
        html += ">"  # a tag that never ends takes the rest of the page
    at = 0

    def end_line(heading: bool = False) -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, max(0, len(text) - linked), section, heading))
        parts.clear()
        linked = 0

    def gap() -> None:
        lines.extend([Line("", 0, section)] * WINDOW_LINES)

    def enter(name: str, chrome: frozenset[str] | None) -> None:
        inner = section
        if chrome is BORDERS and not hidden and name not in INLINE:
            gap()
        if not (hidden or chrome) and (name == "article" or name == "main") and sections[section][0] in ("", "main"):
            inner = len(sections)
            sections.append((name, section))
        open_tags.append((name, hidden or chrome is not None, inner))
        open_names[name] += 1

    def leave(name: str) -> None:
        """Close the innermost element of that name and all within it."""
        while open_names[name]:
            last = open_tags.pop()[0]
            open_names[last] -= 1
            if last == name:
                break

    for token in _TOKEN.finditer(html):
        if not hidden:
            parts.append(html[at : token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not token[2]
            chrome = None if token[2] or hidden else _chrome(name, token[4], section > 0)
            if chrome:
                enter(name, chrome)
            elif token[2] and open_tags and open_tags[-1][0] == name:
                leave(name)
        else:
            if not hidden:
                end_line(heading=bool(token[2]) and name in HEADINGS)
            if token[2]:
                leave(name)
            elif not token[4].endswith("/"):
                chrome = _chrome(name, token[4], section > 0)
                if chrome or name not in UNNESTED:
                    enter(name, chrome)
        before = section
        _, hidden, section = open_tags[-1] if open_tags else ("", False, 0)
        if section != before:
            gap()
    if not hidden:
        parts.append(html[at:])
        end_line()
    return lines, sections


def between_surge_and_dive(lengths: list[int], surges: list[int]) -> list[bool]:
    """Which lines lie between a surge of the windowed text lengths and the next
    dive to an empty window. ``surges`` holds the sum that is a surge at each line;
    a line without text of its own does not start one."""
    n = len(lengths)
    keep = [False] * n
    ahead = sum(lengths[:WINDOW_LINES])
    inside = False
    for k in range(n):
        inside = ahead > 0 if inside else ahead >= surges[k] and lengths[k] > 0
        keep[k] = inside
        ahead += (lengths[k + WINDOW_LINES] if k + WINDOW_LINES < n else 0) - lengths[k]
    return keep


def _main_lines(lines: list[Line], own: set[int]) -> list[bool]:
    """Lines of the main text. In the sections ``own`` any text is a surge, links included."""
    lengths = [len(line.text) if line.section in own and line.section else line.length for line in lines]
    return between_surge_and_dive(lengths, [1 if line.section in own else SURGE_CHARS for line in lines])


def main_text(html: str | None) -> str:
    lines, sections = page_lines(html or "")
    marked = {line.section for line in lines if line.text and line.section}
    # Teasers come in numbers: a single article is the page's own, however short.
    single = sum(name == "article" for name, _ in sections) < 2
    keep = _main_lines(lines, marked if single else set())
    if not any(keep):  # no long text that several articles could point to
        keep = _main_lines(lines, marked or {0})
    whole = {line.section for line, kept in zip(lines, keep) if kept and line.text}
    whole |= {sections[section][1] for section in whole}
    whole.discard(0)
    texts = []
    below = None  # the section of the main text that follows
    for line, kept in zip(reversed(lines), reversed(keep)):
        if line.text:
            kept = kept or line.section in whole or (line.heading and line.section == below)
            below = line.section if kept else None
            if kept:
                texts.append(line.text)
    return " ".join(reversed(texts))


@F.pandas_udf(T.StringType())
def extract_main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The main text of each page as one line."""
    for batch in pages:
        yield batch.map(main_text, na_action=None)
