"""The main text of web pages, by the distribution of text over their lines.

A page is stripped to lines of text, one for each block of its markup. A line
weighs as much as the text it holds, lines of links nothing; menus, notices,
adverts and the like are left out beforehand. Sums over a sliding window of
lines then rise where the article begins (the surge) and fall to nothing where
it ends (the dive). Lists of links may part an article, so stretches in the same
element belong together; all text from the first surge to the last dive is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
#: Text within an article or main element counts this many times.
ARTICLE_WEIGHT = 2

#: Elements whose content is no text of the page; without an end tag, the first four go on to the page's end and others are empty.
TO_THE_END = frozenset("script style iframe textarea".split())
HIDDEN = re.compile(r"<!--|<(script|style|iframe|textarea|title|noscript|template|svg|object|select|math|canvas|audio|video)(?=[\s/>])", re.I)
#: A quote only counts behind an equals sign, as in browsers; a stray one cannot swallow the page.
_ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?/][^>]*>")
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|aria-hidden|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: A start tag of the key ends an open element of the values.
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog button".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Words in a class, id or role that name something other than the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus disclaimer footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notification pagination popup promo promotion recommended related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Layout words after which the next word does not name the element itself, as in "with-sidebar".
LAYOUT_WORDS = frozenset(("with", "has", "no", "without"))
#: Words that leave the meaning of one of the above as it is, as in "site-footer"; others change it, as in "share-price".
PLAIN_WORDS = frozenset(
    "area article articles bar block blog body bottom box button buttons col column container desktop entry fixed form global group "
    "inline inner item items js layout left link links list main mobile module outer page panel popular post posts primary reader row "
    "secondary section site sticky stories story text the top right user wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@dataclass
class Line:
    """A block's text, whether it is boilerplate, whether it lies in an article element, and how much of it is links."""

    text: str
    boilerplate: bool
    in_main: bool
    link_chars: int
    path: tuple[int, ...]  # the numbers of the elements around it, the outermost first
    form: int  # the number of the form around it, or 0
    tag: str  # the innermost element around it


def names_other_content(token: str, in_main: bool) -> bool:
    """Whether a class, id or role names a menu, notice, advert or the like, and says nothing else."""
    found, before = False, ""
    for word in map(str.lower, WORD.findall(token)):
        if word in BOILERPLATE_WORDS or (word == "header" and not in_main):
            if before in LAYOUT_WORDS:
                return False
            found = True
        elif len(word) > 2 and word not in PLAIN_WORDS and word not in LAYOUT_WORDS and not word.isdigit():
            return False
        before = word
    return found


def without_hidden(page: str) -> str:
    """The page without comments, scripts and other elements whose content is no text."""
    out, at, unclosed, tags_end = [], 0, set(), page.rfind(">") + 1
    while opening := HIDDEN.search(page, at):
        tag = (opening[1] or "").lower()
        out.append(page[at : opening.start()])
        start_tag = TAG.match(page, opening.start(), tags_end) if tag else None
        if tag in unclosed:
            end = None
        elif not tag:
            end = re.compile("-->").search(page, opening.end())
        elif start_tag and start_tag[0].endswith("/>") and tag in ("svg", "math"):
            end = start_tag
        else:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, opening.end())
        if end is None and (not tag or tag in TO_THE_END):
            return "".join(out)
        if end is None:
            unclosed.add(tag)
        out.append(" ")
        at = end.end() if end else start_tag.end() if start_tag else opening.end()
    return "".join([*out, page[at:]])


def names_boilerplate(tag: str, attributes: str, in_main: bool, by_name: bool) -> bool:
    """Whether an element holds a menu, notice, advert, comment section or the like."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_main):
        return True
    if tag in ("html", "head", "body") or not attributes:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style":
            if "display:none" in value.replace(" ", "").lower():
                return True
            continue
        if by_name and any(names_other_content(token, in_main) for token in value.split()):
            return True
    return False


def split_lines(page: str, by_name: bool = True) -> list[Line]:
    """The page's text in blocks, white space collapsed and character references decoded.

    Unless ``by_name``, only elements and attributes with a fixed meaning mark
    boilerplate, not the words that classes and ids are made of.
    """
    page = without_hidden(page)
    lines: list[Line] = []
    parts: list[str] = []
    link_chars = 0
    stack: list[tuple[str, bool, bool]] = []  # tag, boilerplate from here on, within an article from here on
    path: list[int] = []  # a number for each element of the stack
    opened = form = 0
    boilerplate = in_main = False
    links = 0
    open_tags: Counter[str] = Counter()

    def end_line() -> None:
        nonlocal link_chars
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            lines.append(Line(text, boilerplate, in_main, link_chars, tuple(path), form, stack[-1][0] if stack else ""))
        parts.clear()
        link_chars = 0

    def restore() -> None:
        nonlocal boilerplate, in_main, form
        boilerplate, in_main = stack[-1][1:] if stack else (False, False)
        del path[len(stack) :]
        form = form if form in path else 0

    at = 0
    for m in TAG.finditer(page, 0, page.rfind(">") + 1):
        if m.start() > at:
            parts.append(page[at : m.start()])
            link_chars += links and len(parts[-1].strip())
        at = m.end()
        closing, tag, attributes = m.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = not closing
        hides = tag not in VOID and not closing and names_boilerplate(tag, attributes, in_main, by_name)
        if tag in INLINE and not hides and not open_tags[tag]:
            continue
        end_line()
        if tag in VOID:
            continue
        if closing:
            if open_tags[tag]:
                ended = ""
                while ended != tag:
                    ended = stack.pop()[0]
                    open_tags[ended] -= 1
                restore()
            continue
        ended = ENDS_ITEM.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
        if stack and stack[-1][0] in ended:
            open_tags[stack.pop()[0]] -= 1
            restore()
            hides = names_boilerplate(tag, attributes, in_main, by_name)
        boilerplate, in_main = boilerplate or hides, in_main or tag in MAIN_TAGS
        stack.append((tag, boilerplate, in_main))
        open_tags[tag] += 1
        opened += 1
        path.append(opened)
        form = form or (opened if tag == "form" else 0)
    parts.append(page[at:])
    end_line()
    hide_forms(lines)
    return lines


def hide_forms(lines: list[Line]) -> None:
    """Make forms boilerplate, but for one that holds half of the page's text or more: it wraps the article."""
    sizes = Counter()
    for line in lines:
        if not line.boilerplate:
            sizes[line.form] += len(line.text)
    total = sizes.total()
    for line in lines:
        line.boilerplate |= line.form > 0 and 2 * sizes[line.form] < total


def weigh_lines(lines: list[Line]) -> np.ndarray:
    """Text lengths, nil for lines of links, and more within an article element."""
    counts = lambda x: 2 * x.link_chars <= len(x.text)
    return np.array([len(x.text) * (ARTICLE_WEIGHT if x.in_main else 1) if counts(x) else 0 for x in lines], np.int64)


def find_stretches(weights: np.ndarray) -> list[tuple[int, int]]:
    """First and last weighted line of each stretch between a surge and the next dive."""
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of each line and those that follow it
    live = np.concatenate([[False], sums > 0, [False]])
    held = [a + np.flatnonzero(weights[a:b]) for a, b in zip(np.flatnonzero(live[1:] & ~live[:-1]), np.flatnonzero(~live[1:] & live[:-1]))]
    return [(int(h[0]), int(h[-1])) for h in held]


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none.

    If all text lies in elements whose names speak against it, names are not
    heeded.
    """
    return choose_text(split_lines(page)) or choose_text(split_lines(page, by_name=False)) if page else ""


def choose_text(lines: list[Line]) -> str:
    """The text from the article's first surge to its last dive."""
    lines = [line for line in lines if not line.boilerplate]
    weights = weigh_lines(lines)
    if not weights.any():
        return ""
    stretches = find_stretches(weights)
    first, last = max(stretches, key=lambda s: weights[s[0] : s[1] + 1].sum())
    around = container(lines[first], lines[last])
    joined = [(a, b) for a, b in stretches if a == first or any(lines[i].path[: len(around)] == around for i in (a, b))]
    first, last = with_linked_edges(lines, joined[0][0], joined[-1][1], around)
    return " ".join(lines[i].text for i in without_teasers(lines, weights, list(range(first, last + 1))))


def with_linked_edges(lines: list[Line], first: int, last: int, around: tuple[int, ...]) -> tuple[int, int]:
    """The range with a headline before it and paragraphs behind it that are links as a whole, and so weigh nothing."""
    while first and lines[first - 1].tag in HEADINGS and lines[first - 1].path[: len(around) - 1] == around[:-1]:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].tag == "p" and lines[last + 1].path[: len(around)] == around:
        last += 1
    return first, last


def container(first: Line, last: Line) -> tuple[int, ...]:
    """The path of the element that holds an article, of which the lines from first to last are the main part."""
    return tuple(a for a, b in zip(first.path[:-1], last.path[:-1]) if a == b)


def without_teasers(lines: list[Line], weights: np.ndarray, kept: list[int]) -> list[int]:
    """The kept lines, less article elements that are lighter than the text around them: those are teasers of other pages."""
    marked = sum(weights[i] for i in kept if lines[i].in_main)
    return [i for i in kept if not lines[i].in_main] if 2 * marked < sum(weights[i] for i in kept) else kept


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """The pages with a column for their main text, which replaces a column of that name.

    A null or empty page has an empty text, as has one without an article.
    Every row stays as it is otherwise, repeated rows included.
    """
    return pages.withColumn(text_column, _main_texts(html_column))
