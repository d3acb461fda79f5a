"""Extracts the main text of web pages by scoring their element tree.

Each paragraph passes points for its length and commas to all elements around
it, half as many with each step up, less the share of its text that is links.
The element with the most points holds the article; neighbours that read like
text join it, and an ``article`` or ``main`` around it shows where it ends. What
pages carry beside an article is cut out by element, role and class name, but no
name can cut out most of a page.

Defined results: null, empty and text-free pages give an empty string; broken
or cut-off markup is read as far as it goes, as browsers do; a page of one
short line is that line; repeated pages give repeated rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "br", "img", "wbr", "input"}
#: An opening tag ends an open element of the same group, up to the next of its owners.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})

BESIDE = {"nav", "footer", "aside", "button", "menu", "dialog"}
BESIDE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alertdialog", "alert",
                "menu", "menubar", "form"}
_PREFIX = (r"(?:(?:site|page|main|top|global|primary|secondary|left|right|user|reader|article|post|blog|google|text|box)"
           r"[-_]?)?")
_COMMENTS_NAME = re.compile(_PREFIX + r"(?:comments?|commentlist|disqus|replies|respond)(?:[-_].*)?", re.I)
_ADVERT_NAME = re.compile(_PREFIX + r"(?:ads?|adsense|advert\w*|outbrain|promo\w*|sponsor\w*|taboola)(?:[-_].*)?", re.I)
_BESIDE_NAME = re.compile(
    _PREFIX + r"(?:banner|breadcrumbs?|consent|cookies?|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|notification|pager|pagination|popup|related|share|sharing|sidebar|social|subscribe|toolbar|"
    r"widget)(?:[-_].*)?", re.I)
#: Names of the part that holds an article's own title.
_TITLE_NAME = re.compile(r"(?:article|post|blog)[-_]?header(?:[-_].*)?", re.I)
_ARTICLE = {"article", "main"}
_TEXT = {"p", "pre", "blockquote"}


class _Page:
    """The element tree as parallel lists in opening order, and its text blocks."""

    def __init__(self, html: str):
        self.tag, self.parent, self.beside, self.hidden, self.last = ["#page"], [0], [False], [False], [0]
        self.doubtful: list[tuple[int, int]] = []  # forms and elements named like a side part; articles around them
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of links
        self._open, self._held = [0], Counter()  # open elements, and how many of each tag
        self._text: list[str] = []
        self._linked, self._length = 0, 0
        self._read(html)

    def _read(self, html: str) -> None:
        at, end = 0, len(html)
        cut = _CUT_OFF.search(html, max(0, html.rfind("<")))
        if cut:
            end = cut.start()
        while at < end:
            token = _TOKEN.search(html, at, end)
            self._add(html[at:token.start() if token else end])
            if not token:
                break
            at, name = token.end(), (token[2] or "").lower()
            if not name:
                continue
            if token[1]:
                self._close(name)
            elif name in RAW:
                close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(html, at, end)
                at = close.end() if close else end
            else:
                self._start(name, token[3])
        self._flush()
        self._pop_to(0)
        self._settle_doubts()

    def _settle_doubts(self) -> None:
        """A form or a part with a telling name stands beside the article unless
        it holds most of the page's text and no article stands outside of it, or
        is a form that holds an article. Some pages are written inside a single
        form, or a single widget."""
        own = self._sums(lambda text, linked: len(text) * (1 - linked))
        articles = [0, *accumulate(tag in _ARTICLE and not aside for tag, aside in zip(self.tag, self.beside))]
        end = 0
        for i, around in self.doubtful:
            last = self.last[i]
            inside = articles[last] - articles[i]
            most = 2 * (own[last] - own[i]) > own[-1] and articles[-1] == inside + around
            if i < end or most or (self.tag[i] == "form" and inside):
                continue
            end = last
            self.beside[i:last] = [True] * (last - i)

    def _sums(self, worth) -> list[float]:
        """Running sums over the elements of what their text outside side parts is worth."""
        own = [0.0] * len(self.tag)
        for owner, text, linked in self.blocks:
            if not self.beside[owner]:
                own[owner] += worth(text, linked)
        return [0.0, *accumulate(own)]

    def _add(self, text: str) -> None:
        held = self._held
        if text and not self.hidden[self._open[-1]] and not (held["form"] and held["label"]):
            text = unescape(text) if "&" in text else text
            self._text.append(text)
            if not text.isspace():
                self._length += len(text)
                if held["a"]:
                    self._linked += len(text)

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            owner = next(i for i in reversed(self._open) if self.tag[i] not in INLINE)
            self.blocks.append((owner, text, self._linked / max(1, self._length)))
        self._text, self._linked, self._length = [], 0, 0

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self.last[element] = len(self.tag)
            self._held[self.tag[element]] -= 1

    def _end_open(self, ended: set[str], owners: set[str]) -> None:
        depth = len(self._open) - 1
        while depth > 0 and any(self._held[tag] for tag in ended):
            tag = self.tag[self._open[depth]]
            if tag in ended:
                self._pop_to(depth)
            elif tag in owners:
                return
            depth -= 1

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self._flush()
            self._end_open(*_PARAGRAPH)
            if name in ENDS:
                self._end_open(*ENDS[name])
        elif name == "br":
            self._text.append(" ")
        if name in VOID:
            return
        parent, element = self._open[-1], len(self.tag)
        sure, doubtful, advert = self._standing(name, attributes)
        self.tag.append(name)
        self.parent.append(parent)
        self.beside.append(self.beside[parent] or sure)
        self.hidden.append(self.hidden[parent] or (advert and name in INLINE))
        self.last.append(0)
        if doubtful:
            self.doubtful.append((element, self._held["article"] + self._held["main"]))
        self._open.append(element)
        self._held[name] += 1

    def _standing(self, name: str, attributes: str) -> tuple[bool, bool, bool]:
        """Whether an element surely stands beside the article, whether it may,
        and whether it is an advert."""
        in_article = self._held["article"] or self._held["main"]
        if name in BESIDE:
            return True, False, False
        if name == "header":  # an article's own header holds its title
            return not in_article, False, False
        if name in _ARTICLE or name in ("html", "body") or not attributes.strip():
            return name == "article" and bool(re.search(r"comment", attributes, re.I)), name == "form", False
        named = False
        for key, value in _NAMED.findall(attributes):
            words = value.strip("\"'").split()
            if key.lower() == "role":
                if BESIDE_ROLES.intersection(w.lower() for w in words):
                    return True, False, False
            elif any(_COMMENTS_NAME.fullmatch(w) for w in words):
                return True, False, False
            elif any(_ADVERT_NAME.fullmatch(w) for w in words):
                return True, False, True
            else:
                named |= any(_BESIDE_NAME.fullmatch(w) and not _TITLE_NAME.fullmatch(w) for w in words)
        return False, named or name == "form", False

    def _close(self, name: str) -> None:
        if name not in INLINE:
            self._flush()
        if self._held[name]:
            depth = len(self._open) - 1
            while self.tag[self._open[depth]] != name:
                depth -= 1
            self._pop_to(depth)

    def _points(self) -> list[float]:
        points = [0.0] * len(self.tag)
        for owner, text, linked in self.blocks:
            if not self.beside[owner]:
                worth = (min(1.0, len(text) / 25) + text.count(",") + min(3.0, len(text) / 100)) * (1 - linked)
                points[self.parent[owner] if self.tag[owner] in _TEXT or self.tag[owner] == "li" else owner] += worth
        for element in range(len(points) - 1, 0, -1):
            points[self.parent[element]] += points[element] / 2
        return points

    def article(self) -> str:
        points = self._points()
        best = max(range(len(points)), key=lambda i: (points[i], i))
        if not points[best]:
            return "\n".join(text for owner, text, linked in self.blocks if not self.beside[owner] and linked < 1)
        inside = [False] * len(points)
        for i in self._chosen(best):
            inside[i:self.last[i]] = [True] * (self.last[i] - i)
        return "\n".join(text for owner, text, _ in self.blocks if inside[owner] and not self.beside[owner])

    def _chosen(self, best: int) -> list[int]:
        """The elements whose text makes the article."""
        children = defaultdict(list)
        for element in range(1, len(self.tag)):
            children[self.parent[element]].append(element)
        size, linked = self._sums(lambda text, share: len(text)), self._sums(lambda text, share: len(text) * share)

        def reads_like_text(element: int) -> bool:
            n = size[self.last[element]] - size[element]
            return n > 0 and (linked[self.last[element]] - linked[element]) / n < 0.33

        marked, at = 0, best
        while at:
            marked = at if self.tag[at] in _ARTICLE else marked
            at = self.parent[at]
        if marked:
            # Several articles may stand side by side, as posts do.
            return [marked, *(i for i in children[self.parent[marked]] if self.tag[i] == "article" and reads_like_text(i))]
        # No element is marked as the article: neighbours with text join, at
        # each level up to the element that holds every paragraph.
        chosen, at, top = [best], best, self._holder_of_paragraphs(self.parent[best])
        while at != top:
            chosen += [i for i in children[self.parent[at]] if i != at and reads_like_text(i)]
            at = self.parent[at]
        return chosen

    def _holder_of_paragraphs(self, element: int) -> int:
        """The lowest element around ``element`` that holds all paragraphs of text."""
        for owner, text, linked in self.blocks:
            if self.tag[owner] in _TEXT and len(text) >= 25 and linked < 0.33 and not self.beside[owner]:
                while not element <= owner < self.last[element]:
                    element = self.parent[element]
        return element


def main_text(html: str | None) -> str:
    return _Page(html).article() if html else ""


def text_of(html: Column) -> Column:
    """The main text of a column of pages."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    extract.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(extract, "string").asNondeterministic()(html.cast("string"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): each page's article, its blocks in page
    order on lines of their own."""
    return pages.select("page_id", "url", text_of(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
