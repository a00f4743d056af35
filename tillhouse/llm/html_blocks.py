"""Parse an HTML page into text blocks, each tagged with the normalized path of its container."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

ROOT = ""

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*(?<=\d{9})")

# HTML tags grouped by parsing and layout behaviour.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_CONTAINER_TAGS = frozenset("article main div td center".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p"}
_BLOCK_TAGS = (
    _DOCUMENT_TAGS
    | _CONTAINER_TAGS
    | _PROSE_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup hr "
        "li menu nav ol pre section summary table tbody tfoot th thead tr ul".split()
    )
)
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select template svg object canvas audio video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination masthead banner footer contentinfo sidebar "
    "complementary widget related share sharing social cookie cookies consent notice alert modal popup newsletter "
    "subscribe ad ads advert adverts advertisement promo sponsor sponsored comment comments reply replies discussion "
    "topbar aside copyright gdpr login signup".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes such as has-sidebar or tag-social describe an element's context or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Deeper containers are merged into their ancestor at this depth, so that unclosed tags cannot create unbounded paths.
_MAX_PATH_DEPTH = 24
_MAX_PATH_SEGMENT_LENGTH = 120
_PARENT_SHARE = 0.6
_ARTICLE_BONUS = 4.0
_HEADLINE_BONUS = 3.0
_CONTENT_BONUS = 1.5
_HEADLINE_START = 30


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors."""

    tag: str = ""
    path: str = ROOT
    hidden: bool = False
    in_article: bool = False
    in_link: bool = False
    in_prose: bool = False


class Page:
    """A page's text blocks, excluding obvious boilerplate. Malformed markup is handled much as in a browser.

    A path lists the containers from the root down by tag and sorted classes, with digits removed, so that it is
    stable across pages with the same layout. Siblings whose paths would collide are indexed, as in ``/div.col/div[1]``.
    Containers inside an ``<article>`` count as part of it.
    """

    def __init__(self, html: str):
        self._blocks: list[tuple[str, str, int]] = []
        self._bonuses = {ROOT: 1.0}
        self._namesakes: dict[str, dict[object, int]] = defaultdict(dict)
        self._title, self._headline_path = "", None
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._unlinked = 0
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                position = (
                    re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
                    .search(html, position)
                    .start()
                )
                if tag == "title" and not self._title:
                    self._title = " ".join(
                        _unescape_html(html[markup.end() : position]).split()
                    )
            elif tag:
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def choose(self, paths: Sequence[str]) -> str:
        """Return the headline's path if it is in ``paths``, else the first one on this page, else ``best_path()``."""
        if self._headline_path in paths:
            return self._headline_path
        return (
            next((path for path in paths if path in self._bonuses), None)
            or self.best_path()
        )

    def best_path(self) -> str:
        """Return the path that scores highest on non-link text. Paragraphs count double, and nested containers less."""
        scores = Counter({ROOT: 0.0})
        for path, _, weight in self._blocks:
            scores[path] += weight
        for path in sorted(self._bonuses, key=len, reverse=True)[:-1]:
            scores[path.rpartition("/")[0]] += _PARENT_SHARE * scores[path]
        return max(scores, key=lambda path: scores[path] * self._bonuses[path])

    def text(self, path: str) -> str:
        """Join the blocks under ``path`` in document order. Articles nested in an article are skipped as comments."""
        prefix = () if _is_article(path) else f"{path}/"
        return "\n\n".join(
            text
            for block_path, text, _ in self._blocks
            if block_path == path or block_path.startswith(prefix)
        )

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._parts.append(_unescape_html(text) if "&" in text else text)
            self._unlinked += (
                0
                if self._open[-1].in_link
                else len(self._parts[-1].strip(" \t\r\n\xa0|·»>/-"))
            )

    def _end_block(self) -> None:
        """Flush the current block. Link-only blocks outside articles and paragraphs are dropped as menu entries."""
        if self._parts:
            text = " ".join("".join(self._parts).split())
            element = self._open[-1]
            if text and (self._unlinked or element.in_article or element.in_prose):
                self._blocks.append(
                    (
                        element.path,
                        text,
                        self._unlinked * (2 if element.in_prose else 1),
                    )
                )
                if (
                    self._open_tags["h1"]
                    and element.path != ROOT
                    and not self._headline_path
                ):
                    self._note_headline(element.path, text)
            self._parts, self._unlinked = [], 0

    def _note_headline(self, path: str, heading: str) -> None:
        """Record an ``<h1>`` as the headline, unless the page title starts differently, which suggests a site heading."""
        if heading.startswith(self._title[: min(len(heading), _HEADLINE_START)]):
            self._headline_path, self._bonuses[path] = path, max(
                self._bonuses[path], _HEADLINE_BONUS
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close(self._open[-1].tag)
        if tag == "br":
            self._add_text(" ")
        is_self_closing = tag not in _BLOCK_TAGS and f" {attributes}".endswith(
            ('"/', "'/", " /")
        )
        if not (tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or is_self_closing):
            self._open.append(self._element(tag, attributes))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block element."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _element(self, tag: str, attribute_text: str) -> _Element:
        _, path, hidden, in_article, in_link, in_prose = self._open[-1]
        classes, keywords, is_invisible = _parse_attributes(tag, attribute_text)
        is_page_header = (tag == "header" or "header" in keywords) and not (
            in_article or keywords & _CONTENT_WORDS
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )
        hidden = is_invisible or (tag != "main" and (hidden or is_boilerplate))
        is_container = tag == "article" or (
            not in_article
            and (tag in _CONTAINER_TAGS or (tag == "section" and classes))
        )
        if is_container and not hidden and path.count("/") < _MAX_PATH_DEPTH:
            path = self._path_of(path, tag, classes)
            bonus = (
                _CONTENT_BONUS if tag == "main" or keywords & _CONTENT_WORDS else 1.0
            )
            self._bonuses.setdefault(
                path, _ARTICLE_BONUS if tag == "article" and not in_article else bonus
            )
        in_article = in_article or tag == "article"
        in_link = in_link or tag == "a"
        in_prose = in_prose or tag in _PROSE_TAGS
        return _Element(tag, path, hidden, in_article, in_link, in_prose)

    def _path_of(self, parent: str, tag: str, classes: list[str]) -> str:
        """Build a container's path. Siblings with identical classes are treated as one container and share a path."""
        segment = ".".join([tag, *(re.sub(r"[\d/.\[]+", "", name) for name in classes)])
        path = f"{parent}/{segment[:_MAX_PATH_SEGMENT_LENGTH]}"
        sibling_indices = self._namesakes[path]
        index = sibling_indices.setdefault(
            tuple(classes) or len(sibling_indices), len(sibling_indices)
        )
        return f"{path}[{index}]" if index else path


def _parse_attributes(tag: str, text: str) -> tuple[list[str], frozenset[str], bool]:
    """Return an element's sorted classes (falling back to its id), its keywords, and whether it is invisible."""
    if not _RELEVANT_ATTRIBUTE.search(text):
        return [], frozenset(), False
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)
    }
    classes = _DESCRIPTIVE_CLASS.sub("", attributes.get("class", ""))
    # Ignore heading ids: they are generated from the heading text, which may contain words like "cookies" or "menu".
    element_id = "" if tag in _HEADING_TAGS else attributes.get("id", "")
    keywords = re.findall(
        r"[A-Z]?[a-z]+|[A-Z]+", f"{classes} {element_id} {attributes.get('role', '')}"
    )
    is_invisible = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        sorted(set((classes or element_id).lower().split())),
        frozenset(map(str.lower, keywords)),
        is_invisible or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
    )


def _unescape_html(text: str) -> str:
    """Decode character references, truncating long numeric ones first to stay under Python's integer digit limit."""
    return unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))


def _is_article(path: str) -> bool:
    return path.rpartition("/")[2].startswith("article")
