"""Extract the visible text of an HTML page as blocks, each with its tag path.

The parser makes a single pass and accepts any input, including unclosed, unmatched and truncated
tags.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    """p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption table
    caption thead tbody tfoot tr th td details summary hr""".split()
)
_CONTAINER_TAGS = set(
    "div section article main center nav aside header footer form fieldset dialog menu".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = set(
    "template svg canvas object audio video select button label".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6"), _BLOCK_TAGS),
}

# Keywords in tags, roles, classes and ids that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu toolbar topbar breadcrumb breadcrumbs pagination
    header masthead banner footer contentinfo copyright disclaimer
    aside sidebar complementary related recommended trending share social
    notice announcement alert cookie cookies consent gdpr dialog modal popup
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    form search login signup subscribe newsletter comment comments reply replies""".split()
)
# Keywords that indicate the main content.
_CONTENT_KEYWORDS = set("main content article post entry story".split())
# Keywords that mark a class as a modifier or metadata, as in "has-sidebar" or "tag-social".
_QUALIFIER_KEYWORDS = set("has with without no open closed layout tag category".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({"|".join(_RAW_TEXT_TAGS)})(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1(?![\w-])[^>]*>?|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
    |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# No code point needs this many digits, and Python refuses to parse integers with thousands of them.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

BLOCK_SCHEMA = """struct<
    path: struct<id: int, tag: string, region: string, container: int, outer: int>,
    text: string, n_link_chars: int>"""


class TagPath(NamedTuple):
    """A root-to-leaf path of block elements and their classes, with an id unique within its page.

    ``container`` is the path id of the enclosing container, where a whole article counts as one
    container, and ``outer`` is the path id of its parent container. ``region`` is the page region
    inferred from the markup: ``article``, ``main``, ``page``, or a boilerplate type.
    """

    id: int = 0
    tag: str = "body"
    region: str = "page"
    container: int = 0
    outer: int = -1


class _Element(NamedTuple):
    tag: str
    path: TagPath
    in_link: bool
    is_unseen: bool


def extract_text_blocks(html: str) -> list[tuple[TagPath, str, int]]:
    """Return each block's tag path, whitespace-normalized text and link character count."""
    parser = _BlockParser()
    tokens = _MARKUP_PATTERN.split(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    )
    parser.add_text(tokens[0].removeprefix("\N{BYTE ORDER MARK}"))
    for closing_slash, tag, attributes, text in zip(
        *(tokens[i::5] for i in range(2, 6)), strict=True
    ):
        if tag and closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[tuple[TagPath, str, int]] = []
        self._stack = [_Element("body", TagPath(), False, False)]
        self._n_open: Counter[str] = Counter()
        self._paths: dict[tuple, TagPath] = {}
        self._pieces: list[str] = []
        self._n_link_chars = 0

    def add_text(self, text: str) -> None:
        if not (element := self._stack[-1]).is_unseen:
            self._pieces.append(text := unescape(text))
            self._n_link_chars += len(text) if element.in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._stack[-1].path, text, min(self._n_link_chars, len(text)))
                )
            self._pieces, self._n_link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                innermost := self._stack[-1].path.tag, ()
            ):
                self.close(innermost)
        elif tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes[-1:] == "/"
            and tag != "a"
        ):
            return
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        _, path, in_link, skip_text = self._stack[-1]
        if tag in _BLOCK_TAGS:
            if (path_key := (path.id, tag, keywords)) not in self._paths:
                self._paths[path_key] = _extend_path(
                    path, len(self._paths) + 1, tag, keywords
                )
            path = self._paths[path_key]
        elif keywords & _BOILERPLATE_KEYWORDS and path.tag not in _PROSE_TAGS:
            is_hidden = True
        skip_text = skip_text or is_hidden or tag in _IGNORED_TAGS
        self._stack.append(_Element(tag, path, in_link or tag == "a", skip_text))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = (
        f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    )
    word_sets = [
        set(map(str.lower, _WORD_PATTERN.findall(label))) for label in labels.split()
    ]
    keywords = frozenset(
        word for words in word_sets if not words & _QUALIFIER_KEYWORDS for word in words
    )
    return keywords, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def _extend_path(
    parent: TagPath, path_id: int, tag: str, keywords: frozenset[str]
) -> TagPath:
    boilerplate_type = (
        tag
        if tag in _BOILERPLATE_KEYWORDS
        else min(keywords & _BOILERPLATE_KEYWORDS, default=None)
    )
    region = _classify_region(parent.region, tag, boilerplate_type)
    if region == "page" and keywords & _CONTENT_KEYWORDS:
        region = "main"
    if tag in _CONTAINER_TAGS and not parent.region.startswith("article"):
        return TagPath(path_id, tag, region, path_id, parent.container)
    return TagPath(path_id, tag, region, parent.container, parent.outer)


def _classify_region(parent_region: str, tag: str, boilerplate_type: str | None) -> str:
    """Return the region of an element nested in ``parent_region``.

    Descendants inherit a boilerplate region, with exceptions for the headline in an article's
    header and for sites that wrap the whole page in a form. An article nested in another article
    is treated as a comment.
    """
    if tag == "main" and parent_region != "article":
        return "main"
    if parent_region in ("main", "article") and boilerplate_type == "header":
        parent_region += " header"
    if (
        parent_region == "article header"
        and tag in ("h1", "h2")
        or (parent_region, tag) == ("main header", "h1")
    ):
        return parent_region.removesuffix(" header")
    if parent_region not in ("page", "main", "article") and (parent_region, tag) != (
        "form",
        "article",
    ):
        return parent_region
    if tag == "article" and not boilerplate_type:
        return "comment" if parent_region == "article" else "article"
    return boilerplate_type or parent_region
