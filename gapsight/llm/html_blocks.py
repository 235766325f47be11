"""Parse an HTML page into text blocks and score the containers that hold them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id\s*=|role|hidden|style", re.IGNORECASE)
# Eight digits already exceed the highest code point, and int() rejects thousands of digits.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_IMPLIED_TAGS = frozenset("body head html".split())

# Words in a class, id or role that mark an element as boilerplate, content or the article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("body content main text".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Words that mark a name such as "has-sidebar" as a layout modifier, which is ignored.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_ARTICLE_ELEMENT_BONUS = 2.5
_ARTICLE_NAME_BONUS = 2
_CONTENT_BONUS = 1.5


@dataclass(slots=True)
class Container:
    """A candidate main content element, spanning the page's ``blocks[first:end]``.

    ``path`` hashes the tag and first class (digits removed) of the element and its ancestor
    containers, so it is stable across pages rendered from the same template.
    """

    path: int
    parent: Container | None
    bonus: float
    best_bonus_around: float
    first: int
    end: int = 0
    prose: float = 0

    @property
    def score(self) -> float:
        """Non-link characters minus link characters, weighted by depth and markup."""
        return self.prose * self.bonus

    @property
    def passed_up(self) -> float:
        """The prose score propagated to the parent.

        A section of an element marked up as content propagates its full score. Any other container
        propagates half, so its parent ranks highest only if no child holds most of the text.
        """
        is_content_section = self.best_bonus_around >= max(self.bonus, _CONTENT_BONUS)
        return self.prose if is_content_section else self.prose / 2


class _OpenElement(NamedTuple):
    tag: str
    offset: int
    container: Container
    block_depth: int
    is_hidden: bool
    in_article: bool


class Page:
    """The text ``blocks`` and ``containers`` of a parsed page, with boilerplate removed.

    Like a browser, the parser tolerates missing and unmatched end tags. It runs in linear time.
    Elements starting at ``wrapper_offsets`` are exempt from the name and form boilerplate rules.
    """

    def __init__(self, html: str, wrapper_offsets: Collection[int] = ()) -> None:
        root = Container(path=0, parent=None, bonus=1, best_bonus_around=1, first=0)
        self.blocks: list[str] = []
        self.containers = [root]
        self._wrappers = wrapper_offsets
        self._shows_article = False
        self._around_hidden_article: set[int] = set()
        self._stack = [_OpenElement("", -1, root, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0

        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes, markup.start())
        self._add_text(html[position:])
        self._end_block()
        self._close(1)
        root.end = len(self.blocks)

    @classmethod
    def of(cls, html: str) -> Page:
        """Parse ``html``, reparsing if its only article was inside apparent boilerplate.

        Some sites wrap the whole page in a form or a class such as "content-sidebar-wrap". These
        wrappers are detected by the ``main`` element, or the article with an ``h1``, they contain.
        """
        page = cls(html)
        if page._shows_article or not page._around_hidden_article:
            return page
        return cls(html, page._around_hidden_article)

    def best(self) -> Container | None:
        """Return the first container with the highest score, or None if no score is positive."""
        best = max(self.containers, key=lambda container: container.score)
        return best if best.score > 0 else None

    def text_at(self, path: int) -> str | None:
        """Return the text of the containers matching ``path``, or None if there are none.

        Containers that are mostly links are skipped, unless no match has a positive score.
        """
        matches = [container for container in self.containers if container.path == path]
        if not matches:
            return None
        selected = [
            container for container in matches if container.score > 0
        ] or matches
        return " ".join(
            block for c in selected for block in self.blocks[c.first : c.end]
        )

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._parts.append(unescape(_NUMERIC_REFERENCE.sub(r"&#\1", text)))
            if self._depths["a"]:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if not self._parts:
            return
        if block := " ".join("".join(self._parts).split()):
            self.blocks.append(block)
            self._stack[-1].container.prose += len(block) - 2 * self._linked
        self._parts, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str, offset: int) -> None:
        stack, is_block = self._stack, tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            enclosing_tag = stack[stack[-1].block_depth].tag
            if (
                enclosing_tag == "p"
                or enclosing_tag == tag
                and tag in _SIBLING_CLOSED_TAGS
            ):
                self._close(stack[-1].block_depth)
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or not is_block
            and attributes.endswith("/")
        ):
            return

        _, _, container, block_depth, is_hidden, in_article = stack[-1]
        if not is_hidden:
            first_class, words, is_hidden = _parse_attributes(attributes)
            is_hidden |= _is_boilerplate(
                tag, words, in_article, offset in self._wrappers
            )
            if tag in _CONTAINER_TAGS and not is_hidden:
                container = self._add_container(container, tag, first_class, words)
                self._shows_article |= tag in ("article", "main") or bool(
                    words & _ARTICLE_WORDS
                )
        depth = len(stack)
        self._depths[tag].append(depth)
        in_article |= tag == "article"
        block_depth = depth if is_block else block_depth
        stack.append(
            _OpenElement(tag, offset, container, block_depth, is_hidden, in_article)
        )
        is_article_marker = tag == "main" or tag == "h1" and in_article
        if is_hidden and is_article_marker and not self._around_hidden_article:
            self._around_hidden_article = {element.offset for element in stack}

    def _add_container(
        self, parent: Container, tag: str, first_class: str, words: set[str]
    ) -> Container:
        bonus = 1.0
        if tag == "article":
            bonus = _ARTICLE_ELEMENT_BONUS
        elif tag == "main" or words & _CONTENT_WORDS:
            bonus = _CONTENT_BONUS
        elif words & _ARTICLE_WORDS:
            bonus = _ARTICLE_NAME_BONUS
        max_ancestor_bonus = max(parent.bonus, parent.best_bonus_around)
        path = xxhash.xxh64_intdigest(f"{tag}.{first_class}".encode(), parent.path) >> 1
        self.containers.append(
            Container(path, parent, bonus, max_ancestor_bonus, len(self.blocks))
        )
        return self.containers[-1]

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths := self._depths[tag]:
            can_close_blocks = (
                tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS or tag == "a"
            )
            if can_close_blocks or depths[-1] > self._stack[-1].block_depth:
                self._close(depths[-1])

    def _close(self, depth: int) -> None:
        """Close all open elements at ``depth`` or deeper."""
        stack = self._stack
        while len(stack) > depth:
            container = stack[-1].container
            if container is not stack[-2].container:
                self._end_block()
                container.end = len(self.blocks)
                container.parent.prose += container.passed_up
            self._depths[stack.pop().tag].pop()


def _is_boilerplate(
    tag: str, words: set[str], in_article: bool, is_wrapper: bool
) -> bool:
    markers = {tag} & _NON_CONTENT_TAGS
    markers = (
        markers - {"form"} if is_wrapper else markers | (words & _BOILERPLATE_WORDS)
    )
    if in_article or words & _ARTICLE_WORDS:
        # Keep an article's own header, which contains its title.
        markers.discard("header")
    return bool(markers)


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return the first class without digits, the words in class, id and role, and a hidden flag."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", set(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    words = set()
    for name in (*classes, values.get("id", ""), values.get("role", "")):
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if not parts & _LAYOUT_WORDS:
            words |= parts
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in values.get("style", "").replace(" ", "")
    )
    return re.sub(r"\d+", "", classes[0]) if classes else "", words, is_hidden
