"""Parse HTML into leaf blocks of visible text, each with the context inherited from its ancestors."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span strike"
    " strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header"
    " login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" and "tag-cookies" do not indicate the element's own role.
_QUALIFIER = re.compile(r"(?:^|\s)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# These references are not valid code points, and a few thousand digits would exceed Python's int conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

# Article marker levels, from weakest to strongest.
UNMARKED, BY_NAME, BY_MAIN, BY_ARTICLE = range(4)


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements."""

    parent: str = "body"
    ancestors: frozenset[str] = frozenset()
    furniture: bool = False
    article: int = UNMARKED
    link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    setting: ElementContext


def read_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html or "").removeprefix("\ufeff")
    )
    parser.close()
    return parser.blocks


@lru_cache(maxsize=4096)
def _enter_element(
    outer: ElementContext, tag: str, names: str, hidden: bool
) -> tuple[ElementContext, bool]:
    """Return the context inside an element and whether the element starts a new block."""
    if hidden or outer.unseen or tag in _IGNORED_TAGS:
        return (
            outer._replace(
                parent=outer.parent if tag in _INLINE_TAGS else tag, unseen=True
            ),
            False,
        )
    words = {word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))}
    is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    if tag in _INLINE_TAGS:
        return (
            outer._replace(
                link=outer.link or tag == "a",
                furniture=outer.furniture or is_boilerplate,
            ),
            is_boilerplate,
        )
    article_level = {"article": BY_ARTICLE, "main": BY_MAIN}.get(
        tag, BY_NAME if words & _ARTICLE_WORDS else UNMARKED
    )
    # <main> resets the boilerplate flag: its ancestors are layout wrappers, even if they are forms or named "sidebar".
    is_boilerplate = tag != "main" and (is_boilerplate or outer.furniture)
    ancestors = outer.ancestors | {
        tag if tag.isalpha() and len(outer.ancestors) < 32 else "other"
    }
    return (
        ElementContext(
            tag,
            ancestors,
            is_boilerplate,
            max(article_level, outer.article),
            outer.link,
        ),
        True,
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._setting = ElementContext()
        # Stack of open elements as (tag, outer context, is_block).
        self._open: list[tuple[str, ElementContext, bool]] = []
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        parent = self._setting.parent
        ends_paragraph = (
            parent == "p" and tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        )
        if ends_paragraph or (parent == tag and tag in _CLOSED_BY_SIBLING):
            self.handle_endtag(parent)
        names, hidden = "", False
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                names += f" {value or ''}"
            hidden = (
                hidden
                or name == "hidden"
                or (name == "style" and bool(_HIDDEN_STYLE.search(value or "")))
            )
        inner, is_block = _enter_element(self._setting, tag, names, hidden)
        if is_block:
            self._end_block()
        self._open.append((tag, self._setting, is_block))
        self._open_tags[tag] += 1
        self._setting = inner

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, outer, is_block = self._open.pop()
            if is_block:
                self._end_block()
            self._open_tags[closed_tag] -= 1
            self._setting = outer

    def handle_data(self, data: str) -> None:
        if not self._setting.unseen:
            self._pieces.append(data)
            if self._setting.link:
                self._linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._setting)
                )
            self._pieces, self._linked = [], 0
