"""Tokenise HTML, including malformed markup, into a well-nested stream of block tags and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

OPEN, CLOSE, BLOCK = range(3)
# Appended to an element's label when its tag or attributes identify it as boilerplate.
BOILERPLATE_MARKER = "!"

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_SPACING_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Maps a start tag to the open elements it implicitly closes. Unclosed paragraphs and headings are handled separately.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
# Keywords in a class, id or role that indicate boilerplate such as menus, notices, ads and comments.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names with these prefixes describe state or topic (e.g. `has-sidebar`), so they do not indicate boilerplate.
_QUALIFIERS = frozenset(["has", "no", "with", "without", "is", "tag", "category"])
_MAX_DEPTH = 64
# These tags distinguish an article from surrounding boilerplate, so like boilerplate they are emitted at any depth.
_ARTICLE_TAGS = frozenset(["main", "article", "h1"])


class Block(NamedTuple):
    """The text between two block tags and the number of its characters that are inside links."""

    text: str
    n_link_chars: int


def tokens(page: str) -> Iterator[tuple[int, str | Block | None]]:
    """Yield `(OPEN, label)`, `(CLOSE, None)` and `(BLOCK, block)` tokens in document order, closing every element.

    Scripts, styles, comments and the title are dropped. Inline markup is stripped from the text, character references
    are decoded and whitespace is collapsed. Elements nested more than 64 levels deep are unwrapped, preserving their
    text. Boilerplate elements and article tags are exempt and are emitted at any depth.
    """
    open_tags = []
    emitted_flags = []
    open_counts = Counter()

    def close_innermost() -> Iterator[tuple[int, None]]:
        if emitted_flags.pop():
            yield CLOSE, None
        open_counts[open_tags.pop()] -= 1

    for block, is_closing, tag, attributes in _iter_block_tags(page):
        if block:
            yield BLOCK, block
        if is_closing:
            target_count = open_counts[tag] - 1
            while 0 <= target_count < open_counts[tag]:
                yield from close_innermost()
        elif tag not in _PAGE_TAGS and not (tag == "svg" and attributes.endswith("/")):
            tags_to_close = _IMPLICIT_CLOSE_RULES.get(tag, ())
            while open_tags and (
                open_tags[-1] == "p"
                or open_tags[-1] in _HEADINGS
                or open_tags[-1] in tags_to_close
            ):
                yield from close_innermost()
            open_tags.append(tag)
            open_counts[tag] += 1
            label = _build_label(tag, attributes, open_counts["article"] > 0)
            emitted_flags.append(len(open_tags) <= _MAX_DEPTH or not _is_neutral(label))
            if emitted_flags[-1]:
                yield OPEN, label
    while open_tags:
        yield from close_innermost()


def _is_neutral(label: str) -> bool:
    return (
        not label.endswith(f" {BOILERPLATE_MARKER}")
        and label.partition(" ")[0] not in _ARTICLE_TAGS
    )


def _iter_block_tags(page: str) -> Iterator[tuple[Block | None, bool, str, str]]:
    """Yield `(preceding_block, is_closing, tag, attributes)` for each block tag, ending with a synthetic `</html>`."""
    fragments, n_link_chars, in_link = [], 0, False
    parts = _MARKUP.split(page) + [None, "/", "html", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append(html.unescape(text))
            n_link_chars += len(fragments[-1]) if in_link else 0
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in _SPACING_TAGS:
            fragments.append(" ")
        elif tag and tag not in _INLINE_TAGS:
            text = " ".join("".join(fragments).split())
            yield Block(text, min(n_link_chars, len(text))) if text else None, bool(
                closing
            ), tag, attributes
            fragments = []
            n_link_chars = 0
            in_link = in_link and not closing


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag, the words in its first class, id or role, and the boilerplate marker if needed."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    names = [
        words
        for name in names
        if (words := [word.lower() for word in _NAME_WORD.findall(name)])
    ]
    boilerplate_hints = {
        word for words in names if words[0] not in _QUALIFIERS for word in words
    } & _BOILERPLATE_WORDS
    boilerplate_hints |= {tag} & _BOILERPLATE_TAGS
    if in_article:
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    label_parts = [
        "main" if attrs.get("role") == "main" else tag,
        *["-".join(words) for words in names[:1]],
    ]
    return " ".join(
        [*label_parts, BOILERPLATE_MARKER]
        if boilerplate_hints or is_hidden
        else label_parts
    )
