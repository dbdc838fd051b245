"""Tokenize HTML into a flat sequence of tags and text spans, each with a role used for weighting.

Parsing takes linear time in the page size, even for malformed or deeply nested markup.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Standard HTML element names, grouped by how the tokenizer treats them.
_VOID_TAGS = frozenset("area br col embed hr img input param source track wbr".split())
_METADATA_TAGS = frozenset("head meta link base".split())
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes xmp".split()
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address figure figcaption br hr".split()
)
_LIST_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th summary".split()
)
_CONTAINER_TAGS = frozenset(
    "html body div section article main center details fieldset hgroup".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset(
    "nav header footer aside form menu dialog search".split()
)
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | set(
    "button select template svg canvas object audio video".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _LIST_TAGS | _CONTAINER_TAGS | _BOILERPLATE_BLOCK_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr".split())

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager
    header masthead banner footer contentinfo copyright legal
    sidebar aside complementary widget related recommended trending share sharing social
    notice cookie cookies consent gdpr alert dialog modal popup newsletter subscribe signup login
    ad ads adv advert adverts advertisement advertising sponsor sponsored promo
    comment comments reply replies discussion""".split()
)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Eight digits are enough to detect an out-of-range numeric character reference.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """A tag, or the ``text`` between two tags, in which case ``count`` is its word count.

    ``marked`` is true if the token is inside an element that the page declares as main content.
    """

    role: str
    count: int
    marked: bool
    ends_block: bool = False
    text: str = ""


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    furniture: bool = False
    declares_content: bool = False
    in_link: bool = False
    marked: bool = False
    n_words: int = 0
    has_blocks: bool = False
    has_prose: bool = False
    has_headline: bool = False
    has_article: bool = False


def tokenize_html(html: str) -> list[Token]:
    """Return the page's tokens in document order, excluding comments, scripts and styles."""
    elements, events = _parse(html)
    _propagate_properties(elements)
    tokens = []
    for element, text, n_words in events:
        if text is None:
            # An article's opening and closing tags are not part of its content.
            marked = element.parent.marked
            tokens.append(
                Token(_tag_role(element), 1, marked, element.name in _BLOCK_TAGS)
            )
        elif element.furniture:
            tokens.append(Token("furniture word", n_words, element.marked))
        else:
            role = "link word" if element.in_link else "word"
            tokens.append(Token(role, n_words, element.marked, False, text))
    return tokens


def _parse(html: str) -> tuple[list[_Element], list[tuple]]:
    """Return the elements in pre-order and an (element, text, word count) event per tag or text."""
    current = root = _Element("")
    elements, events, open_counts, position = [root], [], Counter(), 0

    def add_text(raw: str) -> None:
        text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
        n_words = len(text.split())
        current.n_words += n_words
        current.has_prose |= n_words > 0
        events.append((current, text, n_words))

    def close_element(name: str) -> None:
        nonlocal current
        closed_name = None
        while closed_name != name:
            events.append((current, None, 0))
            closed_name, current = current.name, current.parent
            open_counts[closed_name] -= 1

    for tag in _TAG.finditer(html):
        if tag.start() > position:
            add_text(html[position : tag.start()])
        position = tag.end()
        name, attributes = (tag["name"] or "").lower(), tag["attributes"]
        if not name or name in _METADATA_TAGS:
            continue
        if tag["close"] and open_counts[name]:
            close_element(name)
            continue
        if tag["close"] and name not in ("p", "br"):
            continue
        if name in _BLOCK_TAGS and current.block:
            block_name = current.block.name
            if (block_name == "p" and name != "br") or (
                block_name == name and name in _IMPLICITLY_CLOSED_TAGS
            ):
                close_element(block_name)
        element = _Element(
            name, current, current.block, *_classify_element(name, attributes)
        )
        element.in_link = name == "a" or (
            current.in_link and name not in _CONTAINER_TAGS
        )
        if name in _BLOCK_TAGS:
            element.block = element
        elements.append(element)
        events.append((element, None, 0))
        is_self_closing = (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        )
        if not (name in _VOID_TAGS or tag["close"] or is_self_closing):
            current = element
            open_counts[name] += 1
    add_text(html[position:])
    return elements, events


@lru_cache(maxsize=4096)
def _is_boilerplate_name(value: str) -> bool:
    return any(
        part.lower() in _BOILERPLATE_KEYWORDS for part in _NAME_PART.findall(value)
    )


def _classify_element(name: str, attributes: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_content)`` based on an element's tag name and attributes."""
    is_boilerplate = name in _BOILERPLATE_TAGS
    is_content = name in ("article", "main")
    for key, raw_value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), raw_value.strip("\"'")
        if key in ("class", "id", "role") and name not in ("html", "body"):
            is_boilerplate |= _is_boilerplate_name(value)
        is_boilerplate |= key == "hidden" or (
            key == "style" and bool(_HIDDEN_STYLE.search(value))
        )
        is_content |= key in ("role", "itemprop") and value in (
            "main",
            "article",
            "articleBody",
        )
    return is_boilerplate, is_content


def _propagate_properties(elements: list[_Element]) -> None:
    """Aggregate subtree properties bottom-up, then propagate classifications top-down."""
    root, descendants = elements[0], elements[1:]
    for element in reversed(descendants):
        parent = element.parent
        parent.n_words += element.n_words
        parent.has_blocks |= (
            element.has_blocks or element.name in _BLOCK_TAGS and element.name != "br"
        )
        parent.has_prose |= element.name in _PARAGRAPH_TAGS
        parent.has_headline |= element.has_headline or element.name in ("h1", "main")
    for element in reversed(descendants):
        # An element with the headline and most words is an article wrapper, e.g. "with-sidebar".
        if (
            element.has_headline
            and 2 * element.n_words > root.n_words
            and element.name != "header"
        ):
            element.furniture = False
        is_article = element.declares_content and element.n_words > 0
        element.parent.has_article |= not element.furniture and (
            is_article or element.has_article
        )
    for element in descendants:
        parent = element.parent
        is_headline = element.name == "h1" and parent.marked
        element.furniture = not is_headline and (element.furniture or parent.furniture)
        # A nested article takes precedence over its enclosing main content container.
        wraps_article = element.name != "article" and element.has_article
        is_content_root = element.declares_content and not wraps_article
        element.marked = parent.marked or (is_content_root and not element.furniture)


def _tag_role(element: _Element) -> str:
    if element.furniture:
        if element.parent.furniture:
            return "inner furniture tag"
        return "inset tag" if element.parent.has_prose else "furniture tag"
    if element.name in _CONTAINER_TAGS or (element.name == "td" and element.has_blocks):
        return (
            "container tag"
            if element.has_blocks or element.declares_content
            else "box tag"
        )
    if element.name in _BLOCK_TAGS:
        return "paragraph tag" if element.name in _PARAGRAPH_TAGS else "list tag"
    return "link tag" if element.name == "a" else "inline tag"
