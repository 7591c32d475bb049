"""Extract lines of visible text from HTML and classify each by its markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Page zones: boilerplate (menus, ads, etc.), unmarked, main content and article content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Standard HTML elements, grouped by how they affect text extraction.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_ELEMENTS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_ELEMENTS = frozenset(
    "audio button canvas object select svg template video".split()
)
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li td th".split())
_BOILERPLATE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())

# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate or main content.
_BOILERPLATE_WORDS = (
    """ad advert advertisement advertising alert banner breadcrumb comment
    complementary consent contentinfo cookie dialog footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe widget""".split()
)
_BOILERPLATE_NAME = re.compile(
    rf"(?<![a-z])(?:{'|'.join(_BOILERPLATE_WORDS)})s?(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])"
)
_STATE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")

_TAG = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")


class Line(NamedTuple):
    """The text of one block, with its zone, tag name and whether it is mostly link text."""

    text: str
    zone: int
    block: str
    is_links: bool


class _Element(NamedTuple):
    name: str
    block: str
    zone: int
    is_hidden: bool


def text_lines(page: str) -> list[Line]:
    """Return visible lines in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is tolerated: unclosed elements end with their parent, and unmatched end tags
    are ignored.
    """
    stack = [_Element("", "", UNMARKED, False)]
    depth = Counter()
    lines, fragments, link_chars = [], [], 0

    def close_element(name: str) -> None:
        while depth[name]:
            closed_name = stack.pop().name
            depth[closed_name] -= 1
            if closed_name == name:
                break

    for text, is_end_tag, name, attributes in _tags(page):
        if text and not stack[-1].is_hidden:
            fragments.append(html.unescape(text))
            link_chars += len(fragments[-1].strip()) if depth["a"] else 0
        if name in _BLOCK_ELEMENTS and fragments:
            if line := " ".join("".join(fragments).split()):
                is_mostly_links = 2 * link_chars > len(line)
                lines.append(
                    Line(line, stack[-1].zone, stack[-1].block, is_mostly_links)
                )
            fragments, link_chars = [], 0
        if is_end_tag:
            close_element(name)
            continue
        if name in _BLOCK_ELEMENTS:
            close_element("p")
            if (
                name in _IMPLICITLY_CLOSED_ELEMENTS
                and stack[-1].block in _IMPLICITLY_CLOSED_ELEMENTS
            ):
                close_element(stack[-1].block)
        if name not in _VOID_ELEMENTS and (
            name in _BLOCK_ELEMENTS or name == "a" or attributes[-1:] != "/"
        ):
            stack.append(_create_element(name, attributes, stack[-1]))
            depth[name] += 1
    return lines


def _tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and raw text elements become void tags."""
    position = 0
    while tag := _TAG.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        name = (tag[2] or "wbr").lower()
        if name in _RAW_TEXT_ELEMENTS and not tag[1]:
            end_tag = re.compile(rf"</{name}(?![a-z])[^>]*>?|\Z", re.IGNORECASE).search(
                page, position
            )
            position, name = end_tag.end(), "wbr"
        yield text, bool(tag[1]), name, tag[3] or ""
    yield page[position:], True, "body", ""


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    """Create an element, inferring its zone from its tag and attributes or else from its parent."""
    labels = ""
    is_hidden = parent.is_hidden or name in _NON_PROSE_ELEMENTS
    if attributes and name not in ("html", "body") and parent.block != "pre":
        attrs = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        labels = " ".join(
            filter(None, map(attrs.get, ("class", "id", "role", "itemprop")))
        )
        labels = _STATE_NAME.sub("", labels)
        is_hidden |= "hidden" in attrs or bool(
            _DISPLAY_NONE.search(attrs.get("style", ""))
        )

    is_boilerplate = (
        name in _BOILERPLATE_ELEMENTS
        or bool(labels and _BOILERPLATE_NAME.search(labels))
        or ((name == "header" or "header" in labels) and parent.zone == UNMARKED)
    )
    if name not in _BLOCK_ELEMENTS:
        return _Element(name, parent.block, parent.zone, is_hidden or is_boilerplate)
    if name == "main":
        zone = max(parent.zone, MAIN)
    elif is_boilerplate or parent.zone == FURNITURE:
        zone = FURNITURE
    elif name == "article" or "articlebody" in labels:
        zone = ARTICLE
    else:
        zone = max(
            parent.zone, MAIN if labels and _CONTENT_NAME.search(labels) else UNMARKED
        )
    return _Element(name, name, zone, is_hidden)
