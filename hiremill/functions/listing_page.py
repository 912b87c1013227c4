"""The cards and anchors of a listing page.

Nested cards and "the heading near this link" depend on how elements nest, which no built-in
function can tell. This one Arrow UDF reports that structure; every rule about which links count
and what they are called is applied to its result in ``operators.links``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# The HTML elements that have no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# How many of a link's ancestors are searched for a heading.
HEADING_SEARCH_DEPTH = 3

OUTLINE_SCHEMA = """
    cards array<struct<title: string, href: string>>,
    anchors array<struct<text: string, heading: string, href: string>>"""

# Comments, code, tags and declarations. Whatever the end of a cut-off page leaves open ends with it.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?:\s[^>]*+(?<!/))?>.*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)(>?)
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class _Element:
    """An element's span in the page's text pieces, and the first link and headings inside it."""

    href = first_anchor = first_heading = first_title = end = None

    def __init__(self, tag: str, start: int):
        self.tag = tag
        self.start = start


def _get_attribute(attributes: str, wanted: str) -> str | None:
    values = [
        "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        if name.lower() == wanted
    ]
    return unescape(values[-1]) if values else None


def _has_class(attributes: str, token: str) -> bool:
    return token in (_get_attribute(attributes, "class") or "").split()


def _register_with_ancestors(
    element: _Element, role: str, ancestors: list[_Element]
) -> None:
    """Make the element the first of its kind in every ancestor that has none yet."""
    for ancestor in reversed(ancestors):
        if getattr(ancestor, role):
            break
        setattr(ancestor, role, element)


def _is_self_closing(attributes: str) -> bool:
    """Whether a start tag ends in a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and _ATTRIBUTE_PATTERN.sub("", attributes).endswith(
        "/"
    )


def _find_cards_and_anchors(
    tags: Iterable[tuple], card_class: str, title_class: str
) -> tuple[list, list]:
    """Follows the open elements in one pass, so that no tree has to be built or searched."""
    path = [_Element("", 0)]
    open_counts = defaultdict(int)
    cards = []
    anchors = []
    for place, (is_closing, tag, attributes, is_whole) in enumerate(tags, 1):
        if not is_whole or (tag := tag.lower()) in VOID_ELEMENTS:
            continue
        if not is_closing:
            element = _Element(tag, place)
            if tag == "a":
                element.href = _get_attribute(attributes, "href")
                anchors.append((element, path[-HEADING_SEARCH_DEPTH:]))
                _register_with_ancestors(element, "first_anchor", path)
            elif tag == "h4":
                _register_with_ancestors(element, "first_heading", path)
                if _has_class(attributes, title_class):
                    _register_with_ancestors(element, "first_title", path)
            elif tag == "div" and _has_class(attributes, card_class):
                cards.append(element)
            path.append(element)
            open_counts[tag] += 1
            is_closing = _is_self_closing(attributes)
        while is_closing and open_counts[tag]:
            closed = path.pop()
            closed.end = place
            open_counts[closed.tag] -= 1
            is_closing = closed.tag != tag
    return cards, anchors


def _parse_outline(html: str, card_class: str, title_class: str) -> tuple[list, list]:
    # Splitting gives a piece of text, then the groups of the markup after it, and so on.
    parts = _MARKUP_PATTERN.split(html)
    step = _MARKUP_PATTERN.groups + 1
    pieces, _, *tag_groups = (parts[group::step] for group in range(step))
    cards, anchors = _find_cards_and_anchors(zip(*tag_groups), card_class, title_class)

    def text(element: _Element | None) -> str | None:
        return (
            "".join(map(unescape, pieces[element.start : element.end]))
            if element
            else None
        )

    def heading(ancestors: list[_Element]) -> _Element | None:
        return next(
            (near.first_heading for near in reversed(ancestors) if near.first_heading),
            None,
        )

    return (
        [
            (text(card.first_title), card.first_anchor.href)
            for card in cards
            if card.first_anchor
        ],
        [
            (text(a), text(heading(near)), a.href)
            for a, near in anchors
            if a.href and "/jobs/" in a.href.lower()
        ],
    )


def _struct_list_type(*names: str) -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.string()) for name in names]))


def extract_page_outline(html: Column | str, board: JobBoard = DEFAULT_BOARD) -> Column:
    """A page's cards and its anchors to postings in document order, as ``OUTLINE_SCHEMA``.

    A card has the text of its first title and the target of its first anchor. An anchor has its own
    text and that of the first ``h4`` in the nearest ancestor that holds one. Missing parts are null
    and entities are decoded. An end tag closes all that was opened since its start tag, and a stray
    one is ignored.
    """
    card_class = board.card_class
    title_class = board.title_class

    @F.arrow_udf(OUTLINE_SCHEMA)
    def outline_pages(pages: pa.Array) -> pa.Array:
        fields = [
            ("cards", _struct_list_type("title", "href")),
            ("anchors", _struct_list_type("text", "heading", "href")),
        ]
        return pa.array(
            [
                _parse_outline(page.as_py() or "", card_class, title_class)
                for page in pages
            ],
            pa.struct(fields),
        )

    # The mark keeps the optimiser from copying the call into filters, which would parse pages twice.
    return outline_pages.asNondeterministic()(html)
