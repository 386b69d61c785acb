"""Lenient HTML parser that splits a page into elements and text nodes inside a Spark task.

Spark's ``xpath`` functions require well-formed XML, which crawled pages rarely are. This parser matches browser
behavior where it affects selectors: case, void and raw-text elements, implied and unmatched end tags, and
entities. It does not insert or move table elements, or reopen unclosed formatting elements.

This code processes every byte of a crawl, so it avoids building a DOM tree. Tags and nesting states repeat
across pages and are memoized, so parsing a page costs one regex split plus two dictionary lookups per tag.
"""

import html
import re
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from operator import getitem

import pyarrow as pa


def _parse_tag_names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
_VOID_TAGS = _parse_tag_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_tag_names("iframe noembed noframes script style xmp")
_TEXT_ONLY_TAGS = _RAW_TEXT_TAGS | _parse_tag_names("textarea title")
_FOREIGN_TAGS = _parse_tag_names("math svg")
_HEADING_TAGS = _parse_tag_names("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _parse_tag_names(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul"
)
_TABLE_SCOPE_TAGS = _parse_tag_names("table template")
_CELL_TAGS = _parse_tag_names("caption td th")
_TABLE_SECTION_TAGS = _parse_tag_names("colgroup tbody tfoot thead")
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | _CELL_TAGS | _parse_tag_names("applet marquee object")
_SPECIAL_TAGS = (
    _BLOCK_TAGS
    | _SCOPE_TAGS
    | _TABLE_SECTION_TAGS
    | _parse_tag_names("button select tr")
)

# (start tags, open elements they implicitly close, scope boundaries that stop the search), applied in order.
_IMPLIED_END_TAG_RULES = (
    (
        _parse_tag_names("li"),
        _parse_tag_names("li"),
        _SPECIAL_TAGS - _parse_tag_names("address div p"),
    ),
    (
        _parse_tag_names("dd dt"),
        _parse_tag_names("dd dt"),
        _SPECIAL_TAGS - _parse_tag_names("address div p"),
    ),
    (_BLOCK_TAGS, _parse_tag_names("p"), _SCOPE_TAGS | _parse_tag_names("button")),
    (_BLOCK_TAGS | _parse_tag_names("body"), _parse_tag_names("head"), _SCOPE_TAGS),
    (_HEADING_TAGS, _HEADING_TAGS, _SPECIAL_TAGS),
    (
        _CELL_TAGS | _TABLE_SECTION_TAGS | _parse_tag_names("tr"),
        _CELL_TAGS,
        _TABLE_SCOPE_TAGS,
    ),
    (
        _TABLE_SECTION_TAGS | _parse_tag_names("tr"),
        _parse_tag_names("colgroup tr"),
        _TABLE_SCOPE_TAGS,
    ),
    (_TABLE_SECTION_TAGS, _TABLE_SECTION_TAGS, _TABLE_SCOPE_TAGS),
    (_parse_tag_names("optgroup option"), _parse_tag_names("option"), _SPECIAL_TAGS),
    (_parse_tag_names("a"), _parse_tag_names("a"), _SPECIAL_TAGS),
)

_PAGES_PER_READER, _CHARACTERS_PER_READER = 2_000, 2 << 20

_HTML_WHITESPACE = r" \t\n\f"
_TAG_REMAINDER_PATTERN = rf"""[^>=]*+(?:=(?:"[^"]*+"|[{_HTML_WHITESPACE}]*+(?:"[^"]*+"?|'[^']*+'?|[^{_HTML_WHITESPACE}>]*+))[^>=]*+)*+>"""
_TEXT_ONLY_ELEMENT_PATTERN = "|".join(
    rf"(?i:{name})(?=[{_HTML_WHITESPACE}/>]){_TAG_REMAINDER_PATTERN}[^<]*+(?:<(?!/(?i:{name})[{_HTML_WHITESPACE}/>])[^<]*+)*+"
    for name in sorted(_TEXT_ONLY_TAGS)
)
# Alternatives after "<": an end tag, a text-only element, a start tag, a comment, or truncated markup.
_MARKUP_RE = re.compile(
    rf"""<(?=[A-Za-z!?/])
         (?: (/[A-Za-z]{_TAG_REMAINDER_PATTERN} | {_TEXT_ONLY_ELEMENT_PATTERN} | [A-Za-z]{_TAG_REMAINDER_PATTERN})
           | !--(?:-?>|.*?--!?>) | (?!!--|/?[A-Za-z])[^>]*+>
           | .* )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_REMAINDER_RE = re.compile(_TAG_REMAINDER_PATTERN)
_TEXT_ONLY_START_RE = re.compile(
    rf"(?ai)(?:{'|'.join(sorted(_TEXT_ONLY_TAGS))})[{_HTML_WHITESPACE}/>]"
)
_COMMENT_RE = re.compile("<(?:!(?!(?i:doctype))|[?]|/[^A-Za-z])")
_TAG_NAME_RE = re.compile(rf"/?([^{_HTML_WHITESPACE}/>]+)")
_ATTRIBUTE_RE = re.compile(
    rf"""([^{_HTML_WHITESPACE}/>][^{_HTML_WHITESPACE}/>=]*)(?:[{_HTML_WHITESPACE}]*=[{_HTML_WHITESPACE}]*(?:"([^"]*)"|'([^']*)'|([^{_HTML_WHITESPACE}>]*)))?"""
)
_CLASS_TOKEN_RE = re.compile(rf"[^{_HTML_WHITESPACE}\r]+")
_ENTITY_RE = re.compile(
    r"&(?:#0*([0-9]{1,8})[0-9]*|#[xX]([0-9a-fA-F]+)|([A-Za-z][A-Za-z0-9]*))(;?)"
)


def decode_entities(text: str, in_attribute: bool = False) -> str:
    """Decode HTML entities. In an attribute, ``&region=2`` is treated as a query parameter, not as ``&reg``."""

    def decode(match: re.Match) -> str:
        decimal, hexadecimal, name, semicolon = match.groups()
        if not name:
            code_point = int(decimal) if decimal else int(hexadecimal, 16)
            return html.unescape(f"&#x{code_point:x};") or chr(code_point)
        is_query_param = not semicolon and text.startswith("=", match.end())
        if in_attribute and (
            is_query_param or name + semicolon not in html.entities.html5
        ):
            return match[0]
        return html.unescape(match[0])

    return _ENTITY_RE.sub(decode, text) if "&" in text else text


def attributes_of(markup: str) -> dict[str, str]:
    """Parse and decode the attributes of a start tag, keeping the first occurrence of a duplicate name."""
    matches = _ATTRIBUTE_RE.findall(
        markup, _TAG_NAME_RE.match(markup).end(), _TAG_REMAINDER_RE.match(markup).end()
    )
    return {
        name.lower(): decode_entities("".join(value), in_attribute=True)
        for name, *value in reversed(matches)
    }


def class_tokens(attributes: dict[str, str]) -> list[str]:
    """Split the ``class`` attribute into tokens."""
    return _CLASS_TOKEN_RE.findall(attributes.get("class", ""))


def extract_texts_and_comments(source: str) -> list[str]:
    """Return the decoded text nodes of every element in a page, then its comments including delimiters."""
    parts = _MARKUP_RE.split(source := source.replace("\r", "\n"))
    texts = list(map(decode_entities, filter(None, parts[::2])))
    for markup in filter(_TEXT_ONLY_START_RE.match, filter(None, parts[1::2])):
        content = markup[_TAG_REMAINDER_RE.match(markup).end() :]
        texts.append(
            content
            if _TAG_NAME_RE.match(markup)[1].lower() in _RAW_TEXT_TAGS
            else decode_entities(content)
        )
    non_tags = (
        (match[0] for match in _MARKUP_RE.finditer(source) if match[1] is None)
        if _COMMENT_RE.search(source)
        else ()
    )
    return [*texts, *filter(_COMMENT_RE.match, non_tags)]


class MemoDict(dict):
    """A dict that computes and caches missing values. Unlike a cached function, a hit needs no Python call."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self[key] = self._compute(key)
        return value


@dataclass(eq=False)
class Tag:
    """An interned tag, shared by all occurrences with the same name, type and caller-assigned ``mark``."""

    name: str
    is_start: bool
    self_closing: bool
    mark: Hashable


class Nesting(dict):
    """A parser state: an element identified by its tag path. ``nesting[tag]`` is the state after that tag.

    Unclosed tags can make ``depth`` arbitrarily large. In addition to its parent, each node therefore stores a
    jump pointer to an ancestor and the tag names it skips, which makes ancestor search logarithmic (Myers 1983).
    """

    __hash__, __eq__ = object.__hash__, object.__eq__

    def __init__(self, tag: Tag | None = None, parent: "Nesting | None" = None):
        self.tag, self.parent, self.container = tag, parent, self
        self._children, self._sought_in_vain = {}, ()
        self.depth, self._in_foreign, self._farther, self._passed = (
            0,
            False,
            self,
            frozenset(),
        )
        if parent is None:
            return
        self.depth = parent.depth + 1
        self._in_foreign = parent._in_foreign or tag.name in _FOREIGN_TAGS
        if tag.name in _VOID_TAGS or (tag.self_closing and self._in_foreign):
            self.container = parent
        self._farther = parent
        self._passed = frozenset([tag.name])
        ancestor = parent._farther
        if parent.depth - ancestor.depth == ancestor.depth - ancestor._farther.depth:
            self._farther, self._passed = (
                ancestor._farther,
                self._passed | parent._passed | ancestor._passed,
            )

    def __missing__(self, tag: Tag | None) -> "Nesting":
        next_nesting = self[tag] = self._after(tag)
        return next_nesting

    def _after(self, tag: Tag | None) -> "Nesting":
        nesting = self.container
        if tag is None:
            return nesting
        if not tag.is_start:
            return nesting._after_end(tag.name)
        for start_tags, closed_tags, boundary_tags in _IMPLIED_END_TAG_RULES:
            if (
                tag.name in start_tags
                and (element := nesting._innermost(closed_tags, boundary_tags))
                is not None
            ):
                nesting = element.parent
        if tag not in nesting._children:
            nesting._children[tag] = Nesting(tag, nesting)
        return nesting._children[tag]

    def _after_end(self, name: str) -> "Nesting":
        if name in _TABLE_SCOPE_TAGS | _CELL_TAGS | _TABLE_SECTION_TAGS or name == "tr":
            boundary_tags = _TABLE_SCOPE_TAGS
        else:
            boundary_tags = _SCOPE_TAGS if name in _SPECIAL_TAGS else _SPECIAL_TAGS
        element = self._innermost(
            _HEADING_TAGS if name in _HEADING_TAGS else {name}, boundary_tags
        )
        return self if element is None or name in ("body", "html") else element.parent

    def _innermost(
        self, target_tags: frozenset[str], boundary_tags: frozenset[str]
    ) -> "Nesting | None":
        """Find the innermost open target element in scope, stopping early at an ancestor with a cached miss."""
        element = self
        search_key = (target_tags, boundary_tags)
        while element.depth and element._sought_in_vain != search_key:
            if element.tag.name in target_tags:
                return element
            if element.tag.name in boundary_tags:
                break
            can_skip = element._passed.isdisjoint(
                target_tags
            ) and element._passed.isdisjoint(boundary_tags)
            element = element._farther if can_skip else element.parent
        self._sought_in_vain = search_key
        return None


@dataclass
class ParsedPage:
    """A page as parallel lists with one position per tag or comment, each with the text node that follows it."""

    markups: list[str | None]
    texts: list[str]
    nestings: list[Nesting]

    @cached_property
    def marks(self) -> set[Hashable]:
        """The distinct marks of the page's elements."""
        return {nesting.tag.mark for nesting in set(self.nestings) if nesting.depth}

    def opens_element(self, position: int) -> bool:
        """Return whether there is a start tag at ``position``. If so, ``nestings[position]`` is its element."""
        return self.markups[position] is not None and self.markups[position][0] != "/"

    def text(self, position: int) -> str:
        """Return the decoded text after ``position`` (empty if none), a child of ``nestings[position].container``."""
        name = self.opens_element(position) and self.nestings[position].tag.name
        if name not in _TEXT_ONLY_TAGS:
            return decode_entities(self.texts[position])
        content = self.markups[position][
            _TAG_REMAINDER_RE.match(self.markups[position]).end() :
        ]
        return content if name in _RAW_TEXT_TAGS else decode_entities(content)

    def extent(self, start: int) -> Iterator[int]:
        """Yield the positions inside the element that opens at ``start``, including ``start`` itself."""
        depth = self.nestings[start].depth
        if self.nestings[start].container is self.nestings[start]:
            yield start
            for position in range(start + 1, len(self.nestings)):
                if self.nestings[position].depth - self.opens_element(position) < depth:
                    return
                yield position


def make_page_parser(
    mark_tag: Callable[[str, str], Hashable],
) -> Callable[[str], ParsedPage]:
    """Build a parser that accepts any text. ``mark_tag(name, markup)`` returns the mark to store for a start tag."""

    def parse_tag(markup: str | None) -> Tag | None:
        if markup is None:
            return None
        name = _TAG_NAME_RE.match(markup)[1].lower()
        is_start = markup[0] != "/"
        return interned_tags[
            name,
            is_start,
            markup.endswith("/>"),
            mark_tag(name, markup) if is_start else None,
        ]

    interned_tags = MemoDict(lambda fields: Tag(*fields))
    tags_by_markup = MemoDict(parse_tag)
    root = Nesting()

    def parse(source: str) -> ParsedPage:
        parts = _MARKUP_RE.split(
            source.replace("\r\n", "\n").replace("\r", "\n")
            if "\r" in source
            else source
        )
        markups = [None, *parts[1::2]]
        nestings = accumulate(
            map(tags_by_markup.__getitem__, markups[1:]), getitem, initial=root
        )
        return ParsedPage(markups, parts[::2], list(nestings))

    return parse


def map_pages(
    bodies: pa.Array, new_reader: Callable[[], Callable[[str], object]]
) -> list:
    """Collect the results of ``parse_bodies`` into a list. Use only when the results are small."""
    return list(parse_bodies(bodies, new_reader))


def parse_bodies(
    bodies: pa.Array, new_reader: Callable[[], Callable[[str], object]]
) -> Iterator:
    """Lazily parse each body with a parser from ``make_recycling_parser``, treating null as an empty page."""
    return map(
        make_recycling_parser(new_reader), (body.as_py() or "" for body in bodies)
    )


def make_recycling_parser(
    new_reader: Callable[[], Callable[[str], object]],
) -> Callable[[str], object]:
    """Build a parser with bounded memory that caches results, so recent duplicate pages are parsed only once.

    A parser's memory grows with the pages it has seen, so it is recreated after a page or character limit.
    """
    cache, char_count = None, 0

    def parse(source: str) -> object:
        nonlocal cache, char_count
        if (
            cache is None
            or len(cache) >= _PAGES_PER_READER
            or char_count >= _CHARACTERS_PER_READER
        ):
            cache, char_count = MemoDict(new_reader()), 0
        char_count += len(source)
        return cache[source]

    return parse
