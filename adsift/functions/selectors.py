"""Declarative HTML selectors and a column function that evaluates many of them in a single pass over a page."""

import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exists, forall, from_json, lit, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from adsift.functions.expressions import ColumnOrName, column
from adsift.functions.markup import (
    MemoDict,
    Nesting,
    ParsedPage,
    attributes_of,
    class_tokens,
    map_pages,
    make_page_parser,
)

# Entities that can encode an ASCII letter, digit or underscore: code points 48 to 127 and three named entities.
_ESCAPED_WORD_CHAR_PATTERN = r"&(?:#0*+(?:4[89]|[5-9][0-9]|1[0-2][0-9])(?![0-9])|#[xX]0*+[3-7]\p{XDigit}(?!\p{XDigit})|lowbar|UnderBar|fjlig)"


class SelectorStep(NamedTuple):
    """Conditions on a single element; ``None`` matches anything. Tag and attribute names must be lowercase."""

    tag: str | None = None
    class_token: str | None = None
    attr_name: str | None = None
    attr_value: str | None = None

    def accepts(self, attributes: dict[str, str]) -> bool:
        """Return whether the attributes satisfy this step. The tag name is not checked."""
        if self.class_token is not None and self.class_token not in class_tokens(
            attributes
        ):
            return False
        value = attributes.get(self.attr_name)
        return self.attr_name is None or (
            value is not None and self.attr_value in (None, value)
        )

    def words(self) -> list[str]:
        """Return the words that must appear in a matching tag's source, unless they are entity-encoded."""
        literals = (self.class_token, self.attr_name and self.attr_value)
        return re.findall(r"\w+", " ".join(filter(None, literals)), re.ASCII)


@dataclass(frozen=True)
class ChildCondition:
    """A direct child that an element must have. ``text`` must equal one of the child's direct text nodes."""

    step: SelectorStep
    text: str | None = None


@dataclass(frozen=True)
class Selector:
    """A descendant selector, with ``steps`` ordered outermost first, and the values to extract from its matches.

    If ``attribute`` is set, extracts it from each matching element that has it. Otherwise extracts the
    elements' direct text nodes or, with ``whole_text``, all text inside each element. Entities are decoded;
    values are not trimmed.
    """

    steps: tuple[SelectorStep, ...]
    attribute: str | None = None
    whole_text: bool = False
    children: tuple[ChildCondition, ...] = ()

    def all_steps(self) -> list[SelectorStep]:
        """Return the selector's steps, followed by those of its child conditions."""
        return [*self.steps, *(child.step for child in self.children)]


def may_match(html: ColumnOrName, selectors: Iterable[Selector]) -> Column:
    """Prefilter pages: false only if every selector needs a word the page lacks, even in entity-encoded form."""
    source = column(html)
    word_lists = set()
    patterns = {_ESCAPED_WORD_CHAR_PATTERN}
    for steps in filter(None, map(Selector.all_steps, selectors)):
        if words := sorted(
            {word for step in steps for word in step.words()},
            key=lambda word: (-len(word), word),
        ):
            word_lists.add(tuple(words))
        else:
            patterns.add(f"(?iu:<{re.escape(steps[0].tag or '')})")
    required_words = from_json(
        lit(json.dumps(sorted(word_lists))), "array<array<string>>"
    )
    return exists(
        required_words, lambda words: forall(words, source.contains)
    ) | source.rlike("|".join(sorted(patterns)))


def select_values(
    html: ColumnOrName,
    selectors: Mapping[str, Selector],
    auxiliary: Collection[str] = (),
) -> Column:
    """Return a struct with one array of values per selector, in document order. Tolerates null or malformed HTML.

    Only pages that pass ``may_match`` are sent to Python workers. That prefilter ignores ``auxiliary`` selectors.
    """
    names = list(selectors)
    selector_list = list(selectors.values())

    @arrow_udf(
        StructType([StructField(name, ArrayType(StringType())) for name in names])
    )
    def select_from_html(bodies: pa.Array) -> pa.Array:
        pages = map_pages(bodies, lambda: make_page_scraper(selector_list))
        arrays = [
            pa.array([page[i] for page in pages], pa.list_(bodies.type))
            for i in range(len(selector_list))
        ]
        return pa.StructArray.from_arrays(arrays, names)

    should_parse = may_match(
        html,
        [selector for name, selector in selectors.items() if name not in auxiliary],
    )
    # Mark the UDF nondeterministic so Catalyst doesn't copy it into filters on its result and parse pages twice.
    return select_from_html.asNondeterministic()(when(should_parse, column(html)))


def make_page_scraper(
    selectors: Sequence[Selector],
) -> Callable[[str], list[list[str]]]:
    """Build a function that extracts each selector's values from a page."""
    attribute_cache = MemoDict(attributes_of)
    parse_page = make_page_parser(_make_step_matcher(selectors, attribute_cache))
    match_counts = MemoDict(
        lambda nesting: _count_ancestor_matches(nesting, selectors, match_counts)
    )
    active_selectors = MemoDict(
        lambda nesting: _find_active_selectors(nesting, selectors, match_counts)
    )
    child_steps = [
        (i, child.step)
        for i, selector in enumerate(selectors)
        for child in selector.children
    ]

    def scrape(source: str) -> list[list[str]]:
        values = [[] for _ in selectors]
        if not source:
            return values
        page = parse_page(source)
        skipped_selectors = {
            i for i, step in child_steps if not any(step in mark for mark in page.marks)
        }
        for position in compress(
            count(), map(active_selectors.__getitem__, page.nestings)
        ):
            for i, targets_element in active_selectors[page.nestings[position]]:
                if not targets_element:
                    values[i] += filter(None, [page.text(position)])
                elif i not in skipped_selectors and page.opens_element(position):
                    values[i] += _extract_element_values(
                        page, position, selectors[i], attribute_cache
                    )
        return values

    return scrape


def _make_step_matcher(
    selectors: Sequence[Selector], attribute_cache: MemoDict
) -> Callable[[str, str], frozenset[SelectorStep]]:
    """Build a function that returns the set of steps a start tag matches, used as the tag's ``mark``."""
    words_by_step = {
        step: step.words() for selector in selectors for step in selector.all_steps()
    }
    steps_by_tag = MemoDict(
        lambda name: [
            (step, words)
            for step, words in words_by_step.items()
            if step.tag in (None, name)
        ]
    )

    def match_steps(name: str, markup: str) -> frozenset[SelectorStep]:
        candidates = [
            step
            for step, words in steps_by_tag[name]
            if "&" in markup or all(map(markup.__contains__, words))
        ]
        return frozenset(
            [step for step in candidates if step.accepts(attribute_cache[markup])]
        )

    return match_steps


def _count_ancestor_matches(
    nesting: Nesting, selectors: Sequence[Selector], match_counts: MemoDict
) -> list[int]:
    """Count, per selector, the steps that the ancestors match in order. Parents are visited before children."""
    if nesting.depth <= 1:
        return [0] * len(selectors)
    parent_counts = match_counts[nesting.parent]
    parent_steps = nesting.parent.tag.mark
    if not parent_steps:
        return parent_counts
    return [
        n + (not parent_steps.isdisjoint(selector.steps[n : n + 1]))
        for n, selector in zip(parent_counts, selectors)
    ]


def _find_active_selectors(
    nesting: Nesting, selectors: Sequence[Selector], match_counts: MemoDict
) -> list[tuple[int, bool]]:
    """Return the index of each selector matching at this nesting, and whether it targets the element or its text."""
    element_context, text_context = (
        (element, match_counts[element]) for element in (nesting, nesting.container)
    )
    active_selectors = []
    for i, selector in enumerate(selectors):
        targets_element = bool(
            selector.attribute is not None or selector.whole_text or selector.children
        )
        element, ancestor_counts = element_context if targets_element else text_context
        matches_last_step = (
            bool(element.depth and selector.steps)
            and selector.steps[-1] in element.tag.mark
        )
        if matches_last_step and ancestor_counts[i] >= len(selector.steps) - 1:
            active_selectors.append((i, targets_element))
    return active_selectors


def _extract_element_values(
    page: ParsedPage, start: int, selector: Selector, attribute_cache: MemoDict
) -> list[str]:
    if not all(_has_child(page, start, child) for child in selector.children):
        return []
    if selector.attribute is not None:
        value = attribute_cache[page.markups[start]].get(selector.attribute)
        return [] if value is None else [value]
    return (
        ["".join(map(page.text, page.extent(start)))]
        if selector.whole_text
        else _get_direct_text_nodes(page, start)
    )


def _has_child(page: ParsedPage, start: int, child: ChildCondition) -> bool:
    return any(
        page.nestings[position].parent is page.nestings[start]
        and page.opens_element(position)
        and child.step in page.nestings[position].tag.mark
        and (child.text is None or child.text in _get_direct_text_nodes(page, position))
        for position in page.extent(start)
    )


def _get_direct_text_nodes(page: ParsedPage, start: int) -> list[str]:
    text_positions = (
        position
        for position in page.extent(start)
        if page.nestings[position].container is page.nestings[start]
    )
    return list(filter(None, map(page.text, text_positions)))
