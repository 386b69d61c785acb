"""Reference parser for the ad board's pages, built on the standard library's HTML parser."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

VOID_TAGS = {"base", "br", "hr", "img", "input", "link", "meta"}
IMPLIED_END_TAGS = {
    "td": {"td"},
    "tr": {"tr"},
    "li": {"li"},
    "p": {"p"},
    "div": {"p"},
    "table": {"p"},
    "footer": {"p"},
}


@dataclass(eq=False)
class Node:
    tag: str | None
    attrs: dict = field(default_factory=dict)
    parent: "Node | None" = None
    text: str | None = None
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            yield from child.walk()

    def find(self, tag):
        return [node for node in self.walk() if node.tag == tag]

    def ancestors(self):
        return (
            [self.parent, *self.parent.ancestors()]
            if self.parent and self.parent.tag
            else []
        )

    def has_class(self, class_name):
        return class_name in self.attrs.get("class", "").split()

    def all_text(self):
        return "".join(node.text or "" for node in self.walk())

    def texts_under(self, predicate):
        return [
            node.text
            for node in self.walk()
            if node.text and node.parent.tag and predicate(node.parent)
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node(None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.end(IMPLIED_END_TAGS.get(tag, ()))
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(node)
        self.current = self.current if tag in VOID_TAGS else node

    def handle_endtag(self, tag):
        self.end({tag})

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if not self.in_text:
            self.current.children.append(Node(None, parent=self.current, text=""))
        self.current.children[-1].text += data
        self.in_text = True

    def end(self, tags):
        self.in_text = False
        for node in [self.current, *self.current.ancestors()]:
            if node.tag in tags:
                self.current = node.parent
            if node.tag in tags or node.tag == "table":
                return


@cache
def tree(html):
    builder = TreeBuilder()
    # Escape bare ampersands so the parser does not decode the "&reg" in "&region=" as an entity.
    builder.feed(re.sub(r"&(?=\w+=)", "&amp;", html or ""))
    builder.close()
    return builder.root


def is_span(node, attribute, value):
    return node.tag == "span" and node.attrs.get(attribute) == value


def numbers(html):
    return tree(html).texts_under(lambda node: is_span(node, "itemprop", "telephone"))


def record(html):
    def get_container_tags(node):
        return [
            ancestor.tag
            for ancestor in node.ancestors()
            if ancestor.has_class("name_adder")
        ]

    names = tree(html).texts_under(
        lambda node: is_span(node, "itemprop", "name")
        and "td" in get_container_tags(node)
    )
    categories = tree(html).texts_under(
        lambda node: is_span(node, "style", "color: #777") and get_container_tags(node)
    )
    return tuple(
        next(iter(matches), None) for matches in (names, categories, numbers(html))
    )


def hrefs(html, predicate=lambda anchor: True, tag="a"):
    return [
        node.attrs["href"]
        for node in tree(html).find(tag)
        if "href" in node.attrs and predicate(node)
    ]


def ad_hrefs(html):
    return hrefs(html, lambda anchor: anchor.has_class("title_synopsis_adv"))


def base_href(html):
    return next(iter(hrefs(html, tag="base")), None)


def next_href(html):
    def is_next_page_link(anchor):
        spans = [child for child in anchor.children if child.tag == "span"]
        has_arrow = any(node.text == "»" for span in spans for node in span.children)
        return has_arrow and any(span.attrs.get("class") == "pageoff" for span in spans)

    return next(iter(hrefs(html, is_next_page_link)), None)
