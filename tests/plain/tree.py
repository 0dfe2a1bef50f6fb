"""An element tree built with the standard library's HTML parser, with basic CSS selector support."""

import re
from html.parser import HTMLParser

VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
ITEM_TAG_GROUPS = {
    tag: group
    for group in [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}]
    for tag in group
}
LIST_TAGS = {"ul", "ol", "dl", "table"}
BLOCK_TAGS = (
    {"p", "div", "h3", "h6", "section", "footer"} | set(ITEM_TAG_GROUPS) | LIST_TAGS
)


class Element:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.children = []
        self.own_text = ""

    def descendants(self):
        for child in self.children:
            yield child
            yield from child.descendants()

    def fits(self, compound_selector):
        for prefix, identifier, attr_selector in re.findall(
            r"([.#]?)([\w-]+)|\[(.*?)\]", compound_selector
        ):
            if attr_selector:
                name, substring_op, value = re.fullmatch(
                    r"([\w-]+)(\*?)=(.*)", attr_selector
                ).groups()
                is_match = (
                    value in (self.get(name) or "")
                    if substring_op
                    else value == self.get(name)
                )
            elif prefix == ".":
                is_match = identifier in (self.get("class") or "").split()
            else:
                is_match = identifier == (self.get("id") if prefix else self.name)
            if not is_match:
                return False
        return True

    def all(self, selector):
        matches = {self}
        for is_child, compound_selector in re.findall(r"(> )?([^\s>]+)", selector):
            matches = {
                candidate
                for element in matches
                for candidate in (
                    element.children if is_child else element.descendants()
                )
                if candidate.fits(compound_selector)
            }
        return [element for element in self.descendants() if element in matches]

    def at(self, selector, index=0):
        matches = self.all(selector)
        return (
            matches[index] if -len(matches) <= index < len(matches) else Element(None)
        )

    def text(self, selector, index=0):
        return self.at(selector, index).own_text

    def get(self, name):
        return self.attributes.get(name)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document")]

    def _close(self, tags, unless_inside=()):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in tags:
                del self.open[depth:]
                return
            if self.open[depth].name in unless_inside:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._close({"p"})
        if tag in ITEM_TAG_GROUPS:
            self._close(ITEM_TAG_GROUPS[tag], unless_inside=LIST_TAGS)
        element = Element(tag, attrs, self.open[-1])
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self._close({tag})

    def handle_data(self, data):
        self.open[-1].own_text += data


def parse(markup):
    builder = _TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    return builder.open[0]
