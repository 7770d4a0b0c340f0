"""A lenient HTML parser that produces a list of elements and a list of text runs, both in document order."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"
    rf"|<(?P<raw>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML element categories: void elements, single blocks of text, and containers that group blocks.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption legend li p pre summary".split()
)
LISTS_AND_TABLES = frozenset("dl menu ol table tbody tfoot thead tr ul".split())
CONTAINERS = frozenset(
    """article aside body center details dialog div fieldset figure footer form header hgroup main nav section
    td th""".split()
)
BLOCKS = TEXT_BLOCKS | LISTS_AND_TABLES | CONTAINERS | {"hr"}
DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Optional end tags. Maps a start tag to (tags it implicitly closes, scope boundaries it cannot close across).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}


@dataclass(slots=True)
class Element:
    """An HTML element. Its descendants are the elements that follow it, up to index `end` (exclusive)."""

    tag: str
    markup: str
    parent: int
    end: int = 0

    def attributes(self) -> dict[str, str]:
        """Return the attribute values, keyed by lower-cased name."""
        return {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE.findall(self.markup)
        }


class Page:
    """A parsed page. Element 0 is always the body, even if the page has no `body` tag.

    Each entry in `runs` is a tuple of element index, block index and decoded text directly inside that element.
    Comments, scripts and styles are dropped, and the `title` is stored separately. Parsing time is linear in the
    page length, regardless of nesting depth.
    """

    def __init__(self, source: str):
        self.elements = [Element("body", "", 0)]
        self.runs: list[tuple[int, int, str]] = []
        self.title = ""
        self._open = [0]
        self._depths = defaultdict(lambda: [0])
        self._block = position = 0
        for match in MARKUP.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            raw_tag, closing, tag, attributes = match.groups()
            if raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(
                    html.unescape(match[0].partition(">")[2].rpartition("<")[0]).split()
                )
            if tag and (tag := tag.lower()) not in DOCUMENT_TAGS:
                self._block += tag in BLOCKS or tag == "br"
                if closing:
                    self._close(
                        max(
                            self._depths[name][-1]
                            for name in (HEADINGS if tag in HEADINGS else [tag])
                        )
                    )
                else:
                    self._start(tag, attributes)
        self._add_text(source[position:])
        self._close(1)
        self.elements[0].end = len(self.elements)

    def path(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, ending with the body."""
        path = [idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def headings(self) -> dict[int, str]:
        """Return the text of each non-empty heading, keyed by element index."""
        heading_indices = [0]
        parts_by_heading = defaultdict(list)
        for idx, element in enumerate(self.elements[1:], 1):
            heading_indices.append(
                idx if element.tag in HEADINGS else heading_indices[element.parent]
            )
        for idx, _, text in self.runs:
            if heading_indices[idx]:
                parts_by_heading[heading_indices[idx]].append(text)
        return {
            idx: text
            for idx, parts in parts_by_heading.items()
            if (text := " ".join("".join(parts).split()))
        }

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append((self._open[-1], self._block, html.unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close(self._depths["p"][-1])
        if tag in IMPLIED_END_TAGS:
            depth, boundary = (
                max((self._depths[name][-1] for name in names), default=0)
                for names in IMPLIED_END_TAGS[tag]
            )
            if depth > boundary:
                self._close(depth)
        idx = len(self.elements)
        self.elements.append(Element(tag, attributes, self._open[-1], idx + 1))
        if tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._depths[tag].append(len(self._open))
            self._open.append(idx)

    def _close(self, depth: int) -> None:
        """Close the open element at `depth` and its descendants. Depth 0 means it is not open and is a no-op."""
        while 0 < depth < len(self._open):
            element = self.elements[self._open.pop()]
            element.end = len(self.elements)
            self._depths[element.tag].pop()
