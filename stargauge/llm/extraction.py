"""Main-text extraction from web pages by composite text density (Sun, Song and Liao, 2011).

Each element is scored by characters per tag, with a penalty for links. The element with the largest sum of child
densities is the core of the article. The minimum density on its path to the body is the threshold that other
subtrees must reach to be included. Density cannot distinguish a text-heavy advert or comment from an article, so
elements whose markup identifies them as boilerplate are always excluded.
"""

import math
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.furniture import find_boilerplate
from stargauge.llm.markup import CONTAINERS, LISTS_AND_TABLES, TEXT_BLOCKS, Page
from stargauge.llm.words import make_text_udf

# An element with multiple links is treated as a menu if links exceed this fraction of its text.
MENU_LINK_RATIO = 0.8
# A subtree whose markup differs from the core's needs this fraction of the maximum density sum to be included.
COMPANION_RATIO = 0.75
# Search for the core near the page title if a density sum there reaches this fraction of the maximum.
TITLED_RATIO = 0.15
# Maximum length of the byline (author and date) above a user comment.
BYLINE_CHARS = 60


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for each row of `pages(page_id, url, html)`.

    The text is empty if the HTML is null or has no article. Duplicate rows and null ids or URLs are preserved.
    """
    extracted = pages.select(
        "page_id", "url", main_text_column(F.col("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text_column(html: Column) -> Column:
    """Return the article text in document order, with HTML entities decoded and whitespace collapsed."""

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(source or "") for source in sources.to_pylist()],
            pa.string(),
        )

    return make_text_udf(extract_batch, "string")(F.make_valid_utf8(html))


def extract_article_text(source: str) -> str:
    """Extract the main text from a single page's HTML."""
    page = Page(source.removeprefix("\N{BYTE ORDER MARK}"))
    is_content = ElementDensities(page).select()
    parts, current_block = [], None
    for idx, block, text in page.runs:
        if is_content[idx]:
            parts.append(text if block == current_block else f" {text}")
            current_block = block
    return " ".join("".join(parts).split())


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled up where links are rarer than on the page overall and down where denser."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_penalty + math.e))


def _is_headline(heading: str, title: str) -> bool:
    """Check whether a heading is a prefix or suffix covering over half of a title such as "Headline | Site"."""
    return 2 * len(heading) > len(title) and (
        title.startswith(heading) or title.endswith(heading)
    )


class ElementDensities:
    """Per-element counts, densities and density sums for a page, stored as lists by element index."""

    def __init__(self, page: Page):
        self.page, self.elements = page, page.elements
        self.own_chars, self.link_chars, self.link_tags = (
            [0] * len(self.elements) for _ in range(3)
        )
        for idx, _, text in page.runs:
            self.own_chars[idx] += len(text.strip())
        self.chars = self.own_chars.copy()
        self._count_descendants()
        self.is_furniture = find_boilerplate(
            page, [chars - links for chars, links in zip(self.chars, self.link_chars)]
        )

        link_ratio = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        tag_counts = (
            element.end - idx - 1 for idx, element in enumerate(self.elements)
        )
        counts = zip(self.chars, tag_counts, self.link_chars, self.link_tags)
        self.density = [
            composite_density(*element_counts, link_ratio) for element_counts in counts
        ]
        # Text directly inside a container counts as an additional child.
        self.sums = [
            (
                composite_density(chars, 1, 0, 0, link_ratio)
                if element.tag in CONTAINERS
                else 0.0
            )
            for chars, element in zip(self.own_chars, self.elements)
        ]
        self.best_below = list(range(len(self.elements)))
        self._sum_children()

    def select(self) -> list[bool]:
        """Return a mask of the elements whose direct text belongs to the article."""
        title, is_headline = self._title()
        scope = self._scope(title)
        core = self._whole_article(
            scope if self._is_article(scope, title) else self.best_below[scope]
        )
        path = self.page.path(core)
        threshold = min(self.density[idx] for idx in path)
        is_complete = self.elements[core].tag == "article"
        content_roots = {core}
        dense_elements = set(path[1:])
        for idx, element in enumerate(self.elements):
            if (
                idx == core
                or idx in dense_elements
                or element.parent not in dense_elements
                or self.is_furniture[idx]
            ):
                continue
            is_in_scope = scope < idx < self.elements[scope].end and not is_complete
            if self.density[idx] >= threshold:
                dense_elements.add(idx)
                if self._is_alike(core, idx) or (
                    is_in_scope and self._accompanies(core, idx)
                ):
                    content_roots.add(idx)
        if not is_complete and (
            is_headline or self._surroundings(title) in dense_elements
        ):
            content_roots.add(title)

        is_content = [core == 0]
        for idx, element in enumerate(self.elements[1:], 1):
            is_in_content = (
                is_content[element.parent]
                and not self.is_furniture[idx]
                and not self._is_menu(idx)
            )
            is_content.append(idx in content_roots or is_in_content)
        return is_content

    def _count_descendants(self) -> None:
        for idx in reversed(range(1, len(self.elements))):
            element = self.elements[idx]
            is_link = element.tag == "a" and "href" in element.markup.lower()
            if is_link:
                self.link_chars[idx] = self.chars[idx]
            self.chars[element.parent] += self.chars[idx]
            self.link_chars[element.parent] += self.link_chars[idx]
            self.link_tags[element.parent] += self.link_tags[idx] + is_link
        for idx, element in enumerate(self.elements):
            if self.link_chars[element.parent] == self.chars[element.parent]:
                self.link_chars[idx] = self.chars[idx]

    def _sum_children(self) -> None:
        candidates = [
            idx
            for idx in reversed(range(1, len(self.elements)))
            if not self.is_furniture[idx]
        ]
        # Skip elements with a byline, or many short user comments could outscore the article itself.
        for idx in filterfalse(self._is_signed, candidates):
            self.sums[self.elements[idx].parent] += self.density[idx]
        for idx in candidates:
            parent = self.elements[idx].parent
            self.best_below[parent] = max(
                self.best_below[idx], self.best_below[parent], key=self.sums.__getitem__
            )

    def _is_signed(self, idx: int) -> bool:
        """Check whether an element starts with a byline followed by a paragraph."""
        child, end = idx + 1, self.elements[idx].end
        if (
            child == end
            or self.elements[child].tag in TEXT_BLOCKS
            or not 0 < self.chars[child] <= BYLINE_CHARS
        ):
            return False
        next_child = self.elements[child].end
        return next_child < end and self.elements[next_child].tag == "p"

    def _title(self) -> tuple[int, bool]:
        """Return the index of the article heading (the body if none) and whether it matches the page title.

        Candidates are the headings that match the title, falling back to `h1` elements. The one whose enclosing
        element has the highest density sum is selected.
        """
        headings = {
            idx: text
            for idx, text in self.page.headings().items()
            if not self.is_furniture[idx]
        }
        headlines = [
            idx for idx, text in headings.items() if _is_headline(text, self.page.title)
        ]
        candidates = headlines or [
            idx for idx in headings if self.elements[idx].tag == "h1"
        ]
        return max(
            candidates, key=lambda idx: self.sums[self._surroundings(idx)], default=0
        ), bool(headlines)

    def _surroundings(self, idx: int) -> int:
        """Return the nearest ancestor with more text than the given element, falling back to the body."""
        chars = self.chars[idx]
        while idx and self.chars[idx] == chars:
            idx = self.elements[idx].parent
        return idx

    def _scope(self, title: int) -> int:
        """Return the title's nearest ancestor that is an `article` or dense enough to contain one, else the body."""
        for idx in self.page.path(title):
            is_dense = (
                self.sums[self.best_below[idx]]
                >= TITLED_RATIO * self.sums[self.best_below[0]]
            )
            if self.elements[idx].tag == "article" or (
                is_dense and self.chars[idx] > 2 * self.chars[title]
            ):
                return idx
        return 0

    def _is_article(self, scope: int, title: int) -> bool:
        """Check whether the scope is the title's own container rather than a layout wrapper with site menus."""
        subtree = range(scope, self.elements[scope].end)
        has_menu = any(
            self._is_menu(idx) or self.elements[idx].tag == "nav" for idx in subtree
        )
        return self._surroundings(title) == scope != 0 and not has_menu

    def _whole_article(self, best_idx: int) -> int:
        """Expand the top-scoring element to its outermost `article`, falling back to its nearest container."""
        path = self.page.path(best_idx)
        articles = [idx for idx in path if self.elements[idx].tag == "article"]
        return (
            articles[-1]
            if articles
            else next(idx for idx in path if self.elements[idx].tag in CONTAINERS)
        )

    def _is_alike(self, core: int, idx: int) -> bool:
        """Check whether an element contains blocks and shares the core's tag and class, as article sections do."""
        style, core_style = (
            (self.elements[i].tag, self.elements[i].attributes().get("class"))
            for i in (idx, core)
        )
        is_specific = style[0] == "section" or style[1] is not None
        return (
            style == core_style
            and is_specific
            and self.own_chars[idx] < self.chars[idx] / 2
        )

    def _accompanies(self, core: int, idx: int) -> bool:
        """Check whether an element is a sibling text block of the core or has a near-maximum density sum."""
        if self.elements[idx].tag in TEXT_BLOCKS:
            return self.elements[idx].parent == self.elements[core].parent != 0
        return self.sums[idx] >= COMPANION_RATIO * self.sums[self.best_below[0]]

    def _is_menu(self, idx: int) -> bool:
        tag = self.elements[idx].tag
        is_mostly_links = (
            self.link_tags[idx] > 1
            and self.link_chars[idx] > MENU_LINK_RATIO * self.chars[idx]
        )
        return is_mostly_links and (tag in CONTAINERS or tag in LISTS_AND_TABLES)
