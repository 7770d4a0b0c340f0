"""Detect boilerplate such as menus, adverts, notices and comments from a page's markup."""

import re
from collections.abc import Sequence

from stargauge.llm.markup import BLOCKS, HEADINGS, TEXT_BLOCKS, Element, Page

# Tags, ARIA roles, class and id tokens, and headings that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
SECTION_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)

# Class names like `has-sidebar` or `tag-cookies` describe an element's state or topic, not its role.
MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# An element containing all of a page's non-link text is a layout wrapper if its subtree is larger than this.
WRAPPER_ELEMENTS = 8


def find_boilerplate(page: Page, non_link_chars: Sequence[int]) -> list[bool]:
    """Flag boilerplate elements and their descendants, given each element's non-link character count.

    Wrappers around the article are never flagged, regardless of their class or id.
    """
    wrappers = set(page.path(_find_content_landmark(page, non_link_chars)))
    flagged_sections = {
        idx - 1
        for idx, _, text in page.runs
        if page.elements[idx].tag in HEADINGS
        and page.elements[idx].parent == idx - 1
        and SECTION_HEADING.fullmatch(text.strip())
    }
    is_boilerplate, is_inline = [False], [False]
    for idx, element in enumerate(page.elements[1:], 1):
        is_in_text = (
            is_inline[element.parent]
            or page.elements[element.parent].tag in TEXT_BLOCKS
        )
        is_inline.append(is_in_text and element.tag not in BLOCKS)
        if is_boilerplate[element.parent] or idx in wrappers:
            is_boilerplate.append(is_boilerplate[element.parent])
        else:
            name_matches = not is_inline[idx] and _has_boilerplate_name(element)
            is_boilerplate.append(
                name_matches
                or idx in flagged_sections
                or _has_boilerplate_attributes(element)
            )
    return is_boilerplate


def _find_content_landmark(page: Page, non_link_chars: Sequence[int]) -> int:
    """Locate the main content by its article title, falling back to the `main` element and then a wrapper.

    A wrapper contains either all of the page's non-link text, or a title and most of that text.
    """
    article_titles, main_regions = [], []
    standalone_title = wrapper = article_end = boilerplate_end = 0
    for idx, element in enumerate(page.elements):
        if idx < boilerplate_end:
            continue
        if element.tag in BOILERPLATE_TAGS and not (
            element.tag == "header" and idx < article_end
        ):
            boilerplate_end = element.end
        elif element.tag == "article":
            article_end = max(article_end, element.end)
        elif element.tag == "h1" and idx < article_end:
            article_titles.append(idx)
        elif element.tag == "h1":
            standalone_title = idx
        elif element.tag == "main":
            main_regions.append(idx)
        elif (
            non_link_chars[idx] == non_link_chars[0]
            and element.end - idx > WRAPPER_ELEMENTS
        ):
            wrapper = idx
    title_wrapper = next(
        (
            idx
            for idx in page.path(standalone_title)
            if 2 * non_link_chars[idx] > non_link_chars[0]
        ),
        0,
    )
    return [*article_titles, *main_regions, max(wrapper, title_wrapper)][0]


def _has_boilerplate_attributes(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS or element.tag == "form":
        return True
    if not element.markup:
        return False
    attributes = element.attributes()
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return attributes.get("role", "").lower() in BOILERPLATE_ROLES or bool(
        HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _has_boilerplate_name(element: Element) -> bool:
    if not element.markup:
        return False
    attributes = element.attributes()
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if element.tag in HEADINGS else attributes.get('id', '')}".split()
    name_tokens = (
        [token.lower() for token in NAME_WORD.findall(name)] for name in names
    )
    return any(
        not BOILERPLATE_NAMES.isdisjoint(tokens) and tokens[0] not in MODIFIER_PREFIXES
        for tokens in name_tokens
    )
