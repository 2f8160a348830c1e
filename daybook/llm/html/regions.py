"""Infer page regions from HTML markup, which is often sparse and sometimes misleading."""

from typing import NamedTuple

from daybook.llm.html.blocks import Element, Page

# Tag names and class, id and role keywords that identify the boilerplate around an article.
BOILERPLATE_NAMES = {
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement promo sponsor sponsored",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses",
    "extras": "byline meta share sharing social tags",
    "footer": "colophon contentinfo copyright foot footer legal",
}
CONTENT_NAMES = frozenset("article content entry main post story".split())

_BOILERPLATE_WORDS = frozenset(" ".join(BOILERPLATE_NAMES.values()).split())

# An element containing the title and more than this fraction of the page text is treated as the
# article wrapper, regardless of its name.
WRAPPER_TEXT_RATIO = 0.3


class Region(NamedTuple):
    """Region flags that apply to an element, directly or through an ancestor."""

    furniture: bool = False
    named_content: bool = False
    lead_article: bool = False
    other_article: bool = False
    most_prose: bool = False
    under_title: bool = False


def _is_boilerplate(
    element: Element, keywords: set[str], parent_region: Region, page_chars: int
) -> bool:
    hints = keywords & _BOILERPLATE_WORDS
    if not hints:
        return False
    if element.has_title and hints == {"header"}:
        return not (parent_region.named_content or keywords & CONTENT_NAMES)
    return not (element.has_title and element.chars > WRAPPER_TEXT_RATIO * page_chars)


def _find_title_section(page: Page) -> Element | None:
    """Return the smallest element containing both the last ``h1`` and some other text."""
    titles = [block.element for block in page.blocks if block.element.tag == "h1"]
    if not titles:
        return None
    section = titles[-1]
    while section.parent and section.chars == titles[-1].chars:
        section = section.parent
    return section


def block_regions(page: Page) -> list[Region]:
    """Return the region of each block."""
    root, *elements = page.elements
    articles = [element for element in elements if element.tag == "article"]
    lead_article = max(
        articles, key=lambda article: (article.has_title, article.chars), default=None
    )
    prose_section = max(page.elements, key=lambda element: element.prose)
    title_section = _find_title_section(page)

    regions = {
        root: Region(
            most_prose=root is prose_section, under_title=root is title_section
        )
    }
    for element in elements:
        parent_region = regions[element] = regions[element.parent]
        if (
            element.tag in ("p", "li")
            and not element.names
            and element not in (prose_section, title_section)
        ):
            continue
        keywords = {element.tag, *element.names}
        is_lead = element is lead_article
        is_article = element.tag == "article"
        regions[element] = Region(
            furniture=parent_region.furniture
            or _is_boilerplate(element, keywords, parent_region, root.chars),
            named_content=parent_region.named_content
            or not keywords.isdisjoint(CONTENT_NAMES),
            lead_article=parent_region.lead_article or is_lead,
            other_article=not is_lead and (parent_region.other_article or is_article),
            most_prose=parent_region.most_prose or element is prose_section,
            under_title=parent_region.under_title or element is title_section,
        )
    return [regions[block.element] for block in page.blocks]


def infer_labels_from_markup(page: Page) -> list[bool] | None:
    """Return whether each block is main text, or None if the page has no titled ``<article>``."""
    if not any(
        element.tag == "article" and element.has_title for element in page.elements
    ):
        return None
    regions = block_regions(page)
    return [
        region.lead_article and not (region.furniture or region.other_article)
        for region in regions
    ]
