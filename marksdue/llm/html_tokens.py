"""Tokenize an HTML page into tags and text runs, each with features used for weighting.

Malformed markup is parsed roughly as a browser would parse it, and never raises an error.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
NON_RENDERED_TAGS = frozenset(
    "script style title textarea noscript template iframe".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hr li ol p pre ul".split()
)
LAYOUT_BLOCK_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form head header hgroup "
    "html main menu nav section summary table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_BLOCK_TAGS | LAYOUT_BLOCK_TAGS
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
# Keywords commonly found in class, id and role attributes.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe topbar widget".split()
)
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
MIN_MENU_LINKS = 3

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(?P<closes>/?)(?P<name>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" or "tag-social" describe an element's contents, not its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}
_LONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Token(NamedTuple):
    """A tag or a run of ``text``, with the index of its enclosing ``block``.

    ``kind`` is a tag such as ``<p>`` or, for text, its context such as ``link``. ``zone`` is
    ``core`` within the element containing the densest prose and the title, otherwise ``margin``.
    ``mark`` is ``inside`` or ``outside`` the page's main ``<article>``, or empty if there is none.
    """

    kind: str
    zone: str
    mark: str
    block: int
    text: str


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    attributes: str
    role: str
    parent: "_Element | None"
    setting: str
    words: int = 0
    has_title: bool = False
    left_out: bool = False
    inside: bool = False
    in_core: bool = False
    in_header: bool = False


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, collapsing each boilerplate element (menu, ad, form) to ``<furniture>``."""
    elements, events = _parse(html)
    _mark_boilerplate(elements)
    content = _mark_content(elements)
    _mark_core(elements, content or elements[0])
    marks = ("outside", "inside") if content and content.name == "article" else ("", "")
    tokens, block_idx, line_breaks = [], 0, 0
    for element, tag, text in events:
        location = "core" if element.in_core else "margin", marks[element.inside]
        if element.left_out:
            if tag == element.name and not element.parent.left_out:
                block_idx += element.name in BLOCK_TAGS
                tokens.append(Token("<furniture>", *location, block_idx, ""))
        elif tag:
            line_breaks += tag == "br"
            block_idx += element.name in BLOCK_TAGS or line_breaks == 2
            kind = (
                f"<{tag}>"
                if element.name in BLOCK_TAGS or element.name == "a"
                else "<inline>"
            )
            tokens.append(Token(kind, *location, block_idx, " " if tag == "br" else ""))
        elif _is_shown(element):
            line_breaks *= text.isspace()
            tokens.append(Token(element.setting, *location, block_idx, text))
    return tokens


def _is_shown(element: _Element) -> bool:
    """Return whether an element's text is kept. Headers keep only headings in the main content."""
    is_title = element.inside and element.setting == "heading"
    return not element.left_out and (not element.in_header or is_title)


def _parse(html: str) -> tuple[list[_Element], list[tuple[_Element, str, str]]]:
    """Return all elements (parents first) and ``(element, tag, text)`` events in document order."""
    current = _Element("html", "", "", None, "loose")
    elements, events, open_counts, pos = [current], [], Counter(), 0

    def close_element() -> str:
        nonlocal current
        closed, current = current, current.parent
        open_counts[closed.name] -= 1
        events.append((closed, f"/{closed.name}", ""))
        return closed.name

    while pos < len(html):
        markup = _MARKUP_PATTERN.search(html, pos)
        if text := html[pos : markup.start() if markup else None]:
            text = (
                unescape(_LONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
            )
            current.words += len(text.split()) if current.setting != "link" else 0
            events.append((current, "", text))
        if markup is None:
            break
        pos, name = markup.end(), (markup["name"] or "").lower()
        if markup["closes"]:
            while open_counts[name] and close_element() != name:
                pass
        elif name in NON_RENDERED_TAGS:
            pos = (
                pos
                if markup[0].endswith("/>")
                else _END_TAG_PATTERNS[name].search(html, pos).end()
            )
        elif name:
            while (
                name in BLOCK_TAGS and open_counts["p"]
            ) or current.name in _IMPLIED_END_TAGS.get(name, ()):
                close_element()
            attributes, text_context = markup["attributes"], _get_text_context(
                name, current
            )
            element = _Element(
                name, attributes, _infer_role(name, attributes), current, text_context
            )
            elements.append(element)
            events.append((element, name, ""))
            is_self_closing = (
                markup[0].endswith("/>") and name not in BLOCK_TAGS and name != "a"
            )
            if name not in VOID_TAGS and not is_self_closing:
                current = element
                open_counts[name] += 1
    return elements, events


def _get_text_context(name: str, parent: _Element) -> str:
    if name in HEADING_TAGS or parent.setting == "heading" and name not in BLOCK_TAGS:
        return "heading"
    return {"a": "link", "p": "paragraph", "li": "item"}.get(name, parent.setting)


def _infer_role(name: str, attribute_text: str) -> str:
    """Infer a role from markup: hidden, furniture (boilerplate), header, content, or empty."""
    if name in ("html", "body"):
        return ""
    attributes = dict(_ATTRIBUTE_PATTERN.findall(attribute_text.lower()))
    if "hidden" in attributes or _INVISIBLE_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return "hidden"
    # Ignore heading IDs, which are usually derived from the heading text.
    keys = ("class", "role", "itemprop") + (() if name in HEADING_TAGS else ("id",))
    labels = _MODIFIER_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in keys)
    )
    keywords = set(re.findall("[a-z]+", labels))
    if name in BOILERPLATE_TAGS or keywords & BOILERPLATE_NAMES:
        return "furniture"
    if name == "header" or ("header" in keywords and name not in HEADING_TAGS):
        return "header"
    is_content = name in ("article", "main") or (
        name in LAYOUT_BLOCK_TAGS and keywords & CONTENT_NAMES
    )
    return "content" if is_content else ""


def _count_subtree_words(elements: list[_Element]) -> dict[_Element, int]:
    """Count the words in each element's subtree, ignoring links and excluded descendants."""
    word_counts = {element: element.words for element in elements}
    for element in reversed(elements[1:]):
        if not element.left_out:
            word_counts[element.parent] += word_counts[element]
    return word_counts


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Exclude boilerplate, unless it wraps the page's title or main content and most of its words.

    A block with several links and fewer non-link words than links is treated as a menu, regardless
    of its attributes.
    """
    word_counts = _count_subtree_words(elements)
    link_counts = Counter()
    for element in reversed(elements[1:]):
        element.parent.has_title |= element.has_title or element.name in ("h1", "main")
        mostly_links = link_counts[element] >= max(
            MIN_MENU_LINKS, word_counts[element] + 1
        )
        if mostly_links and element.name in BLOCK_TAGS and not element.has_title:
            element.role = "furniture"
        else:
            link_counts[element.parent] += link_counts[element] + (element.name == "a")
    for element in elements[1:]:
        wraps_page = (
            element.has_title and 2 * word_counts[element] > word_counts[elements[0]]
        )
        is_excluded = element.role == "hidden" or (
            element.role == "furniture" and not wraps_page
        )
        element.left_out = element.parent.left_out or is_excluded
        is_header = element.role == "header" and not wraps_page
        element.in_header = element.parent.in_header or is_header


def _mark_content(elements: list[_Element]) -> _Element | None:
    """Mark and return the page's declared main content element, or ``None`` if none qualifies.

    An ``<article>`` must contain most of the page's prose or its main title, which rules out
    teasers.
    """
    word_counts = _count_subtree_words(elements)
    content_elements = [
        element
        for element in elements
        if element.role == "content" and not element.left_out
    ]
    tag_counts = Counter(element.name for element in content_elements)
    title_ancestors = _find_main_title_ancestors(elements, word_counts)
    candidates = [
        element
        for element in content_elements
        if 2 * word_counts[element] > word_counts[elements[0]]
        or (element.name == "article" and element in title_ancestors)
        or (element.name == "main" and (element.has_title or tag_counts["main"] == 1))
    ]
    content = max(
        candidates, key=lambda el: (el.name == "article", word_counts[el]), default=None
    )
    for element in elements[1:]:
        element.inside = element is content or element.parent.inside
    return content


def _find_main_title_ancestors(
    elements: list[_Element], word_counts: dict[_Element, int]
) -> set[_Element]:
    """Return the ancestors of the ``<h1>`` whose section contains the most prose."""
    titles = [el for el in elements if el.name == "h1" and not el.left_out]
    title_counts, sections = Counter(titles), []
    for element in reversed(elements[1:]):
        if element in title_counts:
            title_counts[element.parent] += title_counts[element]
    for title in titles:
        container = title.parent
        # Outside the content, a header alongside other titles is a site header, not an article's.
        while container.in_header and (
            title_counts[container.parent] == 1 or container.parent.role == "content"
        ):
            container = container.parent
        sections.append(container)
    ancestors = set()
    container = max(sections, key=word_counts.get, default=None)
    while container:
        ancestors.add(container)
        container = container.parent
    return ancestors


def _mark_core(elements: list[_Element], scope: _Element) -> None:
    """Mark the core region of ``scope``.

    Start from the container with the most prose and expand it to include the title or, if there is
    no title, its siblings with the same tag and attributes.
    """
    visible = [el for el in elements if _is_shown(el) and el.inside == scope.inside]
    containers, prose_counts = {}, Counter({scope: 0})
    for element in elements:
        containers[element] = (
            element if element.name in LAYOUT_BLOCK_TAGS else containers[element.parent]
        )
    for element in visible:
        prose_counts[containers[element]] += element.words
    core = max(prose_counts, key=prose_counts.get)
    sibling_counts = Counter(
        (element.parent, element.name, element.attributes) for element in visible
    )
    title_containers = {element for element in visible if element.name == "h1"}
    for element in reversed(elements[1:]):
        if element in title_containers:
            title_containers.add(element.parent)
    while core is not scope and core not in title_containers:
        if (
            not title_containers
            and sibling_counts[core.parent, core.name, core.attributes] == 1
        ):
            break
        core = core.parent
    # Without a title, fall back to the whole scope unless the core contains most of the prose.
    word_counts = _count_subtree_words(elements)
    (
        core
        if title_containers or 2 * word_counts[core] > word_counts[scope]
        else scope
    ).in_core = True
    for element in elements[1:]:
        element.in_core |= element.parent.in_core
