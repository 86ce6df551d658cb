"""Parse an HTML page into a tree of block elements, tolerating malformed markup as a browser would."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
        |[!?][^>]*>?
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML element categories. Any other element is treated as inline and gets no node, unless flagged as boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd figure figcaption caption table".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section summary "
    "tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget widgets".split()
)


@dataclass(eq=False)
class Element:
    """A block element. `label` is its style signature: the tag, class and id, with digits removed."""

    tag: str
    label: str
    parent: "Element | None" = None
    in_article: bool = False
    is_furniture: bool = False
    children: list["Element"] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: its elements, parents first, and its (element, text, link length) runs in document order."""

    elements: list[Element]
    runs: list[tuple[Element, str, int]]

    def furniture(self) -> set[Element]:
        """Return the elements flagged as boilerplate and all their descendants."""
        boilerplate = set()
        for element in self.elements:
            if element.is_furniture or element.parent in boilerplate:
                boilerplate.add(element)
        return boilerplate


def parse(html: str) -> Page:
    """Parse an HTML page. Unmatched end tags are ignored, and unclosed elements are closed with their parent."""
    root = Element("body", "body")
    page, current, open_tags = Page([root], []), root, Counter()
    text_buffer, link_length, in_link, inline_depth = [], 0, False, 0

    def flush_text() -> None:
        nonlocal link_length
        if text := " ".join("".join(text_buffer).split()):
            page.runs.append((current, text, min(link_length, len(text))))
        text_buffer.clear()
        link_length = 0

    def close_element() -> str:
        nonlocal current, inline_depth
        flush_text()
        closed_tag, current, inline_depth = current.tag, current.parent, 0
        open_tags[closed_tag] -= 1
        return closed_tag

    parts = iter([None] * _MARKUP_PATTERN.groups + _MARKUP_PATTERN.split(html))
    for _, slash, tag, attributes, text in zip(*[parts] * (_MARKUP_PATTERN.groups + 1)):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        if tag in ("br", "hr"):
            text_buffer.append(" ")
        elif not tag or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            pass
        elif (
            tag == current.tag
            and tag not in _BLOCK_TAGS
            and (inline_depth or not slash)
        ):
            inline_depth += -1 if slash else 1
        elif slash:
            in_link &= tag not in _BLOCK_TAGS
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
            element = _build_element(tag, attributes, current.in_article)
            if tag in _BLOCK_TAGS or element.is_furniture:
                while tag in _BLOCK_TAGS and (
                    open_tags["p"] or current.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    close_element()
                flush_text()
                element.parent = current
                current.children.append(element)
                page.elements.append(element)
                open_tags[tag] += 1
                current = element
        if text:
            text_buffer.append(_decode_entities(text))
            link_length += in_link * len(text_buffer[-1])
    flush_text()
    _unmark_wrappers(page)
    return page


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects numeric character references with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#\d{99,};?", "\N{REPLACEMENT CHARACTER}", text))


def _build_element(tag: str, attributes: str, in_article: bool) -> Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # A heading's id is usually a slug of its text, so it does not indicate the heading's role.
    keys = ("class",) if tag in HEADING_TAGS else ("class", "id", "role", "itemprop")
    names = [name for key in keys if key in attrs for name in attrs[key].split()]
    # A class such as has-sidebar describes the page, not the element.
    words = {
        word.lower()
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    }
    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if in_article or words & {"article", "entry", "post"}:
        boilerplate_markers -= {"header"}
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    return Element(
        tag,
        label=".".join([tag, *(re.sub(r"\d+", "", name) for name in names)]),
        in_article=in_article
        or tag == "article"
        or "articleBody" in names
        or attrs.get("role") == "article",
        is_furniture=bool(boilerplate_markers) or is_hidden,
    )


def _unmark_wrappers(page: Page) -> None:
    """Clear the boilerplate flag on elements that wrap the main content, regardless of their class or id.

    A wrapper is any ancestor of `main`, or a form or div that contains the headline and has more text than the
    page's unflagged content.
    """
    content_lengths, landmarks = Counter(), {}
    for element, text, link_length in page.runs:
        content_lengths[element] += len(text) - link_length
    for element in reversed(page.elements):
        content_lengths[element.parent] += (
            0 if element.is_furniture else content_lengths[element]
        )
        if element in landmarks or element.tag in ("main", "article", "h1"):
            landmarks.setdefault(element.parent, set()).update(
                landmarks.get(element, ()), [element.tag]
            )
    for element in page.elements:
        tags = landmarks.get(element, ())
        has_most_text = content_lengths[element] > content_lengths[page.elements[0]]
        is_layout = element.tag == "form" or (
            element.tag == "div" and "h1" in tags and "head" not in element.label
        )
        if "main" in tags or (tags and is_layout and has_most_text):
            element.is_furniture = False
