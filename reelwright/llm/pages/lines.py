"""Parse possibly malformed HTML into lines of text annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

# Elements that do not break a line of text.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var
    wbr""".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block elements that structure text. All other block elements are treated as layout containers.
PROSE_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td
    tfoot th thead tr ul""".split()
)
# Elements implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Tags, and keywords in a class, id or role, that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice popup promo related share sidebar sponsor sponsored""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""
    < (?: !-- .*? (?: --> | \Z )
        | (script|style|title|textarea|template|noscript|iframe) (?=[\s>]) .*? (?: </\1[^>]*> | \Z )
        | (/?) ([a-z][^\s/>]*) ( (?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+ ) >?
        | [!?/] [^>]* >? )
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip classes like ``has-sidebar``, which describe the surrounding layout, not the element itself.
_NAME_TOKEN_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")


@dataclass(eq=False, slots=True)
class Container:
    """A layout block. Blocks with the same tag, class and ancestry have the same ``path`` hash."""

    parent: "Container | None"
    path: int
    depth: int


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements. ``furniture`` flags boilerplate."""

    tag: str
    container: Container
    furniture: bool = False
    link: bool = False
    headline: bool = False
    article: Container | None = None
    main: Container | None = None


class Line(NamedTuple):
    """The text between two block boundaries, with its markup context and link character count."""

    text: str
    place: ElementContext
    link_chars: int

    def key(self) -> int:
        """Hash the text and its container path, so that template lines match across pages."""
        return (
            xxhash.xxh3_64_intdigest(self.text.encode(), self.place.container.path) >> 1
        )


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible lines with entities decoded, skipping boilerplate elements."""
    stack = [ElementContext("", Container(None, 0, 0))]
    open_tags = Counter()
    lines: list[Line] = []
    fragments: list[tuple[str, ElementContext]] = []

    def flush_line() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(fragment) for fragment, context in fragments if context.link
            )
            lines.append(Line(text, fragments[0][1], link_chars))
        fragments.clear()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed = stack.pop().tag
            open_tags[closed] -= 1
            if closed == tag:
                return

    parts = [*_MARKUP_PATTERN.split(html), None, None, None, None]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not stack[-1].furniture:
            fragments.append((_decode_entities(text), stack[-1]))
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if fragments and tag not in INLINE_TAGS and not open_tags["svg"]:
            flush_line()
        if closing:
            close_tag(tag)
        elif tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            if tag not in INLINE_TAGS and not open_tags["svg"]:
                close_tag("p")
            if tag in IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            stack.append(_build_child_context(stack[-1], tag, attributes))
            open_tags[tag] += 1
    flush_line()
    return lines


def _decode_entities(text: str) -> str:
    # Truncate numeric references to stay within Python's limit on integer string conversion.
    # No valid code point has eight digits.
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


def _build_child_context(
    parent: ElementContext, tag: str, attributes: str
) -> ElementContext:
    _, container, is_boilerplate, in_link, in_headline, article, main = parent
    if is_boilerplate and tag != "main":
        return ElementContext(tag, container, True)
    attr_map = (
        dict(_ATTRIBUTE_PATTERN.findall(attributes.lower())) if attributes else {}
    )
    names = " ".join(
        attr_map[name].strip("\"'")
        for name in ("class", "id", "role")
        if name in attr_map
    )
    markers = BOILERPLATE_KEYWORDS.intersection(
        _NAME_TOKEN_PATTERN.findall(names)
    ) | BOILERPLATE_TAGS & {tag}
    is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
        "style", ""
    ).replace(" ", "")
    # A header inside an article contains its headline, so it is not boilerplate.
    is_boilerplate = is_hidden or bool(markers - {"header"} if article else markers)
    if tag not in INLINE_TAGS and tag not in PROSE_TAGS:
        path = xxhash.xxh3_64_intdigest(
            f"{tag} {attr_map.get('class')}".encode(), container.path
        )
        container = Container(container, path, container.depth + 1)
        if tag == "article":
            article = article or container
        elif tag == "main" or "main" in attr_map.get("role", ""):
            main = main or container
    in_link = in_link or tag == "a"
    in_headline = in_headline or tag == "h1"
    return ElementContext(
        tag, container, is_boilerplate, in_link, in_headline, article, main
    )
