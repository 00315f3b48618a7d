"""A lenient HTML tree builder that infers omitted optional tags."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("thead", "tbody", "tfoot"))
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main nav p pre search section summary table "
    "xmp".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_SCOPE_TAGS = CELL_TAGS | {"table", "caption", "template", "object", "button"}
_LIST_ITEM_SCOPE_TAGS = (BLOCK_TAGS | _SCOPE_TAGS) - {"address", "div", "p"}
_FOREIGN_TAGS = frozenset(("svg", "math"))
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "dt": ({"dt", "dd"}, _LIST_ITEM_SCOPE_TAGS),
    "dd": ({"dt", "dd"}, _LIST_ITEM_SCOPE_TAGS),
    "a": ({"a"}, BLOCK_TAGS | _SCOPE_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "rt": ({"rt", "rp"}, {"ruby"}),
    "rp": ({"rt", "rp"}, {"ruby"}),
}

# As in browsers, elements nested deeper than this become siblings; their text is kept.
_MAX_DEPTH = 160

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes, ordered child and text nodes, and declared styles."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    declared: dict[str, str] = field(default_factory=dict)


def parse(html: str) -> Element:
    """Parse any string into a body element, dropping comments and decoding character references."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        slash, name, attributes = markup.groups()
        if name is None:
            continue
        tag = name.lower()
        if slash:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT_END_PATTERNS:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            content, position = html[position:end], end
            builder.add_text(
                _decode_entities(content) if tag == "textarea" else content
            )
    builder.add_text(_decode_entities(html[position:]))
    return builder.body


class _TreeBuilder:
    """Maintains the stack of open elements and applies the implied-tag rules."""

    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether its element stays open."""
        if tag in ("html", "head", "body"):
            return False
        if tag in _TABLE_PART_TAGS and not self._enter_table_part(tag):
            return False
        if tag in _IMPLIED_END_TAG_RULES:
            self._close(*_IMPLIED_END_TAG_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._open.pop()
            elif tag == "table":
                self._close(("table",), _SCOPE_TAGS)
        self._push(Element(tag, _parse_attributes(attributes) if attributes else {}))
        # "/>" closes an element only inside SVG and MathML.
        if tag in VOID_TAGS or (
            attributes.endswith("/") and self._depth_of(_FOREIGN_TAGS, ())
        ):
            self._open.pop()
            return False
        return True

    def end(self, tag: str) -> None:
        """Handle an end tag. Most unmatched end tags are ignored."""
        if tag == "br":
            self.start(tag, "")
        elif tag == "p":
            if not self._close(("p",), _SCOPE_TAGS):
                self._open[-1].children.append(Element("p"))
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), ("table", "template"))
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "li":
            self._close((tag,), _SCOPE_TAGS | LIST_TAGS)
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS)
        elif depth := self._depth_of((tag,), _SCOPE_TAGS):
            # A misnested inline end tag does not close blocks that were opened inside its element.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _enter_table_part(self, tag: str) -> bool:
        """Close and open elements to give ``tag`` a valid parent. Return false outside a table."""
        parent_tags = {"table"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS
        if tag in CELL_TAGS:
            parent_tags.add("tr")
        if not (depth := self._depth_of(parent_tags, ("template",))):
            return False
        del self._open[depth + 1 :]
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr"))
        return True

    def _push(self, element: Element) -> None:
        del self._open[_MAX_DEPTH:]
        self._open[-1].children.append(element)
        self._open.append(element)

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._depth_of(tags, scope_tags):
            del self._open[depth:]
        return depth > 0

    def _depth_of(self, tags: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in tags:
                return depth
            if tag in scope_tags:
                break
        return 0


def _parse_attributes(source: str) -> dict[str, str]:
    """Return attribute values by name, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate to avoid Python's int conversion limit; eight digits already exceed the Unicode range.
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
