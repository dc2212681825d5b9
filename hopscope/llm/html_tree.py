"""Parse HTML into a tree of visible content, with browser-style error recovery.

Omitted end tags and table rows are implied, unmatched end tags are ignored, and hidden content is excluded.
Visibility is determined from tag names, attributes and inline styles; style sheets and scripts are not evaluated.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Tag names grouped by their role in the HTML standard's parsing and default rendering.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title"
    " video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
FOREIGN_TAGS = ("math", "svg")
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
TABLE_PART_TAGS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li"
    " main nav search section summary".split()
)
# A tag inside one of these cannot close an element outside it.
SCOPE_BOUNDARY_TAGS = CELLS | {"caption", "object", "table", "template"}
TABLE_WALLS = ("table", "template")
INLINE_WALLS = BLOCK_TAGS | SCOPE_BOUNDARY_TAGS
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that limit the search.
IMPLIED_END_TAGS = {
    "li": (("li",), LIST_TAGS | SCOPE_BOUNDARY_TAGS),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (TABLE_PART_TAGS - ROW_GROUPS, TABLE_WALLS),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), SCOPE_BOUNDARY_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, TABLE_WALLS)),
    **dict.fromkeys(
        ROW_GROUPS | {"caption", "colgroup"}, (TABLE_PART_TAGS, TABLE_WALLS)
    ),
}

MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0{8,}+([0-9]*+)")


class Element:
    """A node whose ``children`` are elements and strings.

    An element that is not ``displayed`` hides its whole subtree, whereas descendants can override ``visible``.
    """

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None" = None
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.displayed = True
        self.visible = True
        self.folded = tag == "details" and "open" not in attributes
        self.children: list[Element | str] = []
        if parent:
            self.inherit_from(parent)

    def inherit_from(self, parent: "Element") -> None:
        """Set ``displayed`` and ``visible`` from the element's tag, its attributes and ``parent``."""
        tag = self.tag
        attributes = self.attributes
        visible = parent.visible
        hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and "open" not in attributes
        )
        if "style" in attributes:
            declarations = (
                "".join(attributes["style"].lower().split())
                .replace("!important", "")
                .split(";")
            )
            style = dict(
                declaration.partition(":")[::2] for declaration in declarations
            )
            hidden = hidden or style.get("display") == "none"
            visible = {"hidden": False, "collapse": False, "visible": True}.get(
                style.get("visibility"), visible
            )
        hidden = hidden or parent.folded and tag != "summary"
        self.displayed, self.visible = parent.displayed and not hidden, visible


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(ATTRIBUTE_PATTERN.findall(attribute_text))
    }


def _is_self_closing(attribute_text: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attribute_text.endswith("/") and all(
        match.end() < len(attribute_text)
        for match in ATTRIBUTE_PATTERN.finditer(attribute_text)
    )


def _unescape_text(text: str) -> str:
    """Resolve character references, shortening overlong ones because Python rejects ints with thousands of digits."""
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#0\1\2", text))
        if "&" in text
        else text
    )


class TreeBuilder:
    """Build a tree using a stack of open elements. Depths are also indexed by tag to avoid scanning the stack."""

    def __init__(self, root: Element) -> None:
        self.page_attributes: dict[str, dict[str, str]] = {
            "html": {},
            "head": {},
            "body": {},
        }
        self._stack = [root]
        self._depths = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if (
            not depth
            or depth < len(self._stack) - 1
            and depth < self._innermost(boundary_tags)
        ):
            return False
        while len(self._stack) > depth or not self._stack[-1].tag:
            if tag := self._stack.pop().tag:
                self._depths[tag].pop()
        return True

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element such as ``b``. Open blocks inside it stay open but no longer inherit from it."""
        if self._close((tag,), INLINE_WALLS) or self._innermost(
            (tag,)
        ) <= self._innermost(SCOPE_BOUNDARY_TAGS):
            return
        depth = self._depths[tag].pop()
        # Leave the element on the stack as an anonymous placeholder that does not affect visibility.
        self._stack[depth].tag, self._stack[depth].attributes = "", {}
        for index in range(depth, len(self._stack)):
            parent, element = self._stack[index - 1 : index + 1]
            was_displayed = element.displayed
            was_visible = element.visible
            element.inherit_from(parent)
            if element.displayed and not was_displayed:
                parent.children.append(element)
            elif element.visible == was_visible:
                break

    def is_empty_shape(self, tag: str, attribute_text: str) -> bool:
        """Return whether a start tag is self-closing, which only SVG and MathML content allows."""
        return _is_self_closing(attribute_text) and (
            tag in FOREIGN_TAGS or self._innermost(FOREIGN_TAGS) > 0
        )

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        """Open an element after applying any implied end and start tags."""
        if tag in self.page_attributes:
            if not self._depths["template"]:
                self.page_attributes[tag] = attributes | self.page_attributes[tag]
            return
        if tag in TABLE_PART_TAGS and not self._depths["table"]:
            return
        if tag == "a" and self._depths["a"]:
            self._end_formatting("a")
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._close(("p",), SCOPE_BOUNDARY_TAGS)
        if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, SCOPE_BOUNDARY_TAGS)
        if tag in CELLS and self._innermost(("tr",)) < self._innermost(("table",)):
            self.start("tr", {})
        parent = self._stack[-1]
        element = Element(tag, attributes, parent)
        if element.displayed:
            parent.children.append(element)
        if tag not in VOID_TAGS and not self_closing:
            self._depths[tag].append(len(self._stack))
            self._stack.append(element)

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline element's end tag never closes a block."""
        if tag == "br":
            self.start("br", {})
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close((tag,), TABLE_WALLS)
        elif tag in FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag not in BLOCK_TAGS:
            self._close((tag,), INLINE_WALLS)
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,), SCOPE_BOUNDARY_TAGS
            )
            and tag == "p"
        ):
            self.start("hr", {})

    def text(self, text: str) -> None:
        """Append text to the innermost open element, unless it would be hidden."""
        parent = self._stack[-1]
        if parent.displayed and parent.visible and not parent.folded:
            parent.children.append(text)


def _build_tree(root: Element, html: str) -> TreeBuilder:
    builder, position = TreeBuilder(root), 0
    while markup := MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.text(_unescape_text(html[position : markup.start()]))
        closing_slash, tag, attribute_text = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing_slash:
            builder.end(tag)
        elif tag:
            self_closing = builder.is_empty_shape(tag, attribute_text)
            builder.start(
                tag,
                _parse_attributes(attribute_text) if attribute_text else {},
                self_closing,
            )
            if tag in RAW_TEXT_TAGS and not self_closing:
                end = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                builder.text(
                    _unescape_text(html[position:end])
                    if tag == "textarea"
                    else html[position:end]
                )
                position = end
    builder.text(_unescape_text(html[position:]))
    return builder


def parse(html: str) -> Element:
    """Parse any string into a tree of visible content, with no limit on nesting depth."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    default_root = Element("body", {})
    page_attributes = _build_tree(default_root, html).page_attributes
    body = Element(
        "body",
        page_attributes["body"],
        Element("html", page_attributes["html"], default_root),
    )
    if body.displayed and body.visible:
        return default_root
    # Reparse, because attributes on <html> and <body> apply to the whole page wherever those tags appear.
    _build_tree(body, html)
    return body
