"""Parse an HTML page into an element tree, recovering from malformed markup the way a browser does.

Spark's XPath functions need well-formed XML, which fetched pages are not. Only what extraction needs is kept: tag,
classes, link and text. Pages are tokenized with a single regular expression, since this is the hot path of ingestion.
"""

import re
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterable
from html import unescape
from operator import attrgetter
from urllib.parse import urljoin

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_TABLE_PART_TAGS = frozenset("caption col colgroup tbody td tfoot th thead tr".split())
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Foreign content (SVG, MathML) follows XML rules, except at integration points. Common HTML tags break out of it.
_FOREIGN_TAGS = frozenset(("svg", "math"))
_INTEGRATION_POINT_TAGS = frozenset(
    "desc foreignobject mi mn mo ms mtext title".split()
)
_FOREIGN_BREAKOUT_TAGS = (_HEADING_TAGS | _FORMATTING_TAGS - {"a", "font"}).union(
    "blockquote br center dd div dl dt hr img li menu ol p pre span sub sup table ul".split()
)
_SCOPE_BOUNDARY_TAGS = frozenset(
    "caption foreignobject object table td template th".split()
)
_STRUCTURAL_TAGS = (
    _BLOCK_TAGS | _SCOPE_BOUNDARY_TAGS | {"button", "tbody", "tfoot", "thead", "tr"}
)
_HIDDEN_TAGS = frozenset(("script", "style", "template"))
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.ASCII | re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
# Tree construction limits from the standard: how many identical formatting elements stay active (the "Noah's Ark
# clause"), and how many blocks one misnested end tag can move (the outer loop of the "adoption agency algorithm").
_MAX_IDENTICAL_ACTIVE_ELEMENTS = 3
_MAX_ADOPTION_ITERATIONS = 8

# A start tag implicitly closes an open element in the first set, unless one in the second set was opened after it.
_LIST_ITEM_SCOPE = _STRUCTURAL_TAGS - {"address", "div", "p"}
_TABLE_SCOPE = {"table", "template"}
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _LIST_ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _LIST_ITEM_SCOPE),
    "td": ({"td", "th"}, _TABLE_SCOPE),
    "th": ({"td", "th"}, _TABLE_SCOPE),
    "tr": ({"tr"}, _TABLE_SCOPE),
    "option": ({"option"}, _STRUCTURAL_TAGS),
    "button": ({"button"}, _SCOPE_BOUNDARY_TAGS),
}
# An end tag is ignored if one of these elements was opened after its start tag.
_END_TAG_SCOPES = {
    **dict.fromkeys(_STRUCTURAL_TAGS, _SCOPE_BOUNDARY_TAGS),
    **dict.fromkeys(("table", "tbody", "tfoot", "thead", "tr"), _TABLE_SCOPE),
    "template": (),
    "li": _SCOPE_BOUNDARY_TAGS | {"ol", "ul"},
    "p": _SCOPE_BOUNDARY_TAGS | {"button"},
}

_TEXT_AND_TAG_PATTERN = re.compile(
    r"""(?P<text>(?:[^<]+|<(?![a-z/!?]))*+)
    (?: <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[^>]*>?
      | \Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&#\w+;?|&\w+;")
_CLASS_TOKEN_PATTERN = re.compile(r"[^ \t\n\f\r]+")
_WHITESPACE_PATTERN = re.compile("[\t\n\f\r\xa0][ \t\n\f\r\xa0]*| [ \t\n\f\r\xa0]+")
_DEPTH_KEY = attrgetter("depth")


class Element:
    """An HTML element; `children` holds child elements and text nodes in document order."""

    __slots__ = (
        "tag",
        "class_text",
        "classes",
        "href",
        "attributes",
        "children",
        "depth",
    )

    def __init__(
        self,
        tag: str,
        class_text: str = "",
        classes: frozenset = frozenset(),
        href: str | None = None,
        attributes=(),
    ):
        self.tag = tag
        self.class_text = class_text
        self.classes = classes
        self.href = href
        self.attributes = attributes
        self.children = []
        self.depth = 0

    def empty_copy(self) -> "Element":
        return Element(
            self.tag, self.class_text, self.classes, self.href, self.attributes
        )

    def contents(self) -> list:
        """Return all descendant elements and text nodes in document order."""
        nodes, stack = [], self.children[::-1]
        while stack:
            node = stack.pop()
            nodes.append(node)
            if type(node) is Element and node.children:
                stack += node.children[::-1]
        return nodes

    def descendants(self) -> list["Element"]:
        return [node for node in self.contents() if type(node) is Element]

    def of_class(self, name: str) -> list["Element"]:
        return [
            node
            for node in self.contents()
            if type(node) is Element and name in node.classes
        ]

    def text(self) -> str:
        """Return the rendered text, with whitespace collapsed, a line break per `br`, and each line trimmed."""
        if len(self.children) == 1 and type(self.children[0]) is str:
            return _WHITESPACE_PATTERN.sub(" ", unescape(self.children[0])).strip(" ")
        lines = [[]]
        for node in self.contents():
            if type(node) is str:
                lines[-1].append(unescape(node))
            elif node.tag == "br":
                lines.append([])
        return "\n".join(
            [_WHITESPACE_PATTERN.sub(" ", "".join(line)).strip(" ") for line in lines]
        ).strip("\n")

    def link(self, page_url: str) -> str | None:
        """Resolve `href` to an absolute URL. An invalid URL is returned unchanged."""
        if self.href is None:
            return None
        try:
            return urljoin(page_url, self.href.strip(" \t\n\f\r"))
        except ValueError:
            return self.href


def _parse_attributes(source: str) -> tuple[str, frozenset, str | None, frozenset]:
    attrs = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(source):
        attrs.setdefault(
            name.lower(),
            _ATTRIBUTE_ENTITY_PATTERN.sub(
                lambda entity: unescape(entity[0]), "".join(value_groups)
            ),
        )
    class_text = attrs.get("class", "")
    return (
        class_text,
        frozenset(_CLASS_TOKEN_PATTERN.findall(class_text)),
        attrs.get("href"),
        frozenset(attrs.items()),
    )


class _TreeBuilder:
    """Incrementally builds the element tree for one page.

    Open elements are also indexed by tag to avoid scanning the stack. `active` holds the active formatting elements
    of the current table cell, and `carried` holds those implicitly closed by the end of a block, which are reopened
    at the next text node. An element's `depth` is only a sort key among the open elements.
    """

    def __init__(self) -> None:
        self.open = [Element("")]
        self.by_tag = defaultdict(list)
        self.active = defaultdict(list)
        self.carried = {}
        self.outer_cells = []

    def add(self, element: Element, is_empty: bool = False) -> None:
        tag, parent = element.tag, self.open[-1]
        if tag not in _HIDDEN_TAGS:
            parent.children.append(element)
        if not is_empty:
            element.depth = parent.depth + 1
            self.open.append(element)
            self.by_tag[tag].append(element)
            if tag in _SCOPE_BOUNDARY_TAGS:
                self.outer_cells.append((self.active, self.carried))
                self.active, self.carried = defaultdict(list), {}

    def hand_on(self, element: Element, *replacement: Element) -> None:
        """Replace an active formatting element with its copy, or remove it if no replacement is given."""
        identical = self.active[element.tag, element.attributes]
        if element in identical:
            index = identical.index(element)
            identical[index : index + 1] = replacement

    def resume_formatting(self) -> None:
        for element in sorted(
            (element for pending in self.carried.values() for element in pending),
            key=_DEPTH_KEY,
        ):
            self.add(element.empty_copy())
            self.hand_on(element, self.open[-1])
        self.carried.clear()

    def innermost(
        self, tags: Iterable[str], boundary_tags: Iterable[str]
    ) -> Element | None:
        """Return the innermost open element matching `tags`, unless one of `boundary_tags` is open inside it."""
        found = None
        for tag in tags:
            if (tag_stack := self.by_tag.get(tag)) and not (
                found and found.depth > tag_stack[-1].depth
            ):
                found = tag_stack[-1]
        if found and found is not self.open[-1]:
            if any(
                tag_stack[-1].depth > found.depth
                for tag_stack in map(self.by_tag.get, boundary_tags)
                if tag_stack
            ):
                return None
        return found

    def close(self, element: Element | None) -> None:
        """Close an open element and all of its open descendants."""
        while element:
            popped = self.open.pop()
            self.by_tag[popped.tag].pop()
            if popped.tag in _SCOPE_BOUNDARY_TAGS:
                self.active, self.carried = self.outer_cells.pop()
            if popped is element:
                return
            if (
                popped.tag in _FORMATTING_TAGS
                and popped in self.active[popped.tag, popped.attributes]
            ):
                self.carried.setdefault(popped.tag, deque()).appendleft(popped)

    def end_formatting(self, tag: str) -> None:
        """Close a formatting element. Blocks still open inside it are reparented and stay open."""
        if self.carried.get(tag):
            return self.hand_on(self.carried[tag].pop())
        for _ in range(_MAX_ADOPTION_ITERATIONS):
            if not (element := self.innermost((tag,), _SCOPE_BOUNDARY_TAGS)):
                return
            element_idx = bisect_left(self.open, element.depth, key=_DEPTH_KEY)
            block_idx = next(
                (
                    i
                    for i in range(element_idx + 1, len(self.open))
                    if self.open[i].tag in _STRUCTURAL_TAGS
                ),
                None,
            )
            if block_idx is None:
                self.hand_on(element)
                return self.close(element)
            for moved in self.open[element_idx : block_idx + 1]:
                del self.by_tag[moved.tag][
                    bisect_left(self.by_tag[moved.tag], moved.depth, key=_DEPTH_KEY)
                ]
            block = self.open[block_idx - 1].children.pop()
            wrapper = element.empty_copy()
            wrapper.children, block.children = block.children, [wrapper]
            wrapper.depth, block.depth = block.depth, element.depth
            self.open[element_idx - 1].children.append(block)
            self.open[element_idx : block_idx + 1] = [block, wrapper]
            self.hand_on(element, wrapper)
            for moved in (block, wrapper):
                insort(self.by_tag[moved.tag], moved, key=_DEPTH_KEY)

    def start(self, element: Element, source: str) -> bool:
        """Handle a start tag with the raw attribute string `source`; return whether raw text follows it."""
        tag, by_tag = element.tag, self.by_tag
        foreign_root = (by_tag["svg"] or by_tag["math"]) and self.innermost(
            _FOREIGN_TAGS, _INTEGRATION_POINT_TAGS
        )
        while foreign_root and tag in _FOREIGN_BREAKOUT_TAGS:
            self.close(foreign_root)
            foreign_root = self.innermost(_FOREIGN_TAGS, _INTEGRATION_POINT_TAGS)
        if foreign_root or tag in _FOREIGN_TAGS:
            self.resume_formatting()
            self.add(
                element, is_empty=_ATTRIBUTE_PATTERN.sub("=", source).endswith("/")
            )
        elif tag in _RAW_TEXT_END_PATTERNS:
            return True
        elif tag not in _DOCUMENT_TAGS and (
            tag not in _TABLE_PART_TAGS or by_tag["table"]
        ):
            self._start_html(element)
        return False

    def _start_html(self, element: Element) -> None:
        tag = element.tag
        if tag in _IMPLIED_END_TAGS:
            self.close(self.innermost(*_IMPLIED_END_TAGS[tag]))
        elif tag == "a":
            self.end_formatting("a")
        if tag in _BLOCK_TAGS:
            if self.by_tag["p"]:
                self.close(self.innermost(("p",), _END_TAG_SCOPES["p"]))
            if tag in _HEADING_TAGS and self.open[-1].tag in _HEADING_TAGS:
                self.close(self.open[-1])
        elif self.carried:
            self.resume_formatting()
        self.add(element, tag in _VOID_TAGS)
        if tag in _FORMATTING_TAGS:
            identical = self.active[tag, element.attributes]
            identical.append(element)
            del identical[:-_MAX_IDENTICAL_ACTIVE_ELEMENTS]

    def end(self, tag: str) -> None:
        if (
            self.open[-1].tag == tag
            and not self.carried
            and tag not in _SCOPE_BOUNDARY_TAGS
        ):
            self.by_tag[tag].pop()
            popped = self.open.pop()
            if tag in _FORMATTING_TAGS:
                self.hand_on(popped)
        elif tag in _FORMATTING_TAGS:
            self.end_formatting(tag)
        elif element := self.innermost(
            _HEADING_TAGS if tag in _HEADING_TAGS else (tag,),
            _END_TAG_SCOPES.get(tag, _STRUCTURAL_TAGS),
        ):
            self.close(element)
        elif tag in ("p", "br"):
            self.add(Element(tag), is_empty=True)


def parse(html: str | None, attribute_cache: dict | None = None) -> Element:
    """Parse a page and return its root. Scripts, styles, templates, comments and null pages yield no content.

    A site's pages repeat most attribute strings. Share `attribute_cache` across calls to parse each only once.
    """
    tree = _TreeBuilder()
    attribute_cache = {} if attribute_cache is None else attribute_cache
    html = html or ""
    tokens = _TEXT_AND_TAG_PATTERN.finditer(html)
    while token := next(tokens, None):
        text, closing, tag, source = token.groups()
        if text:
            if tree.carried:
                tree.resume_formatting()
            tree.open[-1].children.append(text)
        if closing:
            tree.end(tag.lower())
        elif tag:
            if source not in attribute_cache:
                attribute_cache[source] = _parse_attributes(source)
            if tree.start(
                Element(tag := tag.lower(), *attribute_cache[source]), source
            ):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, token.end())
                if tag == "textarea":
                    tree.open[-1].children.append(html[token.end() : end_match.start()])
                tokens = _TEXT_AND_TAG_PATTERN.finditer(html, end_match.end())
    return tree.open[0]
