"""Parse possibly malformed HTML into a tree using the HTML5 tree construction rules.

Spark's XML functions reject real-world pages, and ``html.parser`` neither closes unclosed elements
nor reopens formatting elements. This module runs inside extraction tasks and has no Spark imports.
"""

import re
from collections import Counter
from html import unescape
from html.entities import html5


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML5 parsing algorithm.
_VOID = _tag_set(
    "area base br col embed hr img input keygen link meta param source track wbr"
)
_RAW_TEXT = _tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
_HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
_BLOCKS = _HEADINGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li listing main menu nav ol p plaintext pre search section "
    "summary table ul xmp"
)
_CELLS = _tag_set("caption td th")
_ROW_GROUPS = _tag_set("colgroup tbody tfoot thead")
_TABLE_STRUCTURE = _ROW_GROUPS | _tag_set("table tr")
_TABLE_PARTS = _CELLS | _ROW_GROUPS | _tag_set("col tr")
_SCOPE_BOUNDARIES = _CELLS | _tag_set("applet html marquee object table template")
_SPECIAL = _BLOCKS | _TABLE_PARTS | _SCOPE_BOUNDARIES | _tag_set("body button select")
_HEAD_CONTENT = _tag_set("base link meta noframes noscript script style template title")
# Within SVG and MathML: elements that can contain HTML, and HTML tags that end foreign content.
_INTEGRATION_POINTS = _tag_set("desc foreignobject mi mn mo ms mtext title")
_FOREIGN_BREAKOUT_TAGS = _HEADINGS | _tag_set(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strike strong sub sup table tt u ul var"
)

# Elements implicitly closed by a start tag, as (tags to close, scope boundaries) pairs.
_LIST_ITEM_BOUNDARIES = _SPECIAL - _tag_set("address div p")
_END_P = (_tag_set("p"), _SCOPE_BOUNDARIES | _tag_set("button"))
_END_CELL, _END_ROW, _END_GROUP = (
    (targets, _tag_set("table"))
    for targets in (_CELLS | _tag_set("colgroup"), _tag_set("tr"), _ROW_GROUPS)
)
_IMPLIED_ENDS = {
    **dict.fromkeys(_BLOCKS, [_END_P]),
    **dict.fromkeys(_CELLS, [_END_CELL]),
    **dict.fromkeys(_ROW_GROUPS, [_END_CELL, _END_ROW, _END_GROUP]),
    **dict.fromkeys(("dd", "dt"), [(_tag_set("dd dt"), _LIST_ITEM_BOUNDARIES), _END_P]),
    "li": [(_tag_set("li"), _LIST_ITEM_BOUNDARIES), _END_P],
    "tr": [_END_CELL, _END_ROW],
    "table": [(_tag_set("table"), _CELLS), _END_P],
    "button": [(_tag_set("button"), _SCOPE_BOUNDARIES)],
    "option": [(_tag_set("option"), _SPECIAL)],
    "optgroup": [(_tag_set("option"), _SPECIAL), (_tag_set("optgroup"), _SPECIAL)],
}
# Scope boundaries that stop the search for an end tag's matching open element.
_END_TAG_BOUNDARIES = {
    **dict.fromkeys(_SPECIAL, _SCOPE_BOUNDARIES),
    **dict.fromkeys(_TABLE_PARTS | _TABLE_STRUCTURE, _tag_set("table")),
    "li": _SCOPE_BOUNDARIES | _tag_set("ol ul"),
    "p": _END_P[1],
}

_TAG_BODY = r"""(?:[^>=]++|=[\t\n\f ]*+(?:"[^"]*+"?|'[^']*+'?|[^\t\n\f >]*+))*+"""
_RAW_TEXT_ENDS = {
    name: re.compile(rf"(?ai)</{name}[\t\n\f />]") for name in _RAW_TEXT - {"plaintext"}
}
_CDATA = re.compile(r"(?s)<!\[CDATA\[(.*?)(?:\]\]>|\Z)")
_COMMENTS = r"!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?=.))[^>]*+>?"
_MARKUP = re.compile(rf"(?ais)<(?:/?[a-z]{_TAG_BODY}>?|{_COMMENTS})")
_TAG = re.compile(rf"(?ais)<(/?)([a-z][^\t\n\f />]*+)({_TAG_BODY})>")
_ATTRIBUTE = re.compile(
    r"""(?a)([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ENTITY = re.compile(r"(?a)&(#\w+;?|[^\W_]+[;=]?)")
_NUMERIC_ENTITY = re.compile(r"&#(?:[xX]([0-9a-fA-F]+)|([0-9]+));?")
_CLASS = re.compile(r"[^\t\n\f\r ]+")

# Pages from the same site repeat the same tags, so each task caches its parsed tags.
_KNOWN_TAGS: dict[str, "Tag"] = {}
_MAX_KNOWN_TAGS = 20_000
_MAX_CACHED_TAG_LENGTH = 400


def _decode_numeric_entity(match: re.Match) -> str:
    """``unescape`` would drop control characters and fail on endless numbers; it gets only the others."""
    code_point = int(
        (match[1] or match[2]).lstrip("0")[:8] or "0", 16 if match[1] else 10
    )
    return f"&#{code_point};" if unescape(f"&#{code_point};") else chr(code_point)


def _decode_entities(text: str) -> str:
    return (
        unescape(_NUMERIC_ENTITY.sub(_decode_numeric_entity, text))
        if "&" in text
        else text
    )


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value, preserving entity-like text such as '?a=1&copy=2'."""
    return (
        _decode_entities(match[0])
        if match[1][0] == "#"
        else html5.get(match[1], match[0])
    )


class Tag:
    """A parsed markup token. Comments and truncated tags have an empty name."""

    __slots__ = ("name", "closing", "self_closing", "attributes", "steps", "identity")

    def __init__(self, markup: str):
        match = _TAG.match(markup)
        slash, name, body = match.groups() if match else ("", "", "")
        self.name = name.lower()
        self.closing = bool(slash)
        self.self_closing = body.endswith("/")
        self.attributes: dict[str, str] = {}
        for key, *value in _ATTRIBUTE.findall(body):
            self.attributes.setdefault(
                key.lower(), _ENTITY.sub(_decode_attribute_entity, "".join(value))
            )
        classes = _CLASS.findall(self.attributes.get("class", ""))
        self.steps = {self.name, *[f".{token}" for token in classes]}
        self.identity = self.name, frozenset(self.attributes.items())


def _parse_tag(markup: str) -> Tag:
    tag = Tag(markup)
    if len(markup) <= _MAX_CACHED_TAG_LENGTH:
        if len(_KNOWN_TAGS) >= _MAX_KNOWN_TAGS:
            _KNOWN_TAGS.clear()
        _KNOWN_TAGS[markup] = tag
    return tag


class Element:
    """A start tag with its child elements and text nodes. SVG and MathML elements are ``foreign``."""

    __slots__ = ("tag", "children", "foreign")

    def __init__(
        self, tag: Tag, children: list["Element | str"], foreign: bool = False
    ):
        self.tag = tag
        self.children = children
        self.foreign = foreign


class _OpenElementStack:
    """The stack of open elements, from the root to the current insertion point."""

    def __init__(self):
        self.elements = [Element(Tag("<html>"), [])]
        self.names = ["html"]
        self.interrupted: list[Tag] = []
        self.in_form = False

    def text(self, text: str) -> None:
        if self.names[-1] in ("html", "head") and text.strip("\t\n\f "):
            self._start_section(Tag("<body>"))
        if self.interrupted:
            self._resume_formatting()
        siblings, index = self._place(misplaced=not text.isspace())
        if index and type(siblings[index - 1]) is str:
            siblings[index - 1] += text
        else:
            siblings.insert(index, text)

    def start(self, tag: Tag) -> None:
        name, names = tag.name, self.names
        while self.elements[-1].foreign and names[-1] not in _INTEGRATION_POINTS:
            if name not in _FOREIGN_BREAKOUT_TAGS:
                self._start_foreign(tag)
                return
            del self.elements[-1], names[-1]
        if name in ("html", "head", "body"):
            self._start_section(tag)
            return
        if (name in _TABLE_PARTS and "table" not in names) or (
            name == "form" and self.in_form
        ):
            return
        self.in_form |= name == "form"
        if names[-1] in ("html", "head") and name not in _HEAD_CONTENT:
            self._start_section(Tag("<body>"))
        for targets, boundaries in _IMPLIED_ENDS.get(name, ()):
            if not targets.isdisjoint(names):
                self._close(self._find(targets, boundaries))

        if name in _HEADINGS and names[-1] in _HEADINGS:
            self._close(len(names) - 1)
        elif name == "a" and (self.interrupted or "a" in names):
            self._end_formatting(name)
        elif name in ("td", "th") and names[-1] != "tr":
            self.start(Tag("<tr>"))
        elif name == "tr" and names[-1] == "table":
            self.start(Tag("<tbody>"))

        if self.interrupted and name not in _BLOCKS | _TABLE_PARTS | _HEAD_CONTENT:
            self._resume_formatting()
        if name in ("svg", "math"):
            self._start_foreign(tag)
        else:
            self._push(tag, [])
            if name in _VOID:
                del self.elements[-1], names[-1]

    def end(self, name: str) -> None:
        if name in ("html", "body"):
            return
        self.in_form &= name != "form"
        if self.names[-1] == name and not self.interrupted:
            del self.elements[-1], self.names[-1]
        elif name in _FORMATTING:
            self._end_formatting(name)
        elif depth := self._find(
            _HEADINGS if name in _HEADINGS else (name,),
            _END_TAG_BOUNDARIES.get(name, _SPECIAL),
        ):
            self._close(depth)
        elif name in ("p", "br"):
            self.elements[-1].children.append(Element(Tag(f"<{name}>"), []))

    def _start_foreign(self, tag: Tag) -> None:
        self._push(tag, [], foreign=True)
        if tag.self_closing:
            del self.elements[-1], self.names[-1]

    def _start_section(self, tag: Tag) -> None:
        if tag.name == "html" and not self.elements[0].tag.attributes:
            self.elements[0].tag = tag
        elif tag.name != "html" and "body" not in self.names:
            self._close(1)
            self._push(tag, [])

    def _place(self, misplaced: bool) -> tuple[list, int]:
        """Return the insertion point. Table content outside a cell is foster-parented before the table."""
        if misplaced and self.names[-1] in _TABLE_STRUCTURE:
            siblings = self.elements[self._find(("table",), ()) - 1].children
            return siblings, max(len(siblings) - 1, 0)
        siblings = self.elements[-1].children
        return siblings, len(siblings)

    def _push(self, tag: Tag, children: list, foreign: bool = False) -> None:
        element = Element(tag, children, foreign)
        siblings, index = self._place(misplaced=tag.name not in _TABLE_PARTS)
        siblings.insert(index, element)
        self.elements.append(element)
        self.names.append(tag.name)

    def _find(self, targets, boundaries) -> int:
        """Return the depth of the innermost target element in scope, or 0 if there is none."""
        for depth in range(len(self.names) - 1, 0, -1):
            if self.names[depth] in targets:
                return depth
            if self.names[depth] in boundaries:
                break
        return 0

    def _close(self, depth: int) -> None:
        """Close an element and its descendants. Outside cells, unclosed formatting is reopened later."""
        if not 0 < depth < len(self.names):
            return
        descendants = self.elements[depth + 1 :]
        unclosed = [
            node.tag
            for node in descendants
            if node.tag.name in _FORMATTING and not node.foreign
        ]
        self.interrupted = (
            unclosed + self.interrupted
            if _SCOPE_BOUNDARIES.isdisjoint(self.names[depth:])
            else []
        )
        del self.elements[depth:], self.names[depth:]

    def _resume_formatting(self) -> None:
        """Reopen implicitly closed formatting elements, keeping at most three copies of the same tag."""
        pending_tags, self.interrupted = self.interrupted, []
        tag_counts = Counter(tag.identity for tag in pending_tags)
        for tag in pending_tags:
            if tag_counts[tag.identity] <= 3:
                self._push(tag, [])
            else:
                tag_counts[tag.identity] -= 1

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element, reparenting its open blocks while keeping their content formatted."""
        for index in reversed(range(len(self.interrupted))):
            if self.interrupted[index].name == name:
                del self.interrupted[index]
                return
        depth = self._find((name,), _SCOPE_BOUNDARIES)
        while depth and not _SPECIAL.isdisjoint(self.names[depth:]):
            index = next(
                index
                for index in range(depth, len(self.names))
                if self.names[index] in _SPECIAL
            )
            formatting, *intermediate, block = self.elements[depth : index + 1]
            descendants = self.elements[index + 1 :]
            self.elements[index - 1].children.remove(block)
            del self.elements[depth:], self.names[depth:]
            for tag in [
                node.tag for node in intermediate if node.tag.name in _FORMATTING
            ] + [block.tag]:
                self._push(tag, [])
            depth = len(self.names)
            self._push(formatting.tag, block.children)
            self.elements += descendants
            self.names += [node.tag.name for node in descendants]
        self._close(depth)


def _consume_raw_text(element: Element, html: str, start: int) -> int:
    """Append the raw text up to the end tag to an element such as ``script``, and return the end offset."""
    name = element.tag.name
    end_match = name in _RAW_TEXT_ENDS and _RAW_TEXT_ENDS[name].search(html, start)
    stop = end_match.start() if end_match else len(html)
    if text := html[start:stop]:
        element.children.append(
            _decode_entities(text) if name in ("textarea", "title") else text
        )
    return stop


def parse_page(html: str) -> Element:
    """Parse an HTML page and return its root element. Accepts any string."""
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    stack, offset = _OpenElementStack(), 0
    while True:
        match = _MARKUP.search(html, offset)
        if text := html[offset : match and match.start()]:
            stack.text(_decode_entities(text).replace("\0", ""))
        if not match:
            return stack.elements[0]
        markup, offset = match[0], match.end()
        tag = _KNOWN_TAGS.get(markup) or _parse_tag(markup)
        if tag.closing:
            stack.end(tag.name)
        elif tag.name:
            stack.start(tag)
            if (
                tag.name in _RAW_TEXT
                and stack.names[-1] == tag.name
                and not stack.elements[-1].foreign
            ):
                offset = _consume_raw_text(stack.elements[-1], html, offset)
        elif stack.elements[-1].foreign and (
            cdata := _CDATA.match(html, match.start())
        ):
            stack.text(cdata[1])
            offset = cdata.end()
        elif markup[1] in "!?/" and markup != "</>":
            # Comments match no selector, but they separate adjacent text nodes.
            stack.elements[-1].children.append(Element(tag, []))
