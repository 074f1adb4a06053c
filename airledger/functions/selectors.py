"""Extract values from a parsed HTML page.

A selector is a tag name, such as ``"span"``, or a class with a leading dot, such as ``".track-title"``.
A path is a sequence of selectors. Each step takes the first match in document order within the
previous match, including that element itself. There is no backtracking if a step fails.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from airledger.functions.markup import Element, parse_page

# The Unicode White_Space characters. ``str.strip()`` would also remove U+001C to U+001F.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


class Field(NamedTuple):
    """A field to extract. Its value is null if the markup is missing, or '' if present but empty.

    The value is the text of the element matched by ``path``, or that element's ``attribute``. If
    ``above`` is set, the path starts at the last match of that selector that opens before the record,
    such as a section heading. The value is then null only if there is no such element.
    """

    path: Sequence[str] = ()
    attribute: str | None = None
    above: str | None = None


def _normalize_step(selector: str) -> str:
    return selector if selector[0] == "." else selector.lower()


def _iter_elements(root: Element, stop_at: str | None = None) -> Iterator[Element]:
    """Yield elements in document order, without descending into those that match ``stop_at``."""
    stack = [root]
    while stack:
        node = stack.pop()
        if type(node) is not str:
            yield node
            if stop_at not in node.tag.steps:
                stack += node.children[::-1]


def _first(root: Element, selector: str) -> Element | None:
    stack = [root]
    while stack:
        node = stack.pop()
        if type(node) is not str:
            if selector in node.tag.steps:
                return node
            stack += node.children[::-1]
    return None


def _extract_text(root: Element) -> str:
    """Trim all descendant text nodes and join the non-empty ones with spaces."""
    parts, stack = [], root.children[::-1]
    while stack:
        node = stack.pop()
        if type(node) is not str:
            stack += node.children[::-1]
        elif trimmed := node.strip(_WHITE_SPACE):
            parts.append(trimmed)
    return " ".join(parts)


def _extract_value(element: Element, field: Field) -> str | None:
    for selector in field.path:
        element = _first(element, _normalize_step(selector))
        if element is None:
            return None
    if field.attribute:
        return element.tag.attributes.get(field.attribute.lower())
    return _extract_text(element)


def _iter_heading_values(
    root: Element, records: list[Element], field: Field
) -> Iterator[str | None]:
    record_set = set(records)
    heading_selector = _normalize_step(field.above)
    value = None
    for element in _iter_elements(root):
        if element in record_set:
            yield value
        if heading_selector in element.tag.steps:
            value = _extract_value(element, field) or ""


def select_values(
    html: str | None,
    page_fields: Mapping[str, Field],
    container: str | None,
    record_fields: Mapping[str, Field],
) -> dict:
    """Return a page's record count, a value per page field and a list per record field."""
    if html is None:
        return {"n_records": 0, **{name: [] for name in record_fields}}
    root, records = parse_page(html), []
    if container:
        selector = _normalize_step(container)
        records = [
            element
            for element in _iter_elements(root, selector)
            if selector in element.tag.steps
        ]
    values = {name: _extract_value(root, field) for name, field in page_fields.items()}
    for name, field in record_fields.items():
        if field.above:
            values[name] = list(_iter_heading_values(root, records, field))
        else:
            values[name] = [_extract_value(record, field) for record in records]
    return {"n_records": len(records), **values}
