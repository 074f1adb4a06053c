"""A slow, independent reference extractor built on ``html.parser`` and ElementTree, to verify the production one.

It handles only the HTML quirks found in the sample pages: void elements and unclosed ``p`` and ``li`` tags.
"""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.helpers import sql_rows

TRACK = ".playlist-track-container"
HEADER = ".playlist-date-header"
# Python treats the separators U+001C to U+001F as whitespace, but Unicode does not.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("root")]

    def handle_starttag(self, tag, attrs):
        open_list_tags = [
            node.tag for node in self.path if node.tag in ("li", "ol", "ul")
        ]
        if tag == "li" and open_list_tags[-1:] == ["li"]:
            self.handle_endtag("li")
        if tag in ("p", "li", "div", "ul", "h2", "h3", "footer"):
            self.handle_endtag("p")
        element = SubElement(
            self.path[-1], tag, {key: value or "" for key, value in reversed(attrs)}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if depths := [depth for depth, node in enumerate(self.path) if node.tag == tag]:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        SubElement(self.path[-1], "comment")

    def handle_data(self, data):
        parent = self.path[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        else:
            parent.text = (parent.text or "") + data


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed((html or "").replace("\r\n", "\n"))
    return builder.path[0]


def matches(element: Element, selector: str) -> bool:
    return (
        selector[1:] in element.get("class", "").split()
        if selector[0] == "."
        else element.tag == selector
    )


def find(element: Element | None, *path: str) -> Element | None:
    for selector in path:
        if element is not None:
            element = next(
                (node for node in element.iter() if matches(node, selector)), None
            )
    return element


def text(element: Element, *path: str) -> str | None:
    match = find(element, *path)
    if match is None:
        return None
    return " ".join(
        filter(None, (node.strip(WHITE_SPACE) for node in match.itertext()))
    )


def find_outermost(element: Element, selector: str) -> list[Element]:
    return (
        [element]
        if matches(element, selector)
        else [match for child in element for match in find_outermost(child, selector)]
    )


def raw_tracks(html: str | None) -> list[tuple]:
    """Return ``(playdate, playtime, tracktitle, trackartist, contentid)`` for each track."""
    root = parse_html(html)
    paths = (".playlist-track-time", "span"), (".track-title",), (".track-artist",)
    return [
        (
            text(root, HEADER, "span"),
            *[text(track, *path) for path in paths],
            track.get("data-contentid"),
        )
        for track in find_outermost(root, TRACK)
    ]


def tracks(html: str | None) -> list[tuple]:
    filled, last_values = [], ["", "", ""]
    for date, *values, contentid in raw_tracks(html):
        last_values = [
            old if new is None else new
            for old, new in zip(last_values, values, strict=True)
        ]
        filled.append((date or "", *last_values, contentid or ""))
    return filled


def extract_log_records(data_dir: str) -> list[tuple]:
    """Return ``page_id``, ``pos`` and the seven string fields of each record a scrape logs, in log order."""
    station_pages_sql = """
        SELECT page_id, strftime(scan_ts, '%A, %d-%b-%y %H:%M:%S UTC'), station, html FROM landed_pages
        JOIN (SELECT DISTINCT station FROM station_list)
            ON url = 'https://' || station || '.radio.example/recent/'
        ORDER BY scan_ts, station, page_id"""
    return [
        (page_id, pos, scantime, station, *track)
        for page_id, scantime, station, html in sql_rows(data_dir, station_pages_sql)
        for pos, track in enumerate(tracks(html))
    ]
