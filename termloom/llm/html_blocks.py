"""Linear-time parsing of HTML, including malformed markup, into text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tags grouped by their effect on text flow, following the HTML standard.
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
TEXT_STRUCTURE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address hgroup ul ol li dl dt dd figure figcaption details summary"
    " table caption thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = TEXT_STRUCTURE_TAGS | frozenset(
    "div center main article section header footer nav aside menu dialog form fieldset".split()
)
_CONTROL_TAGS = frozenset(
    "button label select datalist svg canvas object video audio".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])[^>]*+
        (?:(?<=/)>|>?(?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z))
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``first`` to ``end`` (exclusive).

    ``names`` holds its class and role attributes. ``inert`` is true for controls and hidden elements.
    """

    tag: str
    names: str
    inert: bool
    parent: "Element | None"
    first: int
    end: int = 0
    id: str = ""


@dataclass(slots=True)
class Block:
    """A span of text uninterrupted by block-level tags."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page: its ``title``, and its block-level ``elements`` and ``blocks`` in document order."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", False, None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked: list[str] = []
        self._in_link = False

        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._read_tag(
                    match["tag"].lower(), bool(match["end"]), match["attributes"]
                )
            elif not self.title and (match["raw"] or "").lower() == "title":
                self.title = " ".join(_decode_entities(match["content"] or "").split())
        self._add_text(html[position:])
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        self._pieces.append(_decode_entities(text))
        if self._in_link:
            self._linked.append(self._pieces[-1])

    def _read_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._pieces.append(" ")
        elif is_end_tag and self._open[tag]:
            while self._close() != tag:
                pass
        elif is_end_tag and tag in _BLOCK_TAGS:
            self._end_block()
        elif not is_end_tag and tag not in _IGNORED_TAGS:
            self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        attr_map = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        hidden = "hidden" in attr_map or bool(
            _HIDING_STYLE.search(attr_map.get("style", ""))
        )
        inert = hidden or tag in _CONTROL_TAGS
        if tag not in _BLOCK_TAGS and (not inert or attributes.endswith("/")):
            return
        if tag in _BLOCK_TAGS and self._current.tag == "p":
            self._close()
        while self._current.tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
            self._close()
        self._end_block()
        names = " ".join(
            attr_map[name] for name in ("class", "role") if name in attr_map
        )
        self._current = Element(tag, names, inert, self._current, len(self.blocks))
        self._current.id = attr_map.get("id", "")
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> str:
        self._end_block()
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.blocks)
        self._open[closed.tag] -= 1
        self._in_link = False
        return closed.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = len(" ".join("".join(self._linked).split()))
            self.blocks.append(Block(self._current, text, link_chars))
        self._pieces.clear()
        self._linked.clear()


def _decode_entities(text: str) -> str:
    # Truncate numeric references to avoid Python's int parsing limit. Eight digits already exceed
    # every code point.
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
