"""Parse HTML into a tree of visible elements, inferring omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from staygauge.llm.html_styles import HIDING_VALUES, StyleSheet


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, based on the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
BLOCKS = (HEADINGS | LISTS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main nav p pre section summary table xmp"
)
_ROW_GROUPS = _tag_set("tbody tfoot thead")
_TABLE_PARTS = CELLS | _ROW_GROUPS | _tag_set("caption tr")
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_NON_RENDERED_TAGS = (_RAW_TEXT - _tag_set("textarea xmp")) | _tag_set(
    "audio canvas datalist rp svg template video"
)
_SCOPE = CELLS | _tag_set("button caption object table template")
_DOCUMENT_TAGS = _tag_set("body head html")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _tag_set("table"))),
    **dict.fromkeys(_ROW_GROUPS, (_TABLE_PARTS, _tag_set("table"))),
    "tr": (CELLS | {"caption", "tr"}, _tag_set("table")),
    "option": (_tag_set("option"), _SCOPE | {"select"}),
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_CHAR_REF = re.compile(r"&#0*+(?=[0-9])([0-9]{0,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML tree node whose children are elements and text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    display: str = ""
    visible: bool = True
    preformatted: bool = False
    children: list = field(default_factory=list)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _new_element(
    tag: str, raw_attributes: str, parent: Element, sheet: StyleSheet
) -> Element:
    pairs = reversed(_ATTRIBUTE.findall(raw_attributes))
    attributes = {name.lower(): "".join(value) for name, *value in pairs}
    style = sheet.style_of(tag, attributes)
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    is_hidden = tag in _NON_RENDERED_TAGS or is_closed_dialog or "hidden" in attributes
    element = Element(
        tag, attributes, "none" if is_hidden else style.get("display", "")
    )
    visibility = style.get("visibility")
    element.visible = visibility == "visible" or (
        parent.visible and visibility not in HIDING_VALUES
    )
    is_preformatted = (
        tag in ("pre", "textarea", "xmp") or style.get("white-space", "")[:3] == "pre"
    )
    element.preformatted = parent.preformatted or is_preformatted
    return element


class _TreeBuilder:
    """Maintains the stack of open elements, indexing depths by tag to keep deep nesting cheap."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        self._sheet = StyleSheet()
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
        return True

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS:
            self._close({"svg"}, ())
            self._close({"p"}, _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            continue
        if tag in CELLS and self._innermost({"tr"}) < self._innermost({"table"}):
            self.start("tr")
        element = _new_element(tag, raw_attributes, self.open[-1], self._sheet)
        if element.display != "none":
            self.open[-1].children.append(element)
        is_self_closing = tag in ("svg", "math") and raw_attributes.endswith("/")
        if tag not in _VOID and not is_self_closing:
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, {"table"})
        elif tag in _NON_RENDERED_TAGS:
            self._close({tag}, ())
        elif tag in BLOCKS or tag in _SCOPE:
            closed = self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
            if tag == "p" and not closed:
                self.open[-1].children.append(Element("p"))
        elif tag == "br":
            self.start(tag)
        elif tag not in _DOCUMENT_TAGS:
            self._close({tag}, _SCOPE | BLOCKS - {"p"})

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.tag == "style":
            media = parent.attributes.get("media", "").strip().lower()
            self._sheet.read(text, conditional=media not in ("", "all", "screen"))
        elif text and parent.visible:
            parent.children.append(text)


def build_tree(html: str) -> Element:
    """Parse a page into a tree of displayed elements and visible text. Accepts any string."""
    html = (
        html.lstrip("\N{BOM}")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.text(_decode_entities(html[pos : markup.start()]))
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup["attributes"])
            if tag in ("pre", "textarea") and html.startswith("\n", pos):
                pos += 1
            if tag in _RAW_TEXT:
                raw_text = html[pos : _RAW_TEXT_END[tag].search(html, pos).start()]
                builder.text(
                    _decode_entities(raw_text) if tag == "textarea" else raw_text
                )
                pos += len(raw_text)
    builder.text(_decode_entities(html[pos:]))
    return builder.open[0]
