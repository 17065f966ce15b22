"""Parse an HTML page into a tree of visible elements, inferring omitted optional tags."""

import html
import re
from dataclasses import dataclass, field

from retailcast.llm.html_styles import StyleSheets, parse_visibility_styles

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
PREFORMATTED = frozenset("listing pre textarea xmp".split())
# Block elements separated by a blank line; a subset of BLOCKS.
SPACED_BLOCKS = (
    HEADINGS | LISTS | PREFORMATTED | {*"blockquote dl figure hr p table".split()}
)
BLOCKS = SPACED_BLOCKS | {
    *"address article aside caption center dd details dialog div dt fieldset figcaption".split(),
    *"footer form header hgroup legend li main nav search section summary".split(),
}

# Deeper elements become siblings, as in browsers. No text is lost.
MAX_DEPTH = 128
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title "
    "video".split()
)
_IMPLIED_TAGS = frozenset("body colgroup head html".split())
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "col", "tr"}
_SCOPES = CELLS | {"caption", "object", "table", "template"}
_TABLE_SCOPES = frozenset({"table", "template"})
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _SCOPES | BLOCKS),
    "li": ({"li"}, _SCOPES | LISTS),
    "option": ({"option"}, _SCOPES | {"select"}),
    "tr": (CELLS | {"caption", "tr"}, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPES)),
}

# Matches a comment, tag or declaration. Avoids backtracking to run in linear time on any input.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True)
class Element:
    """An HTML element and its children. If not ``visible``, it takes up space but shows no text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    visible: bool = True
    displayed: bool = True
    children: list["Element | str"] = field(default_factory=list)


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _new_element(
    tag: str, raw_attributes: str, parent: Element, sheets: StyleSheets
) -> Element:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes)) if raw_attributes else ()
    attributes = {name.lower(): "".join(values) for name, *values in matches}
    style = parse_visibility_styles(attributes.get("style", ""))
    is_hidden = (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or ("display" not in style and sheets.hide(attributes))
        or (tag == "dialog" and "open" not in attributes)
        or (_is_collapsed(parent) and tag != "summary")
    )
    visibility = {"visible": True, "hidden": False, "collapse": False}
    visible = visibility.get(style.get("visibility"), parent.visible)
    return Element(tag, attributes, visible, parent.displayed and not is_hidden)


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body")]
        self.sheets = StyleSheets()

    def _find(self, tags, boundary_tags) -> int | None:
        """Find the depth of the innermost open tag in ``tags``, stopping at ``boundary_tags``."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in boundary_tags:
                break
        return None

    def _close(self, tags, boundary_tags) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self.open[depth:]
        return bool(depth)

    def _attach(self, node: Element | str, is_table_part: bool = False) -> None:
        """Append a node to the current element.

        Table content outside any cell is inserted before the table (foster parenting).
        """
        if is_table_part or self.open[-1].tag not in _TABLE_STRUCTURE_TAGS:
            self.open[-1].children.append(node)
        else:
            foster_parent = next(
                elem
                for elem in reversed(self.open)
                if elem.tag not in _TABLE_STRUCTURE_TAGS
            )
            foster_parent.children.insert(-1, node)

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if text and parent.displayed and parent.visible and not _is_collapsed(parent):
            self._attach(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _IMPLIED_TAGS:
            return
        while tag in _IMPLICIT_CLOSE_RULES and self._close(*_IMPLICIT_CLOSE_RULES[tag]):
            pass
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag == "table" and self.open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._close({"table"}, ())
        if tag in _TABLE_PARTS and (
            depth := self._find(_TABLE_STRUCTURE_TAGS, {"template"})
        ):
            del self.open[depth + 1 :]
            if tag in CELLS and self.open[-1].tag != "tr":
                self.start("tr")
        element = _new_element(tag, raw_attributes, self.open[-1], self.sheets)
        if len(self.open) > MAX_DEPTH and self.open[-1].displayed:
            self.open.pop()
        if element.displayed:
            self._attach(element, tag in _TABLE_PARTS)
        is_self_closing = raw_attributes.endswith("/") and (
            tag == "svg" or self._find({"svg"}, ())
        )
        if (
            tag not in _VOID_TAGS
            and not is_self_closing
            and len(self.open) <= MAX_DEPTH
        ):
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag and len(self.open) > 1:
            self.open.pop()
        elif tag == "br":
            self.start(tag)
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPES)
        elif tag in BLOCKS or tag in _NON_RENDERED_TAGS:
            if (
                not self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPES)
                and tag == "p"
            ):
                self._attach(Element("p"))
        elif depth := self._find({tag}, _SCOPES):
            # Closing an inline element leaves any block nested inside it open.
            self.open[depth:] = [
                elem for elem in self.open[depth:] if elem.tag in BLOCKS
            ]


def parse(page: str) -> tuple[str | None, Element]:
    """Return the page's title, if any, and the tree of its displayed elements."""
    page = (
        page.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder, title, position = _TreeBuilder(), None, 0
    while markup := _MARKUP.search(page, position):
        builder.text(_decode_entities(page[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, raw_attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, raw_attributes)
        if tag in PREFORMATTED and page.startswith("\n", position):
            position += 1
        if tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                page, position
            )
            content = page[position : end_match.start()]
            position = end_match.start()
            if tag == "title" and title is None and builder.open[-2].displayed:
                title = " ".join(_decode_entities(content).split())
            elif tag == "style" and builder.open[-2].displayed:
                builder.sheets.read(
                    content, builder.open[-1].attributes.get("media", "")
                )
            builder.text(_decode_entities(content) if tag == "textarea" else content)
    builder.text(_decode_entities(page[position:]))
    return title, builder.open[0]
