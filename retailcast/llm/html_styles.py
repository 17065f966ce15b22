"""Detect hidden elements from inline styles and embedded style sheets.

Dropping visible text is worse than keeping hidden text, so the CSS cascade is not applied. A style
sheet hides an element only through a simple class or id selector, and only if no rule referencing
the element's classes or id could display it again.
"""

import re

_DECLARATION = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_CLASS_OR_ID = re.compile(r"[.#][\w-]++")


def parse_visibility_styles(style: str) -> dict[str, str]:
    """Return the last ``display`` and ``visibility`` values in a CSS declaration list."""
    return dict(_DECLARATION.findall(style.lower()))


class StyleSheets:
    """Tracks the selectors that parsed style sheets hide, and the classes and ids they may show."""

    def __init__(self):
        self.hiding: set[str] = set()
        self.showing: set[str] = set()

    def read(self, css: str, media: str) -> None:
        """Parse a style sheet. Media-specific and nested rules never hide elements."""
        always_applies = media.strip().lower() in ("", "all", "screen")
        rule_stack = []
        for content, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
            if brace == "{":
                rule_stack.append(content.rpartition(";")[2])
            elif rule_stack:
                selectors = rule_stack.pop()
                display = parse_visibility_styles(content).get("display")
                if display not in (None, "none"):
                    self.showing.update(_CLASS_OR_ID.findall(selectors))
                elif display and always_applies and not rule_stack:
                    self.hiding.update(map(str.strip, selectors.split(",")))

    def hide(self, attributes: dict[str, str]) -> bool:
        """Return whether the style sheets hide an element with these attributes."""
        if not self.hiding:
            return False
        selectors = {f".{name}" for name in attributes.get("class", "").split()}
        if attributes.get("id"):
            selectors.add(f"#{attributes['id']}")
        return not selectors.isdisjoint(self.hiding) and selectors.isdisjoint(
            self.showing
        )
