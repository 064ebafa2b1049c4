"""Parse and resolve the CSS properties that control text visibility and layout."""

import re
from collections import defaultdict
from collections.abc import Mapping
from itertools import count

HIDING_VALUES = ("none", "hidden", "collapse")

_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_CONDITION = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)?|:++[\w-]*+")
_COMBINATOR = re.compile(r"[\s>+~]+")
_NAME = re.compile(r"[.#]?(?:[\w-]|\\.)++")
_VISIBLE_STYLES = {"display": "revert", "visibility": "visible"}


def parse_declarations(css: str) -> dict[str, str]:
    """Parse the supported properties from a style attribute or a rule's declaration block."""
    return dict(_DECLARATION.findall(css.lower()))


class StyleSheet:
    """CSS rules from a page's ``style`` elements, matched on an element's tag, id and classes.

    Rules that also depend on ancestors, state or media may or may not apply. They can show an
    element but never hide it, so text is kept when its visibility is uncertain.
    """

    def __init__(self) -> None:
        # Last simple selector -> set of all simple selectors -> property precedence and value.
        self._rules: dict[str, dict[frozenset, dict]] = defaultdict(
            lambda: defaultdict(dict)
        )
        self._order = count()

    def read(self, css: str, conditional: bool = False) -> None:
        """Parse a stylesheet and add its rules. Nested rules are treated as conditional."""
        preludes: list[str] = []
        for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
            if brace == "{":
                preludes.append(text.rpartition(";")[2])
            elif preludes:
                selectors = preludes.pop()
                style = parse_declarations(text)
                for selector in (
                    _CONDITION.sub(":", selectors).split(",") if style else ()
                ):
                    self._add(selector.strip(), style, conditional or bool(preludes))

    def _add(self, selector: str, style: Mapping[str, str], conditional: bool) -> None:
        tokens = _NAME.findall(_COMBINATOR.split(selector)[-1])
        if conditional or not tokens or "".join(tokens) != selector:
            visible_props = [
                name
                for name in _VISIBLE_STYLES
                if style.get(name, "none") not in HIDING_VALUES
            ]
            style = {name: _VISIBLE_STYLES[name] for name in visible_props}
        names = [name if name[0] in ".#" else name.lower() for name in tokens] or ["*"]
        precedence = selector.count("#"), selector.count("."), next(self._order)
        rule = self._rules[names[-1]][frozenset(names)]
        for name, value in style.items():
            rule[name] = max(rule.get(name, ()), (precedence, name, value))

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Resolve an element's style, preferring inline, then more specific, then later rules."""
        inline_style = (
            parse_declarations(attributes["style"]) if "style" in attributes else {}
        )
        if not self._rules:
            return inline_style
        classes = attributes.get("class", "").split()
        names = {
            "*",
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in classes),
        }
        declarations = [
            declaration
            for name in names & self._rules.keys()
            for required_names, rule in self._rules[name].items()
            if required_names <= names
            for declaration in rule.values()
        ]
        return {name: value for _, name, value in sorted(declarations)} | inline_style
