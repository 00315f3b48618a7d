"""A minimal CSS cascade for the properties that affect text visibility and layout.

Styles come from the page's ``<style>`` elements and ``style`` attributes. Type, class and id
selectors are supported, along with descendant and child combinators. Other selectors, and rules
that depend on screen size or type, are ignored so that text is kept when its visibility is unknown.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from duecall.llm.html_tree import Element

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|opacity|text-align|visibility|white-space)\s*+:([^;!]*+)(!\s*important)?"
)
_CSS_TOKEN_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|[^{};"'/]++|.""", re.DOTALL
)
_COMPOUND_SELECTOR_PATTERN = re.compile(r"(?:\*|[\w-]++)?(?:[.#][\w-]++)*+")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[\w-]+")
_ALL_SCREEN_QUERIES = frozenset(("", "all", "screen", "only screen"))
# Matches from a rule's first bracket to its last, where commas may not be selector separators.
_BRACKETED_PATTERN = re.compile(r"[(\[](?:.*[)\]]|.*)", re.DOTALL)
# Inline styles have higher specificity than any selector.
_INLINE_SPECIFICITY = (float("inf"),)


class _Declaration(NamedTuple):
    """A CSS declaration. When declarations conflict, the one that sorts last takes precedence."""

    important: bool
    specificity: tuple
    order: int
    name: str
    value: str


class _SelectorStep(NamedTuple):
    """One compound selector in a selector chain. Only the last step holds the declarations."""

    names: frozenset[str]
    is_first: bool
    next_is_child: bool
    declarations: list[_Declaration]


def apply_styles(body: Element) -> None:
    """Populate the ``declared`` properties of every element under ``body``."""
    cascade = _Cascade()
    for stylesheet in _iter_stylesheets(body):
        for selectors, block in _parse_rules(stylesheet):
            for selector in (
                selectors.split(",") if _DECLARATION_PATTERN.search(block) else ()
            ):
                cascade.add(selector, block)
    cascade.style(Element("html", children=[body]), set(), set())


class _Cascade:
    """Stores all selectors as a flat list of steps, matched during a top-down tree traversal."""

    def __init__(self) -> None:
        self._steps: list[_SelectorStep] = []
        self._by_name: dict[str, list[int]] = defaultdict(list)

    def add(self, selector: str, block: str) -> None:
        parts = selector.replace(">", " > ").split()
        compounds = [pair for pair in zip(parts, [*parts[1:], None]) if pair[0] != ">"]
        if not parts or ">" in (parts[0], parts[-1]):
            return
        if not all(
            _COMPOUND_SELECTOR_PATTERN.fullmatch(compound) for compound, _ in compounds
        ):
            return
        prefixes = [name[0] for name in _SIMPLE_SELECTOR_PATTERN.findall(selector)]
        specificity = (prefixes.count("#"), prefixes.count("."), len(prefixes))
        declarations = _parse_declarations(block, specificity, len(self._steps))
        for index, (compound, next_part) in enumerate(compounds):
            names = [
                n if n[0] in ".#" else n.lower()
                for n in _SIMPLE_SELECTOR_PATTERN.findall(compound)
            ] or ["*"]
            self._by_name[names[-1]].append(len(self._steps))
            step_declarations = [] if next_part else declarations
            self._steps.append(
                _SelectorStep(
                    frozenset(names), index == 0, next_part == ">", step_declarations
                )
            )

    def style(
        self, element: Element, subtree_steps: set[int], root_steps: set[int]
    ) -> None:
        """Style a subtree, matching ``subtree_steps`` at any depth and ``root_steps`` at its root."""
        inline_style = element.attributes.get("style")
        declarations = (
            _parse_declarations(inline_style.lower(), _INLINE_SPECIFICITY, 0)
            if inline_style
            else []
        )
        child_steps, descendant_steps = set(), set()
        for index in (
            self._matched(element, subtree_steps, root_steps) if self._steps else ()
        ):
            step = self._steps[index]
            if step.declarations:
                declarations += step.declarations
            else:
                (child_steps if step.next_is_child else descendant_steps).add(index + 1)
        element.declared = {decl.name: decl.value for decl in sorted(declarations)}
        if not descendant_steps <= subtree_steps:
            subtree_steps = subtree_steps | descendant_steps
        for child in element.children:
            if isinstance(child, Element):
                self.style(child, subtree_steps, child_steps)

    def _matched(
        self, element: Element, subtree_steps: set[int], root_steps: set[int]
    ) -> list[int]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        names = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        return [
            index
            for name in names
            for index in self._by_name.get(name, ())
            if self._steps[index].is_first
            or index in subtree_steps
            or index in root_steps
            if self._steps[index].names <= names
        ]


def _iter_stylesheets(parent: Element) -> Iterator[str]:
    for child in parent.children:
        if not isinstance(child, Element) or child.tag == "template":
            continue
        if child.tag != "style":
            yield from _iter_stylesheets(child)
        elif _matches_all_screens(child.attributes.get("media", "")):
            yield "".join(text for text in child.children if isinstance(text, str))


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and lowercased declarations of each rule that applies to all screens."""
    # One stack entry per open block: its prelude, and whether all enclosing blocks match any screen.
    stack, buffer, applies = [], [], True
    for token in _CSS_TOKEN_PATTERN.findall(stylesheet):
        if token == "{":
            prelude = "".join(buffer).rpartition(";")[2].strip()
            stack.append((prelude, applies))
            keyword, media = prelude[:6].lower(), prelude[6:]
            applies = applies and keyword == "@media" and _matches_all_screens(media)
            buffer = []
        elif token == "}":
            prelude, applies = stack.pop() if stack else ("@", True)
            if applies and not prelude.startswith("@"):
                yield _BRACKETED_PATTERN.sub("?", prelude), "".join(buffer).lower()
            buffer = []
        elif not token.startswith("/*"):
            buffer.append(token)


def _matches_all_screens(media: str) -> bool:
    return any(
        query.strip() in _ALL_SCREEN_QUERIES for query in media.lower().split(",")
    )


def _parse_declarations(
    block: str, specificity: tuple, order: int
) -> list[_Declaration]:
    values = {
        (name, bool(important)): value.strip()
        for name, value, important in _DECLARATION_PATTERN.findall(block)
    }
    return [
        _Declaration(important, specificity, order, name, values[name, important])
        for name, important in values
    ]
