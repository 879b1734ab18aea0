"""Define extraction specs with CSS selectors and evaluate them against parsed ``Markup``."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waxledger.functions.markup import Markup
from waxledger.functions.tags import TAG, ranges

TEXT = "text"
HREF = "href"
LINK = {"href": HREF, "text": TEXT}

_SELECTOR_STEP_PATTERN = re.compile(
    r"""\s*(>?)\s*((?:[\w.#-]|\[[\w-]+(?:[*^]?="[^"]*")?\])+)"""
)
_CONDITION_PATTERN = re.compile(
    r"""([.#]?)([\w-]+)|\[([\w-]+)(?:([*^]?=)"([^"]*)")?\]"""
)
_SELECTOR_SHORTHANDS = {"": (TAG, "="), ".": ("class", "~="), "#": ("id", "=")}
_OPERATOR_PATTERNS = {
    "": "",
    "=": "^{}$",
    "^=": "^{}",
    "*=": "{}",
    "~=": r"(^|\s){}(\s|$)",
}


class SelectorStep(NamedTuple):
    """A compound selector, represented as (attribute, pattern) conditions on a single element."""

    child_only: bool
    conditions: tuple[tuple[str, str], ...]


class ExtractionSpec(NamedTuple):
    """A parsed selector and the value to extract from each matching element.

    ``take`` is ``TEXT``, ``HREF`` or a mapping that produces a struct. Mapping values may
    be nested specs, which only match descendants of the element.
    """

    steps: tuple[SelectorStep, ...]
    take: str | Mapping[str, str | ExtractionSpec]
    only_first: bool


def first(selector: str, value_spec: str | Mapping = TEXT) -> ExtractionSpec:
    """Build a spec that extracts the first match in document order, or null if nothing matches."""
    return ExtractionSpec(_parse_selector(selector), value_spec, only_first=True)


def select_all(selector: str, value_spec: str | Mapping = TEXT) -> ExtractionSpec:
    """Build a spec that extracts an array of all matches in document order."""
    return ExtractionSpec(_parse_selector(selector), value_spec, only_first=False)


def _parse_selector(selector: str) -> tuple[SelectorStep, ...]:
    """Parse a selector into steps. Supports tags, ``.class``, ``#id``, ``[attribute]`` tests, spaces and ``>``."""

    def parse_condition(
        prefix: str, identifier: str, attribute: str, operator: str, value: str
    ) -> tuple[str, str]:
        if identifier:
            (attribute, operator), value = _SELECTOR_SHORTHANDS[prefix], (
                identifier if prefix else identifier.lower()
            )
        return attribute.lower(), _OPERATOR_PATTERNS[operator].format(re.escape(value))

    parts = _SELECTOR_STEP_PATTERN.findall(selector)
    if not parts or parts[0][0] or _SELECTOR_STEP_PATTERN.sub("", selector).strip():
        raise ValueError(f"unsupported selector: {selector!r}")
    return tuple(
        SelectorStep(
            bool(combinator),
            tuple(
                parse_condition(*groups)
                for groups in _CONDITION_PATTERN.findall(compound)
            ),
        )
        for combinator, compound in parts
    )


def take(
    spec: ExtractionSpec | Mapping | str, markup: Markup, elements: np.ndarray
) -> pa.Array:
    """Extract one value for each of ``elements`` according to ``spec``."""
    if isinstance(spec, Mapping):
        return pa.StructArray.from_arrays(
            [take(field, markup, elements) for field in spec.values()], list(spec)
        )
    if isinstance(spec, str):
        return {TEXT: markup.text, HREF: markup.tags.href}[spec](elements)
    # Matches are in document order, so those inside an element form a contiguous range.
    matches = _match_selector(spec.steps, markup)
    starts = matches.searchsorted(elements, "right")
    stops = np.maximum(matches.searchsorted(markup.ends[elements]), starts)
    match_indices, offsets = ranges(
        starts, np.minimum(stops, starts + 1) if spec.only_first else stops
    )
    values = take(spec.take, markup, matches[match_indices])
    if spec.only_first:
        return values.take(pa.array(offsets[:-1], mask=starts == stops))
    return pa.ListArray.from_arrays(offsets, values)


def _match_selector(steps: tuple[SelectorStep, ...], markup: Markup) -> np.ndarray:
    """Return the elements that match a selector across all pages."""
    matches = markup.tags.meeting(steps[0].conditions)
    for step in steps[1:]:
        candidates = markup.tags.meeting(step.conditions)
        if step.child_only:
            matches = candidates[
                np.isin(markup.parents[candidates], matches, kind="table")
            ]
        else:
            # A candidate is a descendant if any match starts before it and ends after it.
            running_max_end = np.maximum.accumulate(np.append(0, markup.ends[matches]))
            matches = candidates[
                running_max_end[matches.searchsorted(candidates)] > candidates
            ]
    return matches
