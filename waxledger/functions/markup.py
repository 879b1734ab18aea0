"""Build the element trees for a batch of HTML pages.

Regular expressions, and therefore Spark's built-in functions, cannot parse nested tags, so this
step runs on Arrow batches. It only locates elements; they are interpreted in Spark. Only pages
with unbalanced tags fall back to a tag-by-tag Python loop.

All pages follow the same rules, with no lookahead, so truncating a page does not affect anything
before the truncation point. An end tag closes the most recently opened element of the same name and
its open descendants, and is ignored if no such element is open. A start tag implicitly closes
elements that cannot be its direct parent.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waxledger.functions.tags import CLOSES, OPENS, TAG, TagIndex

# Start tag -> elements that cannot be its direct parent, whose end tags are assumed to have been omitted.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li", "a", "span"),
    "td": ("td", "a", "span"),
    "tr": ("tr", "td", "a", "span"),
}

# Markup error types: a tag missing its ">", a missing end tag, and an end tag with no matching start tag.
HALF_WRITTEN = "half_written"
UNCLOSED = "unclosed"
MISNESTED = "misnested"


class Markup:
    """Element trees for a batch of pages. Each element is identified by the index of its start tag in ``tags``.

    Element ``e`` is a child of ``parents[e]`` and contains the tags between ``e`` and ``ends[e]`` (exclusive).
    ``roots`` holds a root element for each page, and ``faults`` holds each page's markup error types.
    """

    def __init__(self, pages: pa.Array):
        self.tags = TagIndex(pages)
        self.roots = self.tags.page_bounds[:-1]
        self.faults = [set() for _ in range(len(pages))]
        for page in self.tags.page_of(self.tags.half_written):
            self.faults[page].add(HALF_WRITTEN)
        for page in self._nest_balanced_pages():
            self._nest_broken_page(page)

    def text(self, elements: np.ndarray) -> pa.Array:
        """Return the text content of each element, with HTML entities decoded."""
        return self.tags.text_between(elements, self.ends[elements])

    def _nest_balanced_pages(self) -> np.ndarray:
        """Compute ``parents`` and ``ends`` assuming well-formed markup, and return the indices of malformed pages."""
        effects = self.tags.effects
        name_codes = self.tags.name_codes
        page_bounds = self.tags.page_bounds
        n_open = np.cumsum(effects, dtype=np.int32)
        depths = n_open - (effects == OPENS)
        by_depth = pc.sort_indices(depths).to_numpy().view(np.int64)

        # A first child immediately follows its parent. When sorted by depth, its siblings follow it.
        is_first_child = np.diff(depths, prepend=depths[0]) > 0
        is_first_child[self.roots + 1] = True
        starts_sibling_group = is_first_child[by_depth]
        self.parents = np.empty_like(by_depth)
        self.parents[by_depth] = (
            by_depth[starts_sibling_group][np.cumsum(starts_sibling_group) - 1] - 1
        )

        # When sorted by depth, an end tag immediately follows its start tag.
        end_positions = np.flatnonzero(effects[by_depth] == CLOSES)
        start_tags = by_depth[end_positions - 1]
        end_tags = by_depth[end_positions]
        is_pair = (name_codes[start_tags] == name_codes[end_tags]) & (
            effects[start_tags] == OPENS
        )
        self.ends = np.arange(len(depths))
        self.ends[start_tags[is_pair]] = end_tags[is_pair]
        self.ends[self.roots] = page_bounds[1:]

        start_depths = n_open[self.roots]
        end_depths = n_open[page_bounds[1:]]
        is_unbalanced = (end_depths != start_depths) | (
            np.minimum.reduceat(n_open, self.roots) < start_depths
        )
        misplaced_tags = [end_tags[~is_pair]]
        for name, invalid_parents in IMPLIED_END_TAGS.items():
            elements = self.tags.meeting(((TAG, f"^{name}$"),))
            misplaced_tags.append(
                elements[
                    np.isin(self.tags.names, invalid_parents)[
                        name_codes[self.parents[elements]]
                    ]
                ]
            )
        return np.union1d(
            np.flatnonzero(is_unbalanced),
            self.tags.page_of(np.concatenate(misplaced_tags)),
        )

    def _nest_broken_page(self, page: int) -> None:
        root, page_end = self.tags.page_bounds[page : page + 2]
        effects = self.tags.effects[root + 1 : page_end].tolist()
        names = self.tags.names[self.tags.name_codes[root + 1 : page_end]]
        stack, n_open = [], Counter()

        def close_innermost(tag: int) -> str:
            element, closed_name = stack.pop()
            self.ends[element] = tag
            n_open[closed_name] -= 1
            return closed_name

        for tag, (effect, name) in enumerate(zip(effects, names), root + 1):
            if effect != CLOSES:
                while stack and stack[-1][1] in IMPLIED_END_TAGS.get(name, ()):
                    close_innermost(tag)
                    self.faults[page].add(UNCLOSED)
            elif n_open[name]:
                while close_innermost(tag) != name:
                    self.faults[page].add(UNCLOSED)
            else:
                self.faults[page].add(MISNESTED)
            self.parents[tag] = stack[-1][0] if stack else root
            if effect == OPENS:
                self.ends[tag] = page_end
                n_open[name] += 1
                stack.append((tag, name))
        if stack:
            self.faults[page].add(UNCLOSED)
