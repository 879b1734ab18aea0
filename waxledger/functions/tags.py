"""Tokenize a batch of HTML pages into tags and the text between them.

The pages in a batch are concatenated into one byte buffer, and their tags are indexed in document
order. Pages from the same site repeat a small set of tags, so Python parses each tag template once
per batch; all per-tag work is vectorized.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape
from html.entities import html5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The change in nesting depth caused by a tag.
CLOSES, NEUTRAL, OPENS = -1, 0, 1

# The pseudo-attribute that holds the name of an element.
TAG = "<tag>"

# An empty declaration, prepended to each page and substituted for each comment, script and style.
_PLACEHOLDER_TAG = b"<!>"

_TAG_START_PATTERN = "^<([!?]|/?[A-Za-z])"
_MAYBE_INCOMPLETE_TAG_PATTERN = (
    r"""(?is)^<([!?][^>]*$|!--|(script|style)[\s/>]|[a-z].*=\s*("[^"]*|'[^']*)$)"""
)
_FULL_TAG_PATTERN = re.compile(
    rb"""<(?: !--.*?(?:-->|\Z)                                                   # a comment
            | [!?][^>]*+>?                                                       # a declaration
            | (script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)           # code, with its end tag
            | (?P<element>[^<>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^<>=]*+)*+>?)  # brackets within quotes
        )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_QUOTED_VALUE_PATTERN = r"""(?:"[^"]*"|'[^']*')"""
_LINK_PATTERN = rf"(?s)^(?P<before><\w+(?:\s+[\w-]+={_QUOTED_VALUE_PATTERN})*?\s+href=)(?P<href>{_QUOTED_VALUE_PATTERN})(?P<after>.*)"
_TAG_NAME_PATTERN = re.compile(r"<(?P<slash>/?)(?P<name>[A-Za-z][^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^<[^\s/>]+|["'\s])/>\Z""")
_ENTITY_PATTERN = re.compile(
    r"&(?:#[0-9]{1,20}(?![0-9])|#[xX][0-9A-Fa-f]+|(?P<name>[A-Za-z][A-Za-z0-9]*))(?P<end>[;=]?)"
)


def ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all ``[start, stop)`` ranges and the offsets that delimit them."""
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    return (
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts),
        offsets,
    )


def _contains_pattern(values: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the values that contain the pattern. Nulls never match, even if the pattern is empty."""
    matches = (
        pc.match_substring_regex(values, pattern).fill_null(False)
        if pattern
        else values.is_valid()
    )
    return matches.to_numpy(zero_copy_only=False)


def _decode_text_entity(entity: re.Match) -> str:
    return unescape(entity[0])


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value, preserving query parameters such as ``&copy=1`` and ``&region``."""
    return (
        html5.get(entity["name"] + entity["end"], entity[0])
        if entity["name"]
        else unescape(entity[0])
    )


def _decode_entities(values: pa.Array, decoder: Callable[[re.Match], str]) -> pa.Array:
    """Decode HTML entities in a single pass, processing only the distinct values that contain ``&``."""
    has_entity = _contains_pattern(values, "&")
    indices = np.arange(len(values))
    distinct = values.filter(has_entity).dictionary_encode()
    decoded = [
        _ENTITY_PATTERN.sub(decoder, value.decode(errors="replace"))
        for value in distinct.dictionary.to_pylist()
    ]
    indices[has_entity] = len(values) + distinct.indices.to_numpy()
    return pa.concat_arrays([values, pa.array(decoded, values.type)]).take(indices)


def _parse_tag(tag: str) -> tuple[int, str, dict[str, str]]:
    """Parse a tag into its depth change, its name and, for a start tag, its attributes."""
    name_match = _TAG_NAME_PATTERN.match(tag)
    if name_match is None:
        return NEUTRAL, "", {}
    name = name_match["name"].lower()
    if name_match["slash"]:
        return CLOSES, name, {}
    attributes = {TAG: name}
    for attribute, *value_groups in _ATTRIBUTE_PATTERN.findall(tag, name_match.end()):
        attributes.setdefault(
            attribute.lower(),
            _ENTITY_PATTERN.sub(_decode_attribute_entity, "".join(value_groups)),
        )
    is_empty = name in VOID_TAGS or _SELF_CLOSING_PATTERN.search(tag)
    return NEUTRAL if is_empty else OPENS, name, attributes


def _pieces(data: pa.Buffer, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return a zero-copy array that alternates between each tag and the text that follows it."""
    offsets = np.append(np.column_stack([starts, stops]), np.int32(data.size))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


class TagIndex:
    """An index of the tags in a batch of pages.

    Page ``p`` spans the tags from ``page_bounds[p]``, a placeholder, up to ``page_bounds[p + 1]``.
    Tag ``t`` changes the nesting depth by ``effects[t]`` and is named ``names[name_codes[t]]``.
    ``half_written`` lists the unterminated tags, which have no closing ``>``.
    """

    def __init__(self, pages: pa.Array):
        self._cut(pages)
        self._read()
        self._start_tags = np.flatnonzero(self.effects != CLOSES)
        self._start_codes = self._codes[self._start_tags]
        self._found = {}

    def page_of(self, tags: np.ndarray) -> np.ndarray:
        """Return the index of the page that contains each tag."""
        return self.page_bounds.searchsorted(tags, "right") - 1

    def meeting(self, conditions: tuple[tuple[str, str], ...]) -> np.ndarray:
        """Return the start tags that match all conditions, given as ``(attribute, value regex)`` pairs."""
        if conditions not in self._found:
            mask = np.ones(len(self._distinct), bool)
            for attribute, pattern in conditions:
                if attribute == "href":
                    mask &= _contains_pattern(self._hrefs, pattern)
                else:
                    mask &= _contains_pattern(
                        self._values_by_shape(attribute), pattern
                    )[self._shapes]
            self._found[conditions] = self._start_tags.compress(
                mask.take(self._start_codes)
            )
        return self._found[conditions]

    def href(self, tags: np.ndarray) -> pa.Array:
        """Return each tag's ``href`` with entities decoded, or null if it has none."""
        return self._hrefs.take(self._codes[tags]).view(pa.string())

    def text_between(self, first_tags: np.ndarray, last_tags: np.ndarray) -> pa.Array:
        """Return the concatenated text between each pair of tags, with entities decoded."""
        tag_indices, offsets = ranges(first_tags, last_tags)
        texts = _decode_entities(
            self._pieces.take(2 * tag_indices + 1), _decode_text_entity
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), b"").view(
            pa.string()
        )

    def _cut(self, pages: pa.Array) -> None:
        """Locate and dictionary-encode the tags, so that the markup of tag ``t`` is ``_distinct[_codes[t]]``."""
        padded = pa.concat_arrays(
            [pages.cast(pa.binary()).fill_null(b""), pa.array([b""])]
        )
        _, offsets, data = pc.binary_join_element_wise(
            _PLACEHOLDER_TAG, padded, b""
        ).buffers()
        page_starts = np.frombuffer(offsets, np.int32, len(padded))
        data = data.slice(0, page_starts[-1] + len(_PLACEHOLDER_TAG))
        chars = np.frombuffer(data, np.uint8)

        # First pass: assume each tag runs from a "<" to the next angle bracket of either kind.
        brackets = np.flatnonzero((chars == ord("<")) | (chars == ord(">"))).astype(
            np.int32
        )
        is_closing = chars[brackets] == ord(">")
        opening = np.flatnonzero(~is_closing)
        starts = brackets[opening]
        stops = (brackets + is_closing)[opening + 1]
        raw_tags = (
            _pieces(data, starts, stops)
            .take(np.arange(0, 2 * len(starts), 2))
            .dictionary_encode()
        )
        codes = raw_tags.indices.to_numpy().astype(np.intp)
        is_tag = _contains_pattern(raw_tags.dictionary, _TAG_START_PATTERN)[codes]

        # Comments, code and quoted values can contain brackets. Rescan those few tags and drop the matches inside them.
        ambiguous_tags = np.flatnonzero(
            _contains_pattern(raw_tags.dictionary, _MAYBE_INCOMPLETE_TAG_PATTERN)[codes]
        )
        extended_tags = []
        for tag, page_end in zip(
            ambiguous_tags,
            page_starts[page_starts.searchsorted(starts[ambiguous_tags], "right")],
        ):
            if is_tag[tag]:
                full_match = _FULL_TAG_PATTERN.match(
                    memoryview(data), starts[tag], page_end
                )
                stops[tag], codes[tag] = full_match.end(), len(
                    raw_tags.dictionary
                ) + len(extended_tags)
                is_tag[tag + 1 : starts.searchsorted(stops[tag])] = False
                extended_tags.append(
                    full_match[0] if full_match["element"] else _PLACEHOLDER_TAG
                )
        starts, stops, self._codes = starts[is_tag], stops[is_tag], codes[is_tag]
        self._distinct = pa.concat_arrays(
            [raw_tags.dictionary, pa.array(extended_tags, pa.binary())]
        )
        self._pieces, self.page_bounds = _pieces(
            data, starts, stops
        ), starts.searchsorted(page_starts)

        # Replace tags truncated at the end of a page with the placeholder, since an id in the href may be incomplete.
        self.half_written = np.flatnonzero(chars[stops - 1] != ord(">"))
        truncated_tags = self.half_written[
            np.isin(stops[self.half_written], page_starts)
        ]
        self._codes[truncated_tags] = self._codes[0]

    def _read(self) -> None:
        """Parse each tag template once. Links that differ only in their ``href`` share a template."""
        prefix, href, suffix = pc.extract_regex(self._distinct, _LINK_PATTERN).flatten()
        templates = pc.coalesce(
            pc.binary_join_element_wise(prefix, suffix, b'""'), self._distinct
        ).dictionary_encode()
        parsed = [
            _parse_tag(template.decode(errors="replace"))
            for template in templates.dictionary.to_pylist()
        ]
        depth_deltas, names, self._attributes = zip(*parsed)
        self._shapes = templates.indices.to_numpy()
        self.names, name_codes = np.unique(np.array(names, object), return_inverse=True)
        self.name_codes = name_codes[self._shapes][self._codes]
        self.effects = np.array(depth_deltas, np.int8)[self._shapes][self._codes]
        unquoted = _decode_entities(
            pc.binary_slice(href, 1, -1), _decode_attribute_entity
        )
        self._hrefs = pc.coalesce(
            unquoted, self._values_by_shape("href").take(self._shapes)
        )

    def _values_by_shape(self, attribute: str) -> pa.Array:
        return pa.array(
            [attributes.get(attribute) for attributes in self._attributes], pa.binary()
        )
