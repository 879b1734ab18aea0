"""Detect personally identifiable information (PII) in text.

The patterns are compatible with both Python and RE2. RE2 prefilters whole batches in linear time,
so Python only scans each text for the PII types it may contain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from waxledger.llm.pii import names
from waxledger.llm.pii.names import (
    GENDERS,
    GREETINGS,
    INTRODUCTION_PHRASES,
    TITLES,
    surname_stem,
)

GIVEN_NAME = "given_name"
SURNAME = "surname"
PERSON = "person"
ADDRESS = "address"


def _regex_alternation(words: Iterable[str]) -> str:
    return "(?:" + "|".join(word.replace(".", r"\.") for word in words) + ")"


_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"
_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?"
_GIVEN_NAME_PATTERN = _regex_alternation(
    name.capitalize() for name in sorted(GENDERS, reverse=True)
)
_PARTICLES_PATTERN = rf"(?:{_regex_alternation(names.PARTICLES)} ){{0,2}}"
_NAME_TAIL_PATTERN = (
    rf"(?: {_GIVEN_NAME_PATTERN})?(?: \p{{Lu}}\.)? {_PARTICLES_PATTERN}{_NAME_PATTERN}"
)
_NAME_CONTEXT_PATTERN = (
    rf"(?:{_regex_alternation(TITLES)}\.?|{_regex_alternation(INTRODUCTION_PHRASES)}) "
)
_STREET_NAME_PATTERN = rf"{_NAME_PATTERN}(?: {_NAME_PATTERN})?"
_HOUSE_NUMBER_PATTERN = "[0-9]{1,5}"

# The last matched capture group is the mention. When mentions overlap, the type listed first takes precedence.
PATTERNS = {
    "email": r"([\p{L}0-9_][\p{L}0-9._%+-]*@(?:[\p{L}0-9-]+\.)+\p{L}\p{L}+)",
    "secret": (
        r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b|\b(?:gh[oprsu]_|sk-|sk_live_|xox[abp]-)([A-Za-z0-9_-]{20,})"
        r"""|(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])([A-Za-z0-9_/+-]{8,})"""
    ),
    "iban": r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    "card": r"\b([0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b",
    "ssn": r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b",
    "ipv4": rf"\b((?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN})\b",
    "ipv6": rf"\b((?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}})\b",
    "phone": (
        r"((?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})\b"
        r"|\+(?:[17][ -]?|[2-689][0-9][0-9]?[ -]|[2-689][0-9])([0-9](?:[ -]?[0-9]){6,11})\b"
    ),
    ADDRESS: (
        rf"({_HOUSE_NUMBER_PATTERN} {_STREET_NAME_PATTERN} {_regex_alternation(names.STREET_TYPES_AFTER_NAME)}"
        rf"|{_HOUSE_NUMBER_PATTERN},? {_regex_alternation(names.STREET_TYPES_AFTER_NUMBER)} {_PARTICLES_PATTERN}{_STREET_NAME_PATTERN}"
        rf"|{_regex_alternation(names.STREET_TYPES_BEFORE_NAME)} {_PARTICLES_PATTERN}{_STREET_NAME_PATTERN},? {_HOUSE_NUMBER_PATTERN}"
        rf"|\p{{Lu}}\p{{Ll}}+{_regex_alternation(names.STREET_TYPES_JOINED_TO_NAME)} {_HOUSE_NUMBER_PATTERN})"
    ),
    PERSON: (
        rf"(?:{_NAME_CONTEXT_PATTERN}){{1,4}}({_NAME_PATTERN}(?:{_NAME_TAIL_PATTERN})?)"
        rf"|({_GIVEN_NAME_PATTERN}{_NAME_TAIL_PATTERN})"
        rf"|{_regex_alternation(GREETINGS)},? ({_GIVEN_NAME_PATTERN}(?:{_NAME_TAIL_PATTERN})?)"
    ),
}

# Many Unicode classes in one pattern make RE2 about 100x slower, so these three types use partial patterns.
_PREFILTER_PATTERNS = PATTERNS | {
    "email": r"\S@\S",
    ADDRESS: (
        rf"[0-9] (?:[^ ]+ ){{1,2}}{_regex_alternation(names.STREET_TYPES_AFTER_NAME)}|{_regex_alternation(names.STREET_TYPES_BEFORE_NAME)} "
        rf"|[0-9],? {_regex_alternation(names.STREET_TYPES_AFTER_NUMBER)}|{_regex_alternation(names.STREET_TYPES_JOINED_TO_NAME)} [0-9]"
    ),
    PERSON: rf"{_NAME_CONTEXT_PATTERN}[^a-z]|{_GIVEN_NAME_PATTERN}(?:[^a-z]|$)",
}

# Python-only lookarounds that enforce match boundaries. They also keep matching linear on very long words.
_BOUNDARY_TEMPLATES = {
    "email": r"(?<![\p{{L}}0-9._%+-])[._%+-]*+{}",
    ADDRESS: r"(?<![\p{{L}}0-9]){}(?![\p{{L}}0-9])",
    PERSON: r"(?<!\p{{L}})(?:{})(?!\p{{L}})",
}


class Mention(NamedTuple):
    """A PII span with the entity's canonical ``value`` and the ``gender`` implied by its title, if any."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None


def may_hold_mentions(texts: pa.Array) -> pa.Array:
    """Return a mask of texts that may contain PII. False positives are possible, false negatives are not."""
    return pc.match_substring_regex(texts, "|".join(_PREFILTER_PATTERNS.values()))


def detect_mentions(texts: pa.Array) -> Iterator[tuple[int, list[Mention]]]:
    """Yield the index and the sorted, non-overlapping mentions of each text that contains PII."""
    indices = pc.indices_nonzero(may_hold_mentions(texts))
    candidates = texts.take(indices)
    kind_masks = zip(
        *[
            pc.match_substring_regex(candidates, pattern).to_pylist()
            for pattern in _PREFILTER_PATTERNS.values()
        ]
    )
    for index, text, kind_mask in zip(indices.to_pylist(), candidates, kind_masks):
        if mentions := _find_text_mentions(
            text.as_py(),
            [kind for kind, matched in zip(PATTERNS, kind_mask) if matched],
        ):
            yield index, mentions


def canonicalize(kind: str, raw_value: str) -> str:
    """Normalize case or separators, depending on ``kind``, so that mentions of the same entity compare equal."""
    if kind in ("card", "ssn", "phone", "iban"):
        return "".join(filter(str.isalnum, raw_value))
    return raw_value if kind == "secret" else raw_value.lower()


def _find_text_mentions(text: str, kinds: Iterable[str]) -> list[Mention]:
    mentions, covered = [], bytearray(len(text))
    for kind in kinds:
        matches = regex.finditer(
            _BOUNDARY_TEMPLATES.get(kind, "{}").format(PATTERNS[kind]), text
        )
        spans = ((*match.span(match.lastindex), kind, None) for match in matches)
        for start, end, mention_kind, gender in (
            _find_name_parts(text, matches) if kind == PERSON else spans
        ):
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                mentions.append(
                    Mention(
                        start,
                        end,
                        mention_kind,
                        canonicalize(mention_kind, text[start:end]),
                        gender,
                    )
                )
    return sorted(mentions)


def _find_name_parts(
    text: str, person_matches: Iterable[regex.Match]
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield every occurrence of each matched name part, including standalone ones: "Maria Lang ... Lang ... Maria".

    The last part is treated as the surname, unless it is a known given name or a single name without a title.
    """
    kinds, genders = {}, {}
    for person in person_matches:
        prefix = text[person.start() : person.start(person.lastindex)]
        titles = [
            word for word in regex.findall(_NAME_PATTERN, prefix) if word in TITLES
        ]
        parts = [
            part
            for part in regex.findall(_NAME_PATTERN, person[person.lastindex])
            if part not in TITLES
        ]
        for part in parts:
            is_surname = (
                part == parts[-1]
                and part.lower() not in GENDERS
                and (titles or parts[1:])
            )
            kinds[part] = kinds[part.upper()] = SURNAME if is_surname else GIVEN_NAME
            genders |= {part: TITLES[title] for title in titles if TITLES[title]}
    for match in (
        regex.finditer(rf"(?<!\p{{L}})(?:{_NAME_PATTERN}|\p{{Lu}}+)(?!\p{{L}})", text)
        if kinds
        else ()
    ):
        if kind := kinds.get(match[0]):
            length = len(surname_stem(match[0]) if kind == SURNAME else match[0])
            yield match.start(), match.start() + length, kind, genders.get(match[0])
