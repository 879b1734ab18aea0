"""Generate surrogates deterministically from a secret key, an entity and an attempt number."""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from collections.abc import Sequence

from waxledger.llm.pii import names
from waxledger.llm.pii.detection import ADDRESS, GIVEN_NAME, SURNAME

# After this many consecutive collisions, the format's value space is considered exhausted and the surrogate gets longer.
ATTEMPTS_PER_LENGTH = 16

ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")

_STREET_WORDS = (
    names.STREET_TYPES_AFTER_NAME
    + names.STREET_TYPES_AFTER_NUMBER
    + names.STREET_TYPES_BEFORE_NAME
)
_PRESERVED_ADDRESS_WORDS = {word.lower() for word in _STREET_WORDS + names.PARTICLES}


class KeyedRandom:
    """Pseudorandom generator using HMAC-SHA-256 in counter mode. Output is unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._key = key
        self._subject = repr(context).encode()
        self._counter = 0
        self._pool = 0

    def pick(self, choices: Sequence):
        """Return a pseudorandom element of ``choices``."""
        if self._pool < 1 << 64:
            self._counter += 1
            self._pool = int.from_bytes(
                hmac.digest(self._key, b"%d " % self._counter + self._subject, "sha256")
            )
        self._pool, index = divmod(self._pool, len(choices))
        return choices[index]

    def like(self, model: str) -> str:
        """Randomize the digits and letters of the template ``model``, preserving script, case and other characters."""
        alphabets = (
            HEX_ALPHABETS
            if re.fullmatch("[0-9a-f:]{8,}|[0-9A-F:]{8,}", model)
            else ALPHABETS
        )
        choices = [
            next((alphabet for alphabet in alphabets if char in alphabet), None)
            or _similar_letters(char)
            for char in model
        ]
        return "".join(map(self.pick, choices))


def _similar_letters(char: str) -> Sequence[str]:
    """Return letters at nearby code points with the same script and case. Non-letters are returned unchanged."""
    if not char.isalpha():
        return char
    candidates = map(chr, range(ord(char) - 32, ord(char) + 32))
    return [
        other
        for other in candidates
        if unicodedata.category(other) == unicodedata.category(char)
        and names.detect_script(other) == names.detect_script(char)
        if other.upper().lower() == other.lower()
    ] or char


def _generate_pseudoword(rng: KeyedRandom, script: str, n_syllables: int) -> str:
    consonants, vowels = names.CONSONANTS_AND_VOWELS[script]
    return "".join(
        rng.pick(consonants) + rng.pick(vowels) for _ in range(n_syllables)
    ) + rng.pick(consonants)


def _replace_address_word(rng: KeyedRandom, word: str, extra_length: int) -> str:
    """Replace a house number or street name, preserving street types and particles."""
    if word in _PRESERVED_ADDRESS_WORDS:
        return word
    if word[0].isdigit():
        return rng.pick("123456789") + rng.like("0" * extra_length + word[1:])
    suffix = next(
        (
            suffix
            for suffix in [*names.STREET_TYPES_JOINED_TO_NAME, ","]
            if word.endswith(suffix)
        ),
        "",
    )
    script = names.detect_script(word)
    return (
        _generate_pseudoword(rng, script, 2) + suffix
        if script in names.CONSONANTS_AND_VOWELS
        else rng.like(word)
    )


def _luhn_check_digit(digits: str) -> str:
    digit_sums = [
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    ]
    return str(-sum(digit_sums) % 10)


def generate_surrogate(
    key: bytes, kind: str, value: str, attempt: int, title_gender: str | None = None
) -> str:
    """Generate a surrogate in canonical form with the same PII type, script, gender and format as ``value``."""
    rng = KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    extra_digits = rng.like("0" * extra_length)
    script = names.detect_script(value)
    if kind == GIVEN_NAME and script in names.CONSONANTS_AND_VOWELS:
        lookup_key = (script, names.infer_gender(value, title_gender))
        if extra_length:
            return (
                _generate_pseudoword(rng, script, extra_length)
                + names.GIVEN_NAME_ENDINGS[lookup_key]
            )
        return rng.pick(names.GIVEN_NAMES[lookup_key])
    if kind == SURNAME and script in names.CONSONANTS_AND_VOWELS:
        return _generate_pseudoword(rng, script, max(2, len(value) // 2) + extra_length)
    if kind == ADDRESS:
        return " ".join(
            _replace_address_word(rng, word, extra_length) for word in value.split()
        )
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        domain_prefix, _, tld = domain.rpartition(".")
        return f"{rng.like(local_part)}{extra_digits}@{KeyedRandom(key, 'domain', domain).like(domain_prefix)}.{tld}"
    if kind == "ipv4":
        octet_ranges = (range(10), range(10, 100), range(100, 256))
        octets = [
            rng.pick(
                range(256**extra_length)
                if extra_length
                else octet_ranges[len(octet) - 1]
            )
            for octet in value.split(".")
        ]
        return ".".join(map(str, octets))
    if kind == "card":
        payload = value[0] + rng.like(value[1:-1]) + extra_digits
        return payload + _luhn_check_digit(payload)
    if kind == "iban":
        account = rng.like(value[4:]) + extra_digits
        numeric_iban = int(
            "".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")
        )
        return f"{value[:2]}{98 - numeric_iban % 97:02d}{account}"
    return rng.like(value) + extra_digits


def match_format(kind: str, written: str, value: str) -> str:
    """Format the surrogate ``value`` with the case or separators of the original mention, ``written``."""
    if kind in ("card", "ssn", "phone", "iban"):
        surrogate_chars = iter(value)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in written
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return value
    return " ".join(map(_match_case, written.split(), value.split()))


def _match_case(written: str, value: str) -> str:
    if written.isupper():
        return value.upper()
    return value.capitalize() if written[0].isupper() else value
