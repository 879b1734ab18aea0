"""Column expressions that bucket years, durations and genre counts, and classify names for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    pmod,
    rtrim,
    when,
)

# Duration buckets and their inclusive upper bounds in seconds; None is unbounded.
LENGTH_BUCKETS = {
    "below90": 90,
    "below180": 180,
    "below240": 240,
    "below300": 300,
    "below360": 360,
    "over360": None,
}

# Buckets for the number of genres per master, and their inclusive upper bounds.
GENRE_COUNT_BUCKETS = {
    "one_genre": 1,
    "two_genres": 2,
    "three_genres": 3,
    "four_and_more_genres": None,
}

# Characters that classify a name as Cyrillic in reports, and the labels shown in charts.
# The range includes basic Greek and excludes letters such as Ђ, Љ and ё.
GREEK_OR_CYRILLIC_PATTERN = "[Α-Ωα-ωА-Яа-я]"
CYRILLIC_KIND = "cyrilic"
LATIN_KIND = "latin"
SCRIPT_KINDS = (CYRILLIC_KIND, LATIN_KIND, None)

# Character ranges for each alphabet, by Unicode block.
ALPHABET_PATTERNS = {
    "cyrillic": r"[Ѐ-ԯ]",
    "greek": r"[Ͱ-Ͽ]",
    "latin": r"[A-Za-zÀ-ÖØ-öø-ɏ]",
}


def decade(year: str, width: int = 10) -> Column:
    """Return the decade label for a year, e.g. ``1980s`` for 1987. Null input returns null."""
    value = col(year).cast("bigint")
    return concat((value - pmod(value, width)).cast("string"), lit("s"))


def bucketize(column: str, upper_bounds: Mapping[str, int | None]) -> Column:
    """Return the first bucket whose upper bound is at least the value. Null input returns null."""
    value = col(column)
    conditions = {
        name: value.isNotNull() if bound is None else value <= bound
        for name, bound in upper_bounds.items()
    }
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def length_class(seconds: str) -> Column:
    """Return the duration bucket, from ``below90`` to ``over360``."""
    return bucketize(seconds, LENGTH_BUCKETS)


def genre_count_bucket(n_genres: str) -> Column:
    """Return the genre-count bucket, from ``one_genre`` to ``four_and_more_genres``."""
    return bucketize(n_genres, GENRE_COUNT_BUCKETS)


def script_kind(name: str, pattern: str = GREEK_OR_CYRILLIC_PATTERN) -> Column:
    """Classify a name as Cyrillic if any character matches ``pattern``, otherwise Latin. Null input returns null."""
    text = col(name)
    return when(text.rlike(pattern), CYRILLIC_KIND).when(text.isNotNull(), LATIN_KIND)


def normalize_name(name: str) -> Column:
    """Lowercase a name and trim trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(name))


def detect_alphabets(name: str) -> Column:
    """Return the alphabets in a name as a space-separated string, empty if none match. Null input returns null."""
    text = col(name)
    alphabets = [
        when(text.rlike(pattern), label) for label, pattern in ALPHABET_PATTERNS.items()
    ]
    return when(text.isNotNull(), concat_ws(" ", *alphabets))


def classify_alphabet(alphabets: Column) -> Column:
    """Classify a ``detect_alphabets`` result as a single alphabet, ``mixed`` or ``none``. Null input returns null."""
    return (
        when(alphabets == "", "none")
        .when(alphabets.contains(" "), "mixed")
        .otherwise(alphabets)
    )
