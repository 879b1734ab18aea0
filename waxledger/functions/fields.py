"""Parse typed values from page text and links.

These functions return null for unparseable input and never raise, so a malformed value only
affects its own field rather than failing the whole page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split_part,
    substring_index,
)

# Sentinel for artists without a numeric ID, such as "Various".
UNKNOWN_ARTIST_ID = 0

# Page titles have the format "Artist - Name at Site"; roles have the format "Role [note]".
TITLE_SEPARATOR = " - "
SITE_SEPARATOR = " at "
NOTE_SEPARATOR = " ["

# Limit IDs to 18 digits so they always fit in a bigint.
_ID_PATTERN = "([0-9]{1,18})"

# All Unicode whitespace characters; the highest is U+3000.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return an anchored pattern's capture group, or null. Using ``nullif`` would evaluate the regex twice."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def remove_quotes(text: Column | str) -> Column:
    """Remove ASCII single and double quotes."""
    return replace(replace(text, lit('"')), lit("'"))


def record_id(url: Column | str) -> Column:
    """Extract the ID at the end of a URL path, e.g. 42 from ``/Some-Title/release/42?ref=x``."""
    return trailing_id(substring_index(substring_index(url, "?", 1), "#", 1))


def trailing_id(href: Column | str) -> Column:
    """Extract the ID after the last slash."""
    return _regexp_extract_or_null(
        substring_index(href, "/", -1), rf"^{_ID_PATTERN}\z"
    ).cast("bigint")


def track_id(href: Column | str) -> Column:
    """Extract the ID from a link such as ``/track/42``."""
    return _regexp_extract_or_null(href, rf"^[^/]*/[^/]*/{_ID_PATTERN}(?:/|\z)").cast(
        "bigint"
    )


def artist_id(href: Column | str) -> Column:
    """Extract the ID from a link such as ``/artist/42-Some-Name``, defaulting to ``UNKNOWN_ARTIST_ID``."""
    return coalesce(
        _regexp_extract_or_null(href, rf"^[^/]*/[^/]*/{_ID_PATTERN}(?:[-/]|\z)").cast(
            "bigint"
        ),
        lit(UNKNOWN_ARTIST_ID),
    )


def _title_after_artist(title: Column | str) -> Column:
    return split_part(title, lit(TITLE_SEPARATOR), lit(2))


def master_name(title: Column | str) -> Column:
    """Extract the name from a master page title, trimming whitespace and preserving quotes."""
    return substring_index(
        trim_whitespace(_title_after_artist(title)), SITE_SEPARATOR, 1
    )


def release_name(title: Column | str) -> Column:
    """Extract the name from a release page title, removing quotes and preserving whitespace."""
    return remove_quotes(substring_index(_title_after_artist(title), SITE_SEPARATOR, 1))


def role_name(text: Column | str) -> Column:
    """A role without its note and quotes: ``Voice [Side A]`` gives ``Voice``."""
    return remove_quotes(substring_index(text, NOTE_SEPARATOR, 1))


def plain_year(text: Column | str) -> Column:
    """Parse a string containing only a year, as found on master pages."""
    return _regexp_extract_or_null(trim_whitespace(text), r"^([0-9]{1,4})\z").cast(
        "int"
    )


def last_year(text: Column | str) -> Column:
    """The last year from 1000 to 3999 in a date text: ``1984, again 1987`` gives 1987."""
    return _regexp_extract_or_null(text, r"(?s)^.*([1-3][0-9]{3})").cast("int")


def rating(text: Column | str) -> Column:
    """Parse a plain decimal from 0 to 5, rounded half up to two places. Only three places are needed to round."""
    return _regexp_extract_or_null(
        trim_whitespace(text), r"^0*(?=[0-4](?:\.[0-9]+)?\z|5(?:\.0+)?\z)(.{1,5})"
    ).cast("decimal(4,2)")


def duration_seconds(text: Column | str) -> Column:
    """Convert ``m:ss`` or ``h:mm:ss`` to seconds, e.g. ``3:07`` to 187 and ``1:02:03`` to 3723."""
    duration = _regexp_extract_or_null(
        trim_whitespace(text), r"^([0-9]{1,4}(?::[0-9]{1,4}){1,2})\z"
    )
    with_hours = concat(lit("0:"), duration)
    hours, minutes, seconds = (
        split_part(with_hours, lit(":"), lit(index)).cast("int")
        for index in (-3, -2, -1)
    )
    return (hours * 60 + minutes) * 60 + seconds
