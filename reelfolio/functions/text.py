"""String handling for raw lines, titles and tags."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfolio.defaults import MISSING_YEAR

# Matches a four-digit year in parentheses, e.g. "(1995)".
YEAR_PATTERN = r"\(([0-9]{4})\)"

_TRIM_CHARACTERS = "".join(map(chr, range(0x21)))


def trim_padding(text: Column) -> Column:
    """Remove spaces and control characters (up to U+0020) from both ends."""
    return F.btrim(text, F.lit(_TRIM_CHARACTERS))


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_quoted(line: Column) -> Column:
    """Split a line on commas followed by an even number of double quotes, keeping the quotes.

    Splitting on quotes first identifies the unquoted segments. Their commas are replaced with
    newlines, which cannot occur within a line, so the cost is linear in the line length.
    """
    segments = F.reverse(F.split(line, '"'))
    delimited_segments = F.transform(
        segments,
        lambda segment, quotes_after: F.when(
            quotes_after % 2 == 0, F.replace(segment, F.lit(","), F.lit("\n"))
        ).otherwise(segment),
    )
    fields = F.split(F.array_join(F.reverse(delimited_segments), '"'), "\n")
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field if it is enclosed in double quotes."""
    is_quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def release_year(title: Column, missing: int = MISSING_YEAR) -> Column:
    """Extract the first `(YYYY)` year from a title, defaulting to `missing`."""
    digits = F.nullif(F.regexp_extract(title, YEAR_PATTERN, 1), F.lit(""))
    return F.coalesce(digits.cast("int"), F.lit(missing))


def strip_year(title: Column) -> Column:
    """Remove every `(YYYY)` year from a title and trim the result."""
    return trim_padding(F.regexp_replace(title, YEAR_PATTERN, ""))


def split_genres(text: Column) -> Column:
    """Split a pipe-delimited string, keeping order and whitespace but not trailing empty items."""
    stripped = F.rtrim(text, F.lit("|"))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\|")
    )


def normalise_tag(text: Column) -> Column:
    """Replace each character except ASCII alphanumerics with a space, then lowercase and trim."""
    return F.trim(F.lower(F.regexp_replace(text, "[^A-Za-z0-9]", " ")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Split text into lowercase words on ASCII whitespace."""
    # Use the root collation so case mapping does not depend on the system locale.
    lowered = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
    return F.array_remove(F.split(lowered, r"[\x09-\x0D ]+"), "")
