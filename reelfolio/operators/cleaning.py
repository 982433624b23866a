"""Parse and validate raw lines into typed rows.

Each input has a declared layout. A single validation derived from that layout routes each line
to either the typed table or quarantine, so every line ends up in exactly one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.functions import text
from reelfolio.functions.dates import epoch_to_timestamp
from reelfolio.operators.joins import adaptive_join
from reelfolio.operators.ranking import first_per_group

OnError = Literal["drop", "fail"]

# Accepted numeric formats. Spark's casts alone would also accept "NaN", "4d" or "0x1p2".
INTEGER = r"[+-]?[0-9]++"
EPOCH = r"[+-]?[0-9]{1,10}"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def allow_padding(pattern: str) -> str:
    """Extend `pattern` to allow leading and trailing spaces and control characters."""
    return rf"[\x00-\x20]*+{pattern}[\x00-\x20]*+"


@dataclass(frozen=True)
class ValidationRule:
    """A constraint on a parsed value. Violating lines are rejected but not considered malformed."""

    reason: str
    holds: Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A positional field with a data type, an optional format and an optional validation rule."""

    name: str
    dtype: str = "string"
    pattern: str | None = None
    rule: ValidationRule | None = None

    def read(self, raw: Column) -> Column:
        """Parse `raw` into a typed value, or null if it is malformed or out of range."""
        if self.pattern is None:
            return raw
        return F.when(text.full_match(raw, self.pattern), raw.try_cast(self.dtype))

    @property
    def is_bad(self) -> Column:
        """Whether the value parsed by `read` is null or infinite."""
        value = F.col(self.name)
        if self.dtype == "double":
            return value.isNull() | (F.abs(value) == float("inf"))
        return value.isNull()


@dataclass(frozen=True)
class LineLayout:
    """The ordered fields of a line and the options for splitting it. Extra fields are ignored."""

    fields: tuple[Field, ...]
    honours_quotes: bool = False
    ignores_trailing_commas: bool = False

    def split(self, line: Column) -> Column:
        """Split a line into its raw fields."""
        if self.ignores_trailing_commas:
            line = F.rtrim(line, F.lit(","))
        return text.split_quoted(line) if self.honours_quotes else F.split(line, ",")

    @property
    def malformed_reasons(self) -> list[str]:
        """The rejection reasons that indicate a malformed line rather than a rule violation."""
        return ["too_few_fields", *(f"bad_{field.name}" for field in self.fields)]


POSITIVE_EPOCH = ValidationRule("epoch_not_positive", lambda epoch: epoch > 0)
ONE_WORD_TAG = ValidationRule(
    "tag_not_one_word", lambda tag: text.full_match(tag, "[A-Za-z0-9]++")
)
NON_EMPTY_TAG = ValidationRule("tag_empty", lambda tag: tag.rlike("[A-Za-z0-9]"))
TITLE_NOT_YEAR = ValidationRule(
    "title_is_a_year", lambda title: ~text.full_match(title, text.YEAR_PATTERN)
)

_USER = Field("user", "bigint", INTEGER)
_MOVIE = Field("movie", "bigint", INTEGER)
_TAG_ID = Field("tag", "bigint", INTEGER)
_ANY_EPOCH = Field("epoch", "bigint", allow_padding(EPOCH))

RATING_LINE = LineLayout(
    (
        _USER,
        _MOVIE,
        Field("rating", "double", allow_padding(DECIMAL)),
        Field("epoch", "bigint", allow_padding(EPOCH), POSITIVE_EPOCH),
    )
)
TAG_LINE = LineLayout((_USER, _MOVIE, Field("tag", rule=ONE_WORD_TAG), _ANY_EPOCH))
LENIENT_TAG_LINE = LineLayout(
    (_USER, _MOVIE, Field("tag", rule=NON_EMPTY_TAG), _ANY_EPOCH), honours_quotes=True
)
MOVIE_LINE = LineLayout(
    (
        Field("movie", "bigint", allow_padding(INTEGER)),
        Field("title", rule=TITLE_NOT_YEAR),
        Field("genres"),
    ),
    honours_quotes=True,
    ignores_trailing_commas=True,
)
GENOME_LINE = LineLayout(
    (_MOVIE, _TAG_ID, Field("relevance", "double", allow_padding(DECIMAL)))
)
DICTIONARY_LINE = LineLayout((_TAG_ID, Field("name")), ignores_trailing_commas=True)


def validate_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Add a typed column per field, and `reason`: the first validation failure, or null."""
    parts = F.col("parts")
    values = [
        field.read(F.get(parts, position)).alias(field.name)
        for position, field in enumerate(layout.fields)
    ]
    # This single-row generator blocks predicate pushdown, which would otherwise re-parse
    # each field for every condition that references it.
    parsed = F.inline(F.array(F.struct(F.size(parts).alias("field_count"), *values)))
    reason = F.when(F.col("field_count") < len(layout.fields), "too_few_fields")
    for field in layout.fields:
        reason = reason.when(field.is_bad, f"bad_{field.name}")
        if field.rule:
            reason = reason.when(
                ~field.rule.holds(F.col(field.name)), field.rule.reason
            )
    return (
        lines.withColumn("parts", layout.split(F.col("line")))
        .select(*lines.columns, parsed)
        .withColumn("reason", reason)
        .drop("field_count")
    )


def _filter_or_fail(
    df: DataFrame, condition: Column, is_malformed: Column, on_error: OnError
) -> DataFrame:
    """Filter rows by `condition`; with `on_error="fail"`, a malformed row fails the job."""
    if on_error == "drop":
        return df.filter(condition)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    message = F.format_string(
        "line %d is malformed (%s): %s", "line_no", "reason", "line"
    )
    return df.filter(F.when(is_malformed, F.raise_error(message)).otherwise(condition))


def accepted_lines(
    lines: DataFrame, layout: LineLayout, on_error: OnError = "drop"
) -> DataFrame:
    """Return the lines that pass validation against `layout`, with their typed fields."""
    reason = F.col("reason")
    validated = validate_lines(lines, layout)
    return _filter_or_fail(
        validated, reason.isNull(), reason.isin(layout.malformed_reasons), on_error
    )


def rejected_lines(
    lines: DataFrame, layout: LineLayout, is_header: Column, on_error: OnError = "drop"
) -> DataFrame:
    """Return the headers and the lines that `accepted_lines` drops, each with its `reason`."""
    reason = F.col("reason")
    validated = validate_lines(lines, layout).select(
        "line_no", "line", F.when(is_header, "header").otherwise(reason).alias("reason")
    )
    return _filter_or_fail(
        validated, reason.isNotNull(), reason.isin(layout.malformed_reasons), on_error
    )


def clean_ratings(
    lines: DataFrame, on_error: OnError = "drop", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ratings from batch or streaming lines, with the `keep` columns first in the output.

    Duplicates and out-of-range ratings are retained; the audit reports both.
    """
    return accepted_lines(lines, RATING_LINE, on_error).select(
        *keep,
        F.col("user").alias("user_id"),
        F.col("movie").alias("movie_id"),
        "rating",
        epoch_to_timestamp(F.col("epoch")).alias("rated_at"),
    )


def clean_user_tags(
    lines: DataFrame, strict: bool = True, on_error: OnError = "drop"
) -> DataFrame:
    """Parse user tags and convert them to lower case.

    If `strict`, only ASCII alphanumeric tags are kept. Otherwise tags may be quoted,
    and other characters are replaced with spaces.
    """
    layout = TAG_LINE if strict else LENIENT_TAG_LINE
    tag_name = F.lower("tag") if strict else text.normalise_tag(F.col("tag"))
    return accepted_lines(lines, layout, on_error).select(
        tag_name.alias("tag_name"),
        F.col("user").alias("user_id"),
        F.col("movie").alias("movie_id"),
        epoch_to_timestamp(F.col("epoch")).alias("tagged_at"),
    )


def clean_movies(
    lines: DataFrame,
    keep_quotes: bool = True,
    on_error: OnError = "drop",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse movies, extracting the year from the title and splitting the genres into an array."""
    title = F.col("title")
    return accepted_lines(lines, MOVIE_LINE, on_error).select(
        *keep,
        F.col("movie").alias("movie_id"),
        text.strip_year(title if keep_quotes else text.unquote(title)).alias("title"),
        text.release_year(title).alias("release_year"),
        text.split_genres(F.col("genres")).alias("genres"),
    )


def latest_movies(lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Parse movies and deduplicate by id, keeping the last valid line."""
    movies = clean_movies(lines, on_error=on_error, keep=["line_no"])
    return first_per_group(movies, ["movie_id"], [F.desc("line_no")]).drop("line_no")


def clean_dictionary(lines: DataFrame) -> DataFrame:
    """Parse and trim tag names and deduplicate by tag id, keeping the last valid line."""
    entries = accepted_lines(lines, DICTIONARY_LINE).select(
        "line_no",
        F.col("tag").alias("tag_id"),
        text.trim_padding(F.col("name")).alias("tag_name"),
    )
    return first_per_group(entries, ["tag_id"], [F.desc("line_no")]).drop("line_no")


def _join_tag_names(
    lines: DataFrame, dictionary: DataFrame, on_error: OnError
) -> DataFrame:
    """Left-join `tag_name` onto well-formed relevance lines, setting `reason` on unmatched rows."""
    scores = accepted_lines(lines, GENOME_LINE, on_error).withColumnRenamed(
        "tag", "tag_id"
    )
    joined = adaptive_join(scores, dictionary, "tag_id", "left")
    return joined.withColumn("reason", F.when(F.isnull("tag_name"), "unknown_tag"))


def unknown_tag_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return well-formed relevance lines with no dictionary match, in the `rejected_lines` schema."""
    return (
        _join_tag_names(lines, dictionary, "drop")
        .select("line_no", "line", "reason")
        .dropna()
    )


def clean_genome(
    lines: DataFrame, dictionary: DataFrame, on_error: OnError = "drop"
) -> DataFrame:
    """Parse relevance rows and add tag names. Tags missing from the dictionary count as malformed."""
    is_known_tag = F.isnull("reason")
    return _filter_or_fail(
        _join_tag_names(lines, dictionary, on_error),
        is_known_tag,
        ~is_known_tag,
        on_error,
    ).select("tag_id", F.col("movie").alias("movie_id"), "tag_name", "relevance")
