"""Schema definitions and schema validation for the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


RATINGS = columns(
    user_id=LongType(),
    movie_id=LongType(),
    rating=DoubleType(),
    rated_at=TimestampType(),
)
MOVIES = columns(
    movie_id=LongType(),
    title=StringType(),
    release_year=IntegerType(),
    genres=ArrayType(StringType()),
)
USER_TAGS = columns(
    tag_name=StringType(),
    user_id=LongType(),
    movie_id=LongType(),
    tagged_at=TimestampType(),
)
GENOME = columns(
    tag_id=LongType(),
    movie_id=LongType(),
    tag_name=StringType(),
    relevance=DoubleType(),
)
TRACKS = columns(
    track_id=LongType(),
    played_count=LongType(),
    download_count=LongType(),
    like_count=LongType(),
    fav_count=LongType(),
    uploaded_at=TimestampType(),
)
LINES = columns(line_no=LongType(), line=StringType())
MOVIE_SHEET = columns(
    movie_id=LongType(),
    avg_rating=DoubleType(),
    title=StringType(),
    rating_count=LongType(),
)

# Stored types that the Parquet reader converts losslessly to the expected type.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Validate a schema, raising `SchemaError` with all mismatches. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and actual not in _COMPATIBLE_TYPES.get(expected, ()):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
