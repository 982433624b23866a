"""Jobs that ingest a raw delivery into typed tables.

Malformed lines are dropped by default; with `on_error="fail"` they fail the job.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.operators import cleaning
from reelfolio.operators.cleaning import OnError
from reelfolio.parallel import run_concurrently
from reelfolio.sources.delivery import Delivery, RawInput
from reelfolio.sources.scratch import output_folder
from reelfolio.sources.store import save_table


def load_tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's tag dictionary as a lookup table, keeping the last line per tag ID."""
    return cleaning.clean_dictionary(
        Delivery(spark, data_dir).read("dictionary_lines").after_first
    )


def ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Parse the rating lines into the `ratings` table."""
    lines = Delivery(spark, data_dir).read("rating_lines").body
    return save_table(cleaning.clean_ratings(lines, on_error), output_dir, "ratings")


def ingest_user_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Parse the tag lines into the `user_tags` table, keeping only single-word tags."""
    lines = Delivery(spark, data_dir).read("tag_lines").body
    return save_table(
        cleaning.clean_user_tags(lines, on_error=on_error), output_dir, "user_tags"
    )


def ingest_user_tags_lenient(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Parse the tag lines into `user_tags`, normalising phrases instead of dropping them."""
    lines = Delivery(spark, data_dir).read("tag_lines").body
    tags = cleaning.clean_user_tags(lines, strict=False, on_error=on_error)
    return save_table(tags, output_dir, "user_tags")


def ingest_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Parse the movie lines into the `movies` table, preserving CSV quotes in titles."""
    lines = Delivery(spark, data_dir).read("movie_lines").body
    return save_table(
        cleaning.clean_movies(lines, on_error=on_error), output_dir, "movies"
    )


def ingest_movies_unquoted(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Parse the movie lines into the `movies` table, removing CSV quoting from titles."""
    lines = Delivery(spark, data_dir).read("movie_lines").body
    movies = cleaning.clean_movies(lines, keep_quotes=False, on_error=on_error)
    return save_table(movies, output_dir, "movies")


def ingest_genome(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Parse the relevance lines into the `genome` table, with tag names from the dictionary."""
    lines = Delivery(spark, data_dir).read("genome_lines").body
    genome = cleaning.clean_genome(
        lines, load_tag_dictionary(spark, data_dir), on_error
    )
    return save_table(genome, output_dir, "genome")


def quarantine_rating_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Write every line that `ingest_ratings` drops to `rejected_ratings`, with the reason."""
    raw = Delivery(spark, data_dir).read("rating_lines")
    rejected = cleaning.rejected_lines(
        raw.lines, cleaning.RATING_LINE, raw.is_header, on_error
    )
    return save_table(rejected, output_dir, "rejected_ratings")


def quarantine_delivery(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every line that `ingest_delivery` drops to `rejected_lines`, with the reason."""
    delivery = Delivery(spark, data_dir)

    def get_rejected_lines(source: str, layout: cleaning.LineLayout) -> DataFrame:
        raw = delivery.read(source)
        lines = cleaning.rejected_lines(raw.lines, layout, raw.is_header)
        if layout is cleaning.GENOME_LINE:
            dictionary = load_tag_dictionary(spark, data_dir)
            lines = lines.union(cleaning.unknown_tag_lines(raw.body, dictionary))
        return lines.select(F.lit(source).alias("source"), "*")

    rejected_dfs = [
        get_rejected_lines("rating_lines", cleaning.RATING_LINE),
        get_rejected_lines("tag_lines", cleaning.TAG_LINE),
        get_rejected_lines("movie_lines", cleaning.MOVIE_LINE),
        get_rejected_lines("genome_lines", cleaning.GENOME_LINE),
    ]
    return save_table(
        reduce(DataFrame.union, rejected_dfs), output_dir, "rejected_lines"
    )


def _reconcile_line_counts(name: str, raw: RawInput, output_df: DataFrame) -> DataFrame:
    """Reconcile an input's line counts with the row count of its output table."""
    lines_read, header_lines = (
        F.lit(count).cast("long") for count in raw.count_lines()
    )
    return output_df.agg(
        F.lit(name).alias("table_name"),
        lines_read.alias("lines_read"),
        header_lines.alias("header_lines"),
        F.count("*").alias("rows_written"),
        (lines_read - header_lines - F.count("*")).alias("lines_dropped"),
        F.count_distinct("movie_id").alias("distinct_movies"),
    )


def ingest_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    on_error: OnError = "drop",
    unique_movies: bool = False,
) -> DataFrame:
    """Ingest a delivery into the four typed tables and return a line count reconciliation.

    Each table is fully overwritten, so the job is safe to rerun after an interruption.
    `unique_movies` deduplicates on movie ID, keeping the last line, as the analyses require.
    """
    delivery = Delivery(spark, data_dir)
    folder = output_folder(spark, output_dir)
    clean_movies = cleaning.latest_movies if unique_movies else cleaning.clean_movies
    cleaners = {
        "ratings": ("rating_lines", cleaning.clean_ratings),
        "user_tags": ("tag_lines", cleaning.clean_user_tags),
        "movies": ("movie_lines", clean_movies),
        "genome": (
            "genome_lines",
            partial(
                cleaning.clean_genome, dictionary=load_tag_dictionary(spark, data_dir)
            ),
        ),
    }

    def ingest_table(name: str) -> DataFrame:
        source, clean = cleaners[name]
        raw = delivery.read(source)
        return _reconcile_line_counts(
            name, raw, save_table(clean(raw.body, on_error=on_error), folder, name)
        )

    line_counts = run_concurrently(
        spark, *(partial(ingest_table, name) for name in cleaners)
    )
    return reduce(DataFrame.union, line_counts)
