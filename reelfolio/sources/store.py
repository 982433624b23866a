"""Table store: a folder of typed tables, each named `NAME.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelfolio import schemas
from reelfolio.sources import files
from reelfolio.sources.parquet import scan_parquet, sink_parquet
from reelfolio.sources.scratch import output_folder


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the table `name` in a store or output folder."""
    return files.join_path(folder, f"{name}.parquet")


def save_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write `df` as the table `name` in a job's output folder and read it back."""
    return sink_parquet(
        df, get_table_path(output_folder(df.sparkSession, output_dir), name)
    )


@dataclass(frozen=True)
class Store:
    """Reads the tables in a folder, validating each against its declared schema."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        """One row per rating that a user gave a movie."""
        return scan_parquet(self.spark, self.path("ratings"), schemas.RATINGS)

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue, with one row per movie id."""
        return scan_parquet(self.spark, self.path("movies"), schemas.MOVIES)

    @property
    def user_tags(self) -> DataFrame:
        """One row per free-text tag that a user applied to a movie."""
        return scan_parquet(self.spark, self.path("user_tags"), schemas.USER_TAGS)

    @property
    def genome(self) -> DataFrame:
        """Relevance score of each official tag for each movie."""
        return scan_parquet(self.spark, self.path("genome"), schemas.GENOME)

    @property
    def tracks(self) -> DataFrame:
        """Engagement counters of uploaded items."""
        return scan_parquet(self.spark, self.path("tracks"), schemas.TRACKS)

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return get_table_path(self.folder, name)

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes whenever any file in the named tables changes."""
        return files.fingerprint(self.spark, *map(self.path, names))
