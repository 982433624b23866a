"""Reelfolio: Spark jobs that turn movie ratings and tags into investment shares."""

__version__ = "0.1.0"
