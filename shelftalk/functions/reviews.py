"""Validation and normalization of review fields: required values, votes and ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Tabs and line breaks count as text."""
    return F.isnotnull(text) & (F.trim(text) != "")


def is_valid() -> Column:
    """Check whether a raw review has a non-null ``asin`` and passes ``has_text``."""
    return F.isnotnull("asin") & has_text("text")


def helpful_votes(votes: Column) -> Column:
    """Cast votes to a 32-bit integer, defaulting to 0 if null or out of range."""
    return F.coalesce(votes.try_cast("int"), F.lit(0))


def valid_star_rating(rating: Column) -> Column:
    """Return the rating as an integer if it is exactly 1, 2, 3, 4 or 5, otherwise null."""
    return F.when(rating.isin(1, 2, 3, 4, 5), rating.try_cast("int"))


def is_positive_rating(rating: Column) -> Column:
    """Return true for exactly 4 or 5 stars, false for exactly 1 or 2, and null otherwise."""
    return F.when(rating.isin(1, 2, 4, 5), rating > 3)
