"""Classifiers over catalogue columns: rating bucket, release era, credit roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TYPES = ["tvSeries", "tvMiniSeries"]
MOVIE_TYPE = "movie"
ACTOR_CATEGORIES = ["actor", "actress"]
# Principal categories that name a director of photography.
DOP_CATEGORIES = ["cinematographer", "director of photography", "director_of_photography"]


def rating_bucket(rating: Column | str = "average_rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(r >= 8, "excellent").when(r >= 6, "good").when(r >= 4, "average")
            .when(r.isNotNull(), "poor").otherwise("unrated"))


def era(year: Column | str = "start_year") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return (F.when(y.isNull(), F.lit(None).cast("string")).when(y < 1950, "pre-1950")
            .when(y < 1980, "1950s-1970s").when(y < 2000, "1980s-1990s")
            .when(y < 2010, "2000s").when(y < 2020, "2010s").otherwise("2020s+"))


def _job() -> Column:
    return F.lower(F.col("job"))


def is_actor() -> Column:
    return F.col("category").isin(ACTOR_CATEGORIES)


def is_dop() -> Column:
    """Category names a cinematographer, or the lower-cased job says so."""
    return F.coalesce(F.col("category").isin(DOP_CATEGORIES), F.lit(False)) | F.coalesce(
        _job().contains("director of photography"), F.lit(False))


def is_editor() -> Column:
    return F.coalesce(F.col("category") == "editor", F.lit(False)) | F.coalesce(_job().contains("editor"), F.lit(False))


def is_composer() -> Column:
    return F.coalesce(F.col("category") == "composer", F.lit(False)) | F.coalesce(
        _job().contains("composer"), F.lit(False))


def is_movie(title_type: str = "title_type") -> Column:
    return F.col(title_type) == MOVIE_TYPE


def is_series(title_type: str = "title_type") -> Column:
    return F.col(title_type).isin(SERIES_TYPES)
