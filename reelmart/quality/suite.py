"""The warehouse's suite of seventeen data quality checks."""

from reelmart.quality.checks import NOT_NULL, UNIQUE, UNIQUE_COMBINATION, WARN, Check
from reelmart.schemas import MANIFEST

_ID = ("id",)

RAW_CHECKS = (
    *[Check(spec.name, NOT_NULL, _ID) for spec in MANIFEST],
    # The source has known duplicate ids, so only warn here. Staging drops them, and any left there are an error.
    Check("movies", UNIQUE, _ID, WARN),
)

MODEL_CHECKS = (
    Check("stg_movies", NOT_NULL, _ID),
    Check("stg_movies", UNIQUE, _ID),
    Check("stg_themes", NOT_NULL, _ID),
    Check("stg_theme_singles", NOT_NULL, _ID),
    Check("stg_theme_singles", UNIQUE, _ID),
    Check("movies_by_year_theme", NOT_NULL, ("date",)),
    Check("movies_by_year_theme", UNIQUE_COMBINATION, ("date", "theme")),
)

ALL_CHECKS = (*RAW_CHECKS, *MODEL_CHECKS)
