"""Attributes derived from user and movie columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions import UNKNOWN, as_column

# Segments included in the pivoted analyses, mapping each label to its column prefix.
GENDERS = {"F": "f", "M": "m"}
AGE_BANDS = {
    "Under 18": "age_under_18",
    "18-24": "age_18_24",
    "25-34": "age_25_34",
    "35-44": "age_35_44",
    "45-54": "age_45_54",
    "55+": "age_55_plus",
}
# Inclusive lower bound of each age band after the first.
AGE_CUTS = (18, 25, 35, 45, 55)


def age_band(
    age: Column | str,
    boundaries: Sequence[int] = AGE_CUTS,
    labels: Sequence[str] = tuple(AGE_BANDS),
) -> Column:
    """Bucket an age into a labelled band without range validation. A null age returns null."""
    if len(labels) != len(boundaries) + 1:
        raise ValueError(
            f"{len(boundaries)} cuts make {len(boundaries) + 1} bands, not {len(labels)}"
        )
    age = as_column(age)
    return F.get(
        F.lit(list(labels)),
        sum((age >= boundary).cast("int") for boundary in boundaries),
    )


def extract_zip_prefix(zip_code: Column | str) -> Column:
    """Return the first three digits of a five-digit or ZIP+4 code, or null for any other format."""
    prefix = F.regexp_extract(
        F.trim(zip_code), r"\A([0-9]{3})[0-9]{2}(?:-[0-9]{4})?\z", 1
    )
    return F.nullif(prefix, F.lit(""))


def split_genres(genres: Column | str) -> Column:
    """Split genres on ``|``, keeping empty and duplicate entries. Null is treated as ``''``."""
    return F.split(F.coalesce(genres, F.lit("")), r"\|")


def extract_release_decade(title: Column | str) -> Column:
    """Return the decade of a title's trailing year (``1990s`` for ``(1994)``), or ``Unknown``."""
    digits = F.regexp_extract(F.rtrim(title), r"\(([0-9]{3})[0-9]\)\z", 1)
    return F.when(digits != "", F.concat(digits, F.lit("0s"))).otherwise(UNKNOWN)


def normalize_title(title: Column | str) -> Column:
    """Lowercase and trim a title, collapsing runs of double quotes and spaces to a single space."""
    return F.trim(F.regexp_replace(F.lower(title), '[" ]+', " "))
