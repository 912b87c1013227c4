"""Column expressions for parsing the experience and location fields of a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.functions.text import capture, is_digits, null_if_empty, strip

# The board's label for "no experience needed", and the keyword that marks a remote location.
OPEN_TO_GRADUATES = "Any (new grads ok)"
REMOTE = "Remote"


def experience_text(min_experience: Column | str) -> Column:
    """Return the first digit sequence, ``0`` for a new-grad job, or the original text if it has no digits."""
    raw_text = null_if_empty(min_experience)
    return F.when(raw_text == OPEN_TO_GRADUATES, "0").otherwise(
        F.coalesce(capture(min_experience, "[0-9]+", 0), raw_text)
    )


def experience_years(min_experience: Column | str) -> Column:
    """Return ``experience_text`` as an integer, or null if it is non-numeric or overflows."""
    text = experience_text(min_experience)
    return F.when(is_digits(text), text.try_cast("int"))


def is_remote(location: Column | str) -> Column:
    """Return whether the location contains ``REMOTE`` (case-sensitive). False for a null location."""
    return F.coalesce(F.contains(location, F.lit(REMOTE)), F.lit(False))


def places(location: Column | str) -> Column:
    """Split a location such as ``Berlin / Remote (EU)`` into distinct places, normalizing remote ones to ``REMOTE``."""
    parts = F.array_remove(F.transform(F.split(location, " / "), strip), "")
    return F.array_distinct(
        F.transform(parts, lambda part: F.when(is_remote(part), REMOTE).otherwise(part))
    )
