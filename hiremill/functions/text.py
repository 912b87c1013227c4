"""Text cleaning and normalization functions. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Returns false for null."""
    return F.coalesce(F.ltrim(text, F.lit(WHITESPACE)) != "", F.lit(False))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def capture(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def matches_fully(text: Column | str, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_digits(text: Column | str) -> Column:
    return matches_fully(text, "[0-9]+")


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters. Unlike ``initcap``, this converts ``3d artist`` to ``3D Artist``."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(runs, capitalize), "")


def normalize_title(job_name: Column | str) -> Column:
    """Lowercase a job title and normalize its whitespace, returning null if the result is empty."""
    return null_if_empty(normalize_whitespace(F.lower(job_name)))


def extract_distinct_words(
    text: Column | str, word_pattern: str = r"[\p{L}\p{N}]+"
) -> Column:
    """Return the distinct matches of ``word_pattern``, lowercased and sorted. Null input yields an empty array."""
    words = F.regexp_extract_all(empty_if_null(text), F.lit(word_pattern), 0)
    return F.sort_array(F.array_distinct(F.transform(words, F.lower)))


def normalize_tags(tags: Column | str) -> Column:
    """Trim, lowercase, deduplicate and sort tags, dropping nulls and blanks."""
    cleaned = F.transform(tags, lambda tag: F.lower(strip(tag)))
    return F.sort_array(F.array_distinct(F.filter(cleaned, lambda tag: tag != "")))
