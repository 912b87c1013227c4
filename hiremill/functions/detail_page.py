"""Extract fields from the raw HTML of a job detail page using JVM regular expressions.

``(?d)`` makes line feed the only line terminator, so a dot also matches a carriage return.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.board import DEFAULT_BOARD, JobBoard
from hiremill.frames import evaluate_once
from hiremill.functions.text import capture, null_if_empty, strip

# HTML-escaped double quote, as it appears in JSON embedded in an HTML attribute.
QUOTE_ENTITY = "&quot;"

# Maps column names to the posting attribute keys in the embedded JSON, in page order.
ATTRIBUTE_KEYS = {
    "salary_range": "salaryRange",
    "equity_range": "equityRange",
    "min_experience": "minExperience",
    "min_school_year": "minSchoolYear",
    "visa": "visa",
}

# Encodings of the equals sign in a sign-up link, in priority order: plain, URL-encoded, double URL-encoded.
EQUALS_SIGNS = ("=", "%3D", "%253D")

# Matches the rest of a description meta tag whose content attribute precedes its name attribute.
# The group captures the content after the prefix, if the content starts with it.
DESCRIPTION_TAG_PATTERN = (
    '[^>]*content="(?:{prefix}([^"]*)|[^"]*)"[^>]*name="description"[^>]*>'
)


def _extract_first_after(
    html: Column | str, start_pattern: str, value_pattern: str, reach: str = ".*"
) -> Column:
    """Return the first match of ``value_pattern`` directly after ``start_pattern``, or null.

    If the value fails to match after one start, it cannot match after another within ``reach`` (by default
    the rest of the line). Skipping that span keeps matching linear on pages with many partial matches.
    """
    matches = F.regexp_extract_all(
        html, F.lit(f"(?d){start_pattern}(?:({value_pattern})|{reach})"), 1
    )
    return F.get(F.array_remove(matches, ""), 0)


def job_id(html: Column | str, board: JobBoard = DEFAULT_BOARD) -> Column:
    """Extract the numeric job id from the sign-up link. Encoding takes precedence over position in the page."""
    pattern = f"{re.escape(board.job_id_parameter)}((?:{'|'.join(EQUALS_SIGNS)})[0-9]+)"
    matches = F.array_join(F.regexp_extract_all(html, F.lit(pattern), 1), " ")
    return evaluate_once(
        matches,
        lambda text: F.coalesce(
            *(capture(text, f"{sign}([0-9]+)") for sign in EQUALS_SIGNS)
        ),
    )


def _build_attribute_patterns() -> tuple[str, str]:
    """Return patterns for the first attribute key and the text that must follow on its line, one group per value.

    Atomic groups commit to the nearest occurrence of each key, since backtracking to a later one cannot help.
    """
    first_key, *other_keys = (
        f"{key}{QUOTE_ENTITY}:{QUOTE_ENTITY}" for key in ATTRIBUTE_KEYS.values()
    )
    return (
        first_key,
        "".join(f"(?>(.*?){QUOTE_ENTITY},{QUOTE_ENTITY}{key})" for key in other_keys)
        + f"(.*?){QUOTE_ENTITY}",
    )


def extract_attribute_block(html: Column | str) -> Column:
    """Return the first substring of the page that contains all attributes as strings, or null."""
    return _extract_first_after(html, *_build_attribute_patterns())


def parse_attribute_block(block: Column | str) -> dict[str, Column]:
    """Parse raw values from the output of ``extract_attribute_block``, avoiding a full page scan per attribute."""
    _, values_pattern = _build_attribute_patterns()
    return {
        name: F.regexp_extract(block, f"(?d){values_pattern}", group)
        for group, name in enumerate(ATTRIBUTE_KEYS, 1)
    }


def extract_attributes_by_key(html: Column | str) -> dict[str, Column]:
    """Extract each attribute from the first occurrence of its key. Non-string values become null."""

    def extract_value(key: str) -> Column:
        quote_prefixed_value = capture(
            html,
            f"(?s){QUOTE_ENTITY}{key}{QUOTE_ENTITY}:(?:({QUOTE_ENTITY}.*?){QUOTE_ENTITY})?",
        )
        return F.substr(quote_prefixed_value, F.lit(len(QUOTE_ENTITY) + 1))

    return {name: extract_value(key) for name, key in ATTRIBUTE_KEYS.items()}


def extract_labelled_field(html: Column | str, label: str) -> Column:
    """Extract the stripped content of the span that follows a bold label."""
    span = _extract_first_after(
        html, f"<div><strong>{re.escape(label)}</strong></div><span>", ".*?</span>"
    )
    return null_if_empty(strip(F.substring_index(span, "</span>", 1)))


def hiring_description(html: Column | str) -> Column:
    """Extract the company's hiring description up to the next quote, without stripping or decoding it."""
    return capture(
        html, f"(?d)hiring_description{QUOTE_ENTITY}:{QUOTE_ENTITY}(.*?){QUOTE_ENTITY}"
    )


def job_description(html: Column | str, board: JobBoard = DEFAULT_BOARD) -> Column:
    """Extract the text after the board's prefix in the first description meta tag, or null if the prefix is missing."""
    pattern = DESCRIPTION_TAG_PATTERN.format(prefix=re.escape(board.description_prefix))
    return null_if_empty(
        strip(
            F.regexp_extract(
                _extract_first_after(html, "<meta", pattern, reach="[^>]*"), pattern, 1
            )
        )
    )
