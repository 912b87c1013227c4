"""Parsers for compensation text: three for salaries, from most lenient to strictest, and one for equity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.frames import evaluate_once
from hiremill.functions.text import capture, null_if_empty

CURRENCY_BY_SYMBOL = {"$": "USD", "€": "EUR", "£": "GBP", "₹": "INR"}
PERIOD_BY_SUFFIX = {"": "year", "monthly": "month", "hourly": "hour", "hr.": "hour"}
PERIODS_PER_YEAR = {"year": 1, "month": 12, "hour": 2080}

_NUMBER_PATTERN = r"(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?"
_AMOUNT_PATTERN = rf"{_NUMBER_PATTERN}[KM]?"
_PAY_RANGE_PATTERN = rf"\A([$€£₹])({_AMOUNT_PATTERN})(?: [-–] \1({_AMOUNT_PATTERN}))?(?: ([A-Z]{{3}}))?(?: / (monthly|hourly|hr\.))?\z"
_EQUITY_RANGE_PATTERN = rf"\A({_NUMBER_PATTERN})%(?: - ({_NUMBER_PATTERN})%)?\z"
_DOLLAR_THOUSANDS_PATTERN = r"\A\$([0-9]{1,4})K(?: - \$([0-9]{1,4})K)?\z"


def extract_salary_numbers(salary_range: Column | str) -> Column:
    """Extract the hyphen-separated numbers from a salary string, with null for any unparseable part.

    Everything except digits, decimal points and hyphens is ignored, including units and currencies, so
    ``$100K`` yields 100 and ``$6,000 / monthly`` yields 6000. Use ``build_pay_columns`` to compare amounts.
    """
    parts = F.split(F.regexp_replace(salary_range, r"[^0-9.\-]+", ""), "-")
    return F.transform(F.array_remove(parts, ""), lambda part: part.try_cast("double"))


def has_salary_parse_error(numbers: Column | str) -> Column:
    """Check whether any element returned by ``extract_salary_numbers`` failed to parse."""
    return F.coalesce(F.exists(numbers, F.isnull), F.lit(False))


def parse_pay_midpoint_k(salary_range: Column | str) -> Column:
    """Return the midpoint, in thousands, of a salary formatted exactly like ``$120K`` or ``$120K - $160K``, else null."""
    low, high = (
        capture(salary_range, _DOLLAR_THOUSANDS_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    return (low + F.coalesce(high, low)) / 2


def extract_pay_parts(salary_range: Column | str) -> Column:
    """Split a salary into (symbol, first amount, second amount, currency code, period), or null if malformed."""
    return _extract_groups(salary_range, _PAY_RANGE_PATTERN, 5)


def build_pay_columns(parts: Column) -> dict[str, Column]:
    """Build ``currency``, ``period``, ``yearly_min`` and ``yearly_max`` from the output of ``extract_pay_parts``."""
    symbol, first_amount, second_amount, currency_code, period_suffix = (
        parts[index] for index in range(5)
    )
    period = _map_lookup(PERIOD_BY_SUFFIX, period_suffix)
    amounts = [_parse_amount(first_amount), _parse_amount(second_amount)]
    periods_per_year = _map_lookup(PERIODS_PER_YEAR, period)
    return {
        "currency": F.coalesce(
            null_if_empty(currency_code), _map_lookup(CURRENCY_BY_SYMBOL, symbol)
        ),
        "period": period,
        "yearly_min": F.least(*amounts) * periods_per_year,
        "yearly_max": F.greatest(*amounts) * periods_per_year,
    }


def extract_equity_parts(equity_range: Column | str) -> Column:
    """Extract both numbers from ``N% - N%``, or the number and an empty string from ``N%``; null for any other format."""
    return _extract_groups(equity_range, _EQUITY_RANGE_PATTERN, 2)


def build_equity_columns(parts: Column) -> dict[str, Column]:
    """Build ``equity_min`` and ``equity_max``, in percent, from the output of ``extract_equity_parts``."""
    percentages = [_parse_amount(parts[0]), _parse_amount(parts[1])]
    return {"equity_min": F.least(*percentages), "equity_max": F.greatest(*percentages)}


def plain_decimal(number: Column) -> Column:
    """Format a non-negative double as its shortest decimal string, with digits on both sides of the point and no exponent."""
    text = number.cast("string")
    # The JVM's default formatting is not always the shortest, so try fewer significant digits first.
    with_15_digits, with_16_digits = (
        F.format_string(f"%.{precision - 1}E", number) for precision in (15, 16)
    )
    scientific = (
        F.when(with_15_digits.try_cast("double") == number, with_15_digits)
        .when(with_16_digits.try_cast("double") == number, with_16_digits)
        .otherwise(text)
    )
    expanded = evaluate_once(scientific, _expand_scientific_notation)
    return F.when(text.contains("E"), expanded).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.rtrim(
        F.translate(F.substring_index(scientific, "E", 1), ".", ""), F.lit("0")
    )
    point_position = F.substring_index(scientific, "E", -1).cast("int") + 1
    zero = F.lit("0")
    return (
        F.when(
            point_position <= 0,
            F.concat(F.lit("0."), F.repeat(zero, -point_position), digits),
        )
        .when(
            point_position >= F.length(digits),
            F.concat(F.rpad(digits, point_position, zero), F.lit(".0")),
        )
        .otherwise(F.overlay(digits, F.lit("."), point_position + 1, F.lit(0)))
    )


def _extract_groups(text: Column | str, pattern: str, n_groups: int) -> Column:
    """Return all capture groups as an array, which avoids running the regex once per group."""
    joined = F.regexp_replace(
        text, pattern, ";".join(f"${group + 1}" for group in range(n_groups))
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), F.split(joined, ";"))


def _parse_amount(text: Column) -> Column:
    """Parse an amount with an optional K or M suffix, returning null for an empty string.

    ``2.1M`` is parsed as ``2.1E6`` to avoid the floating-point error of a multiplication.
    """
    scaled = F.replace(
        F.replace(text, F.lit("K"), F.lit("E3")), F.lit("M"), F.lit("E6")
    )
    return F.when(text != "", F.replace(scaled, F.lit(",")).try_cast("double"))


def _map_lookup(table: dict, key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in table.items() for item in entry)), key
    )
