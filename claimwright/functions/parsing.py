"""Parse dates, amounts and IDs from raw strings. Unparseable values become null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_number,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    rpad,
    rtrim,
    transform,
    translate,
    trim,
    upper,
    when,
)

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# Validate before casting, since Spark also accepts signed years, non-ASCII digits and literals such as NaN.
_DATE_PATTERN = (
    r"(?s)\s*+(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[T ].*+)?)?)?\s*+"
)
_NUMBER_PATTERN = r"\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"
_PLAIN_AMOUNT_PATTERN = r"[0-9]{1,8}\.[0-9]{2}"
# Numbers with a larger exponent are displayed in their original notation.
_MAX_EXPANDED_EXPONENT = 10_000


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase."""
    return upper(trim(text))


def normalize_id(text: Column | str) -> Column:
    """Apply ``normalize_text`` and convert blank IDs to null."""
    return nullif(normalize_text(text), lit(""))


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy, yyyy-m or yyyy-m-d format, ignoring any time component."""
    return when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a number of any size to the nearest double. Sign, decimal point and exponent are optional."""
    return when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half up to cents. Return null if it exceeds eight integer digits."""
    amount = text.try_cast(AMOUNT_TYPE)
    magnitude = F.abs(parse_number(text))
    # Exact rounding of a value like 1e-99999999 takes minutes, so skip the cast for extreme magnitudes.
    return (
        when(is_full_match(text, _PLAIN_AMOUNT_PATTERN), amount)
        .when(magnitude < 1e-3, lit(0).cast(AMOUNT_TYPE))
        .when(magnitude < 1e9, amount)
    )


def is_above(text: Column, number: Column, limit: Decimal | int) -> Column:
    """Check whether a numeric string is greater than the limit; ``number`` is ``parse_number(text)``."""
    return (number > float(limit)) | (
        (number == float(limit)) & (_parse_exact_number(text) > limit)
    )


def is_below(text: Column, number: Column, limit: Decimal | int) -> Column:
    """Check whether a numeric string is less than the limit; ``number`` is ``parse_number(text)``."""
    return (number < float(limit)) | (
        (number == float(limit)) & (_parse_exact_number(text) < limit)
    )


def is_positive(text: Column, number: Column) -> Column:
    """Check whether a numeric string is positive, even if it underflows to zero as a double."""
    return (number > 0) | ((number == 0) & text.rlike(r"\A\s*\+?[0.]*[1-9]"))


def dollars(text: Column, number: Column) -> Column:
    """Format an arbitrarily large amount of at least one dollar to the nearest cent, e.g. $123,456.70."""
    formatted = format_number(text.try_cast("decimal(38,2)"), 2)
    # Using transform on a single-element array evaluates each step once, and only for rare oversized values.
    oversized = array(regexp_replace(text, r"[\s+]", ""))
    for step in (_as_mills, _round_mills_to_cents, _format_cents_as_dollars):
        oversized = transform(oversized, step)
    return concat(
        lit("$"),
        when(F.abs(number) < 1e35, formatted).otherwise(
            coalesce(oversized[0], trim(text))
        ),
    )


def _as_mills(numeral: Column) -> Column:
    """Convert a numeric string to thousandths with a leading zero, or null if the exponent is too large."""
    integer_part, fraction, exponent = (
        regexp_extract(numeral, r"([0-9]*)\.?([0-9]*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    digits = rpad(
        concat(lit("0"), integer_part, fraction), length(integer_part) + shift + 4, "0"
    )
    return when(shift <= _MAX_EXPANDED_EXPONENT, digits)


def _round_mills_to_cents(mills: Column) -> Column:
    """Round half up, carrying by incrementing the last non-9 digit and zeroing the trailing nines."""
    cents = left(mills, length(mills) - 1)
    prefix = rtrim(cents, lit("9"))
    incremented = concat(
        left(prefix, length(prefix) - 1),
        translate(right(prefix, lit(1)), "012345678", "123456789"),
    )
    return when(
        right(mills, lit(1)) >= "5", rpad(incremented, length(cents), "0")
    ).otherwise(cents)


def _format_cents_as_dollars(cents: Column) -> Column:
    reversed_dollars = reverse(ltrim(left(cents, length(cents) - 2), lit("0")))
    return concat(
        reverse(regexp_replace(reversed_dollars, "...(?=.)", "$0,")),
        lit("."),
        right(cents, lit(2)),
    )


def _parse_exact_number(text: Column) -> Column:
    """Parse as a high-precision decimal, to compare values that equal a limit at double precision."""
    return text.try_cast("decimal(38,28)")
