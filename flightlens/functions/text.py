"""Parsers for CSV fields. Malformed input yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in the source files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "#N/A",
    "<NA>",
)

_NON_NUMERIC_CHAR_PATTERN = r"[^0-9.eE +-]"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?: |\z)"
_MONTH_DAY_YEAR_PATTERN = r"(?s)^(\d\d?)/(\d\d?)/((?!0000)\d{4})(?: .*)?\z"


def is_present(text: Column) -> Column:
    """Return true unless the text is null or a missing-value token."""
    return text.isNotNull() & ~text.cast("string").isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return F.when(is_present(text), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    ``x % inf`` is ``x`` for finite values and NaN otherwise. Unlike a comparison, this references the argument
    only once, so an expensive expression is not evaluated twice.
    """
    return F.nanvl(number % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces.

    The characters are validated first because a plain cast would also accept ``12d``, ``0x1p3`` and tabs.
    """
    return finite_or_null(
        F.when(~text.cast("string").rlike(_NON_NUMERIC_CHAR_PATTERN), text).try_cast(
            "double"
        )
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``month/day/yyyy`` date, ignoring anything after the first space."""
    text = text.cast("string")
    reordered = F.regexp_replace(text, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_MONTH_DAY_YEAR_PATTERN), reordered)
        .try_cast("date")
    )
