"""Scalar column helpers: numeric casts, rounding, date parsing, month arithmetic.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-m-d or yyyy/m/d with one separator kind; anything else is not a full date.
_FULL_DATE = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}\z"
_YEAR_MONTH = r"^[0-9]{4}[-/][0-9]{1,2}\z"
_YEAR = r"^[0-9]{4}\z"
_NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def first_element(arr: Column) -> Column:
    """First array item; null when the array is absent, empty or starts with null."""
    return F.get(arr, 0)


def text_to_double(text: Column) -> Column:
    """Numeric text (or a JSON number read as text) to double; any other text is an error.

    Type suffixes such as `1.5d`, which a plain cast takes, are no numbers.
    """
    junk = F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double")
    return F.when(text.isNull() | text.rlike(_NUMBER), text.cast("double")).otherwise(junk)


def text_to_rounded_int(text: Column) -> Column:
    """Numeric text rounded to the nearest integer, halves away from zero."""
    return F.round(text_to_double(text), 0).cast("int")


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double to `digits` decimals, halves away from zero.

    The half is judged on x * 10^digits as a double, so 100 * 23 / 4000
    (0.57499999...) gives 0.57 rather than 0.58.
    """
    scale = float(10**digits)
    return F.round(x.cast("double") * F.lit(scale), 0) / F.lit(scale)


def whole_percent_half_even(part: Column, whole: Column) -> Column:
    """100 * part / whole as a whole number, halves to even; null when whole is 0."""
    ratio = F.lit(100.0) * part.cast("double") / whole.cast("double")
    return F.when(whole > 0, F.bround(ratio, 0).cast("bigint"))


def full_date(text: Column) -> Column:
    """A real calendar date written yyyy-m-d or yyyy/m/d, else null."""
    return F.when(
        text.rlike(_FULL_DATE), F.translate(text, "/", "-").try_cast("date")
    )


def partial_date(text: Column) -> Column:
    """Like full_date, but yyyy-m and yyyy/m give the first of the month and yyyy gives 1 January."""
    dashed = F.translate(text, "/", "-")
    return (
        F.when(text.rlike(_FULL_DATE), dashed.try_cast("date"))
        .when(text.rlike(_YEAR_MONTH), F.concat(dashed, F.lit("-1")).try_cast("date"))
        .when(text.rlike(_YEAR), F.concat(text, F.lit("-01-01")).try_cast("date"))
    )


def month_diff(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from start to end, ignoring days; may be negative."""
    return (
        (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    ).cast("bigint")
