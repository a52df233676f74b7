"""Text normalisation and strict parsing of landed text fields."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Separator of the readable series label: space, EM DASH (U+2014), space.
LABEL_SEPARATOR = " — "

# A base-10 integer with an optional sign and nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Precision used when sums must compare as exact decimal sums of the input values.
EXACT_DECIMAL = "decimal(38,15)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; NULL stays NULL, blanks become ''."""
    return F.trim(col_of(c))


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def parse_int(c: str | Column) -> Column:
    """Read text as a base-10 integer with optional sign; anything else is NULL."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """Read text as a decimal number into a double; '-', '' and other text give NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def exact_decimal(c: str | Column) -> Column:
    """A double as the decimal of its shortest text; NULL if too large or too fine for one."""
    found = col_of(c).try_cast(EXACT_DECIMAL)
    return F.when(found.cast("double") == col_of(c), found)


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of the non-NULL values; NULL if one of them or the sum has no exact decimal."""
    exact = exact_decimal(c)
    return F.when(F.count(exact) == F.count(col_of(c)), F.try_sum(exact))


def exact_mean(c: str | Column, window: WindowSpec | None = None) -> Column:
    """Mean taken exactly in decimal (as a double), so cancelling values give exactly 0.

    Where a value is too large or too fine for an exact decimal, the mean of the doubles.
    """
    def over(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    exact = exact_decimal(c)
    return F.coalesce(
        F.when(over(F.count(exact)) == over(F.count(col_of(c))), over(F.try_avg(exact)).cast("double")),
        over(F.avg(col_of(c))))


def build_label(*names: str | Column, sep: str = LABEL_SEPARATOR) -> Column:
    """Join the non-NULL names in order; '' when all are NULL."""
    return F.concat_ws(sep, *[col_of(n) for n in names])


def last_segment(c: str | Column, sep: str = "/") -> Column:
    """Text after the last separator, or the whole text when there is none."""
    return F.substring_index(col_of(c), sep, -1)


def percent_change(value: str | Column, previous: str | Column) -> Column:
    """100 * (value / previous - 1); NULL when either is NULL or previous is 0."""
    value, previous = col_of(value), col_of(previous)
    return F.when(previous != 0, F.lit(100.0) * (value / previous - F.lit(1.0)))
