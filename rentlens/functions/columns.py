"""Column expressions shared by the datasets.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.schemas import PRICE_TYPE, REVENUE_TYPE

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
MONEY_TEXT = r"\A\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: str | Column) -> Column:
    """Trim ASCII spaces and lower-case: how names are compared everywhere."""
    return F.lower(F.trim(col(c)))


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the value's text form; NULL stays NULL."""
    return F.md5(col(c).cast("string"))


def decode_flag(c: str | Column) -> Column:
    """Exactly 't' is true, exactly 'f' false, anything else NULL."""
    c = col(c)
    return F.when(c == F.lit("t"), F.lit(True)).when(c == F.lit("f"), F.lit(False)) \
        .otherwise(F.lit(None).cast("boolean"))


def bad_integer_text(c: str | Column) -> Column:
    """True when a non-null value is not an optionally signed run of digits
    after trimming spaces, or does not fit an integer."""
    c = col(c)
    t = F.trim(c)
    return c.isNotNull() & (~t.rlike(INTEGER_TEXT) | t.try_cast("int").isNull())


def bad_decimal_text(c: str | Column) -> Column:
    """True when a non-null value is not an optionally signed decimal number
    or does not fit decimal(18,2)."""
    c = col(c)
    return c.isNotNull() & (~c.rlike(DECIMAL_TEXT) | c.try_cast(PRICE_TYPE).isNull())


def plain_price(c: str | Column) -> Column:
    """Prices such as '$1,234.50' without currency sign, separators and outer spaces;
    all other texts as they are."""
    text = F.trim(col(c))
    return F.when(text.rlike(MONEY_TEXT), F.regexp_replace(text, "[$,]", "")).otherwise(col(c))


def to_int(c: str | Column) -> Column:
    return F.trim(col(c)).try_cast("int")


def to_decimal(c: str | Column) -> Column:
    return col(c).try_cast(PRICE_TYPE)


def is_active(availability: str | Column = "availability_30") -> Column:
    """An observation is active when it shows free nights in the next 30 days."""
    return col(availability) > F.lit(0)


def estimated_stays(availability: str | Column = "availability_30") -> Column:
    """Booked nights in the next 30 days: 30 minus free nights, unclamped."""
    return F.lit(30) - col(availability)


def estimated_revenue(availability: str | Column = "availability_30",
                      price: str | Column = "price") -> Column:
    """Booked nights times nightly price."""
    return (estimated_stays(availability) * col(price)).cast(REVENUE_TYPE)


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double; NULL for a zero or NULL divisor."""
    num = numerator.cast("double") * F.lit(float(scale))
    den = denominator.cast("double")
    return F.when(den != F.lit(0.0), num / den)


def pct_change(current: Column, previous: Column) -> Column:
    """Percentage change against a previous value; NULL for no or zero base."""
    return safe_ratio(current - previous, previous, 100.0)


def year_month(date_col: str | Column = "scraped_date") -> list[Column]:
    d = col(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month")]


def month_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0, so that calendar arithmetic is integer arithmetic."""
    return col(year) * F.lit(12) + col(month) - F.lit(1)


def exact_median(c: Column) -> Column:
    """Exact, linearly interpolated median, as a double."""
    return F.percentile(c.cast("double"), F.lit(0.5))


def mean_of(c: Column) -> Column:
    """Mean that sums exactly (decimal) before one final double division."""
    return safe_ratio(F.sum(c), F.count(c))
