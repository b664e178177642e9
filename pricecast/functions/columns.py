"""Reusable column expressions.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day-month-year quote date: one or two digit day and month, then a two or
# four digit year.
BOARD_DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}|[0-9]{4})$"

# Two-digit years up to this value are read as 20xx, later ones as 19xx.
TWO_DIGIT_YEAR_PIVOT = 68

# First run of digits, commas and dots in a price text.
PRICE_RUN_PATTERN = r"[0-9.,]+"

# One decimal number once commas have become points.
DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line ends too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_text(c: Column | str) -> Column:
    """Lower-case, trim and collapse inner runs of white space to one space.

    Accents are kept, so 'Maíz' and 'Maiz' stay different. Once every run of
    white space is a single space, trimming spaces trims all white space.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


# A board date with optional surrounding white space; groups are day, month, year.
_PADDED_DATE = r"^\s*([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}|[0-9]{4})\s*$"


def board_date_parts(c: Column | str) -> Column:
    """``[year, month, day]`` texts of a board date, or null if it has another shape."""
    text = _col(c)
    parts = F.split(F.regexp_replace(text, _PADDED_DATE, "$3/$2/$1"), "/")
    return F.when(text.rlike(_PADDED_DATE), parts)


def date_from_parts(parts: Column | str) -> Column:
    """The date of :func:`board_date_parts` output; null for a day that does not exist.

    A two-digit year means 2000-2068 for 00-68 and 1969-1999 for 69-99; a
    four-digit year is taken as is.
    """
    parts = _col(parts)
    year_text = F.get(parts, 0)
    year_num = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year_num)
        .when(year_num <= TWO_DIGIT_YEAR_PIVOT, year_num + 2000)
        .otherwise(year_num + 1900)
    )
    month = F.get(parts, 1).try_cast("int")
    day = F.get(parts, 2).try_cast("int")
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = F.when(month.between(1, 12), day.between(F.lit(1), month_length))
    return F.when(valid, F.make_date(year, month, day))


def parse_board_date(c: Column | str) -> Column:
    """Read a board date written day-month-year.

    Day and month have one or two digits. A two-digit year means 2000-2068
    for 00-68 and 1969-1999 for 69-99; a four-digit year is taken as is.
    Any other shape, or a day that does not exist, gives null. On large
    tables, project :func:`board_date_parts` first and apply
    :func:`date_from_parts` in a second projection, so the text is matched
    once per row.
    """
    return date_from_parts(board_date_parts(c))


def price_run(c: Column | str) -> Column:
    """The first run of digits, commas and dots, with commas turned into points."""
    return F.translate(F.regexp_extract(_col(c), PRICE_RUN_PATTERN, 0), ",", ".")


def price_from_run(run: Column | str) -> Column:
    """The number a :func:`price_run` holds, or null if it is not one decimal number."""
    run = _col(run)
    return F.when(run.rlike(DECIMAL_PATTERN), run.try_cast("double"))


def parse_board_price(c: Column | str) -> Column:
    """Read a board price text as a number.

    Takes the first run of digits, commas and dots, turns commas into
    points and reads the run as one decimal number. Sign, currency marks and
    units are ignored. A run that is not one number (such as '1.234,50')
    gives null, as does text without digits.
    """
    return price_from_run(price_run(c))


def parse_iso_date(c: Column | str) -> Column:
    """Read ISO text (yyyy-MM-dd); anything else gives null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def month_end(c: Column | str) -> Column:
    """Label a date by the last day of its month."""
    return F.last_day(_col(c))


def clip(x: Column, lo: float | Column | None, hi: float | Column | None) -> Column:
    """Clamp to [lo, hi] while keeping nulls null.

    ``least`` and ``greatest`` skip nulls, so a bare clamp would turn a null
    into a bound; this one does not.
    """
    out = x
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else F.lit(lo))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else F.lit(hi))
    return F.when(x.isNotNull(), out)


def guarded_ratio(
    num: Column,
    den: Column,
    offset: float = 0.0,
    default: float | None = None,
    lo: float | None = None,
    hi: float | None = None,
) -> Column:
    """num / den + offset, clamped, with ``default`` where den is 0 or null."""
    ratio = F.try_divide(num, F.nullif(den, F.lit(0.0))) + F.lit(offset)
    ratio = clip(ratio, lo, hi)
    if default is not None:
        ratio = F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(default)).otherwise(ratio)
    return ratio


def finite_or_null(c: Column) -> Column:
    """Turn NaN and infinities into null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero, as reports show numbers."""
    return F.round(c, digits)


def add_periods(c: Column | str, k: int | Column) -> Column:
    """The month end ``k`` calendar months after a month end.

    Always lands on a month end, so repeated steps never drift (31 January,
    28 February, 31 March rather than 28 March).
    """
    return F.last_day(F.add_months(_col(c), k))


def month_label(c: Column | str) -> Column:
    """English 'MMM-yy' label of a date, such as 'Feb-23'."""
    return F.date_format(_col(c), "MMM-yy")
