"""Parsing of landed feed text into typed columns.

Feeds deliver numbers as text and hours as ``YYYY-MM-DDTHH``. A value counts
only when, after trimming edge white space, it is a finite decimal number;
``NaN``, infinities, empty or other text is missing. An hour counts only when
it is a real calendar date with an hour 00-23."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional sign, digits with an optional fraction (or a bare fraction), optional exponent
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# an hourly period as the electricity feeds send it, to its very end ("$" also matches before a final newline)
PERIOD_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}\z"
# white space trimmed from both ends of feed text: space, tab, newline, carriage return, form feed
EDGE_SPACE = " \t\n\r\f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove leading and trailing white space (``trim`` strips only spaces)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def numeric_value(c) -> Column:
    """Text to double; NULL unless the trimmed text is a finite decimal number."""
    t = trim_space(c)
    d = t.try_cast("double")
    finite = (F.abs(d) < F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, d)


def whole_number(c) -> Column:
    """Text to bigint; NULL unless the trimmed text is an optionally signed integer."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def hour_period(c) -> Column:
    """``YYYY-MM-DDTHH`` to a zone-less timestamp; NULL for a malformed or impossible hour."""
    p = _col(c)

    def part(pos: int, n: int) -> Column:
        return F.substring(p, pos, n).cast("int")

    ts = F.call_function(
        "try_make_timestamp_ntz", part(1, 4), part(6, 2), part(9, 2), part(12, 2), F.lit(0), F.lit(0)
    )
    return F.when(p.rlike(PERIOD_PATTERN), ts)


def fuel_code(c) -> Column:
    """Fuel codes compare without case or edge white space."""
    return F.lower(trim_space(c))


def day_of_date_text(c) -> Column:
    """The date part of ``YYYY-MM-DDT...`` text."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")
