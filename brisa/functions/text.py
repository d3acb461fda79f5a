"""Parsing of the raw feeds' text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code the weather feed writes for a trace of rain; it counts as 0.0 and is
# matched exactly (case-sensitive), in every measure.
TRACE_CODE = "Ip"

# A decimal number once commas are points: optional sign, digits with at
# most one point. Anything else (thousands separators, words, exponents)
# reads as NULL.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
_WHOLE = r"^[+-]?[0-9]+$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# year=YYYY/month=MM/day=DD with exactly four, two and two digits.
_PATH_DAY = r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"
_SCOPE = r"/data-([^/]*)\.json$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma(c: str | Column) -> Column:
    """Weather measure text to double: NULL stays NULL, 'Ip' is 0.0,
    otherwise commas become points and the trimmed text must be a plain
    decimal number, else NULL."""
    c = _col(c)
    text = F.trim(F.replace(c, F.lit(","), F.lit(".")))
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(c == F.lit(TRACE_CODE), F.lit(0.0)).otherwise(number)


def whole_number(c: str | Column) -> Column:
    """Integer from whole-number text only ('87' yes; '87,5', '99.0', '-' no)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_WHOLE), text.try_cast("int"))


def iso_date(c: str | Column) -> Column:
    """Date from text written exactly yyyy-MM-dd that names a real day."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def leading_date(c: str | Column) -> Column:
    """Calendar date in the first ten characters of a timestamp text,
    without any time-zone shift ('2024-01-01T00:00:00.000+01:00' is
    2024-01-01 whatever the session zone)."""
    return iso_date(F.substring(_col(c), 1, 10))


def path_day(path: str | Column) -> Column:
    """The day a raw file belongs to, from the year=/month=/day= part of its
    path; NULL for unpadded parts or impossible dates."""
    path = _col(path)
    text = F.concat_ws(
        "-",
        F.regexp_extract(path, _PATH_DAY, 1),
        F.regexp_extract(path, _PATH_DAY, 2),
        F.regexp_extract(path, _PATH_DAY, 3),
    )
    return iso_date(text)


def day_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Date from integer year, month and day columns; NULL if impossible."""
    return F.try_to_date(F.concat_ws("-", _col(year), _col(month), _col(day)), "y-M-d")


def file_scope(path: str | Column) -> Column:
    """System or network a raw file covers: the text between 'data-' and
    '.json' of its name; NULL for a plain data.json."""
    path = _col(path)
    return F.when(path.rlike(_SCOPE), F.regexp_extract(path, _SCOPE, 1))
