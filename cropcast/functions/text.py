"""Cleaning expressions for raw feed text.

All functions return ``Column`` expressions built from Spark built-ins, so
they run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A date text: 'YYYY-MM-DD', optionally one space and a time 'HH:MM:SS'.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

# A plain decimal number: optional sign, digits, at most one point, and at
# least one digit.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

# A plain number, or one whose whole part is split into threes by commas (both
# group 1), between white space and with an optional final '/='.
LOOSE_NUMBER = (
    rf"^[{WHITE_SPACE_CHARS}]*([+-]?(?:\d+(?:\.\d*)?|\.\d+|\d{{1,3}}(?:,\d{{3}})+(?:\.\d*)?))(?:/=)?[{WHITE_SPACE_CHARS}]*\z"
)

# Shorter texts of digits can't exceed the largest double, of 309 digits.
LONG_NUMBER = 309

# Separator between the county and the week number in a forecast id.
ID_SEPARATOR = "_Week_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """A text without leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def normalize_key(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; empty becomes null.

    Case and inner characters are kept, so ``"Kugabi-East\\t"`` and
    ``"Kugabi-East"`` share a key while ``"kugabi-east"`` does not.
    """
    stripped = strip_space(c)
    return F.when(stripped != "", stripped)


def leading_day(c: str | Column) -> Column:
    """The date in the first ten characters of a text that ``parse_day`` accepts."""
    return F.substring(_col(c), 1, 10).try_cast("date")


def parse_day(c: str | Column) -> Column:
    """Calendar date of a 'YYYY-MM-DD[ HH:MM:SS]' text, null when not a real date."""
    c = _col(c)
    # Behind the strict pattern, a cast of the first ten characters is an
    # exact calendar check (2024-02-30 is null) and far cheaper than a
    # formatter-based parse.
    return F.when(c.rlike(DATE_TEXT), leading_day(c))


def is_plain_number(c: str | Column) -> Column:
    """Whether a text is a plain decimal number (null for null input)."""
    return _col(c).rlike(PLAIN_NUMBER)


def _finite(text: Column, number: Column) -> Column:
    """``number`` as read from ``text``, null if too large for a double; read once for all but very long texts."""
    return F.when(F.length(text) < LONG_NUMBER, number).when(F.abs(number) < float("inf"), number)


def parse_price(c: str | Column) -> Column:
    """A price text as a double; junk such as 'NaN', '-', '1,250' or '41.5/=' is null, and so is a number too large for one."""
    c = _col(c)
    return _finite(c, F.when(c.rlike(PLAIN_NUMBER), c.cast("double")))


def read_price(c: str | Column) -> Column:
    """A price text as a double, also with edge white space, a final '/=' or thousands commas: '2,961/=' is 2961."""
    c = _col(c)
    loose = F.translate(F.regexp_extract(c, LOOSE_NUMBER, 1), ",", "").try_cast("double")
    return F.coalesce(parse_price(c), _finite(c, loose))


def week_start(day: str | Column) -> Column:
    """Monday on or before the day (weeks run Monday to Sunday)."""
    return F.trunc(_col(day), "week")


def iso_week(day: str | Column) -> Column:
    """ISO 8601 week number (2025-12-29 is week 1)."""
    return F.weekofyear(_col(day))


def forecast_id(county: str | Column, day: str | Column) -> Column:
    """Submission id '<county>_Week_<n>' with the unpadded ISO week and no year."""
    return F.concat(_col(county), F.lit(ID_SEPARATOR), iso_week(day).cast("string"))


def county_of_id(c: str | Column) -> Column:
    """County part of a submission id: the text before the first '_Week_'.

    Null when the id holds no separator or nothing precedes it.
    """
    c = _col(c)
    part = F.substring_index(c, ID_SEPARATOR, 1)
    return F.when(F.instr(c, ID_SEPARATOR) > 1, part)
