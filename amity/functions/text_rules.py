"""Column expressions for the raw text exports.

Every rule here is a plain Spark expression, so parsing stays inside
whole-stage codegen and never leaves the JVM.

Field splitting follows the convention of the text exports: a line is cut at
its separator and *trailing* empty fields are ignored, so ``"5\t"`` has one
field, ``"1,2,"`` has two pieces and an empty line has one field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is 1 to 18 ASCII digits once surrounding spaces are trimmed; leading
# zeros are allowed.  ``\z`` is the absolute end: ``$`` would also match before a
# final line end.  Eighteen digits always fit in a signed 64-bit integer.
ID_PATTERN = r"^[0-9]{1,18}\z"

# A birth date starts with month/day/year, with 1-2, 1-2 and 1-4 ASCII
# digits; anything may follow and nothing may precede.
DOB_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})"

# The first YYYY-MM-DD in a file path is the date the file belongs to.
FILE_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def drop_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return (``\\z`` is the absolute end)."""
    return F.regexp_replace(line, "\r\\z", "")


def strip_trailing(text: Column, sep: str) -> Column:
    """Remove every trailing separator, so trailing empty fields vanish."""
    return F.regexp_replace(text, _escape(sep) + "+\\z", "")


def split_fields(text: Column, sep: str) -> Column:
    """Split at ``sep`` ignoring trailing empty fields.

    A text made only of separators gives ``[""]``; use :func:`field_count`
    for the exact number of fields.
    """
    return F.split(strip_trailing(text, sep), _escape(sep), -1)


def field_count(text: Column, sep: str) -> Column:
    """Number of fields after ignoring trailing empty ones: an empty text has
    one field, a text made only of separators has none."""
    stripped = strip_trailing(text, sep)
    return (
        F.when(text == F.lit(""), F.lit(1))
        .when(stripped == F.lit(""), F.lit(0))
        .otherwise(F.size(F.split(stripped, _escape(sep), -1)))
    )


def has_pieces(text: Column, sep: str) -> Column:
    """False when ``text`` is empty or made only of separators."""
    return strip_trailing(text, sep) != F.lit("")


def is_id_token(token: Column) -> Column:
    """True when ``token`` is a valid decimal id (spaces trimmed)."""
    return F.coalesce(F.trim(token).rlike(ID_PATTERN), F.lit(False))


def id_value(token: Column) -> Column:
    """The id of a valid token as bigint, else null."""
    return F.when(is_id_token(token), F.trim(token).try_cast("bigint"))


def valid_id_pieces(pieces: Column) -> Column:
    """Ids of the valid pieces of an array of tokens, in order."""
    return F.transform(F.filter(pieces, is_id_token), lambda p: F.trim(p).try_cast("bigint"))


def invalid_pieces(pieces: Column) -> Column:
    """The invalid pieces of an array of tokens, verbatim and in order."""
    return F.filter(pieces, lambda p: ~is_id_token(p))


def file_date(src_file: Column) -> Column:
    """Date named by the first YYYY-MM-DD in a file path, or null."""
    text = F.regexp_extract(src_file, FILE_DATE_PATTERN, 1)
    return F.when(text != F.lit(""), F.try_to_date(text, "yyyy-MM-dd"))


def state_key(state: Column) -> Column:
    """Grouping key of a free-text state: spaces trimmed, Unicode lower case."""
    return F.lower(F.trim(state))


def dob_parts(dob: Column) -> tuple[Column, Column, Column, Column]:
    """(matched, month, day, year) of a month/day/year birth date."""
    matched = F.coalesce(dob.rlike(DOB_PATTERN), F.lit(False))
    month = F.regexp_extract(dob, DOB_PATTERN, 1)
    day = F.regexp_extract(dob, DOB_PATTERN, 2)
    year = F.regexp_extract(dob, DOB_PATTERN, 3)
    return matched, _int_if(matched, month), _int_if(matched, day), _int_if(matched, year)


def _int_if(matched: Column, text: Column) -> Column:
    return F.when(matched, text.cast("int"))


def lenient_birth_date(dob: Column) -> Column:
    """Lenient month/day/year date: January 1 of the year, plus m-1 months,
    plus d-1 days.  So 2/30/1990 is 1990-03-02, month 13 rolls into the next
    year and month or day 0 steps back.  Year 0 or no match gives null."""
    matched, m, d, y = dob_parts(dob)
    jan1 = F.make_date(F.when(y > 0, y), F.lit(1), F.lit(1))
    born = F.date_add(F.add_months(jan1, m - 1), d - 1)
    return F.when(matched & (y > 0), born)


def age_in_years(born: Column, as_of: str) -> Column:
    """Whole 365-day years from ``born`` to ``as_of``, truncated toward zero;
    a null birth date gives 0."""
    days = F.datediff(F.lit(as_of).cast("date"), born).cast("bigint")
    return F.coalesce(truncated_div(days, 365), F.lit(0).cast("bigint"))


def truncated_div(value: Column, divisor: int) -> Column:
    """Integral division that truncates toward zero, as Java and SQL ``div`` do."""
    whole = F.floor(F.abs(value) / F.lit(divisor)).cast("bigint")
    return F.when(value < 0, -whole).otherwise(whole)


def _escape(sep: str) -> str:
    return {"\t": "\t", ",": ",", "|": "\\|"}.get(sep, sep)
