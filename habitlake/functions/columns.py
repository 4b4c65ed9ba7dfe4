"""Column expressions used across the jobs.

Every function takes and returns a ``Column`` built from Spark's own functions,
so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "ND"  # marker the exports use for a missing value

# Age bands of the personal results: inclusive bounds and their labels, in match order.
AGE_BANDS = [(0, 18, "0 - 18"), (19, 30, "19 - 30"), (31, 40, "31 - 40"),
             (41, 60, "41 - 60"), (61, 80, "61 - 80"), (81, 100, "81 - 100")]
AGE_BAND_DEFAULT = "Very old people"


def col(c: str | Column) -> Column:
    """A column by name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c: str | Column) -> Column:
    """First 10 characters of a date text, unvalidated; NULL stays NULL."""
    return F.substring(col(c), 1, 10)


def normalize_quotes(c: str | Column) -> Column:
    """Replace every apostrophe with a double quote, turning Python list text into JSON."""
    return F.translate(col(c), "'", '"')


def split_list(c: str | Column) -> Column:
    """Plain token split of list text.

    Strips every '[' and ']' from both ends, splits at each comma and removes
    leading spaces from each piece. Quotes stay part of the token; NULL gives NULL.
    """
    inner = F.regexp_replace(col(c), r"^[\[\]]+|[\[\]]+\z", "")
    return F.transform(F.split(inner, ",", -1), lambda t: F.regexp_replace(t, "^ +", ""))


# What precedes a bare number in JSON (no quote, digit or sign, or whole strings), then the number.
BARE_NUMBER = r"""\G((?:[^"'0-9\-]|"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')*+)(-?[0-9][0-9.eE+\-]*+)"""

# What precedes a string that itself begins with U+0001, written out or escaped, then its quote and its rest.
MARKED_STRING = (r"""\G((?:[^"']|"(?!\x01|\\u0001)(?:[^"\\]|\\.)*+"|'(?!\x01|\\u0001)(?:[^'\\]|\\.)*+')*+)"""
                 r"""(?:(")((?:[^"\\]|\\.)*+")|(')((?:[^'\\]|\\.)*+'))""")


def parse_json_list(c: str | Column) -> Column:
    """Parse text as a JSON array of strings; text that is not exactly one array gives NULL.

    Numbers keep their text, as in ``1.50``, and arrays and objects become their JSON text.
    The parser would round numbers, so they pass it as strings that begin with U+0001;
    strings that begin so themselves get another one.
    """
    marked = F.regexp_replace(F.regexp_replace(col(c), MARKED_STRING, r"$1$2$4\\u0001$3$5"), BARE_NUMBER, r'$1"\\u0001$2"')
    lists = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), "array<array<string>>")
    plain = lambda t: F.when(t.startswith("\x01"), F.substring(t, 2, 2**31 - 1)).otherwise(
        F.regexp_replace(F.regexp_replace(t, r'"\\u0001(?!\\u0001)([^"]*)"', "$1"), r'"\\u0001\\u0001', r'"\\u0001'))
    return F.when(F.size(lists) == 1, F.transform(F.get(lists, 0), plain))


def encode_json(*cols: str | Column) -> Column:
    """Serialise the columns as one flat JSON object, keeping NULL fields."""
    return F.to_json(F.struct(*[col(c) for c in cols]), {"ignoreNullFields": "false"})


def row_total(cols: list[str]) -> Column:
    """Sum of the given count columns of a row, starting from a BIGINT zero."""
    return reduce(lambda acc, c: acc + F.coalesce(F.col(f"`{c}`"), F.lit(0)), cols, F.lit(0).cast("bigint"))


def last_element(c: str | Column) -> Column:
    """Last element of an array, or NULL for a NULL or empty array."""
    return F.try_element_at(col(c), F.lit(-1))


def object_key(c: str | Column, suffix: str = ".jpg") -> Column:
    """An object name for a file id: the id followed by ``suffix``."""
    return F.concat(col(c), F.lit(suffix))


def age_band(c: str | Column, bands=AGE_BANDS, default: str = AGE_BAND_DEFAULT) -> Column:
    """Label of the first band whose inclusive bounds hold the value, else ``default``."""
    expr = None
    for lo, hi, label in bands:
        cond = col(c).between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def strip_spaces(c: str | Column) -> Column:
    """Remove surrounding spaces (U+0020) from an id."""
    return F.btrim(col(c), F.lit(" "))


def mate_key(c: str | Column) -> Column:
    """A mate id as stored in exports: spaces removed and one trailing '.0' dropped."""
    return F.regexp_replace(strip_spaces(c), r"\.0\z", "")


def valid_day(c: str | Column) -> Column:
    """The first 10 characters of a text as a DATE when they form a valid YYYY-MM-DD, else NULL."""
    head = date_prefix(c)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def valid_time(c: str | Column) -> Column:
    """A text that is a real time written YYYY-MM-DD HH:MM:SS, else NULL."""
    written = col(c).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(written & col(c).try_cast("timestamp_ntz").isNotNull(), col(c))


def utc_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of a text that ``valid_time`` accepts, read as UTC whatever the session time zone."""
    part = lambda start: F.substring(col(c), start, 2).cast("long")
    return F.unix_date(F.to_date(date_prefix(c))) * F.lit(86_400) + part(12) * 3600 + part(15) * 60 + part(18)


def has_photo(c: str | Column) -> Column:
    """True when a photo array is non-NULL and non-empty."""
    return F.coalesce(F.size(col(c)) > 0, F.lit(False))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_millis(ms: str | Column) -> Column:
    """Epoch milliseconds truncated to the start of their UTC hour, as a timestamp."""
    return F.timestamp_seconds(F.floor(col(ms) / F.lit(3_600_000)) * F.lit(3600))


def utc_hour(ts: str | Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(col(ts)) / F.lit(3_600_000_000)) * F.lit(3600))
