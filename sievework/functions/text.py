"""Column expressions that clean raw CSV text.

Every function here takes and returns a ``Column`` built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and never
ships a row to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the CSV reader treats as a missing value: the empty string plus the
# default missing-value markers of the pandas CSV parser, in code point order.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 29 code points Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = (
    "[\\t-\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Numeric text that the integer coercion accepts: optional sign, digits with an
# optional decimal point (or a leading point), optional short exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})?$"

# Digits that fit a 64-bit integer whatever they are.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}$"

# H:M or H:M:S with hour 0-23 and minute and second 0-59; extra leading zeros pass.
TIME_PATTERN = r"^0*([01]?[0-9]|2[0-3]):0*([0-5]?[0-9])(?::0*([0-5]?[0-9]))?$"

US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ASCII_DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the raw text is exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def trim_whitespace(c: Column | str) -> Column:
    """Strip the 29 white-space code points from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Null-token mapping followed by trimming, as the all-text reader does."""
    return trim_whitespace(map_null_tokens(c))


def coerce_integer(c: Column | str) -> Column:
    """Numeric text to a 64-bit integer, truncating toward zero; else NULL.

    ``2010.0``, ``2.01e3`` and ``2010.5`` all give 2010. Text outside the
    numeric pattern (``1,000``, ``0x10``, ``inf``) and values that do not fit a
    bigint give NULL. The digits before the decimal point, moved by the exponent,
    are cut out as text, so nothing is ever rounded.
    """
    c = _col(c)
    form = r"^\s*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*$"
    sign, whole, fraction, power = (F.regexp_extract(c, form, k) for k in range(1, 5))
    point = F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0))
    digits = F.concat(whole, fraction)
    zeros = F.greatest(F.lit(0), F.least(F.lit(25), point - F.length(digits)))  # 25 more digits never fit
    cut = F.concat(sign, F.lit("0"), digits.substr(F.lit(1), F.greatest(F.lit(0), point)), F.repeat(F.lit("0"), zeros))
    value = F.when(digits.rlike("^0*$"), F.lit(0)).otherwise(F.coalesce(c.try_cast("bigint"), cut.try_cast("bigint")))
    # Nearly all numbers are a few plain digits, which need none of this.
    return F.when(c.rlike(PLAIN_INTEGER_PATTERN), c.try_cast("bigint")).when(c.rlike(NUMERIC_PATTERN), value.cast("bigint"))


def is_ascii_digits(c: Column | str) -> Column:
    """True for a non-empty run of ASCII digits, false otherwise (NULL gives false)."""
    return F.coalesce(_col(c).rlike(ASCII_DIGITS_PATTERN), F.lit(False))


def normalize_time(c: Column | str) -> Column:
    """Validate ``H:M`` or ``H:M:S`` text and zero-pad it; invalid gives NULL.

    Seconds are kept when given, so ``9:5:3`` becomes ``09:05:03``.
    """
    t = trim_whitespace(_col(c))
    hh = F.lpad(F.regexp_extract(t, TIME_PATTERN, 1), 2, "0")
    mm = F.lpad(F.regexp_extract(t, TIME_PATTERN, 2), 2, "0")
    ss = F.regexp_extract(t, TIME_PATTERN, 3)
    padded = F.concat(
        hh, F.lit(":"), mm, F.when(ss != "", F.concat(F.lit(":"), F.lpad(ss, 2, "0"))).otherwise(F.lit(""))
    )
    return F.when(t.rlike(TIME_PATTERN), padded)


def time_hour(c: Column | str) -> Column:
    """Hour of a normalised time text as an int."""
    return F.substring(_col(c), 1, 2).cast("int")


def parse_crash_date(c: Column | str) -> Column:
    """``MM/DD/YYYY`` (one- or two-digit month and day) or ``YYYY-MM-DD`` to a date.

    Surrounding white space is trimmed first. Impossible dates, other forms,
    null tokens and NULL give NULL.
    """
    t = trim_whitespace(_col(c))
    return (
        F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def spelling_key(c: Column | str) -> Column:
    """Upper-case text with every character that is not a letter or digit removed."""
    return F.regexp_replace(F.upper(_col(c)), r"[^\p{L}\p{Nd}]", "")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")
