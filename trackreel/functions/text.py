"""Column expressions for cleaning catalogue text, numbers and dates.

Every function takes and returns a ``Column`` so it runs inside the JVM
(and, where possible, inside whole-stage code generation).  None of them
needs Python on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` treats as white space: ASCII
# controls TAB-CR, the four information separators, space, NEL, no-break
# space, the Unicode space separators and the line/paragraph separators.
WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = f"[{WHITESPACE}]"

# A cased character has an upper, lower or title case form.  Title-casing
# capitalises the first character of every maximal run of cased characters.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASE_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"

# A plain decimal numeral: optional sign, digits and an optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?\z"

# Only ASCII letters, digits and spaces survive in a matching key.
_KEY_CHARS = string.ascii_letters + string.digits + " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def title_case(c: Column | str) -> Column:
    """Capitalise the first character of every run of cased letters.

    ``a$ap rocky`` becomes ``A$Ap Rocky`` and ``don't`` becomes ``Don'T``;
    plain ``initcap`` only starts words after spaces.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASE_RUNS), 0)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(runs, F.initcap), ""))


def clean_text(c: Column | str) -> Column:
    """Strip and title-case: the normal form of names, titles and genres.

    White space has no case, so the order doesn't matter; ``title_case`` reads its input twice.
    """
    return strip_text(title_case(c))


def match_key(c: Column | str) -> Column:
    """Blocking key: keep ASCII letters, digits and spaces, trim, lower-case.

    Accented and non-Latin letters vanish, inner double spaces stay, and the
    key may be empty.

    Taking the characters of keys out leaves those to remove, without the
    cost of a regular expression on every name.
    """
    others = F.call_function("translate", _col(c), F.lit(_KEY_CHARS), F.lit(""))
    return F.lower(F.trim(F.call_function("translate", _col(c), others, F.lit(""))))


def parse_number(c: Column | str) -> Column:
    """Parse a plain decimal numeral as a double; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Parse a plain numeral and truncate it to an int (``1990.0`` -> 1990)."""
    return parse_number(c).try_cast("int")


def parse_long(c: Column | str) -> Column:
    """Parse a plain numeral and truncate it to a long (``120.0`` -> 120)."""
    return parse_number(c).try_cast("long")


def to_flag(c: Column | str) -> Column:
    """Number truncated toward zero; non-zero is true, zero false, junk null."""
    return parse_long(c) != F.lit(0)


def release_precision(c: Column | str) -> Column:
    """``year``, ``month`` or ``day`` for ``yyyy``, ``yyyy-MM`` or a valid
    ``yyyy-MM-dd``; null for anything else, including year 0."""
    c = _col(c)
    # Most dates are whole ones, so these are tried first. The cast is only asked about text of
    # that form, where it is exact and costs far less than a date pattern.
    return F.when(F.substring(c, 1, 4) != "0000", (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.when(c.try_cast("date").isNotNull(), "day"))
        .when(c.rlike(r"^[0-9]{4}\z"), "year")
        .when(c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), "month")
    ))


def release_day(c: Column | str) -> Column:
    """The release date as a ``date``; coarser values fill in 1 January or
    the first of the month, junk is null."""
    c = _col(c)
    padded = F.concat(c, F.substring(F.lit("0000-01-01"), F.length(c) + 1, F.lit(10)))
    return F.when(release_precision(c).isNotNull(), padded.try_cast("date"))


def release_year(c: Column | str) -> Column:
    """Year of a ``yyyy``, ``yyyy-MM`` or valid ``yyyy-MM-dd`` value."""
    c = _col(c)
    return F.when(release_precision(c).isNotNull(), F.left(c, F.lit(4)).try_cast("int"))


def split_tokens(c: Column | str) -> Column:
    """Split a comma-separated list, keeping empty tokens."""
    return F.split(_col(c), ",", -1)


def confidence_band(score: Column | str) -> Column:
    """``high`` from 70, ``medium`` from 60, else ``low``."""
    s = _col(score)
    return F.when(s >= 70, "high").when(s >= 60, "medium").otherwise("low")


def popularity_bucket(popularity: Column | str) -> Column:
    """``Very High`` from 90, ``High`` from 80, ``Medium`` from 70, else ``Low``
    (a null popularity falls in ``Low``)."""
    p = _col(popularity)
    return (
        F.when(p >= 90, "Very High")
        .when(p >= 80, "High")
        .when(p >= 70, "Medium")
        .otherwise("Low")
    )


def exact_mean(c: Column | str) -> Column:
    """Mean computed in decimal arithmetic, so thresholds compare exactly."""
    return F.avg(_col(c).cast("decimal(18,10)"))


def rounded_mean(c: Column | str) -> Column:
    """Exact mean rounded to two decimals, halves away from zero."""
    return F.round(exact_mean(c), 2).cast("double")
