"""Column expressions for text rules.

All of them are built from Spark's own functions so they run inside
whole-stage code generation; only :func:`folded_name` needs Unicode
decomposition, which Spark lacks, and uses a vectorized pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An id typed by a user: optional sign and ASCII digits (range is checked by the cast).
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A request date: 'YYYY-MM-DD', optionally a space or 'T' and 'HH:MM:SS' with
# up to seven fraction digits.
_REQUEST_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,7}))?)?\z"

# A decimal number: sign, whole part and fraction, with at least one digit.
_DECIMAL = r"^([+-]?)(?=[.,]?[0-9])([0-9]*)(?:[.,]([0-9]*))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str, exact: bool = False) -> Column:
    """The name equality the loads use: Unicode lower case, trailing spaces removed.

    Accents, leading and inner spaces and the Unicode form still count.  With
    ``exact`` names must be equal character for character.
    """
    return _col(c) if exact else F.rtrim(F.lower(_col(c)))


def trimmed_length(c: Column | str) -> Column:
    """Length in code points after removing trailing spaces."""
    return F.char_length(F.rtrim(_col(c)))


def is_integer_text(c: Column | str) -> Column:
    """True when the text, trimmed of spaces, is an optional sign and ASCII digits."""
    return F.trim(_col(c)).rlike(_INTEGER_TEXT)


def strict_bigint(c: Column | str) -> Column:
    """Convert typed id text to bigint; NULL unless it is a signed ASCII integer in range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(T.LongType()))


def parse_request_date(c: Column | str) -> Column:
    """Date of a request's date text, dropping any time of day; NULL when unreadable.

    The date must be a real calendar date and the time, when present, a real
    time of day (hours 0-23, minutes and seconds 0-59).
    """
    t = _col(c)
    day = F.regexp_extract(t, _REQUEST_DATE, 1)
    hh = F.regexp_extract(t, _REQUEST_DATE, 2)
    mm = F.regexp_extract(t, _REQUEST_DATE, 3)
    ss = F.regexp_extract(t, _REQUEST_DATE, 4)
    time_ok = (hh == "") | (
        (hh.cast("int") <= 23) & (mm.cast("int") <= 59) & (ss.cast("int") <= 59)
    )
    return F.when(t.rlike(_REQUEST_DATE) & time_ok, day.try_cast(T.DateType()))


def canonical_decimal(c: Column | str) -> Column:
    """One spelling for each decimal number written as text; NULL when it is not readable as one.

    Readable is an optional sign and ASCII digits with at most one '.' or ',', between
    spaces.  The text is never converted to a number, so no digit is lost, however long it is.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, _DECIMAL, 2)
    fraction = F.regexp_replace(F.regexp_extract(t, _DECIMAL, 3), r"0+\z", "")
    whole = F.regexp_replace(whole, "^0+", "")
    digits = F.concat(F.when(whole == "", "0").otherwise(whole), F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction)))
    negative = t.startswith("-") & (digits != "0")
    return F.when(t.rlike(_DECIMAL), F.concat(F.when(negative, "-").otherwise(""), digits))


def request_time_of_day(c: Column | str) -> Column:
    """True when readable request date text carries a time other than exact midnight."""
    t = _col(c)
    hh = F.regexp_extract(t, _REQUEST_DATE, 2)
    mm = F.regexp_extract(t, _REQUEST_DATE, 3)
    ss = F.regexp_extract(t, _REQUEST_DATE, 4)
    frac = F.regexp_extract(t, _REQUEST_DATE, 5)
    midnight = (hh == "00") & (mm == "00") & (ss == "00") & (F.regexp_replace(frac, "0", "") == "")
    return (hh != "") & ~midnight


def folded_name(c: Column | str) -> Column:
    """Loose form of a person's name for clustering spellings.

    Canonical decomposition, combining marks removed, lower case, runs of
    spaces collapsed to one and leading and trailing spaces removed.
    """

    # Defined here so Spark ships the function itself to the Python workers.
    @F.pandas_udf(T.StringType())
    def strip_marks(names: pd.Series) -> pd.Series:
        def fold(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

        return names.map(fold)

    return F.trim(F.regexp_replace(strip_marks(_col(c)), " +", " "))
