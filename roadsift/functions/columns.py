"""Built-in column expressions for the accident exports.

Everything here is a composition of ``pyspark.sql.functions``, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a well-formed accident key: year (4 digits), force (2 digits), two upper-case
# letters or digits, then an 8-digit serial; 16 characters in all.
ACCIDENT_KEY_PATTERN = r"^[0-9]{4}[0-9]{2}[A-Z0-9]{2}[0-9]{8}$"

_TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(seed: object, *keys: str | Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a seed and key columns.

    The text ``seed:key1:key2:...`` is hashed with MD5; its first 8 hex digits, read as an
    unsigned 32-bit integer and divided by 2^32, give the draw. The value depends only on the
    row's keys, never on partitioning or row order, so identical rows always share a draw and a
    sample or split survives repartitioning and retries. Keys must be non-null.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def severity_label(severity: str | Column = "Accident_Severity") -> Column:
    """Binary study label in one simultaneous mapping: 1 (fatal) -> 0, 2 and 3 -> 1.

    Any other value passes through unchanged and null stays null.
    """
    s = _col(severity)
    return F.when(s == 1, F.lit(0)).when(s.isin(2, 3), F.lit(1)).otherwise(s).cast("int")


def fatal_flag(severity: str | Column = "Accident_Severity") -> Column:
    """1 when the severity code is 1 (fatal), else 0 (null severity counts as not fatal)."""
    return F.when(_col(severity) == 1, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 (ANSI-safe)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def accident_date(date_text: str | Column = "Date") -> Column:
    """Parse the delivered date text, ``dd/mm/yyyy`` or ``yyyy-mm-dd`` after trimming spaces.

    Gives null when neither layout yields a valid calendar date (for example 31/02/2019).
    """
    t = F.trim(_col(date_text))
    return F.coalesce(
        F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy")),
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
    )


_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"


def hour_of_day(time_text: str | Column = "Time") -> Column:
    """Hour (0-23) of a ``H:MM`` / ``HH:MM`` time text; null if absent or invalid."""
    t = _col(time_text)
    ok = t.rlike(_TIME_PATTERN)
    # try_cast: a non-matching text extracts as '' and must not fail under ANSI casts.
    hour = F.regexp_extract(t, _TIME_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(t, _TIME_PATTERN, 2).try_cast("int")
    valid = ok & hour.between(0, 23) & minute.between(0, 59)
    return F.when(valid, hour)


def accident_timestamp(date_col: str | Column, time_text: str | Column = "Time") -> Column:
    """Timestamp without zone from a parsed date and a ``H:MM`` / ``HH:MM`` time text.

    Null when the date is null or the time is null or invalid.
    """
    t = _col(time_text)
    hour = hour_of_day(t)
    minute = F.regexp_extract(t, _TIME_PATTERN, 2).try_cast("int")
    d = _col(date_col)
    return F.when(
        d.isNotNull() & hour.isNotNull(),
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0)),
    )


def normalise_code_text(text: str | Column) -> Column:
    """Authority-style code text with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def is_well_formed_key(key: str | Column = "Accident_Index") -> Column:
    """True when the accident key follows the 16-character layout exactly (no trimming)."""
    k = _col(key)
    return (F.length(k) == 16) & k.rlike(ACCIDENT_KEY_PATTERN)
