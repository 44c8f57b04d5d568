"""Scalar column expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a surrogate key (the token the
# warehouse's key macro writes, so keys stay comparable with it).
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"
# Largest distance from the epoch, in milliseconds, that a timestamp can hold.
MAX_EPOCH_MILLIS = 9223372036854775


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c) -> Column:
    """Delete every double quote and backslash; NULL stays NULL."""
    return F.translate(_col(c), '"\\', "")


def epoch_millis_to_timestamp(c, literal: bool = False) -> Column:
    """Epoch milliseconds to a UTC instant; NULL for values no timestamp can hold.

    ``literal=True`` reproduces a known producer-side bug: the value is first
    divided by 1000 and the quotient still read as milliseconds, which puts
    2025 events in January 1970.
    """
    ms = F.when(_col(c).between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), _col(c))
    if literal:
        return F.timestamp_millis(F.floor(ms / F.lit(1000)).cast("long"))
    return F.timestamp_millis(ms)


def time_parts(ts) -> list[Column]:
    """year, month, day and hour of an instant (UTC session), as ints."""
    ts = _col(ts)
    return [F.year(ts).alias("year"), F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour")]


def double_text(c) -> Column:
    """A double as its shortest round-trip decimal text, never in exponent form.

    ``cast(x as string)`` already gives the shortest digits (``30.0``,
    ``-86.0012``) but switches to exponent form below 1e-3 and from 1e7; those
    magnitudes get their decimal point moved in the text, which keeps every digit.
    """
    x = _col(c)
    plain = x.cast("string")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_extract(plain, r"^-?(\d)\.", 1)
    part = F.regexp_extract(plain, r"\.(\d*?)0?E", 1)
    power = F.regexp_extract(plain, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.concat(whole, part)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    shifted = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    after = F.substring(shifted, power + 2, F.length(shifted))
    large = F.concat(sign, F.substring(shifted, F.lit(1), power + 1), F.lit("."),
                     F.when(after == "", F.lit("0")).otherwise(after))
    return F.when(power.isNull(), plain).when(power < 0, small).otherwise(large)


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', NULL parts as the NULL token."""
    texts = [F.coalesce(p, F.lit(NULL_KEY_TOKEN)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def date_key(ts) -> Column:
    """Ten-character hour key yyyyMMddHH."""
    return F.date_format(_col(ts), "yyyyMMddHH")


def calendar_parts(date_hour, literal_weekend: bool = False) -> dict[str, Column]:
    """Calendar attributes of an hour: day of week 0 (Sunday) to 6, ISO week, weekend flag.

    The weekend is Saturday and Sunday.  ``literal_weekend=True`` instead
    tests the 0-6 day number against 1 and 7, which flags Mondays only, as a
    warehouse with that numbering does for ``dayofweek in (1, 7)``.
    """
    h = _col(date_hour)
    weekend = (F.dayofweek(h) - 1).isin(1, 7) if literal_weekend else F.dayofweek(h).isin(1, 7)
    return {
        "hour": F.hour(h),
        "dayOfWeek": F.dayofweek(h) - 1,
        "dayOfMonth": F.dayofmonth(h),
        "weekOfYear": F.weekofyear(h),
        "month": F.month(h),
        "year": F.year(h),
        "weekendFlag": weekend,
    }
