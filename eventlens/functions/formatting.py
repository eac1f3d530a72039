"""Column expressions that render values as the text the alert and report
messages carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.windows import floor_div

SECONDS_IN_400_YEARS = 146097 * 86400
YEAR_1, YEAR_10000 = -62135596800, 253402300800  # their first seconds


def plain_double(x: Column) -> Column:
    """Render a double in plain decimal notation with the fewest digits that
    read back to the same value and at least one digit after the point
    (``40.0``, ``50.5``, ``10000000.0``, ``0.0001``); ``NaN``, ``Infinity`` and
    ``-Infinity`` stay words.

    Spark renders doubles with the shortest digits already, but switches to
    scientific notation outside [1e-3, 1e7); this rewrites that form.
    """
    s = x.cast("string")
    sci = "^(-?)([0-9])\\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_extract(s, sci, 3))
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    # exponent >= 0: the first exp + 1 digits form the integer part.
    int_part = F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0")
    frac_pos = F.regexp_replace(F.substring(digits, exp + 2, 400), "0+$", "")
    positive = F.concat(sign, int_part, F.lit("."), F.when(frac_pos == "", "0").otherwise(frac_pos))
    # exponent < 0: leading zeros, then all digits.
    frac_neg = F.regexp_replace(F.concat(F.repeat(F.lit("0"), -exp - 1), digits), "0+$", "")
    negative = F.concat(sign, F.lit("0."), frac_neg)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(~s.rlike(sci), s)
        .when(exp >= 0, positive)
        .otherwise(negative)
    )


def utc_date_time(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the
    session time zone. Every 64-bit number has a date; years above 9999 have more
    digits and years before 1 count backwards, as in ``yyyy``."""
    usual = seconds.between(YEAR_1, YEAR_10000 - 1)
    # The calendar repeats after 400 years, so a far date differs from a usual one by its
    # year only. A time without a zone is written as it stands, whatever the session's.
    known = F.when(usual, seconds).otherwise(F.pmod(seconds, F.lit(SECONDS_IN_400_YEARS)))
    text = (F.lit("1970-01-01").cast("timestamp_ntz") + known * F.expr("interval 1 second")).cast("string")
    year = F.substring(text, 1, 4).cast("bigint") + floor_div(seconds, SECONDS_IN_400_YEARS) * 400
    digits = F.when(year > 0, year).otherwise(1 - year).cast("string")
    far = F.concat(F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), F.lit("0")), F.substring(text, 5, 15))
    return F.when(usual, text).when(seconds.isNotNull(), far)
