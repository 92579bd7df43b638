"""Speed-limit tag parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# km per statute mile, as the road feature job uses it.
MPH_TO_KMH = "1.609"


def maxspeed_kmh(c: Column) -> Column:
    """First run of ASCII digits as km/h; text containing 'mph' (any case) is converted.

    The product is computed in decimal and rounded half up to one decimal, so
    50 mph is exactly 80.5.  No digits, or null, gives null.
    """
    found = F.regexp_substr(c, F.lit("[0-9]+"))
    digits, long_digits = found.try_cast("decimal(20,0)"), found.try_cast("double")
    mph = F.lower(c).contains("mph")
    converted = F.round(digits * F.lit(MPH_TO_KMH).cast("decimal(4,3)"), 1).cast("double")
    # More than 20 digits exceed the decimal type.
    converted = F.coalesce(converted, long_digits * float(MPH_TO_KMH))
    return F.when(mph, converted).otherwise(long_digits)


def maxspeed_token(c: Column) -> Column:
    """First token made only of ASCII digits, as an int; no unit conversion.

    Any Unicode white space separates tokens, no-break spaces too.
    """
    tokens = F.split(c, r"(?U)\s+")
    digit_tokens = F.filter(tokens, lambda t: t.rlike("^[0-9]+$"))
    return F.get(digit_tokens, 0).try_cast("int")
