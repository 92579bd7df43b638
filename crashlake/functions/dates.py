"""Date parsing for crash timestamps, zone-free and without per-row Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlake.functions.labels import strip_unicode_space

# M/d/yyyy h:mm:ss AM|PM, zero padding optional on month, day and hour.
_US_FORM = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:[0-5]\d [AP]M$"
# yyyy-MM-dd HH:mm:ss
_ISO_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"


def parse_crash_timestamp(c: Column) -> Column:
    """Parse crash date text into a TIMESTAMP_NTZ; anything else, or an impossible date, is null.

    The trimmed text is checked against the two accepted forms, split into its
    parts once, and the parts go through ``try_make_timestamp_ntz``, which
    rejects dates that do not exist (02/30) and never depends on the session
    time zone.
    """
    # As an element of an array, the text is trimmed and split once for all its parts.
    text = strip_unicode_space(c)
    return F.get(F.transform(F.array(F.struct(text.alias("text"), F.split(text, "[/ :-]").alias("parts"))), _timestamp), F.lit(0))


def _timestamp(held: Column) -> Column:
    text = held["text"]

    def part(i: int) -> Column:
        return F.get(held["parts"], F.lit(i)).try_cast("int")

    hour12 = part(3)
    pm = F.get(held["parts"], F.lit(6)) == "PM"
    us_ts = F.when(
        text.rlike(_US_FORM) & hour12.between(1, 12),
        F.try_make_timestamp_ntz(
            part(2), part(0), part(1), F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0), part(4), part(5)
        ),
    )
    iso_ts = F.when(
        text.rlike(_ISO_FORM),
        F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), part(5)),
    )
    return F.coalesce(us_ts, iso_ts)


def hour_timestamp(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The calendar hour as a TIMESTAMP_NTZ; null for a missing part, an hour outside 0-23 or a bad date."""
    return F.when(
        hour.between(0, 23),
        F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)),
    )
