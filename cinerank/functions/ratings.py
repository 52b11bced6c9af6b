"""Rating rules.

A rating counts when it is non-null, finite and between 0.5 and 5.0 stars.
Every counted row counts, repeated rows and re-rated pairs included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 0.5
MAX_STARS = 5.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_counted(rating="rating") -> Column:
    """The counting rule for one rating value."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r) & r.between(MIN_STARS, MAX_STARS)


def exact_sum(rating="rating") -> Column:
    """Aggregate: exact decimal sum of ratings (no binary rounding on the way).

    Star values fit decimal(8,6), so the sum is a decimal(18,6): exact, and
    small enough for Spark to keep in a long (up to 10^12 stars per film).
    """
    return F.sum(_col(rating).cast("decimal(8,6)"))


def round_half_up(total: Column, votes: Column, digits: int) -> Column:
    """``total / votes`` rounded half away from zero to ``digits`` decimals.

    ``total`` is an exact decimal sum, so the rounding decision is taken in
    integer arithmetic: floor((2 * total * 10^d + votes) / (2 * votes)).
    """
    scale = 10 ** int(digits)
    numerator = total * F.lit(2 * scale) + votes
    denominator = votes * F.lit(2)
    units = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return units.cast("double") / F.lit(float(scale))


def rating_time(timestamp="timestamp") -> Column:
    """When a rating was given, from its delivered text; null when unreadable.

    The text is trimmed; digits are Unix seconds, or milliseconds when the
    value is 10^11 or more (seconds that large lie past the year 5000);
    'yyyy-mm-dd hh:mm:ss' is read as UTC.
    """
    t = F.trim(_col(timestamp))
    digits = t.rlike(r"^[0-9]{1,18}\z")
    value = t.try_cast("long")
    seconds = F.when(value >= F.lit(10 ** 11), F.floor(value / F.lit(1000))).otherwise(value)
    text = F.try_to_timestamp(F.concat(t, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss z"))
    return (F.when(digits, F.timestamp_seconds(seconds))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text))


def event_time(timestamp="timestamp") -> Column:
    """The instant of a stored rating, kept to the millisecond; null when unreadable.

    The text is trimmed of spaces; 1 to 10 digits are Unix seconds, 11 to 13
    digits Unix milliseconds, and 'yyyy-mm-dd hh:mm:ss' is read as UTC.
    """
    t = F.trim(_col(timestamp))
    text = F.try_to_timestamp(F.concat(t, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss z"))
    return (F.when(t.rlike(r"^[0-9]{1,10}\z"), F.timestamp_seconds(t.try_cast("long")))
            .when(t.rlike(r"^[0-9]{11,13}\z"), F.timestamp_millis(t.try_cast("long")))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text))
