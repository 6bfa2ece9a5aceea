"""Typed readings of the feed's text fields.

Values that do not parse become NULL instead of raising, whatever the session's ANSI
setting, so one junk field never fails a job over billions of lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.rules import Preset
from eventpulse.schemas import NORM_TYPE

# A plain decimal number: optional sign, digits with an optional fraction, or a bare
# fraction. Exponents, NaN, infinities, thousands separators and commas are rejected, and so
# is a trailing line break (``\z``, since ``$`` also matches before one).
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text trimmed of spaces and read as a finite decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(T.DoubleType()))


def parse_int(c: Column | str) -> Column:
    """Text read as a 32-bit integer, NULL when it is not one."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.IntegerType()))


def parse_long(c: Column | str) -> Column:
    """Text read as a 64-bit integer, NULL when it is not one."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.LongType()))


def region_hyphenated(c: Column | str) -> Column:
    """``USCA`` -> ``US-CA``; ``US`` -> ``US-``. NULL stays NULL."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 2), F.lit("-"), F.substr(c, F.lit(3)))


def state_of_region(c: Column | str) -> Column:
    """The region part of an ADM1 code: ``USCA`` -> ``CA``; ``US`` -> empty."""
    return F.substr(_col(c), F.lit(3))


def normalised_score(score: Column, preset: Preset) -> Column:
    """``(score + offset) / span`` rounded half-up to 12 decimals, not clamped.

    Rounding each event's value to a fixed decimal before summing makes sums exact and
    independent of the order in which partitions are combined. A value of 10^26 or more has
    no exact decimal of 12 places: it is NULL, so its event counts but adds nothing.
    """
    return ((score + F.lit(preset.offset)) / F.lit(preset.span)).try_cast(NORM_TYPE)


def impact_score(norm_scale: Column | str, events_count: Column | str) -> Column:
    """Mean normalised score as a percentage; NULL when the count is zero."""
    return F.try_divide(_col(norm_scale).cast("double") * 100, _col(events_count))


def exact_ratio(norm_scale: Column | str, events_count: Column | str) -> Column:
    """norm_scale / events_count by long division: a struct that sorts as the exact ratio.

    It holds the whole part of the ratio, 12 decimals, and two more blocks of 18, which tell
    any two ratios with counts below 10^18 apart. NULL without a count.
    """
    n = _col(norm_scale).cast(NORM_TYPE)
    c = F.nullif(_col(events_count), F.lit(0)).cast(T.DecimalType(19, 0))
    below_whole = F.floor(n).cast(T.DecimalType(27, 0))
    rest = F.pmod(below_whole, c).cast(T.DecimalType(19, 0))
    parts = [((below_whole - rest) / c).cast(T.DecimalType(27, 0)).alias("whole")]
    fraction = F.pmod(n, F.lit(1).cast(T.DecimalType(1, 0)))  # keeps all 12 decimals, as a difference would not
    next_digits = (fraction * F.lit(10**12).cast(T.DecimalType(13, 0))).cast(T.DecimalType(12, 0))
    for name, digits in (("first", 12), ("next", 18), ("last", 18)):
        shifted = rest * F.lit(10**digits).cast(T.DecimalType(19, 0)) + next_digits
        parts.append(F.call_function("div", shifted, c).alias(name))
        rest, next_digits = (shifted % c).cast(T.DecimalType(19, 0)), F.lit(0).cast(T.DecimalType(12, 0))
    return F.when(n.isNotNull() & c.isNotNull(), F.struct(*parts))


def ratio_at_least(sum_a: Column, cnt_a: Column, sum_b: Column, cnt_b: Column) -> Column:
    """Whether sum_a / cnt_a >= sum_b / cnt_b, decided exactly at any count."""
    return exact_ratio(sum_a, cnt_a) >= exact_ratio(sum_b, cnt_b)
