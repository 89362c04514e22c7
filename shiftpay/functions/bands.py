"""Band split and daily allocation as column expressions.

Times are minutes after midnight of the work date: ``s`` is the start and
``e`` the end, with ``s < e <= s + 1440``.  The day band is 06:00-18:00 and
evening time is kept in two buckets, *before* and *after* the day band.

The band rule has nine cases (three start bands times three end bands).
They reduce to interval overlaps, except that a *late* shift -- one that
starts at or after 18:00 and ends after 06:00 the next day -- moves its
night hours to the *before* bucket and, unless corrected, counts the time
after the second 18:00 both as day time and as after time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftpay.policy import PayPolicy

QUARTER = 15
H6, H18, H30, H42, H48 = 360, 1080, 1800, 2520, 2880


def quarters(start: Column | int, end: Column | int) -> Column:
    """Whole quarter hours from ``start`` to ``end`` minutes, truncated toward zero."""
    return ((_c(end) - _c(start)) / F.lit(QUARTER)).cast("bigint")


def _c(value: Column | int) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def overlap(s: Column, e: Column, lo: int, hi: int) -> Column:
    """Whole quarter hours of ``[s, e]`` inside ``[lo, hi]``, never negative."""
    return F.greatest(F.lit(0).cast("bigint"), quarters(F.greatest(s, F.lit(lo)), F.least(e, F.lit(hi))))


def is_late(s: Column, e: Column) -> Column:
    """A shift starting at or after 18:00 that ends after 06:00 the next day."""
    return (s >= H18) & (e > H30)


def day_qh(s: Column, e: Column, corrected: bool | Column = False) -> Column:
    """Day-band quarter hours; a late shift counts everything after 06:00 next day unless corrected."""
    late_day = overlap(s, e, H30, H42)
    if isinstance(corrected, Column):
        late_day = F.when(corrected, late_day).otherwise(quarters(F.lit(H30), e))
    elif not corrected:
        late_day = quarters(F.lit(H30), e)
    return overlap(s, e, H6, H18) + F.when(is_late(s, e), late_day).otherwise(overlap(s, e, H30, H42))


def before_qh(s: Column, e: Column) -> Column:
    """Evening quarter hours counted before the day band; a late shift's night lands here."""
    return overlap(s, e, 0, H6) + F.when(is_late(s, e), overlap(s, e, H18, H30)).otherwise(F.lit(0).cast("bigint"))


def after_qh(s: Column, e: Column) -> Column:
    """Evening quarter hours counted after the day band."""
    return F.when(is_late(s, e), overlap(s, e, H42, H48)).otherwise(overlap(s, e, H18, H30))


def band_case(s: Column, e: Column) -> Column:
    """Which of the nine start/end band combinations a shift falls in (1-9)."""
    start_band = F.when(s < H6, 0).when(s < H18, 1).otherwise(2)
    lo = F.when(s < H6, H6).when(s < H18, H18).otherwise(H30)
    end_band = F.when(e <= lo, 1).when(e <= lo + 720, 2).otherwise(3)
    return (start_band * 3 + end_band).cast("int")


def regular_qh(day: Column, before: Column, base_qh: int | Column = 32,
               corrected: bool | Column = False) -> Column:
    """Base quarter hours paid at the regular rate: the base fills before, day, after.

    Negative when before-time exceeds the base, unless corrected.
    """
    value = F.least(day, _c(base_qh) - before)
    floored = F.greatest(value, F.lit(0).cast("bigint"))
    if isinstance(corrected, Column):
        return F.when(corrected, floored).otherwise(value)
    return floored if corrected else value


def evening_qh(total: Column, regular: Column, base_qh: int | Column = 32) -> Column:
    """Base quarter hours paid at the evening rate."""
    return F.least(total, _c(base_qh)) - regular


def tier_qh(total: Column, lower: int | Column, width: int | Column | None) -> Column:
    """Quarter hours of ``total`` above ``lower``, capped at ``width`` (None: no cap)."""
    excess = F.greatest(total - _c(lower), F.lit(0).cast("bigint"))
    return excess if width is None else F.least(excess, _c(width))


def allocation(total: Column, day: Column, before: Column, policy: PayPolicy) -> dict[str, Column]:
    """Split a person-day's total into regular, evening and the three overtime tiers."""
    base = policy.base_qh
    reg = regular_qh(day, before, base, policy.corrected)
    return {
        "regular_qh": reg,
        "evening_qh": evening_qh(total, reg, base),
        "ot25_qh": tier_qh(total, base, policy.tier1_qh),
        "ot50_qh": tier_qh(total, base + policy.tier1_qh, policy.tier2_qh),
        "ot100_qh": tier_qh(total, base + policy.tier1_qh + policy.tier2_qh, None),
    }
