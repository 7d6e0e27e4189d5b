"""Column expressions shared by the reports and jobs.

All rounding is half away from zero: Spark's ``round`` on decimals rounds that way, so every value that is
rounded is first made an exact decimal.  Means are computed as an exact decimal sum divided by a count
rather than with ``avg``, whose intermediate scale would round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "dec", "exact_mean", "exact_ratio_pct", "saving_pct", "date_key_of", "hour_bucket", "ntz_micros",
    "recency_key", "recency_time", "recency_id", "battery_status", "haversine_m", "epoch_day", "iso_week_start",
    "E19",
]

# Multiplier that packs a time in microseconds and a reading id into one decimal ordering key.
E19 = Decimal(10) ** 19


def dec(value, precision: int | None = None, scale: int | None = None) -> Column:
    """A decimal literal of the narrowest type that holds it.

    Python floats would turn the whole expression into a double, and an over-wide literal would make Spark
    widen the other operand past 38 digits and drop its scale.
    """
    d = Decimal(str(value))
    sign, digits, exponent = d.as_tuple()
    if scale is None:
        scale = max(0, -exponent)
    if precision is None:
        int_digits = max(len(digits) + exponent, 1) if exponent < 0 else len(digits) + exponent
        precision = max(int_digits + scale, 1)
    return F.lit(d).cast(f"decimal({precision},{scale})")


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places; NULL when ``count`` is 0."""
    return F.round(total / F.nullif(count, F.lit(0)).cast("decimal(20,0)"), scale)


def exact_ratio_pct(part: Column, whole: Column, scale: int) -> Column:
    """``100 * part / whole`` rounded to ``scale`` places; NULL when ``whole`` is 0."""
    return F.round(part.cast("decimal(20,0)") * dec(100) / F.nullif(whole, F.lit(0)).cast("decimal(20,0)"), scale)


def saving_pct(kernel: Column, total: Column) -> Column:
    """Share of rows that are not kernel rows, ``100 * (1 - kernel / total)``, to 2 places."""
    return F.round(
        (total - kernel).cast("decimal(20,0)") * dec(100) / F.nullif(total, F.lit(0)).cast("decimal(20,0)"), 2
    ).cast("decimal(5,2)")


def date_key_of(ts: Column) -> Column:
    """Day of a timestamp as the integer YYYYMMDD."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def hour_bucket(ts: Column) -> Column:
    """A zone-free timestamp floored to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def epoch_day(d: Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, independent of the session zone."""
    return (
        epoch_day(ts.cast("date")).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )


def recency_key(ts: Column, reading_id: Column) -> Column:
    """A decimal ordering key: later time first, then the higher reading id.

    ``max`` and ``max_by`` over this key stay hash aggregates, unlike an ordering on a struct, which would
    force a sort of the whole fact table.
    """
    return ntz_micros(ts).cast("decimal(38,0)") * F.lit(E19).cast("decimal(38,0)") + reading_id.cast("decimal(38,0)")


def recency_time(key: Column) -> Column:
    """The reading time packed into a :func:`recency_key`."""
    micros = F.floor(key / F.lit(E19).cast("decimal(38,0)")).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def recency_id(key: Column) -> Column:
    """The reading id packed into a :func:`recency_key`."""
    return F.pmod(key, F.lit(E19).cast("decimal(38,0)")).cast("long")


def battery_status(level: Column, critical=20, warning=40) -> Column:
    """Three-level status on the unrounded level: below ``critical`` CRITICAL, below ``warning`` WARNING."""
    return (F.when(level < dec(critical), F.lit("CRITICAL"))
            .when(level < dec(warning), F.lit("WARNING"))
            .when(level.isNotNull(), F.lit("OK")))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = 6_371_000.0) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def iso_week_start(d: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
