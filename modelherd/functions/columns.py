"""Column expressions: finiteness, keyed uniforms, UTC calendar arithmetic, weights by name.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time helpers work on epoch microseconds and so give UTC results
whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Divisor that turns the first 8 hex digits of an MD5 digest into a number in [0, 1).
TWO_TO_32 = 4294967296.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is not null, not NaN and not infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else null (NaN and infinities count as missing)."""
    c = col_of(c)
    return F.when(is_finite(c), c)


def all_finite(cols: Iterable[str | Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def any_null(cols: Iterable[str | Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | col_of(c).isNull()
    return cond


def keyed_uniform(key: str | Column, seed: int = 42) -> Column:
    """A uniform number in [0, 1) that depends only on the key and the seed.

    It is the first 8 hex digits of md5('<seed>:<key>') read as an unsigned integer
    over 2^32, so a row keeps its value however the table is partitioned and when
    rows are added.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)


def utc_floor(ts: str | Column, unit_micros: int) -> Column:
    """Start of the UTC interval of ``unit_micros`` that holds ``ts``."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(unit_micros)).cast("bigint") * F.lit(unit_micros))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: str | Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(col_of(day)).cast("bigint") * F.lit(MICROS_PER_DAY))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` as a fraction."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(float(MICROS_PER_HOUR))


def parse_utc_iso(text: str | Column) -> Column:
    """An ISO-8601 date-time text read in UTC, with or without a trailing 'Z'; null when unreadable."""
    body = F.regexp_replace(F.trim(col_of(text)), "[Zz]$", "")
    has_time = body.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    return F.when(has_time, F.concat(body, F.lit("Z")).try_cast("timestamp"))


def utc_iso_text(ts: str | Column) -> Column:
    """A timestamp written as yyyy-MM-ddTHH:mm:ss.ffffff in UTC, always six fraction digits."""
    micros = F.unix_micros(col_of(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
    rest = micros - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (rest / F.lit(MICROS_PER_HOUR)).cast("int"),
        ((rest % F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int"),
        ((rest % F.lit(MICROS_PER_MINUTE)) / F.lit(1_000_000)).cast("int"),
        (rest % F.lit(1_000_000)).cast("int"),
    )


def normalise_label(c: str | Column) -> Column:
    """Lower-case text with surrounding spaces and tabs removed; empty text becomes null."""
    trimmed = F.lower(F.regexp_replace(col_of(c), r"^[ \t]+|[ \t]+$", ""))
    return F.when(trimmed != "", trimmed)


def weight_of(features: str | Column, weights: str | Column, name: str) -> Column:
    """The weight stored at the position where ``features`` holds ``name``; null if absent."""
    pos = F.array_position(col_of(features), F.lit(name))
    return F.when(pos > 0, F.try_element_at(col_of(weights), pos.cast("int")))


def linear_prediction(intercept: str | Column, weights: Mapping[str, str | Column],
                      values: Mapping[str, str | Column]) -> Column:
    """intercept + sum of weight * value; a feature without a weight adds nothing."""
    total = col_of(intercept)
    for name, w in weights.items():
        w = col_of(w)
        total = total + F.when(w.isNull(), F.lit(0.0)).otherwise(w * col_of(values[name]))
    return total
