"""Column expressions for bytes, clocks and repeatable hashing.

Clock helpers work from epoch numbers so results never depend on the
session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MAX_MILLIS = 9_000_000_000_000_000  # a timestamp counts microseconds in 64 bits


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8(c) -> Column:
    """Decode bytes as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def day_of_millis(c) -> Column:
    """UTC calendar date of an epoch-millisecond value; null beyond the range of dates."""
    return F.date_from_unix_date(F.floor(_col(c) / MS_PER_DAY).try_cast("int"))


def day_of_timestamp(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def hour_of_millis(c) -> Column:
    """An epoch-millisecond value truncated to its UTC hour, as a timestamp; null beyond the range of
    timestamps."""
    c = _col(c)
    c = F.when(c.between(-MAX_MILLIS, MAX_MILLIS), c)
    return F.timestamp_millis(c - F.pmod(c, F.lit(MS_PER_HOUR)))


def iso_utc(c, millis: bool = True) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss.SSS+00:00`` in UTC, whatever the session zone."""
    ntz = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSS" if millis else "yyyy-MM-dd'T'HH:mm:ss"
    return F.concat(F.date_format(ntz, pattern), F.lit("+00:00"))


def unit_hash(seed, key) -> Column:
    """A repeatable uniform number in [0, 1) per key: the first 8 hex digits
    of md5(seed + ':' + key) read as an unsigned integer over 2^32.

    Unlike ``rand`` it does not depend on partitioning, and SQL engines with
    ``md5`` can reproduce it.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def poisson_thresholds(mean: float) -> tuple[int, list[float]]:
    """A number ``first`` and the cumulative Poisson probabilities P(X <= k) for k = first, first + 1, ...

    Smaller and larger k have probabilities below the precision of a double.
    """
    spread = 40 + 12 * math.sqrt(mean)
    first = max(0, int(mean - spread))
    out, total = [], 0.0
    for k in range(first, int(mean + spread)):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
        if total >= 1.0:
            break
        out.append(total)
    return first, out


def poisson_quantile(u, mean: float) -> Column:
    """Smallest k with P(X <= k) > u for X ~ Poisson(mean), as a column."""
    first, thresholds = poisson_thresholds(mean)
    cdf = F.array(*[F.lit(t) for t in thresholds]).cast("array<double>")
    u = _col(u)
    return (F.size(F.filter(cdf, lambda t: t <= u)) + first).cast("int")
