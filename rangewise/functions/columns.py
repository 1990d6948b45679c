"""Column expressions used across operators. All stay inside Spark's code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """NaN and plus or minus infinity become SQL NULL; other values pass unchanged."""
    x = col_(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x)


def nan_to_null(c: str | Column) -> Column:
    x = col_(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """``(current / previous - 1) * 100``; null when either side is null or previous is 0."""
    return (F.try_divide(col_(current), col_(previous)) - 1) * 100


def pct_of(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``, null when whole is 0 or null."""
    return F.try_divide(col_(part), col_(whole)) * 100


def weekday(d: str | Column) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(col_(d))


def seconds_of_day(ts: str | Column) -> Column:
    t = col_(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def nth_weekday_on_or_after(d: str | Column, target_weekday: int, n: str | Column | int) -> Column:
    """The n-th given weekday on or after date ``d`` (n = 1 is the first)."""
    n_col = F.lit(n) if isinstance(n, int) else col_(n)
    first = F.pmod(F.lit(target_weekday) - F.weekday(col_(d)), F.lit(7))
    return F.date_add(col_(d), (first + (n_col - 1) * 7).cast("int"))


def iso_week_label(d: str | Column) -> Column:
    """``YYYY-Www`` with the ISO week-based year and a two-digit week."""
    x = col_(d)
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), x), F.weekofyear(x))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals."""
    scale = 10.0**digits
    x = col_(c)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def sample_std_guarded(c: str | Column) -> Column:
    """Sample standard deviation, null below two values (Spark returns null there too)."""
    return F.stddev_samp(col_(c))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; null below two rows or at zero variance.

    Built from covariance and standard deviations so constant columns give null instead of failing.
    """
    xx, yy = col_(x), col_(y)
    both = xx.isNotNull() & yy.isNotNull()
    xs, ys = F.when(both, xx), F.when(both, yy)
    cov = F.covar_samp(xs, ys)
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(den > 0, cov / den)
