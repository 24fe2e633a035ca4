"""Scalar Column expressions.

Every helper takes and returns ``pyspark.sql.Column`` objects so that the work
stays inside Catalyst: no Python runs per row.  Times are kept as epoch seconds
(bigint) wherever arithmetic is done, which keeps the results independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-04 00:00 UTC, the first Sunday after the epoch.
FIRST_SUNDAY_S = 3 * SECONDS_PER_DAY

# Pattern for the bracketed year near the end of a title, then for its digits.
YEAR_BRACKET_PATTERN = r"\([^()]+.\d"
YEAR_DIGITS_PATTERN = r"\d+\d"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title) -> Column:
    """Release year read from the last six characters of a title, else null.

    The bracketed part is found first, then its digit run, which is read as an
    integer.  A trailing space, a two-digit year or a missing bracket give null.
    """
    tail = F.right(_col(title), F.lit(6))
    bracket = F.regexp_extract(tail, YEAR_BRACKET_PATTERN, 0)
    digits = F.regexp_extract(bracket, YEAR_DIGITS_PATTERN, 0)
    return F.when(digits != "", digits.try_cast("int"))


def epoch_to_timestamp(epoch_s) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(_col(epoch_s))


def days_between(later_s, earlier_s) -> Column:
    """Signed, fractional days between two epoch-second columns; doubles, so that no pair of 64-bit times overflows."""
    return (_col(later_s).cast("double") - _col(earlier_s).cast("double")) / F.lit(float(SECONDS_PER_DAY))


def nearest_sunday(epoch_s) -> Column:
    """The Sunday 00:00 UTC nearest to the instant, halfway going to the later one (epoch seconds)."""
    half_week = SECONDS_PER_WEEK // 2
    k = F.floor((_col(epoch_s) - F.lit(FIRST_SUNDAY_S) + F.lit(half_week)) / F.lit(float(SECONDS_PER_WEEK)))
    return (k * F.lit(SECONDS_PER_WEEK) + F.lit(FIRST_SUNDAY_S)).cast("bigint")


def nearest_month_start(epoch_s) -> Column:
    """The first-of-month 00:00 UTC nearest to the instant, halfway going to the later one (epoch seconds)."""
    s = _col(epoch_s)
    day = F.date_from_unix_date(F.floor(s / F.lit(float(SECONDS_PER_DAY))).cast("int"))
    lo_date = F.trunc(day, "month")
    hi_date = F.add_months(lo_date, 1)
    lo_s = F.unix_date(lo_date).cast("bigint") * F.lit(SECONDS_PER_DAY)
    hi_s = F.unix_date(hi_date).cast("bigint") * F.lit(SECONDS_PER_DAY)
    return F.when(s - lo_s >= hi_s - s, hi_s).otherwise(lo_s)


def time_bin(days, width, n_bins: int = 10) -> Column:
    """Bin 1 for days <= width (negatives too), k for (k-1)w < days <= kw, capped at ``n_bins``; null stays null."""
    d = _col(days)
    w = width if isinstance(width, Column) else F.lit(float(width))
    raw = F.ceil(d / w)
    return F.when(d.isNotNull(), F.least(F.lit(n_bins), F.greatest(F.lit(1), raw)).cast("int"))


def user_drift(x_days, a, b) -> Column:
    """Drift term ``a * sign(x) * |x|^b``; exactly 0 when x is 0."""
    x = _col(x_days)
    a_c = a if isinstance(a, Column) else F.lit(float(a))
    b_c = b if isinstance(b, Column) else F.lit(float(b))
    return F.when(x == 0, F.lit(0.0)).otherwise(a_c * F.signum(x) * F.pow(F.abs(x), b_c))


def genre_tokens(genres) -> Column:
    """Distinct genre tokens: split on '|', strip surrounding white space, drop empty pieces; case kept."""
    pieces = F.split(_col(genres), r"\|")
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(stripped, lambda t: t != ""))


def split_hash(seed, *keys) -> Column:
    """Lower-case hex MD5 of the text 'seed:key1:key2...' with decimal keys; orders rows repeatably."""
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def rating_is_valid(rating="rating", epoch_s="epoch_s") -> Column:
    """A delivered rating is usable: stars in [0.5, 5] in steps of 0.5 and a known time."""
    r = _col(rating)
    return (
        r.isNotNull()
        & (r >= 0.5)
        & (r <= 5.0)
        & (F.floor(r * 2) == r * 2)
        & _col(epoch_s).isNotNull()
    )


def rating_reject_reason(rating="rating", epoch_s="epoch_s") -> Column:
    """First failing rule of :func:`rating_is_valid`, or null for a valid row."""
    r = _col(rating)
    on_scale = (r >= 0.5) & (r <= 5.0) & (F.floor(r * 2) == r * 2)
    return (
        F.when(r.isNull(), F.lit("null_rating"))
        .when(~on_scale, F.lit("off_scale_rating"))
        .when(_col(epoch_s).isNull(), F.lit("null_time"))
    )
