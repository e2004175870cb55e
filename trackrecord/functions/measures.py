"""Column helpers for returns, labels, rates and standardised weights."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roi_pct(gross: Column | str, budget: Column | str) -> Column:
    """Return on investment in percent: 100 * (gross - budget) / budget.

    NULL when the budget is 0 (cleaned titles never have one).
    """
    g, b = _col(gross).cast("double"), _col(budget).cast("double")
    return F.try_divide(g - b, b) * F.lit(100.0)


def success_flag(gross: Column | str, budget: Column | str, threshold: Column | int) -> Column:
    """1 when the return reaches the threshold, else 0.

    Decided exactly by integer cross-multiplication,
    ``100 * gross >= (100 + T) * budget``, so titles that return exactly
    the threshold are successes.  Decimal arithmetic avoids overflow.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    g = _col(gross).cast("decimal(38,0)")
    b = _col(budget).cast("decimal(38,0)")
    lhs = g * F.lit(100).cast("decimal(38,0)")
    rhs = (F.lit(100) + t).cast("decimal(38,0)") * b
    return F.when(lhs >= rhs, F.lit(1)).otherwise(F.lit(0)).cast("int")


def zscore(x: Column | str, mean: Column | str, sd: Column | str, zero_sd: float = 1e-9) -> Column:
    """(x - mean) / sd, or 0 when x is NULL or the deviation is (near) zero."""
    x, mean, sd = _col(x), _col(mean), _col(sd)
    z = F.when(sd >= F.lit(zero_sd), (x - mean) / sd)
    return F.coalesce(z, F.lit(0.0))


# Harmonic numbers H(0) .. H(64), exact fractions rounded once to double.
_SMALL_N = 64
_H_TABLE = [float(sum((Fraction(1, k) for k in range(1, n + 1)), Fraction(0))) for n in range(_SMALL_N + 1)]


def _h_small(n: Column) -> Column:
    """H(n) for 0 <= n <= 64 from the exact table."""
    table = F.array(*[F.lit(v) for v in _H_TABLE])
    return F.element_at(table, (n + F.lit(1)).cast("int"))


def _h_tail_diff(a: Column, m: Column) -> Column:
    """H(a) - H(m) for a >= m >= 64 without cancellation.

    Uses the Euler-Maclaurin expansion
    H(n) = ln n + gamma + 1/(2n) - 1/(12n^2) + 1/(120n^4) - 1/(252n^6) + ...
    with every difference rewritten so that nothing large is subtracted;
    the neglected terms are below 1e-17 for n >= 64.
    """
    a = a.cast("double")
    m = m.cast("double")
    d = a - m
    s = a + m
    term_log = F.log1p(d / m)
    term_1 = -d / (F.lit(2.0) * a * m)
    term_2 = d * s / (F.lit(12.0) * a * a * m * m)
    term_4 = -d * s * (a * a + m * m) / (F.lit(120.0) * F.pow(a, 4) * F.pow(m, 4))
    term_6 = F.lit(1.0) / (F.lit(252.0) * F.pow(m, 6)) - F.lit(1.0) / (F.lit(252.0) * F.pow(a, 6))
    return term_log + term_1 + term_2 + term_4 + term_6


def harmonic_diff(a: Column | str, b: Column | str) -> Column:
    """H(a) - H(b) = 1/(b+1) + ... + 1/a for integers a >= b >= 0.

    The sum of 1/k over a run of consecutive positions lets a running mean
    of ``c / position`` be written in closed form, so career prefix sums
    need no window over a whole person.  Exact table below 65, a
    cancellation-free expansion above.
    """
    a, b = _col(a).cast("bigint"), _col(b).cast("bigint")
    small = F.lit(_SMALL_N).cast("bigint")
    # Split the range (b, a] at 64: the table covers (b, min(a, 64)],
    # the expansion covers (max(b, 64), a].
    lo_top = F.least(a, small)
    head = F.when(b < lo_top, _h_small(lo_top) - _h_small(b)).otherwise(F.lit(0.0))
    hi_bottom = F.greatest(b, small)
    tail = F.when(a > hi_bottom, _h_tail_diff(a, hi_bottom)).otherwise(F.lit(0.0))
    return head + tail


def normal_two_sided_p(z: float) -> float:
    """Two-sided standard normal p-value of z (driver-side scalar)."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, df: int) -> float:
    """Upper tail probability of a chi-square with an even number of degrees of freedom.

    For even df = 2k the tail is exp(-x/2) * sum_{i<k} (x/2)^i / i!, exact
    and free of special functions.
    """
    if df % 2 != 0 or df <= 0:
        raise ValueError("closed form needs a positive even df")
    if x <= 0:
        return 1.0
    half = x / 2.0
    term, total = 1.0, 1.0
    for i in range(1, df // 2):
        term *= half / i
        total += term
    return math.exp(-half) * total
