"""Statistics helpers: entropy terms, harmonic numbers, chi-square tail."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

EULER_GAMMA = 0.5772156649015329


def xlog2(p: Column, q: Column | None = None) -> Column:
    """``p * log2(p / q)`` (or ``p * log2(p)``), zero when ``p`` is zero or null."""
    ratio = p if q is None else p / q
    return F.when(p > 0, p * F.log2(ratio)).otherwise(F.lit(0.0))


def harmonic(n: Column) -> Column:
    """Harmonic number H(n) for integer n >= 0: an exact sum below 16, the
    asymptotic expansion (error under 1e-13) from 16 on."""
    nd = n.cast("double")
    exact = F.aggregate(F.sequence(F.lit(1), n.cast("int")), F.lit(0.0), lambda acc, i: acc + 1.0 / i)
    approx = (
        F.log(nd)
        + F.lit(EULER_GAMMA)
        + 1.0 / (2.0 * nd)
        - 1.0 / (12.0 * nd * nd)
        + 1.0 / (120.0 * F.pow(nd, 4))
        - 1.0 / (252.0 * F.pow(nd, 6))
    )
    return F.when(n <= 0, F.lit(0.0)).when(n < 16, exact).otherwise(approx)


def chi2_survival(x: float, df: int) -> float | None:
    """P(X > x) for a chi-square variable with integer ``df`` degrees of freedom."""
    if df is None or x is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    half = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    total = math.erfc(math.sqrt(half))
    term = math.sqrt(half) * 2.0 / math.sqrt(math.pi)
    acc = 0.0
    for i in range(1, (df - 1) // 2 + 1):
        acc += term
        term *= half / (i + 0.5)
    return min(1.0, total + math.exp(-half) * acc)


@F.pandas_udf(DoubleType())
def chi2_sf(x: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised wrapper of ``chi2_survival`` (one value per tested feature)."""
    out = [chi2_survival(float(a), int(b)) if pd.notna(a) and pd.notna(b) else None for a, b in zip(x, df)]
    return pd.Series(np.array(out, dtype="float64"))
