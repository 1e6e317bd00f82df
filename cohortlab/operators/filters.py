"""Row filters of the plan catalogue, and the keys of studies that run together."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def study_keys(df: DataFrame, *more: str) -> list[str]:
    """Columns that name the study a row belongs to, then ``more``.

    Every row carries its intake year as ``cohort``. Where several study populations
    run in one plan, it carries the ``population`` too.
    """
    return [name for name in ("population", "cohort") if name in df.columns] + list(more)


def _as_list(value: str | Iterable[str] | None) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value]
    return list(value)


def plan_filter(
    min_grad_above: int | None = 2,
    prefix: str | Iterable[str] | None = "BEng",
    exclude: str | Iterable[str] | None = "Engage",
    codes: Iterable[str] | None = None,
    contains: str | Iterable[str] | None = None,
    plan_col: str = "plan",
    code_col: str = "quali_code",
    min_grad_col: str = "min_grad",
) -> Column:
    """AND of the catalogue tests; a null value fails every test it meets.

    ``prefix`` is literal and case-sensitive; ``exclude`` and ``contains`` are
    unanchored regular expressions. Each accepts one value or a list (any of).
    An empty code list means no code test.
    """
    plan = F.col(plan_col)
    tests: list[Column] = []
    if min_grad_above is not None:
        tests.append(F.col(min_grad_col) > min_grad_above)
    prefixes = _as_list(prefix)
    if prefixes:
        tests.append(_any([plan.startswith(p) for p in prefixes]))
    excludes = _as_list(exclude)
    if excludes:
        tests.append(~_any([plan.rlike(p) for p in excludes]))
    code_list = _as_list(codes)
    if code_list:
        tests.append(F.col(code_col).isin(*code_list))
    patterns = _as_list(contains)
    if patterns:
        tests.append(_any([plan.rlike(p) for p in patterns]))
    result = F.lit(True)
    for t in tests:
        result = result & t
    return F.coalesce(result, F.lit(False))


def _any(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
