"""Column expressions used by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Final-mark status codes that stand for a failed attempt; they are recoded to
# the smaller of the semester mark and 0 (missing when the semester mark is).
FAILED_ATTEMPT_CODES = (987, 988, 992)

# Final-mark status codes whose rows are dropped from the cleaned marks.
DROPPED_STATUS_CODES = (950, 967, 976, 977, 981, 984, 985, 989, 995, 996, 997)

# Session descriptions and the tag each gets in a module label.
SESSION_TAGS = {
    "First Semester": "(S1)",
    "Winter School": "(S1)",
    "Second Semester": "(S2)",
    "Summer School Reg Students": "(S2)",
    "Year": "(Y)",
    "Examination after 1 semester": "(SE)",
    "Quarter One": "(Q1)",
    "Quarter Two": "(Q2)",
    "Quarter Three": "(Q3)",
    "Quarter Four": "(Q4)",
}

# Right-closed mark bands: (lower bound exclusive, upper bound inclusive, band).
MARK_BANDS = (
    (-1, 0, "0"),
    (0, 29, "0-29"),
    (29, 49, "30-49"),
    (49, 59, "50-59"),
    (59, 74, "60-74"),
    (74, 101, "75+"),
    (101, 1000, "NA"),
)

DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_span(line: str | Column, start: int, end: int) -> Column:
    """Characters ``[start, end)`` of a fixed-width line, trimmed; blank or absent is null."""
    raw = F.substring(col_of(line), start + 1, end - start)
    value = F.trim(raw)
    return F.when(value != "", value)


def term_from_path(path: str | Column, folder: str) -> Column:
    """The four digits that follow ``<folder>/`` in a file path, as an int (null if none)."""
    digits = F.regexp_extract(col_of(path), folder + r"/([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def decimal_or_null(text: str | Column) -> Column:
    """A plain decimal number (``62``, `` 61.5``) as double; any other text is null."""
    value = F.trim(col_of(text))
    return F.when(value.rlike(DECIMAL_TEXT), value.cast("double"))


def whole_number_or_null(text: str | Column) -> Column:
    """Trimmed digits as bigint; anything else (or an overflow) is null."""
    value = F.trim(col_of(text))
    return F.when(value.rlike(r"^[0-9]+$"), value.try_cast("bigint"))


def years_in_programme(term: str | Column, commencement: str | Column) -> Column:
    """``1 + term - start``; a start month of May or later counts as the next year.

    Null unless the first six characters of the commencement are digits.
    """
    c = col_of(commencement)
    head = F.substring(c, 1, 6)
    year = F.substring(c, 1, 4).cast("int")
    month = F.substring(c, 5, 2).cast("int")
    start = year + F.when(month >= 5, 1).otherwise(0)
    return F.when(head.rlike(r"^[0-9]{6}$"), (F.lit(1) + col_of(term) - start).cast("int"))


def course_level(code: str | Column) -> Column:
    """Fifth character of a module code as a digit (``WTW 256`` -> 2); null if not a digit."""
    ch = F.substring(col_of(code), 5, 1)
    return F.when(ch.rlike(r"^[0-9]$"), ch.cast("int"))


def recode_failed_marks(
    final_mark: str | Column,
    semester_mark: str | Column,
    codes: Iterable[int] = FAILED_ATTEMPT_CODES,
) -> Column:
    """Failed-attempt codes become ``min(semester_mark, 0)``, or null without a semester mark."""
    fm, sm = col_of(final_mark), col_of(semester_mark)
    recoded = F.when(sm.isNotNull(), F.least(sm, F.lit(0.0)))
    return F.when(fm.isin(*[float(c) for c in codes]), recoded).otherwise(fm)


def session_tag(session: str | Column, tags: dict[str, str] = SESSION_TAGS) -> Column:
    """Tag of a session description, null for an unknown one."""
    pairs = []
    for key, tag in tags.items():
        pairs += [F.lit(key), F.lit(tag)]
    return F.try_element_at(F.create_map(*pairs), col_of(session))


def module_label(code: str | Column, is_repeat: str | Column, tag: str | Column) -> Column:
    """``WTW 256 (S1)``, or ``WTW 256 (R) (S1)`` for a repeated attempt."""
    sep = F.when(col_of(is_repeat), F.lit(" (R) ")).otherwise(F.lit(" "))
    return F.concat(col_of(code), sep, col_of(tag))


def mark_band(value: str | Column, bands=MARK_BANDS) -> Column:
    """Right-closed band of a mark; null outside every band."""
    v = col_of(value)
    expr = None
    for lo, hi, name in bands:
        cond = (v > lo) & (v <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    expr = None
    for p in prefixes:
        term = col_of(c).startswith(p)
        expr = term if expr is None else (expr | term)
    return expr


def undergraduate_plan(plan: str | Column) -> Column:
    """Plan starts with ``B`` or ``L`` and does not contain ``Hons``; null plan is false."""
    p = col_of(plan)
    return F.coalesce(starts_with_any(p, ["B", "L"]) & ~p.contains("Hons"), F.lit(False))


def format_number(value: str | Column, decimals: int = 3) -> Column:
    """A number rounded to ``decimals`` places, printed without trailing zeros."""
    text = F.format_string(f"%.{decimals}f", F.round(col_of(value), decimals))
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", "")
