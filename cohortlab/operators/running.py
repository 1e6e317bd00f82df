"""Running sums in a global order without a single-task window.

A window with no partition key sorts every row in one task. Instead rows are
grouped into ordered buckets (a column that is monotone in the sort order):
each bucket gets its own window, bucket totals get a running sum over the much
smaller bucket table, and each row adds its bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    values: Sequence[str],
    order: Sequence[str],
    bucket: str,
    partition: Sequence[str] = (),
    inclusive: bool = True,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows before (and, if
    ``inclusive``, including) each row in ascending ``(bucket, *order)`` order,
    separately within each ``partition`` group.

    ``bucket`` must be monotone in ``order`` (every row of a lower bucket sorts
    before every row of a higher one). The sort order must be total.
    """
    keys = list(partition) + [bucket]
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    within = df
    for v in values:
        within = within.withColumn(f"_{v}_in", F.coalesce(F.sum(v).over(w_in), F.lit(0)))
    totals = df.groupBy(*keys).agg(*[F.sum(v).alias(f"_{v}_tot") for v in values])
    w_off = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"_{v}_tot").over(w_off), F.lit(0)).alias(f"_{v}_off") for v in values]
    )
    joined = within.join(offsets, keys)
    for v in values:
        joined = joined.withColumn(v + suffix, F.col(f"_{v}_in") + F.col(f"_{v}_off")).drop(f"_{v}_in", f"_{v}_off")
    return joined
