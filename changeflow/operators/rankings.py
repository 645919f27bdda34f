"""Top lists of values that can also fall, period by period.

A sum can be corrected by subtracting what no longer counts, a ranking can't:
when a leader falls, the next one comes from far below. So every change goes into
a running total for each item, on or off the list, and each total is listed for
the periods in which it holds. Each period's list is then found on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_by_day(changes: DataFrame, group: str, item: str, last_day: Column, k: int, day: str = "day", amount: str = "n",
                 out: str = "total") -> DataFrame:
    """The ``k`` items with the highest totals at the end of each day, by ``group``.

    ``changes`` has signed ``amount`` values. Days go from a group's first
    change to ``last_day``. Ties go to the smaller
    item, and totals of zero or less are left out. Totals are kept once for
    each day, so the work is items x groups x days, whatever the number of changes.
    """
    daily = changes.groupBy(group, item, day).agg(F.sum(amount).alias(amount)).where(F.col(amount) != 0)
    line = Window.partitionBy(group, item).orderBy(day)
    totals = daily.withColumn(out, F.sum(amount).over(line)).withColumn("_next", F.date_sub(F.lead(day).over(line), 1))
    totals = totals.withColumn("_until", F.least("_next", last_day))  # least skips a null
    held = totals.where((F.col(out) > 0) & (F.col(day) <= F.col("_until"))).select(group, item, out, F.explode(F.sequence(day, "_until")).alias(day))
    best = Window.partitionBy(day, group).orderBy(F.col(out).desc(), F.col(item).asc())
    return held.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
