"""Values carried along the rows of a key in time order.

A window over all rows of a key puts a busy user or domain into one task. Here each day of a key
is a window of its own, and what earlier days leave behind comes from one summary row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions import timefmt

DAY_MS = 86_400_000


def with_last(rows: DataFrame, key: str, order: list[str], before: dict[str, Column] | None = None,
              so_far: dict[str, Column] | None = None, block_ms: int = DAY_MS) -> DataFrame:
    """Add the last non-null value of expressions over the key's rows, or null if there is none.

    ``before`` looks at the rows before each row only, ``so_far`` at the row itself too. ``order`` names the
    columns to sort by, the first a timestamp; together they tell a key's rows apart. The key is never null.
    ``rows`` is read twice, so it should be cheap to read.
    """
    before, so_far = before or {}, so_far or {}
    values = before | so_far
    blocks = rows.withColumn("_block", timefmt.floor_to_period_ms(timefmt.to_millis(F.col(order[0])), block_ms))
    ends = blocks.groupBy(key, "_block").agg(
        *[F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(f"_end_{name}") for name, v in values.items()])
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_block", *[F.last(f"_end_{name}", ignorenulls=True).over(earlier).alias(f"_end_{name}") for name in values])

    within = Window.partitionBy(key, "_block").orderBy(*order)
    frames = {name: within.rowsBetween(Window.unboundedPreceding, -1) for name in before}
    frames |= {name: within.rowsBetween(Window.unboundedPreceding, 0) for name in so_far}
    found = blocks.withColumns({f"_in_{name}": F.last(v, ignorenulls=True).over(frames[name]) for name, v in values.items()})
    return (found.join(carried, [key, "_block"])
            .withColumns({name: F.coalesce(f"_in_{name}", f"_end_{name}") for name in values})
            .drop("_block", *[f"_in_{name}" for name in values], *[f"_end_{name}" for name in values]))
