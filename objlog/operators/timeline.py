"""What came before an event, for keys of any size.

A running value needs the events of a key in order. So that a busy key doesn't
end up in one task, its events are dealt by stretches of time: each stretch is
summed up, the sums of earlier stretches are carried over, and the events of a
stretch only need their own neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def running(events: DataFrame, keys: list[str], time: str, value: Column, name: str, how: str = "max",
            before: bool = False, stretch: int = DAY) -> DataFrame:
    """``events`` with column ``name``: ``value`` summed up over the key's events until then.

    ``how`` is ``max`` or ``sum``. Events at the same ``time`` count together;
    ``before`` leaves out the event's own time. NULL when there was no value yet.
    The input is read twice and should be cheap to read.
    """
    fold = {"max": F.max, "sum": F.sum}[how]
    dealt = events.withColumn("__stretch", F.floor(F.col(time) / stretch)).withColumn("__value", value)
    sums = dealt.groupBy(*keys, "__stretch").agg(fold("__value").alias("__sum"))
    earlier = Window.partitionBy(*keys).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*keys, "__stretch", fold("__sum").over(earlier).alias("__carried"))
    inside = (Window.partitionBy(*keys, "__stretch").orderBy(time)
              .rangeBetween(Window.unboundedPreceding, -1 if before else Window.currentRow))
    own = fold("__value").over(inside)
    both = (F.greatest(own, "__carried") if how == "max"
            else F.coalesce(own + F.col("__carried"), own, F.col("__carried")))
    return dealt.join(carried, [*keys, "__stretch"]).withColumn(name, both).drop("__stretch", "__value", "__carried")
