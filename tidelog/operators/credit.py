"""Crediting purchases to the clicks that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clicks_before(events: DataFrame, reach_seconds: int) -> DataFrame:
    """The purchases among ``events`` with ``clicks`` and ``click_time``: how many clicks
    of the same user on the same item came at the same time or up to
    ``reach_seconds`` earlier, and when the latest did (null if none).

    ``events`` has ``event_type`` (purchase or click), user_id, item_id and timestamp;
    other columns of the purchases stay. Time is cut into slices as long as the
    reach, and a click is put into its own slice and the next. So a user who clicks
    one item all the time is spread over many tasks, and no pairs are formed.
    """
    reach = reach_seconds * 1_000_000
    time, is_click = F.unix_micros("timestamp"), F.col("event_type") == "click"
    own = F.floor(time / reach).cast("long")
    sliced = events.withColumn("_time", time).withColumn(
        "_slice", F.explode(F.when(is_click, F.array(own, own + 1)).otherwise(F.array(own))))
    up_to = Window.partitionBy("user_id", "item_id", "_slice").orderBy("_time").rangeBetween(-reach, 0)
    return (sliced.withColumns({"clicks": F.count_if(is_click).over(up_to),
                                "click_time": F.max(F.when(is_click, F.col("timestamp"))).over(up_to)})
            .filter(F.col("event_type") == "purchase").drop("_time", "_slice"))
