"""Gap-based sessionization of closely spaced values, such as a burst of likes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize_intervals(
    intervals: DataFrame, by: Sequence[str], max_gap: int
) -> DataFrame:
    """Add a session number, `chain_no`, to (`low`, `high`) intervals. A gap above `max_gap` starts a new session.

    Pre-aggregate individual values into intervals using buckets of width `max_gap`. Values in one bucket
    always belong to the same session, and this limits each group to one row per bucket in its range.
    """
    window = Window.partitionBy(*by).orderBy("low", "high")
    prev_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(F.col("low") - prev_max_high > max_gap, F.lit(True))
    flagged = intervals.withColumn("_breaks", is_session_start)
    return flagged.withColumn("chain_no", F.count_if("_breaks").over(window)).drop(
        "_breaks"
    )
