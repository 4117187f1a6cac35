"""Salt hot keys by time slot to spread their time-ordered processing across tasks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.times import time_slot
from doorstep.sources.scratch import materialize

# Keys with more rows than this are treated as hot and salted.
BUSY_KEY_ROWS = 5_000


def salt_hot_keys_by_time(
    rows: DataFrame, key: str, time_col: str, slot_duration: timedelta
) -> DataFrame:
    """Add a salt column, ``slot``: the row's time slot index for hot keys, and 0 otherwise.

    Slots are chronological, so rows can be processed per key and slot and then combined using one
    summary per slot. Other keys are not split, which keeps the number of summaries small.
    """
    rows = materialize(rows, "unsplit")
    key_counts = rows.groupBy(key).agg(F.count("*").alias("_key_rows"))
    hot_keys = materialize(
        key_counts.filter(F.col("_key_rows") > BUSY_KEY_ROWS), "busy-keys"
    )
    salt = F.when(
        F.isnotnull("_key_rows"), time_slot(time_col, slot_duration)
    ).otherwise(0)
    return rows.join(hot_keys, key, "left").withColumn("slot", salt).drop("_key_rows")
