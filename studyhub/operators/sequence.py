"""Dense positions in a global order, computed without funnelling rows into one task.

`orderBy` range-partitions the rows (a hot key is split across partitions by
its secondary sort columns). Each partition then numbers its rows locally and
adds the row count of all earlier partitions. The per-partition counts are one
row per partition, so broadcasting them is bounded by the partition count.
The sorted, tagged rows are checkpointed first, so that every later use sees
the same order even if tasks are re-run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhub.session import work_root


def ordered_index(df: DataFrame, order_cols, name="seq") -> DataFrame:
    """Adds `name`: 0-based position of each row in the order of `order_cols` (a total order)."""
    work_root(df.sparkSession)  # make sure a reliable checkpoint folder is set
    tagged = (
        df.orderBy(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_part", "_mid", "_offset", "_first")
    )


def last_seen(df: DataFrame, order_cols, value, name) -> DataFrame:
    """Adds `name`: the last non-null `value` at or before each row in the order of `order_cols`.

    Works like `ordered_index`: rows are spread over range partitions, each
    fills its own rows, and what its first rows lack comes from one carried
    value per partition. A key with any number of rows is thus shared among
    tasks.
    """
    work_root(df.sparkSession)
    tagged = (
        df.withColumn("_value", value)
        .orderBy(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    last = tagged.where("_value is not null").groupBy("_part").agg(F.max_by("_value", "_mid").alias("_last"))
    parts = tagged.select("_part").distinct().join(last, "_part", "left")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    within = Window.partitionBy("_part").orderBy("_mid")
    filled = tagged.withColumn(name, F.last("_value", ignorenulls=True).over(within))
    return (
        filled.join(F.broadcast(carried), "_part")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_value", "_part", "_mid", "_carried")
    )
