"""Numbering rows in a total order without gathering them on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclotab.session import cut_lineage


def ordered(df: DataFrame, order_cols, out: str = "ord") -> DataFrame:
    """Add ``out`` = 1, 2, ... in ascending ``order_cols`` (which must order
    the rows totally).

    The rows are range-partitioned and sorted, tagged with their partition
    and position, and checkpointed; offsets come from the per-partition counts, a
    table of one row per partition.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    sorted_df = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = cut_lineage(sorted_df.withColumn("_p", F.spark_partition_id())
                         .withColumn("_m", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_m0"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_p", "_off", "_m0")), "_p")
            .withColumn(out, (F.col("_off") + F.col("_m") - F.col("_m0") + 1).cast("bigint"))
            .drop("_p", "_m", "_off", "_m0"))
