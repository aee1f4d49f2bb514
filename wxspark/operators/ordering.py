"""Dense 1-based positions in a global order, computed without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wxspark.session import stage

#: Target size of one range partition when numbering rows.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
#: Target size in memory of the rows that one task sorts.
TARGET_SORT_BYTES = 128 * 1024 * 1024
#: Most range partitions. Beyond 25 TB they outgrow the target size; sorting then spills more.
MAX_PARTITIONS = 100_000
#: Catalyst's estimate for a plan of unknown size is at least this.
UNKNOWN_BYTES = 1 << 60


def partition_count(df: DataFrame) -> int:
    """Range partitions for ``df``: the session's shuffle partitions, or more when the plan is large.

    Uses Catalyst's size estimate of the optimized plan (no job runs), so the
    partitions stay near ``TARGET_PARTITION_BYTES`` at any scale.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimate >= UNKNOWN_BYTES:
        return configured
    return max(configured, min(MAX_PARTITIONS, -(-estimate // TARGET_PARTITION_BYTES)))


def sort_partitions(rows: DataFrame) -> int:
    """Partitions whose rows a task can sort in memory: the session's shuffle partitions, or more for many ``rows``.

    Columnar files can be many times smaller than their rows in memory, so the rows are counted
    and taken at the usual width of their types. For stored tables, whose files hold the count.
    """
    configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = rows.count() * rows._jdf.schema().defaultSize()
    return max(configured, min(MAX_PARTITIONS, -(-size // TARGET_SORT_BYTES)))


def with_position(df: DataFrame, order_cols: list[str], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order of ``order_cols`` (which must be unique).

    The rows are range-partitioned on the order and sorted within each
    partition. Each row's index inside its partition comes from
    ``monotonically_increasing_id``; partition start offsets come from
    per-partition counts, a table with one row per partition that is summed
    in order and joined back. Only those counts pass through a single task.

    Range bounds are sampled at run time, so the tagged rows are staged once
    and both the counts and the final numbering read that same materialised
    assignment; a lost executor never re-samples.
    """
    n = num_partitions or partition_count(df)
    cols = df.columns
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = stage(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()),
        "numbering",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start")
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(starts), "_part").select(
        *cols, (F.col("_start") + local_index + 1).alias(name)
    )
