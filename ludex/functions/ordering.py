"""Global order without a single-partition window.

``Window.orderBy`` with no partition key moves every row to one task.  These
helpers range-partition the rows instead, checkpoint once so the partition
boundaries stay fixed, number or accumulate rows inside each partition, and
add per-partition offsets.  The offsets table has one row per partition, so
broadcasting it is always cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import ensure_checkpoint_dir

_PID = "__pid"
_LOCAL = "__local"


def _range_sorted(df: DataFrame, order: Sequence[Column], rows_per_partition: int) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, materialised.

    The input is stored first, so that counting it, sampling its ranges and
    sorting it run its plan only once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    once = df.checkpoint(eager=True)
    parts = max(1, -(-once.count() // rows_per_partition))
    sorted_df = once.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    return tagged.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    start: int = 0,
    rows_per_partition: int = 1_000_000,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following the total order ``order``.

    ``order`` must be a total order (add a unique column as the last key) for
    the numbering to be reproducible.
    """
    tagged = _range_sorted(df, order, rows_per_partition)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(_PID, F.coalesce("__offset", F.lit(0)).alias("__offset"))
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__offset") + F.col(_LOCAL) + F.lit(start))
        .drop(_PID, _LOCAL, "__offset")
    )


def running_aggregate(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str,
    how: str = "sum",
    rows_per_partition: int = 1_000_000,
    exclusive: bool = False,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` in the total order ``order``.

    With ``exclusive`` the current row is left out (the aggregate of all rows
    strictly before it; null for the first row).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    tagged = _range_sorted(df, order, rows_per_partition)
    end = -1 if exclusive else Window.currentRow
    local_w = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, end)
    local = tagged.withColumn("__local_acc", agg(value).over(local_w))
    totals = tagged.groupBy(_PID).agg(agg(value).alias("__part"))
    before = totals.withColumn(
        "__before", agg("__part").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
    ).select(_PID, "__before")
    joined = local.join(F.broadcast(before), _PID)
    if how == "sum":
        combined = F.when(
            F.col("__local_acc").isNull() & F.col("__before").isNull(), F.lit(None)
        ).otherwise(F.coalesce("__before", F.lit(0)) + F.coalesce("__local_acc", F.lit(0)))
    else:
        combined = F.greatest("__before", "__local_acc")
    return joined.withColumn(name, combined).drop(_PID, _LOCAL, "__local_acc", "__before")


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    rows_per_partition: int = 1_000_000,
) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, safe under skew.

    A window partitioned by the group sorts a hot group (say one game holding a
    third of all ratings) inside one task.  Here range partitions over
    ``group + order`` split a hot group, and rows are numbered per group inside
    each partition.  Only the first group of a partition can have started
    earlier, so one carried count per partition completes the numbers.
    """
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = _range_sorted(df, keys, rows_per_partition)
    sizes = tagged.groupBy(_PID, *group).agg(F.min(_LOCAL).alias("__start"), F.count(F.lit(1)).alias("__n"))
    ends = sizes.select(_PID, "__start", "__n", F.struct(*group).alias("__group")).groupBy(_PID).agg(
        F.min_by("__group", "__start").alias("__head"),
        F.max_by(F.struct("__group", "__n"), "__start").alias("__tail"),
    )
    heads = ends.select(_PID, F.col("__head").alias("__group"), F.lit(0).cast("long").alias("__n"), F.lit(True).alias("__is_head"))
    tails = ends.select(_PID, "__tail.__group", "__tail.__n", F.lit(False).alias("__is_head"))
    earlier = Window.partitionBy("__group").orderBy(_PID).rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        heads.union(tails)
        .withColumn("__carried", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
        .where("__is_head")
        .select(_PID, "__carried")
    )
    local = F.row_number().over(Window.partitionBy(_PID, *group).orderBy(_LOCAL)).cast("long")
    in_head = F.col(_LOCAL) == F.col(name) - 1
    return (
        tagged.withColumn(name, local)
        .join(F.broadcast(carried), _PID)
        .withColumn(name, F.col(name) + F.when(in_head, F.col("__carried")).otherwise(0))
        .drop(_PID, _LOCAL, "__carried")
    )
