"""Places of rows within ordered groups and looks back along them, for groups larger than one task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.session import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``index``, the place within the group from 0, and ``size``, the group's rows.

    Rows are sorted over range partitions, so a group may span many tasks; only
    the number of rows of each group in each partition is added up. A null
    ``group`` is a group, and nulls come first in ``order``. Rows equal in
    ``order`` follow each other in any order.
    """
    placed = stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_run")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({"_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)), "size": F.sum("_rows").over(whole)})
    found = placed.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_run")))
    index = F.col("_at") - F.col("_first") + F.col("_before")
    return found.select(*rows.columns, index.alias("index"), "size")


def last_before(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``last``, the nearest ``value`` that is not null among the earlier rows of the same group.

    Rows are cut into ranges, so a group may span many tasks. Only a range's first and
    last groups can go on in another one; the small table of what those pass on
    has at most two rows a range.
    """
    placed = stored(rows.repartitionByRange(group, *order).withColumn("_run", F.spark_partition_id()), "placed")
    earlier = Window.partitionBy(group, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    near = placed.withColumn("_near", F.last(value, ignorenulls=True).over(earlier))
    edges = placed.groupBy("_run").agg(F.array(F.min(group), F.max(group)).alias("_ends")).select(F.explode("_ends").alias(group)).distinct()
    ends = (
        placed.join(F.broadcast(edges), group).groupBy(group, "_run")
        .agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value")))).alias("_end"))
    )
    passed = F.last("_end._value", ignorenulls=True).over(Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    passed = stored(ends.select(group, "_run", passed.alias("_far")).where("_far is not null"), "passed")
    return near.join(F.broadcast(passed), [group, "_run"], "left").select(*rows.columns, F.coalesce("_near", "_far").alias("last"))
