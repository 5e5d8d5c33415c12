"""Running totals over a whole table, without bringing it to one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from routepulse.runtime import checkpoint_root


def with_running_total(rows: DataFrame, order: Sequence[str | Column], size: str) -> DataFrame:
    """Add how much `size` (a non-negative long) all earlier rows have together.

    Adds `part` and `row` (the row's place: range partition, number inside it), `before` (the sum over all
    rows that come first in `order`) and `total` (over the table). The table is sorted into ranges and
    checkpointed, so that the ranges stay as they are; only one total per range is then summed up across
    ranges. Ties in `order` may come in any order, fixed by the checkpoint.
    """
    checkpoint_root(rows.sparkSession)
    placed = StructType([*rows.schema, *(StructField(c, LongType()) for c in ("row", "within"))])

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, within = 0, 0
        for batch in batches:
            sizes = np.asarray(batch.column(size), dtype=np.int64)
            sums = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.arange(row, row + len(batch))), pa.array(within + sums - sizes)],
                names=[*batch.schema.names, "row", "within"],
            )
            row += len(batch)
            within += int(sums[-1]) if len(sums) else 0

    ranges = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(running, placed)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = (
        ranges.groupBy("part")
        .agg(F.sum(size).alias("own"))
        .select("part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("base"), F.sum("own").over(everything).alias("total"))
    )
    # One row per partition, so it is small whatever the table holds.
    return ranges.join(F.broadcast(totals), "part").withColumn("before", F.col("base") + F.col("within")).drop("base", "within")
