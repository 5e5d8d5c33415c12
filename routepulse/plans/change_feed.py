"""A feed of scoreboard changes that readers can follow from any day on."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routepulse import schemas
from routepulse.runtime import hadoop_path_exists, list_names

_TYPES = {f.name: f for f in schemas.DAILY_ROUTE_KPIS.fields}
CHANGES = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        *(_TYPES[k] for k in schemas.SCOREBOARD_KEY),
        T.StructField("change", T.StringType()),
        *(f for name, f in _TYPES.items() if name not in schemas.SCOREBOARD_KEY),
    ]
)


def read_changes(spark: SparkSession, feed: str, after: date | None = None) -> DataFrame:
    """The published changes, or those of the days after ``after``."""
    # Spark writes _SUCCESS last, so a run that was stopped is never read.
    runs = [f"{feed}/{name}" for name in list_names(spark, feed) if hadoop_path_exists(spark, f"{feed}/{name}/_SUCCESS")]
    changes = spark.read.schema(CHANGES).parquet(*runs) if runs else spark.createDataFrame([], CHANGES)
    return changes if after is None else changes.where(F.col("batch_date") > F.lit(after))


def publish_changes(spark: SparkSession, changes: DataFrame, feed: str, through: date) -> None:
    """Add to the feed what it lacks of ``changes``, up to the day ``through``.

    All rows of that day must have arrived: a published day is never looked at again.
    Each run writes a folder of its own with all days after the last published one. After a stop the next
    run writes the same days again, so no change is lost or repeated. One run at a time may publish.
    """
    last = read_changes(spark, feed).agg(F.max("batch_date")).first()[0]
    if last is not None:
        changes = changes.where(F.col("batch_date") > F.lit(last))
    changes = changes.where(F.col("batch_date") <= F.lit(through))
    changes.select(*CHANGES.fieldNames()).write.parquet(f"{feed}/{uuid.uuid4().hex}")
