"""Bring facts about word sequences to the documents that hold them, bucket by bucket.

Documents are dealt into buckets of bounded text size by a hash of their id. What one document needs to know
about all others (is this sequence repeated, how often does this word occur) is counted per sequence hash
over the table and sent back to the buckets that asked, one row per bucket, so a sequence that half the
documents share costs no more than one row per bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Text bytes that one shuffle partition holds on large tables; it works through its buckets one by one.
_TASK_BYTES = 256_000_000


def in_buckets(documents: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """The documents with their `bucket`, and the number of shuffle partitions to deal the buckets over.

    Small tables have one bucket in a partition; large ones have many, so that the number of partitions does
    not grow with the number of buckets.
    """
    size = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    usual = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(buckets, max(usual, math.ceil(size / _TASK_BYTES)))
    return documents.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")), tasks


def summed_over_buckets(counts: DataFrame, *carried: str) -> DataFrame:
    """From rows (bucket, hash, n), the sum of n over all rows of each hash, for every bucket that has it.

    Columns named in `carried` depend on the hash alone and are kept.
    """
    own = counts.repartition("hash").groupBy("hash", "bucket").agg(F.sum("n").alias("n"), *(F.first(c).alias(c) for c in carried))
    return own.withColumn("total", F.sum("n").over(Window.partitionBy("hash")))
