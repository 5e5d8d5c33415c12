"""Cut a corpus into contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.llm.running import with_running_total

ROW_OVERHEAD_BYTES = 16


def stored_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text (null: none) plus a fixed overhead for its row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(ROW_OVERHEAD_BYTES)


def text_checksum(text: str = "text") -> Column:
    """Unsigned CRC-32 of the text's UTF-8 bytes (null: of no bytes, 0)."""
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def balanced_shards(rows: DataFrame, size: Column, order: list[Column], shards: int) -> DataFrame:
    """Place every row in one of `shards` contiguous shards of nearly equal size.

    All rows are put in `order`; prefix sums of `size` from totals per partition tell how much lies before
    each row, and the table is cut wherever the next equal share is reached. A row belongs to the shard in
    which its middle lies, so a shard misses its share by at most one row. No shard is ever one task.

    Returns all columns of `rows` with `shard` (int, 0 to shards - 1) and `slot` (long, gapless from 0 in
    each shard); columns of these names are replaced. Sizes that are null count as 0; if all are 0, every
    row is in shard 0. A row larger than a share leaves neighbouring shards empty. Repeated rows keep a slot
    each; an empty table gives an empty result.
    """
    kept = [f"`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot")]
    keys = [f"key{k}" for k in range(len(order))]
    packed = rows.select(
        F.struct(*kept).alias("document"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        *(c.alias(k) for c, k in zip(order, keys, strict=True)),
    )
    middle = F.col("before") + F.expr("size div 2")
    share = F.when(F.col("total") > 0, F.floor(middle.cast("decimal(38,0)") * shards / F.col("total"))).otherwise(0)
    cut = with_running_total(packed, keys, "size").withColumn("shard", F.least(F.lit(shards - 1), share.cast("int")))
    # Partitions and cuts bound the number of pieces, so they are few whatever the table holds.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        cut.groupBy("part", "shard")
        .agg(F.count("*").alias("n"), F.min("row").alias("first"))
        .select("part", "shard", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    return cut.join(F.broadcast(pieces), ["part", "shard"]).select(
        "document.*", "shard", (F.col("row") + F.col("shift")).alias("slot")
    )


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Balanced shards of a corpus by stored bytes, with equal texts next to each other."""
    return balanced_shards(documents, stored_bytes(), [text_checksum(), F.col("doc_id")], shards)
