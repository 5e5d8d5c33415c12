"""Mix the sources of a corpus to target weights, in blocks of equally many words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.running import with_running_total

SPACES = r"[\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def word_count(text: str = "text") -> Column:
    """Number of words of a text (null: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Share out `share` times all sizes by weight; none gets over `most` times its size.

    What a capped source leaves is shared among the others by weight, until no target is above its cap.
    """
    caps, weights = most * np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    targets, free, left = np.zeros(len(caps)), np.ones(len(caps), dtype=bool), share * float(np.sum(sizes))
    while free.any():
        offer = left * weights / weights[free].sum()
        over = free & (offer >= caps)
        if not over.any():
            targets[free] = offer[free]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        free &= ~over
    return targets


def apportion(targets: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: give `seats` blocks, one by one, to the highest quotient target / (2 * blocks + 1).

    All seats whose quotient is above a common bound are found by bisection; the last few go one by one.
    More seats never take a block from anyone, so the allocations of growing numbers of seats nest.
    """
    given = np.zeros(len(targets), dtype=np.int64)
    if not len(targets) or targets.max() <= 0:
        return given
    low, high = 0.0, 2.0 * targets.max()  # bounds of the quotient; at `high` nobody has a seat
    for _ in range(200):
        middle = (low + high) / 2
        if middle > 0 and np.floor(targets / middle / 2 + 0.5).sum() <= seats:
            high = middle
        else:
            low = middle
    # Just above the bound, so that equal quotients are left to the loop, where the first source wins.
    given = np.floor(targets / (high * (1 + 1e-9)) / 2 + 0.5).astype(np.int64)
    for _ in range(seats - int(given.sum())):
        given[np.argmax(targets / (2 * given + 1))] += 1
    return given


def mixed_documents(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    mix_shards: int = 8,
    seed: int = 20,
) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    Sources in code-point order (null last) get the weights in turn. Their targets are filled with blocks of
    `block_words` words: every source's documents form one stream in an order drawn from `seed`, and the
    source's quota of blocks is read from it, starting over at its end. Every mix shard has a whole number of
    blocks of each source, so the mix is right in each shard as well as in all.

    Returns the columns of `documents` in the struct `document`, with size, source_size, target, and
    `passes`: the words taken of the document in each pass over its source (at most one pass takes only its
    beginning), and mix_shard of the first. Documents without words are never taken (no passes). The same
    rows give the same mix; equal rows keep a place each. Only one row per source reaches the Spark driver.
    """
    sized = documents.select(F.struct("*").alias("document"), F.col("source"), F.col("doc_id"), word_count().alias("size"))
    found = sorted(
        ((r["source"], int(r["size"])) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
        key=lambda x: (x[0] is None, x[0] or ""),
    )
    sizes = [n for _, n in found]
    targets = capped_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share, most)
    blocks = round(float(targets.sum()) / block_words)
    quotas = [apportion(targets, blocks * (k + 1) // mix_shards) for k in range(mix_shards)]
    plan = documents.sparkSession.createDataFrame(
        [
            (name, k, sizes[k], sum(sizes[:k]), float(targets[k]), [int(q[k]) * block_words for q in quotas], int(most * sizes[k]))
            for k, (name, _) in enumerate(found)
        ],
        "name string, place int, source_size long, source_start long, target double, ends array<long>, limit long",
    )
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    streams = with_running_total(placed.withColumn("draw", draw), ["place", "draw", "doc_id"], "size")
    taken = F.least(F.element_at("ends", -1), F.col("limit"))
    start = F.col("before") - F.col("source_start")
    rounds = F.when(F.col("source_size") > 0, F.expr("cast(taken div source_size as int)")).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("taken") - F.col("rounds") * F.col("source_size") - F.col("start")))
    return (
        streams.withColumns({"taken": taken, "start": start})
        .withColumn("rounds", rounds)
        .select(
            "document",
            "size",
            "source_size",
            "target",
            F.filter(F.concat(F.array_repeat("size", F.col("rounds")), F.array(rest)), lambda n: n > 0).alias("passes"),
            F.size(F.filter("ends", lambda end: end <= F.col("start"))).alias("mix_shard"),
        )
    )


def mixed_texts(documents: DataFrame, **how) -> DataFrame:
    """The mix itself: one row of `documents` for each pass that takes it (see `mixed_documents`).

    Texts stay whole. The document in which a source's quota ends is taken if at least half of its words are
    within the quota, and left otherwise, so a source misses its quota by half a document at most.
    """
    taken = mixed_documents(documents, **how).select("document", "size", F.explode("passes").alias("words"))
    return taken.where(2 * F.col("words") >= F.col("size")).select("document.*")
