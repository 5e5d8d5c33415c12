"""Compress vectors into short codes with codebooks learned from the whole table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from routepulse.runtime import checkpoint_root

#: Neighbours of an entry that are measured at once.
_STEP = 64


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance, by Orchard's search; ties go to the lower entry.

    Every entry has a list of all entries by distance from it. A point walks down the list of its current
    entry and passes over entries it has seen. At a nearer one it jumps to that one's list; it stops at
    neighbours further than twice its distance from the current entry, since none of them can be as near.
    Points with the same current entry walk together.
    """
    norms = (entries * entries).sum(axis=1)
    gaps = norms[:, None] + norms[None, :] - 2 * (entries @ entries.T)
    lists = np.argsort(gaps, axis=1, kind="stable")
    own = (points * points).sum(axis=1)
    now = np.zeros(len(points), dtype=np.int64)
    best = own + norms[0] - 2 * (points @ entries[0])
    seen = np.zeros((len(points), len(entries)), dtype=bool)
    seen[:, 0] = True
    walking = np.arange(len(points))
    while len(walking):
        walking = walking[np.argsort(now[walking], kind="stable")]
        groups = np.split(walking, np.flatnonzero(np.diff(now[walking])) + 1)
        jumped = [walking[:0]]
        for rows in groups:
            entry = now[rows[0]]
            for k in range(0, len(entries), _STEP):
                near = lists[entry, k : k + _STEP]
                rows = rows[gaps[entry, near[0]] <= 4 * best[rows]]
                if not len(rows):
                    break
                near = np.sort(near[~seen[rows[:, None], near].all(axis=0)])
                if not len(near):
                    continue
                away = own[rows, None] + norms[near] - 2 * (points[rows] @ entries[near].T)
                seen[rows[:, None], near] = True
                pick = away.argmin(axis=1)
                least, found = away[np.arange(len(rows)), pick], near[pick]
                better = (least < best[rows]) | ((least == best[rows]) & (found < entry))
                now[rows[better]], best[rows[better]] = found[better], least[better]
                jumped.append(rows[better])
                rows = rows[~better]
        walking = np.concatenate(jumped)
    return now, best


def _points(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers; doubles hold them and their squares exactly."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(batch), -1)


def _usable(vector: Column) -> Column:
    """Whether all components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Cut each vector into equal parts and name every part by the nearest entry of that part's codebook.

    `vectors` has vec_id and vector; components are rounded down to 1/scale. The codebooks start from the
    `entries` smallest vec_ids. Each round assigns all vectors and moves every entry to the mean of its parts,
    rounded down; entries without parts stay.

    Returns the coded vectors and the codebooks (parts, entries, values). A coded vector has all other columns
    of `vectors` with `entry` (array, one number per part) and `error` (squared distance over all parts, in
    units of 1/scale). Left out are vectors that are null or empty, hold nulls or values that are not finite,
    or differ in length from that of the smallest vec_id. Only the codebooks, whose size is fixed, pass
    through the Spark driver. An empty table gives no rows and codebooks without entries.
    """
    checkpoint_root(vectors.sparkSession)
    kept = vectors.where(_usable(F.col("vector")) & (F.size("vector") > 0))
    first = kept.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    start = np.array([r["vector"] for r in first if len(r["vector"]) == length], dtype=np.float64).reshape(-1, length)
    books = np.floor(start * scale).reshape(-1, parts, length // parts).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many parts each entry has in this task, and their sum."""
        count, total = np.zeros(books.shape[:2], dtype=np.int64), np.zeros(books.shape)
        for batch in batches:
            for part, points in enumerate(np.split(_points(batch, scale), parts, axis=1)):
                found, _ = nearest_entries(points, books[part])
                count[part] += np.bincount(found, minlength=count.shape[1])
                np.add.at(total[part], found, points)
        part, entry = np.nonzero(count)
        values = [count[part, entry], *total[part, entry].T.astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(list(np.stack(values, axis=1)), pa.list_(pa.int64()))], names=["part", "entry", "sums"])

    for _ in range(rounds if first else 0):
        added = kept.select("vector").mapInArrow(sums, "part long, entry long, sums array<long>")
        moved = added.select("part", "entry", F.posexplode("sums").alias("place", "value")).groupBy("part", "entry", "place").agg(F.sum("value").alias("value"))
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1))
        for r in moved.collect():
            totals[r["part"], r["entry"], r["place"]] = r["value"]
        used = totals[:, :, 0] > 0
        books = books.copy()
        books[used] = np.floor_divide(totals[used, 1:], totals[used, :1])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [nearest_entries(points, books[part]) for part, points in enumerate(np.split(_points(batch, scale), parts, axis=1))]
                codes, error = np.stack([f[0] for f in found], axis=1), np.sum([f[1] for f in found], axis=0)
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(list(codes), pa.list_(pa.int64())), pa.array(error.astype(np.int64))], names=["row", "entry", "error"])

    row = F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c.lower() not in ("vector", "entry", "error"))).alias("row")
    rows = kept.select(row, "vector")
    coded = rows.mapInArrow(encode, StructType([rows.schema["row"], StructField("entry", ArrayType(LongType())), StructField("error", LongType())]))
    return coded.select("row.*", "entry", "error"), books


def code_text(entry: Column) -> Column:
    """A code as text, two hex digits for each part."""
    return F.array_join(F.transform(entry, lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")


def codebooks_checksum(books: np.ndarray) -> str:
    """SHA-256 of all values of the codebooks, in order and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()
