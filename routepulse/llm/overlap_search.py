"""Documents that share most of their word sequences, by counting occurrences in inverted lists."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.llm.near_duplicates import connected
from routepulse.llm.ragged import find, mixed, slices, words_of
from routepulse.runtime import checkpoint_root, new_work_dir

#: An index holds about so many documents, and about so many shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 1_500_000
#: How much more a list of twice the length costs when it is merged instead of probed.
_MERGE_COST = 0.01
#: Documents of a region, those with most links, that are searched for in all of its blocks.
_HUBS = 16


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    hashes, counts = words_of(texts, fold_case=True).shingles(size)
    ends = np.cumsum(counts)
    return [np.unique(hashes[e - n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]


def overlapping(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets with a Jaccard similarity of `percent` or more that join all groups such pairs can join.

    T-occurrence search: every value has an inverted list of the sets that hold it, by size. A partner that is
    no larger than a set of n values occurs in at least T = percent * n of its lists. DivideSkip puts the L
    longest lists aside and merges the others with a heap; whatever occurs T - L times there is looked up in the
    long lists by binary search. Sets that are in one group already are not looked up.
    """
    sizes = np.array([len(s) for s in sets])
    by_size = np.argsort(sizes, kind="stable")
    sizes = sizes[by_size]
    first = np.append(0, np.cumsum(sizes))
    values, owner = np.concatenate([sets[k] for k in by_size]), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    owner = owner[order]
    starts = np.append(True, values[order][1:] != values[order][:-1])
    number = np.cumsum(starts) - 1
    start = np.flatnonzero(starts)[number]
    postings = number * len(sets) + owner
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    earlier = place - start[place]  # how many smaller sets have the value, for every value of every set

    parent = {g: g for g in set(groups.tolist())}

    def root(g: int) -> int:
        while parent[g] != g:
            parent[g] = parent[parent[g]]
            g = parent[g]
        return g

    least = -(-percent * sizes // 100)
    shared = np.append(0, np.cumsum(earlier > 0))
    links = []
    for q in np.flatnonzero((shared[first[1:]] - shared[first[:-1]] >= least) & (sizes > 0)).tolist():
        at, length = place[first[q] : first[q + 1]], earlier[first[q] : first[q + 1]]
        by_length = np.argsort(length, kind="stable")
        by_length = by_length[np.searchsorted(length[by_length], 1) :]
        needed = int(least[q])
        aside = min(needed - 1, int(needed / (_MERGE_COST * math.log2(length[by_length[-1]]) + 1)))
        short, long = np.split(by_length, [len(by_length) - aside])
        lists = [owner[p - n : p].tolist() for p, n in zip(at[short].tolist(), length[short].tolist(), strict=True)]
        probes, own = number[at[long]] * len(sets), int(groups[by_size[q]])
        for other, times in groupby(heapq.merge(*lists)):
            count = sum(1 for _ in times)
            group = int(groups[by_size[other]])
            if count < needed - aside or 100 * sizes[other] < percent * sizes[q] or root(group) == root(own):
                continue
            count += int(find(probes + other, postings)[1].sum())
            if (100 + percent) * count >= percent * (sizes[q] + sizes[other]):
                parent[root(group)] = root(own)
                links.append((int(by_size[other]), int(by_size[q])))
    return links


def _written(rows: DataFrame) -> DataFrame:
    """The rows, from a table of their own, whose size Spark knows when it chooses how to join them."""
    out = new_work_dir(rows.sparkSession, "overlaps")
    rows.write.parquet(out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


def _signed(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and the set's beginning in the order of hashes.

    With `_margin` more shingles than a partner may lack, two similar sets share `_margin` of these beginnings.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                sets = _shingle_sets(piece["text"], shingle_words)
                heads = [s[: len(s) - -(-percent * len(s) // 100) + _margin(len(s))].tobytes() if len(s) else None for s in sets]
                prints = [np.array([s.sum(dtype=np.uint64), mixed(s.copy()).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()), pa.array(heads, pa.binary())],
                    names=["doc_id", "n_shingles", "fingerprint", "head"],
                )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, fingerprint binary, head binary")


def _margin(n: int) -> int:
    return -(-n // 10)


def _in_lists(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From rows (shingle, class_id), how many shingles each class shares (class_id, shared), and links (a, b).

    The inverted lists are sorted as one table, so a long list may run over many partitions. Each class is
    linked with the one before it in the list.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links (a, b) and counts (a, n) inside a partition, then its first and last row, whose lists may go on outside."""

        def rows(a: np.ndarray, b: np.ndarray | None = None, n: np.ndarray | None = None, shingle: np.ndarray | None = None) -> pa.RecordBatch:
            columns = [pa.nulls(len(a), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (a, b, n, shingle)]
            return pa.RecordBatch.from_arrays(columns, names=["a", "b", "n", "shingle"])

        kept, first, alone = (np.zeros(0, dtype=np.int64),) * 2, None, True
        for batch in batches:
            if not len(batch):
                continue
            old = len(kept[0])
            shingles, ids = (np.concatenate([x, np.asarray(batch[c])]) for x, c in zip(kept, ("shingle", "class_id"), strict=True))
            # Copies of a document give the same row.
            new = np.append(True, (shingles[1:] != shingles[:-1]) | (ids[1:] != ids[:-1]))
            shingles, ids = shingles[new], ids[new]
            same = shingles[1:] == shingles[:-1]
            pairs = np.unique(np.stack([ids[:-1][same], ids[1:][same]], axis=1), axis=0)
            yield rows(pairs[:, 0], pairs[:, 1])
            shared = np.append(same, False) | np.append(False, same)
            # The row kept from before counts now only if it was alone until now.
            shared[:old] &= alone
            found, n = np.unique(ids[shared], return_counts=True)
            yield rows(found, n=n)
            first = first or (ids[0], shingles[0], not (len(same) and same[0]))
            kept, alone = (shingles[-1:], ids[-1:]), not (same[-1] if len(same) else False)
        if first:
            ends = np.array([first, (kept[1][0], kept[0][0], alone)][: 2 if kept[0][0] != first[1] or kept[1][0] != first[0] else 1])
            yield rows(ends[:, 0], n=ends[:, 2], shingle=ends[:, 1])

    sorted_lists = postings.repartitionByRange("shingle", "class_id").sortWithinPartitions("shingle", "class_id")
    found = sorted_lists.mapInArrow(scan, "a long, b long, n long, shingle long").checkpoint()
    # Two rows per partition at most; n is 1 for a class that is alone with its shingle there.
    ends = found.where("shingle is not null").select("a", "shingle", F.col("n").alias("alone"))
    across = ends.join(ends.groupBy("shingle").agg(F.max("a").alias("b"), F.count("*").alias("times")).where("times > 1"), "shingle")
    counts = found.where("n is not null and shingle is null").select("a", "n").union(across.select("a", "alone"))
    links = found.where("b is not null").select("a", "b").union(across.where("a < b").select("a", "b"))
    return counts.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("shared")), links.distinct()


def _unpacked(signed: DataFrame) -> DataFrame:
    """The shingles of the heads; classes are told by a hash of their fingerprint here."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = dict(zip(batch["class_id"].to_pylist(), batch["head"].to_pylist(), strict=True))
            ids = np.repeat(np.array(list(heads), dtype=np.int64), [len(h) // 8 for h in heads.values()])
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(heads.values()), dtype=np.int64)), pa.array(ids)], names=["shingle", "class_id"])

    return signed.select(F.xxhash64("fingerprint").alias("class_id"), "head").mapInArrow(unpack, "shingle long, class_id long")


def _regions(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, parent) for texts that share one of their rarest shingles, directly or over others.

    In the order of frequency, two similar sets share a shingle among the first n - T + 1 of both. Shingles
    that only one text has come first and link nothing, so a text with many of its own is in no region.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                sets = _shingle_sets(piece["text"], shingle_words)
                n = [len(s) for s in sets]
                least = np.repeat([-(-percent * k // 100) for k in n], n)
                columns = [np.concatenate(sets).view(np.int64), np.repeat(np.asarray(piece["class_id"]), n), least.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "class_id", "least"])

    lists = texts.select("class_id", "text").mapInArrow(hashes, "shingle long, class_id long, least int")
    several = lists.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    own = Window.partitionBy("class_id")
    held = lists.join(several, "shingle").select("*", F.count("*").over(own).alias("held"), F.row_number().over(own.orderBy("times", "shingle")).alias("place"))
    return connected(_in_lists(held.where("place <= held - least + 1").select("shingle", "class_id"))[1].checkpoint())


def _searched(cells: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (region, a, b) between groups, from one search in each cell (cell, region, class_id, group)."""

    def search(cell: pa.Table) -> pa.Table:
        ids, groups, regions = (np.asarray(cell[c].combine_chunks()) for c in ("class_id", "group", "region"))
        sets = [s for batch in cell.to_batches() for piece in slices(batch, "text") for s in _shingle_sets(piece["text"], shingle_words)]
        pairs = np.array(overlapping(sets, groups, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"region": regions[pairs[:, 0]], "a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    rows = cells.join(texts, "class_id").select("cell", "region", "class_id", "group", "text")
    return rows.groupBy("cell").applyInArrow(search, "region long, a long, b long").checkpoint()


def _joined(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int, block_rows: int) -> DataFrame:
    """(node, parent) over all similar pairs inside regions (region, class_id, n_shingles).

    A region is one block, or is dealt over several, and each block is searched by itself; small regions share
    a cell. If a region of several blocks is not one group then, its documents with most links, such as the
    original of many edited copies, are searched for in all its blocks. Last, what is outside the region's
    largest group is searched for in the whole region, so no pair is left out. Only that step can grow with
    the square of a region, where many documents have near copies in it but most are not similar enough.
    """

    def hashed(n: str) -> Column:
        return F.pmod(F.xxhash64("class_id"), F.expr(n)).cast("int")

    def apart(rows: DataFrame, links: DataFrame) -> DataFrame:
        """The rows of regions of several blocks that are not one group yet."""
        named = rows.drop("group").join(connected(links.select("a", "b")).toDF("class_id", "group"), "class_id", "left")
        named = named.withColumn("group", F.coalesce("group", "class_id")).checkpoint()
        still = named.groupBy("region").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
        return named.join(still.select("region"), "region", "left_semi").checkpoint()

    sizes = members.groupBy("region").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.select("region", F.ceil(F.greatest(F.col("rows") / block_rows, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"), "rows", "shingles").checkpoint()
    whole = sizes.agg(F.greatest(F.sum("rows") / block_rows, F.sum("shingles") / BLOCK_SHINGLES)).first()[0] or 0
    rows = members.join(sizes.select("region", "blocks"), "region").withColumn("block", hashed("blocks"))
    rows = rows.select("region", "class_id", "n_shingles", "blocks", "block", F.col("class_id").alias("group")).checkpoint()
    shared = F.struct(F.lit(-1).cast("long").alias("region"), F.pmod(F.xxhash64("region"), F.lit(math.ceil(whole) or 1)).cast("int").alias("i"), F.lit(0).alias("j"))
    own = F.struct("region", F.col("block").alias("i"), F.col("block").alias("j"))
    found = _searched(rows.withColumn("cell", F.when(F.col("blocks") == 1, shared).otherwise(own)), texts, shingle_words, percent)
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return connected(found.select("a", "b"))

    open_rows = apart(large, found)
    ends = found.select("region", F.explode(F.array("a", "b")).alias("class_id")).groupBy("region", "class_id").count()
    hubs = ends.groupBy("region", F.pmod("class_id", F.lit(_HUBS))).agg(F.max_by("class_id", "count").alias("class_id")).select("region", "class_id")
    spread = open_rows.join(hubs, ["region", "class_id"], "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block")
    spread = spread.withColumn("block", F.col("other")).drop("other")
    found = found.union(_searched(open_rows.union(spread.select(open_rows.columns)).withColumn("cell", own), texts, shingle_words, percent))

    open_rows = apart(open_rows, found)
    if open_rows.isEmpty():
        return connected(found.select("a", "b"))
    groups = open_rows.groupBy("region", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    outer = groups.groupBy("region").agg(
        F.max_by("group", F.struct("n", "group")).alias("main"),
        F.ceil(F.greatest((F.sum("n") - F.max("n")) / block_rows, F.sum("shingles") / F.lit(BLOCK_SHINGLES))).cast("int").alias("outer"),
    )
    # Cell (i, j) holds the blocks i and j <= i; those from number `blocks` on are outside the largest group.
    placed = open_rows.join(outer, "region").withColumn("block", F.when(F.col("group") == F.col("main"), F.col("block")).otherwise(F.col("blocks") + hashed("outer")))
    partners = F.sequence(F.when(F.col("block") < F.col("blocks"), F.col("blocks")).otherwise(F.lit(0)), F.col("blocks") + F.col("outer") - 1)
    placed = placed.withColumn("other", F.explode(partners))
    pair = F.struct("region", F.greatest("block", "other").alias("i"), F.least("block", "other").alias("j"))
    return connected(found.union(_searched(placed.withColumn("cell", pair), texts, shingle_words, percent)).select("a", "b"))


def overlap_groups(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents that share shingles by a Jaccard similarity of at least `similarity`; no pair is missed.

    Documents with equal shingle sets form a class, which its smallest doc_id represents. Classes that share too
    few shingles with all others together are set aside. The rest is parted into regions by rare shingles, and
    a region holds all similar pairs of its classes; they are found by T-occurrence search (see `overlapping`).

    Returns doc_id, n_shingles, class_id and component_id (the smallest doc_id reachable over similar pairs) for
    each row of `documents`. Words are compared with A-Z in lower case. A text with fewer words than a shingle
    counts as one shingle; null and empty texts have none and stand alone. Rows that share a doc_id are taken
    for one document. Texts of any length are read whole; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    percent = round(similarity * 100)
    signed = _signed(documents, shingle_words, percent).checkpoint()
    classes = _written(signed.where("n_shingles > 0").groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("class_id")))
    # A partner has `percent` of the shingles at least, so its margin may be smaller by as much.
    margin = F.ceil(F.ceil(F.col("n_shingles") * percent / 100) / 10)
    shared = _in_lists(_unpacked(signed.where("head is not null")))[0].withColumnRenamed("class_id", "key")
    able = classes.join(shared, F.xxhash64("fingerprint") == F.col("key")).where(F.col("shared") >= margin).select("class_id")
    texts = documents.select(F.col("doc_id").alias("class_id"), "text").join(_written(able), "class_id", "left_semi").dropDuplicates(["class_id"]).checkpoint()
    regions = _regions(texts, shingle_words, percent).toDF("class_id", "region").checkpoint()
    regions = regions.union(regions.select("region", "region").distinct())
    members = classes.select("class_id", "n_shingles").join(regions, "class_id").checkpoint()
    groups = _joined(members, texts, shingle_words, percent, block_rows)
    named = classes.join(groups.toDF("class_id", "component_id"), "class_id", "left").select("fingerprint", "n_shingles", "class_id", F.coalesce("component_id", "class_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "fingerprint")
        .join(named.checkpoint(), ["fingerprint", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )
