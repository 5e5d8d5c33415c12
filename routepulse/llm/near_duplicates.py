"""Near-duplicate documents by an LSH forest over MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.columns import own_columns
from routepulse.llm.ragged import mixed, slices, words_of
from routepulse.runtime import checkpoint_root, new_work_dir

_SEEDS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Values of a signature that two documents must share before a tree looks at them.
ROOT_DEPTH = 3
#: Crowds are compared in blocks of about so many documents, and of so many shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1_000_000


def _sets(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum(counts)
    return [np.unique(hashes[e - n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]


def signatures(documents: DataFrame, shingle_words: int, trees: int) -> DataFrame:
    """Per document: its number of distinct shingles, a fingerprint of the set, and its MinHash values.

    Documents without words have no shingles, and null for the other two.
    """
    seeds = _SEEDS[: trees * ROOT_DEPTH]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 500_000):
                sets = _sets(*words_of(piece["text"], fold_case=True).shingles(shingle_words))
                n = np.array([len(s) for s in sets])
                full = np.flatnonzero(n)
                values = np.zeros((len(n), len(seeds)), dtype=">u4")
                prints = np.zeros((len(n), 2), dtype=np.uint64)
                if len(full):
                    flat, starts = np.concatenate(sets), (np.cumsum(n) - n)[full]
                    for k, seed in enumerate(seeds):
                        values[full, k] = np.minimum.reduceat((flat * seed) >> np.uint64(32), starts)
                    prints[full, 0] = np.add.reduceat(flat, starts)
                    prints[full, 1] = np.add.reduceat(mixed(flat.copy()), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["doc_id"],
                        pa.array(n, pa.int64()),
                        pa.array([p.tobytes() if k else None for p, k in zip(prints, n, strict=True)], pa.binary()),
                        pa.array([v.tobytes() if k else None for v, k in zip(values, n, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "fingerprint", "signature"],
                )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, fingerprint binary, signature binary")


def forest_neighbours(classes: DataFrame, similarity: float, trees: int, reach: int) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b), a < b, from sorted orders of the signatures, and the crowds they do not cover.

    Tree t starts from values 3t to 3t + 2 of the signature and goes on with the values after them, one byte
    each. Its rows are sorted, so that rows with the longest common prefix stand together: where few
    documents agree, neighbours share the first three values only; in a crowded region they share many more.
    Every row is paired with the next `reach` rows of its tree that share at least the first three, unless
    the whole signatures already tell that the similarity is far too low (over 4.5 standard deviations).
    More than `reach` rows that share the first three are a crowd: (crowd, class_id) has a row for each.
    """
    k = trees * ROOT_DEPTH
    least = similarity - 4.5 * (similarity * (1 - similarity) / k) ** 0.5
    head = 1 + 4 * ROOT_DEPTH

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            full = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint8).reshape(len(batch), k, 4)
            for tree in range(trees):
                first = full[:, tree * ROOT_DEPTH : (tree + 1) * ROOT_DEPTH].reshape(len(batch), -1)
                rest = np.roll(full[:, :, 3], -(tree + 1) * ROOT_DEPTH, axis=1)
                keys = np.concatenate([np.full((len(batch), 1), tree, dtype=np.uint8), first, rest], axis=1)
                flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(keys.shape[1]), len(batch), [None, pa.py_buffer(keys.tobytes())])
                yield pa.RecordBatch.from_arrays([flat.cast(pa.binary()), batch["class_id"]], names=["order", "class_id"])

    def crowds(keys: np.ndarray, new: int) -> list[bytes]:
        """The beginnings that the last `new` rows share with the row `reach` before."""
        at = np.arange(max(reach, len(keys) - new), len(keys))
        at = at[(keys[at, :head] == keys[at - reach, :head]).all(axis=1)]
        return sorted({keys[k, :head].tobytes() for k in at})

    def pairs(keys: np.ndarray, ids: np.ndarray, new: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows at most `reach` apart, the later one among the last `new`."""
        for step in range(1, reach + 1):
            at = np.arange(max(step, len(ids) - new), len(ids))
            at = at[(keys[at, :head] == keys[at - step, :head]).all(axis=1)]
            at = at[(keys[at, head:] == keys[at - step, head:]).mean(axis=1) >= least]
            yield ids[at - step], ids[at]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs and crowds inside a sorted partition; then its first and last rows, which may have neighbours outside."""

        def batch_of(a: np.ndarray, b: np.ndarray, order: list[bytes | None]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(order, pa.binary())], names=["a", "b", "order"])

        def crowd_batch(found: list[bytes]) -> pa.RecordBatch:
            return batch_of(*np.full((2, len(found)), -1), found)

        keys, ids, first, last = None, np.zeros(0, dtype=np.int64), None, None
        for batch in batches:
            if not len(batch):
                continue
            raw = batch["order"].to_pylist()
            now = np.frombuffer(b"".join(raw), dtype=np.uint8).reshape(len(raw), -1)
            keys = now if keys is None else np.concatenate([keys, now])
            ids = np.concatenate([ids, np.asarray(batch["class_id"])])
            if first is None or len(first[1]) < reach:
                first = keys[:reach], ids[:reach]
            found = [np.concatenate(x) for x in zip(*pairs(keys, ids, len(raw)), strict=True)]
            a, b = np.minimum(*found), np.maximum(*found)
            both = np.unique(np.stack([a, b], axis=1), axis=0)
            yield batch_of(both[:, 0], both[:, 1], [None] * len(both))
            yield crowd_batch(crowds(keys, len(raw)))
            keys, ids = keys[-reach:], ids[-reach:]
            last = keys, ids
        if last is not None:
            for rows in (first, last):
                yield batch_of(rows[1], rows[1], [x.tobytes() for x in rows[0]])

    found = classes.mapInArrow(orders, "order binary, class_id long").repartitionByRange("order", "class_id")
    found = found.sortWithinPartitions("order", "class_id").mapInArrow(scan, "a long, b long, order binary").checkpoint()
    # At most 2 * reach rows per partition, so one task can look across all partition ends.
    ends = found.where(F.length("order") > head).select("order", F.col("a").alias("class_id")).distinct().repartition(1)
    across = ends.sortWithinPartitions("order", "class_id").mapInArrow(scan, "a long, b long, order binary")
    found = found.unionByName(across).checkpoint()
    crowded = found.where(F.length("order") == head).select(F.col("order").alias("crowd")).distinct()
    width = 4 * ROOT_DEPTH
    roots = [F.concat(F.lit(bytes([t])), F.substring("signature", t * width + 1, width)) for t in range(trees)]
    members = classes.select("class_id", F.explode(F.array(*roots)).alias("crowd")).join(crowded, "crowd", "left_semi")
    return found.where("order is null and a < b").select("a", "b").distinct(), members


def _compressed(parents: DataFrame) -> DataFrame:
    """Follow (node, parent), where parents are smaller, up to the root of every node.

    Each step is written to a table: a checkpoint would keep the size that Spark expects of the join, which is
    the square of the last one, and numbers of that kind soon take longer to multiply than the rows to join.
    """
    spark = parents.sparkSession
    while True:
        up = parents.alias("x").join(parents.alias("y"), F.col("x.parent") == F.col("y.node"), "left")
        up = up.select("x.node", F.coalesce("y.parent", "x.parent").alias("parent"), F.col("y.parent").isNotNull().alias("moved"))
        step = new_work_dir(spark, "groups")
        up.write.parquet(step)
        up = spark.read.schema(up.schema).parquet(step)
        parents = up.select("node", "parent")
        if up.where("moved").isEmpty():
            return parents


def connected(links: DataFrame) -> DataFrame:
    """(node, parent): the smallest node reachable over the links (a, b), for every node with a link but it.

    Every node is hung below its smallest neighbour; the trees are then merged into their roots and joined
    again, which at least halves what is left each time.
    """
    result = None
    edges = links.select("a", "b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        roots = _compressed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")).where("parent < node"))
        if result is None:
            result = roots
        else:
            lifted = result.alias("x").join(roots.alias("y"), F.col("x.parent") == F.col("y.node"), "left")
            result = lifted.select("x.node", F.coalesce("y.parent", "x.parent").alias("parent")).union(roots).checkpoint()
        edges = _lifted(edges, roots).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return result if result is not None else links.select(F.col("a").alias("node"), F.col("b").alias("parent")).limit(0)


def _lifted(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """The edges between the roots of their ends, other columns kept."""
    for end in ("a", "b"):
        found = roots.select(F.col("node").alias(end), F.col("parent").alias("root"))
        edges = edges.join(found, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    return edges


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have at least this Jaccard similarity; other columns are kept."""
    percent = round(similarity * 100)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text_a", 500_000):
                one, other = (_sets(*words_of(piece[c], fold_case=True).shingles(shingle_words)) for c in ("text_a", "text_b"))
                same = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)])
                union = np.array([len(x) + len(y) for x, y in zip(one, other, strict=True)]) - same
                yield piece.select(["a", "b"]).filter(pa.array(100 * same >= percent * union))

    sides = [texts.select(F.col("class_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    return pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a symmetric matrix of links, just enough to join the same rows; rows with many links come first."""
    ways, left = [(np.zeros(0, dtype=np.int64),) * 2], linked.any(axis=1)
    for start in np.argsort(-linked.sum(axis=1), kind="stable"):
        edge = np.array([start]) if left[start] else np.zeros(0, dtype=np.int64)
        left[edge] = False
        while len(edge):
            near = linked[edge] & left
            new = np.flatnonzero(near.any(axis=0))
            ways.append((edge[near[:, new].argmax(axis=0)], new))
            left[new] = False
            edge = new
    return tuple(np.concatenate(x) for x in zip(*ways, strict=True))


def _common(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many values each two different sets share."""
    flat, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    # What only one set has is shared with none.
    column, rows = (np.cumsum(times > 1) - 1)[column][times[column] > 1], rows[times[column] > 1]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    same = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        has[rows[a:b], column[a:b] - start] = 1
        same += has @ has.T
    return same


def _compared(cells: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links (crowd, a, b) that join what is similar inside each cell (crowd, i, j) but not yet in one group."""
    percent = round(similarity * 100)

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, groups = np.asarray(cell["class_id"]), np.asarray(cell["group"])
        a = b = np.zeros(0, dtype=np.int64)
        if (groups != groups[0]).any():
            sets = [s for piece in slices(cell.to_batches()[0], "text", 500_000) for s in _sets(*words_of(piece["text"], fold_case=True).shingles(shingle_words))]
            n, same = np.array([len(s) for s in sets], dtype=np.float64), _common(sets)
            linked = 100.0 * same >= percent * (n[:, None] + n[None, :] - same)
            a, b = _spanning(linked & (groups[:, None] != groups[None, :]))
        return pa.table({"crowd": pa.array([cell["crowd"][0].as_py()] * len(a), pa.binary()), "a": ids[a], "b": ids[b]})

    rows = cells.join(texts, "class_id").select("crowd", "i", "j", "class_id", "group", "text")
    return rows.groupBy("crowd", "i", "j").applyInArrow(compare, "crowd binary, a long, b long")


def joined_crowds(members: DataFrame, links: DataFrame, texts: DataFrame, shingle_words: int, similarity: float, block_rows: int) -> DataFrame:
    """The groups (see `connected`) over `links` and all similar pairs inside crowds (crowd, class_id, n_shingles).

    A crowd is cut into blocks, and each block is compared within itself. The documents with most links, such
    as an original among its edited copies, are then compared with all blocks. What is still outside the
    largest group of its crowd is at last compared with the whole crowd, so no similar pair is left out. Only
    that last step grows with the square of a crowd, and only where many of its documents stay apart.
    """

    def apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """The rows of crowds that are not one group yet, with their group."""
        named = rows.join(groups.select(F.col("node").alias("class_id"), F.col("parent").alias("group")), "class_id", "left")
        named = named.withColumn("group", F.coalesce("group", "class_id")).checkpoint()
        still = named.groupBy("crowd").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
        return named.join(still.select("crowd"), "crowd", "left_semi")

    def blocks(rows: str, shingles: str) -> Column:
        return F.ceil(F.greatest(F.expr(rows) / block_rows, F.expr(shingles) / BLOCK_SHINGLES)).cast("int")

    def block_of(n: str) -> Column:
        return F.pmod(F.xxhash64("class_id"), F.col(n)).cast("int")

    groups = connected(links)
    rows = apart(members, groups)
    cells = rows.join(rows.groupBy("crowd").agg(blocks("count(*)", "sum(n_shingles)").alias("blocks")), "crowd")
    cells = cells.withColumn("i", block_of("blocks")).withColumn("j", F.col("i")).checkpoint()
    if cells.isEmpty():
        return groups
    found = _compared(cells, texts, shingle_words, similarity).checkpoint()
    links = links.select("a", "b").union(found.select("a", "b"))
    groups = connected(links)
    rows = apart(cells.where("blocks > 1").drop("group", "j"), groups).checkpoint()
    if rows.isEmpty():
        return groups

    central = found.groupBy("crowd", "a").count().groupBy("crowd", F.pmod("a", F.lit(16))).agg(F.max_by("a", "count").alias("class_id"))
    spread = rows.join(central.select("crowd", "class_id"), ["crowd", "class_id"], "left_semi")
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> i")
    cells = rows.select("crowd", "class_id", "group", "i").union(spread.select("crowd", "class_id", "group", "other"))
    links = links.union(_compared(cells.withColumn("j", F.col("i")), texts, shingle_words, similarity).checkpoint().select("a", "b"))
    groups = connected(links)
    rows = apart(rows.select("crowd", "class_id", "n_shingles"), groups).checkpoint()
    if rows.isEmpty():
        return groups

    sizes = rows.groupBy("crowd", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    in_main = "max_by(shingles, struct(n, group))"
    plan = sizes.groupBy("crowd").agg(
        F.expr("max_by(group, struct(n, group))").alias("main"),
        blocks("max(n)", in_main).alias("inner"),
        blocks("sum(n) - max(n)", f"sum(shingles) - {in_main}").alias("outer"),
    )
    # Cell (i, j) holds the blocks i and j <= i; blocks from number `inner` on are outside the largest group.
    block = F.when(F.col("group") == F.col("main"), block_of("inner")).otherwise(F.col("inner") + block_of("outer"))
    partners = F.sequence(F.when(F.col("block") < F.col("inner"), F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    cells = rows.join(plan, "crowd").withColumn("block", block).withColumn("partner", F.explode(partners))
    cells = cells.select("crowd", "class_id", "group", F.greatest("block", "partner").alias("i"), F.least("block", "partner").alias("j"))
    return connected(links.union(_compared(cells, texts, shingle_words, similarity).checkpoint().select("a", "b")))


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8, trees: int = 12, reach: int = 8, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or over others.

    Documents with equal shingle sets form a class, which its smallest doc_id represents; only classes are
    compared. Candidates come from the forest; links are confirmed on whole sets. First every class is
    checked against one candidate with a smaller id; what that does not join already is checked pair by pair,
    so a crowd of near copies costs about one check each. Crowds that are not one group by then are compared
    as a whole (see `joined_crowds`).

    Returns doc_id, n_shingles, class_id, component_id (the smallest doc_id of the group) and kept (doc_id is
    component_id) for each row of `documents`. Words are compared with A-Z in lower case. A text with fewer
    words than a shingle counts as one shingle; null and empty texts have none and stand alone. Rows that
    share a doc_id are taken for one document.
    """
    checkpoint_root(documents.sparkSession)
    signed = signatures(documents, shingle_words, trees).checkpoint()
    classes = (
        signed.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("class_id"), F.min("signature").alias("signature"))
        .checkpoint()
    )
    pairs, members = forest_neighbours(classes.select("class_id", "signature"), similarity, trees, reach)
    pairs, members = pairs.checkpoint(), members.join(classes.select("class_id", "n_shingles"), "class_id").checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(members.select("class_id")).distinct()
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").withColumnRenamed("doc_id", "class_id").dropDuplicates(["class_id"]).checkpoint()
    one_each = pairs.groupBy("b").agg(F.max("a").alias("a")).select("a", "b")
    links = confirmed(one_each, texts, shingle_words, similarity).checkpoint()
    trunk = connected(links)
    # Of all other pairs, only those between groups can still change anything.
    ends = pairs.join(one_each, ["a", "b"], "left_anti").select("a", "b", F.col("a").alias("from"), F.col("b").alias("to"))
    open_pairs = _lifted(ends, trunk).where("a <> b").select(F.col("from").alias("a"), F.col("to").alias("b"))
    links = links.union(confirmed(open_pairs, texts, shingle_words, similarity)).checkpoint()
    groups = joined_crowds(members, links, texts, shingle_words, similarity, block_rows)
    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "fingerprint", "n_shingles", "class_id", F.coalesce("parent", "class_id").alias("component_id")
    ).checkpoint()
    return (
        signed.select("doc_id", "n_shingles", "fingerprint")
        .join(named, ["fingerprint", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(documents: DataFrame, **how) -> DataFrame:
    """The rows of `documents` without those that a smaller doc_id of their group stands for."""
    gone = near_duplicates(documents, **how).where("not kept").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*own_columns(documents))
